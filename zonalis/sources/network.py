"""Load the input tables of a station network."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonalis.sources.schemas import TABLE_SCHEMAS, enforce_schema

# The measurement programs that supply obs_long and obs_wide, respectively.
LONG_PROGRAM = "msd"
WIDE_PROGRAM = "combined"


class StationRules(NamedTuple):
    """Station selection rules and latitude overrides for each gas.

    Attributes:
        site_rules: ``(gas, sites)``. A null gas marks the default lists.
        lat_overrides: ``(gas, site, weight_lat)``. A null gas applies the override to every gas.
    """

    site_rules: DataFrame
    lat_overrides: DataFrame


class Network:
    """Input tables indexed by name, loaded lazily and validated against their schemas.

    A table is read from ``<folder>/<name>.parquet`` (a file or a directory) unless it is passed
    as a DataFrame. Pass a DataFrame to use catalog tables, other formats or presets::

        network = Network(spark, "s3a://lab/tables", sites=spark.table("stations"))
        network["obs_long"]
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self._folder = folder
        self._tables = {name: enforce_schema(name, df) for name, df in tables.items()}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._folder is None:
                raise KeyError(
                    f"{name} was not given, and there is no folder to read it from"
                )
            raw_df = self.spark.read.parquet(f"{self._folder}/{name}.parquet")
            self._tables[name] = enforce_schema(name, raw_df)
        return self._tables[name]

    @property
    def rules(self) -> StationRules:
        """The ``site_rules`` and ``lat_overrides`` tables."""
        return StationRules(self["site_rules"], self["lat_overrides"])

    def replacing(self, **tables: DataFrame) -> Network:
        """Return a copy of this network with the given tables replaced."""
        return Network(self.spark, self._folder, **{**self._tables, **tables})


def create_small_table(
    spark: SparkSession, name: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create an input table from a few Python rows, using Arrow so that Spark knows its size."""
    schema = StructType.fromDDL(", ".join(map(" ".join, TABLE_SCHEMAS[name].items())))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
