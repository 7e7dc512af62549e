"""Streaming sources that read from a landing directory or replay an existing table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonalis.scale.joins import estimate_size_bytes
from zonalis.sources.schemas import enforce_schema

BATCH_BYTES = 8 << 30


def read_feed(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from ``folder``, enforcing the schema of the input table ``name``.

    Each micro-batch contains as many files as fit in ``batch_bytes``, and at least one.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return enforce_schema(name, reader.parquet(folder))


def replay(
    name: str,
    df: DataFrame,
    folder: str,
    min_batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Copy ``df`` to a new ``folder`` and stream it in size-limited batches for a backfill."""
    spark = df.sparkSession
    rows_per_file = max(1, math.ceil(df.count() / min_batches))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    total_bytes = estimate_size_bytes(spark.read.schema(df.schema).parquet(folder))
    # Cap the batch size so that the table cannot fit in min_batches - 1 batches.
    target_bytes = (total_bytes - 1) // max(min_batches - 1, 1)
    return read_feed(
        spark, name, folder, df.schema, max(1, min(batch_bytes, target_bytes))
    )
