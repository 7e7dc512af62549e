"""Routing of each published gas to the long or wide source, based on the gas catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.functions.values import finite_or_null
from zonalis.operators import wide
from zonalis.operators.gaps import interpolate
from zonalis.operators.rules import attach_location
from zonalis.scale.joins import fits_broadcast, join_lookup
from zonalis.sources.network import LONG_PROGRAM, WIDE_PROGRAM
from zonalis.sources.schemas import SERIES_MONTH_KEY


def catalog_programs(catalog: DataFrame) -> DataFrame:
    """Return ``(gas, ordinal, program)``, defaulting any non-wide program to the long program."""
    program_sql = f"IF(program = '{WIDE_PROGRAM}', program, '{LONG_PROGRAM}')"
    return catalog.selectExpr("gas", "ordinal", f"{program_sql} AS program")


def filter_source_by_program(
    source: DataFrame, catalog: DataFrame, program: str
) -> DataFrame:
    """Keep rows for gases that the catalog assigns to ``program``."""
    gases = catalog_programs(catalog).filter(F.col("program") == program).select("gas")
    return join_lookup(source, gases, ["gas"], "left_semi", spread_by="date")


def filter_means_by_program(monthly_means: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep monthly means whose ``(gas, program)`` matches the catalog."""
    programs = catalog_programs(catalog).select("gas", "program")
    return monthly_means.join(programs, ["gas", "program"], "left_semi").drop("program")


def exclude_catalog_gases(source: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows for gases that are not in the catalog."""
    return join_lookup(
        source, catalog.select("gas"), ["gas"], "left_anti", spread_by="date"
    )


def prepare_observations(
    obs_long: DataFrame, obs_wide: DataFrame, sites: DataFrame, catalog: DataFrame
) -> DataFrame:
    """``(gas, program, site, date, mf, sd, lat)``, each catalog gas from its own source.

    The wide source joins the records of successive instruments, so the gaps inside its series
    are interpolated. Long rows are passed on as they are, repeats included.
    """
    wide_cells = wide.measured_cells(
        filter_source_by_program(obs_wide, catalog, WIDE_PROGRAM)
    )
    return _union_long_and_wide(
        filter_source_by_program(obs_long, catalog, LONG_PROGRAM),
        wide_cells,
        sites,
        ["mf", "sd"],
    )


def union_source_values(
    obs_long: DataFrame, obs_wide: DataFrame, sites: DataFrame
) -> DataFrame:
    """Union both sources with only the columns needed for means: ``(gas, program, site, date, mf, lat)``."""
    return _union_long_and_wide(obs_long, wide.cells_by_gas(obs_wide), sites, ["mf"])


def measured_values(
    obs_long: DataFrame, obs_wide: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return uninterpolated ``(gas, site, date, mf)`` from each catalog gas's assigned source."""
    wide_cells = wide.cell_values(
        wide.station_cells(filter_source_by_program(obs_wide, catalog, WIDE_PROGRAM))
    )
    long_rows = filter_source_by_program(obs_long, catalog, LONG_PROGRAM)
    return long_rows.select(*SERIES_MONTH_KEY, "mf").union(wide_cells.drop("sd"))


def source_row_counts(
    obs_long: DataFrame, obs_wide: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return ``(gas, ordinal, program, source_rows, other_source_rows)`` for every catalog gas."""
    counts = catalog_programs(catalog)
    for name, source in (("long_rows", obs_long), ("wide_rows", obs_wide)):
        if fits_broadcast(catalog):
            source = source.join(F.broadcast(catalog.select("gas")), "gas", "left_semi")
        counts = counts.join(
            source.groupBy("gas").agg(F.count("*").alias(name)), "gas", "left"
        )
    is_wide = f"program = '{WIDE_PROGRAM}'"
    return counts.selectExpr(
        "gas",
        "ordinal",
        "program",
        f"coalesce(IF({is_wide}, wide_rows, long_rows), 0) AS source_rows",
        f"coalesce(IF({is_wide}, long_rows, wide_rows), 0) AS other_source_rows",
    )


def find_missing_gases(
    obs_long: DataFrame, obs_wide: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return catalog gases missing from their assigned source, with the other source's row count."""
    counts = source_row_counts(obs_long, obs_wide, catalog)
    return counts.filter("source_rows = 0").drop("source_rows")


def _union_long_and_wide(
    long_rows: DataFrame, wide_cells: DataFrame, sites: DataFrame, value_cols: list[str]
) -> DataFrame:
    """Union long rows and interpolated wide cells under a common schema."""
    cleaned = long_rows.withColumns(
        {name: finite_or_null(name) for name in (*value_cols, "lat")}
    )
    interpolated = attach_location(
        interpolate(wide.cell_values(wide_cells), value_cols), sites
    )
    long_df, wide_df = (
        source.selectExpr(
            "gas", f"'{program}' AS program", "site", "date", *value_cols, "lat"
        )
        for source, program in ((cleaned, LONG_PROGRAM), (interpolated, WIDE_PROGRAM))
    )
    return long_df.union(wide_df)
