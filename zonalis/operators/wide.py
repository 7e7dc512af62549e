"""Transforms for the wide source, which has a ``<site>``, ``<site>_sd`` column pair per station.

There is one row per gas and month, so windows over a gas or a series are bounded by the number of
months and station columns, regardless of the total row count.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalis.functions.values import parse_number
from zonalis.operators.rules import attach_location
from zonalis.scale.partitions import repartition_by_input_size
from zonalis.sources.schemas import (
    SD_SUFFIX,
    SERIES_MONTH_KEY,
    station_columns,
    summary_columns,
)

_SITES_PER_MASK = 32


def drop_summaries(obs_wide: DataFrame) -> DataFrame:
    """Drop the supplier's hemispheric and global columns, since these means are recomputed."""
    return obs_wide.drop(*summary_columns(obs_wide.columns))


def coerce_numeric(obs_wide: DataFrame) -> DataFrame:
    """Parse every value cell as a number, or null if invalid, keeping the wide layout."""
    value_cols = [name for name in obs_wide.columns if name not in ("gas", "date")]
    return obs_wide.withColumns(
        {name: parse_number(_cast_to_string_sql(name)) for name in value_cols}
    )


def station_cells(obs_wide: DataFrame) -> DataFrame:
    """Unpivot to raw ``(gas, site, date, mf_text, sd_text)`` rows, one per station and input row.

    Both values are selected by station index, so no join or shuffle is needed, and the ``sd``
    columns are pruned from jobs that do not use ``sd_text``.
    """
    return _unpivot_cell_pairs(obs_wide, station_columns(obs_wide.columns))


def cells_by_gas(obs_wide: DataFrame) -> DataFrame:
    """Return :func:`station_cells`, partitioned for windows over a gas or a series.

    Shuffling before unpivoting moves one row per month instead of one per station.
    """
    return station_cells(repartition_by_input_size(obs_wide, ["gas"]))


def measured_cells(obs_wide: DataFrame) -> DataFrame:
    """Return :func:`cells_by_gas`, excluding stations whose columns are all null for a gas.

    A bitmask with one bit per station finds them before unpivoting, so only wide rows are sorted.
    """
    sites = station_columns(obs_wide.columns)
    masks = {}
    for mask_index, site_batch in enumerate(batched(sites, _SITES_PER_MASK)):
        value_exprs = (
            f"coalesce({_cast_to_string_sql(site)}, {_cast_to_string_sql(site + SD_SUFFIX)})"
            for site in site_batch
        )
        bit_exprs = (
            f"IF({expr} IS NULL, 0L, {1 << bit}L)"
            for bit, expr in enumerate(value_exprs)
        )
        masks[f"_mask{mask_index}"] = F.expr(" | ".join(bit_exprs))
    gas_masks = F.array(
        *(F.bit_or(name).over(Window.partitionBy("gas")) for name in masks)
    )
    by_gas = repartition_by_input_size(obs_wide.withColumns(masks), ["gas"])
    site_bit_sql = f"getbit(_masks[int(_position DIV {_SITES_PER_MASK})], _position % {_SITES_PER_MASK})"
    return _unpivot_cell_pairs(
        by_gas.withColumn("_masks", gas_masks.cast("array<bigint>")),
        sites,
        f"{site_bit_sql} = 1",
    )


def cell_values(cells: DataFrame) -> DataFrame:
    """``(gas, site, date, mf, sd)`` from raw cells; text that is not a number becomes null."""
    return cells.select(
        *SERIES_MONTH_KEY,
        parse_number("mf_text").alias("mf"),
        parse_number("sd_text").alias("sd"),
    )


def unpivot_sites(obs_wide: DataFrame) -> DataFrame:
    """Unpivot each cell to ``(gas, site, date, measure, value)``, with measure ``mf`` or ``sd``."""
    values = cell_values(station_cells(obs_wide))
    return values.unpivot(list(SERIES_MONTH_KEY), ["mf", "sd"], "measure", "value")


def normalize_wide(obs_wide: DataFrame, sites: DataFrame) -> DataFrame:
    """``(gas, site, date, mf, sd, lat)`` for every row and measured station; nothing is filled."""
    return attach_location(cell_values(measured_cells(obs_wide)), sites)


def order_observations(obs_wide: DataFrame) -> DataFrame:
    """Return measured values in long format, numbered from 0 per gas by date and station."""
    position = (
        F.row_number().over(Window.partitionBy("gas").orderBy("date", "site")) - 1
    )
    values = cell_values(measured_cells(obs_wide))
    return values.select(
        "gas", position.cast("bigint").alias("position"), "date", "site", "mf"
    )


def _unpivot_cell_pairs(
    obs_wide: DataFrame, sites: list[str], predicate: str = "true"
) -> DataFrame:
    """Unpivot the raw column pairs of ``sites``, filtered by a SQL ``predicate`` on ``_position``."""
    site_codes = F.lit(sites).cast("array<string>")
    exploded = obs_wide.select(
        "*", F.posexplode(site_codes).alias("_position", "_site")
    )
    return exploded.filter(predicate).selectExpr(
        "gas",
        "_site AS site",
        "date",
        f"{_select_by_position_sql(sites)} AS mf_text",
        f"{_select_by_position_sql([site + SD_SUFFIX for site in sites])} AS sd_text",
    )


def _cast_to_string_sql(col_name: str) -> str:
    escaped = col_name.replace("`", "``")
    return f"string(`{escaped}`)"


def _select_by_position_sql(col_names: list[str]) -> str:
    choices = ", ".join(_cast_to_string_sql(name) for name in col_names)
    return f"elt(_position + 1, {choices or 'string(NULL)'})"
