"""Time series helpers. A series holds the observations of one gas at one station.

Raw rows can have any number of duplicates, so every per-series calculation starts from
:func:`pack_series_years`. It aggregates duplicates before the shuffle and yields one value per
month, so any window or array over a series is bounded by the number of months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec

from zonalis.functions.values import is_finite
from zonalis.scale.packing import pack_years, unpack_years
from zonalis.scale.partitions import repartition_by_input_size
from zonalis.sources.schemas import SERIES_KEY, SERIES_MONTH_KEY


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop rows without a finite ``mf``, so their weights are also excluded from the mean."""
    return df.filter(is_finite("mf"))


def pack_series_years(observations: DataFrame) -> DataFrame:
    """Return ``(gas, site, year, mf)``, packing the 12 monthly means of finite values in ``mf``."""
    return pack_years(drop_missing(observations), SERIES_KEY, mf="avg(mf)")


def monthly_values(observations: DataFrame) -> DataFrame:
    """Return ``(gas, site, date, mf, month)`` for months with a value, partitioned by series."""
    series_months = unpack_years(
        repartition_by_input_size(pack_series_years(observations), SERIES_KEY)
    )
    return series_months.filter("mf IS NOT NULL").select(
        *SERIES_MONTH_KEY, "mf", "month"
    )


def month_range_window(
    start: int, end: int, partition_cols: Sequence[str] = SERIES_KEY
) -> WindowSpec:
    """Build a range window from ``start`` to ``end`` months relative to each row's ``month``."""
    return Window.partitionBy(*partition_cols).orderBy("month").rangeBetween(start, end)
