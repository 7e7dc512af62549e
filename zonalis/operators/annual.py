"""Temporal aggregation of monthly band means into annual means.

A year is valid only if every band has all twelve months; otherwise the seasonal cycle would bias
its mean. The input has one row per gas and month, so it is small and not skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalis.functions.months import (
    CALENDAR_YEAR,
    PERIODS,
    month_number,
    through_year,
    window_year,
)
from zonalis.operators.bands import MEAN_COLUMNS
from zonalis.operators.series import month_range_window

ANNUAL_KEY = ("gas", "period", "year")
COUNT_COLUMNS = ("hn_months", "ln_months", "ls_months", "hs_months", "global_months")

# A monthly global mean requires all four bands, so checking the global count is sufficient.
IS_COMPLETE = "global_months = 12"

# An annual global mean is the unweighted mean over four bands and twelve months.
BAND_MONTHS_PER_YEAR = 48


def filter_through_year(df: DataFrame, end_year: int) -> DataFrame:
    """Drop the months after ``end_year``. Interpolate first: a later value may close a gap."""
    return df.filter(through_year(end_year))


def assign_annual_windows(
    monthly_df: DataFrame, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Explode each month into one row per ``period`` and add the ``year`` of its annual window."""
    exploded_df = monthly_df.withColumn("period", F.explode(F.lit(list(periods))))
    return exploded_df.withColumn("year", window_year("date", "period"))


def aggregate_windows(
    windowed_df: DataFrame, keys: Sequence[str] = ("gas",), extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute the band and global means and non-null month counts for each annual window."""
    means = [F.expr(f"avg({name}) AS {name}") for name in MEAN_COLUMNS]
    counts = [
        F.expr(f"int(count({name})) AS {alias}")
        for name, alias in zip(MEAN_COLUMNS, COUNT_COLUMNS)
    ]
    return windowed_df.groupBy(*keys, "period", "year").agg(*means, *counts, *extra)


def mask_incomplete_windows(annual_df: DataFrame) -> DataFrame:
    """Set a window's five means to null unless every band has twelve months, keeping the row."""
    masked_columns = {
        name: F.expr(f"IF({IS_COMPLETE}, {name}, NULL)") for name in MEAN_COLUMNS
    }
    return annual_df.withColumns(masked_columns)


def add_missing_years(annual_df: DataFrame) -> DataFrame:
    """Add a row of nulls for each missing year between the first and last of each gas and period."""
    by_year = Window.partitionBy("gas", "period").orderBy("year")
    spine = annual_df.withColumn("next_year", F.lead("year").over(by_year)).withColumn(
        "label", F.expr("explode(sequence(year, coalesce(next_year - 1, year)))")
    )
    value_exprs = [
        f"IF(label = year, {c}, NULL) AS {c}"
        for c in annual_df.columns
        if c not in ANNUAL_KEY
    ]
    return spine.selectExpr("gas", "period", "label AS year", *value_exprs)


def annual_means(monthly_df: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Return ``(gas, period, year, hn, ln, ls, hs, global_mean, *extra)`` over each gas's year range."""
    return add_missing_years(
        mask_incomplete_windows(_aggregate_both_periods(monthly_df, extra)).drop(
            *COUNT_COLUMNS
        )
    )


def month_coverage(monthly_df: DataFrame) -> DataFrame:
    """Return per-band month counts and a completeness flag for every window in a gas's year range."""
    counts = add_missing_years(
        _aggregate_both_periods(monthly_df).drop(*MEAN_COLUMNS)
    ).fillna(0, list(COUNT_COLUMNS))
    return counts.withColumn("complete", F.expr(IS_COMPLETE))


def complete_year_means(
    monthly_df: DataFrame, keys: Sequence[str] = ("gas",)
) -> DataFrame:
    """Return ``(*keys, year, hn, ln, ls, hs, global_mean)`` for complete calendar years only."""
    annual_df = aggregate_windows(
        assign_annual_windows(monthly_df, [CALENDAR_YEAR]), keys
    )
    return annual_df.filter(IS_COMPLETE).select(*keys, "year", *MEAN_COLUMNS)


def rolling_annual_means(monthly_df: DataFrame) -> DataFrame:
    """Return band and global means for each complete twelve-month rolling window, by ``start_date``."""
    rolling_window = month_range_window(0, 11, ["gas"])
    rolling_df = (
        monthly_df.filter("global_mean IS NOT NULL")
        .withColumn("month", month_number("date"))
        .select(
            "gas",
            F.col("date").alias("start_date"),
            F.count("*").over(rolling_window).alias("months"),
            *(F.avg(name).over(rolling_window).alias(name) for name in MEAN_COLUMNS),
        )
    )
    return rolling_df.filter("months = 12").drop("months")


def _aggregate_both_periods(
    monthly_df: DataFrame, extra: Sequence[Column] = ()
) -> DataFrame:
    # Repartition by gas so this aggregation and the downstream year spine share one shuffle.
    return aggregate_windows(
        assign_annual_windows(monthly_df.repartition("gas")), extra=extra
    )
