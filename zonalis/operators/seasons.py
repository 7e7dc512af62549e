"""Seasonal cycles and year-over-year changes of station time series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.operators.series import (
    monthly_values,
    month_range_window,
    pack_series_years,
)
from zonalis.scale.joins import join_skewed
from zonalis.sources.schemas import SERIES_KEY


def seasonal_cycle(observations: DataFrame) -> DataFrame:
    """Compute each calendar month's mean ratio to the centred 12-month moving average.

    The moving average spans 13 months, with half weight at both ends, and requires all 13 values.
    """
    window = month_range_window(-6, 6)
    endpoint_sum = F.first("mf").over(window) + F.last("mf").over(window)
    trend = F.when(
        F.count("*").over(window) == 13,
        (F.sum("mf").over(window) - endpoint_sum / 2) / 12,
    )
    ratios = monthly_values(observations).withColumn("ratio", F.try_divide("mf", trend))
    return (
        ratios.filter("ratio IS NOT NULL")
        .groupBy(*SERIES_KEY, F.expr("month % 12 + 1 AS month_of_year"))
        .agg(
            F.expr("int(count(*)) AS n_years"),
            F.expr("avg(ratio) AS factor"),
            F.expr("min(ratio) AS factor_min"),
            F.expr("max(ratio) AS factor_max"),
        )
    )


def seasonal_shapes(observations: DataFrame) -> DataFrame:
    """Return ``(gas, site, n_years, peak_month, shape)`` from each series' complete calendar years.

    ``shape`` holds the 12 mean relative anomalies from the annual mean, normalized to unit length
    to capture the cycle's timing rather than its amplitude. Series with no cycle are dropped.
    """
    sum_sql = " + ".join(f"mf[{month}]" for month in range(12))
    series_years = pack_series_years(observations).withColumn(
        "mean", F.expr(f"({sum_sql}) / 12")
    )
    anomalies_sql = ", ".join(f"avg(mf[{month}] / mean - 1)" for month in range(12))
    cycles = (
        series_years.filter("mean > 0")
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("int(count(*)) AS n_years"),
            F.expr(f"array({anomalies_sql}) AS cycle"),
        )
        .withColumn(
            "length", F.expr("sqrt(aggregate(cycle, 0D, (total, d) -> total + d * d))")
        )
    )
    return cycles.filter("length >= 1e-9").selectExpr(
        *SERIES_KEY,
        "n_years",
        "int(array_position(cycle, array_max(cycle))) AS peak_month",
        "zip_with(cycle, array_repeat(length, 12), (d, scale) -> d / scale) AS shape",
    )


def tracer_correlation(
    observations: DataFrame, tracer: str, min_months: int = 12
) -> DataFrame:
    """Correlate each series' year-over-year changes with the ``tracer`` gas's at the same station."""
    is_tracer = F.col("gas") == tracer
    tracer_changes = _year_over_year_changes(observations.filter(is_tracer), "x").drop(
        "gas"
    )
    gas_changes = _year_over_year_changes(observations.filter(~is_tracer), "y")
    moments = (
        join_skewed(gas_changes, tracer_changes, ["site", "month"], "inner")
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("int(count(*)) AS months"),
            F.expr("covar_pop(x, y) AS covariance"),
            F.expr("IF(min(x) < max(x), stddev_pop(x), NULL) AS x_sd"),
            F.expr("IF(min(y) < max(y), stddev_pop(y), NULL) AS y_sd"),
        )
    )
    return moments.filter(F.col("months") >= min_months).selectExpr(
        *SERIES_KEY,
        "months",
        "try_divide(covariance, x_sd * y_sd) AS correlation",
        "try_divide(covariance, x_sd * x_sd) AS slope",
    )


def _year_over_year_changes(observations: DataFrame, output_col: str) -> DataFrame:
    change = F.col("mf") - F.max("mf").over(month_range_window(-12, -12))
    return (
        monthly_values(observations)
        .select(*SERIES_KEY, "month", change.alias(output_col))
        .dropna()
    )
