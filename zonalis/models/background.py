"""Score how closely each station resembles those on the default background list.

Background stations have low values for their latitude, smooth time series and little within-month
scatter. The classifier is Gaussian naive Bayes on those three features. It is fitted from
sufficient statistics, so subtracting a station's contribution gives a model without its own label:
exact leave-one-out in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalis.functions.values import finite_or_null
from zonalis.operators.rules import attach_location, mark_background
from zonalis.operators.series import drop_missing
from zonalis.scale.joins import join_skewed
from zonalis.scale.packing import pack_years, unpack_years
from zonalis.scale.scratch import materialize
from zonalis.sources.schemas import SERIES_KEY

MIN_VALUES = 24

_FEATURES = ["excess", "roughness", "scatter"]

# A station's contribution to a feature's sufficient statistics, given its feature value x.
_CLASS_STAT_EXPRS = {
    "n_listed": "int(is_background AND x IS NOT NULL)",
    "n_other": "int(NOT is_background AND x IS NOT NULL)",
    "sum_listed": "IF(is_background, ifnull(x, 0), 0)",
    "sum_other": "IF(is_background, 0, ifnull(x, 0))",
    "squares": "ifnull(x * x, 0)",
}


def score_background_sites(
    observations: DataFrame, sites: DataFrame, site_rules: DataFrame
) -> DataFrame:
    """Return ``(site, n_values, is_background, score)`` per located station with enough values."""
    stations = materialize(_build_station_features(observations, sites)).withColumn(
        "gas", F.lit("any")
    )
    labelled = mark_background(stations, site_rules.filter("gas IS NULL"))
    id_columns = ["site", "n_values", "is_background"]
    with_llr = _add_leave_one_out_llr(
        labelled.unpivot(id_columns, _FEATURES, "feature", "x")
    )
    # The features are highly correlated, so average their log-likelihood ratios instead of summing.
    return with_llr.groupBy(*id_columns).agg(
        F.expr("1 / (1 + exp(-avg(evidence))) AS score")
    )


def _add_leave_one_out_llr(features: DataFrame) -> DataFrame:
    """Add each value's log-likelihood ratio, fitted on all other stations, or 0 if undefined."""
    totals = features.groupBy("feature").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in _CLASS_STAT_EXPRS.items())
    )
    # Safe to broadcast: the totals have one row per feature.
    loo_stats = features.join(F.broadcast(totals), "feature").withColumns(
        {name: F.expr(f"{name} - {expr}") for name, expr in _CLASS_STAT_EXPRS.items()}
    )
    residual_ss = "squares - sum_listed * listed - sum_other * other"
    llr = "(listed - other) * (x - (listed + other) / 2) / greatest(variance, 1e-9)"
    return (
        loo_stats.withColumn("listed", F.try_divide("sum_listed", "n_listed"))
        .withColumn("other", F.try_divide("sum_other", "n_other"))
        .withColumn(
            "variance", F.expr(f"try_divide({residual_ss}, n_listed + n_other)")
        )
        .withColumn("evidence", F.expr(f"ifnull({llr}, 0)"))
    )


def _build_station_features(observations: DataFrame, sites: DataFrame) -> DataFrame:
    """Average each station's relative excess, roughness and scatter over all gases and months."""
    values = drop_missing(observations).withColumn("sd", finite_or_null("sd"))
    located = attach_location(
        pack_years(values, SERIES_KEY, mf="avg(mf)", sd="avg(sd)"), sites, "year"
    )
    by_month = Window.partitionBy(*SERIES_KEY).orderBy("month")
    second_diff = (
        2 * F.col("mf") - F.lag("mf").over(by_month) - F.lead("mf").over(by_month)
    )
    return (
        _with_expected_values(materialize(located.filter("lat IS NOT NULL")))
        .withColumn("bend", second_diff)
        .groupBy("site")
        .agg(
            F.count("*").alias("n_values"),
            F.asinh(100 * _capped_mean("try_divide(mf, expected) - 1")).alias("excess"),
            F.log(_capped_mean("abs(try_divide(bend, mf))")).alias("roughness"),
            F.log(_capped_mean("abs(try_divide(sd, mf))")).alias("scatter"),
        )
        .filter(f"n_values >= {MIN_VALUES}")
    )


def _with_expected_values(located_years: DataFrame) -> DataFrame:
    """Return monthly values with ``expected``, a linear fit on sin(latitude) per gas and month."""
    years = located_years.withColumn("s", F.expr("sin(radians(lat))"))
    sums = pack_years(
        unpack_years(years).filter("mf IS NOT NULL"),
        ["gas"],
        n="count(*)",
        sum_s="sum(s)",
        sum_ss="sum(s * s)",
        sum_y="sum(mf)",
        sum_sy="sum(s * mf)",
    )
    slope = "try_divide(n * sum_sy - sum_s * sum_y, n * sum_ss - sum_s * sum_s)"
    expected = F.expr(f"IF(n >= 4, sum_y / n + {slope} * (s - sum_s / n), NULL)")
    joined = join_skewed(years, sums, ["gas", "year"], "inner").repartition(*SERIES_KEY)
    return (
        unpack_years(joined).filter("mf IS NOT NULL").withColumn("expected", expected)
    )


def _capped_mean(ratio_expr: str) -> Column:
    """Average a ratio, soft-clipping each value to a magnitude of 10% to limit outliers."""
    return F.expr(f"avg(tanh(10 * ({ratio_expr})) / 10)")
