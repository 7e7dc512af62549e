"""Diagnostics that compare each station with its own history, its band and its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalis.functions.globe import latitude_band, unit_vector
from zonalis.functions.once import evaluate_once
from zonalis.functions.values import is_finite, sorted_median
from zonalis.operators import bands, proximity
from zonalis.operators.rules import apply_rules, attach_location, mark_background
from zonalis.operators.series import (
    drop_missing,
    monthly_values,
    month_range_window,
    pack_series_years,
)
from zonalis.scale.joins import join_skewed, join_lookup
from zonalis.scale.packing import pack_years, unpack_years
from zonalis.scale.scratch import materialize
from zonalis.settings import DEFAULT_BAND_EDGE
from zonalis.sources.network import StationRules
from zonalis.sources.schemas import SERIES_KEY, SERIES_MONTH_KEY

# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SD = 1.4826

# Target station years per step detection task, and the most one gas may contribute to a task.
YEARS_PER_TASK = 30_000
MAX_GAS_YEARS = YEARS_PER_TASK // 3

_BAND_YEAR = ("gas", "band", "year")

# Monthly band aggregates used to derive each station's leave-one-out mean.
_BAND_TOTALS = {"total": "sum({})", "size": "sum(abs({}))", "n": "count({})"}


def outlier_months(
    observations: DataFrame, reach: int = 6, n_sigmas: float = 3.0, min_values: int = 7
) -> DataFrame:
    """Find outlier months in each series with a Hampel test over ``reach`` months on each side."""
    abs_deviations = F.expr(
        "sort_array(transform(nearby, v -> abs(v - window_median)))"
    )
    return (
        monthly_values(observations)
        .withColumn(
            "nearby", F.collect_list("mf").over(month_range_window(-reach, reach))
        )
        .withColumn("nearby", evaluate_once(F.sort_array("nearby")))
        .withColumns(
            {"n_window": F.size("nearby"), "window_median": sorted_median("nearby")}
        )
        .withColumn("offsets", evaluate_once(abs_deviations))
        .withColumn("window_mad", sorted_median("offsets"))
        .filter(f"n_window >= {min_values} AND window_mad > 0")
        .filter(f"abs(mf - window_median) > {n_sigmas} * {MAD_TO_SD} * window_mad")
        .select(*SERIES_MONTH_KEY, "mf", "n_window", "window_median", "window_mad")
    )


def detect_step_changes(
    observations: DataFrame,
    sites: DataFrame,
    band_edge: float = DEFAULT_BAND_EDGE,
    min_segment_size: int = 12,
) -> DataFrame:
    """Find the most likely calibration step change in each series.

    Each series is divided by the mean of the other stations in its band to remove trend and
    seasonality. The change point is the split that explains the most variance in these ratios,
    with at least ``min_segment_size`` months on each side.
    """
    located = attach_location(pack_series_years(observations), sites, "year").filter(
        "lat IS NOT NULL"
    )
    series_years = materialize(
        located.withColumn("band", latitude_band("lat", band_edge)).drop("lat")
    )
    gas_counts = series_years.groupBy("gas").count()
    skewed_gases = materialize(
        gas_counts.filter(F.col("count") > MAX_GAS_YEARS).select("gas")
    )
    regular_rows = join_lookup(
        series_years.filter("gas IS NOT NULL"),
        skewed_gases,
        ["gas"],
        "left_anti",
        spread_by="site",
    )
    skewed_rows = join_lookup(
        series_years, skewed_gases, ["gas"], "left_semi", spread_by="site"
    )

    # Repartition by gas so the band totals and the per-series splits share a single shuffle.
    parallelism = series_years.sparkSession.sparkContext.defaultParallelism
    by_gas = regular_rows.repartition(
        max(parallelism, series_years.count() // YEARS_PER_TASK), "gas"
    )
    regular_ratios = _ratios_to_band(_with_window_totals(by_gas))
    skewed_ratios = _ratios_to_band(
        _with_joined_totals(skewed_rows).repartition(*SERIES_KEY)
    )
    return _select_best_splits(regular_ratios, min_segment_size).union(
        _select_best_splits(skewed_ratios, min_segment_size)
    )


def _with_window_totals(series_years: DataFrame) -> DataFrame:
    """Add the packed ``_BAND_TOTALS`` using a window, for gases that fit in one task."""
    over_clause = f"OVER (PARTITION BY {', '.join(_BAND_YEAR)})"
    array_exprs = []
    for name, template in _BAND_TOTALS.items():
        monthly_sql = ", ".join(
            f"{template.format(f'mf[{month}]')} {over_clause}" for month in range(12)
        )
        array_exprs.append(f"array({monthly_sql}) AS {name}")
    return series_years.selectExpr("*", *array_exprs)


def _with_joined_totals(series_years: DataFrame) -> DataFrame:
    """Add the packed ``_BAND_TOTALS`` using a join, for gases with any number of stations."""
    aggs = {name: template.format("mf") for name, template in _BAND_TOTALS.items()}
    band_totals = pack_years(unpack_years(series_years), ["gas", "band"], **aggs)
    return join_skewed(series_years, band_totals, _BAND_YEAR, "inner")


def _ratios_to_band(series_years: DataFrame) -> DataFrame:
    """Return ``(gas, site, date, ratio)``, dividing each value by its band's leave-one-out mean."""
    # Treat the sum of the other stations as zero if it is within floating-point error of zero.
    return (
        unpack_years(series_years)
        .filter("n > 1 AND abs(total - mf) > 1e-14 * size")
        .selectExpr(*SERIES_MONTH_KEY, "mf / ((total - mf) / (n - 1)) AS ratio")
    )


def _select_best_splits(ratios: DataFrame, min_segment_size: int) -> DataFrame:
    """Select the highest-scoring split of each series, using windows that share one sort."""
    splits = _build_candidate_splits(ratios, min_segment_size)
    series_window = Window.partitionBy(*SERIES_KEY)
    score = F.expr("sqrt(n_before * n_after) * abs(ratio_after - ratio_before)")
    # Treat scores within floating-point tolerance as ties and pick the earliest split.
    return (
        splits.withColumn("score", score)
        .withColumn("top_score", F.max("score").over(series_window))
        .filter("score >= top_score - 1e-11 * (abs(ratio_before) + abs(ratio_after))")
        .withColumn("earliest", F.min("n_before").over(series_window))
        .filter("n_before = earliest")
        .select(*splits.columns)
    )


def _build_candidate_splits(ratios: DataFrame, min_segment_size: int) -> DataFrame:
    """List each series' candidate splits, with segment sizes and means from running sums."""
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = ratios.select(
        *SERIES_KEY,
        F.lead("date").over(date_window).alias("change_date"),
        F.row_number().over(date_window).alias("n_before"),
        F.sum("ratio").over(date_window).alias("sum_before"),
        F.count("*").over(full_window).alias("n"),
        F.sum("ratio").over(full_window).alias("sum_all"),
    )
    return running_sums.filter(
        f"n_before BETWEEN {min_segment_size} AND n - {min_segment_size}"
    ).selectExpr(
        *SERIES_KEY,
        "change_date",
        "n_before",
        "int(n - n_before) AS n_after",
        "sum_before / n_before AS ratio_before",
        "(sum_all - sum_before) / (n - n_before) AS ratio_after",
    )


def site_band_bias(
    observations: DataFrame, rules: StationRules, band_edge: float = DEFAULT_BAND_EDGE
) -> DataFrame:
    """Compare each station's annual mean with its band's background mean over the same months."""
    with_rules = apply_rules(drop_missing(observations), rules).filter(
        "weight_lat IS NOT NULL"
    )
    weighted = bands.add_band_and_weight(with_rules, band_edge)
    site_sums = pack_years(
        weighted, [*SERIES_KEY, "band", "is_background"], n="count(*)", total="sum(mf)"
    )
    band_totals = pack_years(
        weighted.filter("is_background"), ["gas", "band"], **bands.WEIGHTED_SUMS
    )
    overlap = unpack_years(
        join_skewed(site_sums, band_totals, _BAND_YEAR, "inner")
    ).filter("n * weight > 0")
    annual_means = overlap.groupBy(*SERIES_KEY, "year", "is_background").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(total) / sum(n) AS site_mean"),
        F.expr("sum(n * weighted_mf / weight) / sum(n) AS band_mean"),
    )
    return annual_means.withColumn("ratio", F.try_divide("site_mean", "band_mean"))


def nearest_background_excess(
    observations: DataFrame, sites: DataFrame, site_rules: DataFrame
) -> DataFrame:
    """Compare each non-background station with the nearest background station for the same gas.

    The means cover only the months in which both stations have a value.
    """
    series_years = materialize(pack_series_years(observations))
    series_keys = series_years.select(*SERIES_KEY).distinct()
    located = join_lookup(
        series_keys, _site_unit_vectors(sites), ["site"], "inner", spread_by="gas"
    )
    flagged = materialize(mark_background(located, site_rules))
    non_background = flagged.filter("NOT is_background").drop("is_background")
    nearest_pairs = materialize(
        proximity.nearest(
            non_background, flagged.filter("is_background"), "gas"
        ).selectExpr(
            *SERIES_KEY,
            "nearest_site AS background_site",
            "round(km, 3) AS distance_km",
        )
    )

    background_years = series_years.selectExpr(
        "gas", "site AS background_site", "year", "mf AS background_mf"
    )
    paired_years = series_years.join(
        nearest_pairs.drop("distance_km"), list(SERIES_KEY)
    )
    joined = join_skewed(
        paired_years, background_years, ["gas", "background_site", "year"], "inner"
    )
    overlap = unpack_years(joined).dropna(subset=["mf", "background_mf"])
    overlap_stats = overlap.groupBy(*SERIES_KEY).agg(
        F.expr("int(count(*)) AS months"),
        F.expr("avg(mf) AS site_mean"),
        F.expr("avg(background_mf) AS background_mean"),
    )
    return nearest_pairs.join(overlap_stats, list(SERIES_KEY), "left").fillna(
        0, ["months"]
    )


def colocated_site_groups(sites: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Return ``(site, group_site, group_size)`` from single-linkage clustering at ``radius_km``.

    Each group is identified by its smallest station code. A station without coordinates forms its
    own group.
    """
    clusters = proximity.cluster_by_distance(_site_unit_vectors(sites), radius_km)
    cluster_sizes = clusters.groupBy("group_site").agg(F.count("*").alias("group_size"))
    members = join_skewed(clusters, cluster_sizes, ["group_site"], "inner")
    return sites.join(members, "site", "left").selectExpr(
        "site",
        "ifnull(group_site, site) AS group_site",
        "ifnull(group_size, 1) AS group_size",
    )


def _site_unit_vectors(sites: DataFrame) -> DataFrame:
    located = sites.filter(is_finite("lat") & is_finite("lon"))
    return located.select("site", unit_vector("lat", "lon").alias("spot"))
