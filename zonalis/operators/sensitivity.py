"""Sensitivity of annual global means to station selection, rules, band edges and noise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.functions.globe import area_weight, latitude_band
from zonalis.functions.values import finite_or_null
from zonalis.operators import annual, bands
from zonalis.operators.annual import BAND_MONTHS_PER_YEAR
from zonalis.operators.rules import apply_rules, mark_background
from zonalis.operators.series import drop_missing
from zonalis.scale.joins import join_skewed, join_lookup
from zonalis.scale.packing import pack_years, unpack_years
from zonalis.scale.scratch import materialize
from zonalis.settings import Settings
from zonalis.sources.network import StationRules
from zonalis.sources.schemas import SERIES_KEY

# A station at a pole has weight 1e-16, which is lost to rounding when added to a typical weight.
_SMALL_WEIGHT_THRESHOLD = 1e-7


def sweep_band_edges(contributing: DataFrame, edges: Sequence[int]) -> DataFrame:
    """Compute means of complete calendar years for each band edge ``phi`` in a single pass."""
    scenarios = {
        edge: (latitude_band("weight_lat", edge), F.col("weight")) for edge in edges
    }
    monthly_means = bands.scenario_means(contributing, scenarios).withColumnRenamed(
        "scenario", "phi"
    )
    return annual.complete_year_means(monthly_means, ["gas", "phi"])


def rule_sensitivity(
    observations: DataFrame, rules: StationRules, settings: Settings
) -> DataFrame:
    """Compute each calendar year's global mean under the standard and alternative scenarios.

    Each alternative changes one choice: all stations, default lists only, no latitude overrides,
    or equal weights. A mean is null if the year is incomplete under that scenario.
    """
    valid_rows = drop_missing(
        annual.filter_through_year(observations, settings.end_year)
    )
    with_default_flag = mark_background(
        valid_rows, rules.site_rules.filter("gas IS NULL")
    )
    with_rules = apply_rules(
        with_default_flag.withColumnRenamed("is_background", "on_default_list"), rules
    )
    weighted = bands.add_band_and_weight(with_rules, settings.band_edge).withColumn(
        "lat", finite_or_null("lat")
    )

    band = F.col("band")
    weight = F.col("weight")
    is_background = F.col("is_background")
    true_band = latitude_band("lat", settings.band_edge)
    scenarios = {
        "standard_mean": (band, F.when(is_background, weight)),
        "all_sites_mean": (band, weight),
        "default_list_mean": (band, F.when(F.col("on_default_list"), weight)),
        "true_latitude_mean": (true_band, F.when(is_background, area_weight("lat"))),
        "unweighted_mean": (band, F.when(is_background & weight.isNotNull(), 1.0)),
    }
    annual_means = annual.complete_year_means(
        bands.scenario_means(weighted, scenarios), ["gas", "scenario"]
    )
    return annual_means.groupBy("gas", "year").agg(
        *(
            F.expr(f"max(IF(scenario = '{name}', global_mean, NULL)) AS {name}")
            for name in scenarios
        )
    )


def annual_uncertainty(
    observations: DataFrame, rules: StationRules, settings: Settings
) -> DataFrame:
    """Propagate row-level standard deviations to each complete year's global mean.

    Errors are assumed independent. A missing ``sd`` is imputed with the mean ``sd`` of its series,
    or 0 if the series has none.
    """
    series_sd = observations.groupBy(*SERIES_KEY).agg(
        F.avg(finite_or_null("sd")).alias("series_sd")
    )
    filtered = annual.filter_through_year(observations, settings.end_year)
    contributing = bands.contributing_values(filtered, rules, settings.band_edge)
    with_series_sd = join_lookup(
        contributing, materialize(series_sd), SERIES_KEY, spread_by="date"
    )
    band_years = pack_years(
        with_series_sd.withColumn("sd", finite_or_null("sd")),
        ["gas", "band"],
        **bands.WEIGHTED_SUMS,
        squares="sum(pow(weight * coalesce(sd, series_sd, 0), 2))",
        n_rows="count(*)",
        n_spreads="count(sd)",
    )
    return _aggregate_complete_years(
        band_years,
        f"sqrt(sum(squares / pow(weight, 2))) / {BAND_MONTHS_PER_YEAR} AS global_sd",
        "sum(n_rows) AS n_rows",
        "sum(n_rows - n_spreads) AS n_imputed",
    )


def leave_one_site_out(contributing: DataFrame) -> DataFrame:
    """Compute each complete year's global mean with and without each contributing station.

    A station is ``critical`` if it is the only contributor to a band in any month. To avoid
    recomputing the means per station, its contribution is subtracted from the monthly band sums.
    """
    site_aggs = {
        f"own_{name}": agg_sql for name, agg_sql in bands.WEIGHTED_SUMS.items()
    }
    site_sums = materialize(
        pack_years(contributing, ["gas", "band", "site"], **site_aggs)
    )
    is_small_weight = f"int(own_weight < {_SMALL_WEIGHT_THRESHOLD})"
    band_totals = materialize(
        pack_years(
            unpack_years(site_sums),
            ["gas", "band"],
            n_sites="count(own_weight)",
            weight="sum(own_weight)",
            weighted_mf="sum(own_weighted_mf)",
            light=f"sum(own_weight * {is_small_weight})",
            light_mf=f"sum(own_weighted_mf * {is_small_weight})",
        )
    )

    # If only small-weight stations remain, use their sums to avoid catastrophic cancellation.
    only_small_remain = f"own_weight >= {_SMALL_WEIGHT_THRESHOLD} AND weight - own_weight < {_SMALL_WEIGHT_THRESHOLD / 2}"
    mean_without_site = f"""IF({only_small_remain},
                         try_divide(light_mf, light),
                         try_divide(weighted_mf - own_weighted_mf, weight - own_weight))"""
    site_effects = (
        unpack_years(
            join_skewed(site_sums, band_totals, ["gas", "band", "year"], "inner")
        )
        .filter("own_weight IS NOT NULL")
        .groupBy("gas", "year", "site")
        .agg(
            F.expr("bit_count(bit_or(shiftleft(1, month % 12))) AS months"),
            F.expr(
                f"sum({mean_without_site} - weighted_mf / weight) / {BAND_MONTHS_PER_YEAR} AS shift"
            ),
            F.expr("bool_or(n_sites = 1) AS critical"),
        )
    )
    return join_skewed(
        site_effects, _aggregate_complete_years(band_totals), ["gas", "year"], "inner"
    ).selectExpr(
        "gas",
        "year",
        "site",
        "months",
        "global_mean",
        "IF(critical, NULL, global_mean + shift) AS mean_without",
        "critical",
    )


def _aggregate_complete_years(band_years: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return ``(gas, year, global_mean, *extra_aggs)`` from each band's packed weighted sums."""
    grouped = unpack_years(band_years).groupBy("gas", "year")
    base_aggs = (
        "count(weight) AS band_months",
        "avg(weighted_mf / weight) AS global_mean",
    )
    aggregated = grouped.agg(*map(F.expr, (*base_aggs, *extra_aggs)))
    return aggregated.filter(f"band_months = {BAND_MONTHS_PER_YEAR}").drop(
        "band_months"
    )
