"""Station coverage: contributions to the band means and gaps in reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalis.functions.globe import BANDS
from zonalis.functions.months import month_date
from zonalis.functions.values import finite_or_null
from zonalis.operators.bands import add_band_and_weight
from zonalis.operators.rules import apply_rules, filter_background
from zonalis.scale.joins import join_skewed
from zonalis.scale.packing import pack_years, unpack_years
from zonalis.scale.scratch import materialize
from zonalis.settings import DEFAULT_BAND_EDGE
from zonalis.sources.network import StationRules
from zonalis.sources.schemas import SERIES_KEY

_BAND_MONTH_KEY = ["gas", "band", "month"]


def reporting_sites(observations: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return the distinct ``(gas, site)`` pairs of background stations with observations."""
    return filter_background(observations.select(*SERIES_KEY).distinct(), site_rules)


def site_weights(
    observations: DataFrame, rules: StationRules, band_edge: float = DEFAULT_BAND_EDGE
) -> DataFrame:
    """Return the latitude, band and weight of every background station at each reported position."""
    positions = observations.groupBy(
        *SERIES_KEY, finite_or_null("lat").alias("lat")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count(finite_or_null("mf")).alias("n_values"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    weighted_df = add_band_and_weight(
        apply_rules(positions, rules).filter("is_background"), band_edge
    )
    position_cols = ("lat", "weight_lat", "overridden", "band", "weight")
    return weighted_df.select(
        *SERIES_KEY, *position_cols, "n_rows", "n_values", "first_date", "last_date"
    )


def find_missing_band_months(contributing_df: DataFrame) -> DataFrame:
    """Return ``(gas, band, date, silent_sites)`` for each missing band month in a gas's date range.

    ``silent_sites`` lists the stations that reported in the band both before and after that month.
    """
    station_key = ("gas", "band", "site")
    station_years = materialize(
        pack_years(contributing_df, station_key, n_rows="count(*)")
    ).repartition(*station_key)
    reported_df = unpack_years(station_years).filter("n_rows > 0")
    by_month = Window.partitionBy(*station_key).orderBy("month")
    station_gaps = (
        reported_df.withColumn("next", F.lead("month").over(by_month))
        .filter("next > month + 1")
        .selectExpr(*station_key, "explode(sequence(month + 1, next - 1)) AS month")
    )

    site_counts = pack_years(
        reported_df, ["gas"], **{b: f"count_if(band = '{b}')" for b in BANDS}
    )
    month_range = F.expr("explode(sequence(min(month), max(month))) AS month")
    month_spine = reported_df.groupBy("gas").agg(month_range)
    band_gaps = materialize(
        month_spine.join(unpack_years(site_counts), ["gas", "month"], "left")
        .unpivot(["gas", "month"], list(BANDS), "band", "n_sites")
        .filter("ifnull(n_sites, 0) = 0")
        .drop("n_sites")
    )

    missing_sites = join_skewed(station_gaps, band_gaps, _BAND_MONTH_KEY, "left_semi")
    return (
        missing_sites.unionByName(band_gaps, allowMissingColumns=True)
        .groupBy("gas", "band", month_date("month").alias("date"))
        .agg(F.sort_array(F.collect_list("site")).alias("silent_sites"))
    )
