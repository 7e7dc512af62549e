"""Station-level diagnostics for assessing data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonalis.operators import sketches, stations
from zonalis.plans import means
from zonalis.queries import SETTINGS
from zonalis.queries import sql_terms as sql
from zonalis.sources.network import Network


def outlier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station months that are outliers relative to their rolling median."""
    return stations.outlier_months(Network(spark, data_dir)["obs_long"])


OUTLIER_MONTHS_SQL = f"""
SELECT gas, site, date, mf, count(*) OVER nearby::INT AS n_window,
       median(mf) OVER nearby AS window_median, list_mad(list(mf) OVER nearby) AS window_mad
FROM {sql.monthly_series_means()}
WINDOW nearby AS (PARTITION BY gas, site ORDER BY month RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING)
QUALIFY n_window >= 7 AND window_mad > 0 AND abs(mf - window_median) > 3 * 1.4826 * window_mad
"""


def step_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each series' most likely calibration step, relative to other stations in its band."""
    network = Network(spark, data_dir)
    return stations.detect_step_changes(network["obs_long"], network["sites"])


STEP_CHANGES_SQL = f"""
WITH ratios AS (
    SELECT gas, site, date, mf / nullif(avg(mf) OVER (
               PARTITION BY gas, date, {sql.band("lat")}
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW), 0)
           AS ratio
    FROM {sql.with_latitude(sql.monthly_series_means())} WHERE lat IS NOT NULL QUALIFY ratio IS NOT NULL),
splits AS (
    SELECT gas, site, date AS change_date,
           count(*) OVER earlier::INT AS n_before, count(*) OVER later::INT AS n_after,
           avg(ratio) OVER earlier AS ratio_before, avg(ratio) OVER later AS ratio_after
    FROM ratios
    WINDOW earlier AS (PARTITION BY gas, site ORDER BY date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY gas, site ORDER BY date DESC))
SELECT * FROM splits WHERE least(n_before, n_after) >= 12
QUALIFY row_number() OVER (PARTITION BY gas, site ORDER BY
    round(n_before * n_after * (ratio_after - ratio_before) ^ 2, 20) DESC, change_date) = 1
"""


def site_band_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every station, background or not, with its band mean by year."""
    network = Network(spark, data_dir)
    return stations.site_band_bias(
        means.rows_through_end_year(network, SETTINGS), network.rules
    )


SITE_BAND_BIAS_SQL = f"""
WITH pairs AS (
    SELECT *, sum(mf * weight) FILTER (is_background) OVER same_band
              / sum(weight) FILTER (is_background) OVER same_band AS mean
    FROM {sql.with_site_rules(sql.settled("obs_long"))} WHERE isfinite(mf) AND weight IS NOT NULL
    WINDOW same_band AS (PARTITION BY gas, date, band))
SELECT gas, site, year(date)::INT AS year, is_background, count(*) AS n_rows, avg(mf) AS site_mean,
       avg(mean) AS band_mean, avg(mf) / nullif(avg(mean), 0) AS ratio
FROM pairs WHERE mean IS NOT NULL GROUP BY ALL
"""


def nearest_background_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each non-background station with its nearest background station.

    The excess is an estimate of regional pollution.
    """
    network = Network(spark, data_dir)
    return stations.nearest_background_excess(
        network["obs_long"], network["sites"], network["site_rules"]
    )


_SITES_WITH_COORDINATES = f"""(
    SELECT * FROM (SELECT site, {sql.finite_or_null("lat")} AS lat, {sql.finite_or_null("lon")} AS lon FROM sites)
    WHERE lat + lon IS NOT NULL)"""

NEAREST_BACKGROUND_EXCESS_SQL = f"""
WITH known AS {sql.monthly_series_means()},
series AS (
    SELECT *, {sql.is_background("o.gas", "o.site")} AS is_background
    FROM (SELECT DISTINCT gas, site FROM known) o JOIN {_SITES_WITH_COORDINATES} USING (site)),
pairs AS (
    SELECT gas, a.site, b.site AS background_site, {sql.distance_km("a", "b")} AS km
    FROM series a JOIN series b USING (gas) WHERE b.is_background AND NOT a.is_background
    QUALIFY row_number() OVER (PARTITION BY gas, a.site ORDER BY round(km, 8), b.site) = 1)
SELECT p.gas, p.site, background_site, round(km, 3) AS distance_km, count(b.mf)::INT AS months,
       avg(a.mf) FILTER (b.mf IS NOT NULL) AS site_mean, avg(b.mf) AS background_mean
FROM pairs p JOIN known a USING (gas, site)
LEFT JOIN known b ON b.gas = p.gas AND b.site = background_site AND b.date = a.date
GROUP BY ALL
"""


def colocated_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations linked by distances of at most 25 km.

    Co-located stations give one location extra weight in a band mean.
    """
    return stations.colocated_site_groups(Network(spark, data_dir)["sites"])


COLOCATED_SITE_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT a.site AS here, b.site AS there FROM {_SITES_WITH_COORDINATES} a, {_SITES_WITH_COORDINATES} b
    WHERE {sql.distance_km("a", "b")} <= 25),
reached AS (
    SELECT site, site AS here FROM sites
    UNION SELECT site, there FROM reached JOIN links USING (here))
SELECT site, min(here) AS group_site, count(*) OVER (PARTITION BY min(here)) AS group_size
FROM reached GROUP BY site
"""


def approx_network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting stations, gases and series by year and band, with totals."""
    return sketches.approx_network_size(Network(spark, data_dir)["obs_long"])
