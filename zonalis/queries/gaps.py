"""Queries that detect and linearly interpolate gaps in the long source's time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonalis.operators import gaps
from zonalis.plans import means
from zonalis.queries import SETTINGS
from zonalis.queries import sql_terms as sql
from zonalis.sources.network import Network


def interpolate_inside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate interior missing values in each series by elapsed time, without adding rows."""
    return gaps.interpolate_inside(Network(spark, data_dir)["obs_long"])


_SERIES_MONTH_MEANS = f"""(
    SELECT gas, site, date, avg({sql.finite_or_null("mf")}) AS own_mf, avg({sql.finite_or_null("sd")}) AS own_sd,
           own_mf AS mf, own_sd AS sd
    FROM obs_long GROUP BY gas, site, date)"""

INTERPOLATE_INSIDE_SQL = f"""
SELECT gas, site, date, mf, sd,
       mf IS DISTINCT FROM own_mf AS mf_filled, sd IS DISTINCT FROM own_sd AS sd_filled
FROM {sql.interpolate_gaps(sql.interpolate_gaps(_SERIES_MONTH_MEANS), "sd")}
"""


def gapfill_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to one row per month, interpolating the missing months."""
    return gaps.gapfill_monthly(Network(spark, data_dir)["obs_long"])


_DENSE_MONTHLY_SERIES = f"""(
    WITH known AS {sql.monthly_series_means()}
    SELECT gas, site, date, mf, mf IS NULL AS is_filled,
           count(mf) OVER (PARTITION BY gas, site ORDER BY date) AS stretch
    FROM (SELECT gas, site,
                 unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
          FROM known GROUP BY gas, site)
    LEFT JOIN known USING (gas, site, date))"""

GAPFILL_MONTHLY_SQL = f"""
SELECT gas, site, date, mf, is_filled,
       count_if(is_filled) OVER (PARTITION BY gas, site, stretch, is_filled)::INT AS gap_months
FROM {sql.interpolate_gaps(_DENSE_MONTHLY_SERIES)}
"""


def gapfilled_annual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual means from gap-filled series, so short outages do not invalidate a year."""
    return means.gapfilled_annual_means(Network(spark, data_dir), SETTINGS)


GAPFILLED_ANNUAL_MEANS_SQL = f"""
WITH used AS {sql.filter_contributing(sql.with_latitude(sql.interpolate_gaps(_DENSE_MONTHLY_SERIES)))}
SELECT * FROM {sql.windows(sql.monthly("used"))}
JOIN {sql.windows("used", "count(*) AS n_values, count(*) FILTER (is_filled) AS n_filled")}
USING (gas, period, year) WHERE global_mean IS NOT NULL
"""


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive months in which a station reported no value for a gas."""
    return gaps.site_outages(Network(spark, data_dir)["obs_long"])


SITE_OUTAGES_SQL = f"""
SELECT gas, site, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS months,
       count(is_listed)::INT AS listed_months
FROM {_DENSE_MONTHLY_SERIES}
LEFT JOIN (SELECT DISTINCT gas, site, date, true AS is_listed FROM obs_long) USING (gas, site, date)
WHERE is_filled GROUP BY gas, site, stretch
"""
