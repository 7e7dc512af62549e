"""Queries for monthly and annual means and the underlying station observations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from zonalis.operators import annual, bands, routing, splice, wide
from zonalis.plans import means
from zonalis.queries import DEFAULT_GAS, SETTINGS
from zonalis.queries import sql_terms as sql
from zonalis.scale.scratch import new_scratch_path
from zonalis.sources.network import Network, create_small_table
from zonalis.sources.tables import StoredTable


def annual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute band and global annual means per catalog gas, for calendar and July-June years."""
    return means.catalog_annual_means(Network(spark, data_dir), SETTINGS)


ANNUAL_MEANS_SQL = f"SELECT * FROM {sql.CATALOG_ANNUAL_MEANS}"


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute area-weighted monthly band and global means per catalog gas, including forecasts."""
    return means.catalog_monthly_means(Network(spark, data_dir), SETTINGS)


MONTHLY_MEANS_SQL = f"SELECT * EXCLUDE (n_rows) FROM {sql.CATALOG_MONTHLY_MEANS}"


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the months with data per band and annual window, and flag complete years."""
    return annual.month_coverage(
        means.catalog_months(Network(spark, data_dir), SETTINGS)
    )


_MONTH_COUNTS = f"""
    count(hn)::INT AS hn_months, count(ln)::INT AS ln_months, count(ls)::INT AS ls_months,
    count(hs)::INT AS hs_months, count(global_mean)::INT AS global_months,
    {sql.IS_COMPLETE} AS complete"""

MONTH_COVERAGE_SQL = (
    f"SELECT * FROM {sql.annual(sql.CATALOG_MONTHLY_MEANS, _MONTH_COUNTS)}"
)


def running_annual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means over complete 12-month windows to remove the seasonal cycle."""
    return annual.rolling_annual_means(
        means.catalog_months(Network(spark, data_dir), SETTINGS)
    )


RUNNING_ANNUAL_MEANS_SQL = f"""
WITH months AS {sql.settled(sql.CATALOG_MONTHLY_MEANS)}
SELECT gas, start_date, {sql.AVERAGES}
FROM (SELECT gas, date AS start_date FROM months) JOIN months USING (gas)
WHERE date_diff('month', start_date, date) BETWEEN 0 AND 11
GROUP BY ALL HAVING count(global_mean) = 12
"""


def unlisted_gas_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual means for gases not in the catalog, which fall back to the long source."""
    network = Network(spark, data_dir)
    unlisted_df = routing.exclude_catalog_gases(
        network["obs_long"], network["gas_catalog"]
    )
    return means.annual_means(unlisted_df, network.rules, SETTINGS)


_UNLISTED_GAS_ROWS = "(SELECT * FROM obs_long ANTI JOIN gas_catalog USING (gas))"

UNLISTED_GAS_MEANS_SQL = (
    f"SELECT * FROM {sql.annual(sql.monthly(sql.background(_UNLISTED_GAS_ROWS)))}"
)


def single_gas_means(
    spark: SparkSession,
    data_dir: str,
    gas: str = DEFAULT_GAS,
    end_year: int | None = 2023,
) -> DataFrame:
    """Compute one gas's annual means for both periods through ``end_year``, without publishing."""
    settings = replace(SETTINGS, end_year=end_year)
    return means.gas_means(Network(spark, data_dir), gas, settings).annual


_DEFAULT_GAS_VALUES = f"""(
    SELECT gas, site, date, mf, lat FROM {sql.prepared()} WHERE gas = '{DEFAULT_GAS}'
    UNION ALL SELECT gas, site, date, mf, lat FROM {_UNLISTED_GAS_ROWS} WHERE gas = '{DEFAULT_GAS}')"""

SINGLE_GAS_MEANS_SQL = f"""
SELECT gas, period, year,
       CASE period WHEN 'jul' THEN make_date(year, 1, 1) ELSE make_date(year - 1, 7, 1) END
       AS start_date, {sql.MEAN_COLUMN_LIST}
FROM {sql.annual(sql.monthly(sql.background(_DEFAULT_GAS_VALUES)), kept="year(date) <= 2023")}
"""


def band_means_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly band means with row and site counts, including non-background stations."""
    all_sites_rule_df = create_small_table(spark, "site_rules", [(None, None)])
    network = Network(spark, data_dir, site_rules=all_sites_rule_df)
    return bands.band_means_with_counts(
        bands.contributing_values(network["obs_long"], network.rules)
    )


BAND_MEANS_ALL_SITES_SQL = f"""
SELECT gas, date, band, sum(mf * weight) / sum(weight) AS mean, sum(weight) AS weight_sum,
       count(*) AS n_rows, count(DISTINCT site) AS n_sites
FROM {sql.with_site_rules("obs_long")} WHERE isfinite(mf) AND weight IS NOT NULL GROUP BY ALL
"""


def prepare_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned long-format table, partitioned by gas, using each gas's configured source."""
    table = StoredTable(
        spark, new_scratch_path(spark, "observations"), partition_by=["gas"]
    )
    return table.replace(means.catalog_observations(Network(spark, data_dir))).read()


PREPARE_OBSERVATIONS_SQL = f"SELECT * FROM {sql.prepared()}"


def splice_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and store both programs' series per gas, on the long source's calibration scale."""
    network = Network(spark, data_dir)
    spliced_df = splice.splice_sources(
        network["obs_long"], network["obs_wide"], network["sites"]
    )
    table = StoredTable(spark, new_scratch_path(spark, "spliced"), partition_by=["gas"])
    return table.replace(spliced_df).read()


SPLICE_SOURCES_SQL = f"""
WITH paired AS (
    SELECT gas, site, date, l.mf AS long_mf, w.mf AS wide_mf,
           CASE WHEN l.mf > 0 AND w.mf > 0 THEN l.mf / w.mf END AS ratio
    FROM {sql.monthly_series_means()} l
    FULL JOIN (SELECT * FROM {sql.WIDE_CELLS} WHERE mf IS NOT NULL) w USING (gas, site, date)),
scales AS (
    SELECT gas, coalesce(median(ratio), 1) AS scale, count(ratio) AS n_overlap
    FROM paired GROUP BY gas)
SELECT gas, site, date, coalesce(long_mf, wide_mf * scale) AS mf, lat,
       CASE WHEN long_mf IS NULL THEN 'combined' ELSE 'msd' END AS program, scale, n_overlap
FROM {sql.with_latitude("paired")} JOIN scales USING (gas)
"""


def normalize_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide source into typed long-format rows with station latitudes."""
    network = Network(spark, data_dir)
    return wide.normalize_wide(network["obs_wide"], network["sites"])


NORMALIZE_WIDE_SQL = (
    f"SELECT gas, site, date, mf, sd, lat FROM {sql.with_latitude(sql.MEASURED_CELLS)}"
)


def order_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide source in long format, sorted and numbered per gas by date and station."""
    table = StoredTable(
        spark, new_scratch_path(spark, "ordered"), sort_by=["gas", "position"]
    )
    return table.replace(
        wide.order_observations(Network(spark, data_dir)["obs_wide"])
    ).read()


ORDER_OBSERVATIONS_SQL = f"""
SELECT gas, row_number() OVER (PARTITION BY gas ORDER BY date, site) - 1 AS position, date, site, mf
FROM {sql.MEASURED_CELLS}
"""
