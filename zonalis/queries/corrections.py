"""Queries that merge and audit late-arriving corrections and measure their impact on the means."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from zonalis.operators import revisions
from zonalis.plans import corrections
from zonalis.queries import SETTINGS
from zonalis.queries import sql_terms as sql
from zonalis.scale.scratch import new_scratch_path
from zonalis.sources.network import Network
from zonalis.sources.tables import StoredTable

MID_YEAR_UPDATE = date(2025, 6, 1)
VINTAGE_DATES = (
    date(2025, 1, 1),
    date(2025, 4, 1),
    date(2025, 7, 1),
    date(2025, 10, 1),
)


def merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the long source, merge all corrections into it and read it back."""
    network = Network(spark, data_dir)
    table = corrections.ObservationTable(spark, new_scratch_path(spark, "observations"))
    return table.load(network["obs_long"]).merge(network["obs_revisions"]).read()


MERGE_REVISIONS_SQL = f"""
SELECT gas, site, date, {sql.FINITE_VALUES}, n, revision_id FROM {sql.corrected()}
"""


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the SCD Type 2 history of every corrected month, with each version's previous value."""
    network = Network(spark, data_dir)
    history = revisions.build_revision_history(
        network["obs_long"], network["obs_revisions"]
    )
    return (
        StoredTable(spark, new_scratch_path(spark, "history")).replace(history).read()
    )


REVISION_HISTORY_SQL = f"""
WITH versions AS (
    SELECT DISTINCT revision_id, gas, site, date, op, issued_at,
           CASE WHEN op <> 'delete' AND isfinite(mf) THEN mf END AS mf
    FROM obs_revisions)
SELECT revision_id, gas, site, date, row_number() OVER issue::INT AS version, op, v.mf,
       lag(v.mf, 1, original.mf) OVER issue AS previous_mf, issued_at AS valid_from,
       lead(issued_at) OVER issue AS valid_to, valid_to IS NULL AS is_current
FROM versions v LEFT JOIN {sql.monthly_series_means()} original USING (gas, site, date)
WINDOW issue AS (PARTITION BY gas, site, date ORDER BY issued_at, revision_id)
"""


def incremental_annual_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the uncorrected annual means, then incrementally apply two batches of corrections."""
    network = Network(spark, data_dir)
    revisions_df = network["obs_revisions"]
    is_first_batch = f"date(received_at) < DATE '{MID_YEAR_UPDATE}'"
    means = corrections.IncrementalAnnualMeans(
        network, new_scratch_path(spark, "annual"), SETTINGS
    )
    means.initialize()
    means.apply("first_half", revisions_df.filter(is_first_batch))
    means.apply("second_half", revisions_df.filter(f"NOT {is_first_batch}"))
    return means.read()


_CORRECTED_WINDOWS = sql.windows(sql.monthly(sql.filter_contributing(sql.corrected())))

INCREMENTAL_ANNUAL_UPDATE_SQL = f"SELECT * FROM {_CORRECTED_WINDOWS}"


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global annual means that the corrections would add, remove or change."""
    return corrections.diff_releases(Network(spark, data_dir), SETTINGS)


RELEASE_DIFF_SQL = f"""
SELECT gas, period, year,
       CASE WHEN o.global_mean IS NULL AND n.global_mean IS NOT NULL THEN 'gained'
            WHEN n.global_mean IS NULL AND o.global_mean IS NOT NULL THEN 'lost'
            WHEN abs(n.global_mean - o.global_mean) > 0.0005 THEN 'changed' END AS change,
       o.global_mean AS old_mean, n.global_mean AS new_mean
FROM {sql.windows(sql.monthly(sql.LONG_VALUES))} o
FULL JOIN {_CORRECTED_WINDOWS} n USING (gas, period, year) WHERE change IS NOT NULL
"""


def annual_mean_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global annual means as of the start of each quarter."""
    return corrections.annual_mean_vintages(
        Network(spark, data_dir), VINTAGE_DATES, SETTINGS
    )


def _vintage_sql(day: date) -> str:
    monthly_sql = sql.monthly(
        sql.filter_contributing(sql.corrected(f"received_at < DATE '{day}'"))
    )
    annual_sql = sql.complete_years(monthly_sql)
    return f"SELECT gas, DATE '{day}' AS known_at, year, global_mean FROM {annual_sql}"


ANNUAL_MEAN_VINTAGES_SQL = " UNION ALL ".join(map(_vintage_sql, VINTAGE_DATES))
