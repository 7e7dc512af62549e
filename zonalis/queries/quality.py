"""Pre-release data quality checks for the sources and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonalis.operators import coverage, routing, validation
from zonalis.plans import means
from zonalis.queries import SETTINGS
from zonalis.queries import sql_terms as sql
from zonalis.scale.scratch import new_scratch_path
from zonalis.sources.network import Network
from zonalis.sources.tables import StoredTable


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the long source's invalid rows with failure reasons, and count failures per gas."""
    network = Network(spark, data_dir)
    invalid_df = validation.offending_rows(
        network["obs_long"], network["sites"], SETTINGS
    )
    table = StoredTable(spark, new_scratch_path(spark, "offending-rows")).replace(
        invalid_df
    )
    return validation.count_faults(network["obs_long"], table.read())


VALIDATE_OBSERVATIONS_SQL = f"""
WITH conflicts AS (
    SELECT gas FROM obs_long WHERE isfinite(mf)
    GROUP BY gas, site, date HAVING count(DISTINCT mf) > 1)
SELECT gas, count(*) AS n_rows,
       count(*) - count({sql.finite_or_null("mf")}) AS missing_mf,
       count(*) - count({sql.finite_or_null("o.lat")}) AS missing_lat,
       count(*) - count(s.site) AS unknown_site,
       count(*) FILTER (isfinite(o.lat) AND isfinite(s.lat) AND o.lat <> s.lat) AS lat_mismatch,
       count(*) FILTER (date > {sql.AS_OF}) AS future_rows,
       count(*) - count(DISTINCT (o.site, date)) AS surplus_rows,
       (SELECT count(*) FROM conflicts c WHERE c.gas = o.gas) AS conflicting_keys,
       surplus_rows = 0 AS keys_unique
FROM obs_long o LEFT JOIN sites s ON s.site = o.site GROUP BY gas
"""


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station list and latitude rule errors that would drop stations or null a gas's means."""
    network = Network(spark, data_dir)
    return validation.rule_problems(
        network.rules, network["sites"], network["gas_catalog"]
    )


_GAS_SITE_PAIRS = sql.with_site_rules("(SELECT gas, site, lat FROM gas_catalog, sites)")

VALIDATE_RULES_SQL = f"""
WITH listed AS (
    SELECT * FROM (SELECT gas, unnest(sites) AS site FROM site_rules) WHERE site IS NOT NULL)
SELECT 'unknown_site' AS problem, gas, site AS subject
FROM (SELECT * FROM listed UNION SELECT gas, site FROM lat_overrides) ANTI JOIN sites USING (site)
UNION
SELECT 'repeated_site', gas, site FROM listed GROUP BY ALL HAVING count(*) > 1
UNION
SELECT 'unlisted_gas', gas, NULL
FROM (SELECT gas FROM site_rules UNION SELECT gas FROM lat_overrides)
ANTI JOIN gas_catalog USING (gas) WHERE gas IS NOT NULL
UNION
SELECT 'idle_override', gas, site FROM lat_overrides o
WHERE gas IS NOT NULL AND NOT {sql.is_background("o.gas", "o.site")}
UNION
SELECT 'uncovered_band', * FROM (
    SELECT gas, band FROM gas_catalog, {sql.BAND_NAMES}
    EXCEPT SELECT gas, band FROM {_GAS_SITE_PAIRS} WHERE is_background AND weight IS NOT NULL)
"""


def wide_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric, null, unparseable and interpolatable cells in each wide series."""
    return validation.audit_wide_cells(Network(spark, data_dir)["obs_wide"])


WIDE_CELL_AUDIT_SQL = f"""
WITH marked AS (
    SELECT *, mf IS NULL AND t0 IS NOT NULL AND t1 IS NOT NULL AS is_fillable,
           count(*) OVER (PARTITION BY gas, site, t0, t1) AS gap
    FROM {sql.with_interpolation_bounds(sql.MEASURED_CELLS)})
SELECT gas, site, count(mf) AS n_numbers, count(*) - count(mf_text) AS n_null,
       count(mf_text) - count(mf) AS n_junk, min(t0) AS first_date, max(t1) AS last_date,
       count(*) FILTER (is_fillable) AS n_fillable,
       coalesce(max(gap) FILTER (is_fillable), 0) AS longest_gap
FROM marked GROUP BY ALL
"""


def missing_gases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog gases absent from their configured source, with the other source's row count."""
    network = Network(spark, data_dir)
    return routing.find_missing_gases(
        network["obs_long"], network["obs_wide"], network["gas_catalog"]
    )


MISSING_GASES_SQL = f"""
WITH delivered AS (
    SELECT gas, 'msd' AS program FROM obs_long UNION ALL SELECT gas, 'combined' FROM obs_wide)
SELECT *, (SELECT count(*) FROM delivered d WHERE d.gas = c.gas) AS other_source_rows
FROM {sql.CATALOG} c ANTI JOIN delivered USING (gas, program)
"""


def site_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each gas's background stations with their assigned latitude, band and weight."""
    network = Network(spark, data_dir)
    return coverage.site_weights(network["obs_long"], network.rules)


SITE_WEIGHTS_SQL = f"""
SELECT gas, site, {sql.finite_or_null("lat")} AS lat, weight_lat, rule_lat IS NOT NULL AS overridden, band,
       weight, count(*) AS n_rows, count({sql.finite_or_null("mf")}) AS n_values,
       min(date) AS first_date, max(date) AS last_date
FROM {sql.with_site_rules("obs_long")} WHERE is_background GROUP BY ALL
"""


def blank_year_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing band-months that cause null annual means, with non-reporting stations."""
    return coverage.find_missing_band_months(
        means.contributing_through_end_year(Network(spark, data_dir), SETTINGS)
    )


BLANK_YEAR_CAUSES_SQL = f"""
WITH counted AS {sql.LONG_VALUES},
spans AS (SELECT gas, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
          FROM counted GROUP BY gas),
blanks AS (SELECT gas, band, date FROM spans, {sql.BAND_NAMES}
           EXCEPT SELECT gas, band, date FROM counted),
records AS (SELECT gas, band, site, min(date) AS since, max(date) AS until
            FROM counted GROUP BY ALL)
SELECT b.*, coalesce(list(site ORDER BY site) FILTER (site IS NOT NULL), []) AS silent_sites
FROM blanks b LEFT JOIN records r
  ON r.gas = b.gas AND r.band = b.band AND since < date AND date < until
GROUP BY ALL
"""


def source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the long and wide sources where they overlap to detect calibration offsets."""
    network = Network(spark, data_dir)
    return validation.compare_sources(network["obs_long"], network["obs_wide"])


SOURCE_COMPARISON_SQL = f"""
SELECT gas, site, count(*)::INT AS months, avg(l.mf) AS long_mean, avg(w.mf) AS wide_mean,
       wide_mean / nullif(long_mean, 0) AS ratio, sqrt(avg((w.mf - l.mf) ^ 2)) AS rms_diff,
       max(abs(w.mf - l.mf)) AS max_abs_diff
FROM {sql.monthly_series_means()} l JOIN {sql.WIDE_CELLS} w USING (gas, site, date)
WHERE w.mf IS NOT NULL GROUP BY gas, site
"""


def supplied_summary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the supplier's global means with those recomputed from its station data."""
    network = Network(spark, data_dir)
    return validation.audit_supplied_summary(
        network["obs_wide"], network["sites"], network.rules
    )


SUPPLIED_SUMMARY_AUDIT_SQL = f"""
SELECT gas, year(date)::INT AS year, count(*)::INT AS months, avg(supplied) AS supplied_mean,
       avg(global_mean) AS computed_mean, max(abs(supplied - global_mean)) AS max_abs_diff
FROM {sql.monthly(sql.background(sql.with_latitude(sql.interpolate_gaps(sql.WIDE_CELLS))))}
JOIN (SELECT gas, date, {sql.number("w.global")} AS supplied FROM obs_wide w) USING (gas, date)
WHERE supplied + global_mean IS NOT NULL GROUP BY ALL
"""
