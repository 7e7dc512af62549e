"""Sensitivity of the annual means to individual stations, rules and measurement noise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonalis.operators import sensitivity
from zonalis.plans import means
from zonalis.queries import SETTINGS
from zonalis.queries import sql_terms as sql
from zonalis.sources.network import Network

BAND_EDGES = (20, 25, 30, 35, 40, 45)


def leave_one_site_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute global annual means without each station, flagging years that become incomplete."""
    return sensitivity.leave_one_site_out(
        means.contributing_through_end_year(Network(spark, data_dir), SETTINGS)
    )


_LEAVE_ONE_OUT_ROWS = """(
    SELECT e.site AS left_out, c.* FROM entered e
    JOIN counted c ON c.gas = e.gas AND year(c.date) = e.year AND c.site <> e.site)"""

LEAVE_ONE_SITE_OUT_SQL = f"""
WITH counted AS {sql.LONG_VALUES},
entered AS (SELECT gas, year(date)::INT AS year, site, count(DISTINCT date)::INT AS months
            FROM counted GROUP BY ALL)
SELECT e.*, whole.global_mean, rest.global_mean AS mean_without, mean_without IS NULL AS critical
FROM entered e JOIN {sql.complete_years(sql.monthly("counted"))} whole USING (gas, year)
LEFT JOIN {sql.complete_years(sql.monthly(_LEAVE_ONE_OUT_ROWS, "gas, left_out"), "gas, left_out")} rest
  ON rest.gas = e.gas AND rest.year = e.year AND rest.left_out = e.site
"""


def band_edge_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-year means for several boundaries between low- and high-latitude bands."""
    contributing_df = means.contributing_through_end_year(
        Network(spark, data_dir), SETTINGS
    )
    return sensitivity.sweep_band_edges(contributing_df, BAND_EDGES)


_ROWS_BY_BAND_EDGE = f"""(
    SELECT * REPLACE ({sql.band("weight_lat", "phi")} AS band)
    FROM {sql.LONG_VALUES}, (SELECT unnest({list(BAND_EDGES)}) AS phi))"""

BAND_EDGE_SWEEP_SQL = f"""
SELECT * FROM {sql.complete_years(sql.monthly(_ROWS_BY_BAND_EDGE, "gas, phi"), "gas, phi")}
"""


def rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how station lists, latitude rules and area weights each affect the global means."""
    network = Network(spark, data_dir)
    return sensitivity.rule_sensitivity(network["obs_long"], network.rules, SETTINGS)


def _variant_sql(
    alias: str, predicate: str, lat: str = "weight_lat", weight: str = "weight"
) -> str:
    rows_sql = f"""(
        SELECT gas, date, mf, {sql.band(lat)} AS band, {weight} AS weight
        FROM ruled o WHERE isfinite(mf) AND isfinite({lat}) AND {predicate})"""
    return f"(SELECT gas, year, global_mean AS {alias} FROM {sql.complete_years(sql.monthly(rows_sql))})"


RULE_SENSITIVITY_SQL = f"""
WITH ruled AS {sql.with_site_rules("obs_long")}
SELECT * FROM {_variant_sql("standard_mean", "is_background")}
FULL JOIN {_variant_sql("all_sites_mean", "true")} USING (gas, year)
FULL JOIN {_variant_sql("default_list_mean", sql.is_background("'*'", "o.site"))} USING (gas, year)
FULL JOIN {_variant_sql("true_latitude_mean", "is_background", "lat", "cos(radians(lat))")}
     USING (gas, year)
FULL JOIN {_variant_sql("unweighted_mean", "is_background", weight="1")} USING (gas, year)
"""


def annual_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the stations' reported standard deviations to each global annual mean."""
    network = Network(spark, data_dir)
    return sensitivity.annual_uncertainty(network["obs_long"], network.rules, SETTINGS)


ANNUAL_UNCERTAINTY_SQL = f"""
WITH usual AS (SELECT gas, site, avg(sd) AS usual_sd FROM obs_long WHERE isfinite(sd) GROUP BY ALL),
band_months AS (
    SELECT gas, date, band, count(*) AS n, count(*) - count({sql.finite_or_null("sd")}) AS imputed,
           sum((weight * coalesce({sql.finite_or_null("sd")}, usual_sd, 0)) ^ 2) / sum(weight) ^ 2 AS spread
    FROM {sql.LONG_VALUES} LEFT JOIN usual USING (gas, site) GROUP BY ALL)
SELECT y.gas, year, global_mean, sqrt(sum(spread)) / 48 AS global_sd,
       sum(n)::BIGINT AS n_rows, sum(imputed)::BIGINT AS n_imputed
FROM {sql.complete_years(sql.monthly(sql.LONG_VALUES))} y
JOIN band_months b ON b.gas = y.gas AND year(b.date) = y.year GROUP BY ALL
"""
