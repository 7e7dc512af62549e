"""Queries on individual flask and in situ samples, including their monthly aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonalis.operators import baseline, samples, sketches
from zonalis.plans import means
from zonalis.queries import SETTINGS
from zonalis.queries import sql_terms as sql
from zonalis.scale.scratch import new_scratch_path
from zonalis.sources.network import Network
from zonalis.sources.tables import StoredTable


def samples_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly station means of the usable samples in the long source's format."""
    network = Network(spark, data_dir)
    monthly_df = samples.samples_to_monthly(network["air_samples"], network["sites"])
    return (
        StoredTable(spark, new_scratch_path(spark, "station-months"))
        .replace(monthly_df)
        .read()
    )


_STATION_MONTHS = sql.with_latitude(f"""(
    SELECT gas, site, date_trunc('month', sampled_at)::DATE AS date,
           avg(mf) AS mf, stddev_samp(mf) AS sd, count(*)::INT AS n
    FROM {sql.USABLE_SAMPLES} GROUP BY ALL)""")

SAMPLES_TO_MONTHLY_SQL = (
    f"SELECT gas, site, date, mf, sd, lat, n FROM {_STATION_MONTHS}"
)


def annual_means_from_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store band and global annual means computed directly from individual samples."""
    annual_df = means.annual_means_from_samples(Network(spark, data_dir), SETTINGS)
    return (
        StoredTable(spark, new_scratch_path(spark, "annual")).replace(annual_df).read()
    )


ANNUAL_MEANS_FROM_SAMPLES_SQL = f"""
SELECT * FROM {sql.windows(sql.monthly(sql.filter_contributing(_STATION_MONTHS)))}
"""


def flask_pair_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each flask pair and flag whether the flasks agree within 1%."""
    return samples.flask_pair_means(Network(spark, data_dir)["air_samples"])


FLASK_PAIR_MEANS_SQL = f"""
SELECT gas, site, pair_id, min(sampled_at) AS sampled_at, count(*)::INT AS n_flasks, avg(mf) AS mf,
       max(mf) - min(mf) AS spread,
       CASE WHEN count(*) > 1 THEN max(mf) - min(mf) <= 0.01 * abs(avg(mf)) END AS agrees
FROM {sql.USABLE_SAMPLES} WHERE kind = 'flask' AND pair_id IS NOT NULL GROUP BY gas, site, pair_id
"""


def flask_insitu_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each flask to the nearest in situ reading within two hours, to compare the methods."""
    return samples.match_flasks_to_insitu(Network(spark, data_dir)["air_samples"])


FLASK_INSITU_MATCH_SQL = f"""
WITH usable AS (SELECT *, epoch_us(sampled_at) AS micros FROM {sql.USABLE_SAMPLES})
SELECT f.sample_id, f.gas, f.site, f.mf AS flask_mf, i.sample_id AS insitu_id, i.mf AS insitu_mf,
       (i.micros - f.micros) / 1e6 AS offset_seconds
FROM (SELECT * FROM usable WHERE kind = 'flask') f
LEFT JOIN (SELECT * FROM usable WHERE kind = 'insitu') i
  ON i.gas = f.gas AND i.site = f.site
 AND i.micros BETWEEN f.micros - 7200000000 AND f.micros + 7200000000
QUALIFY row_number() OVER (
    PARTITION BY f.sample_id ORDER BY abs(i.micros - f.micros), i.micros, i.sample_id) = 1
"""


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station-month's clean-air baseline by iteratively sigma-clipping high values."""
    return baseline.sigma_clipped_baseline(Network(spark, data_dir)["air_samples"])


CLIPPED_BASELINE_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT gas, site, date_trunc('month', sampled_at)::DATE AS date, count(*) AS n, 0 AS done,
           list(mf) AS kept
    FROM {sql.DEDUPLICATED_SAMPLES}
    WHERE kind = 'insitu' AND isfinite(mf) AND flag IS DISTINCT FROM 'reject' GROUP BY 1, 2, 3
    UNION ALL
    SELECT gas, site, date, n, done + 1, [v FOR v IN kept IF v <= ceiling]
    FROM (SELECT *, list_avg(kept) + 2 * list_stddev_samp(kept) + 1e-9 AS ceiling FROM passes)
    WHERE list_max(kept) > ceiling)
SELECT gas, site, date, n, min(len(kept)) AS n_kept, max(done) AS rounds,
       arg_max(list_avg(kept), done) AS baseline
FROM passes GROUP BY ALL
"""


def approx_band_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yearly percentiles of individual samples by gas and band."""
    network = Network(spark, data_dir)
    return sketches.approx_band_quantiles(network["air_samples"], network["sites"])
