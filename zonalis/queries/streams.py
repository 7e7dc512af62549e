"""Backfills that replay a stored table through each streaming job in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonalis.queries import SETTINGS
from zonalis.queries import sql_terms as sql
from zonalis.queries.downloads import PARSED_DOWNLOADS_SQL
from zonalis.scale.scratch import new_scratch_path
from zonalis.sources.network import Network
from zonalis.streaming import means, records, samples
from zonalis.streaming.feeds import replay


def stream_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain station values from each gas's latest readable download as files arrive."""
    stream, work_dir = _prepare_backfill(Network(spark, data_dir), "source_files")
    values = records.maintain_current_downloads(stream, work_dir).read()
    return values.select(
        "file_id", "line_no", "site", "gas", "program", "date", "mf", "sd"
    )


STREAM_SOURCE_FILES_SQL = f"""{PARSED_DOWNLOADS_SQL}
SELECT file_id, line_no, site, gas, program, date, mf, sd
FROM loaded SEMI JOIN newest USING (file_id)
"""


def stream_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly band and global means as station values arrive."""
    network = Network(spark, data_dir)
    stream, work_dir = _prepare_backfill(network, "obs_long")
    return means.maintain_monthly_means(
        stream, network.rules, work_dir, SETTINGS
    ).read()


_LONG_MONTHLY_MEANS = sql.monthly(sql.filter_contributing("obs_long"))

STREAM_MONTHLY_MEANS_SQL = f"SELECT * FROM {_LONG_MONTHLY_MEANS}"


def stream_annual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit annual means once all 12 months are present, and update them on late data."""
    network = Network(spark, data_dir)
    stream, work_dir = _prepare_backfill(network, "obs_long")
    return means.maintain_annual_means(stream, network.rules, work_dir, SETTINGS).read()


_BAND_MONTHS = "(count(hn) + count(ln) + count(ls) + count(hs))::INT AS band_months"

STREAM_ANNUAL_MEANS_SQL = f"""
SELECT * FROM {sql.windows(_LONG_MONTHLY_MEANS, f"{sql.STRICT_AVERAGES}, {_BAND_MONTHS}")}
"""


def stream_apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each revised month's latest state, handling duplicate and out-of-order events."""
    stream, work_dir = _prepare_backfill(Network(spark, data_dir), "obs_revisions")
    return records.maintain_revised_months(stream, work_dir).read()


_LIVE_VALUES = ", ".join(
    f"CASE WHEN op <> 'delete' THEN {sql.finite_or_null(name)} END AS {name}"
    for name in ("mf", "sd", "lat")
)

STREAM_APPLY_REVISIONS_SQL = f"""
SELECT gas, site, date, revision_id, issued_at, op = 'delete' AS is_deleted, {_LIVE_VALUES},
       n_revisions
FROM {sql.latest_revisions()}
JOIN (SELECT gas, site, date, count(DISTINCT revision_id) AS n_revisions
      FROM obs_revisions GROUP BY ALL) USING (gas, site, date)
"""


def stream_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each gap in the wide source as soon as its closing value arrives."""
    stream, work_dir = _prepare_backfill(Network(spark, data_dir), "obs_wide")
    return records.maintain_fills(stream, work_dir).read()


STREAM_INTERPOLATE_SQL = f"""
SELECT gas, site, date, v0 + (v1 - v0) * (date - t0) / (t1 - t0) AS mf,
       t0 AS before_date, t1 AS after_date
FROM {sql.with_interpolation_bounds(sql.WIDE_CELLS)} WHERE t0 < date AND date < t1
"""


def stream_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated hourly readings into daily station statistics."""
    stream, work_dir = _prepare_backfill(Network(spark, data_dir), "air_samples")
    return samples.maintain_daily_means(stream, work_dir).read()


STREAM_DAILY_MEANS_SQL = f"""
SELECT gas, site, sampled_at::DATE AS day, count(*) AS n,
       avg(mf) AS mean_mf, min(mf) AS min_mf, max(mf) AS max_mf
FROM {sql.USABLE_SAMPLES} WHERE kind = 'insitu' GROUP BY ALL
"""


def stream_instrument_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize in situ samples into continuous instrument runs."""
    stream, work_dir = _prepare_backfill(Network(spark, data_dir), "air_samples")
    return samples.maintain_instrument_runs(stream, work_dir).read()


STREAM_INSTRUMENT_RUNS_SQL = f"""
WITH paused AS (
    SELECT *, sampled_at > lag(sampled_at) OVER (PARTITION BY gas, site ORDER BY sampled_at)
                           + INTERVAL 150 MINUTE AS starts_run
    FROM {sql.DEDUPLICATED_SAMPLES} WHERE kind = 'insitu'),
numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY gas, site ORDER BY sampled_at) AS run
    FROM paused)
SELECT gas, site, min(sampled_at) AS started_at, max(sampled_at) AS ended_at,
       count(*) AS n_samples, count(*) FILTER ({sql.IS_USABLE}) AS n_usable
FROM numbered GROUP BY gas, site, run
"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per sample that exceeds a threshold based on its station's recent history."""
    network = Network(spark, data_dir)
    stream, work_dir = _prepare_backfill(network, "air_samples")
    return samples.raise_spike_alerts(stream, network["obs_long"], work_dir).read()


STREAM_SPIKE_ALERTS_SQL = f"""
SELECT sample_id, gas, site, sampled_at, s.mf,
       greatest(avg(h.mf), min(h.mf)) + 3 * stddev_samp(h.mf) AS threshold
FROM {sql.DEDUPLICATED_SAMPLES} s JOIN {sql.monthly_series_means()} h USING (gas, site)
WHERE isfinite(s.mf) AND year(sampled_at) * 12 + month(sampled_at) - 1 - h.month BETWEEN 1 AND 12
GROUP BY sample_id, gas, site, sampled_at, s.mf HAVING count(*) >= 6 AND s.mf > threshold
"""


def _prepare_backfill(network: Network, table_name: str) -> tuple[DataFrame, str]:
    """Return the table as a stream, and a new working directory for the job that reads it."""
    work_dir = new_scratch_path(network.spark, "stream")
    return replay(table_name, network[table_name], f"{work_dir}/feed"), work_dir
