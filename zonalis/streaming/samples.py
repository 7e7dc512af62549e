"""Compute daily statistics, instrument runs and spike alerts from a stream of samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalis.functions.months import EPOCH, month_date, month_number, seconds_between
from zonalis.operators.samples import (
    IS_IN_SITU,
    IS_USABLE,
    usable_samples,
    deduplicate_samples,
)
from zonalis.operators.series import drop_missing, pack_series_years
from zonalis.scale.joins import join_skewed
from zonalis.scale.packing import unpack_years
from zonalis.scale.scratch import checkpoint
from zonalis.sources.schemas import SERIES_KEY
from zonalis.sources.tables import StoredTable, build_partition_expr
from zonalis.streaming.sinks import handle_each_batch, upsert_each_batch

# Lookback window for spike detection, excluding the sample's own month. At least half of these
# months must have a value.
HISTORY_MONTHS = 12

_YEAR_START = "make_date(year, 1, 1)"
_RUN_COLUMNS = (*SERIES_KEY, "started_at", "ended_at", "n_samples", "n_usable")


def maintain_daily_means(samples_df: DataFrame, folder: str) -> StoredTable:
    """Upsert the daily count, mean, min and max of usable in situ samples into ``folder/daily``."""
    daily_df = (
        usable_samples(samples_df.filter(IS_IN_SITU))
        .groupBy(*SERIES_KEY, F.expr("date(sampled_at) AS day"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(mf) AS mean_mf"),
            F.expr("min(mf) AS min_mf"),
            F.expr("max(mf) AS max_mf"),
        )
    )
    return upsert_each_batch(daily_df, folder, "daily", [*SERIES_KEY, "day"])


def maintain_instrument_runs(
    samples_df: DataFrame, folder: str, max_gap_minutes: int = 150
) -> StoredTable:
    """Sessionize in situ samples into ``folder/runs``, splitting at gaps over ``max_gap_minutes``.

    Spark's session windows require a watermark, past which a late sample could no longer merge two
    runs. Instead, each batch is merged with the stored runs, and superseded runs are deleted.
    """
    spark = samples_df.sparkSession
    keys = [*SERIES_KEY, "started_at"]
    runs_table = StoredTable(
        spark, f"{folder}/runs", keys, section=build_partition_expr(spark, SERIES_KEY)
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        partial_runs_df = _aggregate_partial_runs(batch_df, max_gap_minutes).withColumn(
            "is_new", F.lit(True)
        )
        if runs_table.exists():
            series_df = batch_df.select(*SERIES_KEY).distinct()
            stored_df = join_skewed(
                runs_table.read(near=series_df), series_df, SERIES_KEY, "left_semi"
            )
            partial_runs_df = partial_runs_df.unionByName(
                stored_df.withColumn("is_new", F.lit(False))
            )
        merged_df = checkpoint(
            _merge_runs(partial_runs_df, max_gap_minutes).filter("is_new")
        )
        superseded_df = merged_df.selectExpr(
            *SERIES_KEY, "explode(stored_starts) AS started_at"
        )
        runs_table.upsert(merged_df.select(*_RUN_COLUMNS), batch, clear=superseded_df)

    handle_each_batch(
        deduplicate_samples(samples_df.filter(IS_IN_SITU), "flag"),
        folder,
        process_batch,
    )
    return runs_table


def raise_spike_alerts(
    samples_df: DataFrame,
    observations: DataFrame | None,
    folder: str,
    num_stddevs: float = 3.0,
) -> StoredTable:
    """Write samples that exceed their station's spike threshold to ``folder/alerts``.

    The threshold is the mean plus ``num_stddevs`` standard deviations of the monthly values in the
    lookback window. The query is stateless: it deduplicates against the existing alerts.

    The station years in ``observations`` are stored in ``folder/history``, so later runs need to
    pass only the years that have changed, or None.
    """
    spark = samples_df.sparkSession
    alerts_section, history_section = (
        build_partition_expr(spark, SERIES_KEY, date)
        for date in ("sampled_at", _YEAR_START)
    )
    alerts_table = StoredTable(
        spark, f"{folder}/alerts", ["sample_id"], section=alerts_section
    )
    history_table = StoredTable(
        spark, f"{folder}/history", [*SERIES_KEY, "year"], section=history_section
    )
    if observations is not None:
        history_table.upsert(pack_series_years(observations))

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        join_keys = [*SERIES_KEY, "sample_month"]
        thresholds_df = _compute_thresholds(
            batch_df.select(*join_keys).distinct(), history_table, num_stddevs
        )
        joined_df = join_skewed(batch_df, thresholds_df, join_keys, "inner")
        spikes_df = deduplicate_samples(joined_df.filter("mf > threshold"), "threshold")
        if alerts_table.exists():
            spikes_df = spikes_df.join(
                alerts_table.read(near=batch_df), "sample_id", "left_anti"
            )
        alerts_table.upsert(spikes_df, batch)

    sample_month = month_number("date(sampled_at)").alias("sample_month")
    stream_df = drop_missing(samples_df).select(
        "sample_id", *SERIES_KEY, "sampled_at", "mf", sample_month
    )
    handle_each_batch(stream_df, folder, process_batch)
    return alerts_table


def _compute_thresholds(
    keys_df: DataFrame, history_table: StoredTable, num_stddevs: float
) -> DataFrame:
    """Compute ``threshold`` for each ``(gas, site, sample_month)`` key that has enough history."""
    start_month = f"sample_month - {HISTORY_MONTHS}"
    end_month = "sample_month - 1"
    lookback_years = F.sequence(
        F.year(month_date(start_month)), F.year(month_date(end_month))
    )
    years_df = keys_df.withColumn("year", F.explode(lookback_years))
    # Floating-point rounding can put the mean of identical values slightly below their minimum.
    threshold_expr = f"greatest(avg(mf), min(mf)) + {num_stddevs} * stddev(mf)"
    return (
        unpack_years(
            years_df.join(history_table.read(near=years_df), [*SERIES_KEY, "year"])
        )
        .filter(f"month BETWEEN {start_month} AND {end_month}")
        .groupBy(*keys_df.columns)
        .agg(F.expr("count(mf) AS n"), F.expr(f"{threshold_expr} AS threshold"))
        .filter(f"n >= {HISTORY_MONTHS // 2}")
    )


def _aggregate_partial_runs(samples_df: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Pre-aggregate samples into time buckets of ``max_gap_minutes``, too short to span two runs."""
    epoch_seconds = seconds_between(EPOCH, "sampled_at")
    buckets_df = samples_df.groupBy(
        *SERIES_KEY, F.floor(epoch_seconds / (60 * max_gap_minutes))
    ).agg(
        F.expr("min(sampled_at) AS started_at"),
        F.expr("max(sampled_at) AS ended_at"),
        F.expr("count(*) AS n_samples"),
        F.expr(f"count_if({IS_USABLE}) AS n_usable"),
    )
    return buckets_df.select(*_RUN_COLUMNS)


def _merge_runs(partial_runs_df: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Merge partial runs that overlap or are at most ``max_gap_minutes`` apart.

    ``stored_starts`` lists the start times of the stored runs included in each merged run.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("started_at", "is_new")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = F.expr(
        f"count_if(started_at - busy_until > INTERVAL {max_gap_minutes} MINUTES)"
    )
    return (
        partial_runs_df.withColumn("busy_until", max_previous_end)
        .withColumn("run", gap_count.over(window))
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(n_samples) AS n_samples"),
            F.expr("sum(n_usable) AS n_usable"),
            F.expr("bool_or(is_new) AS is_new"),
            F.expr("collect_list(IF(is_new, NULL, started_at)) AS stored_starts"),
        )
    )
