"""Clean-air baselines per station month, computed by iterative one-sided sigma clipping.

Each round removes all readings above the mean plus two standard deviations of those remaining.
Only high outliers are clipped, so the retained readings are always a prefix of the sorted values.
"""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalis.functions.months import truncate_to_month
from zonalis.operators.samples import IS_IN_SITU, deduplicate_samples
from zonalis.operators.series import drop_missing
from zonalis.scale.joins import join_lookup
from zonalis.scale.scratch import materialize
from zonalis.sources.schemas import SERIES_MONTH_KEY

CLIP_SIGMAS = 2
CLIP_TOLERANCE = 1e-9

# Station months with more readings than this use distributed clipping instead of a single task.
MAX_TASK_READINGS = 200_000

_RESULT_COLUMNS = (*SERIES_MONTH_KEY, "n", "n_kept", "rounds", "baseline")


def sigma_clipped_baseline(
    samples: DataFrame, max_task_readings: int = MAX_TASK_READINGS
) -> DataFrame:
    """Return ``(gas, site, date, n, n_kept, rounds, baseline)`` from non-rejected in situ readings.

    The ``rounds`` column counts the clipping rounds that removed at least one reading.
    """
    accepted_df = drop_missing(
        samples.filter(f"{IS_IN_SITU} AND NOT flag <=> 'reject'")
    )
    dated_df = deduplicate_samples(accepted_df).withColumn(
        "date", truncate_to_month("sampled_at")
    )
    readings = materialize(dated_df.drop("sampled_at"))
    monthly_stats = readings.groupBy(*SERIES_MONTH_KEY).agg(
        F.expr("count(*) AS n"), F.expr("min(mf) AS lowest")
    )
    skewed_keys = monthly_stats.filter(F.col("n") > max_task_readings)
    if skewed_keys.isEmpty():
        return _clip_locally(readings)

    skewed_keys = materialize(skewed_keys)
    non_skewed_df, skewed_df = (
        join_lookup(readings, skewed_keys, SERIES_MONTH_KEY, how, spread_by="sample_id")
        for how in ("left_anti", "left_semi")
    )
    return _clip_locally(non_skewed_df).union(
        _clip_distributed(skewed_df, skewed_keys, max_task_readings)
    )


def _clip_locally(readings: DataFrame) -> DataFrame:
    """Compute cumulative statistics over the sorted readings, then clip in one descending pass."""
    by_value = Window.partitionBy(*SERIES_MONTH_KEY).orderBy("mf")
    prefix_stats = readings.withColumns(
        {
            "n_kept": F.count("*").over(by_value),
            "baseline": F.avg("mf").over(by_value),
            "sd": F.stddev_samp("mf").over(by_value),
        }
    )
    clipped_df = _apply_clip_rounds(prefix_stats.withColumns(_initial_clip_state()))
    return clipped_df.withColumn("n", F.expr("tops[0].n_kept")).select(*_RESULT_COLUMNS)


def _clip_distributed(
    readings: DataFrame, monthly_stats: DataFrame, partition_size: int
) -> DataFrame:
    """Range-partition the readings once, then clip each month one partition at a time, highest first.

    Sums over all lower partitions are precomputed, so an iteration reads only the partitions it clips.
    """
    n_partitions = monthly_stats.agg(F.ceil(F.sum("n") / partition_size)).first()[0]
    value_counts = readings.groupBy(*SERIES_MONTH_KEY, "mf").agg(
        F.count("*").alias("times")
    )
    # Subtract the monthly minimum so that identical readings have a variance of exactly zero.
    shifted_df = join_lookup(
        value_counts, monthly_stats, SERIES_MONTH_KEY, "inner", spread_by="mf"
    ).selectExpr(
        "*", "times * (mf - lowest) AS excess", "times * pow(mf - lowest, 2) AS squares"
    )
    repartitioned_df = shifted_df.repartitionByRange(
        n_partitions, *SERIES_MONTH_KEY, "mf"
    )
    indexed_df = materialize(
        repartitioned_df.withColumn("slice", F.spark_partition_id())
    )

    sum_cols = ("times", "excess", "squares")
    by_partition, by_value = (
        Window.partitionBy(*SERIES_MONTH_KEY).orderBy(c) for c in ("slice", "mf")
    )
    partition_stats = materialize(
        indexed_df.groupBy(*SERIES_MONTH_KEY, "slice")
        .agg(
            F.min("mf").alias("floor"), *(F.sum(name).alias(name) for name in sum_cols)
        )
        .withColumns(
            {
                f"{name}_below": F.sum(name).over(by_partition) - F.col(name)
                for name in sum_cols
            }
        )
        .drop(*sum_cols)
    )
    n_kept, sum_excess, sum_squares = (
        F.col(f"{name}_below") + F.sum(name).over(by_value) for name in sum_cols
    )
    variance = F.try_divide(sum_squares - sum_excess * sum_excess / n_kept, n_kept - 1)
    statistics = {
        "n_kept": n_kept,
        "baseline": F.col("lowest") + sum_excess / n_kept,
        "sd": F.sqrt(F.greatest(variance, F.lit(0.0))),
    }

    unconverged_df = monthly_stats.select(*SERIES_MONTH_KEY).withColumns(
        _initial_clip_state()
    )
    converged_dfs = []
    while not unconverged_df.isEmpty():
        candidates = partition_stats.join(
            unconverged_df, list(SERIES_MONTH_KEY)
        ).filter("floor <= limit")
        top_partitions = candidates.withColumn(
            "above", F.lead("slice").over(by_partition)
        ).filter("above IS NULL")
        partition_ids = [
            partition_id
            for partition_id, in top_partitions.select("slice").distinct().collect()
        ]
        active_df = indexed_df.filter(F.col("slice").isin(partition_ids)).join(
            top_partitions, [*SERIES_MONTH_KEY, "slice"]
        )
        state = materialize(
            _apply_clip_rounds(active_df.withColumns(statistics), "n").drop("tops")
        )
        converged_dfs.append(state.filter("top <= limit").select(*_RESULT_COLUMNS))
        unconverged_df = state.filter("top > limit").select(*unconverged_df.columns)
    return reduce(DataFrame.union, converged_dfs)


def _initial_clip_state() -> dict[str, Column]:
    return {"rounds": F.lit(-1), "limit": F.lit(sys.float_info.max)}


def _apply_clip_rounds(prefix_stats: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Resume clipping from each month's ``rounds`` and ``limit``, over the prefixes provided."""
    prefix_sql = f"struct(mf, n_kept, baseline, {_clip_threshold_sql('baseline', 'sd')} AS ceiling)"
    monthly_df = prefix_stats.groupBy(
        *SERIES_MONTH_KEY, *passthrough_cols, "rounds", "limit"
    ).agg(F.expr(f"sort_array(collect_set({prefix_sql}), false) AS tops"))
    # The longest prefix within the current threshold starts the next round; stop if it is within its own.
    initial_sql = (
        "struct(double('inf') AS mf, 0L AS n_kept, 0D AS baseline, limit AS ceiling)"
    )
    clip_sql = f"""aggregate(tops, struct(rounds AS passes, {initial_sql} AS kept), (state, top) ->
                   IF(state.kept.mf > state.kept.ceiling AND top.mf <= state.kept.ceiling,
                      struct(state.passes + 1 AS passes, top AS kept), state))"""
    return monthly_df.withColumn("last", F.expr(clip_sql)).selectExpr(
        *SERIES_MONTH_KEY,
        *passthrough_cols,
        "tops",
        "last.kept.n_kept",
        "last.passes AS rounds",
        "last.kept.baseline",
        "last.kept.mf AS top",
        "last.kept.ceiling AS limit",
    )


def _clip_threshold_sql(mean: str, sd: str) -> str:
    # Never clip a single reading or identical readings, even if rounding puts their mean below them.
    return (
        f"IF({sd} > 0, {mean} + {CLIP_SIGMAS} * {sd} + {CLIP_TOLERANCE}, double('inf'))"
    )
