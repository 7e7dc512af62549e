"""Partition counts based on input size, for data that expands after a shuffle.

Adaptive query execution (AQE) sizes tasks by compressed shuffle bytes. Packed years grow to about
twenty times that size once unpacked and sorted, so their partition count is set up front.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 600,000 station-month records in Parquet.
INPUT_BYTES_PER_TASK = 4 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df``, skipping those of unknown size."""
    default_size = df._jdf.sparkSession().sessionState().conf().defaultSizeInBytes()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(size for size in sizes if size < default_size)


def repartition_by_input_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input to bound task size."""
    num_tasks = _count_tasks(df)
    return df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)


def cluster_large_input(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows by key into partitions of the advisory size before an aggregation.

    An aggregation over a scan holds every key in its file split, which means one per row unless
    the files are sorted by key. Small inputs are returned unchanged. Rows are partitioned on a hash
    column, which no aggregation can reuse, so AQE can still split a hot key.
    """
    if df.isStreaming or not (num_tasks := _count_tasks(df)):
        return df
    return (
        df.withColumn("_hash", F.hash(*keys))
        .hint("rebalance", num_tasks, "_hash")
        .drop("_hash")
    )


def _count_tasks(df: DataFrame) -> int | None:
    """Return the task count for the input size, or None if the default parallelism is enough."""
    spark = df.sparkSession
    num_tasks = ceil(estimate_input_bytes(df) / INPUT_BYTES_PER_TASK)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
