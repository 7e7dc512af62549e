"""Global running totals, computed without shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalis.scale.scratch import materialize


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add an inclusive running total for each of ``values``, ordered globally by ``order_by``."""
    # Range boundaries are sampled, so materialize the partitioning before anything depends on it.
    partitioned = df.repartitionByRange(*order_by)
    with_partition_id = materialize(
        partitioned.withColumn("_slice", F.spark_partition_id())
    )
    sums = with_partition_id.groupBy("_slice").agg(
        *(F.sum(values[name]).alias(name) for name in values)
    )
    offset_window = Window.orderBy("_slice")
    offsets = sums.select(
        "_slice",
        *(
            (F.sum(name).over(offset_window) - F.col(name)).alias(name)
            for name in values
        ),
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: the offsets have one row per shuffle partition.
    return with_partition_id.join(F.broadcast(offsets), "_slice").select(
        *df.columns,
        *(
            (F.col(name) + F.sum(value).over(running_window)).alias(name)
            for name, value in values.items()
        ),
    )
