"""Row numbers and lag/lead values for groups of any size.

A window function processes each group in a single task, which does not scale to very large groups.
If any group is too large, all rows are range-partitioned into evenly sized slices regardless of
group, and only one summary row per group and slice is exchanged between slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalis.scale.scratch import materialize

# Maximum number of rows per group to sort in a single task.
MAX_TASK_ROWS = 250_000


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, plus its lag and lead values.

    ``previous`` and ``following`` are the nearest non-null ``value`` before and after the row.
    ``keys`` must be non-null and, together with ``order``, must uniquely identify a row.
    """
    values_df = materialize(df).withColumn("_value", value)
    if values_df.groupBy(*keys).count().filter(f"count > {max_task_rows}").isEmpty():
        return _with_local_neighbours(values_df, keys, order).drop("_value")

    # Range boundaries are sampled, so materialize the slice IDs before anything depends on them.
    partitioned_df = values_df.repartitionByRange(*keys, *order)
    sliced_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*keys, "_slice"]
    joined_df = _with_local_neighbours(sliced_df, slice_keys, order).join(
        _compute_slice_boundaries(sliced_df, keys, order), slice_keys
    )
    return joined_df.selectExpr(
        *df.columns,
        "position + _offset AS position",
        "coalesce(previous, _before) AS previous",
        "coalesce(following, _after) AS following",
    )


def _with_local_neighbours(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "previous": F.expr("lag(_value) IGNORE NULLS").over(window),
            "following": F.expr("lead(_value) IGNORE NULLS").over(window),
        }
    )


def _compute_slice_boundaries(
    sliced_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return, per group and slice, the row offset and the nearest non-null values outside the slice."""
    sort_key = F.when(F.isnotnull("_value"), F.struct(*order))
    summary_df = sliced_df.groupBy(*keys, "_slice").agg(
        F.count("*").alias("n_rows"),
        F.min_by("_value", sort_key).alias("first_value"),
        F.max_by("_value", sort_key).alias("last_value"),
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    return summary_df.select(
        *keys,
        "_slice",
        (F.sum("n_rows").over(slice_window) - F.col("n_rows")).alias("_offset"),
        F.expr("lag(last_value) IGNORE NULLS").over(slice_window).alias("_before"),
        F.expr("lead(first_value) IGNORE NULLS").over(slice_window).alias("_after"),
    )
