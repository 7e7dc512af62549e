"""Distributed training of an online learner with iterative parameter mixing.

Follows McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron"
(2010): every shard trains from the same initial state, and the results are averaged.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.scale.scratch import materialize


def train_with_parameter_mixing(
    examples: DataFrame,
    state: np.ndarray,
    update_fn: Callable[[np.ndarray, pa.Table], None],
    epochs: int,
    shard_rows: int,
) -> np.ndarray:
    """Return ``state`` trained for ``epochs``; ``update_fn`` updates it in place from one shard.

    One state per shard is collected to the driver, so the caller must limit the number of
    ``examples``. Examples are sharded and ordered by hash, so results are deterministic. Empty
    input returns ``state`` unchanged.
    """
    hashed = materialize(examples.withColumn("lot", F.xxhash64(*examples.columns)))
    n_rows = hashed.count()
    if not n_rows:
        return state
    n_shards = ceil(n_rows / shard_rows)
    with_shard_id = hashed.withColumn(
        "shard", F.pmod("lot", F.lit(n_shards)).cast("int")
    )
    # The shards are small in bytes, so AQE would otherwise coalesce them into one partition.
    shards = with_shard_id.repartitionById(n_shards, "shard")

    for _ in range(epochs):
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

        def train_shard(shard: pa.Table) -> pa.Table:
            local_state = broadcast_state.value.copy()
            update_fn(local_state, shard.sort_by("lot"))
            weighted = local_state * (len(shard) / n_rows)
            return pa.table(
                {"shard": shard["shard"][:1], "state": [weighted.tobytes()]}
            )

        trained = shards.groupBy("shard").applyInArrow(
            train_shard, "shard int, state binary"
        )
        shard_states = (
            np.frombuffer(raw, state.dtype) for _, raw in sorted(trained.collect())
        )
        state = sum(shard_states).reshape(state.shape)
        broadcast_state.unpersist()
    return state
