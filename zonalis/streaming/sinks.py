"""Streaming sinks that write to stored tables with exactly-once semantics.

After a restart, Spark replays the unfinished batch with the same rows and batch ID. Each table
tracks its committed batches, so the replay completes missing writes without creating duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from zonalis.scale.scratch import new_scratch_path
from zonalis.sources.files import resolve_path
from zonalis.sources.tables import StoredTable

# State grows unbounded without watermarks, so keep it on disk and use changelog checkpointing.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def upsert_each_batch(
    stream_df: DataFrame, folder: str, name: str, keys: Sequence[str]
) -> StoredTable:
    """Upsert each batch of a streaming aggregate into the table ``folder/name`` by ``keys``."""
    table = StoredTable(stream_df.sparkSession, f"{folder}/{name}", keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(f"batch{batch_id}"):
            # Spark commits a batch's state only when its rows are consumed, so force evaluation.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, f"batch{batch_id}")

    _run_streaming_query(stream_df, folder, write_batch)
    return table


def handle_each_batch(
    stream_df: DataFrame, folder: str, handler: Callable[[DataFrame, str], None]
) -> None:
    """Call ``handler(batch_df, batch_name)`` for each batch. It may read the batch repeatedly.

    Each batch is staged as Parquet and read back in the caller's session, because the streaming
    session disables adaptive query execution and therefore skew join optimization.
    """
    spark = stream_df.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_path = new_scratch_path(spark, "batch")
        batch_df.write.parquet(staging_path)
        handler(
            spark.read.schema(batch_df.schema).parquet(staging_path), f"batch{batch_id}"
        )
        filesystem, resolved_path = resolve_path(spark, staging_path)
        filesystem.delete_dir(resolved_path)

    _run_streaming_query(stream_df, folder, write_batch)


def _run_streaming_query(
    stream_df: DataFrame, folder: str, write_batch: Callable[[DataFrame, int], None]
) -> None:
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
    )
    with _state_store_defaults(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``ROCKSDB_STATE_CONFIG`` for keys that the session has not set.

    A query copies the session config when it starts, so it retains these settings afterwards.
    """
    unset_keys = [
        key for key in ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
