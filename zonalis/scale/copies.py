"""Skew-tolerant deduplication that handles millions of duplicates of a single row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by id. Rows sharing an id must be identical."""
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_column], return_index=True)[1])

    # Unlike distinct, streaming dropDuplicates does no partial aggregation before the shuffle,
    # so deduplicate each Arrow batch first.
    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([id_column])
