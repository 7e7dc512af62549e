"""Join strategies for measurements and their lookup tables.

The catalog, station and rule tables grow with the network, and their join keys are skewed: one gas
or station can account for a third of all measurements. These tables are broadcast only when they
are known to be small; otherwise a salted join is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum bytes of a replicated lookup table per shuffle partition.
COPY_BYTES_PER_PARTITION = 64 << 20

# Maximum Bloom filter size in 64-bit words. Extra keys only raise the false positive rate.
FILTER_WORDS = 1 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. Reliable for stored tables; ignores exploded arrays."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame, size: int | None = None) -> bool:
    """Return whether ``size`` (default: the estimated size) is within the broadcast threshold."""
    threshold = (
        df._jdf.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    return (estimate_size_bytes(df) if size is None else size) <= threshold


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: str | Sequence[str],
    size: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key.

    Pass the lookup table's ``size`` in bytes if it is known. If the table is too large to broadcast,
    the join key is salted with a hash of the ``spread_by`` columns, which is deterministic across
    task retries. Downstream stages cannot reuse the salted partitioning, so adaptive query
    execution (AQE) can still split any remaining skewed partitions.
    """
    size = estimate_size_bytes(lookup_df) if size is None else size
    if fits_broadcast(lookup_df, size):
        return df.join(F.broadcast(lookup_df), list(on), how)
    num_salts = count_salts(df, size)
    salt_columns = [spread_by] if isinstance(spread_by, str) else spread_by
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*salt_columns), F.lit(num_salts)))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def count_salts(df: DataFrame, table_bytes: int) -> int:
    """Return the number of salts needed to spread one key over most shuffle partitions.

    The count is capped so that the replicated lookup table exceeds neither the size of ``df`` nor
    the per-partition budget, but is always at least 2.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    budget_bytes = num_partitions * COPY_BYTES_PER_PARTITION
    if not df.isStreaming:
        budget_bytes = min(budget_bytes, estimate_size_bytes(df))
    return max(2, min(2 * num_partitions, budget_bytes // max(table_bytes, 1)))


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on a high-cardinality key when ``lookup_df`` is too close in size to ``df`` to replicate.

    AQE splits a hot key across tasks only if both sides come directly from a shuffle and nothing
    downstream relies on that partitioning, which excludes a side just aggregated by the join key.
    Adding the key's hash to the join key forces a dedicated shuffle on each side.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    left_df, right_df = (
        side.withColumn("_hash", F.hash(*on)) for side in (df, lookup_df)
    )
    return left_df.join(right_df, [*on, "_hash"], how).drop("_hash")


def join_sparse(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a ``left`` or ``left_anti`` :func:`join_skewed`, optimized for a low match rate.

    Only rows that pass a Bloom filter on the lookup keys are shuffled and joined; the rest bypass
    the shuffle. If broadcast joins are disabled, all rows are shuffled.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(f"a sparse join is left or left_anti, not {how}")
    if not _needs_bloom_filter(lookup_df):
        return join_skewed(df, lookup_df, on, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(df, lookup_df, on)
    # Use an outer join because the optimizer would push an anti join below the filter.
    joined_df = join_skewed(
        candidates_df, lookup_df.withColumn("_found", F.lit(True)), on, "left"
    )
    if how == "left_anti":
        joined_df = joined_df.filter("_found IS NULL").drop(
            *(set(lookup_df.columns) - set(on))
        )
    return joined_df.drop("_found").unionByName(unmatched_df, allowMissingColumns=True)


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``lookup_df``, avoiding a shuffle unless broadcasts are disabled.

    Bloom filter false positives may also retain all rows of some other keys.
    """
    if not _needs_bloom_filter(lookup_df):
        return join_skewed(df, lookup_df, on, "left_semi")
    return _split_by_bloom_filter(df, lookup_df, on)[0]


def _needs_bloom_filter(lookup_df: DataFrame) -> bool:
    return fits_broadcast(lookup_df, size=0) and not fits_broadcast(lookup_df)


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return possible matches and definite non-matches. Each key sets three bits of one word."""
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in on)
    )
    word_index = F.expr(f"pmod(_key >> 18, {FILTER_WORDS}) AS _word")
    bit_mask = " | ".join(
        f"shiftleft(1L, int((_key >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_df = (
        lookup_df.select(key_hash.alias("_key"))
        .groupBy(word_index)
        .agg(F.expr(f"bit_or({bit_mask}) AS _bits"))
    )
    hashed_df = df.withColumn("_key", key_hash).select("*", word_index)
    probed_df = hashed_df.join(F.broadcast(bloom_df), "_word", "left")
    might_match = F.expr(f"(({bit_mask}) & ~ifnull(_bits, 0L)) = 0")
    return tuple(
        probed_df.filter(cond).drop("_key", "_word", "_bits")
        for cond in (might_match, ~might_match)
    )
