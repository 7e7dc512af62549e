"""Late-arriving corrections to the long source.

For each station month, the latest revision by ``issued_at`` applies, with ties broken by the
highest ``revision_id``. A ``delete`` removes all rows for that month; any other revision is an
upsert that replaces them. The result is therefore unaffected by arrival order and duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalis.functions.values import finite_or_null
from zonalis.scale.joins import join_sparse, join_skewed
from zonalis.scale.ordering import with_neighbours
from zonalis.sources.schemas import SERIES_MONTH_KEY

VALUE_COLUMNS = ("mf", "sd", "lat", "n")
LATEST_REVISION_COLUMNS = (
    *SERIES_MONTH_KEY,
    "issued_at",
    "revision_id",
    "is_deleted",
    *VALUE_COLUMNS,
)


def clean_revisions(revisions: DataFrame) -> DataFrame:
    """Add ``is_deleted`` and set deleted or non-finite values to null."""
    is_deleted = F.col("op") == "delete"
    values = {
        name: F.when(~is_deleted, finite_or_null(name)) for name in ("mf", "sd", "lat")
    }
    return revisions.withColumns({"is_deleted": is_deleted, **values})


def get_latest_revisions(
    cleaned_revisions: DataFrame,
    keys: Sequence[str] = SERIES_MONTH_KEY,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest revision for each key. This operation is idempotent."""
    fields = [name for name in LATEST_REVISION_COLUMNS if name not in keys]
    latest_record = F.max_by(F.struct(*fields), F.struct("issued_at", "revision_id"))
    latest_revisions = cleaned_revisions.groupBy(*keys).agg(
        latest_record.alias("winner"), *extra
    )
    return latest_revisions.select("*", "winner.*").drop("winner")


def standing_revisions(revisions: DataFrame) -> DataFrame:
    """Clean revisions and return the latest per station month, with ``LATEST_REVISION_COLUMNS``."""
    return get_latest_revisions(clean_revisions(revisions))


def filter_newer_revisions(
    latest_revisions: DataFrame, applied_revisions: DataFrame
) -> DataFrame:
    """Keep revisions whose station month has no applied revision or an older one."""
    applied_versions = applied_revisions.selectExpr(
        *SERIES_MONTH_KEY, "struct(issued_at, revision_id) AS applied"
    )
    return (
        latest_revisions.join(applied_versions, list(SERIES_MONTH_KEY), "left")
        .filter("applied IS NULL OR struct(issued_at, revision_id) > applied")
        .drop("applied")
    )


def apply_revisions(
    observations: DataFrame,
    latest_revisions: DataFrame,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply the latest upserts and deletes to the long table; unrevised months keep duplicates.

    If ``observations`` is already filtered or weighted, pass the same transformation as ``prepare``
    to apply it to the upserts. A revision it filters out still removes that month's existing rows.
    """
    upserts = latest_revisions.filter("NOT is_deleted").select(
        *SERIES_MONTH_KEY, *VALUE_COLUMNS
    )
    if prepare:
        upserts = prepare(upserts)
    unrevised = join_sparse(
        observations,
        latest_revisions.select(*SERIES_MONTH_KEY),
        SERIES_MONTH_KEY,
        "left_anti",
    )
    return unrevised.select(*upserts.columns).union(upserts)


def build_as_of_snapshots(
    observations: DataFrame, revisions: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Build snapshots of the long table as of the start of each date, in a single scan.

    Original rows are not duplicated per snapshot. Instead, each row has an inclusive validity
    range from ``first_day`` to ``last_day``.
    """
    snapshot_dates = F.lit(sorted({day.isoformat() for day in as_of_dates})).cast(
        "array<date>"
    )
    revisions_by_day = clean_revisions(revisions).withColumn(
        "day", F.explode(snapshot_dates)
    )
    latest_revisions = get_latest_revisions(
        revisions_by_day.filter("date(received_at) < day"), [*SERIES_MONTH_KEY, "day"]
    )
    first_revision_dates = revisions.groupBy(*SERIES_MONTH_KEY).agg(
        F.expr("date(min(received_at)) AS revised_on")
    )

    columns = [*SERIES_MONTH_KEY, *VALUE_COLUMNS]
    originals = join_sparse(
        observations, first_revision_dates, SERIES_MONTH_KEY, "left"
    ).select(
        *columns,
        F.array_min(snapshot_dates).alias("first_day"),
        F.ifnull("revised_on", F.array_max(snapshot_dates)).alias("last_day"),
    )
    return originals.union(
        latest_revisions.filter("NOT is_deleted").select(*columns, "day", "day")
    )


def build_revision_history(observations: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of revised months, with validity ranges and previous values."""
    order_cols = ["issued_at", "revision_id"]
    deduplicated = (
        clean_revisions(revisions)
        .select(*SERIES_MONTH_KEY, *order_cols, "op", "mf")
        .distinct()
    )
    versions = with_neighbours(
        deduplicated, SERIES_MONTH_KEY, order_cols, F.struct("issued_at", "mf")
    )
    revised_months = revisions.select(*SERIES_MONTH_KEY).distinct()
    affected_observations = join_skewed(
        observations, revised_months, SERIES_MONTH_KEY, "left_semi"
    )
    originals = affected_observations.groupBy(*SERIES_MONTH_KEY).agg(
        F.avg(finite_or_null("mf")).alias("original_mf"),
        F.expr("bigint(1) AS position"),
    )
    return versions.join(originals, [*SERIES_MONTH_KEY, "position"], "left").selectExpr(
        "revision_id",
        *SERIES_MONTH_KEY,
        "int(position) AS version",
        "op",
        "mf",
        "IF(position = 1, original_mf, previous.mf) AS previous_mf",
        "issued_at AS valid_from",
        "following.issued_at AS valid_to",
        "following IS NULL AS is_current",
    )
