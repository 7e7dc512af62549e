"""Maintain station records from streams of downloads, revisions and wide-format rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.operators import revisions, wide
from zonalis.operators.gaps import interpolate_with_provenance
from zonalis.plans.ingest import quarantine_rejects
from zonalis.scale.copies import deduplicate_by_id
from zonalis.scale.overlap import run_concurrently
from zonalis.scale.scratch import checkpoint
from zonalis.sources import downloads
from zonalis.sources.schemas import SERIES_KEY, SERIES_MONTH_KEY
from zonalis.sources.tables import StoredTable, build_partition_expr
from zonalis.streaming.sinks import handle_each_batch, upsert_each_batch


def maintain_current_downloads(files_df: DataFrame, folder: str) -> StoredTable:
    """Upsert the latest readable download per gas and program into ``folder/station_values``.

    ``folder/current_files`` tracks those downloads, including any with no valid lines, and
    ``folder/quarantine`` holds the rejected records from all downloads.
    """
    spark = files_df.sparkSession
    keys = ["gas", "program"]
    values_table = StoredTable(spark, f"{folder}/station_values", keys)
    files_table = StoredTable(spark, f"{folder}/current_files", keys)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        run_concurrently(
            spark,
            lambda: quarantine_rejects(batch_df, folder, batch),
            lambda: upsert_latest(batch_df, batch),
        )

    def upsert_latest(batch_df: DataFrame, batch: str) -> None:
        latest_df = downloads.select_latest_readable(batch_df)
        if files_table.exists():
            stored_df = files_table.read().selectExpr(
                *keys, "struct(fetched_at, file_id) AS known"
            )
            is_newer = "known IS NULL OR struct(fetched_at, file_id) > known"
            latest_df = (
                latest_df.join(stored_df, keys, "left").filter(is_newer).drop("known")
            )
        latest_df = checkpoint(latest_df)
        selected_df = batch_df.join(latest_df, "file_id", "left_semi").dropDuplicates(
            ["file_id"]
        )
        lines_df = downloads.validate_lines(selected_df)
        values_table.upsert(downloads.station_values(lines_df), batch, clear=latest_df)
        # The latest downloads are selected by comparison with this table, so update it last.
        files_table.upsert(latest_df, batch)

    handle_each_batch(downloads.read_headers(files_df), folder, process_batch)
    return values_table


def maintain_revised_months(revisions_df: DataFrame, folder: str) -> StoredTable:
    """Upsert the latest revision of each corrected station month into ``folder/revised_months``.

    Deleted months are kept as tombstones so that a late-arriving older revision cannot restore them.
    """
    cleaned_df = revisions.clean_revisions(revisions_df).select(
        *revisions.LATEST_REVISION_COLUMNS
    )
    deduplicated_df = deduplicate_by_id(cleaned_df, "revision_id")
    latest_df = revisions.get_latest_revisions(
        deduplicated_df, extra=[F.count("*").alias("n_revisions")]
    ).select(
        *SERIES_MONTH_KEY,
        "revision_id",
        "issued_at",
        "is_deleted",
        "mf",
        "sd",
        "lat",
        "n_revisions",
    )
    return upsert_each_batch(latest_df, folder, "revised_months", SERIES_MONTH_KEY)


def maintain_fills(wide_rows: DataFrame, folder: str) -> StoredTable:
    """Upsert interpolated values for every interior gap in the wide source into ``folder/fills``.

    The state holds one cell per series and month. Each batch re-interpolates only the affected
    series and writes only the values that are new or were changed by late-arriving data.
    """
    spark = wide_rows.sparkSession
    fills_table = StoredTable(
        spark,
        f"{folder}/fills",
        SERIES_MONTH_KEY,
        section=build_partition_expr(spark, ["gas"]),
    )
    cells_df = wide.cell_values(wide.station_cells(wide_rows))
    series_df = cells_df.groupBy(*SERIES_KEY).agg(
        F.expr("collect_set(struct(date, mf)) AS cells")
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        interpolated_df = interpolate_with_provenance(
            batch_df.selectExpr(*SERIES_KEY, "inline(cells)"), ["mf"]
        )
        updates_df = interpolated_df.filter("mf_filled").selectExpr(
            *SERIES_MONTH_KEY,
            "mf",
            "mf_before.date AS before_date",
            "mf_after.date AS after_date",
        )
        if fills_table.exists():
            updates_df = updates_df.join(
                fills_table.read(near=batch_df), updates_df.columns, "left_anti"
            )
        fills_table.upsert(updates_df, batch)

    handle_each_batch(series_df, folder, process_batch)
    return fills_table
