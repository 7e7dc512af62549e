"""Jobs that load and compare raw downloads and publish the latest ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalis.operators.gaps import interpolate
from zonalis.operators.routing import catalog_programs
from zonalis.operators.rules import attach_location
from zonalis.plans import means
from zonalis.plans.publish import Release, publish_observations
from zonalis.scale.joins import join_lookup
from zonalis.scale.ordering import with_neighbours
from zonalis.scale.overlap import run_concurrently
from zonalis.scale.scratch import materialize
from zonalis.settings import Settings
from zonalis.sources import downloads
from zonalis.sources.network import LONG_PROGRAM, WIDE_PROGRAM, Network
from zonalis.sources.tables import StoredTable


def quarantine_rejects(
    files_with_headers: DataFrame, folder: str, batch_id: str | None = None
) -> StoredTable:
    """Idempotently upsert rejected files and lines into ``folder/quarantine``."""
    table = StoredTable(
        files_with_headers.sparkSession, f"{folder}/quarantine", downloads.LINE_KEY
    )
    return table.upsert(
        downloads.select_rejected_lines(downloads.validate_lines(files_with_headers)),
        batch_id,
    )


def load_long(files: DataFrame, folder: str) -> StoredTable:
    """Load long downloads into ``folder/long_values``, partitioned by gas; quarantine rejects."""
    files_with_headers = downloads.read_headers(
        files.filter(F.col("program") == LONG_PROGRAM)
    )
    values = downloads.long_values(downloads.validate_lines(files_with_headers))
    return _store(files_with_headers, values.drop("program"), folder, "long_values")


def load_wide(files: DataFrame, sites: DataFrame, folder: str) -> StoredTable:
    """Load wide downloads into ``folder/wide_values``, partitioned by gas; quarantine rejects."""
    files_with_headers = downloads.read_headers(
        files.filter(F.col("program") == WIDE_PROGRAM)
    )
    values = downloads.wide_values(downloads.validate_lines(files_with_headers))
    with_location = attach_location(
        values.select("file_id", "site", "date", "gas", "mf", "sd"), sites
    )
    return _store(files_with_headers, with_location, folder, "wide_values")


def load_csv_folder(source_dir: str, sites: DataFrame, folder: str) -> StoredTable:
    """Load long and wide CSV files into ``folder/station_values``, partitioned by gas.

    Rejected files and lines go to ``folder/quarantine``. ``source_dir`` is never modified.
    """
    files_with_headers = downloads.read_headers(
        downloads.read_csv_folder(sites.sparkSession, source_dir)
    )
    lines = downloads.validate_lines(files_with_headers)
    with_location = attach_location(downloads.wide_values(lines), sites)
    values = (
        downloads.long_values(lines)
        .union(with_location)
        .withColumnRenamed("file_id", "file")
    )
    columns = ("file", "line_no", "site", "gas", "program", "date", "mf", "sd", "lat")
    return _store(files_with_headers, values.select(*columns), folder, "station_values")


def downloads_used(spark: SparkSession, folder: str) -> StoredTable:
    """Return the ``(gas, file_id)`` lineage table that maps each gas to its source download."""
    return StoredTable(spark, f"{folder}/downloads_used")


def load_latest_observations(
    files: DataFrame, network: Network, folder: str
) -> DataFrame:
    """Load each catalog gas's latest readable download, interpolating wide-format station values.

    Downloads are selected from their headers and recorded in :func:`downloads_used`. Gases without
    one are listed in ``folder/gases_without_download``, and all rejects are quarantined.
    """
    spark = network.spark
    files_with_headers = downloads.read_headers(files)
    catalog = catalog_programs(network["gas_catalog"])
    lineage = downloads_used(spark, folder)

    def record_latest_downloads() -> None:
        latest = downloads.select_latest_readable(files_with_headers).join(
            catalog, ["gas", "program"], "left_semi"
        )
        matched_gases = lineage.replace(latest.select("gas", "file_id")).read()
        unmatched_gases = catalog.join(matched_gases, "gas", "left_anti")
        StoredTable(spark, f"{folder}/gases_without_download").replace(unmatched_gases)

    run_concurrently(
        spark,
        record_latest_downloads,
        lambda: quarantine_rejects(files_with_headers, folder),
    )
    selected_files = files.join(lineage.read(), "file_id", "left_semi")
    lines = downloads.validate_lines(downloads.read_headers(selected_files))
    interpolated = interpolate(downloads.wide_values(lines), ["mf"])
    return downloads.long_values(lines).union(
        attach_location(interpolated, network["sites"])
    )


def annual_means_from_files(
    files: DataFrame, network: Network, folder: str, settings: Settings
) -> StoredTable:
    """Write the annual means of :func:`load_latest_observations` to ``folder/annual``."""
    annual_df = means.annual_means(
        load_latest_observations(files, network, folder), network.rules, settings
    )
    return StoredTable(network.spark, f"{folder}/annual").replace(annual_df)


def publish_from_files(
    files: DataFrame,
    network: Network,
    folder: str,
    settings: Settings,
    gapfill_fn: means.GapFill | None = None,
) -> Release:
    """Publish a full release to ``folder`` from :func:`load_latest_observations`."""
    observations = load_latest_observations(files, network, folder)
    if gapfill_fn:
        observations = means.gapfill_background_series(
            observations, network, gapfill_fn
        )
    return publish_observations(observations, network, folder, settings)


def diff_downloads(files: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged station months in each readable download.

    Each download is compared with the previous one for the same gas and program. Values are fanned
    out to the two comparisons that involve their file, which avoids a self-join of the files.
    """
    readable_files = downloads.read_headers(files).filter("is_readable")
    file_history = with_neighbours(
        readable_files.select("gas", "program", "fetched_at", "file_id"),
        keys=["gas", "program"],
        order=["fetched_at", "file_id"],
        value=F.col("file_id"),
    )
    comparisons = materialize(
        file_history.filter("previous IS NOT NULL").selectExpr(
            "file_id", "previous AS previous_file_id", "gas", "program"
        )
    )
    comparison_lookup = comparisons.selectExpr(
        "file_id AS newer_id", "explode(array(file_id, previous_file_id)) AS file_id"
    )

    compared_files = downloads.read_headers(
        files.join(comparison_lookup, "file_id", "left_semi")
    )
    values = downloads.station_values(downloads.validate_lines(compared_files))
    values = join_lookup(
        values, comparison_lookup, ["file_id"], "inner", spread_by="line_no"
    )
    new_line = "IF(file_id = newer_id, line_no, NULL)"
    old_line = "IF(file_id = newer_id, NULL, line_no)"
    diff_flags = values.groupBy("newer_id", "site", "date").agg(
        F.expr(f"count({new_line}) > 0 AS in_new"),
        F.expr(f"count({old_line}) > 0 AS in_old"),
        F.expr(f"max_by(mf, {new_line}) <=> max_by(mf, {old_line}) AS is_equal"),
    )
    counts = diff_flags.groupBy(F.col("newer_id").alias("file_id")).agg(
        F.expr("count_if(NOT in_old) AS added"),
        F.expr("count_if(NOT in_new) AS removed"),
        F.expr("count_if(in_new AND in_old AND NOT is_equal) AS changed"),
        F.expr("count_if(in_new AND in_old AND is_equal) AS unchanged"),
    )
    return comparisons.join(counts, "file_id", "left").fillna(0)


def _store(
    files_with_headers: DataFrame, values: DataFrame, folder: str, table_name: str
) -> StoredTable:
    spark = files_with_headers.sparkSession
    table = StoredTable(spark, f"{folder}/{table_name}", partition_by=["gas"])
    run_concurrently(
        spark,
        lambda: quarantine_rejects(files_with_headers, folder),
        lambda: table.replace(values),
    )
    return table
