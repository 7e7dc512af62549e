"""Stage raw downloads as files and parse their lines into typed rows.

A download is unquoted CSV. Empty lines and ``#`` comments are ignored, and the first remaining line
is the header. Long-format files have a fixed header; wide-format headers list their stations.
Spark's CSV reader applies one schema to all files and provides no line numbers, so the files are
parsed with array functions instead, handling all formats in one plan without a shuffle.

Nothing is dropped silently: each data line either yields values or is rejected with a reason.
"""

from __future__ import annotations

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalis.functions.months import parse_month
from zonalis.functions.once import evaluate_once
from zonalis.functions.values import parse_number
from zonalis.sources.files import resolve_path, write_text_files
from zonalis.sources.network import LONG_PROGRAM, WIDE_PROGRAM
from zonalis.sources.schemas import SD_SUFFIX, SUMMARY_COLUMNS
from zonalis.sources.tables import StoredTable

LONG_HEADER = "site,date,mf,sd,lat"
LINE_KEY = ("file_id", "line_no")

_FILE_COLUMNS = ("file_id", "gas", "program")
_IS_LONG = f"program = '{LONG_PROGRAM}'"
_IS_WIDE = f"program = '{WIDE_PROGRAM}'"


def stage_downloads(source_files_df: DataFrame, folder: str) -> None:
    """Write each body to ``folder/files/<file_id>.csv`` and its metadata to ``folder/manifest``."""
    bodies_df = source_files_df.selectExpr(
        "concat(file_id, '.csv') AS file", "ifnull(body, '') AS text"
    )
    write_text_files(bodies_df, f"{folder}/files")
    manifest_df = source_files_df.select(*_FILE_COLUMNS, "fetched_at")
    StoredTable(source_files_df.sparkSession, f"{folder}/manifest").replace(manifest_df)


def read_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Read staged downloads as ``(file_id, gas, program, fetched_at, body)``.

    Empty or missing files have a null body. They are found separately from the file listing,
    because an outer join could not broadcast the manifest and would shuffle all file contents.
    """
    manifest_df = StoredTable(spark, f"{folder}/manifest").read()
    file_id_sql = "bigint(split_part(_metadata.file_name, '.', 1)) AS file_id"
    files_df = (
        spark.read.format("binaryFile").load(f"{folder}/files").filter("length > 0")
    )

    matched_df = manifest_df.join(
        files_df.selectExpr(file_id_sql, "string(content) AS body"), "file_id"
    )
    missing_df = manifest_df.join(
        files_df.selectExpr(file_id_sql), "file_id", "left_anti"
    )
    return matched_df.unionByName(missing_df, allowMissingColumns=True)


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``*.csv`` files as ``(file_id, gas, fetched_at, body)``, without a manifest.

    ``file_id`` is the file name, ``gas`` is the part before the first underscore or dot, and
    ``fetched_at`` is the modification time.
    """
    raw_df = (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter="*.csv")
        .filter("length > 0")
    )
    bodies_df = raw_df.selectExpr(
        "substring_index(path, '/', -1) AS file_id",
        "CAST(modificationTime AS timestamp_ntz) AS fetched_at",
        "string(content) AS body",
    )
    # Spark's readers skip zero-byte files, but these must be reported as rejected too.
    filesystem, root = resolve_path(spark, folder)
    listing = filesystem.get_file_info(FileSelector(root))
    empty_files = [file.base_name for file in listing if file.size == 0]
    empty_files_df = spark.createDataFrame(
        pa.table({"file_id": pa.array(empty_files, pa.string())})
    )
    files_df = bodies_df.unionByName(
        empty_files_df.filter("endswith(file_id, '.csv')"), allowMissingColumns=True
    )
    return files_df.withColumn("gas", F.regexp_extract("file_id", "^[^_.]*", 0))


def read_headers(downloads_df: DataFrame) -> DataFrame:
    """Return one row per download of a known program, with its ``lines`` and parsed header.

    Adds ``header_no`` (0 if there is no header), ``header``, its column ``names``, ``is_readable``,
    and the ``stations`` of a wide-format file with their ``mf`` and ``sd`` field indices. If there
    is no ``program`` column, the program is inferred from the header where possible.
    """
    lines = F.split(F.ifnull("body", F.lit("")), r"\r?\n")
    files_df = (
        downloads_df.withColumn("lines", lines)
        .withColumn("header_no", evaluate_once(_first_content_line()))
        .withColumn("header", F.expr("get(lines, header_no - 1)"))
        .withColumn("names", F.split("header", ","))
        .withColumn("stations", evaluate_once(_station_fields()))
    )
    inferred_program = F.when(F.col("header") == LONG_HEADER, LONG_PROGRAM)
    files_df = files_df.withColumn(
        "sound_for",
        evaluate_once(inferred_program.when(_is_wide_header(), WIDE_PROGRAM)),
    )
    if "program" in downloads_df.columns:
        files_df = files_df.filter(f"{_IS_LONG} OR {_IS_WIDE}")
    else:
        files_df = files_df.withColumn("program", F.col("sound_for"))
    output_columns = (
        *_FILE_COLUMNS,
        "fetched_at",
        "lines",
        "header_no",
        "header",
        "names",
        "stations",
    )
    return files_df.selectExpr(
        *output_columns, "(sound_for = program) IS TRUE AS is_readable"
    )


def select_latest_readable(files_df: DataFrame) -> DataFrame:
    """Return ``(gas, program, fetched_at, file_id)`` of the latest readable file per gas and program.

    Ties are broken by the highest ``file_id``.
    """
    grouped = files_df.filter("is_readable").groupBy("gas", "program")
    latest_df = grouped.agg(F.expr("max(struct(fetched_at, file_id)) AS file"))
    return latest_df.select("gas", "program", "file.*")


def validate_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per data line and per unreadable file, with a ``reason`` if it is rejected."""
    return (
        files_df.withColumn("entries", evaluate_once(_data_lines()))
        .selectExpr(
            *_FILE_COLUMNS,
            "size(names) AS n_names",
            "stations",
            "is_readable",
            "header_no",
            """inline(transform(entries, (entry, n) -> named_struct(
                   'line_no', entry.line_no, 'line', entry.line,
                   'is_repeat', entry.shape = get(entries, n - 1).shape)))""",
        )
        .filter("NOT is_readable OR (line != '' AND NOT startswith(line, '#'))")
        .withColumn("fields", evaluate_once(F.split("line", ",")))
        .withColumn(
            "date", evaluate_once(parse_month(f"get(fields, IF({_IS_LONG}, 1, 0))"))
        )
        .withColumn(
            "reason",
            F.expr(
                f"""CASE WHEN NOT is_readable THEN IF(header_no = 0, 'empty_file', 'bad_header')
                         WHEN size(fields) != n_names THEN 'field_count'
                         WHEN date IS NULL THEN 'bad_date'
                         WHEN {_IS_LONG} AND get(fields, 0) = '' THEN 'no_site'
                         WHEN is_repeat THEN 'repeated_date' END"""
            ),
        )
    )


def select_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``(file_id, line_no, gas, program, reason, line)`` for :func:`validate_lines` rejects."""
    return lines_df.filter("reason IS NOT NULL").select(
        *LINE_KEY, "gas", "program", "reason", "line"
    )


def long_values(lines_df: DataFrame) -> DataFrame:
    """``(file_id, line_no, gas, program, site, date, mf, sd, lat)`` of the sound long lines."""
    return lines_df.filter(f"reason IS NULL AND {_IS_LONG}").select(
        *LINE_KEY,
        "gas",
        "program",
        F.expr("get(fields, 0) AS site"),
        "date",
        parse_number("get(fields, 2)").alias("mf"),
        parse_number("get(fields, 3)").alias("sd"),
        parse_number("get(fields, 4)").alias("lat"),
    )


def wide_values(lines_df: DataFrame) -> DataFrame:
    """``(file_id, line_no, gas, program, site, date, mf, sd)`` per sound wide line and station."""
    values_sql = """transform(stations, station -> named_struct('site', station.site,
                   'mf_text', get(fields, station.mf), 'sd_text', get(fields, station.sd)))"""
    valid_df = lines_df.filter(f"reason IS NULL AND {_IS_WIDE}")
    return valid_df.select(
        *LINE_KEY, "gas", "program", "date", F.inline(F.expr(values_sql))
    ).select(
        *LINE_KEY,
        "gas",
        "program",
        "site",
        "date",
        parse_number("mf_text").alias("mf"),
        parse_number("sd_text").alias("sd"),
    )


def station_values(lines_df: DataFrame) -> DataFrame:
    """Return the union of long- and wide-format values, without latitudes."""
    return long_values(lines_df).drop("lat").union(wide_values(lines_df))


def _data_lines() -> Column:
    """Return the numbered lines after the header, or only the header if the file is unreadable.

    Wide-format lines are sorted by ``shape`` (date and comma count). Lines with the same shape pass
    or fail the other checks together, so a valid line after one of the same shape has a duplicate date.
    """
    comma_count_sql = "octet_length(line) - octet_length(replace(line, ','))"
    shape_sql = f"IF({_IS_WIDE}, concat_ws(',', substring_index(line, ',', 1), {comma_count_sql}), NULL)"
    lines_sql = (
        "IF(is_readable, slice(lines, header_no + 1, size(lines)), array(header))"
    )
    return F.expr(
        f"""sort_array(transform({lines_sql}, (line, n) -> named_struct(
                'shape', {shape_sql}, 'line_no', header_no + n + int(is_readable), 'line', line)))"""
    )


def _first_content_line() -> Column:
    has_content = "transform(lines, line -> line != '' AND NOT startswith(line, '#'))"
    return F.expr(f"int(array_position({has_content}, true))")


def _station_fields() -> Column:
    """Return each ``site`` with its ``mf`` and ``sd`` indices, paired by sorting to avoid a search."""
    excluded_names = ", ".join(f"'{name}'" for name in ("date", *SUMMARY_COLUMNS))
    indexed_columns = f"""transform(names, (name, n) -> named_struct(
        'site', regexp_replace(name, '{SD_SUFFIX}\\\\z', ''), 'place', n, 'name', name))"""
    mf_columns, sd_columns = (
        f"sort_array(filter({indexed_columns}, c -> c.name NOT IN ({excluded_names}) AND c.name {op} c.site))"
        for op in ("=", "!=")
    )
    return F.expr(
        f"""zip_with({mf_columns}, {sd_columns}, (mf, sd) -> named_struct(
                'site', IF(mf.site = sd.site, mf.site, ''), 'mf', mf.place, 'sd', sd.place))"""
    )


def _is_wide_header() -> Column:
    """Check for unique column names: ``date``, then summaries and complete station pairs in any order."""
    return F.expr(
        "names[0] = 'date' AND size(array_distinct(names)) = size(names) "
        "AND NOT array_contains(stations.site, '')"
    )
