"""Queries that load, quarantine, diff and aggregate raw text downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalis.operators.annual import ANNUAL_KEY
from zonalis.operators.bands import MEAN_COLUMNS
from zonalis.plans import ingest
from zonalis.queries import SETTINGS
from zonalis.queries import sql_terms as sql
from zonalis.scale.scratch import new_scratch_path
from zonalis.sources.downloads import read_headers, read_staged, stage_downloads
from zonalis.sources.files import write_text_files
from zonalis.sources.network import LONG_PROGRAM, WIDE_PROGRAM, Network

_NON_STATION_COLUMNS = (
    "('date', 'NH', 'NH_sd', 'SH', 'SH_sd', 'Global', 'Global_sd', 'Programs')"
)

# Shared CTEs: headers, checked (data lines with any rejection reason), loaded (station values)
# and newest (latest file with a valid header per gas and program).
PARSED_DOWNLOADS_SQL = rf"""
WITH content AS (
    SELECT * FROM (
        SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
        FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS lines FROM source_files))
    WHERE line <> '' AND line NOT LIKE '#%'),
named AS (
    SELECT file_id, gas, program, fetched_at, min(line_no) AS header_no,
           arg_min(line, line_no) AS header, string_split(arg_min(line, line_no), ',') AS names
    FROM source_files LEFT JOIN content USING (file_id)
    WHERE program IN ('msd', 'combined') GROUP BY ALL),
headers AS (
    SELECT *, [n FOR n IN names IF n NOT IN {_NON_STATION_COLUMNS} AND NOT suffix(n, '_sd')] AS stations,
           [n[:-4] FOR n IN names IF n NOT IN {_NON_STATION_COLUMNS} AND suffix(n, '_sd')] AS partnered,
           CASE WHEN program = 'msd' THEN header = 'site,date,mf,sd,lat'
                ELSE names[1] = 'date' AND list_unique(names) = len(names)
                     AND NOT list_contains(stations, '')
                     AND list_sort(stations) = list_sort(partnered) END AS is_sound
    FROM named),
shaped AS (
    SELECT *, string_split(line, ',') AS fields,
           fields[CASE WHEN program = 'msd' THEN 2 ELSE 1 END] AS date_text,
           CASE WHEN len(fields) <> len(names) THEN 'field_count'
                WHEN NOT regexp_full_match(date_text, '[0-9]{{4}}-(0[1-9]|1[0-2])-01')
                     OR date_text LIKE '0000%' THEN 'bad_date'
                WHEN program = 'msd' AND fields[1] = '' THEN 'no_site' END AS fault
    FROM headers JOIN content USING (file_id) WHERE is_sound AND line_no > header_no),
checked AS (
    SELECT *, try_cast(date_text AS DATE) AS date,
           coalesce(fault, CASE WHEN program = 'combined' AND row_number() OVER (
               PARTITION BY file_id, date_text, fault ORDER BY line_no) > 1
               THEN 'repeated_date' END) AS reason
    FROM shaped),
loaded AS (
    SELECT file_id, line_no, gas, program, fields[1] AS site, date,
           {sql.number("fields[3]")} AS mf, {sql.number("fields[4]")} AS sd,
           {sql.number("fields[5]")} AS lat
    FROM checked WHERE reason IS NULL AND program = 'msd'
    UNION ALL
    SELECT file_id, line_no, gas, program, site, date,
           {sql.number("fields[list_position(names, site)]")},
           {sql.number("fields[list_position(names, site || '_sd')]")}, NULL
    FROM (SELECT *, unnest(stations) AS site FROM checked
          WHERE reason IS NULL AND program = 'combined')),
newest AS (
    SELECT * FROM headers WHERE is_sound QUALIFY row_number() OVER (
        PARTITION BY gas, program ORDER BY fetched_at DESC, file_id DESC) = 1)
"""


def scan_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load the long-format downloads, quarantining invalid files and lines."""
    folder = new_scratch_path(spark, "downloads")
    return ingest.load_long(
        _stage_and_read_downloads(Network(spark, data_dir), folder, LONG_PROGRAM),
        folder,
    ).read()


SCAN_LONG_SQL = f"""{PARSED_DOWNLOADS_SQL}
SELECT * EXCLUDE (program) FROM loaded WHERE program = 'msd'
"""


def scan_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the wide-format downloads and unpivot each file using its own header."""
    network = Network(spark, data_dir)
    folder = new_scratch_path(spark, "downloads")
    return ingest.load_wide(
        _stage_and_read_downloads(network, folder, WIDE_PROGRAM),
        network["sites"],
        folder,
    ).read()


_WIDE_VALUES = "(SELECT * EXCLUDE (lat) FROM {} WHERE program = 'combined')"

SCAN_WIDE_SQL = f"""{PARSED_DOWNLOADS_SQL}
SELECT file_id, site, date, gas, mf, sd, lat FROM {sql.with_latitude(_WIDE_VALUES.format("loaded"))}
"""


def load_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the downloads to a CSV folder and load it using only file names and headers."""
    network = Network(spark, data_dir)
    csv_dir = new_scratch_path(spark, "csv")
    file_name_expr = "format_string('%s_%d.csv', gas, file_id) AS file"
    write_text_files(
        network["source_files"].selectExpr(file_name_expr, "ifnull(body, '') AS text"),
        csv_dir,
    )
    return ingest.load_csv_folder(
        csv_dir, network["sites"], new_scratch_path(spark, "loaded")
    ).read()


def _loaded_rows_sql(program: str) -> str:
    files_sql = f"(SELECT * REPLACE ('{program}' AS program) FROM source_files)"
    return f"({PARSED_DOWNLOADS_SQL.replace('source_files', files_sql)} SELECT * FROM loaded)"


LOAD_CSV_FOLDER_SQL = f"""
SELECT gas || '_' || file_id || '.csv' AS file, line_no, site, gas, program, date, mf, sd,
       CASE program WHEN 'msd' THEN v.lat ELSE {sql.finite_or_null("s.lat")} END AS lat
FROM ({_loaded_rows_sql("msd")} UNION ALL {_loaded_rows_sql("combined")}) v LEFT JOIN sites s USING (site)
"""


def source_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected files and lines with their reasons, for reporting to the supplier."""
    files_df = read_headers(Network(spark, data_dir)["source_files"])
    return ingest.quarantine_rejects(
        files_df, new_scratch_path(spark, "downloads")
    ).read()


SOURCE_QUARANTINE_SQL = f"""{PARSED_DOWNLOADS_SQL}
SELECT file_id, line_no, gas, program, reason, line FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, 0, gas, program, 'empty_file', NULL FROM headers WHERE header IS NULL
UNION ALL
SELECT file_id, header_no, gas, program, 'bad_header', header FROM headers WHERE NOT is_sound
"""


def annual_means_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store annual means from the latest readable download of each gas."""
    network = Network(spark, data_dir)
    folder = new_scratch_path(spark, "downloads")
    files_df = _stage_and_read_downloads(network, folder, LONG_PROGRAM, WIDE_PROGRAM)
    return ingest.annual_means_from_files(files_df, network, folder, SETTINGS).read()


_LATEST_MEANS = f"""{PARSED_DOWNLOADS_SQL},
chosen AS (
    SELECT * FROM loaded
    WHERE file_id IN (SELECT file_id FROM newest JOIN {sql.CATALOG} USING (gas, program))),
observations AS (
    SELECT * FROM chosen WHERE program = 'msd'
    UNION ALL SELECT * FROM {sql.with_latitude(sql.interpolate_gaps(_WIDE_VALUES.format("chosen")))}),
means AS {sql.annual(sql.monthly(sql.background("observations")))}
"""

ANNUAL_MEANS_FROM_FILES_SQL = f"{_LATEST_MEANS} SELECT * FROM means"


def publish_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a full release from staged downloads and return each mean with its source file ID."""
    network = Network(spark, data_dir)
    folder = new_scratch_path(spark, "release")
    files_df = _stage_and_read_downloads(
        network, new_scratch_path(spark, "downloads"), LONG_PROGRAM, WIDE_PROGRAM
    )
    audited_df = ingest.publish_from_files(
        files_df, network, folder, SETTINGS
    ).audited_means()
    return audited_df.join(ingest.downloads_used(spark, folder).read(), "gas").select(
        *ANNUAL_KEY, "file_id", *MEAN_COLUMNS, "file_mean", "snapshot_mean"
    )


PUBLISH_FROM_FILES_SQL = f"""{_LATEST_MEANS}
SELECT gas, period, year, file_id, {sql.MEAN_COLUMN_LIST}, {sql.ROUND_TRIP_COLUMNS}
FROM means JOIN (SELECT DISTINCT gas, file_id FROM chosen) USING (gas)
"""


def download_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive downloads of each gas to identify which gases need a refresh."""
    return ingest.diff_downloads(Network(spark, data_dir)["source_files"])


DOWNLOAD_DIFF_SQL = f"""{PARSED_DOWNLOADS_SQL},
entries AS (SELECT file_id, site, date, last(mf ORDER BY line_no) AS mf FROM loaded GROUP BY ALL),
pairs AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY gas, program ORDER BY fetched_at, file_id)
           AS previous_file_id, gas, program
    FROM headers WHERE is_sound QUALIFY previous_file_id IS NOT NULL),
matched AS (
    SELECT p.*, count(n.site) AS in_new, count(o.site) AS in_both,
           count(o.site) FILTER (n.mf IS DISTINCT FROM o.mf) AS changed
    FROM pairs p LEFT JOIN entries n USING (file_id)
    LEFT JOIN entries o ON o.file_id = previous_file_id AND o.site = n.site AND o.date = n.date
    GROUP BY ALL)
SELECT file_id, previous_file_id, gas, program, in_new - in_both AS added,
       (SELECT count(*) FROM entries e WHERE e.file_id = previous_file_id) - in_both AS removed,
       changed, in_both - changed AS unchanged
FROM matched
"""


def _stage_and_read_downloads(
    network: Network, folder: str, *programs: str
) -> DataFrame:
    stage_downloads(
        network["source_files"].filter(F.col("program").isin(*programs)), folder
    )
    return read_staged(network.spark, folder)
