"""Tests for ingesting raw downloads. All malformed files are synthetic."""

from __future__ import annotations

from datetime import datetime

from tests.rows import THROUGH_2022, month, months, make_network, collect_sorted
from zonalis.plans import ingest
from zonalis.sources import downloads
from zonalis.sources.network import create_small_table
from zonalis.sources.tables import StoredTable

LONG_CSV_HEADER = "site,date,mf,sd,lat\n"


def make_source_files(spark, *bodies, program="msd"):
    rows = [
        (file_id, "G", program, datetime(2023, 1, 1), body)
        for file_id, body in enumerate(bodies)
    ]
    return create_small_table(spark, "source_files", rows)


def test_staging_preserves_file_contents(spark, folder):
    source_df = make_source_files(spark, "\ufeffé\r\nb\rc\n\n", "no end", "", None)
    downloads.stage_downloads(source_df, folder)
    staged_df = downloads.read_staged(spark, folder)
    assert [body for _, body in collect_sorted(staged_df, "file_id", "body")] == [
        "\ufeffé\r\nb\rc\n\n",
        "no end",
        None,
        None,
    ]


def test_load_long_loads_valid_lines_and_quarantines_invalid_lines(spark, folder):
    lines = [
        "a,2020-01-01,1,nd,5",
        "a,2020-01-01",
        "#",
        "a,2020-02-30,1,1,1",
        ",2020-01-01,1,1,1",
    ]
    body = "# note\n\n" + LONG_CSV_HEADER + "\n".join(lines)
    source_df = make_source_files(
        spark, body, body.replace("\n", "\r\n"), "#\n", "site,date\na,2020-01-01"
    )
    for _ in range(2):
        loaded_table = ingest.load_long(source_df, folder)
    assert collect_sorted(loaded_table.read()) == [
        (file_id, 4, "G", "a", month("2020-01"), 1, None, 5) for file_id in (0, 1)
    ]

    quarantine_df = StoredTable(
        spark, f"{folder}/quarantine", downloads.LINE_KEY
    ).read()
    line_errors = [(5, "field_count"), (7, "bad_date"), (8, "no_site")]
    assert collect_sorted(quarantine_df, "file_id", "line_no", "reason") == [
        *((file_id, *error) for file_id in (0, 1) for error in line_errors),
        (2, 0, "empty_file"),
        (3, 1, "bad_header"),
    ]


def test_load_wide_parses_each_file_with_its_own_header(spark, folder):
    source_df = make_source_files(
        spark,
        "date,hn,hn_sd,Global\n2020-01-01,cut\n2020-01-01,1,2,9\n2020-01-01,3,4,9",
        "date,b_sd,Programs,b\n2020-01-01,6,x,5",
        "date,b\n2020-01-01,7",
        program="combined",
    )
    loaded_df = ingest.load_wide(source_df, make_network(spark)["sites"], folder).read()
    assert collect_sorted(loaded_df, "file_id", "site", "mf", "sd", "lat") == [
        (0, "hn", 1, 2, 45),
        (1, "b", 5, 6, None),
    ]


def test_diff_ignores_value_formatting_and_unreadable_files(spark):
    def make_csv(*values):
        return LONG_CSV_HEADER + "\n".join(
            f"{site},2020-01-01,{mf},," for site, mf in values
        )

    old_csv = make_csv(("a", "1.0"), ("b", "nd"), ("c", "3"), ("d", "4"))
    new_csv = make_csv(("a", "9"), ("a", "1e0"), ("b", ""), ("c", ""), ("e", ""))
    diff_df = ingest.diff_downloads(
        make_source_files(spark, old_csv, "junk", new_csv, make_csv())
    )
    assert collect_sorted(diff_df.drop("gas", "program")) == [
        (2, 0, 1, 1, 1, 2),
        (3, 2, 0, 4, 0, 0),
    ]


def test_gases_without_a_readable_download_are_reported(spark, folder):
    network = make_network(spark, gas_catalog=[("G", 0, "msd"), ("H", 1, "msd")])
    source_df = make_source_files(
        spark,
        LONG_CSV_HEADER + "hn,2019-01-01,1,,45",
        LONG_CSV_HEADER + "hn,2020-01-01,1,,45",
        "junk",
    )
    annual_df = ingest.annual_means_from_files(
        source_df, network, folder, THROUGH_2022
    ).read()
    assert collect_sorted(annual_df, "period", "year") == [("jan", 2020), ("jul", 2020)]
    assert collect_sorted(
        StoredTable(spark, f"{folder}/gases_without_download").read(), "gas"
    ) == [("H",)]
    quarantine_df = StoredTable(spark, f"{folder}/quarantine").read()
    assert collect_sorted(quarantine_df, "file_id", "reason") == [(2, "bad_header")]


def test_very_wide_file_is_parsed_without_header_search_or_shuffle(spark):
    sites = range(4000)
    header = ",".join(
        ["date", *(f"s{n}" for n in sites), *(f"s{n}_sd" for n in reversed(sites))]
    )
    cells = ",".join([*(str(n) for n in sites), *(str(-n) for n in reversed(sites))])
    body = "\n".join([header, *(f"{day},{cells}" for day in months("2015-01", 60))])
    files_df = downloads.read_headers(
        make_source_files(spark, body, program="combined")
    )
    values_df = downloads.wide_values(downloads.validate_lines(files_df))
    assert values_df.filter("site = 's' || int(mf) AND sd = -mf").count() == 4000 * 60
    plan = values_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "array_position(names" not in plan


def test_load_csv_folder_infers_gas_from_filename_and_format_from_header(
    spark, tmp_path, folder
):
    bodies = {
        "G.v2 (1%).csv": LONG_CSV_HEADER + "x,2020-01-01,1,2,3",
        "H_a.b.csv": "date,hn_sd,hn\r\n2020-01-01,5,4\r\n2020-01-01,0,0\r\n",
        "G_empty.csv": "",
        "G_other.csv": "date,hn\n",
        "notes.txt": LONG_CSV_HEADER + "x,2020-01-01,1,2,3",
    }
    source_dir = tmp_path / "my files"
    source_dir.mkdir()
    for name, body in bodies.items():
        (source_dir / name).write_bytes(body.encode())
    loaded_df = ingest.load_csv_folder(
        str(source_dir), make_network(spark)["sites"], folder
    ).read()
    assert collect_sorted(loaded_df) == [
        ("G.v2 (1%).csv", 2, "x", "G", "msd", month("2020-01"), 1, 2, 3),
        ("H_a.b.csv", 2, "hn", "H", "combined", month("2020-01"), 4, 5, 45),
    ]
    assert collect_sorted(
        StoredTable(spark, f"{folder}/quarantine").read(), "file_id", "reason"
    ) == [
        ("G_empty.csv", "empty_file"),
        ("G_other.csv", "bad_header"),
        ("H_a.b.csv", "repeated_date"),
    ]
    assert {
        path.name: path.read_bytes().decode() for path in source_dir.iterdir()
    } == bodies
