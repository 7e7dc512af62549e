"""Tests for release file contents and the effects of reruns, refreshes and failures."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pytest import approx

from tests.rows import (
    STATIONS,
    THROUGH_2022,
    month,
    months,
    make_network,
    obs,
    make_ramp_rows,
    collect_sorted,
)
from zonalis import cli
from zonalis.operators.gaps import gapfill_monthly
from zonalis.plans.ingest import publish_from_files
from zonalis.plans.means import gas_means
from zonalis.plans.publish import (
    Release,
    publish_all,
    publish_observations,
    refresh_gas,
)
from zonalis.sources.downloads import read_csv_folder
from zonalis.sources.files import write_text_files
from zonalis.sources.tables import StoredTable

CATALOG = [("B", 1, "msd"), ("A", 2, None), ("Empty", 0, "combined")]
TEMPLATES = [
    ("per_gas", "# {gas}: {aggregation_range}\n# {generated_on} °\n"),
    ("all_gases", "# all\n"),
]


def make_two_gas_network(spark, offset=0):
    rows = (
        make_ramp_rows("A", offset)
        + make_ramp_rows("B", offset + 100)[48:]
        + make_ramp_rows("Unlisted")
    )
    return make_network(
        spark, obs_long=rows, gas_catalog=CATALOG, header_templates=TEMPLATES
    )


def texts(folder):
    return {
        path.name: path.read_bytes().decode() for path in Path(folder).rglob("*.csv")
    }


def max_chart_value_by_gas(release):
    return dict(collect_sorted(release.chart_data.read().groupBy("gas").max("value")))


def test_publish_all_writes_expected_files(spark, folder):
    release = publish_all(make_two_gas_network(spark), folder, THROUGH_2022)
    files = texts(folder)
    assert len(files) == 6
    assert files["B_jan_yearly.csv"] == (
        "# B: Jul 1 (of the previous year) to Jun 30\n# 2023-06-15 08:30:00 °\n"
        "year,HN,LN,LS,HS,Global\n"
        "2021,NaN,NaN,NaN,NaN,NaN\n"
        "2022,124.500,124.500,124.500,124.500,124.500\n"
        "2023,NaN,NaN,NaN,NaN,NaN\n"
    )
    assert files["global_jul_annual_means.csv"] == (
        "# all\nyear,B,A\n2020,NaN,6.500\n2021,118.500,18.500\n2022,130.500,30.500\n"
    )
    assert collect_sorted(release.gases_without_data.read(), "gas", "source_rows") == [
        ("Empty", 0)
    ]
    assert max_chart_value_by_gas(release) == {"A": 36, "B": 136}


def test_refresh_updates_only_the_requested_gas(spark, folder):
    publish_all(make_two_gas_network(spark), folder, THROUGH_2022)
    before = texts(folder)
    release = refresh_gas(
        make_two_gas_network(spark, offset=1), "A", folder, THROUGH_2022
    )
    after = texts(folder)
    assert {name for name in after if after[name] != before[name]} == {
        "A_jan_yearly.csv",
        "A_jul_yearly.csv",
    }
    assert max_chart_value_by_gas(release) == {"A": 37, "B": 136}


def make_network_without_gas_b(spark):
    return make_network(
        spark,
        obs_long=make_ramp_rows("A"),
        gas_catalog=CATALOG,
        header_templates=TEMPLATES,
    )


def test_republish_clears_stale_values_for_gas_without_data(spark, folder):
    publish_all(make_two_gas_network(spark), folder, THROUGH_2022)
    unmanaged_file = Path(folder, "data_files", "Empty_jul_yearly.csv")
    unmanaged_file.write_text("# put here by hand\n")
    release = publish_all(make_network_without_gas_b(spark), folder, THROUGH_2022)
    assert collect_sorted(release.published_means().select("gas").distinct()) == [
        ("A",)
    ]
    assert texts(folder)["B_jul_yearly.csv"].endswith("°\nyear,HN,LN,LS,HS,Global\n")
    assert (
        max_chart_value_by_gas(release) == {"A": 36}
        and unmanaged_file.read_text() == "# put here by hand\n"
    )

    release = publish_all(
        make_network(spark, header_templates=TEMPLATES), folder, THROUGH_2022
    )
    assert release.published_means().isEmpty() and max_chart_value_by_gas(release) == {}
    assert texts(folder)["global_jan_annual_means.csv"] == "# all\nyear\n"


def test_refresh_without_data_clears_only_the_requested_gas(spark, folder):
    publish_all(make_two_gas_network(spark), folder, THROUGH_2022)
    before = texts(folder)
    release = refresh_gas(make_network_without_gas_b(spark), "B", folder, THROUGH_2022)
    changed = {name for name, text in texts(folder).items() if text != before[name]}
    assert changed == {"B_jan_yearly.csv", "B_jul_yearly.csv"}
    assert collect_sorted(release.published_means().select("gas").distinct()) == [
        ("A",)
    ]
    assert max_chart_value_by_gas(release) == {"A": 36}


def test_publish_reads_observations_once(spark, folder):
    network = make_two_gas_network(spark)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    obs_df = network["obs_long"].mapInArrow(count_rows, network["obs_long"].schema)
    publish_observations(obs_df, network, folder, THROUGH_2022)
    assert rows_read.value == network["obs_long"].count()


def test_gap_filling_applies_to_long_and_wide_sources(spark, folder):
    endpoints = {"2020-01": 0, "2021-01": 366}
    columns = [f"{site}{suffix}" for site in STATIONS for suffix in ("", "_sd")]
    wide_rows = [("W", month(day), *[str(mf), ""] * 4) for day, mf in endpoints.items()]
    network = make_network(
        spark,
        obs_long=[
            obs(site, day, mf) for day, mf in endpoints.items() for site in STATIONS
        ],
        obs_wide=spark.createDataFrame(wide_rows, ["gas", "date", *columns]),
        gas_catalog=[("G", 0, "msd"), ("W", 1, "combined")],
        header_templates=TEMPLATES,
    )
    release = publish_all(network, folder, THROUGH_2022, gapfill_monthly)
    # The day offsets of the 2020 month starts sum to 2,008, so the mean is 2008 / 12.
    assert texts(folder)["global_jul_annual_means.csv"] == (
        "# all\nyear,G,W\n2020,167.333,167.333\n2021,NaN,NaN\n"
    )
    filled_df = release.annual.read().filter("gas = 'W'")
    assert collect_sorted(filled_df, "period", "year", "n_filled") == [
        ("jan", 2020, 20),
        ("jan", 2021, 24),
        ("jul", 2020, 44),
        ("jul", 2021, 0),
    ]
    assert release.chart_data.read().filter("kind = 'site'").count() == 2 * 4 * 13


def test_publishes_from_csv_folder(spark, tmp_path, folder):
    long_lines = [
        f"{site},{day},{mf},,{lat}"
        for _, site, day, mf, _, lat, _ in make_ramp_rows()[:48]
    ]
    site_header = ",".join(f"{site},{site}_sd" for site in STATIONS)
    wide_lines = [
        f"{day}" + (",nd," if day.month == 5 else ",7,") * 4
        for day in months("2020-01", 12)
    ]
    (tmp_path / "A.csv").write_text(
        "\n".join(["site,date,mf,sd,lat", *long_lines, "cut,line"])
    )
    (tmp_path / "W_new.csv").write_text("\n".join([f"date,{site_header}", *wide_lines]))
    catalog = [("W", 0, "combined"), ("A", 1, "msd"), ("B", 2, "msd")]
    network = make_network(spark, gas_catalog=catalog, header_templates=TEMPLATES)
    release = publish_from_files(
        read_csv_folder(spark, str(tmp_path)), network, folder, THROUGH_2022
    )

    files = texts(folder)
    assert len(files) == 6
    assert files["global_jul_annual_means.csv"] == "# all\nyear,W,A\n2020,7.000,6.500\n"
    assert files["A_jul_yearly.csv"] == (
        "# A: Jan 1 to Dec 31\n# 2023-06-15 08:30:00 °\n"
        "year,HN,LN,LS,HS,Global\n2020,6.500,6.500,6.500,6.500,6.500\n"
    )
    assert max_chart_value_by_gas(release) == {"A": 12, "W": approx(7)}
    assert collect_sorted(release.gases_without_data.read(), "gas") == [("B",)]
    quarantined_df = StoredTable(spark, f"{folder}/quarantine").read()
    assert collect_sorted(quarantined_df, "file_id", "line_no", "reason") == [
        ("A.csv", 50, "field_count")
    ]


def test_gas_means_returns_all_observations_or_logs_missing_data(spark, caplog):
    network = make_network(
        spark,
        obs_long=[*make_ramp_rows("U"), obs("town", "2030-01", 1, 3.0, "U")]
        + make_ramp_rows(),
    )
    result = gas_means(network, "U", THROUGH_2022)
    assert result.observations.count() == 145 and result.annual.count() == 7
    assert (
        gas_means(network, "Absent").annual.isEmpty()
        and "No data for Absent" in caplog.text
    )


def test_refresh_publishes_gas_missing_from_catalog(spark, folder):
    for gas in ("Unlisted", "Empty"):
        refresh_gas(make_two_gas_network(spark), gas, folder, THROUGH_2022)
    assert set(texts(folder)) == {"Unlisted_jan_yearly.csv", "Unlisted_jul_yearly.csv"}


def test_empty_input_writes_no_data_products(spark, folder):
    release = publish_all(make_network(spark), folder, THROUGH_2022)
    assert texts(folder) == {} and not release.chart_data.exists()
    assert release.published_means().isEmpty()
    assert collect_sorted(release.gases_without_data.read(), "gas") == [("G",)]


def test_rerun_after_failure_overwrites_partial_output(
    spark, folder, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Release, "write_snapshots", lambda *_: 1 / 0)
        publish_all(make_two_gas_network(spark, offset=5), folder, THROUGH_2022)
    rerun = publish_all(make_two_gas_network(spark), folder, THROUGH_2022)
    clean_run = publish_all(
        make_two_gas_network(spark), str(tmp_path / "clean"), THROUGH_2022
    )
    assert texts(rerun.folder) == texts(clean_run.folder)
    assert collect_sorted(rerun.chart_data.read()) == collect_sorted(
        clean_run.chart_data.read()
    )


def test_failed_write_preserves_existing_file(spark, folder):
    def write_file(text_expr):
        chunks_df = spark.range(50_000).selectExpr(
            "'a.csv' AS file", "id", f"{text_expr} AS text"
        )
        write_text_files(chunks_df, folder, ["id"])

    write_file("'x'")
    with pytest.raises(PySparkException):
        write_file("IF(id < 40000, 'yyyy', NULL)")
    assert [path.name for path in Path(folder).iterdir()] == ["a.csv"]
    assert texts(folder) == {"a.csv": "x" * 50_000}


def test_write_rejects_path_traversal_in_file_name(spark, folder):
    with pytest.raises(PySparkException, match="not a plain file name"):
        write_text_files(spark.sql("SELECT '../a.csv' AS file, 'x' AS text"), folder)


def test_cli_forwards_options(spark, awkward_dir, folder):
    options = ["--gas", "007", "--as-of", "2030-01-02", "--end-year", "2020"]
    cli.main([awkward_dir, f"file:{folder}", *options], spark)
    lines = texts(folder)["007_jul_yearly.csv"].splitlines()
    assert "# 2030-01-02 00:00:00" in lines and lines[-1].startswith("2020,")


@pytest.mark.parametrize("method", cli.GAP_FILL_METHODS)
def test_gap_filling_produces_mean_for_missing_year(spark, awkward_dir, folder, method):
    options = [
        "--gas",
        "AB",
        "--as-of",
        "2025-09-15",
        "--corrected",
        "--fill-gaps",
        method,
    ]
    cli.main([awkward_dir, folder, *options], spark)
    means_df = Release(spark, folder).published_means().filter("period = 'jul'")
    mean_by_year = dict(collect_sorted(means_df, "year", "global_mean"))
    assert mean_by_year[2020] < mean_by_year[2021] < mean_by_year[2022]
