"""Scalability tests: shuffle size, per-task memory and output file count stay small as input grows."""

from __future__ import annotations

import re
import weakref
from datetime import date
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.rows import (
    THROUGH_2022,
    months,
    make_network,
    obs,
    make_ramp_rows,
    collect_sorted,
)
from tests.test_scale import get_executed_plan, make_skewed_rows
from zonalis.operators import gaps, stations, validation, wide
from zonalis.operators.series import pack_series_years
from zonalis.plans import corrections, means, publish
from zonalis.scale import joins, panels, partitions
from zonalis.sources import files

N_ROWS = 96_000


@pytest.fixture(scope="module")
def revised(spark, tmp_path_factory):
    """One year of data for 8,000 stations with 1% revised, too large to broadcast in this session."""
    session = spark.newSession()
    folder = tmp_path_factory.mktemp("revised")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "500")
    df = session.range(N_ROWS, numPartitions=2).selectExpr(
        "id AS revision_id",
        "'G' AS gas",
        "string(id DIV 12) AS site",
        "make_date(2020, id % 12 + 1, 1) AS date",
        "1d AS mf",
        "0d AS sd",
        "array(45d, 10d, -10d, -45d)[int(id DIV 12 % 4)] AS lat",
        "1 AS n",
    )
    df.drop("revision_id").write.parquet(f"{folder}/obs_long")
    timestamp_exprs = (
        f"TIMESTAMP_NTZ '2023-01-01' AS {name}" for name in ("issued_at", "received_at")
    )
    revisions_df = df.where("revision_id % 101 = 0").selectExpr(
        "*", "'upsert' AS op", *timestamp_exprs
    )
    revisions_df.write.parquet(f"{folder}/obs_revisions")
    table_names = ("obs_long", "obs_revisions")
    return make_network(
        session,
        **{name: session.read.parquet(f"{folder}/{name}") for name in table_names},
    )


def max_shuffle_rows(df) -> float:
    """Execute the DataFrame and return the row count of the largest shuffle in its own query plan."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return max(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)))


def test_solve_shared_reads_stored_shards_without_rescanning_observations(spark):
    obs_df = make_network(
        spark, obs_long=[*make_ramp_rows(), obs("hn", "2020-01", 1, gas="H")]
    )["obs_long"]
    panel = panels.Panel(pack_series_years(obs_df), ["gas"], ["mf"], shard_sites=2)
    result = panel.solve_shared(
        lambda block: np.array([np.nansum(block.layers["mf"]) * block.group["factor"]]),
        lambda total, group: [total],
        "total double",
        spark.sql("SELECT 'G' AS gas, 2 AS factor"),
    )
    assert not re.search(r"FileScan parquet \[[^\]]*\bsite#", get_executed_plan(result))
    assert collect_sorted(result) == [("G", 2 * 4 * 666)]


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_sparse_join_matches_regular_join_regardless_of_filter_saturation(
    revised, monkeypatch, how, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    left_df = revised.spark.range(3000).selectExpr("nullif(id % 1000, 7) AS key", "id")
    right_df = revised.spark.range(300).selectExpr(
        "nullif(id % 200 * 7, 14) AS key", "id AS v"
    )
    assert collect_sorted(
        joins.join_sparse(left_df, right_df, ["key"], how)
    ) == collect_sorted(left_df.join(right_df, "key", how))


def test_vintages_shuffle_only_revised_rows(revised):
    as_of_dates = [date(2022, 1, 1), date(2024, 1, 1)]
    vintages_df = corrections.annual_mean_vintages(revised, as_of_dates, THROUGH_2022)
    assert max_shuffle_rows(vintages_df) < N_ROWS / 20
    assert collect_sorted(vintages_df) == [
        ("G", as_of, 2020, pytest.approx(1)) for as_of in as_of_dates
    ]


def count_sort_tasks(revised, monkeypatch, job) -> int:
    """Return the number of tasks sorting the series when the input is 1,000 times the per-task target size."""
    bytes_per_task = partitions.estimate_input_bytes(revised["obs_long"]) // 1000
    monkeypatch.setattr(partitions, "INPUT_BYTES_PER_TASK", bytes_per_task)
    repartition_pattern = r"hashpartitioning\(gas#\d+, site#\d+, (\d+)\), REPARTITION"
    return int(
        re.search(repartition_pattern, get_executed_plan(job(revised["obs_long"])))[1]
    )


def test_interpolation_parallelism_scales_with_input_size(revised, monkeypatch):
    assert count_sort_tasks(revised, monkeypatch, gaps.interpolate_inside) >= 1000


def make_multi_gas_network(spark, offset: float = 0):
    gases = [f"G{i}" for i in range(3 * spark.sparkContext.defaultParallelism)]
    rows = [row for gas in gases for row in make_ramp_rows(gas, offset)]
    catalog = [(gas, ordinal, "msd") for ordinal, gas in enumerate(gases)]
    return make_network(spark, obs_long=rows, gas_catalog=catalog)


def test_chart_data_for_many_gases_is_written_to_few_sorted_files(spark, folder):
    release = publish.publish_all(
        make_multi_gas_network(spark), folder, THROUGH_2022, gaps.gapfill_monthly
    )
    paths = list(Path(folder, "chart_data").rglob("*.parquet"))
    assert 0 < len(paths) <= spark.sparkContext.defaultParallelism
    for path in paths:
        table = pq.ParquetFile(path).read(["gas"])
        assert table == table.sort_by("gas")
    chart_df = release.chart_data.read(near=spark.sql("SELECT 'G1' AS gas"))
    assert chart_df.where("gas = 'G1' AND kind = 'site'").count() == 4 * 36


def test_map_series_streams_results_without_buffering_the_whole_batch(revised):
    live_refs = []

    def count_results_in_memory(month, mf):
        live_refs[:] = [ref for ref in live_refs if ref() is not None]
        result = np.array([len(live_refs)])
        live_refs.append(weakref.ref(result))
        return [result]

    series_years_df = pack_series_years(
        revised["obs_long"].where("int(site) < 1000")
    ).coalesce(1)
    counts = collect_sorted(
        panels.map_series(series_years_df, count_results_in_memory, "held long"), "held"
    )
    assert len(counts) == 1000 and max(counts) < (200,)


def test_incremental_update_shuffles_only_revised_source_rows(
    revised, folder, monkeypatch
):
    job = corrections.IncrementalAnnualMeans(revised, folder, THROUGH_2022).initialize()
    shuffle_row_counts = []
    monkeypatch.setattr(
        job._store,
        "amend",
        lambda df, *_: shuffle_row_counts.append(max_shuffle_rows(df)),
    )
    job.apply("one", revised["obs_revisions"])
    assert max(shuffle_row_counts) < N_ROWS / 20


def test_outlier_detection_parallelism_scales_with_input_size(revised, monkeypatch):
    assert count_sort_tasks(revised, monkeypatch, stations.outlier_months) >= 1000


def test_reading_merged_table_shuffles_only_revised_rows(revised, folder):
    table = corrections.ObservationTable(revised.spark, folder).load(
        revised["obs_long"]
    )
    merged_df = table.merge(revised["obs_revisions"]).read()
    counts_df = merged_df.selectExpr("count(*)", "count(revision_id)")
    assert max_shuffle_rows(counts_df) < N_ROWS / 20
    assert collect_sorted(counts_df) == [(N_ROWS, 951)]


def test_gapfilled_annual_means_parallelism_scales_with_input_size(
    revised, monkeypatch
):
    def compute_annual_means(df):
        return means.gapfilled_annual_means(
            revised.replacing(obs_long=df), THROUGH_2022
        )

    assert count_sort_tasks(revised, monkeypatch, compute_annual_means) >= 1000


def test_duplicate_key_validation_shuffles_only_duplicate_rows(revised):
    source_df = revised["obs_long"]
    obs_df = source_df.union(revised["obs_revisions"].select(*source_df.columns))
    invalid_df = validation.offending_rows(obs_df, revised["sites"], THROUGH_2022)
    duplicates_df = invalid_df.where("array_contains(reasons, 'repeated_key')")
    assert (
        max_shuffle_rows(duplicates_df) < N_ROWS / 20
        and duplicates_df.count() == 2 * 951
    )


def test_outage_detection_parallelism_scales_with_input_size(revised, monkeypatch):
    assert count_sort_tasks(revised, monkeypatch, gaps.site_outages) >= 1000


def test_refresh_gas_adds_at_most_one_chart_data_file(spark, folder):
    chart_table = publish.Release(spark, folder).chart_data
    chart_table.replace(publish.chart_data(make_multi_gas_network(spark), THROUGH_2022))
    publish.refresh_gas(
        make_multi_gas_network(spark, offset=1), "G1", folder, THROUGH_2022
    )
    paths = list(Path(folder, "chart_data").rglob("*.parquet"))
    assert len(paths) <= spark.sparkContext.defaultParallelism + 1
    max_by_gas = dict(collect_sorted(chart_table.read().groupBy("gas").max("value")))
    assert max_by_gas.pop("G1") == 37 and set(max_by_gas.values()) == {36}


def count_buffered_years(revised, folder, monkeypatch, job) -> float:
    """Count the (gas, site, year) groups buffered across all tasks, given one input file per month."""
    revised["obs_long"].repartitionByRange(12, "date").write.parquet(folder)
    obs_df = revised.spark.read.parquet(folder)
    bytes_per_task = partitions.estimate_input_bytes(obs_df) // (
        2 * revised.spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(partitions, "INPUT_BYTES_PER_TASK", bytes_per_task)
    result = job(obs_df.where("month(date) != 6"))
    assert result.collect()
    explain = revised.spark._jvm.PythonSQLUtils.explainString
    plan = explain(result._jdf.queryExecution(), "formatted")
    exchange_pattern = (
        r"\((\d+)\) Exchange\n.*\n.*hashpartitioning\(gas#\d+, site#\d+, year#"
    )
    node_id = re.search(exchange_pattern, plan)[1]
    return float(re.search(rf"rowCount=(.*)\)\n.*Exchange \({node_id}\)", plan)[1])


def test_gapfill_buffers_each_series_year_in_a_single_task(
    revised, folder, monkeypatch
):
    sites_df = revised["obs_long"].selectExpr("site", "lat", "0d AS lon").distinct()

    def compute_annual_means(df):
        network = revised.replacing(obs_long=df, sites=sites_df)
        return means.gapfilled_annual_means(network, THROUGH_2022)

    assert (
        count_buffered_years(revised, folder, monkeypatch, compute_annual_means)
        == N_ROWS / 12
    )


def test_clustering_splits_hot_key_across_partitions(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = make_skewed_rows(session, N_ROWS)
    bytes_per_task = partitions.estimate_input_bytes(skewed_df) // (
        8 * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(partitions, "INPUT_BYTES_PER_TASK", bytes_per_task)
    clustered_df = partitions.cluster_large_input(skewed_df, ["key"])
    assignments = clustered_df.selectExpr(
        "key", "id", "spark_partition_id() AS task"
    ).toPandas()
    assert (
        len(assignments) == N_ROWS
        and assignments["task"].value_counts().max() < N_ROWS / 5
    )
    assert assignments.query("key > 0").groupby("key")["task"].nunique().median() == 1


def test_outage_detection_buffers_each_series_year_in_a_single_task(
    revised, folder, monkeypatch
):
    assert (
        count_buffered_years(revised, folder, monkeypatch, gaps.site_outages)
        == N_ROWS / 12
    )


def test_outages_are_detected_for_all_patterns_of_valid_nan_and_absent_months(spark):
    dates = months("2020-09", 8)
    rows = []
    expected = []
    for site in map("".join, product("VLA", repeat=len(dates))):
        present_months = (
            (day, status) for day, status in zip(dates, site) if status != "A"
        )
        rows += [
            obs(site, day, 1 if status == "V" else np.nan)
            for day, status in present_months
        ]
        for outage in re.finditer("(?<=V)[LA]+(?=V)", site):
            date_range = dates[outage.start()], dates[outage.end() - 1]
            expected.append(
                ("G", site, *date_range, len(outage[0]), outage[0].count("L"))
            )
    assert collect_sorted(
        gaps.site_outages(make_network(spark, obs_long=rows)["obs_long"])
    ) == sorted(expected)


def test_many_gas_files_are_read_into_few_partitions(spark, folder):
    release = publish.Release(spark, folder)
    n_cores = spark.sparkContext.defaultParallelism
    Path(release.data_files).mkdir(parents=True)
    for i, text in enumerate(
        ["# é\n\n1,2\n", "a\r\nb\rc", "\n", "a\n\n", ""] * 20 * n_cores
    ):
        Path(release.data_files, f"G{i}_jul_yearly.csv").write_bytes(text.encode())
    lines_df = release.gas_file_lines()
    expected_df = files.read_text_lines(spark, [release.data_files])
    assert lines_df.rdd.getNumPartitions() <= n_cores
    assert collect_sorted(files.number_lines(lines_df)) == collect_sorted(
        files.number_lines(expected_df)
    )


def test_measured_cells_finds_stations_without_sorting_by_site(spark):
    non_null_row_ids = {"s0": 0, "s31_sd": 1, "s32": 1, "s69": 2}
    column_names = [f"s{i}{suffix}" for i in range(70) for suffix in ("", "_sd")]
    wide_df = spark.range(4).selectExpr(
        "IF(id < 2, 'G', 'H') AS gas",
        "make_date(2020, id + 1, 1) AS date",
        *(
            f"IF(id = {non_null_row_ids.get(name, -1)}, 'nd', NULL) AS {name}"
            for name in column_names
        ),
    )
    cells_df = wide.measured_cells(wide_df)
    assert not re.search(r"Sort \[[^\]]*site#", get_executed_plan(cells_df))
    expected_series = [("G", "s0"), ("G", "s31"), ("G", "s32"), ("H", "s69")]
    assert collect_sorted(cells_df, "gas", "site") == sorted(2 * expected_series)
    assert wide.measured_cells(wide_df.select("gas", "date")).isEmpty()
