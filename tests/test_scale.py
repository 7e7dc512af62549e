"""Check that query plans avoid cross joins and single-partition stages and split skewed keys."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.rows import collect_sorted
from zonalis.operators.rules import filter_background, with_site_list_flags
from zonalis.queries import (
    corrections,
    gaps,
    means,
    quality,
    sensitivity,
    stations,
    trends,
)
from zonalis.scale.joins import count_salts, fits_broadcast, join_skewed, join_lookup
from zonalis.scale.ordering import with_neighbours
from zonalis.scale.scratch import (
    ScratchTable,
    new_scratch_path,
    materialize,
    get_shared_folder,
    temporary_space,
)
from zonalis.sources.network import create_small_table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df) -> float:
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_rows(spark, n_rows):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(n_rows, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id % 1000) AS key", "id"
    )


@pytest.fixture
def unmerged(spark):
    """Return a session with broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize(
    "query",
    [
        means.annual_means,
        means.running_annual_means,
        gaps.gapfilled_annual_means,
        quality.validate_rules,
        quality.blank_year_causes,
        corrections.annual_mean_vintages,
        sensitivity.leave_one_site_out,
        sensitivity.rule_sensitivity,
        stations.step_changes,
        stations.site_band_bias,
        trends.fastest_growing_gases,
        trends.tracer_correlation,
        trends.zonal_surface,
    ],
)
def test_large_table_plans_avoid_non_scalable_operators(big_spark, data_dir, query):
    plan = get_executed_plan(query(big_spark, data_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Arrow", plan)


def test_annual_means_prunes_scans_and_avoids_sort_merge_join(spark, data_dir, capsys):
    means.annual_means(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and "LessThanOrEqual(date,2024-12-31)" in plan
    assert not any(
        re.search(r"[,_]sd:", schema) for schema in re.findall("ReadSchema: .*", plan)
    )


def test_each_source_is_scanned_once_with_large_rule_tables(big_spark, data_dir):
    plan = get_executed_plan(means.annual_means(big_spark, data_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*\bdate#", plan)) == 2


def test_catalog_filter_is_applied_before_interpolation(spark, data_dir):
    above_window, below_window = get_executed_plan(
        means.monthly_means(spark, data_dir)
    ).split("Window [lag", 1)
    assert above_window.count("LeftSemi") == 1 and below_window.index(
        "LeftSemi"
    ) > below_window.index("posexplode")


def test_small_file_with_large_arrays_is_not_broadcast(spark, folder):
    sites_expr = "transform(sequence(1, 2000), n -> 's' || n) AS sites"
    spark.range(1500, numPartitions=1).selectExpr(
        "'g' || id AS gas", sites_expr
    ).write.parquet(folder)
    site_rules = spark.read.parquet(folder)
    assert fits_broadcast(site_rules)
    df = spark.range(10).selectExpr("'g' || id AS gas", "'s' || id AS site")
    plan = get_executed_plan(filter_background(df, site_rules))
    assert "Coalesce 1" not in plan and re.search(
        r"SortMergeJoin \[gas#\d+, site#", plan
    )


def test_single_gas_month_batch_is_distributed_without_aqe(unmerged):
    unmerged.conf.set("spark.sql.adaptive.enabled", "false")
    unmerged.conf.set("spark.sql.shuffle.partitions", "64")
    df = unmerged.range(50_000).selectExpr(
        "'G' AS gas", "string(id) AS site", "DATE '2020-01-01' AS date"
    )
    site_rules = create_small_table(unmerged, "site_rules", [("G", None)])
    assert count_salts(df, table_bytes=100) == 128
    assert (
        max_partition_fraction(with_site_list_flags(df, site_rules, ["site", "date"]))
        < 0.1
    )
    assert "hash(G, site#" in get_executed_plan(filter_background(df, site_rules))


def test_scratch_table_keeps_only_latest_version(spark):
    with ScratchTable(spark) as scratch:
        first_df = scratch.store(spark.range(3))
        second_df = scratch.store(first_df.selectExpr("id + 1 AS id"))
        files = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (first_df, second_df)
        ]
        assert collect_sorted(second_df) == [(1,), (2,), (3,)] and not files[0].exists()
    assert not files[1].parent.exists()


def test_temporary_space_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(1))
    with temporary_space(spark):
        inner_path = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert inner_path.exists()
    assert not inner_path.parent.parent.exists() and materialize(outer_df).count() == 1


def test_yearly_top_ten_applies_partial_limit_before_shuffle(spark, data_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(trends.fastest_growing_gases(spark, data_dir)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(unmerged, how):
    skewed_df = make_skewed_rows(unmerged, 4000)
    lookup_df = unmerged.range(500).selectExpr("id AS key", "-id AS v")
    assert collect_sorted(
        join_lookup(skewed_df, lookup_df, ["key"], how, spread_by="id")
    ) == collect_sorted(skewed_df.join(lookup_df, "key", how))


def test_salted_lookup_reduces_partition_skew(unmerged):
    skewed_df = make_skewed_rows(unmerged, 40_000)
    lookup_df = unmerged.range(1000).toDF("key")
    assert max_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.5
    assert (
        max_partition_fraction(
            join_lookup(skewed_df, lookup_df, ["key"], spread_by="id")
        )
        < 0.25
    )


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(unmerged):
    unmerged.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    unmerged.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    skewed_df = make_skewed_rows(unmerged, 400_000)
    joined_df = join_skewed(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "inner"
    )
    result = joined_df.groupBy("key").agg(F.expr("sum(id / count)"))
    assert len(result.collect()) == 501 and "skew=true" in get_executed_plan(result)


def test_with_neighbours_matches_window_functions_across_partitions(unmerged):
    df = make_skewed_rows(unmerged, 6000).withColumn(
        "v", F.expr("IF(id % 2500 < 3, id, NULL)")
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_cols = [
        F.expr(expr).over(window)
        for expr in ("row_number()", "lag(v) IGNORE NULLS", "lead(v) IGNORE NULLS")
    ]
    result = with_neighbours(df, ["key"], ["id"], F.col("v"), max_task_rows=1000)
    assert collect_sorted(result) == collect_sorted(df.select("*", *expected_cols))
    assert max_partition_fraction(result) < 0.4


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    assert new_scratch_path(spark, "a").startswith(get_shared_folder(spark))
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
