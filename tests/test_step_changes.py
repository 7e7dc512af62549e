"""Check that step changes are the same whether a gas is processed in one task or many."""

from __future__ import annotations

import re
from math import nan

import pytest
from pytest import approx

from tests.rows import month, months, obs, collect_sorted
from tests.test_scale import get_executed_plan
from zonalis.operators import stations
from zonalis.sources.network import create_small_table

SITES = [
    ("a", 40.0, 0.0),
    ("b", 50.0, 0.0),
    ("alone", -50.0, 0.0),
    ("unlocated", nan, 0.0),
]


def series(gas: str | None, site: str | None, values: list) -> list[tuple]:
    return [
        obs(site, day, mf, gas=gas)
        for day, mf in zip(months("2020-01", len(values)), values)
    ]


def test_low_volume_gas_is_shuffled_once(spark):
    rows = series("G", "a", [10] * 13 + [20] * 14) + series("G", "b", [10] * 27)
    result = stations.detect_step_changes(
        create_small_table(spark, "obs_long", rows),
        create_small_table(spark, "sites", SITES),
    )
    assert len(result.collect()) == 2
    final_plan = get_executed_plan(result).split("== Initial Plan ==")[0]
    assert re.findall(r"Exchange hashpartitioning\((\D+)\d+, \d+\)", final_plan) == [
        "gas#"
    ]
    assert final_plan.count("Exchange hashpartitioning") == 1


def test_partition_count_scales_with_years_and_skewed_gas_is_split(spark, monkeypatch):
    monkeypatch.setattr(stations, "YEARS_PER_TASK", 10)
    monkeypatch.setattr(stations, "MAX_GAS_YEARS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sites_df = session.range(200).selectExpr("string(id) AS site", "45d AS lat")
    dates_df = session.range(24).selectExpr(
        "add_months(DATE '2020-01-01', int(id)) AS date"
    )
    obs_df = sites_df.crossJoin(dates_df).selectExpr(
        "'G' AS gas", "site", "date", "1d AS mf"
    )
    result = stations.detect_step_changes(obs_df, sites_df)
    n_partitions = max(40, spark.sparkContext.defaultParallelism)
    assert re.search(
        rf"hashpartitioning\(gas#\d+, {n_partitions}\), REPARTITION",
        get_executed_plan(result),
    )
    partition_ids = result.selectExpr("spark_partition_id() AS task").toPandas()["task"]
    assert len(partition_ids) == 200 and partition_ids.value_counts().max() < 100


@pytest.mark.parametrize(
    "session, max_gas_years", [("spark", 1000), ("spark", 0), ("big_spark", 6)]
)
def test_edge_case_results_are_independent_of_skew_threshold(
    request, monkeypatch, session, max_gas_years
):
    monkeypatch.setattr(stations, "MAX_GAS_YEARS", max_gas_years)
    step_values = [10] * 13 + [20] * 14
    sites_without_peers = ("alone", "unlocated", "unknown", None)
    rows = [
        *series("G", "a", [mf - 1 for mf in step_values]) * 2,
        *series("G", "a", [mf + 2 for mf in step_values] + [nan, None, 30]),
        *series("G", "b", [10] * 29),
        *(
            row
            for site in sites_without_peers
            for row in series("G", site, step_values)
        ),
        ("G", "a", None, 5.0, None, None, 1),
        *series("flat", "a", [3] * 30),
        *series("flat", "b", [0] + [6] * 29),
        *series(None, "a", step_values),
        *series(None, "b", step_values),
    ]
    spark = request.getfixturevalue(session)
    obs_df = create_small_table(spark, "obs_long", rows)
    sites_df = create_small_table(spark, "sites", SITES)
    assert collect_sorted(stations.detect_step_changes(obs_df, sites_df)) == [
        ("G", "a", month("2021-02"), 13, 14, 1, 2),
        ("G", "b", month("2021-02"), 13, 14, 1, 0.5),
        ("flat", "a", month("2021-02"), 12, 17, 0.5, 0.5),
        ("flat", "b", month("2021-01"), 12, 18, approx(22 / 12), 2),
    ]
    assert stations.detect_step_changes(obs_df.limit(0), sites_df).isEmpty()
