"""Corrections produce the same result regardless of batching, ordering or job restarts."""

from __future__ import annotations

from datetime import date
from math import nan
from pathlib import Path

import pytest
from pytest import approx

from tests.compare import assert_same_rows
from tests.rows import (
    STATIONS,
    THROUGH_2022,
    month,
    make_network,
    obs,
    make_ramp_rows,
    revision,
    collect_sorted,
)
from tests.stops import stopping_before
from zonalis.operators import annual, bands
from zonalis.operators.revisions import build_revision_history
from zonalis.plans import corrections
from zonalis.plans.annual_store import build_annual_rows
from zonalis.sources.network import create_small_table

SOURCE = [
    obs("hn", "2020-01", 1),
    obs("hn", "2020-01", 3),
    obs("ln", "2020-01", 5),
    *[obs("ls", "2020-01", 7)] * 2,
]
EARLY_REVISIONS = [revision(9, "hn", "2020-01", 10), revision(8, "ln", "2020-01", 20)]
LATE_REVISIONS = [
    revision(1, "hn", "2020-01", 11, issued=2),
    revision(2, "hn", "2020-01", 12, issued=2),
    revision(3, "ln", "2020-01", None, issued=2),
    revision(4, "hs", "2020-01", 40),
]


@pytest.mark.parametrize(
    "batches",
    [
        [EARLY_REVISIONS + LATE_REVISIONS + LATE_REVISIONS],
        [EARLY_REVISIONS, LATE_REVISIONS],
        [LATE_REVISIONS, EARLY_REVISIONS],
    ],
)
def test_merge_is_independent_of_batching_and_order(spark, folder, batches):
    table = corrections.ObservationTable(spark, folder).load(
        create_small_table(spark, "obs_long", SOURCE)
    )
    for batch in batches:
        table.merge(create_small_table(spark, "obs_revisions", batch))
    merged = collect_sorted(table.read(), "site", "mf", "revision_id")
    assert merged == [("hn", 12, 2), ("hs", 40, 4), ("ls", 7, None), ("ls", 7, None)]


def test_repeated_merge_writes_no_new_files(spark, folder):
    def merge_and_list_files():
        table = corrections.ObservationTable(spark, folder).load(
            create_small_table(spark, "obs_long", SOURCE)
        )
        table.merge(create_small_table(spark, "obs_revisions", LATE_REVISIONS))
        return set(Path(folder).rglob("*"))

    assert merge_and_list_files() == merge_and_list_files()


def test_history_orders_versions_by_issue_time(spark):
    net = make_network(
        spark,
        obs_long=SOURCE,
        obs_revisions=LATE_REVISIONS + EARLY_REVISIONS + EARLY_REVISIONS,
    )
    history = build_revision_history(net["obs_long"], net["obs_revisions"]).filter(
        "site = 'hn'"
    )
    assert collect_sorted(
        history, "version", "revision_id", "previous_mf", "is_current"
    ) == [
        (1, 9, 2, False),
        (2, 1, 10, False),
        (3, 2, 11, True),
    ]


@pytest.mark.parametrize("table", ["monthly", "annual"])
def test_interrupted_update_resumes_and_rewrites_only_affected_years(
    spark, folder, table
):
    net = make_network(spark, obs_long=[*make_ramp_rows(), obs("hn", "2015-03", 1)])
    changes = [revision(1, "hn", "2020-09", 9 + 48), revision(2, "hn", "2015-03", None)]
    batch = create_small_table(spark, "obs_revisions", changes)

    def start_job():
        return corrections.IncrementalAnnualMeans(
            net, folder, THROUGH_2022
        ).initialize()

    first_job = start_job()
    with stopping_before(table, "revisions_june"):
        first_job.apply("june", batch)
    result = start_job().apply("june", batch).apply("june", batch).read()

    assert collect_sorted(result.filter("period = 'jul'"), "year", "global_mean") == [
        (2020, approx(7.5)),
        (2021, approx(18.5)),
        (2022, approx(30.5)),
    ]
    (changes_path,) = Path(folder, "annual").glob("*-changes-*")
    rewritten = (
        spark.read.parquet(str(changes_path)).select("period", "year").distinct()
    )
    assert collect_sorted(rewritten) == [
        ("jan", 2015),
        ("jan", 2021),
        ("jul", 2015),
        ("jul", 2020),
    ]


def test_release_diff_reports_gained_lost_and_visibly_changed_means(spark):
    rows = [row for row in make_ramp_rows() if row[1:3] != ("hs", month("2020-02"))]
    changes = [
        revision(1, "hs", "2020-02", 2),
        revision(2, "hn", "2020-09", 9.001),
        revision(3, "hn", "2021-09", 22),
        revision(4, "hn", "2022-09", None),
    ]
    diff = corrections.diff_releases(
        make_network(spark, obs_long=rows, obs_revisions=changes), THROUGH_2022
    )
    assert collect_sorted(diff, "period", "year", "change") == [
        ("jan", 2022, "changed"),
        ("jul", 2020, "gained"),
        ("jul", 2021, "changed"),
        ("jul", 2022, "lost"),
    ]


def test_vintage_includes_only_revisions_received_before_as_of_date(spark):
    changes = [
        revision(1, "hn", "2020-01", 1 + 48, issued=2, received=3),
        revision(2, "hn", "2020-01", None, issued=1, received=5),
    ]
    as_of_dates = [date(2023, 3, 1), date(2023, 3, 2), date(2023, 6, 1)]
    net = make_network(spark, obs_long=make_ramp_rows()[:48], obs_revisions=changes)
    vintages = corrections.annual_mean_vintages(net, as_of_dates, THROUGH_2022)
    assert dict(collect_sorted(vintages, "known_at", "global_mean")) == approx(
        dict(zip(as_of_dates, [6.5, 7.5, 7.5]))
    )


def test_single_month_batch_prunes_unaffected_partitions(spark, folder):
    job = corrections.IncrementalAnnualMeans(
        make_network(spark, obs_long=make_ramp_rows()), folder, THROUGH_2022
    )
    job.initialize()
    for table in ("source", "monthly"):
        latest_file = max(Path(folder, table).glob("*/section=*/*.parquet"))
        latest_file.write_text("the year 2022, unreadable on purpose")
    batch = create_small_table(
        spark, "obs_revisions", [revision(1, "hn", "2020-09", 9 + 48)]
    )
    means = job.apply("one", batch).read().filter("period = 'jul'")
    assert dict(collect_sorted(means, "year", "global_mean")) == approx(
        {2020: 7.5, 2021: 18.5, 2022: 30.5}
    )


def test_update_scans_source_once_and_stores_only_contributing_site_years(
    spark, folder
):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    rows = [*make_ramp_rows(), obs("town", "2020-01", 99, lat=50.0)]
    source_df = create_small_table(spark, "obs_long", rows)
    instrumented_df = source_df.mapInArrow(count_rows, source_df.schema)
    net = make_network(
        spark, obs_long=instrumented_df, site_rules=[(None, list(STATIONS))]
    )
    batch = create_small_table(
        spark, "obs_revisions", [revision(1, "hn", "2020-09", 9 + 48)]
    )
    means = (
        corrections.IncrementalAnnualMeans(net, folder, THROUGH_2022)
        .apply("one", batch)
        .read()
    )

    assert collect_sorted(
        means.filter("period = 'jul' AND year = 2020"), "global_mean"
    ) == [(approx(7.5),)]
    assert n_read.value == len(rows)
    (snapshot_path,) = Path(folder, "source").glob("*-full-*")
    assert spark.read.parquet(str(snapshot_path)).count() == len(STATIONS) * 3


EDGE_CASE_SOURCE = [
    *make_ramp_rows(),
    *[obs("hn", "2020-02", 7)] * 2,
    obs("hn", "2020-02", 50, lat=80.0),
    obs("hn", "2020-03", 60, lat=-5.0),
    obs(None, "2020-02", 70, lat=40.0),
    obs("ln", "2020-02", None),
    obs("ln", "2020-02", nan),
    obs("unlocated", "2020-02", 80),
    obs("pole", "2020-02", 90),
    obs("twin", "2020-04", 100, lat=50.0),
    obs("twin", "2020-05", 110, lat=50.0),
    ("G", "hn", None, 120.0, None, 45.0, 1),
]
EDGE_CASE_REVISIONS = [
    *[revision(1, "ls", "2020-02", 20)] * 2,
    revision(2, "hn", "2020-03", 30),
    revision(3, "twin", "2020-04", 40),
    revision(4, "twin", "2020-05", nan),
    revision(5, "pole", "2020-06", 50),
    revision(6, "hs", "2022-12", None),
    revision(7, "hn", "2023-01", 60),
]


@pytest.mark.parametrize(
    "session, source", [("spark", []), ("big_spark", EDGE_CASE_SOURCE)]
)
def test_incremental_update_matches_full_recompute_on_edge_cases(
    request, folder, session, source
):
    net = make_network(
        request.getfixturevalue(session),
        obs_long=source,
        obs_revisions=EDGE_CASE_REVISIONS,
        lat_overrides=[(None, "pole", -65.0)],
    )
    job = corrections.IncrementalAnnualMeans(net, folder, THROUGH_2022)
    job.apply("none", net["obs_revisions"].limit(0)).apply("all", net["obs_revisions"])

    corrected_df = annual.filter_through_year(
        corrections.corrected(net)["obs_long"], THROUGH_2022.end_year
    )
    monthly_df = bands.monthly_means(bands.contributing_values(corrected_df, net.rules))
    expected = build_annual_rows(annual.assign_annual_windows(monthly_df)).drop(
        "band_months"
    )
    assert_same_rows(job.read().toArrow(), expected.toArrow())
