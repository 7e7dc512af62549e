"""Tests for air sample operators: flask pairing, in-situ matching and sigma clipping."""

from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from tests.rows import sample, collect_sorted
from zonalis.operators import samples
from zonalis.operators.baseline import sigma_clipped_baseline
from zonalis.sources.network import create_small_table


def test_flask_pairs_agree_within_one_percent(spark):
    pairs = {1: [100, 101], 2: [100, 102], 3: [100]}
    rows = [
        sample(10 * pair_id + i, "2024-01-01", mf, "flask", pair_id=pair_id)
        for pair_id, values in pairs.items()
        for i, mf in enumerate(values)
    ]
    rows += [
        *rows,
        sample(99, "2024-01-01", -999, "flask", "reject", 1),
        sample(98, "2024-01-01", 1, "flask"),
    ]
    result = samples.flask_pair_means(create_small_table(spark, "air_samples", rows))
    assert collect_sorted(result, "pair_id", "n_flasks", "agrees") == [
        (1, 2, True),
        (2, 2, False),
        (3, 1, None),
    ]


def test_flask_matches_nearest_reading_with_ties_broken_by_time_then_id(spark):
    insitu_times = {12: "10:00", 11: "10:00", 10: "12:00"}
    flask_times = {
        1: "07:59:59.999999",
        2: "08:00",
        3: "10:00",
        4: "11:00",
        5: "11:00:01",
        6: "14:00:01",
    }
    rows = [
        sample(sample_id, f"2024-03-10 {time}", 1)
        for sample_id, time in insitu_times.items()
    ]
    rows += [
        sample(sample_id, f"2024-03-10 {time}", 1, "flask")
        for sample_id, time in flask_times.items()
    ]
    result = samples.match_flasks_to_insitu(
        create_small_table(spark, "air_samples", rows)
    )
    assert collect_sorted(result, "sample_id", "insitu_id", "offset_seconds") == [
        (1, None, None),
        (2, 11, 7200),
        (3, 11, 0),
        (4, 11, -3600),
        (5, 10, 3599),
        (6, None, None),
    ]


def reference_sigma_clip(values):
    inliers, n_passes = np.array(values), 0
    while (
        len(inliers) > 1
        and (
            is_outlier := inliers > inliers.mean() + 2 * inliers.std(ddof=1) + 1e-9
        ).any()
    ):
        inliers = inliers[~is_outlier]
        n_passes = n_passes + 1
    return len(values), len(inliers), n_passes, approx(inliers.mean())


@pytest.mark.parametrize("max_task_readings", [10_000, 20])
def test_single_task_and_distributed_sigma_clipping_match_reference(
    spark, max_task_readings
):
    rng = np.random.default_rng(3)
    values_by_site = {
        "alone": [5.0],
        "equal": [0.1] * 30,
        "skewed": rng.exponential(1, 60).tolist(),
        "steps": [1.0] * 12 + [10.0, 100.0, 1000.0],
        "tied": rng.poisson(2, 80).astype(float).tolist(),
    }
    readings = [(site, mf) for site, values in values_by_site.items() for mf in values]
    rows = [
        sample(sample_id, "2024-01-05", mf, flag="polluted", site=site)
        for sample_id, (site, mf) in enumerate(readings)
    ]
    rows += [*rows[:40], sample(-1, "2024-01-05", -999, flag="reject", site="alone")]
    result = sigma_clipped_baseline(
        create_small_table(spark, "air_samples", rows), max_task_readings
    )
    assert collect_sorted(result.drop("gas", "date")) == [
        (site, *reference_sigma_clip(values)) for site, values in values_by_site.items()
    ]
