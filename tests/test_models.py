"""Validate models and sketches against brute-force results or held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.compare import run_sql
from tests.rows import months, make_network, obs, make_ramp_rows, sample, collect_sorted
from zonalis import Network
from zonalis.models import (
    background,
    bootstrap,
    homogenize,
    low_rank,
    pollution,
    seasonal,
    shapes,
)
from zonalis.operators import sketches
from zonalis.operators.gaps import gapfill_monthly
from zonalis.operators.series import monthly_values
from zonalis.plans.means import rows_through_end_year, contributing_through_end_year
from zonalis.queries import SETTINGS, models, samples, stations
from zonalis.queries import sql_terms as sql
from zonalis.sources.network import create_small_table

KEY_COLUMNS = ["gas", "site", "date"]


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def query_to_pandas(subquery: str, folder: str) -> pd.DataFrame:
    return run_sql(f"SELECT * FROM {subquery}", folder).to_pandas()


def spark_to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def relative_error(estimate, observed) -> float:
    return (estimate / observed - 1).abs().mean()


def error_ratio(estimate, baseline, observed) -> float:
    return relative_error(estimate, observed) / relative_error(baseline, observed)


def roc_auc(score: pd.Series, label: pd.Series) -> float:
    """Return the fraction of positive-negative pairs where the positive scores higher, counting ties as 0.5."""
    n_positive = label.sum()
    return (score.rank()[label].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~label).sum()
    )


def test_harmonic_fits_solve_the_normal_equations(spark, tables):
    expected = {}
    for key, series in query_to_pandas(sql.SERIES_WITHIN_CUTOFF, tables).groupby(
        ["gas", "site"]
    ):
        if len(series) >= 36 and (series.month % 12).nunique() == 12:
            time, mf = series.month.to_numpy() / 12, series.mf.to_numpy()
            terms = [(time - time.mean()) ** power for power in range(3)]
            terms += [
                trig_fn(k * np.pi * time)
                for k in (2, 4)
                for trig_fn in (np.sin, np.cos)
            ]
            x = np.array(terms).T
            coefs = np.linalg.solve(x.T @ x, x.T @ mf)
            amplitudes = np.hypot(coefs[3::2], coefs[4::2])
            expected[key] = len(mf), *coefs[:3], *amplitudes, (mf - x @ coefs).std()
    result = {
        row[:2]: row[2:]
        for row in collect_sorted(models.harmonic_trend_fit(spark, tables))
    }
    assert result == {key: approx(fit, abs=1e-7) for key, fit in expected.items()}


@pytest.mark.parametrize("shard_sites", [1000, 2])
def test_homogenized_levels_match_direct_penalized_least_squares(
    spark, awkward_dir, shard_sites
):
    expected = {}
    for (gas, band), group in query_to_pandas(sql.LONG_VALUES, awkward_dir).groupby(
        ["gas", "band"]
    ):
        date_dummies = pd.get_dummies(group.date)
        site_dummies = pd.get_dummies(group.site)
        sqrt_weights = np.sqrt(group.weight.to_numpy())
        penalty = np.eye(
            site_dummies.shape[1],
            date_dummies.shape[1] + site_dummies.shape[1],
            date_dummies.shape[1],
        )
        x = np.vstack(
            [np.hstack([date_dummies, site_dummies]) * sqrt_weights[:, None], penalty]
        )
        y = np.concatenate([group.mf * sqrt_weights, np.zeros(len(penalty))])
        squared_norms = (x**2).sum(axis=0)
        levels = np.linalg.solve(
            x.T @ x / squared_norms[:, None], x.T @ y / squared_norms
        )
        n_sites = group.groupby("date").site.nunique()
        for day, level in zip(date_dummies, levels):
            expected[gas, band, day] = approx(level, abs=1e-7), n_sites[day]
    values_df = contributing_through_end_year(Network(spark, awkward_dir), SETTINGS)
    result = collect_sorted(homogenize.homogenize_band_means(values_df, shard_sites))
    assert {row[:3]: row[3:] for row in result} == expected


def test_homogenization_suppresses_step_change_from_new_stations(spark):
    rows = [
        obs(f"s{n}", day, 100, 45) for n in range(20) for day in months("2010-01", 120)
    ]
    rows += [
        obs(f"new{n}", day, 110, 45) for n in range(20) for day in months("2015-01", 60)
    ]
    values_df = contributing_through_end_year(
        make_network(spark, obs_long=rows), SETTINGS
    )
    result = homogenize.homogenize_band_means(values_df, shard_sites=1)
    assert np.ptp(spark_to_pandas(result).level) < 0.3


def test_matrix_models_handle_extreme_date_range_from_mistyped_year(spark):
    rows = [*make_ramp_rows(), obs("hn", "0201-06", 5), obs("twin", "2020-01", 1, 45)]
    network = make_network(spark, obs_long=rows)
    levels_df = homogenize.homogenize_band_means(
        contributing_through_end_year(network, SETTINGS), shard_sites=1
    )
    assert levels_df.count() == 4 * 36 + 1
    filled_df = low_rank.low_rank_gapfill(network["obs_long"]).where(
        "is_filled AND mf IS NOT NULL"
    )
    assert filled_df.count() == (2020 - 201) * 12 - 6


def test_bootstrap_errors_match_monte_carlo_reference(spark, tables):
    rng, expected = np.random.default_rng(0), {}
    values = query_to_pandas(
        f"(SELECT *, year(date) AS year FROM {sql.LONG_VALUES})", tables
    )
    for key, group in values.groupby(["gas", "year"]):
        cell_idx = group.groupby(["date", "band"]).ngroup()
        site_idx = group.groupby("site").ngroup()
        if cell_idx.nunique() == 48:
            weights, weighted_mf = np.zeros((2, 48, site_idx.nunique()))
            np.add.at(weights, (cell_idx, site_idx), group.weight)
            np.add.at(weighted_mf, (cell_idx, site_idx), group.weight * group.mf)
            multipliers = rng.exponential(size=(site_idx.nunique(), 5000))
            std_error = (
                ((weighted_mf @ multipliers) / (weights @ multipliers))
                .mean(axis=0)
                .std()
            )
            expected[key] = (
                weighted_mf.sum(axis=1) / weights.sum(axis=1)
            ).mean(), std_error
    result = {
        row[:2]: row[2:]
        for row in collect_sorted(models.bootstrap_network_error(spark, tables))
    }
    assert result.keys() == expected.keys()
    mean, sd = np.array([result[key] for key in expected]).T
    expected_mean, expected_sd = np.array(list(expected.values())).T
    assert mean == approx(expected_mean)
    assert (
        np.mean(abs(sd - expected_sd) <= 0.25 * expected_sd + 1e-6 * abs(expected_mean))
        >= 0.99
    )


def test_bootstrap_errors_do_not_depend_on_sharding(spark, awkward_dir):
    values_df = contributing_through_end_year(Network(spark, awkward_dir), SETTINGS)
    unsharded = collect_sorted(bootstrap.compute_bootstrap_error(values_df))
    sharded = collect_sorted(
        bootstrap.compute_bootstrap_error(values_df, shard_sites=3)
    )
    assert sharded == [approx(row) for row in unsharded]


def test_seasonal_gapfill_outperforms_linear_interpolation_on_holdout_months(
    spark, tables
):
    result = spark_to_pandas(models.seasonal_gapfill(spark, tables)).sort_values(
        KEY_COLUMNS
    )
    values = query_to_pandas(sql.SERIES_WITHIN_CUTOFF, tables)
    train = values[~((values.month // 12 % 4 == 3) & (values.month % 12).between(3, 8))]
    spans = (
        train.groupby(["gas", "site"]).month.agg(["size", np.ptp]).query("size >= 36")
    )
    assert len(result) == (spans["ptp"] + 1).sum() and np.isfinite(result.filled).all()
    assert (result.status == "known").sum() == spans["size"].sum()
    np.testing.assert_allclose(
        result.observed, result.merge(values, "left", KEY_COLUMNS).mf
    )
    assert (result.observed.isna() == (result.status == "gap")).all()
    assert (result.filled == result.observed)[result.status == "known"].all()

    # Offset each series on a shared time axis so a single np.interp call handles them all.
    series_offset = result.groupby(["gas", "site"]).ngroup() * 10**6
    result["day"] = series_offset + [day.toordinal() for day in result.date]
    known = result.query("status == 'known'")
    holdout = result.query("status == 'hidden' and observed != 0")
    linear_baseline = np.interp(holdout.day, known.day, known.observed)
    assert error_ratio(holdout.filled, linear_baseline, holdout.observed) < 0.7


def test_holdout_months_do_not_leak_into_seasonal_model(spark, awkward_dir):
    def get_filled_values(df):
        return (
            spark_to_pandas(seasonal.fill_gaps_seasonally(df))
            .sort_values(KEY_COLUMNS)
            .filled
        )

    obs_df = rows_through_end_year(Network(spark, awkward_dir), SETTINGS)
    corrupted_mf = F.expr(
        "IF(year(date) % 4 = 3 AND month(date) BETWEEN 4 AND 9, 0, mf)"
    )
    np.testing.assert_allclose(
        get_filled_values(obs_df),
        get_filled_values(obs_df.withColumn("mf", corrupted_mf)),
    )


def test_forecasts_outperform_last_value_baseline_without_lookahead(spark, tables):
    result = spark_to_pandas(models.site_forecast(spark, tables)).sort_values(
        KEY_COLUMNS
    )
    series = (
        query_to_pandas(sql.SERIES_WITHIN_CUTOFF, tables)
        .sort_values("month")
        .groupby(["gas", "site"])
    )
    active_series = series.last()[
        (series.size() >= 36) & (series.month.max() >= 2024 * 12)
    ]
    np.testing.assert_allclose(result.last_mf, active_series.mf.repeat(12))

    holdout = (
        result[[day.month <= 8 for day in result.date]].query("observed != 0").dropna()
    )
    assert error_ratio(holdout.forecast, holdout.last_mf, holdout.observed) < 0.6
    history_df = rows_through_end_year(Network(spark, tables), SETTINGS)
    history_only_result = spark_to_pandas(
        seasonal.forecast_sites(history_df, 2024)
    ).sort_values(KEY_COLUMNS)
    np.testing.assert_allclose(
        history_only_result.forecast, result.forecast, equal_nan=False
    )


def simulate_outages(df):
    """Drop 2021 and 2022 from about one in five series; return the remaining rows and held-out values."""
    is_outage = F.expr("year(date) IN (2021, 2022) AND pmod(hash(gas, site), 5) = 0")
    return df.where(~is_outage), spark_to_pandas(
        monthly_values(df.where(is_outage & (F.col("mf") != 0)))
    )


def test_low_rank_gapfill_outperforms_linear_interpolation_on_long_outages(
    spark, tables
):
    train_df, holdout = simulate_outages(
        rows_through_end_year(Network(spark, tables), SETTINGS)
    )
    result = spark_to_pandas(low_rank.low_rank_gapfill(train_df))
    merged = result.merge(
        spark_to_pandas(gapfill_monthly(train_df)),
        "outer",
        KEY_COLUMNS,
        suffixes=("", "_straight"),
    )
    assert result.settled.all() and np.isfinite(merged.mf).all()
    assert (merged.gap_months == merged.gap_months_straight).all()
    np.testing.assert_allclose(
        merged.mf[~merged.is_filled], merged.mf_straight[~merged.is_filled]
    )

    evaluation = merged.merge(holdout.rename(columns={"mf": "truth"}), on=KEY_COLUMNS)
    assert error_ratio(evaluation.mf, evaluation.mf_straight, evaluation.truth) < 0.5


def test_sharded_low_rank_gapfill_converges_to_unsharded_result(spark, data_dir):
    train_df, _ = simulate_outages(
        Network(spark, data_dir)["obs_long"].where("gas = 'XFC21'")
    )
    unsharded, sharded = (
        spark_to_pandas(low_rank.low_rank_gapfill(train_df, shard_sites))
        .query("is_filled")
        .sort_values(KEY_COLUMNS)
        for shard_sites in (1000, 15)
    )
    assert sharded.settled.all()
    assert set(sharded.iterations) == set(unsharded.iterations)
    np.testing.assert_allclose(sharded.mf, unsharded.mf, rtol=1e-9)


def test_low_rank_gapfill_raises_on_non_convergence(spark, data_dir, monkeypatch):
    monkeypatch.setattr(low_rank, "RUNAWAY_ITERATIONS", 1)
    train_df, _ = simulate_outages(
        Network(spark, data_dir)["obs_long"].where("gas = 'XFC21'")
    )
    with pytest.raises(Exception, match="do not settle"):
        low_rank.low_rank_gapfill(train_df)


def test_pollution_scores_rank_holdout_samples_without_label_leakage(spark, data_dir):
    result = spark_to_pandas(models.pollution_classifier(spark, data_dir)).sort_values(
        "sample_id"
    )
    holdout_filter = "isfinite(mf) AND year(sampled_at) > 2024 AND ifnull(flag, 'ok') IN ('ok', 'polluted')"
    expected = query_to_pandas(
        f"{sql.DEDUPLICATED_SAMPLES} WHERE {holdout_filter}", data_dir
    )
    assert list(result.sample_id) == sorted(expected.sample_id)
    labelled = result.dropna(subset="flag")
    assert result.score.between(0, 1).all()
    assert roc_auc(labelled.score, labelled.flag == "polluted") > 0.95

    unlabelled_df = Network(spark, data_dir)["air_samples"].withColumn(
        "flag", F.expr("IF(year(sampled_at) >= 2025 AND flag != 'reject', NULL, flag)")
    )
    unlabelled_result = spark_to_pandas(
        pollution.score_pollution(unlabelled_df, 2024)
    ).sort_values("sample_id")
    np.testing.assert_allclose(unlabelled_result.score, result.score, atol=1e-6)


def test_pollution_is_scored_even_without_labels(spark):
    rows = [
        sample(n, "2025-01-05", mf, flag=None)
        for n, mf in enumerate([10, 10.1, 10.2, 15])
    ]
    rows += [sample(8, "2025-01-05", 0, site="alone"), sample(9, "2025-01-05", np.nan)]
    result = pollution.score_pollution(
        create_small_table(spark, "air_samples", rows), 2024
    )
    scores = dict(collect_sorted(result, "sample_id", "score"))
    assert 0 < scores[0] < scores[1] < scores[2] < scores[3] < 1 and set(scores) == {
        0,
        1,
        2,
        3,
        8,
    }


def test_background_scores_rank_stations_without_label_leakage(spark, data_dir):
    result = spark_to_pandas(models.background_site_classifier(spark, data_dir))
    assert roc_auc(result.score, result.is_background) > 0.9

    network = Network(spark, data_dir)
    top_negative = result.query("not is_background").nlargest(1, "score").iloc[0]
    rules_df = network["site_rules"].union(
        create_small_table(spark, "site_rules", [(None, [top_negative.site])])
    )
    rescored_df = background.score_background_sites(
        rows_through_end_year(network, SETTINGS), network["sites"], rules_df
    )
    relabelled_site_df = rescored_df.where(F.col("site") == top_negative.site)
    assert collect_sorted(relabelled_site_df, "is_background", "score") == [
        (True, approx(top_negative.score))
    ]


def test_background_classifier_scores_every_station_with_enough_observations(
    spark, tables
):
    result = models.background_site_classifier(spark, tables)
    expected = query_to_pandas(
        f"""(SELECT site, count(*) AS n_values, {sql.is_background("'*'", "o.site")}
             FROM {sql.with_latitude(sql.SERIES_WITHIN_CUTOFF)} o WHERE lat IS NOT NULL
             GROUP BY site HAVING n_values >= 24)""",
        tables,
    )
    scored_df = result.where("score BETWEEN 0 AND 1").drop("score")
    assert collect_sorted(scored_df) == sorted(map(tuple, expected.values))


def test_seasonal_shape_clusters_are_compact_and_stable(spark, data_dir):
    values = query_to_pandas(
        f"(SELECT *, year(date) AS year, month(date) AS m FROM {sql.SERIES_WITHIN_CUTOFF})",
        data_dir,
    )
    complete_years = values.pivot(
        index=["gas", "site", "year"], columns="m", values="mf"
    ).dropna()
    by_series = (complete_years.div(complete_years.mean(axis=1), axis=0) - 1).groupby(
        ["gas", "site"]
    )
    profiles = by_series.mean().to_numpy()
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)

    result = spark_to_pandas(
        models.seasonal_shape_clusters(spark, data_dir)
    ).sort_values(["gas", "site"])
    assert list(result.n_years) == list(by_series.size())
    assert list(result.peak_month) == list(profiles.argmax(axis=1) + 1)
    centroids = np.array(
        [profiles[result.cluster == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == result.cluster) >= 0.98
    inertia = ((profiles - centroids[result.cluster]) ** 2).sum()
    assert inertia < 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("peaked", [[], ["peak"]])
def test_series_without_seasonal_cycle_are_not_clustered(spark, peaked):
    dates = months("2020-01", 12)
    rows = [
        obs(site, day, 5 + (day.month in (3, 7))) for site in peaked for day in dates
    ]
    rows += [obs("flat", day, 5) for day in dates] + [
        obs("short", day, day.month) for day in dates[1:]
    ]
    rows += [obs("negative", day, -day.month) for day in dates]
    result = shapes.cluster_seasonal_shapes(create_small_table(spark, "obs_long", rows))
    assert collect_sorted(result, "site", "peak_month", "cluster") == [
        (site, 3, 0) for site in peaked
    ]


def test_approx_quantile_rank_error_is_within_one_percent(spark, tables):
    expected = query_to_pandas(
        f"""(SELECT gas, {sql.band("lat")} AS band, year(sampled_at) AS year,
                    list(mf ORDER BY mf) AS mf
             FROM {sql.with_latitude(sql.USABLE_SAMPLES)} WHERE lat IS NOT NULL GROUP BY ALL)""",
        tables,
    )
    for row in (
        spark_to_pandas(samples.approx_band_quantiles(spark, tables))
        .merge(expected, "outer")
        .itertuples()
    ):
        assert row.n == len(row.mf)
        for q, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = np.clip(
                [np.floor((q - 0.01) * row.n), np.ceil((q + 0.01) * row.n) + 1],
                1,
                row.n,
            )
            low, high = row.mf[ranks.astype(int) - 1]
            assert low <= estimate <= high


def test_approx_network_size_is_within_five_percent_of_exact_counts(spark, tables):
    expected = query_to_pandas(
        f"""(SELECT coalesce(y, 0), coalesce(b, 'ALL'), count(*), count(DISTINCT site),
                    count(DISTINCT gas), count(DISTINCT (gas, site))
             FROM (SELECT *, year(date) AS y, {sql.band("lat")} AS b FROM obs_long)
             WHERE isfinite(mf) AND isfinite(lat) GROUP BY CUBE (y, b))""",
        tables,
    )
    assert collect_sorted(stations.approx_network_size(spark, tables)) == [
        (*row[:3], *(approx(n, rel=0.05) for n in row[3:]))
        for row in sorted(map(tuple, expected.values))
    ]


def test_duplicates_do_not_affect_sketch_estimates_at_high_cardinality(spark):
    unique_df = spark.range(100_000).selectExpr(
        "string(id % 7) AS gas",
        "string(id) AS site",
        "make_date(2020 + id % 2, 1, 1) AS date",
        "1D AS mf",
        "1D AS lat",
    )
    duplicated_df = unique_df.union(unique_df.where("gas < '3'")).repartition(5)
    baseline, with_duplicates = (
        collect_sorted(sketches.approx_network_size(df).drop("n_rows"))
        for df in (unique_df, duplicated_df)
    )
    assert baseline == with_duplicates and baseline[0][2:] == approx(
        (100_000, 7, 100_000), rel=0.03
    )
