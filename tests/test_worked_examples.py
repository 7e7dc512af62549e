"""Test queries against hand-calculated results on small station networks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from math import cos, nan, radians, sin, sqrt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.rows import (
    STATIONS,
    month,
    months,
    make_network,
    obs,
    make_ramp_rows,
    sample,
    collect_sorted,
)
from zonalis.queries import (
    DEFAULT_GAS,
    gaps,
    means,
    models,
    publishing,
    quality,
    samples,
    sensitivity,
    stations,
    streams,
    trends,
)
from zonalis.sources.network import create_small_table

YEAR = months("2020-01", 12)
SITES = [(site, lat, 0.0) for site, lat in STATIONS.items()]
EXAMPLES = {}


def example(query, expected: list[tuple], columns: str = "*", case: str = "", **tables):
    """Register a query test case with its input tables, selected columns and expected sorted rows."""
    EXAMPLES[f"{query.__name__}{case}"] = query, tables, columns.split(), expected


def years(mf_by_year: dict[int, float], gas: str = "G", sd=None) -> list[tuple]:
    """Build monthly observations for every band, with a constant mole fraction per year."""
    monthly_mf = [
        (day, mf) for year, mf in mf_by_year.items() for day in months(f"{year}-01", 12)
    ]
    return [
        obs(site, day, mf, gas=gas, sd=sd)
        for day, mf in monthly_mf
        for site in STATIONS
    ]


def series(site: str, values: list, lat=None, gas: str = "G", first: str = "2020-01"):
    return [
        obs(site, day, mf, lat, gas)
        for day, mf in zip(months(first, len(values)), values)
    ]


def make_wide_table(**columns: list) -> pa.Table:
    n_rows = max(map(len, columns.values()))
    value_columns = columns | {
        f"{name}_sd": pa.nulls(n_rows, pa.string()) for name in columns
    }
    return pa.table(
        {"gas": ["G"] * n_rows, "date": months("2020-01", n_rows)} | value_columns
    )


def weighted(*lat_mf_pairs: tuple[float, float]) -> float:
    weights = [cos(radians(lat)) for lat, _ in lat_mf_pairs]
    return sum(weight * mf for weight, (_, mf) in zip(weights, lat_mf_pairs)) / sum(
        weights
    )


example(
    quality.validate_observations,
    [("G", 5, 1, 1, 1, 1, 1, 1, 1, False)],
    obs_long=series("hn", [1, nan])
    + [
        obs("hn", "2020-01", 2),
        obs("HN", "2020-01", 1),
        obs("ln", "2025-10", 1, lat=11.0),
    ],
)
example(
    quality.validate_rules,
    [
        ("idle_override", "G", "hs"),
        ("repeated_site", None, "hs"),
        ("uncovered_band", "G", "HS"),
        ("unknown_site", "G", "x"),
        ("unlisted_gas", "H", None),
    ],
    site_rules=[(None, [*STATIONS, "hs"]), ("G", ["hn", "ln", "ls", "x"]), ("H", [])],
    lat_overrides=[("G", "hs", -50.0)],
)
example(
    quality.wide_cell_audit,
    [("G", "hn", 2, 2, 2, YEAR[1], YEAR[4], 2, 2)],
    obs_wide=make_wide_table(hn=["nd", "1", None, "", "4", None]),
)
example(
    quality.missing_gases,
    [("G", 0, "combined", 2), ("H", 1, "msd", 0)],
    gas_catalog=[("G", 0, "combined"), ("H", 1, None), ("K", 2, "msd")],
    obs_long=series("hn", [1, 2]) + series("hn", [None], gas="K"),
)
example(
    quality.site_weights,
    [
        ("G", "hn", 45, -60, True, "HS", 0.5, 2, 1, YEAR[0], YEAR[1]),
        ("G", "x", None, None, False, "LS", None, 1, 1, YEAR[0], YEAR[0]),
    ],
    obs_long=series("hn", [1, None]) + series("x", [1]),
    lat_overrides=[(None, "hn", -60.0)],
)
example(
    quality.blank_year_causes,
    [("G", "HS", YEAR[2], []), ("G", "LN", YEAR[1], ["ln"])],
    obs_long=make_ramp_rows()[:5] + make_ramp_rows()[6:11],
)
example(
    quality.source_comparison,
    [("G", "hn", 2, 3, 2.5, 2.5 / 3, sqrt((9 + 16) / 2), 4)],
    obs_long=series("hn", [1, 4]) + series("hn", [3]),
    obs_wide=make_wide_table(hn=["5", "0", "9"]),
)
example(
    quality.supplied_summary_audit,
    [("G", 2020, 2, 2.5, 3, 2)],
    obs_wide=make_wide_table(
        hn=["1", "nd", "1"],
        ln=["2"] * 3,
        ls=["3"] * 3,
        hs=["6"] * 3,
        **{"global": ["4", "1", ""]},
    ),
)

example(
    sensitivity.leave_one_site_out,
    [("hn", 11, 12, False), ("hs", 11, None, True), ("ln", 11, None, True)]
    + [("ls", 11, None, True), ("twin", 11, 10, False)],
    "site global_mean mean_without critical",
    obs_long=years({2020: 10}) + series("twin", [18] * 12, 45.0),
)
example(
    sensitivity.band_edge_sweep,
    [(edge, weighted((45, 10), (30, 20)), 10) for edge in (20, 25, 30)]
    + [(edge, 10, weighted((10, 10), (30, 20))) for edge in (35, 40, 45)],
    "phi hn ln",
    obs_long=years({2020: 10}) + series("mid", [20] * 12, 30.0),
)
example(
    sensitivity.rule_sensitivity,
    [("G", 2020, 11.5, 15.25, 13, (30 + weighted((45, 10), (60, 22))) / 4, 11.5)],
    obs_long=years({2020: 10})
    + series("a", [22] * 12, 60.0)
    + series("b", [34] * 12, 45.0)
    + series("c", [58] * 12, 45.0),
    site_rules=[("G", [*STATIONS, "a"]), (None, [*STATIONS, "b"])],
    lat_overrides=[("G", "a", 45.0)],
)
example(
    sensitivity.annual_uncertainty,
    [("G", 2020, 10, sqrt(48 * 2**2) / 48, 48, 1)],
    obs_long=years({2020: 10})[:1] + years({2020: 10}, sd=2.0)[1:],
)

example(
    trends.annual_growth,
    [
        ("G", "jan", 2020, 11, None, None),
        ("G", "jul", 2019, 10, None, None),
        ("G", "jul", 2020, 12, 2, 20),
        ("G", "jul", 2022, 15, None, None),
    ],
    obs_long=years({2019: 10, 2020: 12, 2022: 15}),
)
example(
    trends.peak_and_decline,
    [("G", 5, 2017, 20, 2022, 10, 0.5, 1)],
    obs_long=years({2017: 20, 2018: 20, 2019: 15, 2021: 12, 2022: 10}),
)
example(
    trends.peak_and_decline,
    [("G", 10, 2015, 231.7, 2024, 231.7, 1, 0)],
    case="_of_a_flat_record",
    obs_long=years(dict.fromkeys(range(2015, 2025), 231.7))
    + [
        row
        for n in range(1, 10)
        for lat in (-7.3 * n, 3.1 * n, 31 + 5.7 * n)
        for row in series("visitor", [231.7] * 12, lat, first=f"{2015 + n}-01")
    ],
)
example(
    trends.fastest_growing_gases,
    [(2022, 1, "A", 1, 8, 100), (2022, 2, "B", 1, 8, 100), (2022, 3, "C", 8, 1, -50)],
    gas_catalog=[(gas, 0, "msd") for gas in "CBA"],
    obs_long=[row for gas in "BA" for row in years({2019: 1, 2022: 8}, gas)]
    + years({2019: 8, 2022: 1}, "C"),
)
example(
    trends.provisional_annual_means,
    [("G", 3, 5, 2, 10)],
    obs_long=[
        row
        for year, base_mf in {2020: 1, 2021: 2, 2022: 3, 2025: 5}.items()
        for site in STATIONS
        for row in series(site, [base_mf] * 6 + [3 * base_mf] * 6, first=f"{year}-01")
    ],
)
example(
    trends.hemispheric_gradient,
    [("G", day, 12, 10, 2, 2 if day.month == 12 else None) for day in YEAR],
    obs_long=[
        r
        for site, mf in zip(STATIONS, (13, 11, 10, 10))
        for r in series(site, [mf] * 12)
    ],
)
example(
    trends.hemispheric_lag,
    [(month("2020-12"), None), (month("2021-01"), None), (month("2021-02"), 2)],
    "date lag_months",
    obs_long=[
        row
        for site, lead_months in zip(STATIONS, (1.5, 1.5, 0, 0))
        for row in series(site, [month_idx + lead_months for month_idx in range(14)])
    ],
)
example(
    trends.seasonal_cycle,
    [("G", "hn", 7, 1, 2, 2, 2)],
    obs_long=series("hn", [10] * 6 + [22] + [10] * 6),
)
example(
    trends.tracer_correlation,
    [("G", "hn", 12, -1, -3)],
    obs_long=series("hn", [month_idx**2 for month_idx in range(24)], gas=DEFAULT_GAS)
    + series("hn", [5 - 3 * month_idx**2 for month_idx in range(24)]),
)
example(
    trends.zonal_surface,
    [
        ("G", YEAR[0], lat, min(max(5 + 10 * sin(radians(lat)), 0), 10), abs(lat) > 30)
        for lat in range(-90, 91, 15)
    ],
    obs_long=series("a", [0], -30.0) + series("b", [8], 30.0) + series("c", [12], 30.0),
)
example(
    trends.latitude_curve_means,
    [("G", YEAR[0], 5, 12, 14, 10)],
    obs_long=[
        obs("a", YEAR[0], 10 + 4 * sin_lat + 6 * sin_lat**2, lat)
        for lat, sin_lat in {-90.0: -1, -30.0: -0.5, 0.0: 0, 30.0: 0.5, 90.0: 1}.items()
    ],
)

example(
    stations.outlier_months,
    [("G", "hn", YEAR[3], 50, 7, 4, 2)],
    obs_long=series("hn", [1, 2, 3, 50, 4, 5, 6]),
)
example(
    stations.step_changes,
    [
        ("G", "hn", month("2021-02"), 13, 14, 1, 2),
        ("G", "twin", month("2021-02"), 13, 14, 1, 0.5),
    ],
    obs_long=series("hn", [10] * 13 + [20] * 14) + series("twin", [10] * 27),
    sites=[*SITES, ("twin", 50.0, 0.0)],
)
example(
    stations.site_band_bias,
    [("G", "hn", 2020, True, 1, 10, 10, 1), ("G", "town", 2020, False, 1, 15, 10, 1.5)],
    obs_long=series("hn", [10]) + series("town", [15, 99], 50.0) + series("ln", [3]),
    site_rules=[(None, ["hn"])],
)
example(
    models.seasonal_sen_trend,
    [("G", "hn", 4, 0.5, 1)],
    obs_long=series("hn", [1, 0])
    + series("hn", [2, 5], first="2021-01")
    + series("hn", [1], first="2023-01"),
)
example(
    samples.samples_to_monthly,
    [("G", "hn", YEAR[0], 2, sqrt(2), 45, 2)],
    air_samples=[sample(1, "2020-01-01", 1)] * 2
    + [
        sample(2, "2020-01-31 23:59", 3, flag=None),
        sample(3, "2020-01-05", 99, flag="polluted"),
    ],
)
example(
    samples.annual_means_from_samples,
    [("jan", 2020, None, None), ("jan", 2021, None, None), ("jul", 2020, 14, 11)],
    "period year hn global_mean",
    air_samples=[
        sample(
            100 * site_idx + day.month,
            str(day),
            18 if site == "twin" else 10,
            site=site,
        )
        for site_idx, site in enumerate([*STATIONS, "twin", "twin", "twin"])
        for day in YEAR
    ],
    sites=[*SITES, ("twin", 45.0, 0.0)],
)
example(
    gaps.gapfilled_annual_means,
    [("jul", 2020, (9 * 10 + 39 + 70 + 100) / 12, 48, 2)],
    "period year hn n_values n_filled",
    obs_long=[row for row in years({2020: 10}) if row[1] != "hn"]
    + series("hn", [10, 10, None])
    + series("hn", [100] + [10] * 7, first="2020-05"),
)
example(
    means.band_means_all_sites,
    [("G", YEAR[0], "HN", 20, 1.5, 3, 2)],
    obs_long=series("a", [10], 60.0) * 2 + series("b", [40], 60.0),
    site_rules=[(None, [])],
)
example(
    means.unlisted_gas_means,
    [("U", "jan", 2020, None), ("U", "jan", 2021, None), ("U", "jul", 2020, 7)],
    "gas period year global_mean",
    obs_long=years({2020: 1}) + years({2020: 7}, "U"),
)
example(
    means.single_gas_means,
    [(month("2022-07"), None), (month("2023-01"), 7), (month("2023-07"), None)],
    "start_date global_mean",
    obs_long=years({2020: 1}) + years({2023: 7, 2024: 8}, DEFAULT_GAS),
)
example(
    means.month_coverage,
    [
        ("G", "jan", 2020, 6, 6, 6, 6, 6, False),
        ("G", "jan", 2021, 6, 6, 6, 5, 5, False),
        ("G", "jul", 2020, 12, 12, 12, 11, 11, False),
    ],
    obs_long=years({2020: 1})[:-1],
)
example(
    means.order_observations,
    [("G", 0, YEAR[0], "B", 3), ("G", 1, YEAR[0], "a", 1)]
    + [("G", 2, YEAR[1], "B", 4), ("G", 3, YEAR[1], "a", None)],
    obs_wide=make_wide_table(a=["1", "nd"], B=["3", "4"]).take([1, 0]),
)
example(
    means.splice_sources,
    [
        ("G", YEAR[0], 2, "msd", 2.5, 2),
        ("G", YEAR[1], 6, "msd", 2.5, 2),
        ("G", YEAR[2], 10, "combined", 2.5, 2),
        ("G", YEAR[3], 0, "msd", 2.5, 2),
        ("H", YEAR[0], 9, "msd", 1, 0),
    ],
    "gas date mf program scale n_overlap",
    obs_long=series("hn", [1, 6, nan, 0])
    + series("hn", [3])
    + series("hn", [9], gas="H"),
    obs_wide=make_wide_table(hn=["1", "2", "4", "5", "nd"]),
)
example(
    publishing.global_matrix,
    [("jan", year, ["H", "G"], [None, None]) for year in (2020, 2021, 2022)]
    + [("jul", 2020, ["H", "G"], [None, 1]), ("jul", 2021, ["H", "G"], [2, None])],
    gas_catalog=[("G", 9, "msd"), ("H", 3, "msd"), ("Empty", 0, "msd")],
    obs_long=years({2020: 1}) + years({2021: 2}, "H"),
)
example(
    streams.stream_spike_alerts,
    [(2, 231.7), (4, 2 + 3 * sqrt(0.8))],
    "sample_id threshold",
    obs_long=series("hn", [231.7] * 12)
    + series("ln", [1, 2, 3] * 2)
    + series("ls", [1] * 5),
    air_samples=[
        sample(sample_id, "2021-01-15", mf, site=site)
        for sample_id, (site, mf) in enumerate(
            [("hn", 231.7), ("hn", 231.71), ("ln", 4.6), ("ln", 4.7), ("ls", 99)], 1
        )
    ],
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a future per selected example. They run concurrently, as each leaves most cores idle."""
    root = tmp_path_factory.mktemp("examples")
    defaults = make_network(spark)
    base_tables = {
        name: defaults[name].toArrow()
        for name in (
            "obs_long",
            "obs_wide",
            "sites",
            "gas_catalog",
            "site_rules",
            "lat_overrides",
        )
    }

    def run_example(name: str):
        query, tables, columns, _ = EXAMPLES[name]
        data_dir = Path(root, name)
        data_dir.mkdir()
        for table_name, rows in (base_tables | tables).items():
            if isinstance(rows, list):
                rows = create_small_table(spark, table_name, rows).toArrow()
            pq.write_table(rows, data_dir / f"{table_name}.parquet")
        return collect_sorted(query(spark, str(data_dir)), *columns)

    items = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name)
        for name in (item.callspec.id for item in items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    expected = [
        tuple(
            approx(value, abs=1e-9) if type(value) in (int, float) else value
            for value in row
        )
        for row in EXAMPLES[name][-1]
    ]
    assert outcomes[name].result() == expected
