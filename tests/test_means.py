"""Hand-computed test cases for the averaging method, from raw values to annual means."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from tests.rows import (
    THROUGH_2022,
    month,
    months,
    make_network,
    obs,
    make_ramp_rows,
    sample,
    collect_sorted,
)
from zonalis import Settings
from zonalis.functions.globe import latitude_band
from zonalis.functions.values import format_value, parse_number
from zonalis.operators import annual, gaps, wide
from zonalis.plans import means
from zonalis.presets import GASES, halocarbon_tables
from zonalis.sources.network import create_small_table
from zonalis.sources.schemas import SchemaError

HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn("x")).collect()]


def monthly(network, settings=THROUGH_2022):
    return means.catalog_monthly_means(network, settings)


def global_means(spark, rows, settings=THROUGH_2022):
    result = means.catalog_annual_means(make_network(spark, obs_long=rows), settings)
    return {(row.period, row.year): row.global_mean for row in result.collect()}


def test_latitude_band_assigns_boundaries_to_high_bands_and_equator_to_north(spark):
    latitudes = [30.0, 29.9, 0.0, -0.1, -29.9, -30.0, None]
    assert (
        evaluate(spark, latitude_band, latitudes, "double")
        == "HN LN LN LS LS HS LS".split()
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {"1.5": 1.5, " 1e3 ": 1000.0, "-.5": -0.5, "+2.": 2.0}
    invalid_inputs = [
        "nd",
        "",
        "NaN",
        "Infinity",
        "1.5d",
        "2f",
        "3,25",
        "0x1p3",
        "1e999",
        "1\n",
        "\t1",
        None,
    ]
    parsed = evaluate(spark, parse_number, [*valid_cases, *invalid_inputs], "string")
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_format_value_uses_three_decimal_places(spark):
    formatted = evaluate(
        spark, format_value, [5.0, 0.0625, 1234.5675, -1e7, None], "double"
    )
    assert formatted == ["5.000", "0.062", "1234.568", "-10000000.000", "NaN"]


def test_band_mean_excludes_weight_of_station_with_missing_value(spark):
    rows = [
        obs("a", "2020-01", 10, 30),
        obs("b", "2020-01", 20, 60),
        obs("c", "2020-01", math.nan, 45),
    ]
    assert collect_sorted(
        monthly(make_network(spark, obs_long=rows)), "hn", "global_mean"
    ) == [(approx(13.660254), None)]


def test_global_mean_averages_bands_and_includes_duplicates(spark):
    values = [
        ("hn", 0),
        ("hn", 0),
        ("hn", 3),
        ("ln", 2),
        ("ls", 3),
        ("hs", 6),
        ("unplaced", 99),
    ]
    rows = [obs(site, "2020-01", mf) for site, mf in values]
    assert collect_sorted(
        monthly(make_network(spark, obs_long=rows)), "hn", "global_mean"
    ) == [approx((1, 3))]


def test_halocarbon_preset_applies_polar_latitude_overrides_and_exclusions(spark):
    rows = [
        obs(site, "2020-01", mf, lat, gas)
        for gas in ("HCFC22", "HFC134a", "HFC236fa")
        for site, mf, lat in (("psa", 10, -64), ("spo", 20, -90), ("city", 99, -50))
    ]
    result = monthly(make_network(spark, obs_long=rows, **halocarbon_tables(spark)))
    assert dict(collect_sorted(result, "gas", "hs")) == approx(
        {"HCFC22": 14.908519, "HFC134a": 17.087742, "HFC236fa": 10}
    )
    assert len(set(GASES)) == 32


def test_latitude_override_determines_band(spark):
    network = make_network(
        spark, obs_long=[obs("p", "2020-01", 7, -90)], lat_overrides=[(None, "p", -65)]
    )
    result = monthly(network, replace(THROUGH_2022, band_edge=70))
    assert collect_sorted(result, "ls", "hs") == [(approx(7), None)]


@pytest.mark.parametrize(
    ("rules", "bands"),
    [
        ([(None, ["hn"]), (None, ["ln", "ln"])], ["hn", "ln"]),
        ([(None, ["hn"]), ("G", ["ls", "HS"])], ["ls"]),
        ([(None, None), ("G", [])], []),
        ([(None, []), ("G", None)], ["hn", "ln", "ls", "hs"]),
        ([("other", None)], []),
    ],
)
def test_gas_specific_site_rules_override_defaults(spark, rules, bands):
    result = monthly(
        make_network(spark, obs_long=make_ramp_rows()[:4], site_rules=rules)
    ).collect()
    assert [
        band for row in result for band in ("hn", "ln", "ls", "hs") if row[band]
    ] == bands


def test_annual_windows_are_labelled_by_midpoint(spark):
    assert global_means(spark, make_ramp_rows()) == approx(
        {
            **{("jul", 2020): 6.5, ("jul", 2021): 18.5, ("jul", 2022): 30.5},
            **{
                ("jan", 2020): None,
                ("jan", 2021): 12.5,
                ("jan", 2022): 24.5,
                ("jan", 2023): None,
            },
        }
    )


def test_missing_band_month_makes_both_annual_windows_null(spark):
    rows = [row for row in make_ramp_rows() if row[1:3] != ("ls", month("2021-03"))]
    result = means.catalog_annual_means(
        make_network(spark, obs_long=rows), THROUGH_2022
    )
    assert collect_sorted(result.filter("year = 2021").drop("gas", "year")) == [
        (period, *[None] * 5) for period in ("jan", "jul")
    ]


def test_july_june_window_spanning_cutoff_is_null(spark):
    result = global_means(spark, make_ramp_rows(), replace(THROUGH_2022, end_year=2021))
    assert max(year for period, year in result if period == "jul") == 2021
    assert result["jan", 2022] is None and ("jan", 2023) not in result


def test_year_without_observations_has_null_mean(spark):
    result = global_means(
        spark, [row for row in make_ramp_rows() if row[2].year != 2021]
    )
    assert [result["jul", year] for year in (2020, 2021, 2022)] == approx(
        [6.5, None, 30.5]
    )


def test_gas_missing_a_band_has_all_null_means(spark):
    result = global_means(spark, [row for row in make_ramp_rows() if row[1] != "ls"])
    assert len(result) == 7 and set(result.values()) == {None}


def test_rolling_means_cover_every_start_month(spark):
    result = annual.rolling_annual_means(
        monthly(make_network(spark, obs_long=make_ramp_rows()))
    )
    assert collect_sorted(result, "start_date", "global_mean") == [
        (start_date, approx(6.5 + offset))
        for offset, start_date in enumerate(months("2020-01", 25))
    ]


def test_interpolation_is_day_weighted_and_does_not_extrapolate(spark):
    values = [None, 10, None, math.nan, 101, None]
    rows = [obs("a", day, mf) for day, mf in zip(months("2019-12", 6), values)]
    result = gaps.interpolate_inside(create_small_table(spark, "obs_long", rows))
    assert [mf for _, mf in collect_sorted(result, "date", "mf")] == [
        None,
        10,
        41,
        70,
        101,
        None,
    ]


def test_only_gapfill_adds_rows_for_absent_months(spark):
    obs_df = create_small_table(
        spark, "obs_long", [obs("a", "2020-01", 10), obs("a", "2020-04", 101)]
    )
    assert gaps.interpolate_inside(obs_df).count() == 2
    assert collect_sorted(gaps.gapfill_monthly(obs_df), "mf", "gap_months") == [
        (10, 0),
        (41, 2),
        (70, 2),
        (101, 0),
    ]
    assert collect_sorted(gaps.site_outages(obs_df)) == [
        ("G", "a", month("2020-02"), month("2020-03"), 2, 0)
    ]


def test_interpolation_uses_values_after_cutoff(spark):
    rows = [
        ("G", day, text, None)
        for day, text in zip(months("2022-11", 3), ["0", "nd", "61"])
    ]
    wide_df = spark.createDataFrame(
        rows, "gas string, date date, hn string, hn_sd string"
    )
    network = make_network(
        spark,
        obs_wide=wide_df,
        obs_long=make_ramp_rows(),
        gas_catalog=[("G", 0, "combined")],
    )
    assert collect_sorted(means.catalog_months(network, THROUGH_2022), "hn") == [
        (0,),
        (approx(30),),
    ]


def test_normalize_wide_infers_stations_from_column_names(spark):
    wide_df = spark.createDataFrame(
        [("G", month("2020-01"), 1.0, 0.1, None, "nd", None, None, "9")],
        "gas string, date date, `st. o'x` double, `st. o'x_sd` double, a_b string, a_b_sd string, "
        "unused string, unused_sd string, Global string",
    )
    result = wide.normalize_wide(
        wide_df, create_small_table(spark, "sites", [("a_b", 5, 5)])
    )
    assert collect_sorted(result, "site", "mf", "sd", "lat") == [
        ("a_b", None, None, 5),
        ("st. o'x", 1, 0.1, None),
    ]


@pytest.mark.parametrize(
    ("name", "schema", "complaint"),
    [
        ("obs_wide", "gas string, date date, a string", "a_sd"),
        ("obs_wide", "gas string, date date, a_sd string", "'a'"),
        ("obs_wide", "gas string, date date, a date, a_sd string", "a is date"),
        ("obs_long", "gas string, site string, date date, mf double", "lat is missing"),
        (
            "obs_long",
            "gas string, site string, date string, mf double, lat double",
            "date is string",
        ),
    ],
)
def test_invalid_schema_raises_schema_error(spark, name, schema, complaint):
    with pytest.raises(SchemaError, match=complaint):
        make_network(spark, **{name: spark.createDataFrame([], schema)})


def test_optional_columns_are_added_and_numeric_types_widened(spark):
    minimal_df = spark.createDataFrame(
        [], "gas string, site string, date date, mf float, lat int"
    )
    dtypes = dict(make_network(spark, obs_long=minimal_df)["obs_long"].dtypes)
    assert [dtypes[name] for name in ("mf", "lat", "sd", "n")] == [
        "double",
        "double",
        "double",
        "int",
    ]


def test_timezone_aware_timestamps_are_converted_to_utc(big_spark):
    tz_aware_df = create_small_table(
        big_spark, "air_samples", [sample(1, "2024-01-01", 1)]
    ).withColumn("sampled_at", F.expr("TIMESTAMP '2024-11-03 01:30:00.000001-05:00'"))
    conformed_df = make_network(big_spark, air_samples=tz_aware_df)["air_samples"]
    assert collect_sorted(conformed_df, "sampled_at") == [
        (datetime(2024, 11, 3, 6, 30, 0, 1),)
    ]


def test_end_year_defaults_to_previous_year():
    assert Settings(as_of=datetime(2031, 1, 1)).end_year == 2030
    assert Settings(as_of=datetime(2031, 1, 1), end_year=2000).end_year == 2000
    with pytest.raises(ValueError, match="band_edge"):
        Settings(band_edge=0)


@HYPOTHESIS_SETTINGS
@given(st.floats(0.01, 1e4), st.lists(st.floats(-90, 90), min_size=3, max_size=8))
def test_mean_of_constant_field_is_independent_of_station_latitudes(
    spark, level, latitudes
):
    stations = enumerate([*latitudes, 45, 10, -10, -45])
    rows = [
        obs(f"s{n}", day, level, lat)
        for n, lat in stations
        for day in months("2020-01", 12)
    ]
    assert global_means(spark, rows)["jul", 2020] == approx(level)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.none() | st.floats(-1e3, 1e3), min_size=8, max_size=20))
def test_interpolation_is_idempotent(spark, values):
    rows = [obs("a", day, mf) for day, mf in zip(months("2020-01", 20), values)]
    interpolated_df = gaps.interpolate_inside(
        create_small_table(spark, "obs_long", rows)
    )
    assert collect_sorted(
        gaps.interpolate_inside(interpolated_df), "date", "mf"
    ) == collect_sorted(interpolated_df, "date", "mf")
