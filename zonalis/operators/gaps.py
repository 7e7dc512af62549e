"""Gap detection and linear interpolation by elapsed days for station time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalis.functions.months import month_date
from zonalis.functions.values import finite_or_null, is_finite, interpolate_by_day
from zonalis.operators.series import monthly_values
from zonalis.scale.packing import pack_years, unpack_years
from zonalis.scale.partitions import cluster_large_input, repartition_by_input_size
from zonalis.sources.schemas import SERIES_KEY, SERIES_MONTH_KEY


def interpolate_with_provenance(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls as in :func:`interpolate` and add provenance columns.

    For each column ``c``, adds a ``c_filled`` flag, plus ``c_before`` and ``c_after`` with the
    previous and next non-null ``(date, value)``.
    """
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    anchor_cols, fill_cols = {}, {}
    for name in columns:
        # lag/lead with IGNORE NULLS run in linear time; an unbounded following frame is quadratic.
        anchor = f"IF({name} IS NULL, NULL, struct(date, {name} AS value))"
        anchor_cols[f"{name}_before"] = F.expr(f"lag({anchor}) IGNORE NULLS").over(
            date_window
        )
        anchor_cols[f"{name}_after"] = F.expr(f"lead({anchor}) IGNORE NULLS").over(
            date_window
        )

        before, after = f"{name}_before", f"{name}_after"
        interpolated = interpolate_by_day(
            "date",
            f"{before}.date",
            f"{before}.value",
            f"{after}.date",
            f"{after}.value",
        )
        fill_cols[name] = F.coalesce(name, interpolated)
        fill_cols[f"{name}_filled"] = F.isnull(name) & interpolated.isNotNull()
    return df.withColumns(anchor_cols).withColumns(fill_cols)


def interpolate(df: DataFrame, columns: Sequence[str] = ("mf", "sd")) -> DataFrame:
    """Linearly interpolate interior nulls in each series, independently for each column.

    Rows must be unique by gas, site and date. Gaps of any length are filled. Leading and trailing
    nulls are preserved, and no rows are added for missing months.
    """
    return interpolate_with_provenance(df, columns).select(*df.columns)


def interpolate_inside(observations: DataFrame) -> DataFrame:
    """Return one row per input series and month, with ``mf`` and ``sd`` gaps filled and flagged."""
    monthly = _aggregate_series_months(observations, ["mf", "sd"])
    return interpolate_with_provenance(monthly, ["mf", "sd"]).select(
        *SERIES_MONTH_KEY, "mf", "sd", "mf_filled", "sd_filled"
    )


def gapfill_monthly(observations: DataFrame) -> DataFrame:
    """Return a row for every month between each series' first and last value, interpolating gaps.

    ``gap_months`` is the length of the gap containing a filled month, or 0 for a measured month.
    """
    month_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    intervals = monthly_values(observations).withColumns(
        {
            f"next_{name}": F.lead(name).over(month_window)
            for name in ("month", "date", "mf")
        }
    )
    months = (
        intervals.withColumn("gap", F.expr("coalesce(next_month - month - 1, 0)"))
        .withColumn("step", F.expr("explode(sequence(0, gap))"))
        .withColumn("day", F.add_months("date", "step"))
        .withColumn(
            "fill", interpolate_by_day("day", "date", "mf", "next_date", "next_mf")
        )
    )
    return months.selectExpr(
        *SERIES_KEY,
        "day AS date",
        "IF(step > 0, fill, mf) AS mf",
        "step > 0 AS is_filled",
        "IF(step > 0, gap, 0) AS gap_months",
    )


def site_outages(observations: DataFrame) -> DataFrame:
    """Return each run of consecutive missing months between two values of a series.

    ``listed_months`` counts the months in the outage that have a row but no finite value.
    """
    month_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    covered_months = (
        _find_boundary_months(observations)
        .withColumn("listed", F.row_number().over(month_window))
        .filter("is_covered")
        .withColumns(
            {
                f"next_{name}": F.lead(name).over(month_window)
                for name in ("month", "listed")
            }
        )
    )
    return covered_months.filter("NOT is_followed AND next_month > month + 1").select(
        *SERIES_KEY,
        month_date("month + 1").alias("first_date"),
        month_date("next_month - 1").alias("last_date"),
        F.expr("next_month - month - 1 AS months"),
        F.expr("next_listed - listed - 1 AS listed_months"),
    )


def _find_boundary_months(observations: DataFrame) -> DataFrame:
    """Return the input months of each series, excluding the interior of each year's runs of values.

    ``is_covered`` means the month has a finite value; ``is_followed`` means the next month in the
    same year does. To limit task memory, each year is aggregated to two bitmasks, one bit per month.
    """
    month_bit = F.expr("shiftleft(1, month(date) - 1)")
    year_masks = (
        cluster_large_input(
            observations.withColumn("has_value", is_finite("mf")), SERIES_KEY
        )
        .withColumn("year", F.year("date"))
        .groupBy(*SERIES_KEY, "year")
        .agg(
            F.bit_or(month_bit).alias("listed"),
            F.bit_or(F.when(F.col("has_value"), month_bit).otherwise(0)).alias(
                "covered"
            ),
        )
    )
    return (
        repartition_by_input_size(year_masks, SERIES_KEY)
        .selectExpr("*", "explode(sequence(0, 11)) AS place")
        .filter(
            "getbit(listed & ~(covered & (covered << 1) & (covered >> 1)), place) = 1"
        )
        .selectExpr(
            *SERIES_KEY,
            "year * 12 + place AS month",
            "getbit(covered, place) = 1 AS is_covered",
            "getbit(covered, place + 1) = 1 AS is_followed",
        )
    )


def _aggregate_series_months(
    observations: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Average the finite values by series and month, keeping input months that have none."""
    cleaned = observations.withColumns({name: finite_or_null(name) for name in columns})
    packed_years = pack_years(
        cleaned, SERIES_KEY, n_rows="count(*)", **{c: f"avg({c})" for c in columns}
    )
    return unpack_years(repartition_by_input_size(packed_years, SERIES_KEY)).filter(
        "n_rows > 0"
    )
