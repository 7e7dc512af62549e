"""Trend metrics for each gas: growth rates, peaks and interhemispheric differences.

The inputs are monthly or annual means, so per-gas windows are bounded by the number of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalis.functions.months import month_date, month_number
from zonalis.functions.once import evaluate_once
from zonalis.operators.annual import ANNUAL_KEY
from zonalis.operators.series import month_range_window

# Relative tolerance for floating-point differences between sums of the same values.
_ROUNDING_TOLERANCE = 1e-12


def annual_growth(annual_means: DataFrame) -> DataFrame:
    """Compute year-over-year growth in ppt and percent; null if the previous year has no mean."""
    prev_year_window = (
        Window.partitionBy("gas", "period").orderBy("year").rangeBetween(-1, -1)
    )
    valid_means = annual_means.filter("global_mean IS NOT NULL")
    return valid_means.withColumn(
        "earlier", F.max("global_mean").over(prev_year_window)
    ).selectExpr(
        *ANNUAL_KEY,
        "global_mean",
        "global_mean - earlier AS growth_ppt",
        "try_divide(100 * (global_mean - earlier), earlier) AS growth_pct",
    )


def peak_and_decline(annual_means: DataFrame) -> DataFrame:
    """Find each gas's peak, latest value and consecutive years of decline.

    Expects complete calendar years. Means within floating-point tolerance are treated as equal,
    and tied peaks resolve to the earliest year.
    """
    gas_window = Window.partitionBy("gas")
    comparison_cols = {
        "earlier": F.max("global_mean").over(
            gas_window.orderBy("year").rangeBetween(-1, -1)
        ),
        "highest": F.max("global_mean").over(gas_window),
        "reach": F.expr(f"global_mean + {_ROUNDING_TOLERANCE} * abs(global_mean)"),
    }
    gas_stats = (
        annual_means.withColumns(comparison_cols)
        .groupBy("gas")
        .agg(
            F.expr("int(count(*)) AS n_years"),
            F.expr("min(IF(reach >= highest, year, NULL)) AS peak_year"),
            F.expr("max(global_mean) AS peak_mean"),
            F.expr("max(year) AS latest_year"),
            F.expr("max_by(global_mean, year) AS latest_mean"),
            F.expr("max(IF(reach < earlier, NULL, year)) AS last_not_falling"),
        )
    )
    return gas_stats.selectExpr(
        "* EXCEPT (last_not_falling)",
        "try_divide(latest_mean, peak_mean) AS share_of_peak",
        "latest_year - last_not_falling AS years_falling",
    )


def fastest_growing_gases(
    annual_means: DataFrame, span: int = 3, top_n: int = 10
) -> DataFrame:
    """Return each year's ``top_n`` gases by compound annual growth over the last ``span`` years.

    Spark applies the rank limit in each task before the shuffle, so a year's gases are not all
    collected into one partition.
    """
    start_year_window = (
        Window.partitionBy("gas").orderBy("year").rangeBetween(-span, -span)
    )
    growth_rates = (
        annual_means.withColumn(
            "start_mean", F.max("global_mean").over(start_year_window)
        )
        .withColumnRenamed("global_mean", "end_mean")
        .filter("start_mean > 0 AND end_mean > 0")
        .withColumn(
            "growth_pct", F.expr(f"100 * (pow(end_mean / start_mean, 1 / {span}) - 1)")
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("year").orderBy(F.desc("growth_pct"), "gas")
    )
    top_gases = growth_rates.withColumn("place", rank).filter(f"place <= {top_n}")
    return top_gases.select(
        "year", "place", "gas", "start_mean", "end_mean", "growth_pct"
    )


def hemispheric_gradient(monthly_means: DataFrame) -> DataFrame:
    """Compute the monthly north-minus-south difference and its trailing 12-month mean.

    Only months with all bands are included. The mean requires 12 consecutive months.
    """
    trailing_window = month_range_window(-11, 0, ["gas"])
    rolling_mean = F.when(
        F.count("*").over(trailing_window) == 12,
        F.avg("difference").over(trailing_window),
    )
    return (
        _hemispheric_means(monthly_means)
        .withColumn("difference", F.expr("north - south"))
        .withColumn("difference_12m", rolling_mean)
        .drop("month")
    )


def hemispheric_lag(monthly_means: DataFrame) -> DataFrame:
    """Count the months since the northern mean was last at or below the current southern mean.

    Both hemispheres are smoothed with a trailing 12-month mean.
    """
    trailing_window = month_range_window(-11, 0, ["gas"])
    smoothed = _hemispheric_means(monthly_means).withColumns(
        {
            "months": F.count("*").over(trailing_window),
            "north": F.avg("north").over(trailing_window),
            "south": F.avg("south").over(trailing_window),
        }
    )
    histories = (
        smoothed.filter("months = 12")
        .groupBy("gas")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(month, date, north, south)), false) AS record"
            )
        )
    )
    # The array is sorted by month descending, so higher positions hold earlier months.
    recent_slice, full_slice = (
        f"slice(norths, position + 2, {n})" for n in ("24", "size(norths)")
    )
    # Most lags are short and a declining gas has none, so the full history is rarely searched.
    search_range_sql = f"""CASE WHEN array_min({recent_slice}) <= south THEN {recent_slice}
                        WHEN array_min({full_slice}) <= south THEN {full_slice} END"""
    matched = (
        histories.selectExpr("*", "record.month AS months", "record.north AS norths")
        .selectExpr("gas", "months", "norths", "posexplode(record) AS (position, now)")
        .selectExpr("*", "now.*")
        .filter("north > south")
        .withColumn("past", evaluate_once(F.expr(search_range_sql)))
        .withColumn(
            "steps", F.expr("array_position(transform(past, n -> n <= south), true)")
        )
        .withColumn("matched", F.expr("months[position + steps]"))
    )
    return matched.select(
        "gas",
        "date",
        "north",
        "south",
        month_date("matched").alias("matched_date"),
        F.expr("month - matched AS lag_months"),
    )


def provisional_annual_means(
    monthly_means: DataFrame, year: int, min_years: int = 3
) -> DataFrame:
    """Estimate the global mean of an incomplete ``year`` from its first six months.

    For each gas, annual means are regressed on first-half means over earlier complete years.
    """
    first_half_sql = "IF(month(date) <= 6, global_mean, NULL)"
    annual_means = monthly_means.groupBy("gas", F.year("date").alias("year")).agg(
        F.expr(f"IF(count({first_half_sql}) = 6, avg({first_half_sql}), NULL) AS half"),
        F.expr("IF(count(global_mean) = 12, avg(global_mean), NULL) AS whole"),
    )
    predictor = F.expr(f"IF(year < {year} AND whole IS NOT NULL, half, NULL)")
    fits = (
        annual_means.withColumn("known_half", predictor)
        .groupBy("gas")
        .agg(
            F.expr("int(count(known_half)) AS n_years"),
            F.expr(f"max(IF(year = {year}, half, NULL)) AS half_mean"),
            F.expr("regr_slope(whole, known_half) AS slope"),
            F.expr("regr_intercept(whole, known_half) AS intercept"),
            F.expr(
                "max(known_half) - min(known_half) > 1e-13 * max(abs(known_half)) AS varies"
            ),
        )
    )
    return fits.filter(
        f"n_years >= {min_years} AND varies AND half_mean IS NOT NULL"
    ).selectExpr(
        "gas",
        "n_years",
        "half_mean",
        "slope",
        "intercept + slope * half_mean AS estimate",
    )


def _hemispheric_means(monthly_means: DataFrame) -> DataFrame:
    hemispheres = monthly_means.filter("global_mean IS NOT NULL").selectExpr(
        "gas", "date", "(hn + ln) / 2 AS north", "(ls + hs) / 2 AS south"
    )
    return hemispheres.withColumn("month", month_number("date"))
