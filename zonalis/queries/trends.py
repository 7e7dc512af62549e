"""Queries for each gas's annual trends, seasonal cycles and latitude profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonalis.operators import annual, bands, profiles, seasons, trends
from zonalis.plans import means
from zonalis.queries import DEFAULT_GAS, SETTINGS
from zonalis.queries import sql_terms as sql
from zonalis.sources.network import Network


def annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-on-year growth of each catalog gas's global mean, in ppt and percent."""
    return trends.annual_growth(
        means.catalog_annual_means(Network(spark, data_dir), SETTINGS)
    )


ANNUAL_GROWTH_SQL = f"""
WITH known AS (SELECT * FROM {sql.CATALOG_ANNUAL_MEANS} WHERE global_mean IS NOT NULL)
SELECT gas, period, year, global_mean, global_mean - earlier AS growth_ppt,
       100 * growth_ppt / nullif(earlier, 0) AS growth_pct
FROM known LEFT JOIN (SELECT gas, period, year + 1 AS year, global_mean AS earlier FROM known)
USING (gas, period, year)
"""


def peak_and_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each gas's peak, latest annual mean and consecutive years of decline."""
    monthly_means = means.catalog_months(Network(spark, data_dir), SETTINGS)
    return trends.peak_and_decline(annual.complete_year_means(monthly_means))


_CATALOG_COMPLETE_YEARS = sql.complete_years(sql.CATALOG_MONTHLY_MEANS)

PEAK_AND_DECLINE_SQL = f"""
WITH known AS (
    SELECT *, 1e-12 * abs(global_mean) AS rounding,
           max(global_mean) OVER (PARTITION BY gas) - global_mean AS below_peak
    FROM {_CATALOG_COMPLETE_YEARS})
SELECT gas, count(*)::INT AS n_years, min(year) FILTER (below_peak <= rounding) AS peak_year,
       max(global_mean) AS peak_mean, max(year) AS latest_year,
       arg_max(global_mean, year) AS latest_mean,
       latest_mean / nullif(peak_mean, 0) AS share_of_peak,
       list_position(list(coalesce(earlier - global_mean > rounding, false) ORDER BY year DESC),
                     false) - 1 AS years_falling
FROM known LEFT JOIN (SELECT gas, year + 1 AS year, global_mean AS earlier FROM known)
USING (gas, year) GROUP BY gas
"""


def fastest_growing_gases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's top ten gases by three-year growth rate of the global mean."""
    monthly_means = means.catalog_months(Network(spark, data_dir), SETTINGS)
    return trends.fastest_growing_gases(annual.complete_year_means(monthly_means))


FASTEST_GROWING_GASES_SQL = f"""
WITH known AS (SELECT * FROM {_CATALOG_COMPLETE_YEARS} WHERE global_mean > 0),
rates AS (
    SELECT e.year, gas, s.global_mean AS start_mean, e.global_mean AS end_mean,
           100 * (cbrt(end_mean / start_mean) - 1) AS growth_pct
    FROM known s JOIN known e USING (gas) WHERE e.year = s.year + 3)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY growth_pct DESC, gas)::INT AS place,
       * EXCLUDE (year)
FROM rates QUALIFY place <= 10
"""


def provisional_annual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incomplete year's global mean from its first six months."""
    monthly_means = means.catalog_monthly_means(Network(spark, data_dir), SETTINGS)
    return trends.provisional_annual_means(monthly_means, SETTINGS.end_year + 1)


PROVISIONAL_ANNUAL_MEANS_SQL = f"""
WITH months AS {sql.CATALOG_MONTHLY_MEANS},
halves AS (SELECT gas, year(date) AS year, avg(global_mean) AS half_mean FROM months
           WHERE month(date) <= 6 GROUP BY ALL HAVING count(global_mean) = 6),
fits AS (
    SELECT gas, count(*)::INT AS n_years, regr_slope(global_mean, half_mean) AS slope,
           regr_intercept(global_mean, half_mean) AS intercept
    FROM {sql.complete_years("months")} JOIN halves USING (gas, year)
    GROUP BY gas HAVING n_years >= 3 AND count(DISTINCT round(half_mean, 10)) > 1)
SELECT gas, n_years, half_mean, slope, intercept + slope * half_mean AS estimate
FROM fits JOIN halves USING (gas) WHERE year = {SETTINGS.end_year + 1}
"""


def hemispheric_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gas's monthly north-south difference, an indicator of ongoing emissions."""
    return trends.hemispheric_gradient(
        means.catalog_months(Network(spark, data_dir), SETTINGS)
    )


_TRAILING_YEAR_WINDOW = (
    "past_year AS (PARTITION BY gas ORDER BY date RANGE INTERVAL 11 MONTH PRECEDING)"
)

HEMISPHERIC_GRADIENT_SQL = f"""
SELECT gas, date, (hn + ln) / 2 AS north, (ls + hs) / 2 AS south, north - south AS difference,
       CASE WHEN count(*) OVER past_year = 12 THEN avg(difference) OVER past_year END
           AS difference_12m
FROM {sql.settled(sql.CATALOG_MONTHLY_MEANS)} WHERE global_mean IS NOT NULL WINDOW {_TRAILING_YEAR_WINDOW}
"""


def hemispheric_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many months the southern hemisphere lags the northern, for rising gases."""
    values = means.contributing_through_end_year(Network(spark, data_dir), SETTINGS)
    return trends.hemispheric_lag(bands.monthly_means(values))


HEMISPHERIC_LAG_SQL = f"""
WITH smoothed AS (
    SELECT gas, date, avg((hn + ln) / 2) OVER past_year AS north,
           avg((ls + hs) / 2) OVER past_year AS south
    FROM {sql.monthly(sql.LONG_VALUES)} WHERE global_mean IS NOT NULL WINDOW {_TRAILING_YEAR_WINDOW}
    QUALIFY count(*) OVER past_year = 12)
SELECT s.*, max(e.date) AS matched_date, date_diff('month', max(e.date), s.date)::INT AS lag_months
FROM smoothed s LEFT JOIN smoothed e ON e.gas = s.gas AND e.date < s.date AND e.north <= s.south
WHERE s.north > s.south GROUP BY s.gas, s.date, s.north, s.south
"""


def seasonal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average detrended seasonal cycle of each series."""
    return seasons.seasonal_cycle(
        means.rows_through_end_year(Network(spark, data_dir), SETTINGS)
    )


SEASONAL_CYCLE_SQL = f"""
WITH known AS {sql.SERIES_WITHIN_CUTOFF},
ratios AS (
    SELECT gas, site, a.date,
           a.mf / nullif(sum(b.mf / CASE abs(a.month - b.month) WHEN 6 THEN 24 ELSE 12 END), 0) AS r
    FROM known a JOIN known b USING (gas, site) WHERE b.month BETWEEN a.month - 6 AND a.month + 6
    GROUP BY gas, site, a.date, a.mf HAVING count(*) = 13)
SELECT gas, site, month(date)::INT AS month_of_year, count(*)::INT AS n_years,
       avg(r) AS factor, min(r) AS factor_min, max(r) AS factor_max
FROM ratios WHERE r IS NOT NULL GROUP BY ALL
"""


def tracer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series' year-on-year changes with the reference gas's at the same station."""
    observations = means.rows_through_end_year(Network(spark, data_dir), SETTINGS)
    return seasons.tracer_correlation(observations, DEFAULT_GAS)


TRACER_CORRELATION_SQL = f"""
WITH known AS {sql.SERIES_WITHIN_CUTOFF},
changes AS (
    SELECT a.gas, a.site, a.month, a.mf - b.mf AS change
    FROM known a JOIN known b ON (a.gas, a.site, a.month) = (b.gas, b.site, b.month + 12))
SELECT y.gas, site, count(*)::INT AS months,
       {sql.finite_or_null("corr(y.change, x.change)")} AS correlation,
       {sql.finite_or_null("regr_slope(y.change, x.change)")} AS slope
FROM changes y JOIN changes x USING (site, month)
WHERE x.gas = '{DEFAULT_GAS}' AND y.gas <> x.gas GROUP BY ALL HAVING count(*) >= 12
"""


def zonal_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each gas's background station values onto a latitude-by-month grid."""
    return profiles.interpolate_zonal_surface(
        _latitude_points(Network(spark, data_dir))
    )


_PROFILE_ROWS = f"""(
    SELECT gas, date, mf, lat, sin(radians({sql.finite_or_null("lat")})) AS s
    FROM {sql.background(sql.settled("obs_long"))} WHERE isfinite(lat))"""

ZONAL_SURFACE_SQL = f"""
WITH points AS (SELECT gas, date, lat, s, avg(mf) AS mf FROM {_PROFILE_ROWS} GROUP BY ALL),
sides AS (
    SELECT gas, date, grid_lat,
           max(s) FILTER (lat <= grid_lat) AS s0, arg_max(mf, lat) FILTER (lat <= grid_lat) AS v0,
           min(s) FILTER (lat >= grid_lat) AS s1, arg_min(mf, lat) FILTER (lat >= grid_lat) AS v1
    FROM points, (SELECT unnest(range(-90, 91, 15))::INT AS grid_lat)
    GROUP BY ALL HAVING count(*) >= 2)
SELECT gas, date, grid_lat,
       coalesce(v0 + (v1 - v0) * (sin(radians(grid_lat)) - s0) / nullif(s1 - s0, 0), v0, v1) AS mf,
       v0 IS NULL OR v1 IS NULL AS is_outside
FROM sides
"""


def latitude_curve_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly global means from a curve fitted over latitude, even if a band is empty."""
    return profiles.latitude_curve_means(_latitude_points(Network(spark, data_dir)))


# The quadratic coefficient is the slope of mf on the residuals of s * s regressed on s.
LATITUDE_CURVE_MEANS_SQL = f"""
WITH bent AS (
    SELECT *, s * s - s * regr_slope(s * s, s) OVER (PARTITION BY gas, date) AS bend
    FROM {_PROFILE_ROWS}),
curved AS (SELECT *, regr_slope(mf, bend) OVER (PARTITION BY gas, date) AS c FROM bent
           WHERE isfinite(bend))
SELECT gas, date, count(*) AS n_rows,
       regr_intercept(mf - c * s * s, s) + any_value(c) / 3 AS global_fit,
       global_fit + regr_slope(mf - c * s * s, s) / 2 AS north_fit,
       global_fit - regr_slope(mf - c * s * s, s) / 2 AS south_fit
FROM curved WHERE isfinite(c)
GROUP BY gas, date HAVING count(DISTINCT lat) >= 4 AND max(lat) >= 30 AND min(lat) <= -30
"""


def _latitude_points(network: Network) -> DataFrame:
    return profiles.latitude_points(
        means.rows_through_end_year(network, SETTINGS), network["site_rules"]
    )
