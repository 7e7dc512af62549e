"""Gap filling and forecasting based on each series' own trend and seasonality.

The model is a Gaussian process: the sum of a smooth trend, a slowly changing seasonal cycle, a
drift term that can track calibration shifts, and white noise. Only the component amplitudes relative
to the noise matter, so one set of hyperparameters works for gases of any abundance.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from zonalis.functions.months import month_date
from zonalis.operators.series import pack_series_years
from zonalis.scale.panels import Columns, map_series
from zonalis.sources.schemas import SERIES_MONTH_KEY

MIN_KNOWN_VALUES = 36

# Amplitude (relative to the noise) and length scale (in months) of each kernel component.
TREND_SIZE, TREND_MONTHS = 100.0, 240.0
HARMONIC_SIZES, SEASON_MONTHS = (5.0, 1.5), 600.0
DRIFT_SIZE, DRIFT_MONTHS = 3.0, 120.0

# Values with a residual above this multiple of the median absolute residual are downweighted on refit.
SPIKE_THRESHOLD = 4.0


def fill_gaps_seasonally(observations: DataFrame, hold_out: bool = True) -> DataFrame:
    """Return ``(gas, site, date, status, observed, filled)`` from each series' first to last known month.

    ``status`` is ``known``, ``gap`` or ``hidden``. With ``hold_out``, April to September of every
    fourth year is held out from the fit, so accuracy can be evaluated from the output.
    """
    schema = "month int, is_known boolean, observed double, filled double"
    filled_df = map_series(
        pack_series_years(observations),
        partial(_fill_series, hold_out=hold_out),
        schema,
    )
    status_sql = "CASE WHEN is_known THEN 'known' WHEN observed IS NULL THEN 'gap' ELSE 'hidden' END"
    dated_df = filled_df.withColumn("date", month_date("month"))
    return dated_df.selectExpr(
        *SERIES_MONTH_KEY, f"{status_sql} AS status", "observed", "filled"
    )


def seasonal_record(observations: DataFrame) -> DataFrame:
    """Return gap-filled ``(gas, site, date, mf, is_filled)`` for every series, regardless of length."""
    schema = "month int, is_known boolean, observed double, mf double"
    fill_fn = partial(_fill_series, hold_out=False, min_values=1)
    filled_df = map_series(pack_series_years(observations), fill_fn, schema)
    dated_df = filled_df.withColumn("date", month_date("month"))
    return dated_df.selectExpr(*SERIES_MONTH_KEY, "mf", "NOT is_known AS is_filled")


def forecast_sites(observations: DataFrame, end_year: int) -> DataFrame:
    """Forecast the year after ``end_year`` for each series that was active in ``end_year``.

    Later values are excluded from training. For evaluation, they are returned as ``observed``,
    along with the last training value as ``last_mf``.
    """
    schema = "month int, observed double, last_mf double, forecast double"
    forecasts = map_series(
        pack_series_years(observations),
        partial(_forecast_series, end_year=end_year),
        schema,
    )
    dated_df = forecasts.withColumn("date", month_date("month"))
    return dated_df.select(*SERIES_MONTH_KEY, "observed", "last_mf", "forecast")


def _fill_series(
    month: np.ndarray,
    mf: np.ndarray,
    hold_out: bool,
    min_values: int = MIN_KNOWN_VALUES,
) -> Columns | None:
    train_mask = ~(
        hold_out & (month // 12 % 4 == 3) & (month % 12 >= 3) & (month % 12 <= 8)
    )
    if train_mask.sum() < min_values:
        return None
    month_range = np.arange(month[train_mask][0], month[train_mask][-1] + 1)
    is_known = np.isin(month_range, month[train_mask])
    observed = _lookup_values(month_range, month, mf)
    filled = observed.copy()
    filled[~is_known] = _predict(
        month[train_mask], mf[train_mask], month_range[~is_known]
    )
    return month_range, is_known, observed, filled


def _forecast_series(
    month: np.ndarray, mf: np.ndarray, end_year: int
) -> Columns | None:
    train_mask = month // 12 <= end_year
    if train_mask.sum() < MIN_KNOWN_VALUES or month[train_mask][-1] // 12 < end_year:
        return None
    target_months = 12 * (end_year + 1) + np.arange(12)
    forecast = _predict(month[train_mask], mf[train_mask], target_months)
    return (
        target_months,
        _lookup_values(target_months, month, mf),
        np.full(12, mf[train_mask][-1]),
        forecast,
    )


def _lookup_values(
    target_months: np.ndarray, month: np.ndarray, mf: np.ndarray
) -> np.ndarray:
    values = np.full(len(target_months), np.nan)
    values[np.isin(target_months, month)] = mf[np.isin(month, target_months)]
    return values


def _predict(
    month: np.ndarray, mf: np.ndarray, target_months: np.ndarray
) -> np.ndarray:
    cov_by_lag = _covariance(
        np.arange(target_months.max(initial=month[-1]) - month[0] + 1)
    )
    signal_cov = cov_by_lag[np.abs(month[:, None] - month)]
    median_mf = np.median(mf)

    # With unit noise variance, the weights of the first fit equal its residuals.
    weights = np.linalg.solve(signal_cov + np.eye(len(mf)), mf - median_mf)
    outlier_threshold = SPIKE_THRESHOLD * np.median(np.abs(weights))
    if outlier_threshold > 0:
        noise_var = np.maximum(1, np.abs(weights) / outlier_threshold) ** 4
        weights = np.linalg.solve(signal_cov + np.diag(noise_var), mf - median_mf)
    return median_mf + cov_by_lag[np.abs(target_months[:, None] - month)] @ weights


def _covariance(lag: np.ndarray) -> np.ndarray:
    angle = 2 * np.pi * lag / 12
    seasonal_cov = sum(
        amplitude**2 * np.cos(n * angle)
        for n, amplitude in enumerate(HARMONIC_SIZES, 1)
    )
    return (
        TREND_SIZE**2 * np.exp(-0.5 * (lag / TREND_MONTHS) ** 2)
        + seasonal_cov * np.exp(-0.5 * (lag / SEASON_MONTHS) ** 2)
        + DRIFT_SIZE**2 * np.exp(-lag / DRIFT_MONTHS)
    )
