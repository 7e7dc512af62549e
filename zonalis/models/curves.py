"""Long-term trend estimation for individual station series."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from zonalis.operators.series import pack_series_years
from zonalis.scale.panels import Columns, map_series

MIN_FIT_VALUES = 36

# Slopes within this tolerance of zero are treated as ties in Kendall's S.
FLAT_SLOPE = 1e-9


def fit_harmonic_trend(observations: DataFrame) -> DataFrame:
    """Fit a quadratic trend and two seasonal harmonics to each series by least squares.

    Time is in years, centred on the series' mean month, so ``level`` and ``slope`` apply there. A
    series needs at least ``MIN_FIT_VALUES`` values covering all twelve calendar months.
    """
    return map_series(
        pack_series_years(observations),
        _fit_harmonics,
        "n int, level double, slope double, curvature double, "
        "annual_amplitude double, semiannual_amplitude double, rmse double",
    )


def seasonal_sen_trend(observations: DataFrame) -> DataFrame:
    """Compute the seasonal Sen slope (ppt/year) and Kendall's S (Hirsch, Slack and Smith, 1982).

    The estimate is the median of the pairwise slopes between the same month of different years.
    Pairs are built in memory within a task: a few thousand values for a thirty-year series.
    """
    schema = "n_pairs bigint, slope double, kendall_s bigint"
    return map_series(pack_series_years(observations), _compute_sen_slope, schema)


def _fit_harmonics(month: np.ndarray, mf: np.ndarray) -> Columns | None:
    if len(mf) < MIN_FIT_VALUES or len(np.unique(month % 12)) < 12:
        return None
    years = (month - month.mean()) / 12
    angle = 2 * np.pi * (month % 12) / 12
    harmonics = [
        trig_fn(order * angle) for order in (1, 2) for trig_fn in (np.sin, np.cos)
    ]
    design = np.column_stack([np.ones(len(mf)), years, years**2, *harmonics])
    coeffs = np.linalg.lstsq(design, mf, rcond=None)[0]
    rmse = np.sqrt(np.mean((mf - design @ coeffs) ** 2))
    row = (len(mf), *coeffs[:3], np.hypot(*coeffs[3:5]), np.hypot(*coeffs[5:7]), rmse)
    return [[value] for value in row]


def _compute_sen_slope(month: np.ndarray, mf: np.ndarray) -> Columns | None:
    years, year_idx = np.unique(month // 12, return_inverse=True)
    mf_by_year = np.full((len(years), 12), np.nan)
    mf_by_year[year_idx, month % 12] = mf
    earlier, later = np.triu_indices(len(years), 1)
    slopes = (mf_by_year[later] - mf_by_year[earlier]) / (
        years[later] - years[earlier]
    )[:, None]
    slopes = slopes[~np.isnan(slopes)]
    if not slopes.size:
        return None
    kendall_s = np.sum(slopes > FLAT_SLOPE) - np.sum(slopes < -FLAT_SLOPE)
    return [[slopes.size], [np.median(slopes)], [kendall_s]]
