"""Low-rank imputation of long gaps, using temporal patterns shared by all stations of a gas.

The station-by-month matrix of a gas is approximately a linear combination of a few patterns: the
common trend, the seasonal cycle and the changing interhemispheric gradient. Alternating least
squares (ALS) fits the patterns and station loadings until the imputed values converge. Outlier
weights depend only on the data, so both ALS updates minimise the same loss.

Each iteration needs only sums over stations. A single-shard gas iterates within one task, and a
larger one runs the same iterations as distributed aggregations, so sharding does not affect results.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from zonalis.functions.months import month_date
from zonalis.operators.series import pack_series_years
from zonalis.scale.panels import SHARD_SITES, Block, Columns, Panel
from zonalis.scale.scratch import ScratchTable, materialize
from zonalis.sources.schemas import SERIES_KEY

# Ridge penalty per pattern. Negligible for the trend; the others are shrunk to avoid fitting noise.
PENALTIES = (1e-9, 0.05, 0.05)
RANK = len(PENALTIES)

# Convergence threshold on the relative RMS change in the imputed values per iteration.
TOLERANCE = 1e-4
# Iteration limit. A fit that reaches it is treated as non-convergent and fails the job.
RUNAWAY_ITERATIONS = 20_000

# Exponential decay scale, in months, for propagating a station's residuals into a gap from both sides.
MISFIT_MONTHS = 12.0

_STATE = "patterns array<double>, iterations int, settled boolean"


def low_rank_gapfill(
    observations: DataFrame, shard_sites: int = SHARD_SITES
) -> DataFrame:
    """Impute the missing months between the first and last observation of each series.

    Returns ``(gas, site, date, mf, is_filled, gap_months, iterations, settled)``. Observed values
    are unchanged. The last two columns give the iteration count and convergence status per gas.
    """
    panel = Panel(
        pack_series_years(observations), ["gas"], ["mf"], shard_sites, unbroken=True
    )
    initial_state = materialize(
        panel.solve(_month_sums, _init_state, _STATE, shortcut=_fit_locally)
    )
    state_table = ScratchTable(observations.sparkSession)
    state = state_table.store(initial_state.filter("NOT settled"))
    while not (unconverged_df := state.filter("NOT settled")).isEmpty():
        updated_df = panel.solve_shared(
            _build_month_equations, _update_state, _STATE, unconverged_df
        )
        state = state_table.store(updated_df.union(state.filter("settled")))

    schema = "site string, month int, mf double, gap_months int, iterations int, settled boolean"
    filled_df = panel.map_blocks(
        _fill_block, schema, parameters=initial_state.filter("settled").union(state)
    )
    return filled_df.withColumn("date", month_date("month")).selectExpr(
        *SERIES_KEY,
        "date",
        "mf",
        "gap_months > 0 AS is_filled",
        "gap_months",
        "iterations",
        "settled",
    )


class _StationMatrix:
    """A block's values, normalised by each station's mean absolute value, with outlier weights."""

    def __init__(self, block: Block):
        mf = block.layers["mf"]
        self.seen = ~np.isnan(mf)
        self.scale = np.nanmean(np.abs(mf), axis=1, keepdims=True)
        self.values = np.nan_to_num(mf) / np.where(self.scale > 0, self.scale, 1)
        running_count = self.seen.cumsum(axis=1)
        self.gaps = (
            ~self.seen & (running_count > 0) & (running_count < running_count[:, -1:])
        )
        self.weights = np.zeros(mf.shape)
        for weights, values, is_observed in zip(self.weights, self.values, self.seen):
            weights[is_observed] = _spike_weights(values[is_observed])

    def fit(self, patterns: np.ndarray) -> np.ndarray:
        """Fit each station's loadings on the patterns by weighted ridge regression."""
        rhs = (self.weights * self.values) @ patterns
        return _solve_ridge(self.weights @ _outer_products(patterns), rhs)

    def month_equations(self, patterns: np.ndarray) -> np.ndarray:
        """Return each month's normal equations and the gap statistics used to check convergence."""
        loadings = self.fit(patterns)
        products = _outer_products(loadings)
        rhs = (self.weights * self.values).T @ loadings
        grams = self.weights.T @ products
        gap_grams = self.gaps.T @ products
        return np.column_stack([grams, gap_grams, rhs, self.gaps.sum(axis=0)]).ravel()


def _spike_weights(series: np.ndarray) -> np.ndarray:
    """Return a weight per value: 1, or less for spikes well outside the range of their neighbours."""
    before, after = np.lib.stride_tricks.sliding_window_view(
        np.pad(series, 1, "reflect"), 3
    ).T[::2]
    excess = np.abs(
        series - np.clip(series, np.minimum(before, after), np.maximum(before, after))
    )
    threshold = 2 * np.median(np.abs(series - before)) + 1e-6
    return (threshold / np.maximum(excess, threshold)) ** 2


def _outer_products(vectors: np.ndarray) -> np.ndarray:
    return (vectors[:, :, None] * vectors[:, None, :]).reshape(-1, RANK * RANK)


def _solve_ridge(grams: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    matrices = grams.reshape(-1, RANK, RANK) + np.diag(PENALTIES)
    return np.linalg.solve(matrices, rhs[:, :, None])[:, :, 0]


def _interpolate_patterns(patterns: np.ndarray, is_observed: np.ndarray) -> np.ndarray:
    """Linearly interpolate the patterns across months with no observations at any station."""
    if not is_observed.any():
        return patterns
    months = np.arange(len(patterns))
    return np.column_stack(
        [np.interp(months, months[is_observed], p[is_observed]) for p in patterns.T]
    )


def _month_sums(block: Block) -> np.ndarray:
    stations = _StationMatrix(block)
    return np.concatenate([stations.values.sum(axis=0), stations.seen.sum(axis=0)])


def _init_state(total: np.ndarray, group: Mapping[str, Any]) -> Columns:
    """Initialise the patterns with the mean across stations and a low-amplitude seasonal cycle."""
    sums, n_sites = total.reshape(2, -1)
    angle = 2 * np.pi * group["months"] / 12
    level = sums / np.maximum(n_sites, 1)
    initial_patterns = np.column_stack(
        [level, 0.05 * np.cos(angle), 0.05 * np.sin(angle)]
    )
    return [_interpolate_patterns(initial_patterns, n_sites > 0).ravel()], [0], [False]


def _get_patterns(group: Mapping[str, Any]) -> np.ndarray:
    return np.reshape(group["patterns"], (-1, RANK))


def _build_month_equations(block: Block) -> np.ndarray:
    return _StationMatrix(block).month_equations(_get_patterns(block.group))


def _update_state(total: np.ndarray, group: Mapping[str, Any]) -> Columns:
    """Solve the normal equations for new patterns and check the imputed values for convergence."""
    if group["iterations"] >= RUNAWAY_ITERATIONS:
        raise RuntimeError(f"the fills of {group['gas']} do not settle")
    prev_patterns = _get_patterns(group)
    widths = [RANK * RANK, RANK * RANK, RANK]
    equations = total.reshape(len(prev_patterns), -1)
    grams, gap_grams, rhs, n_gaps = np.hsplit(equations, np.cumsum(widths))
    new_patterns = _interpolate_patterns(_solve_ridge(grams, rhs), grams[:, 0] > 0)
    squared_change = np.sum(gap_grams * _outer_products(new_patterns - prev_patterns))
    converged = bool(squared_change <= n_gaps.sum() * TOLERANCE**2)
    return [new_patterns.ravel()], [group["iterations"] + 1], [converged]


def _fit_locally(block: Block) -> Columns:
    stations = _StationMatrix(block)
    group = dict(block.group)
    state = _init_state(_month_sums(block), group)
    while True:
        (group["patterns"],), (group["iterations"],), (converged,) = state
        if converged:
            return state
        state = _update_state(stations.month_equations(_get_patterns(group)), group)


def _decay_weighted_sums(cells: np.ndarray) -> np.ndarray:
    """For each cell, sum its row with weights that decay exponentially with distance in months."""
    decay = np.exp(-1 / MISFIT_MONTHS)
    forward_sums = cells.copy()
    backward_sums = cells.copy()
    for month in range(1, cells.shape[1]):
        forward_sums[:, month] += decay * forward_sums[:, month - 1]
        backward_sums[:, -month - 1] += decay * backward_sums[:, -month]
    return forward_sums + backward_sums - cells


def _fill_block(block: Block) -> Columns:
    stations = _StationMatrix(block)
    patterns = _get_patterns(block.group)
    weights = stations.weights
    fitted = stations.fit(patterns) @ patterns.T
    fitted += _decay_weighted_sums(weights * (stations.values - fitted)) / (
        _decay_weighted_sums(weights) + 1
    )

    row, column = np.nonzero(stations.seen | stations.gaps)
    is_observed = stations.seen[row, column]
    mf = np.where(stations.seen, block.layers["mf"], fitted * stations.scale)[
        row, column
    ]
    # The running observation count gives a gap and its preceding observation the same run ID.
    run_id = is_observed.cumsum()
    gap_months = np.where(is_observed, 0, np.bincount(run_id)[run_id] - 1)
    diagnostics = [
        np.full(len(row), block.group[name]) for name in ("iterations", "settled")
    ]
    sites = np.array(block.sites, dtype=object)[row]
    return sites, block.group["months"][column], mf, gap_months, *diagnostics
