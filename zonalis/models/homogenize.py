"""Band levels corrected for station offsets, avoiding jumps when a station joins or leaves.

For each gas and band, a level per month and an offset per station minimise::

    sum over rows of weight * (mf - level - offset)^2  +  sum over stations of offset^2

Given the levels, each offset has a closed form. Substituting it gives a linear system with one
equation per month that is additive over stations. The system is solved exactly, and its size
depends only on the number of months. A band with fewer stations than months is solved for the
offsets first instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from zonalis.functions.months import month_date
from zonalis.operators.bands import WEIGHTED_SUMS
from zonalis.scale.packing import pack_years
from zonalis.scale.panels import SHARD_SITES, Block, Columns, Panel


def homogenize_band_means(
    contributing_df: DataFrame, shard_sites: int = SHARD_SITES
) -> DataFrame:
    """Return ``(gas, band, date, level, n_sites)`` for every band and month with data."""
    packed_df = pack_years(contributing_df, ["gas", "band", "site"], **WEIGHTED_SUMS)
    panel = Panel(packed_df, ["gas", "band"], list(WEIGHTED_SUMS), shard_sites)
    schema = "month int, level double, n_sites bigint"
    levels = panel.solve(
        _build_normal_equations, _solve_levels, schema, shortcut=_solve_band_locally
    )
    return levels.select(
        "gas", "band", month_date("month").alias("date"), "level", "n_sites"
    )


def _build_normal_equations(block: Block) -> np.ndarray:
    """Return the block's coefficients, right-hand side and station count per month, flattened."""
    weight, weighted_mf = (np.nan_to_num(block.layers[name]) for name in WEIGHTED_SUMS)
    offset_weights = (weight / (weight.sum(axis=1, keepdims=True) + 1)).T
    coefficients = np.diag(weight.sum(axis=0)) - offset_weights @ weight
    rhs = weighted_mf.sum(axis=0) - offset_weights @ weighted_mf.sum(axis=1)
    return np.column_stack([coefficients, rhs, (weight > 0).sum(axis=0)]).ravel()


def _solve_levels(total: np.ndarray, group: Mapping[str, Any]) -> Columns:
    equations = total.reshape(len(group["months"]), -1)
    n_sites = equations[:, -1].astype(np.int64)
    observed = np.flatnonzero(n_sites)
    # Scale to a unit diagonal to preserve precision when a month's only station has near-zero weight.
    scaled = equations[observed] / equations[observed, observed][:, None]
    return (
        group["months"][observed],
        np.linalg.solve(scaled[:, observed], scaled[:, -2]),
        n_sites[observed],
    )


def _solve_band_locally(block: Block) -> Columns:
    if len(block.sites) > len(block.group["months"]):
        return _solve_levels(_build_normal_equations(block), block.group)
    n_sites = (block.layers["weight"] > 0).sum(axis=0)
    observed = np.flatnonzero(n_sites)
    weight, weighted_mf = (
        np.nan_to_num(block.layers[name][:, observed]) for name in WEIGHTED_SUMS
    )
    norm_weights = weight / weight.sum(axis=0)
    means = weighted_mf.sum(axis=0) / weight.sum(axis=0)
    coefficients = np.diag(weight.sum(axis=1) + 1) - norm_weights @ weight.T
    offsets = np.linalg.solve(coefficients, weighted_mf.sum(axis=1) - weight @ means)
    return (
        block.group["months"][observed],
        means - offsets @ norm_weights,
        n_sites[observed],
    )
