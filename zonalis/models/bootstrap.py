"""Bayesian bootstrap estimate of the error in annual global means due to station selection.

Each replicate multiplies a station's weights by a per-station exponential factor. All replicates
for a shard are computed in a single matrix product, so rows are never duplicated per replicate.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.functions.globe import BANDS
from zonalis.operators.annual import BAND_MONTHS_PER_YEAR
from zonalis.operators.bands import WEIGHTED_SUMS
from zonalis.scale.packing import pack_years
from zonalis.scale.panels import SHARD_SITES, Block, Columns, Panel

# Enough for a standard error of about 5% in each estimate.
REPLICATES = 256


def compute_bootstrap_error(
    contributing: DataFrame,
    replicates: int = REPLICATES,
    seed: int = 0,
    shard_sites: int = SHARD_SITES,
) -> DataFrame:
    """Return ``(gas, year, global_mean, network_sd)`` for every complete calendar year.

    A station's factors depend only on the seed, gas and site code, so results are deterministic.
    """
    band_index = F.array_position(F.lit(list(BANDS)), F.col("band")).cast("int") - 1
    packed = pack_years(contributing, ["gas", "band", "site"], **WEIGHTED_SUMS)
    # Encode the band in the year index so each year has 48 consecutive slots (4 bands x 12 months).
    band_years = packed.withColumn("year", F.col("year") * len(BANDS) + band_index)
    panel = Panel(band_years, ["gas"], list(WEIGHTED_SUMS), shard_sites)
    compute_sums = partial(_compute_replicate_sums, replicates=replicates, seed=seed)
    return panel.solve(
        compute_sums,
        _compute_annual_mean_and_sd,
        "year int, global_mean double, network_sd double",
    )


def _compute_replicate_sums(block: Block, replicates: int, seed: int) -> np.ndarray:
    """Sum ``weighted_mf`` and ``weight`` per band month, first unperturbed, then per replicate."""
    # Each station uses its own permutation of the same quantiles, which reduces sampling noise.
    quantiles = -np.log((np.arange(replicates) + 0.5) / replicates)
    factors = np.ones((len(block.sites), 1 + replicates))
    for row, site in enumerate(block.sites):
        series_key = f"{block.group['gas']}/{site}".encode()
        factors[row, 1:] = np.random.default_rng([seed, *series_key]).permutation(
            quantiles
        )
    sums = [
        np.nan_to_num(block.layers[name]).T @ factors
        for name in ("weighted_mf", "weight")
    ]
    return np.concatenate(sums, axis=None)


def _compute_annual_mean_and_sd(total: np.ndarray, group: Mapping[str, Any]) -> Columns:
    slots = group["months"]
    weighted_mf, weight = total.reshape(2, len(slots), -1)
    years, band_months = np.unique(
        slots[weight[:, 0] > 0] // BAND_MONTHS_PER_YEAR, return_counts=True
    )
    years = years[band_months == BAND_MONTHS_PER_YEAR]
    in_complete_year = np.isin(slots // BAND_MONTHS_PER_YEAR, years)
    band_means = weighted_mf[in_complete_year] / weight[in_complete_year]
    annual_means = band_means.reshape(
        len(years), BAND_MONTHS_PER_YEAR, weight.shape[1]
    ).mean(axis=1)
    return years, annual_means[:, 0], annual_means[:, 1:].std(axis=1, ddof=1)
