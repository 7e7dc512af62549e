"""Approximate aggregations using mergeable sketches whose size is independent of the input size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.functions.globe import latitude_band
from zonalis.functions.values import is_finite
from zonalis.operators.rules import attach_location
from zonalis.operators.samples import usable_samples
from zonalis.settings import DEFAULT_BAND_EDGE

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Distinct counts are exact up to 2**14 values and have a standard error of 0.8% above that.
SKETCH_BITS = 14

_DISTINCT_COUNT_KEYS = {"n_sites": "site", "n_gases": "gas", "n_series": "gas, site"}


def approx_band_quantiles(
    samples: DataFrame, sites: DataFrame, band_edge: float = DEFAULT_BAND_EDGE
) -> DataFrame:
    """Compute the count and approximate p05, p50 and p95 of usable samples by gas, band and year."""
    located = attach_location(usable_samples(samples), sites, "sample_id").filter(
        "lat IS NOT NULL"
    )
    band = latitude_band("lat", band_edge).alias("band")
    grouped = located.groupBy("gas", band, F.expr("year(date(sampled_at)) AS year"))
    quantiles = F.percentile_approx("mf", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return grouped.agg(
        F.count("*").alias("n"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def approx_network_size(
    observations: DataFrame, band_edge: float = DEFAULT_BAND_EDGE
) -> DataFrame:
    """Count rows and estimate distinct stations, gases and series by year and band.

    Year 0 and band ``ALL`` mark totals, which are computed by merging sketches so the input is
    scanned once. A theta sketch retains the smallest hashes, so estimates are unaffected by
    duplicates or row order.
    """
    sketches = (
        observations.filter(is_finite("mf") & is_finite("lat"))
        .groupBy(
            F.year("date").alias("year"), latitude_band("lat", band_edge).alias("band")
        )
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.expr(
                    f"theta_sketch_agg(xxhash64({columns}), {SKETCH_BITS}) AS {name}"
                )
                for name, columns in _DISTINCT_COUNT_KEYS.items()
            ),
        )
    )
    totals = sketches.cube("year", "band").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            F.expr(
                f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_BITS})) AS {name}"
            )
            for name in _DISTINCT_COUNT_KEYS
        ),
    )
    return totals.fillna({"year": 0, "band": "ALL"})
