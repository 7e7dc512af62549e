"""Spatial aggregation of station values into monthly means for four latitude bands and the globe.

A band mean is a ratio of two sums, so rows are partially aggregated before the shuffle and
heavily measured gases do not skew the final aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalis.functions.globe import BANDS, area_weight, latitude_band
from zonalis.operators.rules import RuleLookups, apply_rules
from zonalis.operators.series import drop_missing
from zonalis.scale.packing import pack_years, unpack_years
from zonalis.settings import DEFAULT_BAND_EDGE
from zonalis.sources.network import StationRules

BAND_COLUMNS = tuple(band.lower() for band in BANDS)
MEAN_COLUMNS = (*BAND_COLUMNS, "global_mean")

# The denominator and numerator of a weighted mean.
WEIGHTED_SUMS = {"weight": "sum(weight)", "weighted_mf": "sum(mf * weight)"}


def add_band_and_weight(
    df: DataFrame, band_edge: float | str = DEFAULT_BAND_EDGE
) -> DataFrame:
    """Add the ``band`` and area ``weight`` columns derived from ``weight_lat``."""
    return df.withColumns(
        {
            "band": latitude_band("weight_lat", band_edge),
            "weight": area_weight("weight_lat"),
        }
    )


def background_values(
    observations: DataFrame, rules: StationRules, band_edge: float = DEFAULT_BAND_EDGE
) -> DataFrame:
    """Return the finite values from background stations, with their band and weight.

    Rows without a latitude are kept with a null weight: they extend the gas's date range but do
    not contribute to any mean.
    """
    background_df = apply_rules(observations, rules).filter("is_background")
    return add_band_and_weight(drop_missing(background_df), band_edge)


def contributing_values(
    observations: DataFrame, rules: StationRules, band_edge: float = DEFAULT_BAND_EDGE
) -> DataFrame:
    """Return the :func:`background_values` that have a latitude and so contribute to a band mean."""
    return background_values(observations, rules, band_edge).filter(
        "weight_lat IS NOT NULL"
    )


def weighted_mean(band: str | None = None, suffix: str = "") -> Column:
    """Build an aggregate expression for the weighted mean of ``mf`` over one band or the whole group.

    When ``band`` is given, ``suffix`` selects an alternative pair of ``band`` and ``weight`` columns.
    """
    weight_sql = (
        "weight"
        if band is None
        else f"IF(band{suffix} = '{band}', weight{suffix}, NULL)"
    )
    return F.expr(f"try_divide(sum(mf * {weight_sql}), sum({weight_sql}))")


def band_means(weighted_df: DataFrame) -> DataFrame:
    """Return ``(gas, date, band, mean)``. One reporting station is enough for a mean."""
    return weighted_df.groupBy("gas", "date", "band").agg(weighted_mean().alias("mean"))


def band_means_with_counts(weighted_df: DataFrame) -> DataFrame:
    """Return :func:`band_means` with the total weight, row count and station count of each mean."""
    station_years = pack_years(
        weighted_df, ["gas", "band", "site"], **WEIGHTED_SUMS, n_rows="count(*)"
    )
    sum_exprs = {name: f"sum({name})" for name in (*WEIGHTED_SUMS, "n_rows")}
    band_years = pack_years(
        unpack_years(station_years),
        ["gas", "band"],
        **sum_exprs,
        n_sites="count(weight)",
    )
    monthly_df = (
        unpack_years(band_years)
        .filter("n_sites > 0")
        .withColumnRenamed("weight", "weight_sum")
    )
    mean = F.expr("weighted_mf / weight_sum AS mean")
    return monthly_df.select(
        "gas", "date", "band", mean, "weight_sum", "n_rows", "n_sites"
    )


def pivot_band_means(
    weighted_df: DataFrame, keys: Sequence[str] = ("gas",), extra: Sequence[Column] = ()
) -> DataFrame:
    """Return ``(*keys, date, hn, ln, ls, hs, *extra)`` in one aggregation; ``pivot`` would need two."""
    means = [weighted_mean(band).alias(name) for band, name in zip(BANDS, BAND_COLUMNS)]
    return weighted_df.groupBy(*keys, "date").agg(*means, *extra)


def with_global_mean(pivoted_df: DataFrame) -> DataFrame:
    """Add ``global_mean``: the unweighted mean of the four bands, or null if any band is null."""
    return pivoted_df.withColumn("global_mean", F.expr("(hn + ln + ls + hs) / 4"))


def monthly_means(
    weighted_df: DataFrame, keys: Sequence[str] = ("gas",), extra: Sequence[Column] = ()
) -> DataFrame:
    """Return :func:`pivot_band_means` plus ``global_mean`` for every month in the input."""
    return with_global_mean(pivot_band_means(weighted_df, keys, extra))


def background_means(
    observations: DataFrame,
    rules: StationRules,
    band_edge: float = DEFAULT_BAND_EDGE,
    keys: Sequence[str] = ("gas",),
) -> DataFrame:
    """Compute the :func:`monthly_means` of the :func:`background_values` in a single scan."""
    return monthly_means(
        preaggregate_background_values(observations, rules, band_edge, keys), keys
    )


def preaggregate_background_values(
    observations: DataFrame,
    rules: StationRules,
    band_edge: float = DEFAULT_BAND_EDGE,
    keys: Sequence[str] = ("gas",),
) -> DataFrame:
    """Return rows with the same weighted means by ``keys`` and month as :func:`background_values`.

    Rules too large to broadcast are joined to packed station years, which have a twelfth as many
    rows. In that case, duplicates are merged into one row with the sum of their weights.
    """
    lookups = RuleLookups(*rules)
    valid_df = drop_missing(observations)
    if lookups.is_broadcast:
        return add_band_and_weight(
            lookups.apply(valid_df).filter("is_background"), band_edge
        )
    station_years = pack_years(
        valid_df, [*keys, "site", "lat"], mf="avg(mf)", n_rows="count(*)"
    )
    weighted_df = add_band_and_weight(
        lookups.apply(station_years).filter("is_background"), band_edge
    )
    monthly_df = unpack_years(weighted_df).filter("n_rows > 0")
    return monthly_df.withColumn("weight", F.expr("weight * n_rows"))


def scenario_means(
    df: DataFrame, scenarios: Mapping[Any, tuple[Column, Column]]
) -> DataFrame:
    """Compute :func:`monthly_means` by gas and ``scenario`` from the same input rows.

    ``scenarios`` maps each label to band and weight expressions; a null weight excludes the row.
    All scenarios share one aggregation, so the input is neither duplicated nor rescanned.
    """
    columns, structs = {}, []
    for index, (label, (band, weight)) in enumerate(scenarios.items()):
        columns |= {f"band{index}": band, f"weight{index}": weight}
        means = (weighted_mean(name, str(index)).alias(name.lower()) for name in BANDS)
        structs.append(F.struct(F.lit(label).alias("scenario"), *means))
    monthly_df = (
        df.withColumns(columns)
        .groupBy("gas", "date")
        .agg(F.array(*structs).alias("all"))
    )
    return with_global_mean(monthly_df.select("gas", "date", F.inline("all")))
