"""Compute monthly and annual means from a network's tables, with all gases in one query plan."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.functions.months import CALENDAR_YEAR
from zonalis.operators import annual, bands, gaps, routing, samples
from zonalis.operators.rules import attach_location, filter_background
from zonalis.scale.joins import fits_broadcast
from zonalis.scale.scratch import checkpoint
from zonalis.settings import Settings
from zonalis.sources.network import LONG_PROGRAM, WIDE_PROGRAM, Network, StationRules

log = logging.getLogger(__name__)

# Transforms ``(gas, site, date, mf)`` into one row per series and month, adding ``is_filled``.
GapFill = Callable[[DataFrame], DataFrame]


class GasMeans(NamedTuple):
    """One gas's prepared observations, for all sites and dates, and its annual means."""

    observations: DataFrame
    annual: DataFrame


def catalog_observations(network: Network) -> DataFrame:
    """Return the observations for each catalog gas from its configured source."""
    return routing.prepare_observations(
        network["obs_long"],
        network["obs_wide"],
        network["sites"],
        network["gas_catalog"],
    )


def catalog_monthly_means(network: Network, settings: Settings) -> DataFrame:
    """Compute band and global means of the catalog gases for every month with a background value.

    Other gases are filtered out at the scan. If the catalog is too large to broadcast, the long
    source is instead filtered after aggregating to one row per gas and month.
    """
    long_df = network["obs_long"]
    catalog = network["gas_catalog"]
    wide_df = routing.filter_source_by_program(
        network["obs_wide"], catalog, WIDE_PROGRAM
    )
    if can_broadcast := fits_broadcast(catalog):
        long_df = routing.filter_source_by_program(long_df, catalog, LONG_PROGRAM)
    values = routing.union_source_values(long_df, wide_df, network["sites"])
    monthly = bands.background_means(
        values, network.rules, settings.band_edge, ["gas", "program"]
    )
    return (
        monthly.drop("program")
        if can_broadcast
        else routing.filter_means_by_program(monthly, catalog)
    )


def catalog_months(network: Network, settings: Settings) -> DataFrame:
    """Return :func:`catalog_monthly_means` through the end year."""
    return annual.filter_through_year(
        catalog_monthly_means(network, settings), settings.end_year
    )


def catalog_annual_means(network: Network, settings: Settings) -> DataFrame:
    """Compute the annual table for publication, covering every catalog gas and both periods."""
    return annual.annual_means(catalog_months(network, settings))


def annual_means(
    observations: DataFrame, rules: StationRules, settings: Settings
) -> DataFrame:
    """Compute calendar-year and July-June means from ``(gas, site, date, mf, lat)`` rows."""
    filtered = annual.filter_through_year(observations, settings.end_year)
    return annual.annual_means(
        bands.background_means(filtered, rules, settings.band_edge)
    )


def filter_network_to_gas(network: Network, gas: str) -> Network:
    """Restrict the network's catalog to one gas and push the filter down to both source scans."""
    is_gas = F.col("gas") == gas
    # A global aggregate returns one row even for empty input; a null program means the long source.
    catalog_aggs = (
        F.lit(gas).alias("gas"),
        *(F.max(name).alias(name) for name in ("ordinal", "program")),
    )
    return network.replacing(
        gas_catalog=network["gas_catalog"].filter(is_gas).agg(*catalog_aggs),
        obs_long=network["obs_long"].filter(is_gas),
        obs_wide=network["obs_wide"].filter(is_gas),
    )


def gas_means(network: Network, gas: str, settings: Settings | None = None) -> GasMeans:
    """Return the observations and annual means for one gas without writing a product.

    A gas not in the catalog is read from the long source. A gas without data logs a warning and
    yields no rows. ``start_date`` is the first day of an annual row's window.
    """
    gas_network = filter_network_to_gas(network, gas)
    annual_df = checkpoint(catalog_annual_means(gas_network, settings or Settings()))
    if annual_df.isEmpty():
        log.warning("No data for %s", gas)
    start_expr = (
        f"add_months(make_date(year, 1, 1), IF(period = '{CALENDAR_YEAR}', 0, -6))"
    )
    with_start_date = annual_df.selectExpr(
        *annual.ANNUAL_KEY, f"{start_expr} AS start_date", *bands.MEAN_COLUMNS
    )
    return GasMeans(catalog_observations(gas_network), with_start_date)


def rows_through_end_year(network: Network, settings: Settings) -> DataFrame:
    """Return the long source through the end year, for all of its gases."""
    return annual.filter_through_year(network["obs_long"], settings.end_year)


def contributing_through_end_year(network: Network, settings: Settings) -> DataFrame:
    """Return the :func:`rows_through_end_year` used in band means, with their bands and weights."""
    observations = rows_through_end_year(network, settings)
    return bands.contributing_values(observations, network.rules, settings.band_edge)


def annual_means_from_samples(network: Network, settings: Settings) -> DataFrame:
    """Compute annual means from individual samples, for every window with any band mean.

    Each station month is averaged first, so sampling frequency does not affect a station's weight.
    """
    station_months = samples.samples_to_monthly(
        network["air_samples"], network["sites"]
    )
    monthly = bands.monthly_means(
        contributing_through_end_year(
            network.replacing(obs_long=station_months), settings
        )
    )
    annual_df = annual.aggregate_windows(annual.assign_annual_windows(monthly))
    return annual.mask_incomplete_windows(annual_df).drop(*annual.COUNT_COLUMNS)


def gapfill_background_series(
    observations: DataFrame,
    network: Network,
    gapfill_fn: GapFill = gaps.gapfill_monthly,
) -> DataFrame:
    """Fill the missing months of each background series in ``observations``.

    Duplicates are averaged, latitudes come from ``sites``, and ``is_filled`` flags imputed values.
    """
    return attach_location(
        gapfill_fn(filter_background(observations, network["site_rules"])),
        network["sites"],
    )


def gapfill_catalog(
    network: Network, gapfill_fn: GapFill = gaps.gapfill_monthly
) -> DataFrame:
    """Apply :func:`gapfill_background_series` to each catalog gas, using its configured source."""
    observations = routing.measured_values(
        network["obs_long"], network["obs_wide"], network["gas_catalog"]
    )
    return gapfill_background_series(observations, network, gapfill_fn)


def gapfilled_annual_means(network: Network, settings: Settings) -> DataFrame:
    """Compute means for complete years of the long source after filling all interior gaps.

    ``n_values`` counts a year's contributing station months and ``n_filled`` the interpolated ones.
    """
    counts = [F.expr("count(*) AS n_values"), F.expr("count_if(is_filled) AS n_filled")]
    gapfilled_network = network.replacing(
        obs_long=gapfill_background_series(network["obs_long"], network)
    )
    monthly = bands.monthly_means(
        contributing_through_end_year(gapfilled_network, settings), extra=counts
    )
    totals = [F.sum(name).alias(name) for name in ("n_values", "n_filled")]
    annual_df = annual.aggregate_windows(
        annual.assign_annual_windows(monthly), extra=totals
    )
    return annual_df.filter(annual.IS_COMPLETE).drop(*annual.COUNT_COLUMNS)
