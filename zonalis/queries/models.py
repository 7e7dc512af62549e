"""Model queries. Those with no SQL equivalent are tested by brute force or on held-out data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonalis.models import (
    background,
    bootstrap,
    curves,
    homogenize,
    low_rank,
    pollution,
    seasonal,
    shapes,
)
from zonalis.plans.means import rows_through_end_year, contributing_through_end_year
from zonalis.queries import SETTINGS
from zonalis.queries import sql_terms as sql
from zonalis.sources.network import Network


def seasonal_sen_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the seasonal Sen slope per series, robust to outliers, gaps and seasonality."""
    return curves.seasonal_sen_trend(
        rows_through_end_year(Network(spark, data_dir), SETTINGS)
    )


SEASONAL_SEN_TREND_SQL = f"""
WITH known AS (SELECT *, month % 12 AS season FROM {sql.SERIES_WITHIN_CUTOFF}),
slopes AS (
    SELECT gas, site, (b.mf - a.mf) / (year(b.date) - year(a.date)) AS rate
    FROM known a JOIN known b USING (gas, site, season) WHERE a.date < b.date)
SELECT gas, site, count(*) AS n_pairs, median(rate) AS slope,
       count(*) FILTER (rate > 1e-9) - count(*) FILTER (rate < -1e-9) AS kendall_s
FROM slopes GROUP BY ALL
"""


def harmonic_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth trend and seasonal cycle to each series."""
    return curves.fit_harmonic_trend(
        rows_through_end_year(Network(spark, data_dir), SETTINGS)
    )


def seasonal_gapfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps using each series' trend and seasonality, validating on held-out months."""
    return seasonal.fill_gaps_seasonally(
        rows_through_end_year(Network(spark, data_dir), SETTINGS)
    )


def site_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 12 months after the end year for each active series."""
    return seasonal.forecast_sites(
        Network(spark, data_dir)["obs_long"], SETTINGS.end_year
    )


def low_rank_gapfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute values during long outages from other stations that measure the same gas."""
    return low_rank.low_rank_gapfill(Network(spark, data_dir)["obs_long"])


def homogenized_band_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct monthly band means for station offsets, avoiding steps when stations change."""
    return homogenize.homogenize_band_means(
        contributing_through_end_year(Network(spark, data_dir), SETTINGS)
    )


def bootstrap_network_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the uncertainty in each global annual mean due to station selection."""
    return bootstrap.compute_bootstrap_error(
        contributing_through_end_year(Network(spark, data_dir), SETTINGS)
    )


def pollution_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score current-year samples for pollution using a model trained on earlier years' flags."""
    return pollution.score_pollution(
        Network(spark, data_dir)["air_samples"], SETTINGS.end_year
    )


def background_site_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station's similarity to background stations, to suggest station list changes."""
    network = Network(spark, data_dir)
    observations_df = rows_through_end_year(network, SETTINGS)
    return background.score_background_sites(
        observations_df, network["sites"], network["site_rules"]
    )


def seasonal_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series into six clusters by the shape of their seasonal cycle."""
    return shapes.cluster_seasonal_shapes(
        rows_through_end_year(Network(spark, data_dir), SETTINGS)
    )
