"""Maintain monthly and annual means from a stream of station observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.operators import annual, bands
from zonalis.plans.annual_store import MONTH_KEY, AnnualStore
from zonalis.settings import Settings
from zonalis.sources.network import StationRules
from zonalis.sources.tables import StoredTable
from zonalis.streaming.sinks import handle_each_batch, upsert_each_batch


def maintain_monthly_means(
    observations: DataFrame, rules: StationRules, folder: str, settings: Settings
) -> StoredTable:
    """Incrementally update ``folder/monthly``. The state holds nine sums per gas and month."""
    updates_df = _monthly_updates(observations, rules, settings)
    return upsert_each_batch(updates_df, folder, "monthly", MONTH_KEY)


def maintain_annual_means(
    observations: DataFrame, rules: StationRules, folder: str, settings: Settings
) -> StoredTable:
    """Incrementally update ``folder/annual``.

    An annual mean is inserted once all of its months have arrived, then updated by later data.
    """
    store = AnnualStore(observations.sparkSession, folder)
    filtered_df = annual.filter_through_year(observations, settings.end_year)
    handle_each_batch(
        _monthly_updates(filtered_df, rules, settings), folder, store.amend
    )
    return store.annual


def _monthly_updates(
    observations: DataFrame, rules: StationRules, settings: Settings
) -> DataFrame:
    weighted_df = bands.contributing_values(observations, rules, settings.band_edge)
    monthly_df = bands.monthly_means(weighted_df, extra=[F.count("*").alias("n_rows")])
    return monthly_df.select(*MONTH_KEY, *bands.MEAN_COLUMNS, "n_rows")
