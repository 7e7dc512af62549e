"""Jobs that apply late-arriving corrections and report their impact on the published means."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalis.functions.values import finite_or_null
from zonalis.operators import annual, bands, revisions
from zonalis.operators.annual import ANNUAL_KEY
from zonalis.operators.revisions import LATEST_REVISION_COLUMNS, VALUE_COLUMNS
from zonalis.operators.rules import apply_rules
from zonalis.operators.series import drop_missing
from zonalis.plans.annual_store import MONTH_KEY, AnnualStore
from zonalis.scale.joins import join_skewed, join_lookup, prefilter_by_keys
from zonalis.scale.overlap import run_concurrently
from zonalis.scale.packing import pack_years, unpack_years
from zonalis.scale.scratch import ScratchTable, checkpoint, materialize
from zonalis.settings import Settings
from zonalis.sources.network import Network
from zonalis.sources.schemas import SERIES_KEY, SERIES_MONTH_KEY
from zonalis.sources.tables import StoredTable, build_partition_expr

# Half a unit in the last published decimal place.
CHANGE_THRESHOLD = 0.0005


class ObservationTable:
    """A stored copy of the long source that serves as the merge target for revisions.

    Each row records the revision it came from, and deleted months are kept as tombstones.
    Merges are therefore idempotent and independent of batching and order.
    """

    def __init__(self, spark: SparkSession, path: str):
        partition_expr = build_partition_expr(spark, SERIES_KEY, "date")
        self._table = StoredTable(spark, path, SERIES_MONTH_KEY, section=partition_expr)

    def load(self, obs_long: DataFrame) -> ObservationTable:
        """Run the initial load of uncorrected rows, unless it has already been committed."""
        rows = obs_long.withColumns(
            {
                **{name: finite_or_null(name) for name in ("mf", "sd", "lat")},
                "issued_at": F.lit(None).cast("timestamp_ntz"),
                "revision_id": F.lit(None).cast("bigint"),
                "is_deleted": F.lit(False),
            }
        )
        self._table.replace(rows.select(*LATEST_REVISION_COLUMNS), batch="initial")
        return self

    def merge(self, batch_df: DataFrame) -> ObservationTable:
        """Merge revisions in one atomic commit that writes only the changed months."""
        applied = self._table.read(near=batch_df).filter("revision_id IS NOT NULL")
        updates = checkpoint(
            revisions.filter_newer_revisions(
                revisions.standing_revisions(batch_df), applied
            )
        )
        if not updates.isEmpty():
            self._table.upsert(updates)
        return self

    def read(self) -> DataFrame:
        """Return the corrected rows; ``revision_id`` is null for rows that were never revised."""
        rows = self._table.read().filter("NOT is_deleted")
        return rows.select(*SERIES_MONTH_KEY, *VALUE_COLUMNS, "revision_id")


class IncrementalAnnualMeans:
    """Annual means of the long source, updated incrementally from named batches of revisions.

    Each batch recomputes its affected months from the source and the latest revisions so far, then
    the annual windows containing those months. The source, revisions and monthly means are
    partitioned by gas and year, so a batch reads only the affected partitions.

    The source is read and weighted once, and its contributing rows are stored packed by year. A
    folder is therefore tied to one source and one set of rules; use a new one if either changes.
    """

    def __init__(self, network: Network, folder: str, settings: Settings):
        self._network = network
        self._settings = settings
        self._store = AnnualStore(network.spark, folder)
        partition_expr = build_partition_expr(network.spark, ["gas"], "date")
        self._source, self._standing = (
            StoredTable(
                network.spark,
                f"{folder}/{name}",
                SERIES_MONTH_KEY,
                section=partition_expr,
            )
            for name in ("source", "standing_revisions")
        )

    def initialize(self) -> IncrementalAnnualMeans:
        """Store the uncorrected source and its means, unless they are already stored."""
        if not self._source.has_batch("weighted"):
            source = annual.filter_through_year(
                self._network["obs_long"], self._settings.end_year
            )
            self._source.replace(self._weighted_years(source), "weighted")
        if not self._store.annual.exists():
            self._store.amend(bands.monthly_means(self._source_values()), "initial")
        return self

    def apply(self, batch_id: str, batch_df: DataFrame) -> IncrementalAnnualMeans:
        """Apply a batch of revisions, skipping it if committed and resuming it if interrupted."""
        batch_id = f"revisions_{batch_id}"
        if self._store.annual.has_batch(batch_id):
            return self
        batch_df = annual.filter_through_year(batch_df, self._settings.end_year)
        affected_months = materialize(batch_df.select(*MONTH_KEY).distinct())
        updates = revisions.standing_revisions(batch_df)
        if self._standing.exists():
            updates = revisions.filter_newer_revisions(
                updates, self._standing.read(near=affected_months)
            )
        spark = self._network.spark
        run_concurrently(
            spark, self.initialize, lambda: self._standing.upsert(updates, batch_id)
        )

        source, latest_revisions = (
            prefilter_by_keys(df, affected_months, MONTH_KEY)
            for df in (
                self._source_values(near=affected_months),
                self._standing.read(near=affected_months),
            )
        )
        with ScratchTable(spark) as scratch:
            values = revisions.apply_revisions(
                source, scratch.store(latest_revisions), self._weighted
            )
            monthly = bands.monthly_means(values)
            self._store.amend(
                join_skewed(monthly, affected_months, MONTH_KEY, "inner"),
                batch_id,
                affected_months,
            )
        return self

    def read(self) -> DataFrame:
        """Return ``(gas, period, year, hn, ln, ls, hs, global_mean)`` for windows with any band mean."""
        return self._store.annual.read().drop("band_months")

    def _weighted(self, observations: DataFrame) -> DataFrame:
        """Return ``(gas, site, date, band, weight, mf)`` for the rows that contribute to a mean."""
        preaggregated = bands.preaggregate_background_values(
            observations, self._network.rules, self._settings.band_edge
        )
        return preaggregated.filter("weight_lat IS NOT NULL").select(
            *SERIES_MONTH_KEY, "band", "weight", "mf"
        )

    def _weighted_years(self, observations: DataFrame) -> DataFrame:
        """Pack contributing rows by year and weight them, adding a January date for partitioning."""
        packed = pack_years(
            drop_missing(observations),
            [*SERIES_KEY, "lat"],
            mf="avg(mf)",
            n_rows="count(*)",
        )
        background = apply_rules(packed, self._network.rules).filter("is_background")
        weighted = bands.add_band_and_weight(
            background.filter("weight_lat IS NOT NULL"), self._settings.band_edge
        )
        year_start_expr = "make_date(year, 1, 1) AS date"
        return weighted.selectExpr(
            *SERIES_KEY, "year", year_start_expr, "band", "weight", "mf", "n_rows"
        )

    def _source_values(self, near: DataFrame | None = None) -> DataFrame:
        """Read the stored source by month. Duplicates form one row with their weights summed."""
        months = unpack_years(self._source.read(near).drop("date")).filter("n_rows > 0")
        return months.withColumn("weight", F.expr("weight * n_rows"))


def corrected(network: Network) -> Network:
    """Return the network with the latest revision per key applied to its long source."""
    latest_revisions = revisions.standing_revisions(network["obs_revisions"])
    return network.replacing(
        obs_long=revisions.apply_revisions(network["obs_long"], latest_revisions)
    )


def annual_mean_vintages(
    network: Network, as_of_dates: Sequence[date], settings: Settings
) -> DataFrame:
    """Return ``(gas, known_at, year, global_mean)`` for complete calendar years as of each date."""
    monthly = _monthly_vintages(network, as_of_dates, settings)
    annual_df = annual.complete_year_means(monthly, ["gas", "known_at"])
    return annual_df.select("gas", "known_at", "year", "global_mean")


def diff_releases(network: Network, settings: Settings) -> DataFrame:
    """Return the global annual means that revisions would add, remove or change beyond the threshold."""
    revised_gases = materialize(network["obs_revisions"].select("gas").distinct())
    affected = join_lookup(
        network["obs_long"], revised_gases, ["gas"], "left_semi", spread_by="date"
    )
    as_of_dates = [date.min, date.max]
    monthly = _monthly_vintages(
        network.replacing(obs_long=affected), as_of_dates, settings
    )
    windowed_months = annual.assign_annual_windows(
        monthly.selectExpr("*", f"known_at = '{date.max}' AS is_new")
    )
    comparison = (
        annual.aggregate_windows(windowed_months, ["gas", "is_new"])
        .filter(annual.IS_COMPLETE)
        .groupBy(*ANNUAL_KEY)
        .agg(
            F.expr("max(IF(is_new, NULL, global_mean)) AS old_mean"),
            F.expr("max(IF(is_new, global_mean, NULL)) AS new_mean"),
        )
    )
    change_expr = f"""CASE WHEN old_mean IS NULL THEN 'gained' WHEN new_mean IS NULL THEN 'lost'
                      WHEN abs(new_mean - old_mean) > {CHANGE_THRESHOLD} THEN 'changed' END"""
    changes = comparison.selectExpr(
        *ANNUAL_KEY, f"{change_expr} AS change", "old_mean", "new_mean"
    )
    return changes.filter("change IS NOT NULL")


def _monthly_vintages(
    network: Network, as_of_dates: Sequence[date], settings: Settings
) -> DataFrame:
    snapshots = revisions.build_as_of_snapshots(
        network["obs_long"], network["obs_revisions"], as_of_dates
    )
    filtered = annual.filter_through_year(snapshots, settings.end_year)
    group_keys = ["gas", "first_day", "last_day"]
    preaggregated = bands.preaggregate_background_values(
        filtered, network.rules, settings.band_edge, group_keys
    )
    weighted = preaggregated.filter("weight_lat IS NOT NULL")
    weight_template = "IF(DATE '{}' BETWEEN first_day AND last_day, weight, NULL)"
    scenarios = {
        str(day): (F.col("band"), F.expr(weight_template.format(day)))
        for day in as_of_dates
    }
    return bands.scenario_means(weighted, scenarios).withColumn(
        "known_at", F.to_date("scenario")
    )
