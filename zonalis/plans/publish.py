"""Publish a release, either as a full run over the catalog or as a single-gas refresh."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalis.functions.months import PERIODS
from zonalis.operators import bands, products, routing
from zonalis.operators.annual import ANNUAL_KEY, annual_means, filter_through_year
from zonalis.operators.rules import apply_rules
from zonalis.operators.series import drop_missing
from zonalis.plans import means
from zonalis.scale.overlap import run_concurrently
from zonalis.scale.scratch import ScratchTable, checkpoint, materialize
from zonalis.settings import Settings
from zonalis.sources import files
from zonalis.sources.network import Network
from zonalis.sources.schemas import SERIES_MONTH_KEY
from zonalis.sources.tables import StoredTable, build_partition_expr

log = logging.getLogger(__name__)


class Release:
    """The products in one output folder::

        data_files/{gas}_{period}_yearly.csv    band and global means of one gas
        global_{period}_annual_means.csv        snapshot of all gases' global means
        annual/                                 unrounded means and counts of gap-filled values
        chart_data/                             station traces and annual series, by gas
        gases_without_data/                     catalog gases that the last full run skipped
        gases_with_files/                       manifest of gases whose files may contain data

    Each file and table is replaced atomically, so an interrupted run can be restarted. Files are
    never deleted: if a gas no longer has data, its files are overwritten with header-only ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.data_files = f"{folder}/data_files"
        self.annual = StoredTable(spark, f"{folder}/annual", ["gas"])
        # Per-gas directories would be committed serially; sorting by gas also allows data skipping.
        self.chart_data = StoredTable(
            spark,
            f"{folder}/chart_data",
            ["gas"],
            sort_by=["gas"],
            section=build_partition_expr(spark, ["gas"]),
        )
        self.gases_without_data = StoredTable(spark, f"{folder}/gases_without_data")
        self.gases_with_files = StoredTable(
            spark, f"{folder}/gases_with_files", ["gas"]
        )

    def write_gas_files(
        self, annual_df: DataFrame, network: Network, settings: Settings
    ) -> None:
        """Write the two yearly files for every gas in ``annual_df``."""
        template = get_header_template(network, "per_gas")
        fragments = products.build_gas_file_fragments(
            annual_df, template, settings.as_of
        )
        files.write_text_files(fragments, self.data_files, products.GAS_FILE_ORDER)

    def replace_gas_files(
        self,
        annual_df: DataFrame,
        network: Network,
        settings: Settings,
        gas: str | None = None,
    ) -> None:
        """Write the files for ``annual_df`` and empty stale ones, only those of ``gas`` if given.

        Gases are added to the manifest before their files are written, so an interrupted run leaves
        no untracked files. Files that the pipeline did not write are never modified.
        """
        gases = annual_df.select("gas").distinct()
        manifest = self.gases_with_files
        previous_gases = manifest.read() if manifest.exists() else None
        manifest.upsert(gases)
        self.write_gas_files(annual_df, network, settings)
        if previous_gases is not None:
            stale_gases = previous_gases.subtract(gases).filter(
                F.col("gas") == gas if gas else F.lit(True)
            )
            template = get_header_template(network, "per_gas")
            empty_files = products.empty_gas_files(
                stale_gases, template, settings.as_of
            )
            files.write_text_files(empty_files, self.data_files)
            manifest.upsert(gases, clear=stale_gases)

    def write_snapshots(
        self, annual_df: DataFrame, network: Network, settings: Settings
    ) -> None:
        """Write both year-by-gas files. ``annual_df`` is read repeatedly; materialize it first."""
        template = get_header_template(network, "all_gases")
        catalog = network["gas_catalog"]
        fragments = products.build_snapshot_file_fragments(
            annual_df, catalog, template, settings.as_of
        )
        files.write_text_files(fragments, self.folder, products.SNAPSHOT_FILE_ORDER)

    def empty_snapshots(self, network: Network, settings: Settings) -> None:
        """Overwrite both year-by-gas files with versions that contain no gases."""
        template = get_header_template(network, "all_gases")
        empty_files = products.empty_snapshot_files(
            self.spark, template, settings.as_of
        )
        files.write_text_files(empty_files, self.folder)

    def report_skipped_gases(
        self,
        annual_df: DataFrame,
        catalog: DataFrame,
        sources: tuple[DataFrame, ...] = (),
    ) -> None:
        """Report catalog gases missing from ``annual_df``, with row counts from both ``sources``."""
        skipped = routing.catalog_programs(catalog).join(
            annual_df.select("gas"), "gas", "left_anti"
        )
        if sources:
            skipped = routing.source_row_counts(*sources, materialize(skipped))
        report = self.gases_without_data.replace(skipped)
        if n_skipped := report.read().count():
            log.warning("No data for %d catalog gases; see %s", n_skipped, report.path)

    def gas_file_lines(self) -> DataFrame:
        """Read the lines of the per-gas files using :func:`files.read_small_files`."""
        return files.read_small_files(
            self.spark, self.data_files, products.GAS_FILE % ("*", "*")
        )

    def snapshot_lines(self) -> DataFrame:
        """Read the lines of the year-by-gas files."""
        paths = [
            f"{self.folder}/{products.SNAPSHOT_FILE % period}" for period in PERIODS
        ]
        return files.read_text_lines(self.spark, paths)

    def published_means(self) -> DataFrame:
        """Parse the annual means from the per-gas files and join the matching ``snapshot_mean``."""
        snapshot = products.parse_snapshot_files(self.snapshot_lines())
        return products.parse_gas_files(self.gas_file_lines()).join(
            snapshot.withColumnRenamed("global_mean", "snapshot_mean"),
            list(ANNUAL_KEY),
            "left",
        )

    def audited_means(self) -> DataFrame:
        """Join the stored annual table with the published ``file_mean`` and ``snapshot_mean``."""
        published = self.published_means().selectExpr(
            *ANNUAL_KEY, "global_mean AS file_mean", "snapshot_mean"
        )
        return self.annual.read().join(published, list(ANNUAL_KEY), "left")


def publish_all(
    network: Network,
    folder: str,
    settings: Settings,
    gapfill_fn: means.GapFill | None = None,
) -> Release:
    """Publish every catalog gas from the network's sources, applying ``gapfill_fn`` if given."""
    sources = network["obs_long"], network["obs_wide"]
    return publish_observations(
        _get_observations(network, gapfill_fn), network, folder, settings, sources
    )


def publish_observations(
    observations: DataFrame,
    network: Network,
    folder: str,
    settings: Settings,
    sources: tuple[DataFrame, ...] = (),
) -> Release:
    """Overwrite the release in ``folder`` with one built from ``(gas, site, date, mf, lat)`` rows.

    The input is read once. Catalog gases without data are reported and skipped. If no gas has
    data, no products are created, and those of a previous release are emptied.
    """
    release = Release(network.spark, folder)
    with ScratchTable(network.spark) as scratch:
        values = scratch.store(_select_background_values(observations, network))
        annual_df = checkpoint(_compute_annual_means(values, settings))
        jobs = [
            lambda: release.annual.replace(annual_df),
            lambda: release.report_skipped_gases(
                annual_df, network["gas_catalog"], sources
            ),
        ]
        has_data = not annual_df.isEmpty()
        if has_data or release.gases_with_files.exists():
            jobs += [
                lambda: release.replace_gas_files(annual_df, network, settings),
                lambda: release.chart_data.replace(
                    _build_chart_series(values, annual_df, settings)
                ),
                (
                    partial(release.write_snapshots, annual_df, network, settings)
                    if has_data
                    else partial(release.empty_snapshots, network, settings)
                ),
            ]
        run_concurrently(network.spark, *jobs)
    return release


def refresh_gas(
    network: Network,
    gas: str,
    folder: str,
    settings: Settings,
    gapfill_fn: means.GapFill | None = None,
) -> Release:
    """Republish the two yearly files, annual means and chart data for one gas.

    The year-by-gas files are snapshots of a full run and are left unchanged. A gas not in the
    catalog is read from the long source. If the gas has no data, its previous values are cleared.
    """
    release = Release(network.spark, folder)
    gas_network = means.filter_network_to_gas(network, gas)
    with ScratchTable(network.spark) as scratch:
        values = scratch.store(
            _select_background_values(
                _get_observations(gas_network, gapfill_fn), network
            )
        )
        annual_df = checkpoint(_compute_annual_means(values, settings))
        gas_key = gas_network["gas_catalog"]
        if annual_df.isEmpty():
            log.warning("No data for %s", gas)
        run_concurrently(
            network.spark,
            lambda: release.replace_gas_files(annual_df, network, settings, gas),
            lambda: release.annual.upsert(annual_df, clear=gas_key),
            lambda: release.chart_data.upsert(
                _build_chart_series(values, annual_df, settings), clear=gas_key
            ),
        )
    return release


def chart_data(network: Network, settings: Settings) -> DataFrame:
    """Build the chart data for every catalog gas in a single scan of the sources."""
    values = materialize(
        _select_background_values(means.catalog_observations(network), network)
    )
    return _build_chart_series(
        values, _compute_annual_means(values, settings), settings
    )


def get_header_template(network: Network, product: str) -> str:
    """Return the header comment template for ``per_gas`` or ``all_gases`` files."""
    row = network["header_templates"].filter(F.col("product") == product).first()
    if row is None:
        raise ValueError(f"header_templates has no template for {product}")
    return row["template"]


def _get_observations(network: Network, gapfill_fn: means.GapFill | None) -> DataFrame:
    return (
        means.gapfill_catalog(network, gapfill_fn)
        if gapfill_fn
        else means.catalog_observations(network)
    )


def _select_background_values(observations: DataFrame, network: Network) -> DataFrame:
    """Filter to background stations and select the columns needed for means and charts."""
    is_filled = (
        F.col("is_filled") if "is_filled" in observations.columns else F.lit(False)
    )
    background = apply_rules(observations, network.rules).filter("is_background")
    return background.select(
        *SERIES_MONTH_KEY, "mf", "weight_lat", is_filled.alias("is_filled")
    )


def _compute_annual_means(values: DataFrame, settings: Settings) -> DataFrame:
    weighted = bands.add_band_and_weight(
        drop_missing(filter_through_year(values, settings.end_year)), settings.band_edge
    )
    n_filled = F.expr("count_if(is_filled AND weight IS NOT NULL) AS n_filled")
    monthly = bands.monthly_means(weighted, extra=[n_filled])
    return annual_means(monthly, [F.expr("sum(n_filled) AS n_filled")]).fillna(
        0, ["n_filled"]
    )


def _build_chart_series(
    values: DataFrame, annual_df: DataFrame, settings: Settings
) -> DataFrame:
    return products.chart_series(
        values.filter(F.col("date") <= settings.as_of.date()), annual_df
    )
