"""Publish band and global annual means: all catalog gases, or one gas again."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from zonalis.models.low_rank import low_rank_gapfill
from zonalis.models.seasonal import seasonal_record
from zonalis.operators.gaps import gapfill_monthly
from zonalis.plans.corrections import corrected
from zonalis.plans.ingest import publish_from_files
from zonalis.plans.publish import publish_all, refresh_gas
from zonalis.presets import halocarbon_tables
from zonalis.scale.scratch import temporary_space
from zonalis.session import start_session
from zonalis.settings import Settings
from zonalis.sources.downloads import read_csv_folder
from zonalis.sources.network import Network

GAP_FILL_METHODS = {
    "linear": gapfill_monthly,
    "seasonal": seasonal_record,
    "shared": low_rank_gapfill,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the CLI, starting a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    overrides = {
        name: getattr(args, name) for name in ("as_of", "end_year", "band_edge")
    }
    settings = Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )

    spark = spark or start_session()
    network = Network(
        spark, args.tables, **(halocarbon_tables(spark) if args.halocarbons else {})
    )
    if args.corrected:
        network = corrected(network)

    gapfill_fn = GAP_FILL_METHODS.get(args.fill_gaps)
    with temporary_space(spark):
        if args.csv_folder is not None:
            files = read_csv_folder(spark, args.csv_folder)
            publish_from_files(files, network, args.output, settings, gapfill_fn)
        elif args.gas is not None:
            refresh_gas(network, args.gas, args.output, settings, gapfill_fn)
        else:
            publish_all(network, args.output, settings, gapfill_fn)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="zonalis", description=__doc__)
    parser.add_argument("tables", help="folder of the input tables")
    parser.add_argument("output", help="folder of the release")
    scope = parser.add_mutually_exclusive_group()
    scope.add_argument(
        "--gas", help="refresh only this gas; the year-by-gas files are kept"
    )
    scope.add_argument(
        "--csv-folder", help="take each gas from its newest CSV file in this folder"
    )
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="UTC time; default: now"
    )
    parser.add_argument(
        "--end-year", type=int, help="last year to average; default: last year"
    )
    parser.add_argument(
        "--band-edge", type=float, help="latitude between bands; default: 30"
    )
    parser.add_argument(
        "--halocarbons",
        action="store_true",
        help="use the built-in catalog, rules and headers",
    )
    parser.add_argument(
        "--corrected",
        action="store_true",
        help="apply the standing revisions to the long source",
    )
    parser.add_argument(
        "--fill-gaps",
        choices=GAP_FILL_METHODS,
        help="fill gaps by straight lines, from a station's own seasons or from other stations",
    )
    return parser
