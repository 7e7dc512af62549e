"""Helpers for building small input tables and collecting results."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from zonalis import Network, Settings
from zonalis.presets import HEADER_TEMPLATES
from zonalis.sources.network import create_small_table

# One station per latitude band, in published order.
STATIONS = {"hn": 45.0, "ln": 10.0, "ls": -10.0, "hs": -45.0}

THROUGH_2022 = Settings(as_of=datetime(2023, 6, 15, 8, 30))


def month(year_month: str) -> date:
    return date.fromisoformat(f"{year_month}-01")


def months(start_month: str, count: int) -> list[date]:
    start = month(start_month)
    month_indices = (start.year * 12 + start.month - 1 + step for step in range(count))
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def obs(site: str, day: date | str, mf, lat=None, gas: str = "G", sd=None) -> tuple:
    """Build an ``obs_long`` row. ``lat`` defaults to the site's latitude in ``STATIONS``, if any."""
    day = month(day) if isinstance(day, str) else day
    return gas, site, day, mf, sd, STATIONS.get(site) if lat is None else lat, 1


def make_ramp_rows(gas: str = "G", offset: float = 0) -> list[tuple]:
    """Build monthly rows for each band from 2020 to 2022, with values 1 to 36 plus ``offset``."""
    steps = enumerate(months("2020-01", 36), 1)
    return [
        obs(site, day, step + offset, gas=gas)
        for step, day in steps
        for site in STATIONS
    ]


def revision(
    revision_id: int, site: str, day: str, mf, issued: int = 1, received: int = 1
) -> tuple:
    """Build an ``obs_revisions`` row: a delete if ``mf`` is None, otherwise an upsert.

    ``issued`` and ``received`` are month numbers in 2023.
    """
    op = "delete" if mf is None else "upsert"
    gas, site, day, *values = obs(site, day, mf)
    return (
        revision_id,
        gas,
        site,
        day,
        op,
        *values,
        datetime(2023, issued, 1),
        datetime(2023, received, 1),
    )


def sample(
    sample_id: int,
    timestamp: str,
    mf,
    kind="insitu",
    flag="ok",
    pair_id=None,
    site="hn",
) -> tuple:
    """Build an ``air_samples`` row."""
    return (
        sample_id,
        "G",
        site,
        datetime.fromisoformat(timestamp),
        kind,
        pair_id,
        mf,
        flag,
    )


def make_network(spark: SparkSession, **tables: list[tuple] | DataFrame) -> Network:
    """Build a network for gas G that includes all ``STATIONS``. ``tables`` overrides the defaults."""
    table_data = {
        "obs_long": [],
        "obs_wide": [],
        "sites": [(site, lat, 0.0) for site, lat in STATIONS.items()],
        "gas_catalog": [("G", 0, "msd")],
        "site_rules": [(None, None)],
        "lat_overrides": [],
        "header_templates": list(HEADER_TEMPLATES.items()),
        **tables,
    }
    dataframes = {
        name: (
            rows
            if isinstance(rows, DataFrame)
            else create_small_table(spark, name, rows)
        )
        for name, rows in table_data.items()
    }
    return Network(spark, **dataframes)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
