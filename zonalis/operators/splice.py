"""Merge the two measurement programs into one time series per gas and station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.operators import wide
from zonalis.operators.rules import attach_location
from zonalis.operators.series import drop_missing
from zonalis.scale.joins import join_lookup
from zonalis.scale.packing import pack_years, unpack_years
from zonalis.scale.scratch import materialize
from zonalis.sources.network import LONG_PROGRAM, WIDE_PROGRAM
from zonalis.sources.schemas import SERIES_KEY, SERIES_MONTH_KEY


def splice_sources(
    obs_long: DataFrame, obs_wide: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return ``(gas, site, date, mf, lat, program, scale, n_overlap)`` for months with any value.

    The long source takes precedence. Where it has no value, the wide value is calibrated to it
    using a per-gas ``scale``: the median long-to-wide ratio over the ``n_overlap`` station months
    where both are positive, or 1 if there are none. The overlap is bounded by the number of months
    times the number of stations in the wide table.
    """
    wide_values = wide.cell_values(wide.station_cells(obs_wide))
    long_values = drop_missing(obs_long).selectExpr(
        *SERIES_MONTH_KEY, "mf AS long_mf", "NULL AS wide_mf"
    )
    combined = long_values.union(
        drop_missing(wide_values).selectExpr(*SERIES_MONTH_KEY, "NULL", "mf")
    )
    series_years = materialize(
        pack_years(combined, SERIES_KEY, long_mf="avg(long_mf)", wide_mf="max(wide_mf)")
    )
    scale_factors = materialize(
        unpack_years(series_years)
        .filter("long_mf > 0 AND wide_mf > 0")
        .groupBy("gas")
        .agg(
            F.expr("median(long_mf / wide_mf) AS scale"),
            F.expr("count(*) AS n_overlap"),
        )
    )
    with_scale = join_lookup(
        attach_location(series_years, sites, "gas"),
        scale_factors,
        ["gas"],
        spread_by="site",
    )
    series_months = unpack_years(with_scale.fillna({"scale": 1.0, "n_overlap": 0}))
    return series_months.filter("coalesce(long_mf, wide_mf) IS NOT NULL").selectExpr(
        *SERIES_MONTH_KEY,
        "coalesce(long_mf, wide_mf * scale) AS mf",
        "lat",
        f"IF(long_mf IS NULL, '{WIDE_PROGRAM}', '{LONG_PROGRAM}') AS program",
        "scale",
        "n_overlap",
    )
