"""Station rules: background station allowlists and weighting latitude overrides per gas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.functions.values import finite_or_null
from zonalis.scale.joins import fits_broadcast, join_lookup
from zonalis.sources.network import StationRules
from zonalis.sources.schemas import SERIES_KEY

# Predicates that select the rule entries for each lookup table.
_LOOKUP_FILTERS = {
    "gases": "site IS NULL",
    "general": "site IS NOT NULL AND gas IS NULL",
    "own": "site IS NOT NULL AND gas IS NOT NULL",
}
_ROW_OVERHEAD_BYTES = 24


def attach_location(
    df: DataFrame, sites: DataFrame, spread_by: str = "date"
) -> DataFrame:
    """Add each station's ``lat``, or null if the station is unknown or has no finite latitude."""
    site_latitudes = sites.select("site", finite_or_null("lat").alias("lat"))
    return join_lookup(df, site_latitudes, ["site"], spread_by=spread_by).select(
        *df.columns, "lat"
    )


def apply_rules(df: DataFrame, rules: StationRules) -> DataFrame:
    """Add ``is_background``, ``weight_lat`` and ``overridden`` to rows with a gas, site and lat.

    See :func:`mark_background` for ``is_background``. ``weight_lat`` is the latitude used for
    banding and weighting: the first finite value among the gas-specific override, the default
    override and ``lat``. Overrides are needed because, for example, a polar station would otherwise
    have zero weight.
    """
    return RuleLookups(*rules).apply(df)


def mark_background(df: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Add ``is_background``, which is true if the station is included in the means for its gas.

    Gas-specific allowlists replace the defaults. An empty list allows no stations, a null list
    allows all stations, and duplicate site codes count once.
    """
    return RuleLookups(site_rules).decide(df).drop("rule_lat")


def filter_background(df: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Keep rows from each gas's background stations."""
    return mark_background(df, site_rules).filter("is_background").drop("is_background")


def explode_site_lists(site_rules: DataFrame) -> DataFrame:
    """Explode the site lists into ``(gas, site)`` rows, keeping duplicates."""
    return site_rules.selectExpr("gas", "explode(sites) AS site").filter(
        "site IS NOT NULL"
    )


def with_site_list_flags(
    df: DataFrame,
    site_rules: DataFrame,
    spread_by: str | list[str],
    size_bytes: int | None = None,
) -> DataFrame:
    """Add ``has_own_list`` (a gas-specific list exists) and ``admits_all`` (all sites are allowed)."""
    gas_flags = (
        site_rules.filter("gas IS NOT NULL")
        .groupBy("gas")
        .agg(F.expr("bool_or(sites IS NULL) AS admits_all"))
    )
    default_allows_all = site_rules.filter("gas IS NULL AND sites IS NULL").exists()
    return join_lookup(
        df, gas_flags, ["gas"], spread_by=spread_by, size=size_bytes
    ).withColumns(
        {
            "has_own_list": F.isnotnull("admits_all"),
            "admits_all": F.coalesce("admits_all", default_allows_all),
        }
    )


class RuleLookups:
    """Station rules as three lookup tables, keyed by gas, by series and by site (the defaults).

    Site lists compress so well that file size is a poor estimate of their in-memory size. One small
    job estimates each table's size instead, to choose a broadcast or shuffle join for each.
    """

    def __init__(self, site_rules: DataFrame, lat_overrides: DataFrame | None = None):
        entries = explode_site_lists(site_rules).selectExpr(
            "*", "true AS listed", "double(NULL) AS lat"
        )
        if lat_overrides is not None:
            overrides = lat_overrides.select(
                *SERIES_KEY, F.lit(False), finite_or_null("weight_lat")
            )
            entries = entries.union(overrides)
        self._site_rules = site_rules
        self._entries = entries

        keys = entries.select(*SERIES_KEY).union(site_rules.selectExpr("gas", "NULL"))
        row_bytes = f"{_ROW_OVERHEAD_BYTES} + octet_length(concat_ws('', gas, site))"
        size_exprs = (
            f"sum(IF({predicate}, {row_bytes}, 0)) AS {name}"
            for name, predicate in _LOOKUP_FILTERS.items()
        )
        self._bytes = {
            name: size or 0
            for name, size in keys.selectExpr(*size_exprs).first().asDict().items()
        }

    @property
    def is_broadcast(self) -> bool:
        """Whether all lookup tables can be broadcast, avoiding a shuffle of the input."""
        return fits_broadcast(self._entries, max(self._bytes.values()))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``is_background``, ``weight_lat`` and ``overridden``; see :func:`apply_rules`."""
        weight_lat = F.coalesce("rule_lat", finite_or_null("lat"))
        weight_cols = {"weight_lat": weight_lat, "overridden": F.isnotnull("rule_lat")}
        return self.decide(df).withColumns(weight_cols).drop("rule_lat")

    def decide(self, df: DataFrame) -> DataFrame:
        """Add ``is_background`` and ``rule_lat`` in a single scan of the input."""
        # A micro-batch may contain only one gas or month, so salt on all distinguishing columns.
        spread_by = [
            name for name in (*SERIES_KEY, "date", "year", "mf") if name in df.columns
        ]
        site_rules = self._gathered(self._site_rules)
        joined = with_site_list_flags(df, site_rules, spread_by, self._bytes["gases"])
        for name, join_keys in (("general", ["site"]), ("own", SERIES_KEY)):
            listed_sql = f"bool_or(listed) AS {name}_listed"
            lat_sql = f"max(lat) AS {name}_lat"
            entries = self._gathered(self._entries.filter(_LOOKUP_FILTERS[name]))
            lookup = entries.groupBy(*join_keys).agg(
                F.expr(listed_sql), F.expr(lat_sql)
            )
            joined = join_lookup(
                joined, lookup, join_keys, spread_by=spread_by, size=self._bytes[name]
            )
        return joined.selectExpr(
            *(f"`{name}`" for name in df.columns),
            "admits_all OR IF(has_own_list, own_listed, general_listed) IS TRUE AS is_background",
            "coalesce(own_lat, general_lat) AS rule_lat",
        )

    def _gathered(self, table: DataFrame) -> DataFrame:
        """Coalesce broadcastable rules to one partition so they aggregate without a shuffle."""
        return table.coalesce(1) if self.is_broadcast else table
