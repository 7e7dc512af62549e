"""Pre-publication data quality checks for the long source, station rules and wide source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalis.functions.globe import explode_bands, latitude_band
from zonalis.functions.once import evaluate_once
from zonalis.functions.values import finite_or_null, parse_number
from zonalis.operators import bands, wide
from zonalis.operators.gaps import interpolate
from zonalis.operators.rules import (
    attach_location,
    explode_site_lists,
    mark_background,
    with_site_list_flags,
)
from zonalis.operators.series import pack_series_years
from zonalis.scale.joins import join_sparse, join_lookup
from zonalis.scale.packing import pack_years, unpack_years
from zonalis.scale.scratch import materialize
from zonalis.settings import DEFAULT_BAND_EDGE, Settings
from zonalis.sources.network import StationRules
from zonalis.sources.schemas import SERIES_KEY, SERIES_MONTH_KEY, station_columns

ROW_FAULTS = (
    "missing_mf",
    "missing_lat",
    "unknown_site",
    "lat_mismatch",
    "future_rows",
)

# Sentinel names for the two lists that are not gas-specific. They cannot collide with a gas code.
_DEFAULT_LIST, _EVERY_SITE = "(default)", "(all)"


def offending_rows(
    obs_long: DataFrame, sites: DataFrame, settings: Settings
) -> DataFrame:
    """Return the rows that fail validation, unchanged except for an added ``reasons`` array.

    Possible reasons are those in ``ROW_FAULTS``, ``repeated_key`` for duplicate keys, and
    ``conflicting_key`` if the duplicates have different values.
    """
    cleaned = obs_long.withColumn("mf", finite_or_null("mf"))
    key_stats = unpack_years(
        pack_years(cleaned, SERIES_KEY, copies="count(*)", low="min(mf)", top="max(mf)")
    )
    duplicate_keys = materialize(
        key_stats.filter("copies > 1").select(*SERIES_MONTH_KEY, "copies", "low", "top")
    )
    site_lookup = sites.select(
        "site", finite_or_null("lat").alias("site_lat"), F.lit(True).alias("is_known")
    )
    joined = join_sparse(obs_long, duplicate_keys, SERIES_MONTH_KEY, "left")
    joined = join_lookup(joined, site_lookup, ["site"], spread_by="date")
    checks = {
        "missing_mf": finite_or_null("mf").isNull(),
        "missing_lat": finite_or_null("lat").isNull(),
        "unknown_site": F.isnull("is_known"),
        "lat_mismatch": finite_or_null("lat") != F.col("site_lat"),
        "future_rows": F.col("date") > settings.as_of.date(),
        "repeated_key": F.isnotnull("copies"),
        "conflicting_key": F.expr("low < top"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in checks.items())
    )
    invalid_rows = joined.select(
        *obs_long.columns, evaluate_once(reasons).alias("reasons")
    ).filter("reasons != ''")
    return invalid_rows.withColumn("reasons", F.split("reasons", ","))


def count_faults(obs_long: DataFrame, invalid_rows: DataFrame) -> DataFrame:
    """Count total rows and each validation failure from :func:`offending_rows`, per gas."""
    key_counts = invalid_rows.groupBy(*SERIES_MONTH_KEY).agg(
        *(
            F.count_if(F.array_contains("reasons", name)).alias(name)
            for name in ROW_FAULTS
        ),
        F.expr("count(*) - 1 AS surplus_rows"),
        F.expr(
            "int(bool_or(array_contains(reasons, 'conflicting_key'))) AS conflicting_keys"
        ),
    )
    count_cols = (*ROW_FAULTS, "surplus_rows", "conflicting_keys")
    fault_counts = key_counts.groupBy("gas").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    row_counts = obs_long.groupBy("gas").agg(F.count("*").alias("n_rows"))
    counts = row_counts.join(fault_counts, "gas", "left").fillna(0)
    return counts.withColumn("keys_unique", F.expr("surplus_rows = 0"))


def rule_problems(
    rules: StationRules,
    sites: DataFrame,
    catalog: DataFrame,
    band_edge: float = DEFAULT_BAND_EDGE,
) -> DataFrame:
    """Find rule errors that would silently drop a station or leave a gas without a global mean.

    Returns ``(problem, gas, subject)``. ``gas`` is null for a default rule. ``subject`` is a
    station, or a band for ``uncovered_band``.
    """
    listed_sites = explode_site_lists(rules.site_rules)
    override_keys = rules.lat_overrides.select(*SERIES_KEY)
    referenced_gases = (
        rules.site_rules.select("gas")
        .union(override_keys.select("gas"))
        .dropna()
        .distinct()
    )
    referenced_sites = listed_sites.union(override_keys).distinct()
    unknown_sites = join_lookup(
        referenced_sites, sites.select("site"), ["site"], "left_anti", spread_by="gas"
    )
    gas_overrides = mark_background(
        override_keys.filter("gas IS NOT NULL"), rules.site_rules
    )
    findings = {
        "unknown_site": (unknown_sites, "site"),
        "repeated_site": (
            listed_sites.groupBy(*SERIES_KEY).count().filter("count > 1"),
            "site",
        ),
        "unlisted_gas": (
            referenced_gases.join(catalog, "gas", "left_anti"),
            "string(NULL)",
        ),
        "idle_override": (gas_overrides.filter("NOT is_background"), "site"),
        "uncovered_band": (
            _find_uncovered_bands(rules, sites, catalog, band_edge),
            "band",
        ),
    }
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(f"'{problem}' AS problem", "gas", f"{subject} AS subject")
            for problem, (df, subject) in findings.items()
        ),
    )


def _find_uncovered_bands(
    rules: StationRules, sites: DataFrame, catalog: DataFrame, band_edge: float
) -> DataFrame:
    """Return the ``(gas, band)`` pairs that have no background station.

    Most gases share the default list, so joining each gas to its stations would be quadratic.
    Instead, stations are counted once per list and band, and the counts are then adjusted for
    gas-specific latitude overrides.
    """
    overrides = rules.lat_overrides.withColumn(
        "weight_lat", finite_or_null("weight_lat")
    )
    default_overrides = overrides.filter("gas IS NULL").select("site", "weight_lat")
    site_bands = (
        sites.join(default_overrides, "site", "left")
        .withColumn("lat", F.coalesce("weight_lat", finite_or_null("lat")))
        .select(
            "site",
            F.when(F.isnotnull("lat"), latitude_band("lat", band_edge)).alias("band"),
        )
    )
    list_entries = explode_site_lists(rules.site_rules).fillna(_DEFAULT_LIST, ["gas"])
    site_lists = list_entries.withColumnRenamed("gas", "list_name").distinct()
    list_members = join_lookup(
        site_lists, site_bands, ["site"], "inner", spread_by="list_name"
    )
    all_sites = site_bands.withColumn("list_name", F.lit(_EVERY_SITE))
    list_counts = (
        list_members.unionByName(all_sites).groupBy("list_name", "band").count()
    )

    gas_overrides = mark_background(
        overrides.dropna(subset=["gas", "weight_lat"]), rules.site_rules
    )
    count_deltas = (
        join_lookup(
            gas_overrides.filter("is_background"),
            site_bands,
            ["site"],
            "inner",
            spread_by="gas",
        )
        .withColumn("new_band", latitude_band("weight_lat", band_edge))
        .selectExpr("gas", "stack(2, band, -1, new_band, 1) AS (band, step)")
        .groupBy("gas", "band")
        .agg(F.sum("step").alias("gained"))
    )

    effective_list_sql = (
        f"IF(admits_all, '{_EVERY_SITE}', IF(has_own_list, gas, '{_DEFAULT_LIST}'))"
    )
    gas_bands = with_site_list_flags(
        catalog.select("gas"), rules.site_rules, spread_by="gas"
    ).select(
        "gas",
        F.expr(effective_list_sql).alias("list_name"),
        explode_bands().alias("band"),
    )
    base_counts = join_lookup(
        gas_bands, list_counts, ["list_name", "band"], spread_by="gas"
    )
    with_deltas = base_counts.join(count_deltas, ["gas", "band"], "left").fillna(0)
    return with_deltas.filter("count + gained = 0")


def audit_wide_cells(obs_wide: DataFrame) -> DataFrame:
    """Count the numeric, null, unparseable and fillable cells in each measured value column."""
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    cells = (
        wide.cells_by_gas(obs_wide)
        .withColumn("is_number", parse_number("mf_text").isNotNull())
        .withColumn(
            "number_at", F.when(F.col("is_number"), F.row_number().over(date_window))
        )
        .withColumn(
            "last_number_at", F.expr("lag(number_at) IGNORE NULLS").over(date_window)
        )
        .withColumn("gap", F.expr("number_at - last_number_at - 1"))
    )
    audit = cells.groupBy(*SERIES_KEY).agg(
        F.expr("count_if(is_number) AS n_numbers"),
        F.expr("count_if(mf_text IS NULL) AS n_null"),
        F.expr("count_if(mf_text IS NOT NULL AND NOT is_number) AS n_junk"),
        F.expr("min(IF(is_number, date, NULL)) AS first_date"),
        F.expr("max(IF(is_number, date, NULL)) AS last_date"),
        F.expr("ifnull(sum(gap), 0) AS n_fillable"),
        F.expr("bigint(ifnull(max(gap), 0)) AS longest_gap"),
        F.expr("count(coalesce(mf_text, sd_text)) AS texts"),
    )
    return audit.filter("texts > 0").drop("texts")


def compare_sources(obs_long: DataFrame, obs_wide: DataFrame) -> DataFrame:
    """Compare the two sources over each series' overlapping months, without gap filling."""
    wide_years = pack_years(
        wide.cell_values(wide.station_cells(obs_wide)), SERIES_KEY, wide_mf="max(mf)"
    )
    is_shared_site = F.col("site").isin(station_columns(obs_wide.columns))
    joined = pack_series_years(obs_long.filter(is_shared_site)).join(
        wide_years, [*SERIES_KEY, "year"]
    )
    overlap = unpack_years(joined).dropna(subset=["mf", "wide_mf"])
    return overlap.groupBy(*SERIES_KEY).agg(
        F.expr("int(count(*)) AS months"),
        F.expr("avg(mf) AS long_mean"),
        F.expr("avg(wide_mf) AS wide_mean"),
        F.expr("try_divide(avg(wide_mf), avg(mf)) AS ratio"),
        F.expr("sqrt(avg(pow(wide_mf - mf, 2))) AS rms_diff"),
        F.expr("max(abs(wide_mf - mf)) AS max_abs_diff"),
    )


def audit_supplied_summary(
    obs_wide: DataFrame,
    sites: DataFrame,
    rules: StationRules,
    band_edge: float = DEFAULT_BAND_EDGE,
) -> DataFrame:
    """Reconcile the supplier's ``global`` column with the mean computed from stations, by year."""
    filled = interpolate(wide.cell_values(wide.cells_by_gas(obs_wide)), ["mf"])
    weighted = bands.background_values(attach_location(filled, sites), rules, band_edge)
    computed = bands.monthly_means(weighted)
    supplied = obs_wide.select(
        "gas", "date", parse_number("string(global)").alias("supplied")
    )
    overlap = computed.join(supplied, ["gas", "date"]).dropna(
        subset=["global_mean", "supplied"]
    )
    return overlap.groupBy("gas", F.year("date").alias("year")).agg(
        F.expr("int(count(*)) AS months"),
        F.expr("avg(supplied) AS supplied_mean"),
        F.expr("avg(global_mean) AS computed_mean"),
        F.expr("max(abs(supplied - global_mean)) AS max_abs_diff"),
    )
