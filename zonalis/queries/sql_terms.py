"""Reusable DuckDB SQL fragments used to build the ``*_SQL`` statements.

Upper-case names are fixed expressions or subqueries. Functions take an expression or a subquery
and return another.
"""

from __future__ import annotations

from zonalis.queries import SETTINGS

AS_OF = f"DATE '{SETTINGS.as_of:%Y-%m-%d}'"
WITHIN_CUTOFF = f"year(date) <= {SETTINGS.end_year}"

MEAN_COLUMNS = ("hn", "ln", "ls", "hs", "global_mean")
MEAN_COLUMN_LIST = ", ".join(MEAN_COLUMNS)
AVERAGES = ", ".join(f"avg({name}) AS {name}" for name in MEAN_COLUMNS)
IS_COMPLETE = "least(count(hn), count(ln), count(ls), count(hs)) = 12"
STRICT_AVERAGES = ", ".join(
    f"CASE WHEN {IS_COMPLETE} THEN avg({name}) END AS {name}" for name in MEAN_COLUMNS
)
ROUND_TRIP_COLUMNS = (
    "printf('%.3f', global_mean)::DOUBLE AS file_mean, file_mean AS snapshot_mean"
)
BAND_NAMES = "(VALUES ('HN'), ('LN'), ('LS'), ('HS')) band_names(band)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    """Parse a string as a finite double, or null if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    trimmed = f"trim({text}, ' ')"
    value = finite_or_null(f"try_cast({trimmed} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {value} END"


def band(lat: str, boundary: str = "30") -> str:
    """Map a latitude to its band."""
    return (
        f"CASE WHEN {lat} >= {boundary} THEN 'HN' WHEN {lat} >= 0 THEN 'LN' "
        f"WHEN {lat} <= -{boundary} THEN 'HS' ELSE 'LS' END"
    )


def distance_km(a: str, b: str) -> str:
    """Compute the haversine distance from the ``lat`` and ``lon`` of two table aliases."""
    return f"""2 * 6371 * asin(least(1, sqrt(pow(sin(radians({a}.lat - {b}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * pow(sin(radians({a}.lon - {b}.lon) / 2), 2))))"""


def is_background(gas: str, site: str) -> str:
    """Check whether the site is a background station for the gas."""
    return f"""EXISTS (
        SELECT 1 FROM site_rules rule
        WHERE (rule.sites IS NULL OR list_contains(rule.sites, {site}))
          AND (rule.gas = {gas} OR rule.gas IS NULL
               AND {gas} NOT IN (SELECT own.gas FROM site_rules own WHERE own.gas IS NOT NULL)))"""


def with_interpolation_bounds(source: str, column: str = "mf") -> str:
    """Add ``t0, v0, t1, v1``: the date and value of the nearest non-null row on each side.

    A non-null row is its own bound on both sides.
    """
    value_date = f"CASE WHEN {column} IS NOT NULL THEN date END"
    return f"""(
        SELECT *, max({value_date}) OVER earlier AS t0, arg_max({column}, date) OVER earlier AS v0,
                  min({value_date}) OVER later AS t1, arg_min({column}, date) OVER later AS v1
        FROM {source}
        WINDOW earlier AS (PARTITION BY gas, site ORDER BY date),
               later AS (PARTITION BY gas, site ORDER BY date DESC))"""


def interpolate_gaps(source: str, column: str = "mf") -> str:
    """Fill interior gaps in one column by linear interpolation over days."""
    return f"""(
        SELECT * EXCLUDE (t0, v0, t1, v1)
               REPLACE (coalesce({column}, v0 + (v1 - v0) * (date - t0) / (t1 - t0)) AS {column})
        FROM {with_interpolation_bounds(source, column)})"""


def with_latitude(source: str) -> str:
    """Add each station's ``lat`` from the sites table."""
    return f"(SELECT o.*, {finite_or_null('s.lat')} AS lat FROM {source} o LEFT JOIN sites s USING (site))"


def with_site_rules(source: str) -> str:
    """Add ``is_background``, ``rule_lat``, ``weight_lat``, ``band`` and ``weight``."""
    return f"""(
        SELECT *, {band("weight_lat")} AS band, cos(radians(weight_lat)) AS weight
        FROM (SELECT o.*, {is_background("o.gas", "o.site")} AS is_background,
                     coalesce({finite_or_null("mine.weight_lat")}, {finite_or_null("anys.weight_lat")}) AS rule_lat,
                     coalesce(rule_lat, {finite_or_null("o.lat")}) AS weight_lat
              FROM {source} o
              LEFT JOIN lat_overrides mine ON mine.gas = o.gas AND mine.site = o.site
              LEFT JOIN lat_overrides anys ON anys.gas IS NULL AND anys.site = o.site))"""


def background(source: str) -> str:
    """Filter :func:`with_site_rules` rows to finite values from background stations."""
    return f"(SELECT * FROM {with_site_rules(source)} WHERE is_background AND isfinite(mf))"


def filter_contributing(source: str) -> str:
    """Filter :func:`background` rows to those with a non-null weight."""
    return f"(SELECT * FROM {background(source)} WHERE weight IS NOT NULL)"


def settled(source: str) -> str:
    """Filter to rows up to and including the end year."""
    return f"(SELECT * FROM {source} WHERE {WITHIN_CUTOFF})"


def monthly(weighted: str, keys: str = "gas") -> str:
    """Aggregate weighted rows into monthly band means, the global mean and ``n_rows``."""
    band_means = ", ".join(
        f"sum(mf * weight) FILTER (band = '{name.upper()}') "
        f"/ sum(weight) FILTER (band = '{name.upper()}') AS {name}"
        for name in MEAN_COLUMNS[:4]
    )
    return f"""(
        SELECT {keys}, date, {band_means}, (hn + ln + ls + hs) / 4 AS global_mean, count(*) AS n_rows
        FROM {weighted} GROUP BY {keys}, date)"""


def label_windows(months: str, kept: str = WITHIN_CUTOFF) -> str:
    """Emit each month matching ``kept`` once per ``period``, with its window's ``year``."""
    return f"""(
        SELECT m.*, period, year(date + to_months(shift))::INT AS year
        FROM {months} m, (VALUES ('jul', 0), ('jan', 6)) periods(period, shift) WHERE {kept})"""


def windows(months: str, aggregates: str = STRICT_AVERAGES) -> str:
    """Aggregate months into one row per non-empty annual window."""
    return f"(SELECT gas, period, year, {aggregates} FROM {label_windows(months)} GROUP BY ALL)"


def annual(
    months: str, aggregates: str = STRICT_AVERAGES, kept: str = WITHIN_CUTOFF
) -> str:
    """Aggregate each annual window from a gas's first month to its last, including empty ones."""
    return f"""(
        WITH labels AS {label_windows(months, kept)},
        spine AS (SELECT gas, period, unnest(generate_series(min(year), max(year)))::INT AS year
                  FROM labels GROUP BY gas, period)
        SELECT gas, period, year, {aggregates}
        FROM spine LEFT JOIN labels USING (gas, period, year) GROUP BY ALL)"""


def complete_years(months: str, keys: str = "gas") -> str:
    """Compute band and global means for each complete calendar year through the end year."""
    return f"""(
        SELECT {keys}, year(date)::INT AS year, {AVERAGES} FROM {settled(months)}
        GROUP BY ALL HAVING count(global_mean) = 12)"""


def monthly_series_means(source: str = "obs_long") -> str:
    """Average each series' finite values by month, as ``gas, site, date, month, mf``."""
    return f"""(
        SELECT gas, site, date, year(date) * 12 + month(date) - 1 AS month, avg(mf) AS mf
        FROM {source} WHERE isfinite(mf) GROUP BY ALL)"""


def latest_revisions(predicate: str = "true") -> str:
    """Select the latest revision of each station month among those matching ``predicate``."""
    return f"""(
        SELECT * FROM obs_revisions WHERE {predicate} QUALIFY row_number() OVER (
            PARTITION BY gas, site, date ORDER BY issued_at DESC, revision_id DESC) = 1)"""


def corrected(predicate: str = "true") -> str:
    """Apply the upserts and deletes from :func:`latest_revisions` to the long source."""
    return f"""(
        WITH revised AS {latest_revisions(predicate)}
        SELECT gas, site, date, mf, sd, lat, n, NULL::BIGINT AS revision_id
        FROM obs_long ANTI JOIN revised USING (gas, site, date)
        UNION ALL
        SELECT gas, site, date, mf, sd, lat, n, revision_id FROM revised WHERE op <> 'delete')"""


FINITE_VALUES = ", ".join(
    f"{finite_or_null(name)} AS {name}" for name in ("mf", "sd", "lat")
)

CATALOG = """(
    SELECT gas, ordinal, CASE WHEN program = 'combined' THEN program ELSE 'msd' END AS program
    FROM gas_catalog)"""

WIDE_CELLS = f"""(
    WITH cell AS (FROM obs_wide UNPIVOT INCLUDE NULLS (
        content FOR name IN (COLUMNS(* EXCLUDE (gas, date)))))
    SELECT v.gas, v.name AS site, v.date, v.content AS mf_text, s.content AS sd_text,
           {number("v.content")} AS mf, {number("s.content")} AS sd
    FROM cell v JOIN cell s ON (s.gas, s.date, s.name) = (v.gas, v.date, v.name || '_sd')
    WHERE v.name NOT IN ('nh', 'sh', 'global'))"""

MEASURED_CELLS = f"""(
    SELECT * FROM {WIDE_CELLS}
    QUALIFY count(coalesce(mf_text, sd_text)) OVER (PARTITION BY gas, site) > 0)"""


def prepared(long_source: str = "obs_long") -> str:
    """Select each catalog gas's rows from its assigned source, interpolating the wide source."""
    interpolated = with_latitude(
        interpolate_gaps(interpolate_gaps(MEASURED_CELLS), "sd")
    )
    return f"""(
        SELECT gas, program, site, date, {FINITE_VALUES}
        FROM {long_source} JOIN {CATALOG} USING (gas) WHERE program = 'msd'
        UNION ALL
        SELECT gas, program, site, date, mf, sd, lat
        FROM {interpolated} JOIN {CATALOG} USING (gas) WHERE program = 'combined')"""


CATALOG_MONTHLY_MEANS = monthly(background(prepared()))
CATALOG_ANNUAL_MEANS = annual(CATALOG_MONTHLY_MEANS)

LONG_VALUES = filter_contributing(settled("obs_long"))
SERIES_WITHIN_CUTOFF = monthly_series_means(settled("obs_long"))

DEDUPLICATED_SAMPLES = "(SELECT DISTINCT ON (sample_id) * FROM air_samples)"
IS_USABLE = "isfinite(mf) AND coalesce(flag, 'ok') = 'ok'"
USABLE_SAMPLES = f"(SELECT * FROM {DEDUPLICATED_SAMPLES} WHERE {IS_USABLE})"
