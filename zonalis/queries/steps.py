"""Intermediate pipeline steps from the sources to the annual files, for tracing data lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonalis.functions.months import CALENDAR_YEAR, JULY_TO_JUNE, PERIODS
from zonalis.operators import (
    annual,
    bands,
    coverage,
    products,
    routing,
    rules,
    series,
    wide,
)
from zonalis.plans import means
from zonalis.plans.publish import get_header_template
from zonalis.queries import SETTINGS
from zonalis.queries import sql_terms as sql
from zonalis.queries.publishing import FORMATTED_ROWS_SQL, header_lines_sql
from zonalis.sources.network import LONG_PROGRAM, WIDE_PROGRAM, Network
from zonalis.sources.schemas import SERIES_MONTH_KEY


def route_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each catalog gas's rows in its assigned source by month."""
    network = Network(spark, data_dir)
    long_df, wide_df = (
        routing.filter_source_by_program(
            network[source], network["gas_catalog"], program
        ).selectExpr("gas", f"'{program}' AS program", "date")
        for source, program in (("obs_long", LONG_PROGRAM), ("obs_wide", WIDE_PROGRAM))
    )
    counts = long_df.union(wide_df).groupBy("gas", "program", "date").count()
    return counts.withColumnRenamed("count", "n_rows")


ROUTE_SOURCE_SQL = f"""
SELECT gas, program, date, count(*) AS n_rows
FROM (SELECT gas, 'msd' AS program, date FROM obs_long
      UNION ALL SELECT gas, 'combined', date FROM obs_wide)
JOIN {sql.CATALOG} USING (gas, program) GROUP BY ALL
"""


def drop_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the provider's summary columns from the wide source."""
    return wide.drop_summaries(Network(spark, data_dir)["obs_wide"])


DROP_SUMMARIES_SQL = """
SELECT * EXCLUDE (nh, nh_sd, sh, sh_sd, "global", global_sd, programs) FROM obs_wide
"""


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the wide source's station columns to numbers; invalid values become null."""
    return wide.coerce_numeric(drop_summaries(spark, data_dir))


COERCE_NUMERIC_SQL = f"""
SELECT gas, date, {sql.number("COLUMNS(* EXCLUDE (gas, date))")} FROM ({DROP_SUMMARIES_SQL})
"""


def unpivot_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide source to one row per station cell, including nulls."""
    return wide.unpivot_sites(Network(spark, data_dir)["obs_wide"])


UNPIVOT_SITES_SQL = f"""
SELECT gas, site, date, unnest(['mf', 'sd']) AS measure, unnest([mf, sd]) AS value FROM {sql.WIDE_CELLS}
"""


def pair_value_sd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each station value in the wide source with its standard deviation."""
    return wide.cell_values(wide.station_cells(Network(spark, data_dir)["obs_wide"]))


PAIR_VALUE_SD_SQL = f"SELECT gas, site, date, mf, sd FROM {sql.WIDE_CELLS}"


def attach_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station's latitude onto the paired wide values."""
    return rules.attach_location(
        pair_value_sd(spark, data_dir), Network(spark, data_dir)["sites"]
    )


ATTACH_LOCATION_SQL = (
    f"SELECT gas, site, date, mf, sd, lat FROM {sql.with_latitude(sql.WIDE_CELLS)}"
)


def background_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the prepared observations to each catalog gas's background stations."""
    network = Network(spark, data_dir)
    observations = means.catalog_observations(network).select(
        *SERIES_MONTH_KEY, "mf", "lat"
    )
    return rules.filter_background(observations, network["site_rules"])


_BACKGROUND_ROWS = (
    f"(SELECT * FROM {sql.with_site_rules(sql.prepared())} WHERE is_background)"
)

BACKGROUND_FILTER_SQL = f"SELECT gas, site, date, mf, lat FROM {_BACKGROUND_ROWS}"


def reporting_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the background stations that have rows for each catalog gas."""
    network = Network(spark, data_dir)
    return coverage.reporting_sites(
        means.catalog_observations(network), network["site_rules"]
    )


REPORTING_SITES_SQL = f"SELECT DISTINCT gas, site FROM {_BACKGROUND_ROWS}"


def background_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return background station values through the as-of date, for plotting."""
    network = Network(spark, data_dir)
    observations = means.catalog_observations(network)
    return products.background_traces(
        observations, network["site_rules"], SETTINGS.as_of
    )


BACKGROUND_TRACES_SQL = f"""
SELECT gas, site, date, mf FROM {_BACKGROUND_ROWS} WHERE date <= {sql.AS_OF}
"""


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop background rows with a missing value."""
    return series.drop_missing(background_filter(spark, data_dir))


_BACKGROUND_VALUES = sql.background(sql.prepared())

DROP_MISSING_SQL = f"SELECT gas, site, date, mf, lat FROM {_BACKGROUND_VALUES}"


def override_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and weighting latitudes of each background value."""
    return _weighted(spark, data_dir).select(
        *SERIES_MONTH_KEY, "lat", "weight_lat", "overridden"
    )


OVERRIDE_LATITUDE_SQL = f"""
SELECT gas, site, date, lat, weight_lat, rule_lat IS NOT NULL AS overridden
FROM {_BACKGROUND_VALUES}
"""


def latitude_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each background value to a latitude band."""
    return _weighted(spark, data_dir).select(*SERIES_MONTH_KEY, "weight_lat", "band")


LATITUDE_BAND_SQL = (
    f"SELECT gas, site, date, weight_lat, band FROM {_BACKGROUND_VALUES}"
)


def cosine_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area weight and weighted value of each background observation."""
    weighted = _weighted(spark, data_dir)
    return weighted.selectExpr(
        *SERIES_MONTH_KEY, "mf", "weight", "mf * weight AS weighted_mf"
    )


COSINE_WEIGHT_SQL = f"""
SELECT gas, site, date, mf, weight, mf * weight AS weighted_mf FROM {_BACKGROUND_VALUES}
"""


def band_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly weighted means, one row per band."""
    return bands.band_means(_weighted(spark, data_dir))


BAND_WEIGHTED_MEAN_SQL = f"""
SELECT gas, date, band, sum(mf * weight) / sum(weight) AS mean
FROM {_BACKGROUND_VALUES} GROUP BY ALL
"""


def band_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the monthly band means to one column per band."""
    return bands.pivot_band_means(_weighted(spark, data_dir))


BAND_PIVOT_SQL = f"SELECT gas, date, hn, ln, ls, hs FROM {sql.CATALOG_MONTHLY_MEANS}"


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's global mean, which is null if any band is missing."""
    return bands.with_global_mean(band_pivot(spark, data_dir)).select(
        "gas", "date", "global_mean"
    )


GLOBAL_MEAN_SQL = f"SELECT gas, date, global_mean FROM {sql.CATALOG_MONTHLY_MEANS}"


def year_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly means through the publication cutoff year."""
    return means.catalog_months(Network(spark, data_dir), SETTINGS)


YEAR_CUTOFF_SQL = (
    f"SELECT * EXCLUDE (n_rows) FROM {sql.settled(sql.CATALOG_MONTHLY_MEANS)}"
)


def centre_year_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each published month to its two annual windows."""
    return annual.assign_annual_windows(year_cutoff(spark, data_dir))


CENTRE_YEAR_LABEL_SQL = (
    f"SELECT * EXCLUDE (n_rows) FROM {sql.label_windows(sql.CATALOG_MONTHLY_MEANS)}"
)


def calendar_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the available January-December months, before the 12-month completeness check."""
    return _compute_window_averages(spark, data_dir, CALENDAR_YEAR).drop(
        *annual.COUNT_COLUMNS
    )


_UNMASKED_MEANS = sql.windows(sql.CATALOG_MONTHLY_MEANS, sql.AVERAGES)

CALENDAR_YEAR_MEAN_SQL = f"SELECT * FROM {_UNMASKED_MEANS} WHERE period = 'jul'"


def july_june_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the available July-June months, before the 12-month completeness check."""
    return _compute_window_averages(spark, data_dir, JULY_TO_JUNE).drop(
        *annual.COUNT_COLUMNS
    )


JULY_JUNE_MEAN_SQL = f"SELECT * FROM {_UNMASKED_MEANS} WHERE period = 'jan'"


def strict_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty window's means, set to null unless all bands have 12 months."""
    return annual.mask_incomplete_windows(
        _compute_window_averages(spark, data_dir, *PERIODS)
    ).drop(*annual.COUNT_COLUMNS)


STRICT_MASK_SQL = f"SELECT * FROM {sql.windows(sql.CATALOG_MONTHLY_MEANS)}"


def year_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every year in each gas's output files; ``is_empty`` flags years with no months."""
    spine = annual.add_missing_years(
        _compute_window_averages(spark, data_dir, *PERIODS)
    )
    return spine.selectExpr(*annual.ANNUAL_KEY, "global_months IS NULL AS is_empty")


YEAR_SPINE_SQL = f"SELECT * FROM {sql.annual(sql.CATALOG_MONTHLY_MEANS, 'count(date) = 0 AS is_empty')}"


def strict_annual_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strict annual means without the year cutoff, to preview the next release."""
    return annual.annual_means(
        means.catalog_monthly_means(Network(spark, data_dir), SETTINGS)
    )


STRICT_ANNUAL_MEAN_SQL = (
    f"SELECT * FROM {sql.annual(sql.CATALOG_MONTHLY_MEANS, kept='true')}"
)


def global_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gas's annual global means for the year-by-gas files."""
    return products.global_series(
        means.catalog_annual_means(Network(spark, data_dir), SETTINGS)
    )


GLOBAL_SERIES_SQL = (
    f"SELECT gas, period, year, global_mean FROM {sql.CATALOG_ANNUAL_MEANS}"
)


def format_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each annual row for the per-gas files."""
    return products.format_rows(
        means.catalog_annual_means(Network(spark, data_dir), SETTINGS)
    )


FORMAT_ROWS_SQL = FORMATTED_ROWS_SQL


def header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the header comment lines for each catalog gas's two files."""
    network = Network(spark, data_dir)
    template = get_header_template(network, "per_gas")
    return products.header_rows(network["gas_catalog"], template, SETTINGS.as_of)


HEADER_ROWS_SQL = f"""
SELECT gas, period, line_no::INT AS line_no, replace(line, '{{gas}}', gas) AS line
FROM gas_catalog, {header_lines_sql("per_gas")}
"""


def _weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    network = Network(spark, data_dir)
    return bands.background_values(means.catalog_observations(network), network.rules)


def _compute_window_averages(
    spark: SparkSession, data_dir: str, *periods: str
) -> DataFrame:
    return annual.aggregate_windows(
        annual.assign_annual_windows(year_cutoff(spark, data_dir), periods)
    )
