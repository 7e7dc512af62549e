"""Queries that write the published files and tables and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalis.operators import products
from zonalis.operators.gaps import gapfill_monthly
from zonalis.plans import corrections, means, publish
from zonalis.queries import DEFAULT_GAS, SETTINGS
from zonalis.queries import sql_terms as sql
from zonalis.scale.scratch import checkpoint, new_scratch_path
from zonalis.sources.files import number_lines
from zonalis.sources.network import Network
from zonalis.sources.tables import StoredTable


def header_lines_sql(product: str) -> str:
    """Build a ``period, line_no, line`` subquery rendering the header except for ``{gas}``."""
    return f"""(
        SELECT period, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM (SELECT period, string_split(replace(replace(template, '{{aggregation_range}}', span),
                     '{{generated_on}}', '{SETTINGS.as_of}'), chr(10))[:-2] AS lines
              FROM header_templates,
                   (VALUES ('jul', 'Jan 1 to Dec 31'),
                           ('jan', 'Jul 1 (of the previous year) to Jun 30')) spans(period, span)
              WHERE product = '{product}'))"""


def _format_value_sql(value: str) -> str:
    return f"coalesce(printf('%.3f', {value}), 'NaN')"


def _published_means_sql(per_gas_means_sql: str) -> str:
    rounded_columns = ", ".join(
        f"printf('%.3f', own.{name})::DOUBLE AS {name}" for name in sql.MEAN_COLUMNS
    )
    return f"""
        SELECT gas, period, year, {rounded_columns},
               printf('%.3f', snapshots.global_mean)::DOUBLE AS snapshot_mean
        FROM {per_gas_means_sql} own LEFT JOIN {sql.CATALOG_ANNUAL_MEANS} snapshots USING (gas, period, year)"""


def publish_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a full release and read the means back from the per-gas and year-by-gas files."""
    folder = new_scratch_path(spark, "release")
    return publish.publish_all(
        Network(spark, data_dir), folder, SETTINGS
    ).published_means()


PUBLISH_ALL_SQL = _published_means_sql(sql.CATALOG_ANNUAL_MEANS)


def publish_gapfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a full release from gap-filled series and return the means with fill counts."""
    network = Network(spark, data_dir)
    folder = new_scratch_path(spark, "release")
    return publish.publish_all(
        network, folder, SETTINGS, gapfill_monthly
    ).audited_means()


_FILLED_COUNTS = (
    f"{sql.STRICT_AVERAGES}, coalesce(sum(n_filled), 0)::BIGINT AS n_filled"
)

PUBLISH_GAPFILLED_SQL = f"""
WITH known AS (
    SELECT gas, site, date, mf
    FROM (SELECT gas, site, date, mf, 'msd' AS program FROM {sql.monthly_series_means()}
          UNION ALL SELECT gas, site, date, mf, 'combined' FROM {sql.WIDE_CELLS} WHERE mf IS NOT NULL)
    JOIN {sql.CATALOG} USING (gas, program)),
spans AS (
    SELECT gas, site, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM known GROUP BY gas, site),
unbroken AS (SELECT *, mf IS NULL AS is_filled FROM spans LEFT JOIN known USING (gas, site, date)),
used AS {sql.background(sql.with_latitude(sql.interpolate_gaps("unbroken")))},
months AS (
    SELECT * FROM {sql.monthly("used")}
    JOIN (SELECT gas, date, count(weight) FILTER (is_filled) AS n_filled FROM used GROUP BY ALL)
    USING (gas, date))
SELECT *, {sql.ROUND_TRIP_COLUMNS} FROM {sql.annual("months", _FILLED_COUNTS)}
"""


def refresh_gas(
    spark: SparkSession, data_dir: str, gas: str = DEFAULT_GAS
) -> DataFrame:
    """Publish a full release, then republish one gas with corrections, changing only its files."""
    network = Network(spark, data_dir)
    folder = new_scratch_path(spark, "release")
    publish.publish_all(network, folder, SETTINGS)
    revised_network = network.replacing(
        obs_revisions=network["obs_revisions"].filter(F.col("gas") == gas)
    )
    release = publish.refresh_gas(
        corrections.corrected(revised_network), gas, folder, SETTINGS
    )
    return release.published_means()


_DEFAULT_GAS_CORRECTED = sql.prepared(sql.corrected(f"gas = '{DEFAULT_GAS}'"))

REFRESH_GAS_SQL = _published_means_sql(
    sql.annual(sql.monthly(sql.background(_DEFAULT_GAS_CORRECTED)))
)


def write_gas_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each gas's two yearly CSV files and return their lines."""
    network = Network(spark, data_dir)
    release = publish.Release(spark, new_scratch_path(spark, "release"))
    release.write_gas_files(
        means.catalog_annual_means(network, SETTINGS), network, SETTINGS
    )
    return number_lines(release.gas_file_lines())


FORMATTED_ROWS_SQL = f"""
SELECT gas, period, year, concat_ws(',', year, {", ".join(map(_format_value_sql, sql.MEAN_COLUMNS))}) AS line
FROM {sql.CATALOG_ANNUAL_MEANS}
"""

WRITE_GAS_PRODUCTS_SQL = f"""
WITH body AS ({FORMATTED_ROWS_SQL}),
files AS (SELECT DISTINCT gas, period FROM body),
lines AS (
    SELECT gas, period, 1 AS part, line_no AS place, replace(line, '{{gas}}', gas) AS line
    FROM files JOIN {header_lines_sql("per_gas")} USING (period)
    UNION ALL SELECT gas, period, 2, 0, 'year,HN,LN,LS,HS,Global' FROM files
    UNION ALL SELECT gas, period, 3, year, line FROM body)
SELECT gas || '_' || period || '_yearly.csv' AS file,
       row_number() OVER (PARTITION BY gas, period ORDER BY part, place)::INT AS line_no, line
FROM lines
"""


def write_global_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the two year-by-gas CSV files and return their lines."""
    network = Network(spark, data_dir)
    release = publish.Release(spark, new_scratch_path(spark, "release"))
    release.write_snapshots(_stored_global_means(network), network, SETTINGS)
    return number_lines(release.snapshot_lines())


_MATRIX_CELLS = f"""(
    WITH means AS {sql.CATALOG_ANNUAL_MEANS}
    SELECT period, year, ordinal, gas, global_mean
    FROM (SELECT * FROM (SELECT DISTINCT period, year FROM means),
                        (SELECT gas, ordinal FROM gas_catalog SEMI JOIN means USING (gas)))
    LEFT JOIN means USING (gas, period, year))"""

WRITE_GLOBAL_PRODUCTS_SQL = f"""
WITH body AS (
    SELECT period, year, string_agg(gas, ',' ORDER BY ordinal, gas) AS gases,
           string_agg({_format_value_sql("global_mean")}, ',' ORDER BY ordinal, gas) AS cells
    FROM {_MATRIX_CELLS} GROUP BY ALL),
lines AS (
    SELECT period, 1 AS part, line_no AS place, line
    FROM {header_lines_sql("all_gases")} SEMI JOIN body USING (period)
    UNION ALL SELECT DISTINCT period, 2, 0, 'year,' || gases FROM body
    UNION ALL SELECT period, 3, year, year || ',' || cells FROM body)
SELECT 'global_' || period || '_annual_means.csv' AS file,
       row_number() OVER (PARTITION BY period ORDER BY part, place)::INT AS line_no, line
FROM lines
"""


def global_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all gases' unrounded global annual means, aligned by year in catalog order."""
    network = Network(spark, data_dir)
    matrix_df = products.global_matrix(
        _stored_global_means(network), network["gas_catalog"]
    )
    return (
        StoredTable(spark, new_scratch_path(spark, "matrix")).replace(matrix_df).read()
    )


GLOBAL_MATRIX_SQL = f"""
SELECT period, year, list(gas ORDER BY ordinal, gas) AS gases,
       list(global_mean ORDER BY ordinal, gas) AS global_means
FROM {_MATRIX_CELLS} GROUP BY ALL
"""


def matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-by-gas matrix in long format, for catalogs too large for one row per year."""
    network = Network(spark, data_dir)
    return products.matrix_cells(_stored_global_means(network), network["gas_catalog"])


MATRIX_CELLS_SQL = f"SELECT * FROM {_MATRIX_CELLS}"


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the chart data for each gas: station time series and calendar-year means."""
    chart_df = publish.chart_data(Network(spark, data_dir), SETTINGS)
    return (
        publish.Release(spark, new_scratch_path(spark, "release"))
        .chart_data.replace(chart_df)
        .read()
    )


CHART_SERIES_SQL = f"""
SELECT gas, 'site' AS kind, site AS series, date, mf AS value
FROM {sql.with_site_rules(sql.prepared())} WHERE is_background AND date <= {sql.AS_OF}
UNION ALL
SELECT gas, 'annual', unnest(['HN', 'LN', 'LS', 'HS', 'Global']), make_date(year, 1, 1),
       unnest([{sql.MEAN_COLUMN_LIST}])
FROM {sql.CATALOG_ANNUAL_MEANS} WHERE period = 'jul'
"""


def _stored_global_means(network: Network) -> DataFrame:
    return checkpoint(
        products.global_series(means.catalog_annual_means(network, SETTINGS))
    )
