"""Published data products: yearly CSV text, the year-by-gas matrix and chart data.

Text is rendered as ``(file, text)`` fragments with sort keys, so that both the number of files
and the line length can scale with the catalog.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalis.functions.globe import BANDS
from zonalis.functions.months import CALENDAR_YEAR, JULY_TO_JUNE, PERIODS
from zonalis.functions.values import format_value, parse_number
from zonalis.operators.bands import MEAN_COLUMNS
from zonalis.operators.rules import filter_background

# Output format: series names, file name templates and the aggregation range shown in each header.
SERIES_NAMES = (*BANDS, "Global")
GAS_FILE = "%s_%s_yearly.csv"
SNAPSHOT_FILE = "global_%s_annual_means.csv"
AGGREGATION_RANGES = {
    CALENDAR_YEAR: "Jan 1 to Dec 31",
    JULY_TO_JUNE: "Jul 1 (of the previous year) to Jun 30",
}

GAS_FILE_ORDER = ("year",)
SNAPSHOT_FILE_ORDER = ("year", "part", "run")

_ORDINALS_PER_RUN = 4096


def header_text(template: str, generated_on: datetime, per_gas: bool = True) -> Column:
    """Render the header comment for each row's ``period`` and, if ``per_gas``, its ``gas``."""
    dated_template = template.replace(
        "{generated_on}", f"{generated_on:%Y-%m-%d %H:%M:%S}"
    )
    calendar_header, july_to_june_header = (
        dated_template.replace("{aggregation_range}", AGGREGATION_RANGES[period])
        for period in PERIODS
    )
    text = F.when(F.col("period") == CALENDAR_YEAR, calendar_header).otherwise(
        july_to_june_header
    )
    return F.replace(text, F.lit("{gas}"), "gas") if per_gas else text


def header_rows(gases: DataFrame, template: str, generated_on: datetime) -> DataFrame:
    """Return the header comment lines of each per-gas file as ``(gas, period, line_no, line)``."""
    files = gases.select("gas", F.explode(F.lit(list(PERIODS))).alias("period"))
    lines = F.regexp_extract_all(
        header_text(template, generated_on), F.lit("([^\n]*)\n")
    )
    return files.select("gas", "period", F.posexplode(lines)).selectExpr(
        "gas", "period", "pos + 1 AS line_no", "col AS line"
    )


def format_rows(annual: DataFrame) -> DataFrame:
    """Format each annual row as a CSV line, returning ``(gas, period, year, line)``."""
    line = F.concat_ws(",", "year", *(format_value(name) for name in MEAN_COLUMNS))
    return annual.select("gas", "period", "year", line.alias("line"))


def build_gas_file_fragments(
    annual: DataFrame, template: str, generated_on: datetime
) -> DataFrame:
    """Build the text fragments of the per-gas files, to be sorted by ``GAS_FILE_ORDER``."""
    header = _gas_file_header(template, generated_on)
    is_first = F.row_number().over(Window.partitionBy("file").orderBy("year")) == 1
    lines = format_rows(annual).withColumn(
        "file", F.format_string(GAS_FILE, "gas", "period")
    )
    text = F.concat(F.when(is_first, header).otherwise(""), "line", F.lit("\n"))
    return lines.select("file", "year", text.alias("text"))


def empty_gas_files(
    gases: DataFrame, template: str, generated_on: datetime
) -> DataFrame:
    """Return a header-only file for each gas and period as ``(file, text)``."""
    files = gases.select("gas", F.explode(F.lit(list(PERIODS))).alias("period"))
    file_name = F.format_string(GAS_FILE, "gas", "period")
    return files.select(
        file_name.alias("file"), _gas_file_header(template, generated_on).alias("text")
    )


def empty_snapshot_files(
    spark: SparkSession, template: str, generated_on: datetime
) -> DataFrame:
    """Return a header-only year-by-gas file for each period as ``(file, text)``."""
    files = spark.range(1).select(F.explode(F.lit(list(PERIODS))).alias("period"))
    text = F.concat(header_text(template, generated_on, per_gas=False), F.lit("year\n"))
    return files.select(
        F.format_string(SNAPSHOT_FILE, "period").alias("file"), text.alias("text")
    )


def _gas_file_header(template: str, generated_on: datetime) -> Column:
    return F.concat(
        header_text(template, generated_on), F.lit(f"year,{','.join(SERIES_NAMES)}\n")
    )


def global_series(annual: DataFrame) -> DataFrame:
    """Select ``(gas, period, year, global_mean)`` from the annual means."""
    return annual.select("gas", "period", "year", "global_mean")


def matrix_cells(annual: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the dense year-by-gas matrix as ``(period, year, ordinal, gas, global_mean)`` rows.

    Each catalog gas with data gets a row for every period and year in which any gas has data. The
    number of distinct years is bounded, so they are collected in a single scalar subquery.
    """
    period_year = F.struct("period", "year")
    all_period_years = annual.select(F.collect_set(period_year)).scalar()
    entries = F.collect_list(F.struct(period_year, "global_mean"))
    means_by_gas = annual.groupBy("gas").agg(F.map_from_entries(entries).alias("means"))
    return (
        means_by_gas.join(catalog.select("gas", "ordinal"), "gas")
        .withColumn("windows", all_period_years)
        .withColumn("slot", F.explode("windows"))
        .selectExpr(
            "slot.period", "slot.year", "ordinal", "gas", "means[slot] AS global_mean"
        )
    )


def global_matrix(annual: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(period, year, gases, global_means)`` per period and year, gases in catalog order.

    Each row has an array element per gas. Use :func:`matrix_cells` if the rows would be too large.
    """
    cells = F.sort_array(F.collect_list(F.struct("ordinal", "gas", "global_mean")))
    matrix_rows = (
        matrix_cells(annual, catalog)
        .groupBy("period", "year")
        .agg(cells.alias("cells"))
    )
    return matrix_rows.selectExpr(
        "period", "year", "cells.gas AS gases", "cells.global_mean AS global_means"
    )


def build_snapshot_file_fragments(
    annual: DataFrame, catalog: DataFrame, template: str, generated_on: datetime
) -> DataFrame:
    """Build the text fragments of both year-by-gas files, to be sorted by ``SNAPSHOT_FILE_ORDER``.

    Each line has three parts: label, cells and newline. The column header line has a null year.
    Cells are sorted and concatenated in parallel chunks, so the file writer only has to copy text.
    """
    header_cells = (
        annual.select("period", "gas")
        .distinct()
        .join(catalog.select("gas", "ordinal"), "gas")
    )
    cell = F.when(F.isnull("year"), F.col("gas")).otherwise(format_value("global_mean"))
    sorted_cells_sql = "sort_array(collect_list(struct(ordinal, gas, cell))).cell"
    cell_fragments = (
        matrix_cells(annual, catalog)
        .unionByName(header_cells, allowMissingColumns=True)
        .withColumn("cell", cell)
        .groupBy("period", "year", F.expr(f"ordinal DIV {_ORDINALS_PER_RUN} AS run"))
        .agg(
            F.expr("1 AS part"),
            F.expr(f"',' || array_join({sorted_cells_sql}, ',') AS text"),
        )
    )

    header = F.concat(header_text(template, generated_on, per_gas=False), F.lit("year"))
    label = F.coalesce(F.col("year").cast("string"), header)
    boundary_parts = F.create_map(F.lit(0), label, F.lit(2), F.lit("\n"))
    lines = annual.selectExpr("period", "explode(array(NULL, year)) AS year").distinct()
    boundary_fragments = lines.select(
        "*", F.explode(boundary_parts).alias("part", "text")
    )

    return cell_fragments.unionByName(
        boundary_fragments, allowMissingColumns=True
    ).select(
        F.format_string(SNAPSHOT_FILE, "period").alias("file"),
        *SNAPSHOT_FILE_ORDER,
        "text",
    )


def parse_gas_files(lines: DataFrame) -> DataFrame:
    """Parse the ``(file, line)`` rows of per-gas files into the annual means table."""
    fields = lines.filter("line RLIKE '^[0-9]'").selectExpr(
        "split(file, '_') AS name", "split(line, ',') AS fields"
    )
    return fields.select(
        F.expr("name[0] AS gas"),
        F.expr("name[1] AS period"),
        F.expr("try_cast(fields[0] AS int) AS year"),
        *(
            parse_number(f"get(fields, {i})").alias(name)
            for i, name in enumerate(MEAN_COLUMNS, 1)
        ),
    )


def parse_snapshot_files(lines: DataFrame) -> DataFrame:
    """Parse ``(file, line)`` rows of year-by-gas files into ``(gas, period, year, global_mean)``."""
    cells = (
        lines.filter("NOT startswith(line, '#')")
        .withColumn("period", F.expr("split(file, '_')[1]"))
        .withColumn("label", F.substring_index("line", ",", 1))
        .selectExpr(
            "period", "label", "posexplode(split(line, ',')) AS (position, cell)"
        )
        .filter("position > 0")
    )
    gases = cells.filter("label = 'year'").selectExpr(
        "period", "position", "cell AS gas"
    )
    values = cells.filter("label != 'year'").withColumn(
        "global_mean", parse_number("cell")
    )
    return values.join(gases, ["period", "position"]).selectExpr(
        "gas", "period", "try_cast(label AS int) AS year", "global_mean"
    )


def background_traces(
    observations: DataFrame, site_rules: DataFrame, as_of: datetime
) -> DataFrame:
    """Return ``(gas, site, date, mf)`` for background stations up to ``as_of``; gaps stay null."""
    measured = observations.filter(F.col("date") <= as_of.date())
    return filter_background(measured.select("gas", "site", "date", "mf"), site_rules)


def chart_series(traces: DataFrame, annual: DataFrame) -> DataFrame:
    """Union station traces and the five calendar-year series as ``(gas, kind, series, date, value)``."""
    stations = traces.selectExpr(
        "gas", "'site' AS kind", "site AS series", "date", "mf AS value"
    )
    means = annual.filter(F.col("period") == CALENDAR_YEAR).selectExpr(
        "gas",
        "'annual' AS kind",
        "make_date(year, 1, 1) AS date",
        *(f"{column} AS {name}" for column, name in zip(MEAN_COLUMNS, SERIES_NAMES)),
    )
    return stations.unionByName(
        means.unpivot(["gas", "kind", "date"], None, "series", "value")
    )
