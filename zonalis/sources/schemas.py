"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.functions.months import EPOCH

SERIES_KEY = ("gas", "site")
SERIES_MONTH_KEY = ("gas", "site", "date")

_KEY_COLUMN_TYPES = {"gas": "string", "site": "string", "date": "date"}
_VALUE_COLUMN_TYPES = {"mf": "double", "sd": "double", "lat": "double", "n": "int"}

TABLE_SCHEMAS = {
    "obs_long": {**_KEY_COLUMN_TYPES, **_VALUE_COLUMN_TYPES},
    "obs_wide": {"gas": "string", "date": "date"},
    "obs_revisions": {
        "revision_id": "bigint",
        **_KEY_COLUMN_TYPES,
        "op": "string",
        **_VALUE_COLUMN_TYPES,
        "issued_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "air_samples": {
        "sample_id": "bigint",
        "gas": "string",
        "site": "string",
        "sampled_at": "timestamp_ntz",
        "kind": "string",
        "pair_id": "bigint",
        "mf": "double",
        "flag": "string",
    },
    "source_files": {
        "file_id": "bigint",
        "gas": "string",
        "program": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "sites": {"site": "string", "lat": "double", "lon": "double"},
    "gas_catalog": {"gas": "string", "ordinal": "bigint", "program": "string"},
    "site_rules": {"gas": "string", "sites": "array<string>"},
    "lat_overrides": {"gas": "string", "site": "string", "weight_lat": "double"},
    "header_templates": {"product": "string", "template": "string"},
}

# Columns that no mean depends on. If missing, they are added as nulls.
OPTIONAL_COLUMNS = {"obs_long": {"sd", "n"}, "sites": {"lon"}}

# The data provider's summary columns in the wide format. These are not station columns.
SUMMARY_COLUMNS = ("NH", "NH_sd", "SH", "SH_sd", "Global", "Global_sd", "Programs")
SD_SUFFIX = "_sd"

_TYPE_PROMOTIONS = {"float": {"double"}, "int": {"bigint", "double"}}
_CELL_TYPES = {"string", "double", "float", "int", "bigint"}


class SchemaError(ValueError):
    """Raised when an input table has a missing column or a column of the wrong type."""


def enforce_schema(name: str, df: DataFrame) -> DataFrame:
    """Validate a DataFrame against the schema of the input table ``name``.

    Narrower numeric types are upcast, and ``timestamp`` is converted to ``timestamp_ntz`` in UTC.

    Raises:
        SchemaError: If any columns are missing or have the wrong type. The message lists them all.
    """
    if name not in TABLE_SCHEMAS:
        raise SchemaError(
            f"{name} is not an input table; these are: {', '.join(TABLE_SCHEMAS)}"
        )
    dtypes = dict(df.dtypes)
    errors, coercions = [], {}
    for field, expected in TABLE_SCHEMAS[name].items():
        actual = dtypes.get(field)
        if actual is None and field in OPTIONAL_COLUMNS.get(name, ()):
            coercions[field] = F.lit(None).cast(expected)
        elif actual is None:
            errors.append(f"column {field} is missing")
        elif expected in _TYPE_PROMOTIONS.get(actual, ()):
            coercions[field] = F.col(field).cast(expected)
        elif (actual, expected) == ("timestamp", "timestamp_ntz"):
            coercions[field] = F.expr(
                f"timestampadd(MICROSECOND, unix_micros({field}), {EPOCH})"
            )
        elif actual != expected:
            errors.append(f"column {field} is {actual}, not {expected}")
    if name == "obs_wide":
        value_columns = [
            site + suffix
            for site in station_columns(df.columns)
            for suffix in ("", SD_SUFFIX)
        ]
        errors += [
            f"column {column} is {dtypes[column]}, not text or a number"
            for column in value_columns
            if dtypes[column] not in _CELL_TYPES
        ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df.withColumns(coercions) if coercions else df


def summary_columns(columns: Sequence[str]) -> list[str]:
    """Return the data provider's summary columns in a wide table, matched case-insensitively."""
    summary_names = {summary.lower() for summary in SUMMARY_COLUMNS}
    return [name for name in columns if name.lower() in summary_names]


def station_columns(columns: Sequence[str]) -> list[str]:
    """Extract the station codes from a wide table's column names, sorted by code point.

    Raises:
        SchemaError: If a value column has no matching ``_sd`` column, or vice versa.
    """
    value_columns = set(columns) - {
        *TABLE_SCHEMAS["obs_wide"],
        *summary_columns(columns),
    }
    sites = {name for name in value_columns if not name.endswith(SD_SUFFIX)}
    expected_sd = {site + SD_SUFFIX for site in sites}
    unmatched_sd = value_columns - sites - expected_sd
    missing = (expected_sd - value_columns) | {
        name.removesuffix(SD_SUFFIX) for name in unmatched_sd
    }
    if missing:
        raise SchemaError(
            f"obs_wide: station columns come in pairs; missing {sorted(missing)}"
        )
    return sorted(sites)
