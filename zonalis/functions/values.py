"""Validation, parsing and formatting of measured values.

The library always represents missing values as null. Spark treats NaN as non-null and sorts it
above every number, so NaN and infinities are converted to null on ingestion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally padded with spaces. A plain cast would also accept "1.5d" or "NaN".
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

# Number format and missing-value marker for published files.
VALUE_FORMAT = "0.000"
MISSING_TEXT = "NaN"


def is_finite(value: str) -> Column:
    """Test whether a value is finite, using a range to allow Parquet predicate pushdown."""
    return F.expr(f"{value} > double('-inf') AND {value} < double('inf')")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"IF(abs({value}) < double('inf'), {value}, NULL)")


def parse_number(text: str) -> Column:
    """Parse a string as a finite double, returning null for any other input."""
    number = f"double(IF({text} RLIKE r'{NUMBER_PATTERN}', {text}, NULL))"
    return F.expr(f"nullif(nullif({number}, double('inf')), double('-inf'))")


def format_value(value: str) -> Column:
    """Format a value for publication with three decimals, or as ``NaN`` if it is null."""
    return F.expr(
        f"coalesce(format_number({value}, '{VALUE_FORMAT}'), '{MISSING_TEXT}')"
    )


def linear(x: str, x0: str, y0: str, x1: str, y1: str) -> Column:
    """Evaluate the line through two points at ``x``; null if ``x0 = x1`` or any input is null."""
    return F.expr(f"{y0} + try_divide(({y1} - {y0}) * ({x} - {x0}), {x1} - {x0})")


def interpolate_by_day(
    day: str, day0: str, value0: str, day1: str, value1: str
) -> Column:
    """Linearly interpolate the value on ``day`` between two dated values, by elapsed days."""
    return linear(
        f"unix_date({day})", f"unix_date({day0})", value0, f"unix_date({day1})", value1
    )


def sorted_median(sorted_array: str) -> Column:
    """Return the median of a sorted, non-empty array, averaging the middle two for even sizes."""
    size = f"size({sorted_array})"
    return F.expr(
        f"({sorted_array}[({size} - 1) >> 1] + {sorted_array}[{size} >> 1]) / 2"
    )
