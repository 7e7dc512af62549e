"""Calendar arithmetic. Monthly records use the first of the month; timestamps are naive UTC.

Nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Annual windows are named after their centre month and labelled with that month's year.
CALENDAR_YEAR = "jul"
JULY_TO_JUNE = "jan"
PERIODS = (CALENDAR_YEAR, JULY_TO_JUNE)

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])-01\z"


def month_number(date_col: str) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def month_date(month_num: str) -> Column:
    """Convert a :func:`month_number` to the first day of that month."""
    return F.expr(
        f"make_date(int(({month_num}) DIV 12), int(({month_num}) % 12) + 1, 1)"
    )


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.expr(f"trunc(date({timestamp_col}), 'month')")


def parse_month(text: str) -> Column:
    """Parse a ``yyyy-MM-01`` string as a date, returning null for any other input."""
    return F.expr(f"date(IF({text} RLIKE r'{MONTH_PATTERN}', {text}, NULL))")


def window_year(day: str, period: str) -> Column:
    """Return the year label of a month's annual window, e.g. July 2022 is in ``jan`` 2023."""
    return F.expr(
        f"year({day}) + IF({period} = '{JULY_TO_JUNE}' AND month({day}) > 6, 1, 0)"
    )


def through_year(year: int) -> Column:
    """Test whether ``date`` is in or before ``year``, using a range for Parquet pushdown."""
    return F.expr(f"date <= DATE '{year:04d}-12-31'")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end`` with microsecond precision."""
    return F.expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")
