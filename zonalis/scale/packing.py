"""Pack monthly aggregates into one row per year to reduce shuffle cost.

Shuffle cost is dominated by row count, and station-month pairs are nearly unique, so grouping by
month barely reduces the data. Grouping by year with one aggregate per month gives the same values
in a twelfth of the rows. They are unpacked after the last shuffle or join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.scale.partitions import cluster_large_input
from zonalis.sources.schemas import SERIES_KEY


def pack_years(df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Return ``(*keys, year, *aggregates)``, with each aggregate as a January-to-December array.

    Each aggregate is a single SQL call, such as ``mf="avg(mf)"``. When grouping by series, a file
    split has too many groups for one task to hold, so large inputs are clustered by series first.
    """
    if set(SERIES_KEY) <= set(keys):
        df = cluster_large_input(df, SERIES_KEY)
    array_exprs = []
    for name, agg_sql in aggregates.items():
        monthly_sql = ", ".join(
            f"{agg_sql} FILTER (WHERE _month = {month})" for month in range(1, 13)
        )
        array_exprs.append(F.expr(f"array({monthly_sql}) AS {name}"))
    dated_df = df.withColumns({"year": F.year("date"), "_month": F.month("date")})
    return dated_df.groupBy(*keys, "year").agg(*array_exprs)


def unpack_years(packed_df: DataFrame) -> DataFrame:
    """Explode each packed row into twelve monthly rows with a ``month`` index and a ``date``.

    Each array is replaced by its element for that month, which is null or 0 for months without data.
    """
    columns = [
        f"{name}[_index] AS {name}" if dtype.startswith("array") else name
        for name, dtype in packed_df.dtypes
    ]
    return packed_df.selectExpr("*", "explode(sequence(0, 11)) AS _index").selectExpr(
        *columns,
        "year * 12 + _index AS month",
        "make_date(year, _index + 1, 1) AS date",
    )
