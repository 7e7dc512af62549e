"""Optimizer barrier that prevents repeated evaluation of an expensive expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator. Use the result as a top-level column.

    Spark pushes a filter below a projection by inlining the column's expression at every
    reference, which can repeat a split or a sort many times. A generator blocks that pushdown.
    """
    return F.explode(F.array(expr))
