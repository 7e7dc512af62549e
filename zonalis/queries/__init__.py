"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables. The queries use the fixed ``SETTINGS`` of the September
2025 release, so their results are reproducible. Queries that write output use a new folder under
``spark.checkpoint.dir`` and return the data read back from it. For other dates and folders, call
the underlying jobs in :mod:`zonalis.plans` and :mod:`zonalis.streaming`.

Most queries have a matching ``*_SQL`` constant with an unoptimized reference implementation in
DuckDB SQL. The tests compare the two results.
"""

from datetime import datetime

from zonalis.settings import Settings

SETTINGS = Settings(as_of=datetime(2025, 9, 15))

# The gas that most stations measure.
DEFAULT_GAS = "XFC21"
