"""Comparing a DataFrame with what DuckDB computes from the same Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """The result of a statement over the input tables in a folder."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(statement).arrow())


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Equal columns, types and rows, in any order; doubles may differ by rounding."""
    assert actual.column_names == expected.column_names
    assert [_type_name(t) for t in actual.schema.types] == [
        _type_name(t) for t in expected.schema.types
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name], tolerance)


def _type_name(kind: pa.DataType) -> str:
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)


def _sort_table(table: pa.Table) -> pa.Table:
    """Sorted by the exact columns, then by the doubles; their last digits only break ties."""
    scalars = [column for column in table.columns if not pa.types.is_list(column.type)]
    exact = [column for column in scalars if not pa.types.is_floating(column.type)]
    doubles = [column for column in scalars if pa.types.is_floating(column.type)]
    ranked = [*exact, *(pc.round(column, 6) for column in doubles), *doubles]
    keys = pa.table({str(position): key for position, key in enumerate(ranked)})
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> None:
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        actual = pc.list_flatten(actual)
        expected = pc.list_flatten(expected)
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )
