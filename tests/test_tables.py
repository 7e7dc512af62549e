"""Check that StoredTable writes are atomic, idempotent per batch and never delete files."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.rows import collect_sorted
from zonalis.queries.means import order_observations
from zonalis.sources import tables
from zonalis.sources.tables import StoredTable


def rows(spark, *pairs):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, pairs))} AS t(gas, value)"
    )


def test_upsert_replaces_all_rows_with_matching_keys(spark, folder):
    table = StoredTable(spark, folder, ["gas"])
    table.upsert(rows(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4), ("d", 5)))
    table.upsert(rows(spark, ("a", 6)), clear=rows(spark, ("a", 0), ("b", 0), ("c", 0)))
    table.upsert(rows(spark, ("c", 7), ("c", 7)))
    assert collect_sorted(table.read()) == [("a", 6), ("c", 7), ("c", 7), ("d", 5)]


def test_upsert_is_idempotent_per_batch(spark, folder):
    StoredTable(spark, folder, ["gas"]).upsert(rows(spark, ("a", 1)), "first")
    table = StoredTable(spark, folder, ["gas"]).upsert(rows(spark, ("a", 2)), "second")
    assert collect_sorted(table.upsert(rows(spark, ("a", 1)), "first").read()) == [
        ("a", 2)
    ]


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = StoredTable(spark, folder, ["gas"]).replace(rows(spark, ("a", 1)))
    failing_df = spark.range(8).selectExpr(
        "'a' AS gas", "int(IF(id < 7, id, raise_error('stop'))) AS value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, "broken")
    assert collect_sorted(table.read()) == [("a", 1)] and not table.has_batch("broken")

    (orphaned_folder,) = table.upsert(
        rows(spark, ("a", 2)), "mended"
    ).superseded_folders()
    assert "-broken-" in orphaned_folder


def test_repeated_upserts_are_compacted_into_one_folder(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_FOLDERS", 3)
    table = StoredTable(spark, folder, ["gas"])
    for batch_id, gas in enumerate("abab"):
        table.upsert(rows(spark, (gas, batch_id)), f"batch{batch_id}")
    assert collect_sorted(table.read()) == [("a", 2), ("b", 3)]
    assert len(table.superseded_folders()) == 3 and table.has_batch("batch0")


def test_partitioning_by_gas_preserves_numeric_looking_codes(spark, folder):
    table = StoredTable(spark, folder, partition_by=["gas"]).replace(
        rows(spark, ("007", 1), ("1e3", 2))
    )
    assert collect_sorted(table.read()) == [("007", 1), ("1e3", 2)]
    assert sorted(path.name for path in Path(folder).glob("*/gas=*")) == [
        "gas=007",
        "gas=1e3",
    ]


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(spark, ("a", 1))).replace(rows(spark, ("b", 2)))
    assert (
        collect_sorted(table.read()) == [("b", 2)] and (tmp_path / "notes.txt").exists()
    )


def test_key_columns_are_persisted_and_validated(spark, folder):
    StoredTable(spark, folder, ["gas"]).upsert(rows(spark, ("a", 1))).upsert(
        rows(spark, ("a", 2))
    )
    assert collect_sorted(StoredTable(spark, folder).read()) == [("a", 2)]
    with pytest.raises(ValueError, match="has the keys"):
        StoredTable(spark, folder, ["value"]).read()
    with pytest.raises(ValueError, match="no keys"):
        StoredTable(spark, f"{folder}/other").upsert(rows(spark, ("a", 1)))


def test_small_upserts_are_compacted_without_rewriting_large_table(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_FOLDERS", 3)
    large_df = spark.range(20_000).selectExpr("string(id) AS gas", "int(id) AS value")
    table = StoredTable(spark, folder, ["gas"]).replace(large_df)
    table.upsert(rows(spark, ("1", -1)), clear=rows(spark, ("0", 0)))
    table.upsert(rows(spark, ("1", -2))).upsert(rows(spark, ("2", -3)))
    assert collect_sorted(table.read().filter("value < 4")) == [
        ("1", -2),
        ("2", -3),
        ("3", 3),
    ]
    assert (
        len(list(Path(folder).glob("*-full-*"))) == 1
        and len(table.superseded_folders()) == 4
    )


def test_read_by_key_prunes_other_partitions(spark, folder):
    base_df = spark.range(400).selectExpr("string(id) AS gas", "int(id) AS value")
    StoredTable(spark, folder, ["gas"], section="int(gas) DIV 100").replace(base_df)
    table = StoredTable(spark, folder).upsert(rows(spark, ("5", -1), ("205", -2)))
    for path in Path(folder).glob("*/section=[123]/*.parquet"):
        path.write_text("unreadable on purpose")
    pruned_df = table.read(near=rows(spark, ("7", 0)))
    assert pruned_df.columns == base_df.columns
    assert collect_sorted(pruned_df.selectExpr("count(*)", "min(value)")) == [(100, -1)]


def test_ordered_observation_files_are_sorted_by_gas_and_position(spark, data_dir):
    paths = order_observations(spark, data_dir).inputFiles()
    for path in paths:
        arrow_table = pq.read_table(path, columns=["gas", "position"])
        assert arrow_table == arrow_table.sort_by(
            [("gas", "ascending"), ("position", "ascending")]
        )
    assert paths
