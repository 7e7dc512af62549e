"""Running NumPy models inside tasks, on pieces whose size has a bound.

A single series is bounded by the calendar. A model of all stations of a gas is not, so a
:class:`Panel` cuts those into shards and combines fixed-size summaries of the shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonalis.scale.joins import join_lookup
from zonalis.scale.scratch import materialize
from zonalis.sources.schemas import SERIES_KEY

# Thirty years of this many stations make a matrix of 14 MB.
SHARD_SITES = 5000

# A series comes in as one row and leaves as hundreds, so a whole batch of results is too large.
_SERIES_PER_BATCH = 128

# How many shard summaries one task adds up.
_FAN_IN = 16

# A stored row holds a whole shard, so Parquet must not buffer many of them.
_SINGLE_ROW_GROUP_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "1",
}

# What a model returns: equally long columns, in the order of its schema.
Columns = Sequence[Sequence[Any]]


def map_series(
    years: DataFrame,
    model: Callable[[np.ndarray, np.ndarray], Columns | None],
    schema: str,
) -> DataFrame:
    """``(gas, site, *schema)``: what ``model(month, mf)`` returns for each series, if anything.

    ``years`` holds packed values of ``mf``; the model gets the months that have one, in order.
    """
    record = F.sort_array(F.collect_list(F.struct("year", "mf")))
    records = years.groupBy(*SERIES_KEY).agg(record.alias("record"))
    result = StructType.fromDDL(f"gas string, site string, {schema}")
    layout = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _apply_model_to_batch(batch, model, layout)

    flat = records.selectExpr(*SERIES_KEY, "record.year", "flatten(record.mf) AS mf")
    return flat.mapInArrow(run, result)


def _apply_model_to_batch(
    batch: pa.RecordBatch,
    model: Callable[[np.ndarray, np.ndarray], Columns | None],
    layout: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """The model's rows for a batch of series, handed on after every few of them."""
    for first in range(0, len(batch), _SERIES_PER_BATCH):
        some, owners, outputs = batch.slice(first, _SERIES_PER_BATCH), [], []
        for row, (year, packed) in enumerate(zip(some["year"], some["mf"])):
            month = _month_indices(year.values)
            mf = np.asarray(packed.values)
            output = model(month[~np.isnan(mf)], mf[~np.isnan(mf)])
            if output is not None:
                owners.append(np.full(len(output[0]), row))
                outputs.append(output)
        if outputs:
            keys = some.select(list(SERIES_KEY)).take(np.concatenate(owners)).columns
            columns = [np.concatenate(parts) for parts in zip(*outputs)]
            yield from _to_arrow_table([*keys, *columns], layout).to_batches()


class Block(NamedTuple):
    """Some stations of one group, as matrices with a row per station and a column per month.

    Attributes:
        sites: The station of each row, in code order.
        layers: One matrix per value column, with NaN where a station has no value.
        group: What all blocks of the group share: its keys and parameters, its number of
            ``shards``, and the ``months`` of the columns.
    """

    sites: list[str]
    layers: Mapping[str, np.ndarray]
    group: Mapping[str, Any]


class Panel:
    """Station-by-month matrices for every group, in shards of about ``shard_sites`` stations.

    Args:
        packed: ``(*keys, site, year, *layers)``, with twelve monthly values in each layer.
        unbroken: Whether the years in which a group has no row get columns too.
    """

    def __init__(
        self,
        packed: DataFrame,
        keys: Sequence[str],
        layers: Sequence[str],
        shard_sites: int = SHARD_SITES,
        unbroken: bool = False,
    ):
        self._keys = list(keys)
        self._layers = list(layers)
        stations = materialize(packed.select(*keys, "site", "year", *layers))
        years = (
            "sequence(min(year), max(year))"
            if unbroken
            else "sort_array(collect_set(year))"
        )
        calendars = stations.groupBy(*keys).agg(F.expr(years).alias("years"))
        # Counting shards from the least hash of a group makes sure that shard 0 has a station.
        sizes = stations.groupBy(*keys).agg(
            F.expr(f"ceil(count(DISTINCT site) / {shard_sites}) AS shards"),
            F.expr("bigint(min(hash(site))) AS origin"),
        )
        self._groups = materialize(sizes.join(calendars, self._keys))
        self._most_shards = self._groups.agg(F.max("shards")).first()[0] or 1

        crowded = materialize(self._groups.where("shards > 1").select(*sizes.columns))
        self._stations = join_lookup(
            stations, crowded, keys, spread_by="site"
        ).selectExpr(
            *stations.columns,
            "ifnull((hash(site) - origin) % shards, 0) AS shard",
            "ifnull(shards, 1) AS shards",
        )

    def map_blocks(
        self,
        model: Callable[[Block], Columns],
        schema: str,
        where: str = "true",
        parameters: DataFrame | None = None,
    ) -> DataFrame:
        """``(*keys, *schema)``: what the model returns for each block.

        ``where`` chooses blocks by ``shard`` and ``shards``. With ``parameters``, a row per group,
        only those groups are run.
        """
        keys = self._keys
        layers = self._layers
        block_key = [*self._keys, "shard"]
        result, lay_out = self._result(schema)

        def run(rows: pa.Table) -> pa.Table:
            if len(rows) == 1:
                return to_arrow_schema(result).empty_table()
            block = _to_block(rows, layers)
            return lay_out(block.group, model(block))

        # Each block gets the facts of its group once, as an extra row without a station.
        groups = (
            self._groups if parameters is None else self._groups.join(parameters, keys)
        )
        facts = groups.withColumn(
            "shard", F.expr("explode(sequence(0, shards - 1))")
        ).where(where)
        chosen = self._stations.where(where).drop("shards")
        stations = chosen.join(facts.select(*block_key), block_key, "left_semi")
        blocks = stations.unionByName(facts, allowMissingColumns=True).groupBy(
            *block_key
        )
        return blocks.applyInArrow(run, result)

    def solve(
        self,
        summarize: Callable[[Block], np.ndarray],
        finish: Callable[[np.ndarray, Mapping[str, Any]], Columns],
        schema: str,
        parameters: DataFrame | None = None,
        shortcut: Callable[[Block], Columns] | None = None,
    ) -> DataFrame:
        """``(*keys, *schema)``: ``finish(total, group)`` of the summed summaries of each group.

        A summary is a flat vector that adds up over stations, and those of a group are added in a
        tree. A group of one shard is finished at once, by ``shortcut`` if there is one.
        """

        def solve_alone(block: Block) -> Columns:
            return finish(summarize(block), block.group)

        whole = self.map_blocks(
            shortcut or solve_alone, schema, "shards = 1", parameters
        )
        if self._most_shards == 1:
            return whole
        return whole.union(self.solve_shared(summarize, finish, schema, parameters))

    def solve_shared(
        self,
        summarize: Callable[[Block], np.ndarray],
        finish: Callable[[np.ndarray, Mapping[str, Any]], Columns],
        schema: str,
        parameters: DataFrame | None = None,
    ) -> DataFrame:
        """:meth:`solve` for just the groups that have several shards."""
        result, lay_out = self._result(schema)

        def run(total: pa.Table) -> pa.Table:
            group = _to_group(total)
            return lay_out(group, finish(np.frombuffer(group["summary"]), group))

        totals = self._add_up(summarize, parameters).join(self._groups, self._keys)
        if parameters is not None:
            totals = totals.join(parameters, self._keys)
        return totals.groupBy(*self._keys).applyInArrow(run, result)

    @cached_property
    def _shards(self) -> DataFrame:
        """A stored row for each block of the groups with several, which no later step shuffles."""
        layers = self._layers

        def pack(block: Block) -> Columns:
            cells = np.stack([block.layers[name] for name in layers]).tobytes()
            facts = ([block.group[name]] for name in ("shard", "shards", "years"))
            return *facts, [block.sites], [cells]

        schema = "shard bigint, shards bigint, years array<int>, sites array<string>, cells binary"
        return materialize(
            self.map_blocks(pack, schema, "shards > 1"), _SINGLE_ROW_GROUP_OPTIONS
        )

    def _add_up(
        self, summarize: Callable[[Block], np.ndarray], parameters: DataFrame | None
    ) -> DataFrame:
        """The total ``summary`` of every group that has several shards."""
        layers, shards = self._layers, self._shards
        result, lay_out = self._result("shard bigint, summary binary")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    block = _deserialize_block(batch.slice(row, 1), layers)
                    columns = [block.group["shard"]], [summarize(block).tobytes()]
                    yield from lay_out(block.group, columns).to_batches()

        if parameters is not None:
            shards = join_lookup(
                shards, parameters, self._keys, "inner", spread_by="shard"
            )
        sums = shards.mapInArrow(run, result)
        for _ in range(math.ceil(math.log2(self._most_shards) / math.log2(_FAN_IN))):
            branches = sums.withColumn("shard", F.expr(f"shard DIV {_FAN_IN}"))
            sums = branches.groupBy(*self._keys, "shard").applyInArrow(
                _sum_summaries, sums.schema
            )
        return sums

    def _result(
        self, schema: str
    ) -> tuple[StructType, Callable[[Mapping, Columns], pa.Table]]:
        """The schema with the keys in front, and a function that lays out a group's columns so."""
        keys = self._keys
        result = StructType(
            [*self._groups.select(*keys).schema, *StructType.fromDDL(schema)]
        )
        layout = to_arrow_schema(result)

        def lay_out(group: Mapping[str, Any], columns: Columns) -> pa.Table:
            return _to_arrow_table(
                [*([group[key]] * len(columns[0]) for key in keys), *columns], layout
            )

        return result, lay_out


def _month_indices(years: Sequence[int]) -> np.ndarray:
    return (12 * np.asarray(years)[:, None] + np.arange(12)).ravel()


def _to_group(facts: pa.Table | pa.RecordBatch) -> dict[str, Any]:
    (group,) = facts.to_pylist()
    return {**group, "months": _month_indices(group["years"])}


def _to_block(rows: pa.Table, layers: Sequence[str]) -> Block:
    is_station = rows["site"].is_valid()
    group = _to_group(rows.slice(is_station.index(False).as_py(), 1))
    years = rows.select(["site", "year", *layers]).filter(is_station).sort_by("site")

    sites = years["site"].combine_chunks().dictionary_encode()
    row = sites.indices.to_numpy().repeat(12)
    column = np.searchsorted(group["months"], _month_indices(years["year"]))
    shape = len(sites.dictionary), len(group["months"])
    matrices = {name: np.full(shape, np.nan) for name in layers}
    for name, matrix in matrices.items():
        matrix[row, column] = np.asarray(years[name].combine_chunks().flatten())
    return Block(sites.dictionary.to_pylist(), matrices, group)


def _deserialize_block(row: pa.RecordBatch, layers: Sequence[str]) -> Block:
    group = _to_group(row)
    sites = group.pop("sites")
    cells = np.frombuffer(group.pop("cells")).copy()
    return Block(
        sites, dict(zip(layers, cells.reshape(len(layers), len(sites), -1))), group
    )


def _sum_summaries(branch: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(summary.as_buffer()) for summary in branch["summary"])
    return (
        branch.slice(0, 1)
        .drop_columns("summary")
        .append_column("summary", [[total.tobytes()]])
    )


def _to_arrow_table(columns: Columns, layout: pa.Schema) -> pa.Table:
    """The columns in the given types, with NaN as null."""
    arrays = [
        pa.array(data, kind, from_pandas=True)
        for data, kind in zip(columns, layout.types)
    ]
    return pa.table(arrays, schema=layout)
