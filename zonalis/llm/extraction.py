"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

Each host's pages are hash-partitioned into shards of bounded size. Three steps follow one shuffle:

1. Build a suffix array per shard to find locally frequent word runs. A run that is frequent on
   the host must be frequent in at least one shard, so no candidate is missed.
2. Count the pages containing each candidate run in every shard, and sum the counts by host.
3. Remove text covered by the host's frequent runs, keeping the runs unique to the article.

The result is equivalent to using one suffix array per host, regardless of shard size.

Null or empty HTML produces empty text. Pages without a host are grouped as a single host. Rows with
the same ID and URL count as one page, but each produces an output row. If removing repeated text
would leave a page empty, the page is treated as a duplicate and keeps its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalis.llm.corpus import sanitize_text
from zonalis.llm.html_blocks import ARTICLE, MAIN, Block, extract_text_blocks
from zonalis.llm.suffixes import RUN_WORDS, TokenStream
from zonalis.scale.joins import join_skewed
from zonalis.scale.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_FAN_OUT = 4_096
_SHARD_KEYS = ("host", "shard")
_HOST_COLUMNS = ("host", "n_shards", "common_pages", "article_pages")
_RUNS_SCHEMA = (
    "host string, n_shards long, common_pages long, article_pages long, run long"
)


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Minimum count and fraction of a host's pages a run must appear on to be boilerplate.

    Text marked up as an article has higher thresholds because articles quote each other.
    """

    pages: int = 2
    share: float = 0.25
    article_pages: int = 4
    article_share: float = 0.6
    # Target HTML size per shard. Shards also need enough pages for a fraction to be meaningful.
    shard_bytes: int = 1 << 20
    shard_pages: int = 32


def extract_main_text(
    pages_df: DataFrame, thresholds: BoilerplateThresholds = BoilerplateThresholds()
) -> DataFrame:
    """Return ``(page_id, url, text)`` for every ``(page_id, url, html)`` row.

    The text consists of the page's remaining blocks, in order, separated by blank lines.
    """
    url = F.col("url").cast("string")
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1))
    html_df = pages_df.select(
        F.col("page_id").cast("long"), url, host.alias("host"), sanitize_text("html")
    )
    parsed_df = html_df.mapInArrow(
        _parse_pages,
        "page_id long, url string, host string, blocks binary, copies long",
    )
    with_stats_df = join_skewed(
        parsed_df, _compute_host_stats(html_df, thresholds), ["host"], "inner"
    )
    shard = F.pmod(F.xxhash64("page_id", "url"), "n_shards")
    shards = with_stats_df.withColumn("shard", shard).groupBy(*_SHARD_KEYS)

    def cogroup_with_shards(runs_df: DataFrame, **run_columns: Column):
        """Cogroup each shard with its host's run lists, which are only as large as a template."""
        run_lists_df = runs_df.groupBy("host", "n_shards").agg(
            *(F.collect_set(column).alias(name) for name, column in run_columns.items())
        )
        # Replicate in two stages so that one task does not write every copy for a very large host.
        ranges_df = run_lists_df.selectExpr(
            "*", f"explode(sequence(0, n_shards - 1, {_FAN_OUT})) AS first"
        )
        shard_expr = f"explode(sequence(first, least(first + {_FAN_OUT}, n_shards) - 1)) AS shard"
        replicated_df = ranges_df.repartition("host", "first").selectExpr(
            "host", shard_expr, *run_columns
        )
        return shards.cogroup(replicated_df.groupBy(*_SHARD_KEYS))

    run = F.col("run")
    candidates_df = shards.applyInArrow(_find_repeated_runs, _RUNS_SCHEMA)
    counts_df = cogroup_with_shards(candidates_df, runs=run).applyInArrow(
        _count_runs, f"{_RUNS_SCHEMA}, n long"
    )
    totals_df = counts_df.groupBy(*_HOST_COLUMNS, "run").agg(F.sum("n").alias("n"))
    return cogroup_with_shards(
        totals_df.filter("n >= common_pages"),
        runs=run,
        article_runs=F.when(F.expr("n >= article_pages"), run),
    ).applyInArrow(_remove_boilerplate, "page_id long, url string, text string")


def _compute_host_stats(
    html_df: DataFrame, thresholds: BoilerplateThresholds
) -> DataFrame:
    """Compute the page count, shard count and both boilerplate thresholds for each host."""
    page_sizes_df = html_df.groupBy("host", "page_id", "url").agg(
        F.expr("max(octet_length(html)) AS size")
    )
    n_pages = F.count("*")
    shards_by_size = F.ceil((F.sum("size") + 1) / thresholds.shard_bytes)
    return materialize(
        page_sizes_df.groupBy("host").agg(
            n_pages.alias("n_pages"),
            F.least(shards_by_size, F.ceil(n_pages / thresholds.shard_pages)).alias(
                "n_shards"
            ),
            F.greatest(
                F.lit(thresholds.pages), F.ceil(n_pages * thresholds.share)
            ).alias("common_pages"),
            F.greatest(
                F.lit(thresholds.article_pages),
                F.ceil(n_pages * thresholds.article_share),
            ).alias("article_pages"),
        )
    )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse HTML into compressed text blocks and deduplicate each batch, keeping row counts."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        compressed = []
        for html in batch["html"]:
            blocks = extract_text_blocks(html.as_py())
            lines = (f"{b.zone}{b.is_title:d}{b.text}\n" for b in blocks)
            compressed.append(compressor.compress("".join(lines).encode()))
        table = pa.table(batch.drop_columns("html"))
        table = table.append_column("blocks", pa.array(compressed, pa.binary()))
        groups = table.group_by(table.column_names, use_threads=False)
        deduplicated = groups.aggregate([([], "count_all")])
        yield from deduplicated.rename_columns({"count_all": "copies"}).to_batches()


def _decompress_blocks(shard: pa.Table) -> list[list[Block]]:
    texts = (
        zstandard.decompress(blob).decode() for blob in shard["blocks"].to_pylist()
    )
    return [
        [Block(line[2:], int(line[0]), line[1] == "1") for line in lines]
        for lines in (text.split("\n")[:-1] for text in texts)
    ]


def _build_token_stream(
    shard: pa.Table, pages: list[list[Block]]
) -> tuple[TokenStream, int]:
    """Return a shard's token stream and its distinct page count."""
    index_by_key: dict[tuple, int] = {}
    keys = zip(shard["page_id"].to_pylist(), shard["url"].to_pylist())
    page_indices = [index_by_key.setdefault(key, len(index_by_key)) for key in keys]
    block_to_page = np.repeat(page_indices, [len(blocks) for blocks in pages])
    return TokenStream.of(
        [block.text for blocks in pages for block in blocks], block_to_page
    ), len(index_by_key)


def _with_host_columns(shard: pa.Table, **columns: np.ndarray) -> pa.Table:
    first_row = np.zeros(len(columns["run"]), dtype=np.int64)
    return pa.table(
        {name: shard[name].take(first_row) for name in _HOST_COLUMNS} | columns
    )


def _listed(run_lists: pa.Table, column_name: str) -> np.ndarray:
    return np.array(
        [run for runs in run_lists[column_name].to_pylist() for run in runs],
        dtype=np.int64,
    )


def _find_repeated_runs(shard: pa.Table) -> pa.Table:
    stream, n_pages = _build_token_stream(shard, _decompress_blocks(shard))
    min_pages = -(
        -shard["common_pages"][0].as_py() * n_pages // shard["n_pages"][0].as_py()
    )
    return _with_host_columns(shard, run=stream.repeated_runs(min_pages))


def _count_runs(shard: pa.Table, run_lists: pa.Table) -> pa.Table:
    runs = counts = np.empty(0, dtype=np.int64)
    if len(shard) and len(run_lists):
        runs, counts = _build_token_stream(shard, _decompress_blocks(shard))[
            0
        ].pages_with(_listed(run_lists, "runs"))
    return _with_host_columns(shard, run=runs, n=counts)


def _remove_boilerplate(shard: pa.Table, run_lists: pa.Table) -> pa.Table:
    pages = _decompress_blocks(shard)
    if len(shard) and len(run_lists):
        stream = _build_token_stream(shard, pages)[0]
        token_masks = (
            stream.covered_by(_listed(run_lists, name))
            for name in ("runs", "article_runs")
        )
        block_masks = zip(
            *(np.split(mask, stream.bounds[1:-1]) for mask in token_masks)
        )
        pages = [_remove_repeated_words(blocks, block_masks) for blocks in pages]
    texts = [
        "\n\n".join(block.text for block in _select_article_blocks(blocks))
        for blocks in pages
    ]
    result = shard.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )
    return result.take(np.repeat(np.arange(len(shard)), shard["copies"].to_numpy()))


def _remove_repeated_words(blocks: list[Block], masks: Iterator[tuple]) -> list[Block]:
    """Remove masked words, dropping blocks that are mostly boilerplate and have few words left."""
    cleaned_blocks = []
    for block, (common_mask, article_mask) in zip(blocks, masks):
        is_repeated = article_mask if block.zone == ARTICLE else common_mask
        if not is_repeated.any():
            cleaned_blocks.append(block)
        elif is_repeated.mean() < 0.5 or (~is_repeated).sum() >= RUN_WORDS:
            cleaned_blocks.append(
                block._replace(
                    text=" ".join(compress(block.text.split(" "), ~is_repeated))
                )
            )
    return cleaned_blocks or blocks


def _select_article_blocks(blocks: list[Block]) -> list[Block]:
    """Filter a page's remaining blocks to the article content, where the markup identifies it."""
    for zone in (MAIN, ARTICLE):
        zone_blocks = [block for block in blocks if block.zone >= zone]
        has_title = any(block.is_title for block in zone_blocks)
        if has_title or 4 * _total_text_length(zone_blocks) >= _total_text_length(
            blocks
        ):
            blocks = [
                b for b in blocks if b.zone >= zone or (b.is_title and not has_title)
            ]
    return blocks


def _total_text_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)
