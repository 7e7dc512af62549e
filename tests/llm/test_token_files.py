"""Token files round-trip the tokenizer's output exactly."""

from __future__ import annotations

import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import sort_rows, make_edge_case_rows
from zonalis.llm import tokenizing, varbyte
from zonalis.llm.queries import tokenizer_file
from zonalis.llm.token_files import read_token_files, write_token_files

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　 ab1.'sé€😀",
    "  ",
    "'re",
    "<|endoftext|>",
]


def load_reference_tokenizer(path: str | Path) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return tokenizer


@given(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1)))
def test_varbyte_round_trips_uint32_values(values):
    control, data = varbyte.encode(np.array(values, dtype=np.uint32))
    assert varbyte.decode(control, data, len(values)).tolist() == values


def test_varbyte_stores_control_and_data_bytes_separately():
    control, data = varbyte.encode(np.array([1, 256, 65536, 2**24, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255, 0, 0, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2_000)
    path = Path(tokenizer_file()).with_name(name)
    encoder = tokenizing.Encoder(path.read_text("utf-8"))
    reference = load_reference_tokenizer(path)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == expected

    assert_matches_reference()


def test_files_contain_all_rows_in_doc_id_order(odd_docs, folder):
    write_token_files(odd_docs, folder, tokenizer_file())
    Path(folder, "tokens-000000-lost.bin").write_bytes(b"left by a lost task")
    actual = read_token_files(odd_docs.sparkSession, folder).orderBy("start").collect()

    reference = load_reference_tokenizer(tokenizer_file())
    expected = [
        (doc_id, [*reference.encode(text or "").ids, 2])
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert sort_rows((row.doc_id, row.token_ids) for row in actual) == sort_rows(
        expected
    )
    ids = [row.doc_id for row in actual]
    assert ids == [*sorted(doc_id for doc_id in ids if doc_id is not None), None, None]
    assert [row.start for row in actual[1:]] == list(
        accumulate(row.n_tokens for row in actual[:-1])
    )
    assert all(
        row.ids_crc32 == zlib.crc32(np.array(row.token_ids, "<u4")) for row in actual
    )

    counts = np.bincount(
        [token for row in actual for token in row.token_ids], minlength=50_257
    )
    assert (
        np.diff(counts[np.fromfile(Path(folder, "ids_by_rank.u32"), "<u4")]) <= 0
    ).all()
    assert (
        sum(path.stat().st_size for path in Path(folder).glob("*.bin"))
        < 1.3 * counts.sum()
    )


def test_token_offsets_are_contiguous_across_files(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.range(300).selectExpr(
        "299 - id AS doc_id", "repeat(' a', int(id % 5)) AS text"
    )
    write_token_files(docs, folder, tokenizer_file())
    actual = (
        read_token_files(session, folder, with_ids=False).orderBy("doc_id").collect()
    )
    assert len(list(Path(folder).glob("*.bin"))) > 4
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_invalid_utf8_is_read_as_replacement_characters(spark, folder):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    write_token_files(docs, folder, tokenizer_file())
    expected = load_reference_tokenizer(tokenizer_file()).encode("a\ufffd").ids
    assert read_token_files(spark, folder).first().token_ids == [*expected, 2]


def test_empty_input_reads_back_no_rows(no_docs, folder):
    write_token_files(no_docs, folder, tokenizer_file())
    assert read_token_files(no_docs.sparkSession, folder).collect() == []
