"""Tests for packing documents into sequences with power-of-two lengths."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from gridloom.llm.packing import decompose, pack
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    make_docs_df,
    random_text,
    make_jvm_df,
    with_conflicting_columns,
)


def test_chunks_match_binary_decomposition_of_token_count(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 2047,
        " a" * 2048,
        " a" * 2046,
        *(random_text(seed, 7 * seed) for seed in range(60)),
    ]
    chunks_by_doc = defaultdict(list)
    for row in pack(make_docs_df(spark, texts)).orderBy("start").collect():
        chunks_by_doc[row.doc_id].append(row)
    for doc_id, text in enumerate(texts):
        ids, chunks = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ], chunks_by_doc[doc_id]
        remainder_lengths = [2**bit for bit in reversed(range(11)) if len(ids) & 2**bit]
        assert [row.length for row in chunks] == [2048] * (
            len(ids) // 2048
        ) + remainder_lengths
        assert (
            np.frombuffer(b"".join(row.token_ids for row in chunks), "<u4").tolist()
            == ids
        )
        assert all(
            row.token_ids
            == np.array(ids[row.start : row.start + row.length], "<u4").tobytes()
            for row in chunks
        )
        assert {
            (row.doc_tokens, row.offset, row.length >> row.bucket) for row in chunks
        } == {(len(ids), 0, 1)}


def test_sequence_ids_are_contiguous_and_buckets_split_into_full_batches(spark):
    docs_df = make_docs_df(
        spark, [random_text(seed, seed) for seed in range(150)], partitions=5
    )
    rows = pack(docs_df, longest=64, batch_tokens=256).orderBy("sequence_id").collect()
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert rows == sorted(rows, key=lambda row: (-row.length, row.doc_id, row.start))
    sequence_counts = Counter((row.length, row.batch) for row in rows)
    for (length, batch), count in sequence_counts.items():
        assert count * length == 256 or (
            count * length < 256 and (length, batch + 1) not in sequence_counts
        )


def test_packs_duplicate_rows_and_null_ids(spark):
    rows = [(1, "one two", None), (1, "one two", None), (None, None, None)]
    packed_rows = pack(
        with_conflicting_columns(make_jvm_df(spark, rows, SCHEMA))
    ).collect()
    chunk_counts = Counter((row.doc_id, row.start, row.length) for row in packed_rows)
    assert chunk_counts == {(1, 0, 2): 2, (1, 2, 1): 2, (None, 0, 1): 1}
    assert len({row.sequence_id for row in packed_rows}) == 5


def test_empty_input(spark):
    assert pack(make_docs_df(spark, [])).collect() == []


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        decompose(make_docs_df(spark, ["a"]), longest=1000)
