"""Tests for the built-in queries, run against the sample tables."""

import base64
import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from gridloom.llm import plain_sql, queries
from gridloom.llm.mixing import BLOCK_SIZE
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id

REFERENCE_SQL = {
    queries.quality_verdicts: plain_sql.QUALITY_RULES_SQL,
    queries.exact_copies: plain_sql.EXACT_DEDUP_SQL,
    queries.near_copies: plain_sql.NEAR_DEDUP_SQL,
}
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}


@pytest.fixture(scope="module")
def documents(sample):
    return pq.read_table(f"{sample.folder}/documents.parquet")


@pytest.fixture(scope="module")
def texts(documents):
    return {row["doc_id"]: row["text"] or "" for row in documents.to_pylist()}


@pytest.fixture(scope="module")
def ids(texts, tokenizer):
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql(spark, sample, documents, query):
    expected = (
        duckdb.connect().register("documents", documents).sql(REFERENCE_SQL[query])
    )
    result_df = query(spark, sample.folder)
    assert result_df.columns == expected.columns and sorted(
        map(tuple, result_df.collect())
    ) == sorted(expected.fetchall())


def test_archived_pages(spark, sample):
    rows_by_id = collect_by_id(queries.archived_pages(spark, sample.folder), "page_id")
    for page in pq.read_table(f"{sample.folder}/pages.parquet").to_pylist():
        payload = (page["html"] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows_by_id.pop(page["page_id"])[1:3] == (len(payload), digest)
    assert not rows_by_id


def test_line_token_counts(spark, sample, ids):
    totals_df = (
        queries.line_token_counts(spark, sample.folder).groupBy("doc_id").sum("tokens")
    )
    assert dict(totals_df.collect()) == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }


def test_packed_sequences(spark, sample, ids):
    sequences = queries.packed_sequences(spark, sample.folder).collect()
    for row in sequences:
        assert row.ids_crc32 == zlib.crc32(
            np.array([*ids[row.doc_id], 1][row.start : row.start + row.length], "<u4")
        )
    assert sum(row.length for row in sequences) == sum(
        len(token_ids) + 1 for token_ids in ids.values()
    )


def test_mix_word_counts(spark, sample, documents):
    sizes, sampled_sizes = Counter(), Counter()
    for row in documents.to_pylist():
        sizes[row["source"]] += len(brute_force.words(row["text"]))
    for row in queries.mix_word_counts(spark, sample.folder).collect():
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= BLOCK_SIZE
        for source, target in brute_force.compute_source_targets(sizes).items()
    )


def test_shuffled_shards(spark, sample, texts):
    rows_by_id = collect_by_id(queries.shuffled_shards(spark, sample.folder))
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    }
    assert {doc_id: row[1:4] for doc_id, row in rows_by_id.items()} == expected
    assert sorted((row.slot, row.shard) for row in rows_by_id.values()) == [
        divmod(n, 8) for n in range(len(texts))
    ]


def test_document_licences(spark, sample, texts):
    rows_by_id = collect_by_id(queries.document_licences(spark, sample.folder))
    for doc_id, text in texts.items():
        declared_licences = {
            NOTICES[line] for line in text.split("\n") if line in NOTICES
        }
        assert declared_licences <= set(rows_by_id[doc_id].licences)
        assert not rows_by_id[doc_id].licences or "icense" in text or "reserved" in text
    assert any(row.licences for row in rows_by_id.values())
