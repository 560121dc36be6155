"""Tests for the encoder and per-section token counts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridloom.llm.token_counts import (
    SECTIONS_SCHEMA,
    count_field_tokens,
    count_section_tokens,
)
from gridloom.llm.tokenizer import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    make_docs_df,
    random_text,
    make_jvm_df,
    with_conflicting_columns,
)

ANCHORS = {
    "first": lambda start, end: start,
    "middle": lambda start, end: (start + end - 1) // 2,
    "last": lambda start, end: end - 1,
}


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark)


def expected_rows(tokenizer, doc_id, text, sections, rule):
    spans = tokenizer.encode(text or "", add_special_tokens=False).offsets
    anchors = [ANCHORS[rule](*span) for span in spans]
    assigned_tokens = set()
    for section_index, (name, start, stop) in enumerate(sections):
        start = min(max(start or 0, 0), len(text or ""))
        stop = (
            len(text or "") if stop is None else min(max(stop, start), len(text or ""))
        )
        section_tokens = {
            token_index
            for token_index, anchor in enumerate(anchors)
            if start <= anchor < stop
        }
        crossing_count = sum(
            max(a, start) < min(b, stop) and (a < start or b > stop) for a, b in spans
        )
        assigned_tokens |= section_tokens
        yield doc_id, section_index, name, start, stop, len(
            section_tokens
        ), crossing_count, len(spans)
    if len(assigned_tokens) < len(spans) or not sections:
        yield doc_id, None, None, None, None, len(spans) - len(
            assigned_tokens
        ), None, len(spans)


def get_line_sections(text):
    starts = [
        0,
        *(
            offset + 1
            for offset, character in enumerate(text or "")
            if character == "\n"
        ),
    ]
    return [
        ("line", start, stop)
        for start, stop in zip(starts, [*starts[1:], None])
        if start < len(text or "")
    ]


def assert_same(result_df, expected):
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


@settings(deadline=None)
@given(
    st.text(st.sampled_from("ab'stß東🙂1 \n\t\u00a0\u0085\x1c."))
    | st.text(st.characters(max_codepoint=0x7FF))
)
def test_fast_path_matches_tokenizer_ids_and_spans(encoder, tokenizer, text):
    expected = tokenizer.encode(text, add_special_tokens=False)
    _, starts, ends = encoder.spans(pa.array([text]))
    assert (
        encoder.ids(text).tolist() == expected.ids
        and list(zip(starts, ends)) == expected.offsets
    )


def test_long_whitespace_run_is_encoded_without_splitting(encoder, tokenizer):
    text = " " * 1_100_000 + "end"
    assert np.array_equal(
        encoder.ids(text), tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_line_token_counts_for_edge_case_and_duplicate_rows(spark, tokenizer):
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS[:-1], random_text(1, 500)])
    ]
    rows += [rows[-1], (None, "no\nid", None)]
    expected = [
        row
        for i, text, _ in rows
        for row in expected_rows(tokenizer, i, text, get_line_sections(text), "middle")
    ]
    assert_same(
        count_section_tokens(
            with_conflicting_columns(make_jvm_df(spark, rows, SCHEMA))
        ),
        expected,
    )


def test_section_counts_sum_to_total_for_long_text(spark, tokenizer):
    total = len(tokenizer.encode(EDGE_CASE_TEXTS[-1], add_special_tokens=False))
    counts_df = count_section_tokens(
        make_docs_df(spark, EDGE_CASE_TEXTS[-1:] * 4, partitions=1)
    )
    assert counts_df.agg(
        F.sum("tokens"), F.min("doc_tokens"), F.count("*")
    ).first() == (4 * total, total, 4 * 5000)


@pytest.mark.parametrize(
    ("rule", "file"),
    [
        *((rule, "byte_bpe_50k.json") for rule in ANCHORS),
        ("first", "word_bpe_49k.json"),
    ],
)
def test_arbitrary_sections_with_each_attribution_rule(spark, rule, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rng = random.Random(1)
    boundaries = [None, *range(-3, 70)]
    rows = [
        (
            doc_id,
            text,
            [
                (f"part{n}", rng.choice(boundaries), rng.choice(boundaries))
                for n in range(doc_id % 5)
            ],
        )
        for doc_id, text in enumerate(EDGE_CASE_TEXTS[:-1] * 8)
    ]
    docs_df = make_jvm_df(
        spark,
        [*rows, (-1, "no sections", None)],
        f"doc_id long, text string, parts {SECTIONS_SCHEMA}",
    )
    tokenizer = Tokenizer.from_file(path)
    expected = [
        row
        for input_row in [*rows, (-1, "no sections", [])]
        for row in expected_rows(tokenizer, *input_row, rule)
    ]
    assert_same(count_section_tokens(docs_df, F.col("parts"), rule, path), expected)


def test_token_spanning_two_fields_is_counted_once(spark):
    docs_df = make_jvm_df(
        spark,
        [(1, "the inter", None, "national court")],
        "doc_id long, a string, b string, c string",
    )
    for rule, expected_counts in (("first", [2, 0, 1]), ("last", [1, 0, 2])):
        rows = (
            count_field_tokens(docs_df, ["a", "b", "c"], separator="", rule=rule)
            .orderBy("section")
            .collect()
        )
        assert [(row.name, row.tokens, row.crossing_tokens) for row in rows] == list(
            zip("abc", expected_counts, [1, 0, 1])
        )


def test_empty_input(spark):
    assert count_section_tokens(make_docs_df(spark, [])).collect() == []
