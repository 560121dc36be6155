"""Tests for exact deduplication."""

from collections import defaultdict

import pytest

from gridloom.llm.exact_dedup import (
    FIRST_DIGIT_BYTES,
    find_duplicate_groups,
    drop_exact_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_id,
    make_docs_df,
    random_text,
    make_jvm_df,
    with_conflicting_columns,
)


def assert_groups(result, texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[brute_force.normalise_whitespace(text)].append(doc_id)
    expected = {
        doc_id: (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    }
    assert {
        doc_id: tuple(row) for doc_id, row in collect_by_id(result).items()
    } == expected


def test_groups_by_full_normalised_text(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    prefix = "x" * FIRST_DIGIT_BYTES
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text + "!",
        long_text.replace(" ", "\t \n"),
        long_text.upper(),
        " one",
        "one ",
        "one\r\n",
    ]
    texts += [prefix, prefix, prefix + "y", prefix[1:], *[random_text(1, 300)] * 40]
    assert_groups(find_duplicate_groups(make_docs_df(spark, texts)), texts)


def test_radix_digits_can_split_multibyte_characters(spark):
    texts = ["é", "è", "éa", "éa", "éab", "🙂", "🙃", "🙂", "a\x00", "a", "a\x00\x00"]
    assert_groups(
        find_duplicate_groups(
            make_docs_df(spark, texts), first_digit_bytes=1, growth=1
        ),
        texts,
    )


def test_drops_duplicates_and_leaves_retained_rows_unchanged(spark):
    rows = [
        (-5, "a  b", None),
        (-5, "a  b", None),
        (3, "a b", "web"),
        (4, "c", "web"),
        (None, "d", "web"),
    ]
    docs = with_conflicting_columns(make_jvm_df(spark, rows, SCHEMA))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(deduplicated.collect()) == [docs.collect()[0], docs.collect()[3]]


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(make_docs_df(spark, [])).collect() == []


def test_rejects_zero_first_digit_bytes(spark):
    with pytest.raises(ValueError):
        find_duplicate_groups(make_docs_df(spark, ["a"]), first_digit_bytes=0)
