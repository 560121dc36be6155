"""Tests for weighted source mixing using Sainte-Lague apportionment."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridloom.llm.mixing import plan_mix, assign_cyclic_weights
from gridloom.llm.queries import plan_training_mix
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_id,
    make_docs_df,
    random_text,
    make_jvm_df,
    uses_python_udf,
    with_conflicting_columns,
)

BLOCK, PER_SHARD = 16, 50
SOURCES = ["hot"] * 8 + ["", "B", "a", "a", "é", "\uffff", "🙂", "🙂", None, None]
RNG = random.Random(0)
ROWS = [
    (doc_id, random_text(doc_id, RNG.randint(0, 90)), RNG.choice(SOURCES))
    for doc_id in range(400)
]
ROWS += [(400, None, "a"), (401, "", "only empty")]


def make_mix_plan(docs_df, seed=0):
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    return plan_mix(
        docs_df,
        weights_df,
        1.5,
        2,
        block_size=BLOCK,
        blocks_per_shard=PER_SHARD,
        seed=seed,
    )


def totals(pairs):
    sums = Counter()
    for key, amount in pairs:
        sums[key] += amount
    return sums


@pytest.fixture(scope="module")
def mix(spark):
    return make_mix_plan(make_jvm_df(spark, ROWS, SCHEMA))


@pytest.fixture(scope="module")
def takings(mix):
    return collect_by_id(mix.takings())


def test_source_totals_are_within_one_block_of_capped_targets(mix, takings):
    sizes = totals((source, len(brute_force.words(text))) for _, text, source in ROWS)
    targets = brute_force.compute_source_targets(sizes)
    sampled_sizes = totals((row.source, row.taken) for row in takings.values())
    assert any(targets[source] == 2 * sizes[source] > 0 for source in sizes)
    for doc_id, text, source in ROWS:
        row = takings[doc_id]
        assert (row.size, row.source_size) == (
            len(brute_force.words(text)),
            sizes[source],
        )
        assert (
            row.target == pytest.approx(float(targets[source]))
            and 0 <= row.taken <= 2 * row.size
        )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= BLOCK for source in sizes
    )
    assert not uses_python_udf(mix.takings())


def test_block_allocation_and_shard_quotas_match_sainte_lague(mix, takings):
    targets = {row.source: row.target for row in takings.values()}
    sorted_targets = {
        source: targets[source]
        for source in sorted(targets, key=lambda source: (source is None, source))
    }
    expected = brute_force.allocate_sainte_lague(
        sorted_targets, round(sum(sorted_targets.values()) / BLOCK)
    )
    assert [row.source for row in mix.seats.orderBy("seat").collect()] == expected
    quotas = {(row.shard, row.source): row.blocks for row in mix.quotas().collect()}
    assert quotas == Counter(
        (block_index // PER_SHARD, source)
        for block_index, source in enumerate(expected)
    )


def test_excerpts_fill_allocated_blocks(mix):
    block_sizes = totals((row.seat, row.length) for row in mix.excerpts.collect())
    assert (
        sorted(block_sizes) == list(range(mix.seats.count()))
        and max(block_sizes.values()) == BLOCK
    )
    assert sum(size < BLOCK for size in block_sizes.values()) <= len(set(SOURCES))


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, takings):
    docs_df = make_jvm_df(spark, ROWS[::-1], SCHEMA, partitions=7)
    assert collect_by_id(make_mix_plan(docs_df).takings()) == takings
    assert collect_by_id(make_mix_plan(docs_df, seed=1).takings()) != takings


def test_skewed_sources_give_same_mix_without_broadcast_joins(
    spark, takings, no_broadcasts
):
    assert (
        collect_by_id(make_mix_plan(make_jvm_df(spark, ROWS, SCHEMA)).takings())
        == takings
    )


def test_custom_size_column_missing_weights_and_epoch_cap(spark):
    docs_df = make_docs_df(spark, EDGE_CASE_TEXTS).withColumn(
        "tokens", F.expr("nullif(doc_id, 3) * 10")
    )
    weight_rows = [("web", 1.0), ("web", 2.0), (None, None), ("absent", 9.0)]
    weights_df = make_jvm_df(spark, weight_rows, "source string, weight double")
    rows_by_id = collect_by_id(
        plan_mix(
            docs_df, weights_df, 10, most_epochs=1.5, size=F.col("tokens"), block_size=1
        ).takings()
    )
    assert {doc_id: row.taken for doc_id, row in rows_by_id.items() if row.taken} == {
        6: 90
    } and len(rows_by_id) == 9


def test_whole_documents_preserves_input_columns(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    rows = [
        (1, long_text, "a"),
        (1, long_text, "a"),
        (2, long_text, None),
        (3, None, "a"),
        (None, "x", "a"),
    ]
    docs_df = with_conflicting_columns(make_jvm_df(spark, rows, SCHEMA))
    mixed_df = plan_training_mix(docs_df).whole_documents(docs_df)
    assert (
        mixed_df.columns == docs_df.columns
        and sorted(mixed_df.collect()) == docs_df.collect()[:3]
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input(spark, texts):
    word_counts_df = plan_training_mix(make_docs_df(spark, texts)).takings()
    assert [(row.target, row.taken) for row in word_counts_df.collect()] == [
        (0, 0)
    ] * len(texts)
