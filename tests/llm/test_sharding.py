"""Tests for uniformly shuffling rows into shards."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridloom.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_id,
    make_docs_df,
    make_jvm_df,
    uses_python_udf,
    with_conflicting_columns,
)


def assert_exact_shards(rows, num_shards):
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(position, num_shards) for position in range(len(rows))
    ]


@pytest.mark.parametrize(
    "sizes", [[], [1], [0, 5, 1000, 3], [7 * 10**9, 5, 3 * 10**10]]
)
def test_communication_matrix_has_exact_marginals(sizes):
    matrix = sample_communication_matrix(sizes, 7, seed=-1)
    assert (
        matrix.sum(axis=1).tolist() == sizes
        and np.ptp(matrix.sum(axis=0)) <= 1
        and (matrix >= 0).all()
    )


def test_samples_follow_hypergeometric_distribution():
    rng, trials = np.random.default_rng(0), 4000
    observed = Counter(sample_hypergeometric(rng, 6, 9, 5) for _ in range(trials))
    for successes in range(6):
        probability = (
            math.comb(6, successes) * math.comb(9, 5 - successes) / math.comb(15, 5)
        )
        assert abs(observed[successes] - trials * probability) < 4 * math.sqrt(
            trials * probability
        )
    large_samples = [
        sample_hypergeometric(rng, 10**10, 3 * 10**10, 40_000) for _ in range(400)
    ]
    assert np.mean(large_samples) == pytest.approx(10_000, abs=20) and np.var(
        large_samples
    ) == pytest.approx(7500, rel=0.25)


def test_shuffle_is_balanced_uniform_and_deterministic(spark):
    def run_shuffle(num_partitions, seed):
        return shuffle_into_shards(
            spark.range(20_003, numPartitions=num_partitions).toDF("doc_id"),
            5,
            seed=seed,
        )

    result_df = run_shuffle(2, seed=0)
    rows_by_id = collect_by_id(result_df)
    assert_exact_shards(rows_by_id.values(), 5)
    cell_counts = Counter(
        (row.doc_id * 4 // 20_003, row.shard, row.slot * 5 // 4001)
        for row in rows_by_id.values()
    )
    assert (
        40 < sum((count - 200) ** 2 / 200 for count in cell_counts.values()) < 120
        and len(cell_counts) == 100
    )
    assert (
        collect_by_id(run_shuffle(7, seed=0))
        == rows_by_id
        != collect_by_id(run_shuffle(2, seed=1))
    )
    assert not uses_python_udf(result_df)


def test_high_shard_count_with_single_partition_matrix(spark, monkeypatch):
    monkeypatch.setattr("gridloom.llm.sharding.MOST_MATRIX_CELLS", 100)
    rows_by_id = collect_by_id(
        shuffle_into_shards(spark.range(5003).toDF("doc_id"), 100)
    )
    assert len(rows_by_id) == 5003
    assert_exact_shards(rows_by_id.values(), 100)


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(7, "copy", "a")] * 60 + [(None, None, None)] * 30
    docs_df = with_conflicting_columns(make_jvm_df(spark, rows, SCHEMA))
    result_df = shuffle_into_shards(
        with_conflicting_columns(docs_df, ["shard", "slot"]), 8
    )
    sharded_rows = result_df.collect()
    assert result_df.columns == [*docs_df.columns, "shard", "slot"] and Counter(
        row[:3] for row in sharded_rows
    ) == Counter(rows)
    assert_exact_shards(sharded_rows, 8)

    write_shards(result_df.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(13))


@pytest.mark.parametrize(("count", "shards"), [(0, 8), (3, 8), (3, 1)])
def test_few_rows_or_one_shard(spark, count, shards):
    sharded_rows = shuffle_into_shards(
        make_docs_df(spark, ["a"] * count), shards
    ).collect()
    assert len(sharded_rows) == count
    assert_exact_shards(sharded_rows, shards)
