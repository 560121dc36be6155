"""Uniform shuffle into exactly sized shards using a communication matrix (Gustedt, 2003).

The number of rows each partition sends to each shard is sampled from the multivariate hypergeometric
distribution, which matches a uniform random permutation. Each partition permutes its rows and assigns them to
shards according to those counts, then each shard permutes the rows it received. Executors run only Spark SQL;
the matrix has a bounded size and is sampled on the driver from the row counts.

Every row is assigned a position, including rows with null or duplicate keys. The result depends on the seed and
the keys but not on the input partitioning or order, except that rows with equal keys may swap positions. Rows
pass through unchanged regardless of their size or column names. Empty input produces no rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import ROWS_PER_STRIPE, column, hash_stripe, with_offset
from gridloom.workspace import materialise, materialise_with_count

MIN_PARTITIONS = 1024
MOST_MATRIX_CELLS = 2**20
NUMPY_POPULATION_LIMIT = 10**9


def sample_hypergeometric(
    rng: np.random.Generator, num_good: int, num_bad: int, num_draws: int
) -> int:
    """Sample one hypergeometric value by inversion, for any population size. Truncated tail mass is below 1e-50."""
    mean = num_draws * num_good // (num_good + num_bad)
    half_width = 8 * math.isqrt(num_draws) + 9
    support = np.arange(
        max(0, num_draws - num_bad, mean - half_width),
        min(num_draws, num_good, mean + half_width) + 1,
    )
    k = support[:-1].astype(float)
    pmf_ratios = (
        (num_good - k) * (num_draws - k) / ((k + 1) * (num_bad - num_draws + k + 1))
    )
    log_weights = np.append(0.0, np.cumsum(np.log(pmf_ratios)))
    weights = np.exp(log_weights - log_weights.max())
    return int(rng.choice(support, p=weights / weights.sum()))


def _sample_shard_counts(
    rng: np.random.Generator, capacities: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sample per-shard row counts for ``num_rows`` rows assigned to free slots uniformly at random."""
    if len(capacities) == 1:
        return np.array([num_rows])
    if capacities.sum() < NUMPY_POPULATION_LIMIT:
        return rng.multivariate_hypergeometric(capacities, num_rows)
    left, right = np.array_split(capacities, 2)
    num_left = sample_hypergeometric(rng, int(left.sum()), int(right.sum()), num_rows)
    return np.append(
        _sample_shard_counts(rng, left, num_left),
        _sample_shard_counts(rng, right, num_rows - num_left),
    )


def sample_communication_matrix(
    partition_sizes: Sequence[int], num_shards: int, seed: int
) -> np.ndarray:
    """Sample the partition-by-shard matrix of row counts. Any remainder adds one row to each of the first shards."""
    base_size, remainder = divmod(sum(partition_sizes), num_shards)
    capacities = base_size + (np.arange(num_shards) < remainder)
    rng = np.random.default_rng(seed % 2**64)
    matrix = np.zeros((len(partition_sizes), num_shards), np.int64)
    for shard_counts, size in zip(matrix, partition_sizes):
        shard_counts[:] = _sample_shard_counts(rng, capacities, size)
        capacities -= shard_counts
    return matrix


def _permute_within_groups(
    keys_df: DataFrame, group_col: str, output_col: str, salt: str, max_rows: int
) -> DataFrame:
    """Add each row's 0-based index in a random permutation of its group. A task holds at most one stripe of a group."""
    hashed_df = keys_df.withColumn("draw", F.xxhash64("ticket", F.lit(salt)))
    return with_offset(
        hashed_df,
        output_col,
        F.lit(1),
        [group_col],
        hash_stripe(F.col("draw"), max_rows),
        ["draw", "ticket"],
    )


def _assign_shards(keys_df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign each row a ``shard`` by permuting each partition and splitting it by its communication matrix counts."""
    sizes = dict(sorted(keys_df.groupBy("partition").count().collect()))
    ends = sample_communication_matrix(list(sizes.values()), num_shards, seed).cumsum(
        axis=1
    )
    matrix_json = json.dumps(
        [
            {"partition": partition, "ends": row}
            for partition, row in zip(sizes, ends.tolist())
        ]
    )
    matrix_rows = F.from_json(
        F.lit(matrix_json), "array<struct<partition: bigint, ends: array<bigint>>>"
    )
    matrix_df = keys_df.sparkSession.range(1, numPartitions=1).select(
        F.inline(matrix_rows)
    )

    df = _permute_within_groups(
        keys_df, "partition", "rank", "send", max(sizes.values(), default=0)
    )
    df = df.join(F.broadcast(matrix_df), "partition").withColumn("shard", F.lit(0))
    for step in (2**bit for bit in reversed(range((num_shards - 1).bit_length()))):
        df = df.withColumn(
            "shard",
            F.expr(f"shard + IF(get(ends, shard + {step - 1}) <= rank, {step}, 0)"),
        )
    return df.select("row_id", "ticket", "shard")


def shuffle_into_shards(
    df: DataFrame, num_shards: int, key_cols: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` (consecutive from 0 within each shard), replacing any columns with those names.

    Shard sizes differ by at most one, and every permutation is equally likely. Only narrow key rows are permuted,
    in stripes that fit in a task for any number of shards; full rows are shuffled once.
    """
    if not 1 <= num_shards <= MOST_MATRIX_CELLS:
        raise ValueError(f"shards must be from 1 to {MOST_MATRIX_CELLS}")
    df = df.drop("shard", "slot")
    indexed_df, row_count = materialise_with_count(
        df.select(
            F.struct(*map(column, df.columns)).alias("original"),
            F.xxhash64(F.lit(seed), *map(column, key_cols)).alias("key"),
            F.monotonically_increasing_id().alias("row_id"),
            F.spark_partition_id().alias("task"),
        )
    )
    occurrences_df = with_offset(
        indexed_df.drop("original"),
        "copy",
        F.lit(1),
        ["key"],
        F.col("task"),
        ["row_id"],
    )
    num_partitions = min(
        max(MIN_PARTITIONS, row_count // ROWS_PER_STRIPE),
        MOST_MATRIX_CELLS // num_shards,
    )
    keys_df = occurrences_df.select("row_id", F.struct("key", "copy").alias("ticket"))
    keys_df = materialise(
        keys_df.withColumn(
            "partition", F.pmod(F.xxhash64("ticket"), F.lit(num_partitions))
        )
    )

    slots_df = _permute_within_groups(
        materialise(_assign_shards(keys_df, num_shards, seed)),
        "shard",
        "slot",
        "receive",
        row_count,
    )
    return indexed_df.join(slots_df.hint("merge"), "row_id").select(
        "original.*", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
