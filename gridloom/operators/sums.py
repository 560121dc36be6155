"""Vector sum and mean aggregations by group.

Spark has no element-wise array aggregate, and 64 separate aggregates take twice as long as numpy.
Each task therefore pre-aggregates its partition, reducing even the largest group to one row per
partition. Spark then shuffles and merges these partial sums.

Sums are fixed-point integers. Doubles represent them exactly for up to 500 billion rows, in any summation order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.constants import BAND_COUNT, FIXED_POINT_SCALE
from gridloom.kernels import arrays

# Vector count, sum of squared norms, and per-band sums.
SUM_COLUMNS = ["count", "energy", "sums"]


def _to_summand_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's count, energy and 64 band sums as a single matrix."""
    if "sums" in batch.column_names:
        return np.column_stack(
            [batch["count"], batch["energy"], arrays.matrix(batch["sums"])]
        )
    vectors = arrays.to_fixed_point(arrays.matrix(batch["bands"]))
    summands = np.column_stack(
        [np.ones(len(vectors)), arrays.row_dot_products(vectors, vectors), vectors]
    )
    return (
        summands * batch["weight"].to_numpy()[:, None]
        if "weight" in batch.column_names
        else summands
    )


def compute_partial_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and ``SUM_COLUMNS`` for each group within each partition. Keys must not be null.

    Input rows hold either existing partial sums, or complete ``bands`` with an optional ``weight``.
    """

    def build_batch(group_keys: pa.RecordBatch, totals: np.ndarray) -> pa.RecordBatch:
        sums = (
            totals[:, 0].astype(np.int64),
            totals[:, 1],
            arrays.to_list_column(totals[:, 2:]),
        )
        return pa.record_batch(
            [*group_keys.columns, *sums], names=[*keys, *SUM_COLUMNS]
        )

    def sum_sorted_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_key, pending_total = [], []
        for batch in batches:
            group_keys = pa.concat_batches([*pending_key, batch.select(keys)])
            key_changed = [
                arrays.is_run_start(key.to_numpy(zero_copy_only=False))
                for key in group_keys.columns
            ]
            group_starts = np.flatnonzero(np.any(key_changed, axis=0))
            totals = np.add.reduceat(
                np.vstack([*pending_total, _to_summand_matrix(batch)]), group_starts
            )
            yield build_batch(group_keys.take(group_starts[:-1]), totals[:-1])
            pending_key = [group_keys.take(group_starts[-1:])]
            pending_total = [totals[-1:]]
        yield from map(build_batch, pending_key, pending_total)

    summands = df.select(
        *keys,
        *(name for name in ("bands", "weight", *SUM_COLUMNS) if name in df.columns),
    )
    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in summands.dtypes[: len(keys)]
    )
    schema = f"{key_schema}, count long, energy double, sums array<double>"
    return summands.sortWithinPartitions(*keys).mapInArrow(sum_sorted_groups, schema)


def compute_vector_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and ``SUM_COLUMNS`` for each group. Accepts the same input as :func:`compute_partial_sums`."""
    zero_sql = f"array_repeat(0D, {BAND_COUNT})"
    merge_sql = "(total, more) -> zip_with(total, more, (a, b) -> a + b)"
    return (
        compute_partial_sums(df, keys)
        .repartition(*keys)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            F.sum("energy").alias("energy"),
            F.expr(f"aggregate(collect_list(sums), {zero_sql}, {merge_sql}) AS sums"),
        )
    )


def compute_vector_means(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``count``, ``mean_vector`` and ``spread`` (mean squared distance from the mean vector)."""
    mean_energy = f"energy / count / {FIXED_POINT_SCALE**2}D"
    return compute_vector_sums(df, keys).selectExpr(
        *keys,
        "count",
        f"transform(sums, total -> total / (count * {FIXED_POINT_SCALE}D)) AS mean_vector",
        f"if(count = 1, 0, greatest(aggregate(mean_vector, {mean_energy}, (rest, x) -> rest - x * x), 0)) AS spread",
    )
