"""Skew-tolerant deduplication, ranking and batch processing of grouped rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.kernels import arrays
from gridloom.workspace import materialise, materialise_with_count, slots

ROWS_PER_RANKING_TASK = 1_000_000
ROWS_PER_CALL = 16_384

# Maps an Arrow table to a dict of output columns, keyed by column name.
GroupFunction = Callable[[pa.Table], dict]


def latest(rows: DataFrame, key: Sequence[str], timestamp_col: str) -> DataFrame:
    """Return the latest row per key by ``timestamp_col``. Tied rows must be exact duplicates.

    Uses an aggregate so that map-side partial aggregation reduces hot keys before the shuffle.
    """
    latest_values = (
        F.expr(f"max_by(`{name}`, {timestamp_col}) AS `{name}`")
        for name in rows.columns
        if name not in key
    )
    return rows.groupBy(*key).agg(*latest_values)


def deduplicate_by_id(rows: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by numeric ID. Rows sharing an ID must be identical.

    Spark shuffles every streaming row before dropping duplicates, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col].to_numpy(), return_index=True)[1])

    return (
        rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates([id_col])
        if rows.isStreaming
        else rows.distinct()
    )


def top_n_per_group(
    df: DataFrame,
    n: int,
    name: str,
    group_cols: list[str],
    order_by: list[Column | str],
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.where(f"{name} <= {n}")


def with_rank(
    df: DataFrame, name: str, group_cols: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Add a 1-based row number within each group, without sending a large group to a single task.

    Large inputs are range-partitioned by group and sort order. Each partition is numbered independently,
    then offset by the group's row count in the preceding partitions.
    """
    rows, row_count = materialise_with_count(df)
    if row_count <= ROWS_PER_RANKING_TASK:
        return rows.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(*group_cols).orderBy(*order_by))
            .cast("bigint"),
        )

    num_partitions = max(row_count // ROWS_PER_RANKING_TASK + 1, slots(df.sparkSession))
    partitioned = rows.repartitionByRange(num_partitions, *group_cols, *order_by)
    sliced = materialise(
        partitioned.withColumn(
            "slice", F.struct(F.spark_partition_id().alias("number"), *group_cols)
        )
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*(f"slice.{key}" for key in group_cols)).orderBy(
            "slice.number"
        )
    )
    offsets = (
        sliced.groupBy("slice")
        .count()
        .select("slice", (running_count - F.col("count")).alias(name))
    )
    local_rank = F.row_number().over(Window.partitionBy("slice").orderBy(*order_by))
    return (
        sliced.join(offsets, "slice")
        .withColumn(name, F.col(name) + local_rank)
        .drop("slice")
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, weight: str | None
) -> Iterator[pa.Table]:
    """Rebatch sorted input into tables of about ``ROWS_PER_CALL`` (optionally weighted) rows, never splitting a group."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch])
        group_starts = arrays.find_run_starts(rows[key].to_numpy())
        weighted_offsets = (
            np.append(0, np.cumsum(rows[weight].to_numpy()))[group_starts]
            if weight
            else group_starts
        )
        boundaries = group_starts[
            arrays.find_run_starts(weighted_offsets // ROWS_PER_CALL)
        ]
        for start, stop in pairwise(boundaries):
            yield rows[start:stop]
        pending = rows[boundaries[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def map_groups(
    rows: DataFrame,
    key: str,
    func: GroupFunction,
    schema: str,
    weight: str | None = None,
) -> DataFrame:
    """Apply a function to complete groups of bounded size, batching small groups together.

    ``applyInArrow`` makes one Python call per group, and on sparse data that overhead far exceeds the
    cost of the computation.

    Args:
        rows: Input, partitioned and sorted so that each group's rows are contiguous.
        key: Numeric grouping column.
        func: Called with one or more groups, in the order of ``rows``.
        schema: DDL output schema. The columns returned by ``func`` are cast to these types.
        weight: Optional column giving the number of rows each row counts as when sizing batches.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _rebatch_by_group(batches, key, weight):
            yield from pa.table(func(groups), arrow_schema).to_batches()

    return rows.mapInArrow(process_partition, schema)


def pages(df: DataFrame, key: str, size: int) -> Iterator[pa.Table]:
    """Paginate a DataFrame by a unique key, yielding ordered Arrow tables of at most ``size`` rows.

    This lets a typically small table, such as a model's classes, be sent to tasks as a matrix without
    assuming that it fits in memory. An empty DataFrame yields no pages.
    """
    remaining = df
    while True:
        page = remaining.orderBy(key).limit(size).toArrow()
        if page.num_rows:
            yield page
        if page.num_rows < size:
            return
        remaining = df.where(F.col(key) > page[key][-1].as_py())
