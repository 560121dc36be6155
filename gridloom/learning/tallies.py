"""One k-means iteration: assign each row to a centroid and sum the rows per centroid."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridloom.kernels import arrays
from gridloom.operators.groups import map_groups

# Maps a matrix of vectors to each vector's centroid id and a row of integers to add to that centroid's totals.
Assignment = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_TOTALS_SCHEMA = "centre int, totals array<bigint>"


def _sum_by_centroid(
    centroid_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(centroid_ids, kind="stable")
    starts = arrays.find_run_starts(centroid_ids[order])
    return centroid_ids[order[starts]], np.add.reduceat(values[order], starts)


def aggregate_by_centroid(
    df: DataFrame, vector_col: str, assign: Assignment, shape: tuple[int, int]
) -> np.ndarray:
    """Return one row of totals per centroid. The sums are exact, so they do not depend on partitioning."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            centroid_ids, values = assign(arrays.matrix(batch[vector_col]))
            centroid_ids, sums = _sum_by_centroid(centroid_ids, values.astype(np.int64))
            totals[centroid_ids] += sums
        nonzero_ids = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            {
                "centre": nonzero_ids.astype(np.int32),
                "totals": arrays.to_list_column(totals[nonzero_ids]),
            }
        )

    def merge_partial_sums(partial_sums: pa.Table) -> dict:
        centroid_ids, sums = _sum_by_centroid(
            partial_sums["centre"].to_numpy(),
            arrays.matrix(partial_sums["totals"], shape[1]),
        )
        return {"centre": centroid_ids, "totals": arrays.to_list_column(sums)}

    partial_sums = (
        df.select(vector_col)
        .mapInArrow(sum_partition, _TOTALS_SCHEMA)
        .repartition("centre")
        .sortWithinPartitions("centre")
    )
    merged_sums = map_groups(
        partial_sums, "centre", merge_partial_sums, _TOTALS_SCHEMA
    ).toArrow()
    totals = np.zeros(shape, np.int64)
    totals[merged_sums["centre"].to_numpy()] = arrays.matrix(
        merged_sums["totals"], shape[1]
    )
    return totals
