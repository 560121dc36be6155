"""Generate candidate pairs in size-banded tiles, using only bitmap popcounts.

Set size bands grow by a factor of 1 / t, so the smaller set of a pair is in the same band as the larger or in the
one below. Each (passage, band) has a comparison grid: its rows are the sets that can be the smaller of a pair, and
its columns those that can be the larger. Grids are split into tiles of bounded size, each one vectorised NumPy pass.

Sets in the same connected component do not need to be compared. A grid's largest component (the ``crowd``
column) gets dedicated tile rows and columns, and the tiles that would compare it with itself are skipped. This
keeps the cost linear for a very large cluster of near-duplicates.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.kernels.arrays import offsets_within_runs, find_run_starts
from gridloom.kernels.lattice import label_connected_components
from gridloom.operators.groups import map_groups
from gridloom.operators.joins import JoinSide

TILE_SIDE = 768
WORDS_PER_STEP = 2**16
MIN_BAND_GROWTH = 1.05

CANDIDATE_SCHEMA = "smaller bigint, larger bigint, bound double, withheld boolean"


def _build_postings(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit one posting for each grid in which a set is a column. ``is_row`` marks whether it is also a row there."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    growth = max(float(1 / threshold), MIN_BAND_GROWTH)
    min_size = f"({numerator} * size + {denominator - 1}) DIV {denominator}"
    max_size = f"least(size, {numerator + denominator} * rest DIV {numerator} - size)"

    def band_expr(size: str) -> str:
        return f"floor(log({growth}D, {size}))"

    return (
        signatures.selectExpr("doc_id", "component", "size", "bitmap", "inline(prefix)")
        .withColumn(
            "band",
            F.expr(f"explode(sequence({band_expr(min_size)}, {band_expr(max_size)}))"),
        )
        .withColumn(
            "is_row", F.expr(f"{max_size} = size AND band = {band_expr('size')}")
        )
    )


def _plan_grids(postings: DataFrame, tile_height: int, tile_width: int) -> DataFrame:
    """For each multi-component grid, return its largest component and the tile counts for it and for the rest."""
    component_counts = postings.groupBy("passage", "band", "component").agg(
        F.expr("count(1) AS across"), F.expr("count_if(is_row) AS down")
    )
    grids = component_counts.groupBy("passage", "band").agg(
        F.expr("max(struct(across, down, component)) AS crowd"),
        F.expr("sum(across) AS across"),
        F.expr("sum(down) AS down"),
    )
    # Do not split a grid that fits in a single tile.
    split_condition = (
        f"(down > {tile_height} OR across > {tile_width}) AND crowd.across > 1"
    )
    return (
        grids.where("down > 0 AND across > crowd.across")
        .withColumn("crowd", F.expr(f"IF({split_condition}, crowd, NULL)"))
        .selectExpr(
            "passage",
            "band",
            "crowd.component AS crowd",
            f"ceil((down - coalesce(crowd.down, 0)) / {tile_height}) AS other_rows",
            f"ceil((across - coalesce(crowd.across, 0)) / {tile_width}) AS other_columns",
            f"ceil(coalesce(crowd.down, 0) / {tile_height}) AS crowd_rows",
            f"ceil(coalesce(crowd.across, 0) / {tile_width}) AS crowd_columns",
        )
    )


def _places(first_row_only: bool) -> Column:
    """Replicate a posting across its row of tiles as a row, and across its column of tiles as a column."""

    def assigned_index_expr(axis: str) -> str:
        hash_expr = "xxhash64(doc_id, passage)"
        return f"IF(component = crowd, other_{axis} + pmod({hash_expr}, crowd_{axis}), pmod({hash_expr}, other_{axis}))"

    def target_indices_expr(axis: str) -> str:
        count = f"other_{axis} + IF(component = crowd, 0, crowd_{axis})"
        last_index = "0L" if first_row_only and axis == "rows" else f"{count} - 1"
        return f"IF({count} > 0, sequence(0L, {last_index}), array())"

    row_condition = (
        f"is_row AND {assigned_index_expr('rows')} = 0" if first_row_only else "is_row"
    )
    as_row = f"struct(xxhash64(passage, band, {assigned_index_expr('rows')}, other) AS tile, true AS as_row)"
    as_column = f"struct(xxhash64(passage, band, other, {assigned_index_expr('columns')}) AS tile, false AS as_row)"
    return F.expr(f"""inline(concat(
            IF({row_condition}, transform({target_indices_expr("columns")}, other -> {as_row}), array()),
            transform({target_indices_expr("rows")}, other -> {as_column})))""")


def _fold_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold each bitmap to the length of the shortest and stack them as the rows of a matrix."""
    min_length = min(map(len, bitmaps))

    def fold(bitmap: bytes) -> bytes:
        return np.bitwise_xor.reduce(
            np.frombuffer(bitmap, np.uint8).reshape(-1, min_length)
        ).tobytes()

    buffer = b"".join(
        bitmap if len(bitmap) == min_length else fold(bitmap) for bitmap in bitmaps
    )
    return np.frombuffer(buffer, np.uint64).reshape(len(bitmaps), -1)


def _hamming_distances(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    chunk_size = max(1, WORDS_PER_STEP // bitmaps.shape[1])
    chunks = (
        slice(start, start + chunk_size) for start in range(0, len(left), chunk_size)
    )
    return np.concatenate(
        [
            np.bitwise_count(bitmaps[left[chunk]] ^ bitmaps[right[chunk]]).sum(
                1, np.int64
            )
            for chunk in chunks
        ]
    )


def _filter_pairs_by_bound(
    tile: dict, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and similarity upper bounds of a tile's unconnected pairs that may reach the threshold."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    ids, components, sizes, suffix_sizes = (
        tile[name] for name in ("doc_id", "component", "size", "rest")
    )
    rows = np.flatnonzero(tile["as_row"])[:, None]
    columns = np.flatnonzero(~tile["as_row"])
    is_ordered = (sizes[rows] < sizes[columns]) | (sizes[rows] == sizes[columns]) & (
        ids[rows] < ids[columns]
    )
    passes_positional_filter = (numerator + denominator) * np.minimum(
        suffix_sizes[rows], suffix_sizes[columns]
    ) >= numerator * (sizes[rows] + sizes[columns])
    pair_rows, pair_columns = np.nonzero(
        is_ordered
        & passes_positional_filter
        & (components[rows] != components[columns])
    )
    smaller = rows[pair_rows, 0]
    larger = columns[pair_columns]
    if not len(smaller):
        return smaller, larger, np.empty(0)
    total_size = sizes[smaller] + sizes[larger]
    max_overlap = (
        total_size - _hamming_distances(_fold_bitmaps(tile["bitmap"]), smaller, larger)
    ) // 2
    is_candidate = denominator * max_overlap >= numerator * (total_size - max_overlap)
    return (
        smaller[is_candidate],
        larger[is_candidate],
        max_overlap[is_candidate] / (total_size - max_overlap)[is_candidate],
    )


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal set of edges with the same connected components as the input edges."""
    nodes, endpoints = np.unique([src, dst], return_inverse=True)
    roots = nodes[label_connected_components(len(nodes), *endpoints.reshape(2, -1))]
    return roots[roots != nodes], nodes[roots != nodes]


def _select_top_pairs(rows: pa.Table, threshold: Fraction, quota: int | None) -> dict:
    """Return ``CANDIDATE_SCHEMA`` columns for a batch of tiles.

    Each tile keeps at most ``quota`` pairs for each component other than the grid's ``crowd``.
    """
    columns = {name: rows[name].to_numpy() for name in rows.column_names}
    results = []
    for start, stop in pairwise([*find_run_starts(columns["tile"]), len(rows)]):
        tile = {name: values[start:stop] for name, values in columns.items()}
        smaller, larger, bounds = _filter_pairs_by_bound(tile, threshold)
        selected = np.ones(len(bounds), bool)
        if quota is not None and len(bounds) > quota:
            quota_keys = tile["component"][
                np.where(tile["in_crowd"][larger], smaller, larger)
            ]
            order = np.lexsort((-bounds, quota_keys))
            selected[order] = (
                offsets_within_runs(
                    np.diff(find_run_starts(quota_keys[order]), append=len(order))
                )
                < quota
            )
            src, dst = _spanning_forest(
                tile["component"][smaller[~selected]],
                tile["component"][larger[~selected]],
            )
            results.append((src, dst, np.ones(len(src)), np.ones(len(src), bool)))
        results.append(
            (
                tile["doc_id"][smaller[selected]],
                tile["doc_id"][larger[selected]],
                bounds[selected],
                ~selected[selected],
            )
        )
    return dict(
        zip(
            ("smaller", "larger", "bound", "withheld"),
            map(np.concatenate, zip(*results)),
        )
    )


def generate_candidates(
    signatures: DataFrame,
    threshold: Fraction,
    quota: int | None,
    tile_side: int = TILE_SIDE,
    sample_rows: int | None = None,
) -> DataFrame:
    """Return ``CANDIDATE_SCHEMA`` rows for pairs from different components that pass the bitmap filter.

    Args:
        signatures: Output of :func:`~gridloom.llm.jaccard.prefixes.signatures`, plus each set's ``component``.
        threshold: Minimum Jaccard similarity.
        quota: Maximum number of pairs per component in each tile, or None for no limit. Pairs over the quota
            are replaced by rows marked ``withheld``. These are pairs of components that, once all connected,
            make the omitted pairs redundant.
        tile_side: Approximate number of rows and columns in a tile.
        sample_rows: If set, compare each set with only about this many rows of each grid, for a fast first pass.
    """
    postings = _build_postings(signatures, threshold)
    grids = JoinSide.of(_plan_grids(postings, sample_rows or tile_side, tile_side))
    tiled_postings = grids.onto(postings, ["passage", "band"], "doc_id").select(
        *("doc_id", "component", "size", "rest", "bitmap"),
        F.expr("component <=> crowd AS in_crowd"),
        _places(first_row_only=sample_rows is not None),
    )
    tiles = tiled_postings.repartition("tile").sortWithinPartitions("tile")
    return map_groups(
        tiles,
        "tile",
        lambda rows: _select_top_pairs(rows, threshold, quota),
        CANDIDATE_SCHEMA,
    )
