"""Focal texture and variogram statistics for the embeddings of a cell table's complete rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.constants import BAND_COUNT, CELL_M, CHUNK_M, FIXED_POINT_SCALE
from gridloom.functions.grid import grid_ref
from gridloom.kernels import arrays, lattice
from gridloom.spatial.tiles import TILE_CELLS, Tiling

LAGS_M = (10, 20, 40, 80, 160, 320)
# Variogram tiles divide a chunk evenly and are large relative to the longest lag.
VARIOGRAM_TILE_CELLS = 500


def focal_texture(cells: DataFrame, tile_cells: int = TILE_CELLS) -> DataFrame:
    """Compute each cell's mean and maximum cosine distance to its eight neighbours, and its 3x3 mean embedding."""
    tiling = Tiling(tile_cells)

    def compute_focal_stats(table: pa.Table) -> dict:
        grid = tiling.lattice(table)
        bands = arrays.matrix(table["bands"])
        src, dst = grid.pairs(lattice.FORWARD_OFFSETS_8)
        endpoints = np.concatenate([src, dst])
        distances = np.tile(lattice.pair_cosine_distances(bands, src, dst), 2)
        counts = np.bincount(endpoints, minlength=len(table))
        max_distances = np.zeros(len(table))
        np.maximum.at(max_distances, endpoints, distances)

        padded = np.vstack(
            [bands, np.zeros(BAND_COUNT, np.int16)]
        )  # Missing neighbours (-1) index the zero row.
        fixed_point = padded * np.abs(padded)
        totals = fixed_point[:-1].astype(np.int32)
        for neighbour in grid.neighbours(lattice.NEIGHBOUR_OFFSETS_8):
            totals += fixed_point[neighbour]
        return {
            "slot": grid.slots,
            "neighbour_count": counts,
            "distance_sum": np.bincount(endpoints, distances, len(table)),
            "max_distance": pa.array(max_distances, mask=counts == 0),
            "smoothed": arrays.to_list_column(
                totals / ((counts + 1) * FIXED_POINT_SCALE)[:, None]
            ),
        }

    schema = "slot long, neighbour_count int, distance_sum double, max_distance double, smoothed array<double>"
    focal_stats = tiling.located(
        tiling.map(tiling.complete_rows(cells), compute_focal_stats, schema)
    )
    return focal_stats.where("depth >= 0").select(
        grid_ref("easting", "northing").alias("bng_ref"),
        "year",
        "neighbour_count",
        F.try_divide("distance_sum", "neighbour_count").alias("mean_distance"),
        "max_distance",
        "smoothed",
    )


def variogram(cells: DataFrame, lags_m: Sequence[int] = LAGS_M) -> DataFrame:
    """Compute the semivariance (half the mean squared difference of embeddings) per chunk, year and lag.

    Cells are paired one lag east or north. Each pair belongs to the chunk of its western or southern cell.
    """
    if any(lag <= 0 or lag % CELL_M for lag in lags_m):
        raise ValueError(f"lags must be positive multiples of {CELL_M} m, got {lags_m}")
    tiling = Tiling(VARIOGRAM_TILE_CELLS, halo=max(lags_m) // CELL_M)

    def sum_squared_diffs(table: pa.Table) -> dict:
        grid = tiling.lattice(table)
        tiles = table["tile"].to_numpy()
        is_interior = table["depth"].to_numpy() >= 0
        fixed_point = arrays.to_fixed_point(arrays.matrix(table["bands"]))
        squared_norms = arrays.row_dot_products(fixed_point, fixed_point)
        lag_stats = []
        for lag in lags_m:
            src, dst = grid.pairs([(lag // CELL_M, 0), (0, lag // CELL_M)])
            src, dst = src[is_interior[src]], dst[is_interior[src]]
            squared_diffs = (
                squared_norms[src]
                + squared_norms[dst]
                - 2 * lattice.pair_dot_products(fixed_point, src, dst)
            )
            _, first_idx, tile_idx = np.unique(
                tiles[src], return_index=True, return_inverse=True
            )
            slots = grid.slots[src[first_idx]]
            lag_stats.append(
                (
                    slots,
                    np.full(len(slots), lag),
                    np.bincount(tile_idx),
                    np.bincount(tile_idx, squared_diffs),
                )
            )
        return dict(
            zip(
                ("slot", "lag_m", "pairs", "squares"),
                map(np.concatenate, zip(*lag_stats)),
            )
        )

    rows = tiling.located(tiling.complete_rows(cells)).select(
        "tile", "slot", "depth", "bands"
    )
    return (
        tiling.located(
            tiling.map(
                rows,
                sum_squared_diffs,
                "slot long, lag_m int, pairs long, squares double",
            )
        )
        .groupBy(
            grid_ref("easting", "northing", CHUNK_M).alias("chunk_ref"), "year", "lag_m"
        )
        .agg(
            F.expr("sum(pairs) AS pair_count"),
            F.expr(
                f"sum(squares) / sum(pairs) / {2 * FIXED_POINT_SCALE**2}D AS semivariance"
            ),
        )
    )
