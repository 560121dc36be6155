"""Merge provenance and seam agreement metrics for overlapping rasters."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.constants import BAND_COUNT, CELL_M, CHUNK_M, NODATA
from gridloom.functions.grid import grid_ref
from gridloom.kernels import arrays
from gridloom.kernels.warp import Mosaic, CandidateCells
from gridloom.operators.joins import salted_join
from gridloom.operators.regrid import Regridder
from gridloom.operators.routes import all_paths, select_first_paths
from gridloom.workspace import materialise

# Side length, in cells, of a square that fits in one 64-bit mask. Must evenly divide the chunk size.
MASK_CELLS = 8
# Side length, in cells, of the squares within which rasters are compared.
SEAM_CELLS = 50
RASTERS_PER_SALT = 32


def _group_by_square(
    mosaic: Mosaic, side_cells: int
) -> tuple[CandidateCells, np.ndarray, dict]:
    """Return candidate cells sorted by layer and square, with each group's start index and metadata columns."""
    candidates = mosaic.offers()
    group_keys = (
        mosaic.layer[candidates.piece] << 40
        | candidates.x // side_cells << 20
        | candidates.y // side_cells
    )
    order = np.argsort(group_keys, kind="stable")
    starts = arrays.find_run_starts(group_keys[order])
    first_cells = candidates.take(order[starts])
    metadata = {
        name: mosaic.pieces[name].take(first_cells.piece)
        for name in ("year", "path", "object_key", "srid")
    }
    return (
        candidates.take(order),
        starts,
        metadata
        | {
            "square_x": first_cells.x // side_cells,
            "square_y": first_cells.y // side_cells,
        },
    )


def _build_coverage_masks(mosaic: Mosaic) -> dict:
    candidates, starts, metadata = _group_by_square(mosaic, MASK_CELLS)
    bits = 1 << (candidates.x % MASK_CELLS * MASK_CELLS + candidates.y % MASK_CELLS)
    return metadata | {"offered": np.bitwise_or.reduceat(bits, starts)}


def _preceding_coverage_mask(order_by: Column) -> Column:
    """Return the combined coverage mask of all preceding paths for the same square and year."""
    window = Window.partitionBy("square_x", "square_y", "year").orderBy(order_by)
    return F.coalesce(
        F.bit_or("offered").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )


def compute_merge_provenance(sources: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count the cells each path covers, contributes to the merge and covers exclusively, per chunk and year.

    Coverage is shuffled as 64-cell bitmasks, so the merge is replayed without any band values.
    """
    schema = "year smallint, square_x int, square_y int, path string, offered long"
    masks = (
        Regridder(all_paths(sources))
        .sample(blocks, _build_coverage_masks, schema)
        .union()
    )
    chunk_ref = grid_ref(
        f"square_x * {MASK_CELLS * CELL_M}",
        f"square_y * {MASK_CELLS * CELL_M}",
        CHUNK_M,
    )
    return (
        masks.withColumns(
            {
                "earlier": _preceding_coverage_mask(F.asc("path")),
                "later": _preceding_coverage_mask(F.desc("path")),
            }
        )
        .groupBy(chunk_ref.alias("chunk_ref"), "year", "path")
        .agg(
            F.expr("sum(bit_count(offered)) AS offered_cells"),
            F.expr("sum(bit_count(offered & ~earlier)) AS won_cells"),
            F.expr("sum(bit_count(offered & ~earlier & ~later)) AS sole_cells"),
        )
    )


def _pack_square_values(mosaic: Mosaic) -> dict:
    candidates, starts, metadata = _group_by_square(mosaic, SEAM_CELLS)
    x = candidates.x % SEAM_CELLS
    y = candidates.y % SEAM_CELLS
    return metadata | {
        "column_bits": np.bitwise_or.reduceat(1 << x, starts),
        "row_bits": np.bitwise_or.reduceat(1 << y, starts),
        "places": arrays.to_binary_column(
            (y * SEAM_CELLS + x).astype(np.int16)[:, None], starts
        ),
        "bands": arrays.to_binary_column(mosaic.bands(candidates), starts),
    }


def _max_band_differences(
    positions_a: bytes, bands_a: bytes, positions_b: bytes, bands_b: bytes
) -> np.ndarray:
    """Return the maximum absolute band difference per shared cell, ignoring bands that are NODATA in either raster."""
    positions = np.frombuffer(positions_a, np.int16), np.frombuffer(
        positions_b, np.int16
    )
    _, indices_a, indices_b = np.intersect1d(
        *positions, assume_unique=True, return_indices=True
    )
    a = np.frombuffer(bands_a, np.int8).reshape(-1, BAND_COUNT)[indices_a]
    b = np.frombuffer(bands_b, np.int8).reshape(-1, BAND_COUNT)[indices_b]
    return (np.abs(a.astype(np.int16) - b) * ((a != NODATA) & (b != NODATA))).max(
        axis=1
    )


def compute_seam_agreement(sources: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute shared cell counts and band differences for each pair of overlapping rasters, per year.

    Only patches with multiple rasters are sampled, and each pair is compared only in the 500 m
    squares where they have columns and rows in common.
    """

    @F.arrow_udf("shared long, within_one long, max_gap int")
    def compare_rasters(*columns: pa.Array) -> pa.Array:
        diffs = [
            _max_band_differences(*pair)
            for pair in zip(*(column.to_pylist() for column in columns))
        ]
        return arrays.to_struct_column(
            shared=np.array([len(diff) for diff in diffs], np.int64),
            within_one=np.array(
                [np.count_nonzero(diff <= 1) for diff in diffs], np.int64
            ),
            max_gap=np.array([diff.max(initial=0) for diff in diffs], np.int32),
        )

    regridder = Regridder(select_first_paths(sources))
    has_multiple_paths = F.expr("min(path) != max(path) AS contested")
    overlap_patches = (
        regridder.reached_patches(blocks)
        .groupBy("patch")
        .agg(has_multiple_paths)
        .where("contested")
    )
    schema = (
        "square_x int, square_y int, year smallint, object_key string, srid int, "
        "column_bits long, row_bits long, places binary, bands binary"
    )
    samples = materialise(
        regridder.restricted_to(overlap_patches)
        .sample(blocks, _pack_square_values, schema)
        .union()
    )
    join_keys = samples.columns[:3]
    value_cols = samples.columns[3:]
    left, right = (
        samples.select(*join_keys, F.struct(*value_cols).alias(side)) for side in "ab"
    )
    return (
        salted_join(
            left,
            right.hint("merge"),
            join_keys,
            "a.object_key",
            "inner",
            RASTERS_PER_SALT,
        )
        .where(
            "a.object_key < b.object_key AND a.column_bits & b.column_bits != 0 AND a.row_bits & b.row_bits != 0"
        )
        .withColumn(
            "seam", compare_rasters("a.places", "a.bands", "b.places", "b.bands")
        )
        .selectExpr(
            "year",
            "a.object_key AS key_a",
            "b.object_key AS key_b",
            "a.srid != b.srid AS cross_zone",
            "seam",
        )
        .groupBy("year", "key_a", "key_b", "cross_zone")
        .agg(
            F.expr("sum(seam.shared) AS shared_cells"),
            F.expr("sum(seam.within_one) AS within_one"),
            F.expr("max(seam.max_gap) AS max_gap"),
        )
        .where("shared_cells > 0")
    )
