"""Convert the cell table back to rasters: one north-up raster of square blocks per chunk and year."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.constants import BAND_COUNT, CELL_M, CHUNK_M, GRID_SRID, NODATA
from gridloom.functions.grid import grid_ref
from gridloom.kernels import arrays
from gridloom.operators.cells import UNIT_KEY
from gridloom.spatial.tiles import Tiling

CHUNK_CELLS = CHUNK_M // CELL_M


def blocks(cells: DataFrame, block_size: int) -> DataFrame:
    """Build the blocks containing current rows, indexed from the chunk's north-west corner. Missing cells are nodata."""
    if CHUNK_CELLS % block_size:
        raise ValueError(f"block_size must divide {CHUNK_CELLS}, got {block_size}")

    def assemble_blocks(table: pa.Table) -> dict:
        _, first_idx, block_idx = np.unique(
            table["tile"].to_numpy(), return_index=True, return_inverse=True
        )
        local_x, local_y = (
            table[axis].to_numpy() // CELL_M % block_size
            for axis in ("easting", "northing")
        )
        pixels = np.full(
            (len(first_idx), block_size, block_size, BAND_COUNT), NODATA, np.int8
        )
        pixels[block_idx, block_size - 1 - local_y, local_x] = arrays.matrix(
            table["bands"]
        )
        return {
            "slot": table["slot"].take(first_idx),
            "cell_count": np.bincount(block_idx),
            "pixels": arrays.to_binary_column(
                pixels.transpose(0, 3, 1, 2).reshape(len(first_idx), -1)
            ),
        }

    tiling = Tiling(block_size, halo=0)
    rows = tiling.located(tiling.current_rows(cells))
    return tiling.located(
        tiling.map(rows, assemble_blocks, "slot long, cell_count int, pixels binary")
    ).select(
        grid_ref("easting", "northing", CHUNK_M).alias("chunk_ref"),
        "year",
        F.expr(
            f"int(({CHUNK_M - CELL_M} - northing % {CHUNK_M}) div {block_size * CELL_M}) AS block_row"
        ),
        F.expr(f"int(easting % {CHUNK_M} div {block_size * CELL_M}) AS block_col"),
        "cell_count",
        "pixels",
    )


def headers(cells: DataFrame, block_size: int) -> DataFrame:
    """Return the raster size, CRS and affine transform for each loaded chunk and year."""
    corners = cells.selectExpr(
        *UNIT_KEY,
        f"easting div {CHUNK_M} * {CHUNK_M}D AS west",
        f"(northing div {CHUNK_M} + 1) * {CHUNK_M}D AS north",
    )
    return corners.distinct().selectExpr(
        *UNIT_KEY,
        f"'EPSG:{GRID_SRID}' AS crs",
        f"{CHUNK_CELLS} AS width",
        f"{CHUNK_CELLS} AS height",
        f"{block_size} AS block_size",
        f"struct({CELL_M}D AS a, 0D AS b, west AS c, 0D AS d, -{CELL_M}D AS e, north AS f) AS affine",
    )
