"""Map raster blocks to the grid patches that need them.

A *route* links a raster to a chunk and year that it covers, and holds their coordinate mapping.
Joining blocks to routes gives the cells each block may cover, and therefore its *patches*: the quadrants
of a chunk and year in which rasters are merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.config import EXTENT, Bounds
from gridloom.constants import CELL_M, CHUNK_M, GRID_SRID
from gridloom.functions.affine import affine_transform_box
from gridloom.functions.barriers import once
from gridloom.functions.crs import BBOX_FIELDS, utm_srid
from gridloom.functions.grid import explode_range
from gridloom.kernels import arrays, projection, warp
from gridloom.operators import rasters

PATCH_CELLS = CHUNK_M // CELL_M // 2
# Exceeds how far a large raster's reprojected outline can curve outwards between two sample points.
OUTLINE_MARGIN_M = 200
ROUNDING_TOLERANCE_M = 0.01

_RASTER_COLUMNS = ["object_key", "srid", "width", "height", "block_size", "affine"]
_SOURCE_KEY = ["chunk_ref", "year", "chunk_x", "chunk_y", *_RASTER_COLUMNS]
_AFFINE_SCHEMA = (
    "struct<a: double, b: double, c: double, d: double, e: double, f: double>"
)


def select_first_paths(sources: DataFrame) -> DataFrame:
    """Deduplicate sources by raster, chunk and year, keeping the first path, as only that one can supply a cell."""
    return sources.groupBy(*_SOURCE_KEY).agg(F.expr("min(path) AS path"))


def all_paths(sources: DataFrame) -> DataFrame:
    """Deduplicate sources by path, chunk and year."""
    return sources.select(*_SOURCE_KEY, "path").distinct()


def _project_box_to_grid(box: Column) -> Column:
    """Return the grid envelope of a box in the CRS given by ``srid``, or null if it is far outside the extent."""

    @F.arrow_udf("minx double, miny double, maxx double, maxy double")
    def project_boxes(boxes: pa.Array, srid: pa.Array) -> pa.Array:
        extent = np.array(projection.envelope(*EXTENT, GRID_SRID, srid.to_numpy()))
        bounds = np.array(list(map(arrays.doubles, boxes.flatten())))
        lower = np.maximum(bounds[:2], extent[:2] - OUTLINE_MARGIN_M)
        upper = np.minimum(bounds[2:], extent[2:] + OUTLINE_MARGIN_M)
        grid_bounds = projection.envelope(*lower, *upper, srid.to_numpy(), GRID_SRID)
        return pa.StructArray.from_arrays(
            grid_bounds, BBOX_FIELDS, mask=pa.array((lower >= upper).any(axis=0))
        )

    return once(project_boxes)(box, "srid")


def build_uncatalogued_sources(headers: DataFrame) -> DataFrame:
    """Build sources from headers that have a year: one per raster and overlapping chunk, with object_key as path."""
    chunks = (
        headers.withColumn("srid", utm_srid("crs"))
        .where("srid IS NOT NULL AND year IS NOT NULL")
        .withColumn(
            "reach",
            _project_box_to_grid(
                affine_transform_box("affine", "0", "0", "width", "height")
            ),
        )
        .where("reach IS NOT NULL")
    )
    for axis, limit in (("x", EXTENT.maxx), ("y", EXTENT.maxy)):
        first = f"floor(greatest(reach.min{axis} - {OUTLINE_MARGIN_M}, 0))"
        last = f"floor(least(reach.max{axis} + {OUTLINE_MARGIN_M}, {limit - 1}))"
        chunks = chunks.withColumn(axis, explode_range(first, last, unit=CHUNK_M))
    origin_exprs = f"x * {CHUNK_M} AS chunk_x", f"y * {CHUNK_M} AS chunk_y"
    return chunks.selectExpr(
        "year", *origin_exprs, *_RASTER_COLUMNS, "object_key AS path"
    ).hint("rebalance")


def _placement() -> Column:
    """Return a source's exact ``mapping`` and ``on_grid``, an affine within ``error`` metres of its inverse."""

    @F.arrow_udf(f"mapping array<double>, on_grid {_AFFINE_SCHEMA}, error double")
    def fit_transforms(
        chunk_x: pa.Array, chunk_y: pa.Array, srid: pa.Array, affine: pa.Array
    ) -> pa.Array:
        origin = arrays.doubles(chunk_x), arrays.doubles(chunk_y)
        mappings = warp.fit_mappings(
            *origin,
            srid.to_numpy(),
            np.column_stack(affine.flatten()).reshape(-1, 2, 3),
        )
        pixel_to_grid, error = warp.linearise_mappings(mappings, *origin)
        return arrays.to_struct_column(
            mapping=arrays.to_list_column(mappings.reshape(-1, 12)),
            on_grid=arrays.to_struct_column(
                **dict(zip("abcdef", pixel_to_grid.reshape(-1, 6).T))
            ),
            error=error,
        )

    return once(fit_transforms)("chunk_x", "chunk_y", "srid", "affine")


def build_routes(
    sources: DataFrame, region: Bounds, tolerance_m: float = 0, margin_pixels: int = 0
) -> DataFrame:
    """Build routes and their pixel windows for the sources in a region, with one row per block bin in each window.

    Args:
        sources: Distinct rasters for each chunk and year, as returned by :func:`select_first_paths`.
        region: Bounds of the area to cover, in multiples of 10 m.
        tolerance_m: Maximum distance that cell centres may be shifted before they are mapped.
        margin_pixels: Resampling kernel radius around the pixel that contains a cell centre.
    """

    def build_window_exprs(
        axis: str, first_coefficient: int, size_column: str
    ) -> tuple[str, str]:
        centre, east_slope, north_slope = (
            f"mapping[{first_coefficient + term}]" for term in range(3)
        )
        radius = f"((abs({east_slope}) + abs({north_slope})) * ({CHUNK_M // 2} + slack) + margin)"
        return (
            f"floor(greatest({centre} - {radius}, 0)) AS {axis}_start",
            f"floor(least({centre} + {radius}, {size_column} - 1)) + 1 AS {axis}_stop",
        )

    in_region = f"""chunk_x > {region.minx - CHUNK_M} AND chunk_x < {region.maxx}
        AND chunk_y > {region.miny - CHUNK_M} AND chunk_y < {region.maxy}"""
    return rasters.explode_windows_to_bins(
        sources.where(in_region)
        .withColumn("placement", _placement())
        .selectExpr(
            "object_key",
            "path",
            "srid",
            "width",
            "height",
            "block_size",
            "placement.mapping",
            "placement.on_grid",
            "smallint(year) AS year",
            f"greatest(chunk_x, {region.minx}) AS minx",
            f"greatest(chunk_y, {region.miny}) AS miny",
            f"least(chunk_x + {CHUNK_M}, {region.maxx}) AS maxx",
            f"least(chunk_y + {CHUNK_M}, {region.maxy}) AS maxy",
            f"placement.error + {tolerance_m + ROUNDING_TOLERANCE_M}D AS slack",
            f"{margin_pixels} AS margin",
        )
        .selectExpr(
            "*",
            *build_window_exprs("col", 0, "width"),
            *build_window_exprs("row", 6, "height"),
        )
    )


def patch_number(year: str, easting: str, northing: str) -> Column:
    """Return the number of the patch containing a position. Patches are ordered by year, chunk, then quadrant."""
    chunk_cols = EXTENT.maxx // CHUNK_M
    chunk_rows = EXTENT.maxy // CHUNK_M
    chunk_idx = f"(bigint({year}) * {chunk_cols} + {easting} div {CHUNK_M}) * {chunk_rows} + {northing} div {CHUNK_M}"
    patch_size_m = PATCH_CELLS * CELL_M
    return F.expr(
        f"({chunk_idx}) * 4 + {easting} div {patch_size_m} % 2 * 2 + {northing} div {patch_size_m} % 2"
    )


def explode_to_patches(pieces: DataFrame, routes: DataFrame) -> DataFrame:
    """Join block pieces to their routes and explode them to one row per affected patch.

    Pieces have a block position, and their piece_row, piece_col and piece_side within the block. A
    null piece_side means the whole block. The result adds:

    * side, and top, left, bottom and right: the piece's pixel bounds in its raster, excluding padding;
    * patch, and west, south, east and north: the inclusive range of cells it may affect in that patch;
    * load: the estimated number of pixels or cells to process.
    """
    raster_pieces = (
        rasters.with_block_bins(pieces)
        .join(routes, rasters.BIN_KEY)
        .selectExpr(
            "*",
            "coalesce(piece_side, block_size) AS side",
            "bigint(block_row) * block_size + piece_row AS top",
            "bigint(block_col) * block_size + piece_col AS left",
            "least(top + side, top - piece_row + block_size, height) AS bottom",
            "least(left + side, left - piece_col + block_size, width) AS right",
        )
        .where("block_row >= 0 AND block_col >= 0 AND top < height AND left < width")
    )
    footprint = affine_transform_box(
        "on_grid", "left - margin", "top - margin", "right + margin", "bottom + margin"
    )
    chunk_pieces = raster_pieces.withColumn("reach", footprint).selectExpr(
        "*",
        f"ceil(greatest(reach.minx - slack, minx) / {CELL_M} - 0.5D) AS first_x",
        f"ceil(greatest(reach.miny - slack, miny) / {CELL_M} - 0.5D) AS first_y",
        f"floor(least(reach.maxx + slack, maxx) / {CELL_M} - 0.5D) AS last_x",
        f"floor(least(reach.maxy + slack, maxy) / {CELL_M} - 0.5D) AS last_y",
    )
    patch_indices = {
        f"patch_{axis}": explode_range(
            f"first_{axis}", f"last_{axis}", unit=PATCH_CELLS
        )
        for axis in "xy"
    }
    patch_pieces = chunk_pieces.withColumns(patch_indices).selectExpr(
        "*",
        f"greatest(first_x, patch_x * {PATCH_CELLS}) AS west",
        f"greatest(first_y, patch_y * {PATCH_CELLS}) AS south",
        f"least(last_x, (patch_x + 1) * {PATCH_CELLS} - 1) AS east",
        f"least(last_y, (patch_y + 1) * {PATCH_CELLS} - 1) AS north",
    )
    cell_count = "(east - west + 1) * (north - south + 1)"
    covered_pixels = f"{cell_count} * {CELL_M**2} / abs(on_grid.a * on_grid.e - on_grid.b * on_grid.d)"
    pixel_count = f"least(double(side) * side, {covered_pixels} + {rasters.MAX_UNSPLIT_BLOCK_SIZE**2})"
    return patch_pieces.withColumns(
        {
            "patch": patch_number("year", f"west * {CELL_M}", f"south * {CELL_M}"),
            "load": F.expr(f"ceil(greatest({cell_count}, {pixel_count}))"),
        }
    )
