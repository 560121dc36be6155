"""Regrid UTM rasters to the cells of the national grid.

Blocks are joined to their routes and shuffled once, as compact bytes, to the patches that need them.
Each patch samples its rasters in path order and keeps the first valid pixel for every cell.

A first pass over the block positions estimates each patch's load without reading pixels. Adjacent
patches then share a task, so tasks are balanced and each output file covers a contiguous area. A
*skewed* patch, with many overlapping rasters or repeated deliveries, is spread across tasks: its
rasters are sampled separately and merged by an aggregation.
"""

from __future__ import annotations

import copy
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.config import EXTENT, Bounds
from gridloom.constants import (
    BAND_COUNT,
    CELL_M,
    CHUNK_M,
    DEFAULT_RESAMPLING,
    GRID_SRID,
    RESAMPLING_RADIUS,
)
from gridloom.functions.geometry import with_square_wkb
from gridloom.functions.grid import get_cell_origin, grid_ref
from gridloom.kernels import arrays
from gridloom.kernels.shift_grid import ShiftGrid
from gridloom.kernels.warp import Mosaic
from gridloom.operators import rasters
from gridloom.operators.groups import latest, map_groups
from gridloom.operators.joins import broadcast_with_metrics, build_scan_filter
from gridloom.operators.routes import explode_to_patches, patch_number, build_routes
from gridloom.workspace import run_concurrently, slots

# Load is measured in pixels. One raster covering a whole patch is about 300,000.
MIN_TASK_LOAD = 20_000
MAX_TASK_LOAD = 2_000_000
# A patch is skewed if the mean overlap depth of its pieces across their bounding box exceeds this, unless
# its load is small anyway. Normal overlaps between rasters have a depth of up to four.
SKEW_DEPTH_THRESHOLD = 6
MIN_SKEWED_LOAD = 50_000

_AXES = ("row", "col")
_PIECE_KEY = ["patch", "path", "top", "left"]
_PIECE_COLUMNS = [
    *_PIECE_KEY,
    "bottom",
    "right",
    "side",
    "block_size",
    "fetched_at",
    "pixels",
    "object_key",
    "srid",
    "year",
    "mapping",
    "west",
    "south",
    "east",
    "north",
    "load",
]

MosaicFunction = Callable[[Mosaic], dict]


class SampledPatches(NamedTuple):
    """Results of a mosaic function: per patch for non-skewed patches, and per raster for skewed ones, if any."""

    whole: DataFrame
    by_raster: DataFrame | None

    def union(self) -> DataFrame:
        return (
            self.whole if self.by_raster is None else self.whole.union(self.by_raster)
        )


def to_storage_schema(
    cells: DataFrame, include_geometry: bool, *extra_columns: str
) -> DataFrame:
    """Select the cell table columns, adding a write timestamp and optionally each cell's WKB geometry and srid."""
    df = cells.selectExpr(
        "bng_ref",
        "year",
        "bands",
        "easting",
        "northing",
        "chunk_ref",
        "current_timestamp() AS written_at",
        *extra_columns,
    )
    return (
        with_square_wkb(df, "easting", "northing").withColumn("srid", F.lit(GRID_SRID))
        if include_geometry
        else df
    )


def with_shift_flag(cells: DataFrame, shift_grid: ShiftGrid) -> DataFrame:
    """Add ``shifted``: true if the shift grid covers a cell, false if a missing node forced the Helmert fallback."""

    @F.arrow_udf("boolean")
    def is_covered(easting: pa.Array, northing: pa.Array) -> pa.Array:
        return pa.array(
            shift_grid.covers(
                *(arrays.doubles(coord) + CELL_M / 2 for coord in (easting, northing))
            )
        )

    return cells.withColumn("shifted", is_covered(*get_cell_origin(cells)))


def _assign_patches_to_tasks(
    loads: np.ndarray, depths: np.ndarray, cores: int
) -> pa.Array:
    """Return task IDs that range-partition the ordered patches by load. Skewed patches get null."""
    is_skewed = (depths > SKEW_DEPTH_THRESHOLD) & (loads > MIN_SKEWED_LOAD)
    non_skewed_loads = loads * ~is_skewed
    tasks_per_core = non_skewed_loads.sum() // (cores * MAX_TASK_LOAD) + 1
    target_load = max(non_skewed_loads.sum() / (cores * tasks_per_core), MIN_TASK_LOAD)
    return pa.array(
        ((np.cumsum(non_skewed_loads) - non_skewed_loads / 2) // target_load).astype(
            np.int32
        ),
        mask=is_skewed,
    )


class Regridder:
    """Computes each raster's mapping to the grid once, and reuses it to regrid blocks.

    Args:
        sources: Distinct rasters for each chunk and year, as returned by :func:`routes.select_first_paths`.
        region: Bounds of the cells to produce, in multiples of 10 m.
        resampling: ``nearest``, ``bilinear`` or ``cubic``.
        shift_grid: Used in place of the Helmert shift. Its size is bounded by the extent.
    """

    def __init__(
        self,
        sources: DataFrame,
        region: Bounds = EXTENT,
        resampling: str = DEFAULT_RESAMPLING,
        shift_grid: ShiftGrid | None = None,
    ):
        self._spark = sources.sparkSession
        self._resampling = resampling
        self._shift_grid = shift_grid
        tolerance_m = shift_grid.largest_departure if shift_grid else 0
        self._routes, self._span = broadcast_with_metrics(
            build_routes(sources, region, tolerance_m, RESAMPLING_RADIUS[resampling]),
            widest_block="coalesce(max(block_size), 0)",
            **{
                f"first_{axis}": f"coalesce(min({axis}_start div block_size), 0)"
                for axis in _AXES
            },
            **{
                f"last_{axis}": f"coalesce(max(({axis}_stop - 1) div block_size), 0)"
                for axis in _AXES
            },
        )
        self._only_patches = None

    def restricted_to(self, patches: DataFrame) -> Regridder:
        """Return a copy limited to the given distinct patches. There are at most 36,400 a year, so they are broadcast."""
        restricted = copy.copy(self)
        restricted._only_patches = F.broadcast(patches.select("patch"))
        return restricted

    def reached_patches(self, blocks: DataFrame) -> DataFrame:
        """Return one row per delivery and affected patch, without pixel data. See :func:`routes.explode_to_patches`."""
        patches = explode_to_patches(
            blocks.selectExpr(
                *rasters.BLOCK_KEY, "fetched_at", *rasters.SINGLE_PIECE_EXPRS
            ),
            self._routes,
        )
        return (
            patches
            if self._only_patches is None
            else patches.join(self._only_patches, "patch", "left_semi")
        )

    def _routes_in_use(self) -> DataFrame:
        if self._only_patches is None:
            return self._routes
        same_chunk = F.shiftright(
            patch_number("year", "minx", "miny"), 2
        ) == F.shiftright("patch", 2)
        return self._routes.join(self._only_patches, same_chunk, "left_semi")

    def rasters_in_use(self) -> DataFrame:
        """Return the object_key of each raster that may be read."""
        return self._routes_in_use().select("object_key").distinct()

    def whole_units(self) -> DataFrame:
        """Return the chunk_ref and year of each chunk that has a raster and is fully contained in the region."""
        contained_routes = self._routes.where(
            f"maxx - minx = {CHUNK_M} AND maxy - miny = {CHUNK_M}"
        )
        return contained_routes.select(
            grid_ref("minx", "miny", CHUNK_M).alias("chunk_ref"), "year"
        ).distinct()

    def _pieces(self, blocks: DataFrame) -> DataFrame:
        """Split deliveries into pieces, assign them to patches and add the validity flag ``sound``.

        The windows' keys and block ranges are pushed down to the scan, and only blocks in a window are split.
        """
        metrics = self._span
        active_routes = self._routes_in_use()
        range_filters = (
            f"block_{axis} BETWEEN {metrics[f'first_{axis}']} AND {metrics[f'last_{axis}']}"
            for axis in _AXES
        )
        blocks = blocks.where(build_scan_filter(active_routes, "object_key")).where(
            " AND ".join(range_filters)
        )
        if metrics["widest_block"] > rasters.MAX_UNSPLIT_BLOCK_SIZE:
            same_bin = (f"block.{key} = route.{key}" for key in rasters.BIN_KEY)
            join_condition = F.expr(" AND ".join([*same_bin, rasters.BLOCK_IN_WINDOW]))
            blocks = (
                rasters.with_block_bins(blocks)
                .alias("block")
                .join(self._routes.alias("route"), join_condition, "semi")
            )
        pieces = explode_to_patches(
            rasters.split_into_pieces(blocks, metrics["widest_block"]), self._routes
        )
        has_valid_length = (
            f"byte_count = {BAND_COUNT}D * block_size * block_size AS sound"
        )
        return pieces.selectExpr(
            *_PIECE_COLUMNS, "block_row", "block_col", has_valid_length
        )

    def _tasks(self, blocks: DataFrame) -> pa.Table:
        """Assign each affected patch to a task. Collects only a few numbers for at most 36,400 patches a year."""
        bbox_area = "(max(east) - min(west) + 1) * (max(north) - min(south) + 1)"
        overlap_depth = (
            f"sum((east - west + 1) * (north - south + 1)) / ({bbox_area}) AS depth"
        )
        patches = (
            self.reached_patches(blocks)
            .groupBy("patch")
            .agg(F.expr("sum(load) AS load"), F.expr(overlap_depth))
        )
        patches = patches.toArrow().sort_by("patch")
        task_ids = _assign_patches_to_tasks(
            patches["load"].to_numpy(), patches["depth"].to_numpy(), slots(self._spark)
        )
        return pa.table({"patch": patches["patch"], "task": task_ids})

    def sample(
        self,
        blocks: DataFrame,
        func: MosaicFunction,
        schema: str,
        tracker: rasters.BadLengthTracker | None = None,
    ) -> SampledPatches:
        """Group valid deliveries by patch and apply ``func``, which must return columns matching ``schema``."""
        pieces, tasks = run_concurrently(
            self._spark, lambda: self._pieces(blocks), lambda: self._tasks(blocks)
        )
        task_ids = tasks["task"].drop_null().to_numpy()
        task_lookup = F.broadcast(self._spark.createDataFrame(tasks))

        def join_valid_to_tasks(df: DataFrame) -> DataFrame:
            return df.where("sound").select(*_PIECE_COLUMNS).join(task_lookup, "patch")

        non_skewed = join_valid_to_tasks(
            tracker.watch(pieces, will_run=len(task_ids) > 0) if tracker else pieces
        ).where("task IS NOT NULL")
        non_skewed = non_skewed.repartitionById(
            int(task_ids.max(initial=0)) + 1, "task"
        )
        patch_results = self._map_mosaics(non_skewed, "patch", func, schema)
        if not tasks["task"].null_count:
            return SampledPatches(patch_results, None)
        skewed = latest(
            join_valid_to_tasks(pieces).where("task IS NULL"), _PIECE_KEY, "fetched_at"
        )
        layers = skewed.withColumn("layer", F.xxhash64("patch", "path")).repartition(
            "layer"
        )
        return SampledPatches(
            patch_results, self._map_mosaics(layers, "layer", func, schema)
        )

    def _map_mosaics(
        self, pieces: DataFrame, group_key: str, func: MosaicFunction, schema: str
    ) -> DataFrame:
        shift_grid = self._shift_grid
        sorted_pieces = pieces.sortWithinPartitions(*_PIECE_KEY, F.desc("fetched_at"))
        return map_groups(
            sorted_pieces,
            group_key,
            lambda rows: func(Mosaic(rows, shift_grid)),
            schema,
            weight="load",
        )

    def cells(
        self, blocks: DataFrame, tracker: rasters.BadLengthTracker | None = None
    ) -> DataFrame:
        """Return one row per cell and year with a valid pixel: its grid references, origin, bands and source path."""
        resampling = self._resampling

        def sample_first_valid(mosaic: Mosaic) -> dict:
            selected = mosaic.first_offers()
            return {
                "year": mosaic["year"][selected.piece],
                "easting": selected.x * CELL_M,
                "northing": selected.y * CELL_M,
                "bands": arrays.to_list_column(mosaic.bands(selected, resampling)),
                "path": mosaic.pieces["path"].take(selected.piece),
            }

        schema = "year smallint, easting int, northing int, bands array<tinyint>, path string"
        cells, candidates = self.sample(blocks, sample_first_valid, schema, tracker)
        if candidates is not None:
            deduplicated = candidates.groupBy("year", "easting", "northing").agg(
                F.min_by("bands", "path"), F.min("path")
            )
            cells = cells.union(deduplicated)
        return cells.withColumns(
            {
                "bng_ref": grid_ref("easting", "northing"),
                "chunk_ref": grid_ref("easting", "northing", CHUNK_M),
            }
        )
