"""Raster block operators: delivery validation, deduplication, pixel extraction and read windows.

A delivery is one fetched version of a block. It is *valid* if its raster has a header, its first pixel is
inside the raster and its length is exactly one block. Each block position uses its latest valid delivery.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridloom.config import Bounds
from gridloom.constants import BAND_COUNT, CHUNK_M, GRID_SRID, NODATA
from gridloom.functions.affine import (
    invert_affine,
    affine_transform_box,
    pixel_to_world,
)
from gridloom.functions.barriers import evaluate_once, once
from gridloom.functions.crs import BBOX_FIELDS, transform_box, utm_srid
from gridloom.functions.grid import explode_range
from gridloom.kernels import arrays
from gridloom.kernels import blocks as block_kernels
from gridloom.operators.groups import latest
from gridloom.operators.joins import broadcast_if_small, build_scan_filter

BLOCK_KEY = ["object_key", "block_row", "block_col"]
BLOCK_COUNT_SQL = "((width - 1) div block_size + 1) * ((height - 1) div block_size + 1)"
READ_PADDING_M = 500

# Wider blocks are split into pieces before a shuffle, to avoid replicating them to every patch they overlap.
MAX_UNSPLIT_BLOCK_SIZE = 64
PIECE_SIDE = 32
SINGLE_PIECE_EXPRS = ["0 AS piece_row", "0 AS piece_col", "int(NULL) AS piece_side"]

# Windows and blocks are joined on square bins with this many blocks per side.
BLOCKS_PER_BIN = 64
PIXELS_PER_BIN = f"{BLOCKS_PER_BIN}L * block_size"
BIN_KEY = ["object_key", "bin_row", "bin_col"]

CHUNK_BOX = "chunk_x", "chunk_y", f"chunk_x + {CHUNK_M}", f"chunk_y + {CHUNK_M}"
BLOCK_IN_WINDOW = """block_row BETWEEN row_start div block_size AND (row_stop - 1) div block_size
    AND block_col BETWEEN col_start div block_size AND (col_stop - 1) div block_size"""
MOST_LOGGED_DELIVERIES = 100_000

_PLACEMENT_PROBLEM_SQL = """CASE
    WHEN block_size IS NULL THEN 'no_header'
    WHEN block_row < 0 OR bigint(block_row) * block_size >= height
        OR block_col < 0 OR bigint(block_col) * block_size >= width THEN 'outside' END"""
_PROBLEM_SQL = f"""coalesce({_PLACEMENT_PROBLEM_SQL},
    if(length(pixels) <=> {BAND_COUNT}D * block_size * block_size, NULL, 'bad_length'))"""
_ROWS_IN_BLOCK = "least(block_size, height - block_row * block_size)"
_COLS_IN_BLOCK = "least(block_size, width - block_col * block_size)"


def validate_deliveries(blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Join blocks to their headers and add ``problem``: the first failed check, or null for a valid delivery."""
    return blocks.join(headers, "object_key", "left").selectExpr(
        "*", f"{_PROBLEM_SQL} AS problem"
    )


def validate_delivery_positions(blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Run only the checks from :func:`validate_deliveries` that do not need to read ``pixels``."""
    return blocks.join(headers, "object_key", "left").selectExpr(
        *BLOCK_KEY, "fetched_at", f"{_PLACEMENT_PROBLEM_SQL} AS problem"
    )


class BadLengthTracker:
    """Tracks deliveries with an invalid length as observed metrics of a job, avoiding an extra scan of all pixels.

    Records are collected in a sketch that is exact up to ``MOST_LOGGED_DELIVERIES``. Above that limit, or if
    Spark skipped the observed plan, the tracker falls back to a scan.
    """

    _NOTE = f"to_json(struct({', '.join(BLOCK_KEY)}, unix_micros(fetched_at) AS fetched_at))"
    _FIELDS = "object_key string, block_row int, block_col int, fetched_at bigint"

    def __init__(self) -> None:
        self._pieces = self._observation = None

    def watch(self, pieces: DataFrame, will_run: bool) -> DataFrame:
        """Observe pieces that have the validity flag ``sound``. Use the returned DataFrame in place of the input."""
        self._pieces = pieces
        if not will_run:
            return pieces
        self._observation, max_items = Observation(), MOST_LOGGED_DELIVERIES + 1
        bad_records = F.expr(
            f"approx_top_k(if(sound, '', {self._NOTE}), {max_items}, {max_items}).item AS notes"
        )
        return pieces.observe(
            self._observation, bad_records, F.expr("count_if(NOT sound) AS unsound")
        )

    def _observed(self) -> dict:
        try:
            return self._observation.get if self._observation else {}
        except Py4JJavaError:
            # Spark discards the metrics of a stage that produced no rows.
            return {}

    def deliveries(self) -> DataFrame:
        """Return the block key, ``fetched_at`` (epoch microseconds) and ``problem`` of each. Call after the job runs."""
        metrics = self._observed()
        if metrics and metrics["unsound"] <= MOST_LOGGED_DELIVERIES:
            bad_records = pa.table(
                {"note": pa.array(filter(None, metrics["notes"]), pa.string())}
            )
            bad_records = self._pieces.sparkSession.createDataFrame(
                bad_records
            ).coalesce(1)
        else:
            bad_records = self._pieces.where("NOT sound").selectExpr(
                f"{self._NOTE} AS note"
            )
        return bad_records.selectExpr(
            f"inline(array(from_json(note, '{self._FIELDS}')))",
            "'bad_length' AS problem",
        )


def build_delivery_log(blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per delivery with its block key, fetched_at and problem, without pixel data."""
    return (
        validate_deliveries(blocks, headers)
        .select(*BLOCK_KEY, "fetched_at", "problem")
        .distinct()
    )


def current_blocks(blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each block position, with its header columns."""
    return latest(
        blocks.join(headers, "object_key").where(f"{_PROBLEM_SQL} IS NULL"),
        BLOCK_KEY,
        "fetched_at",
    )


def split_into_pieces(blocks: DataFrame, max_block_size: int) -> DataFrame:
    """Split deliveries into pieces, adding piece_row, piece_col, piece_side and the whole block's byte_count.

    Most blocks remain a single piece, with a null piece_side. The Python splitting step only runs if
    ``max_block_size`` exceeds ``MAX_UNSPLIT_BLOCK_SIZE``.
    """

    def split_large_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_large = (
                batch["byte_count"].to_numpy() > BAND_COUNT * MAX_UNSPLIT_BLOCK_SIZE**2
            )
            yield batch.filter(~is_large)
            for row in np.flatnonzero(is_large):
                row_offsets, col_offsets, pixels = block_kernels.cut(
                    batch["pixels"][row].as_buffer(), PIECE_SIDE
                )
                repeated = batch.drop_columns("pixels").take(
                    np.full(len(row_offsets), row)
                )
                pieces = dict(zip(repeated.column_names, repeated.columns)) | {
                    "piece_row": row_offsets,
                    "piece_col": col_offsets,
                    "piece_side": np.full_like(row_offsets, PIECE_SIDE),
                    "pixels": arrays.to_binary_column(pixels),
                }
                yield pa.record_batch(pieces, batch.schema)

    unsplit = blocks.selectExpr(
        *BLOCK_KEY,
        "fetched_at",
        "pixels",
        "coalesce(length(pixels), 0) AS byte_count",
        *SINGLE_PIECE_EXPRS,
    )
    return (
        unsplit.mapInArrow(split_large_blocks, unsplit.schema)
        if max_block_size > MAX_UNSPLIT_BLOCK_SIZE
        else unsplit
    )


def extract_valid_pixels(blocks: DataFrame) -> DataFrame:
    """Explode current blocks to one row per valid pixel, with pixel_row, pixel_col, bands and centre x, y."""

    @F.arrow_udf("array<struct<down: int, across: int, bands: array<tinyint>>>")
    def unpack_pixels(
        pixels: pa.Array, block_sizes: pa.Array, heights: pa.Array, widths: pa.Array
    ) -> pa.Array:
        bands = block_kernels.flatten_pixels(pixels)
        block_idx, rows, cols = block_kernels.get_pixel_indices(block_sizes.to_numpy())
        mask = (
            (rows < heights.to_numpy()[block_idx])
            & (cols < widths.to_numpy()[block_idx])
            & block_kernels.is_valid(bands)
        )
        valid_pixels = arrays.to_struct_column(
            down=rows[mask], across=cols[mask], bands=arrays.to_list_column(bands[mask])
        )
        offsets = np.searchsorted(block_idx[mask], np.arange(len(pixels) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), valid_pixels)

    unpacked = once(unpack_pixels)(
        "pixels", "block_size", F.expr(_ROWS_IN_BLOCK), F.expr(_COLS_IN_BLOCK)
    )
    return (
        blocks.withColumn("pixels", unpacked)
        .selectExpr("* EXCEPT (pixels)", "inline(pixels)")
        .selectExpr(
            "*",
            "block_row * block_size + down AS pixel_row",
            "block_col * block_size + across AS pixel_col",
        )
        .select("*", *pixel_to_world("affine", "pixel_col + 0.5D", "pixel_row + 0.5D"))
    )


def count_pixels_by_status(blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Count the full, damaged, nodata and missing (undelivered) pixels for each header.

    Valid deliveries are counted map-side, so only three counts per delivery are shuffled.
    """

    @F.arrow_udf("full long, damaged long, nodata long")
    def count_pixels(
        pixels: pa.Array, block_sizes: pa.Array, heights: pa.Array, widths: pa.Array
    ) -> pa.Array:
        missing_bands = (block_kernels.flatten_pixels(pixels) == NODATA).sum(
            axis=1, dtype=np.uint8
        )
        block_idx, rows, cols = block_kernels.get_pixel_indices(block_sizes.to_numpy())
        in_bounds = (rows < heights.to_numpy()[block_idx]) & (
            cols < widths.to_numpy()[block_idx]
        )
        status_bins = (
            3 * block_idx + (missing_bands > 0) + (missing_bands == BAND_COUNT)
        )
        full, damaged, nodata = (
            np.bincount(status_bins[in_bounds], minlength=3 * len(pixels))
            .reshape(-1, 3)
            .T
        )
        return arrays.to_struct_column(full=full, damaged=damaged, nodata=nodata)

    delivery_counts = (
        blocks.join(headers, "object_key")
        .where(f"{_PROBLEM_SQL} IS NULL")
        .withColumn(
            "counts",
            count_pixels(
                "pixels", "block_size", F.expr(_ROWS_IN_BLOCK), F.expr(_COLS_IN_BLOCK)
            ),
        )
        .select(*BLOCK_KEY, "fetched_at", "counts.*")
    )
    agg_exprs = (
        F.sum(status).alias(f"{status}_pixels")
        for status in ("full", "damaged", "nodata")
    )
    raster_counts = (
        latest(delivery_counts, BLOCK_KEY, "fetched_at")
        .groupBy("object_key")
        .agg(*agg_exprs)
    )
    return (
        headers.selectExpr("object_key", "bigint(width) * height AS total")
        .join(raster_counts, "object_key", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (total)",
            "total - full_pixels - damaged_pixels - nodata_pixels AS missing_pixels",
            "(full_pixels + damaged_pixels) / total AS valid_share",
        )
    )


def with_pixel_windows(
    rasters: DataFrame,
    grid_box: tuple,
    padding_m: float = 0,
    method: str = "four_corners",
) -> DataFrame:
    """Add the pixel window covering a grid bounding box, and drop rasters that do not intersect it.

    minx, miny, maxx and maxy are the box's padded envelope in the raster's CRS, given by the srid column. The
    window runs from col_start and row_start to col_stop and row_stop (exclusive), clipped to the raster.
    """
    return (
        rasters.withColumn("box", transform_box(grid_box, GRID_SRID, "srid", method))
        .withColumn("to_pixels", evaluate_once(invert_affine("affine")))
        .selectExpr(
            "*",
            *(f"box.{bound} - {padding_m}D AS {bound}" for bound in ("minx", "miny")),
            *(f"box.{bound} + {padding_m}D AS {bound}" for bound in ("maxx", "maxy")),
        )
        .withColumn("span", affine_transform_box("to_pixels", *BBOX_FIELDS))
        .selectExpr(
            "* EXCEPT (box, to_pixels, span)",
            "int(floor(least(greatest(span.minx, 0), width))) AS col_start",
            "int(floor(least(greatest(span.miny, 0), height))) AS row_start",
            "int(ceil(least(greatest(span.maxx, 0), width))) AS col_stop",
            "int(ceil(least(greatest(span.maxy, 0), height))) AS row_stop",
        )
        .where("col_start < col_stop AND row_start < row_stop")
    )


def explode_windows_to_bins(windows: DataFrame) -> DataFrame:
    """Return one row per window and overlapping bin, to equi-join with :func:`with_block_bins` on ``BIN_KEY``."""
    return windows.withColumns(
        {
            f"bin_{axis}": explode_range(
                f"{axis}_start", f"{axis}_stop - 1", PIXELS_PER_BIN
            )
            for axis in ("row", "col")
        }
    )


def with_block_bins(blocks: DataFrame) -> DataFrame:
    """Add the bin_row and bin_col of each block."""
    bin_exprs = (
        f"int(block_{axis} div {BLOCKS_PER_BIN}) AS bin_{axis}"
        for axis in ("row", "col")
    )
    return blocks.selectExpr("*", *bin_exprs)


def scan_window(
    blocks: DataFrame, headers: DataFrame, bounds: Bounds, padding_m: float = 0
) -> DataFrame:
    """Return the valid pixels of every UTM raster within the window that covers the grid bounds.

    Blocks outside the windows are filtered out before anything is shuffled or unpacked.
    """
    utm_headers = headers.withColumn("srid", utm_srid("crs")).where("srid IS NOT NULL")
    windows = broadcast_if_small(
        with_pixel_windows(utm_headers, tuple(bounds), padding_m)
    )
    candidates = blocks.where(build_scan_filter(windows, "object_key")).join(
        windows, "object_key"
    )
    latest_blocks = latest(
        candidates.where(f"{BLOCK_IN_WINDOW} AND {_PROBLEM_SQL} IS NULL"),
        BLOCK_KEY,
        "fetched_at",
    )
    return (
        extract_valid_pixels(latest_blocks)
        .where(
            "pixel_row >= row_start AND pixel_row < row_stop AND pixel_col >= col_start AND pixel_col < col_stop"
        )
        .selectExpr(
            "object_key",
            "pixel_row",
            "pixel_col",
            "pixel_row - row_start AS window_row",
            "pixel_col - col_start AS window_col",
            "bands",
        )
    )


def plan_read_windows(
    sources: DataFrame,
    blocks: DataFrame,
    headers: DataFrame,
    padding_m: float = READ_PADDING_M,
) -> DataFrame:
    """Return the read window for each chunk and source raster, with counts of the blocks needed and present."""
    chunk_rasters = sources.select(
        "chunk_ref",
        "chunk_x",
        "chunk_y",
        "object_key",
        "srid",
        "width",
        "height",
        "block_size",
        "affine",
    ).distinct()
    window_bins = explode_windows_to_bins(
        with_pixel_windows(chunk_rasters, CHUNK_BOX, padding_m)
    )
    valid_blocks = with_block_bins(
        validate_deliveries(blocks, headers)
        .where("problem IS NULL")
        .select(*BLOCK_KEY)
        .distinct()
    )
    join_condition = F.expr(
        " AND ".join(
            [*(f"wanted.{key} = held.{key}" for key in BIN_KEY), BLOCK_IN_WINDOW]
        )
    )
    block_rows, block_cols = (
        f"(({axis}_stop - 1) div block_size - {axis}_start div block_size + 1)"
        for axis in ("row", "col")
    )
    matches = (
        window_bins.alias("wanted")
        .join(valid_blocks.alias("held"), join_condition, "left")
        .selectExpr(
            "chunk_ref",
            "wanted.object_key",
            "minx",
            "miny",
            "maxx",
            "maxy",
            "col_start AS col_off",
            "row_start AS row_off",
            "col_stop - col_start AS width",
            "row_stop - row_start AS height",
            f"{block_rows} * {block_cols} AS blocks_needed",
            "block_row",
        )
    )
    return matches.groupBy(*matches.columns[:-1]).agg(
        F.count("block_row").alias("blocks_present")
    )
