"""Square, band-sequential pixel blocks. Byte (band * side + row) * side + column holds one band of one pixel."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.compute as pc

from gridloom.constants import BAND_COUNT, NODATA
from gridloom.kernels import arrays


def flatten_pixels(blocks: arrays.ArrowColumn) -> np.ndarray:
    """Flatten all blocks into an (n, 64) matrix with one row per pixel, including padding."""
    values = arrays.binary_to_int8(blocks)
    sizes = pc.binary_length(blocks).to_numpy().astype(np.int64)
    run_starts = arrays.find_run_starts(sizes)
    bounds = np.append((np.cumsum(sizes) - sizes)[run_starts], len(values))
    pixels = np.empty_like(values)
    for pixels_per_block, start, stop in zip(
        sizes[run_starts] // BAND_COUNT, bounds, bounds[1:]
    ):
        by_band = values[start:stop].reshape(-1, BAND_COUNT, pixels_per_block)
        pixels[start:stop].reshape(-1, pixels_per_block, BAND_COUNT)[:] = (
            by_band.transpose(0, 2, 1)
        )
    return pixels.reshape(-1, BAND_COUNT)


def get_pixel_indices(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block, row and column index of each pixel from :func:`flatten_pixels`."""
    block_idx = np.repeat(np.arange(len(sides)), sides * sides)
    return block_idx, *np.divmod(
        arrays.offsets_within_runs(sides * sides).astype(np.int32), sides[block_idx]
    )


def is_valid(pixels: np.ndarray) -> np.ndarray:
    """Flag the rows of :func:`flatten_pixels` with any band that is not nodata, comparing eight bands at a time."""
    return (pixels.view(np.int64) != np.full(8, NODATA, np.int8).view(np.int64)).any(
        axis=1
    )


def cut(pixels: bytes, piece_side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a block into square pieces and return their row offsets, column offsets and bytes."""
    side = math.isqrt(len(pixels) // BAND_COUNT)
    pieces_per_side = -(-side // piece_side)
    block = np.frombuffer(pixels, np.int8, BAND_COUNT * side * side).reshape(
        BAND_COUNT, side, side
    )
    if padding := pieces_per_side * piece_side - side:
        block = np.pad(
            block, ((0, 0), (0, padding), (0, padding)), constant_values=NODATA
        )
    pieces = block.reshape(
        BAND_COUNT, pieces_per_side, piece_side, pieces_per_side, piece_side
    ).transpose(1, 3, 0, 2, 4)
    rows, columns = np.divmod(
        np.arange(pieces_per_side * pieces_per_side, dtype=np.int32), pieces_per_side
    )
    return (
        rows * piece_side,
        columns * piece_side,
        pieces.reshape(pieces_per_side * pieces_per_side, -1),
    )
