"""Resample raster pieces at grid cell centres.

A *mapping* transforms offsets in metres east and north of a chunk's centre to a raster's column and row. The
transform is smooth enough for a quadratic polynomial to approximate it to a fraction of a millimetre, which
avoids the trigonometry of two projections and a datum shift for every cell.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridloom.constants import (
    BAND_COUNT,
    CELL_M,
    CHUNK_M,
    GRID_SRID,
    NODATA,
    RESAMPLING_RADIUS,
)
from gridloom.kernels import arrays, blocks, projection
from gridloom.kernels.shift_grid import ShiftGrid

_CELL_BATCH_SIZE = 256


def _quadratic_terms(east: np.ndarray, north: np.ndarray) -> np.ndarray:
    return np.array(
        [np.ones_like(east), east, north, east * east, east * north, north * north]
    )


_CONTROL_POINTS = 0.43 * CHUNK_M * np.mgrid[-1:2, -1:2].reshape(2, -1)
_LEAST_SQUARES = np.linalg.pinv(
    _quadratic_terms(*_CONTROL_POINTS / CHUNK_M)
) / _quadratic_terms(CHUNK_M, CHUNK_M)


def fit_mappings(
    chunk_x: np.ndarray, chunk_y: np.ndarray, srid: np.ndarray, affine: np.ndarray
) -> np.ndarray:
    """Fit (n, 2, 6) polynomial coefficients for the column and row of rasters with (n, 2, 3) affine transforms."""
    east, north = _CONTROL_POINTS + CHUNK_M / 2
    x, y = projection.transform(
        chunk_x[:, None] + east, chunk_y[:, None] + north, GRID_SRID, srid[:, None]
    )
    source_coords = np.stack([x, y], axis=1)
    return (
        np.linalg.solve(affine[..., :2], source_coords - affine[..., 2:])
        @ _LEAST_SQUARES
    )


def linearise_mappings(
    mappings: np.ndarray, chunk_x: np.ndarray, chunk_y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (n, 2, 3) pixel-to-grid affine transforms, and each one's error bound in metres within its chunk."""
    linear = np.linalg.inv(mappings[..., 1:3])
    centres = np.column_stack([chunk_x, chunk_y])[..., None] + CHUNK_M / 2
    error_bound = (
        np.abs(linear @ mappings[..., 3:]).sum(axis=2).max(axis=1) * (CHUNK_M / 2) ** 2
    )
    return (
        np.concatenate([linear, centres - linear @ mappings[..., :1]], axis=2),
        error_bound,
    )


def _tap_weights(offsets: np.ndarray, resampling: str) -> np.ndarray:
    """Evaluate the bilinear or cubic convolution (a = -0.5) kernel at offsets within its support."""
    distances = np.abs(offsets)
    if resampling == "bilinear":
        return 1 - distances
    inner_weights = (1.5 * distances - 2.5) * distances**2 + 1
    outer_weights = ((-0.5 * distances + 2.5) * distances - 4) * distances + 2
    return np.where(distances <= 1, inner_weights, outer_weights)


def _piece_keys(layer: np.ndarray, top: np.ndarray, left: np.ndarray) -> np.ndarray:
    return layer << 44 | top % 2**22 << 22 | left % 2**22


class CandidateCells(NamedTuple):
    """Cells (x, y), indexed from the grid origin, whose centres map to a valid pixel of a piece at (col, row)."""

    piece: np.ndarray
    x: np.ndarray
    y: np.ndarray
    col: np.ndarray
    row: np.ndarray

    def take(self, indices: np.ndarray) -> CandidateCells:
        return CandidateCells(*(values[indices] for values in self))


class Mosaic:
    """The raster pieces for a set of patches, sorted by patch, path, top and left, and then latest first.

    The pieces of one raster in one patch form a *layer*. Pieces are deduplicated, keeping the latest delivery.
    """

    def __init__(self, pieces: pa.Table, shift_grid: ShiftGrid | None = None):
        self.pieces, self._shift_grid = pieces, shift_grid
        is_patch_start = arrays.is_run_start(self["patch"])
        self._patch = np.cumsum(is_patch_start)
        self.layer = np.cumsum(is_patch_start | arrays.is_run_start(self["path"]))
        self._keys, self._newest = np.unique(
            _piece_keys(self.layer, self["top"], self["left"]), return_index=True
        )
        self._first_pixel = np.cumsum(self["side"] ** 2) - self["side"] ** 2
        self._pixels = np.vstack(
            [
                blocks.flatten_pixels(pieces["pixels"]),
                np.full(BAND_COUNT, NODATA, np.int8),
            ]
        )

    def __getitem__(self, column: str) -> np.ndarray:
        return self.pieces[column].to_numpy()

    def _places(
        self, piece: np.ndarray, col: np.ndarray, row: np.ndarray
    ) -> np.ndarray:
        """Return indices into ``_pixels``. Pixels outside their piece get -1, the trailing nodata row."""
        local_col = col - self["left"][piece]
        local_row = row - self["top"][piece]
        in_bounds = (
            (local_col >= 0)
            & (local_row >= 0)
            & (col < self["right"][piece])
            & (row < self["bottom"][piece])
        )
        indices = (
            self._first_pixel[piece]
            + local_row.astype(np.int64) * self["side"][piece]
            + local_col.astype(np.int64)
        )
        return np.where(in_bounds, indices, -1)

    def offers(self) -> CandidateCells:
        """Return the cells in each piece's bounding box that map to a valid pixel, ordered by layer."""
        heights = (self["north"] - self["south"] + 1)[self._newest]
        counts = (self["east"] - self["west"] + 1)[self._newest] * heights
        piece = np.repeat(self._newest, counts)
        x_offset, y_offset = np.divmod(
            arrays.offsets_within_runs(counts), np.repeat(heights, counts)
        )
        x = self["west"][piece] + x_offset
        y = self["south"][piece] + y_offset

        easting = (x + 0.5) * CELL_M
        northing = (y + 0.5) * CELL_M
        east = easting % CHUNK_M - CHUNK_M / 2
        north = northing % CHUNK_M - CHUNK_M / 2
        if self._shift_grid:
            east, north = np.add(
                (east, north), self._shift_grid.departures(easting, northing)
            )
        mappings = arrays.matrix(self.pieces["mapping"], 12).reshape(-1, 2, 6)
        col, row = np.einsum(
            "nak,kn->an", mappings[piece], _quadratic_terms(east, north)
        )
        valid = blocks.is_valid(self._pixels)[self._places(piece, col, row)]
        return CandidateCells(piece, x, y, col, row).take(np.flatnonzero(valid))

    def first_offers(self) -> CandidateCells:
        """Deduplicate candidates by patch and cell, keeping the one whose path sorts first."""
        candidates = self.offers()
        _, first = np.unique(
            self._patch[candidates.piece] << 40 | candidates.x << 20 | candidates.y,
            return_index=True,
        )
        return candidates.take(first)

    def bands(
        self, candidates: CandidateCells, resampling: str = "nearest"
    ) -> np.ndarray:
        """Sample each candidate's nearest pixel, or a per-band weighted mean of nearby pixels, ignoring nodata."""
        bands = self._pixels[
            self._places(candidates.piece, candidates.col, candidates.row)
        ]
        if RESAMPLING_RADIUS[resampling]:
            indices, weights = self._taps(candidates, resampling)
            for start in range(0, len(bands), _CELL_BATCH_SIZE):
                batch = slice(start, start + _CELL_BATCH_SIZE)
                values = self._pixels[indices[batch]]
                valid = bands[batch] != NODATA
                nodata_weight = (
                    weights[batch] @ (values == NODATA).astype(np.float32)
                )[:, 0]
                weighted_sum = (weights[batch] @ values.astype(np.float32))[
                    :, 0
                ] - NODATA * nodata_weight
                bands[batch] = np.where(
                    valid,
                    arrays.round_to_bands(weighted_sum / (1 - nodata_weight * valid)),
                    NODATA,
                )
        return bands

    def _taps(
        self, candidates: CandidateCells, resampling: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pixel indices and weights of each candidate's kernel taps, across all pieces in its layer."""
        radius = RESAMPLING_RADIUS[resampling]
        piece, col, row = (
            values[:, None, None]
            for values in (candidates.piece, candidates.col, candidates.row)
        )
        offsets = np.arange(1 - radius, radius + 1)
        cols = np.floor(col - 0.5).astype(np.int64) + offsets
        rows = np.floor(row - 0.5).astype(np.int64) + offsets[:, None]
        weights = _tap_weights(cols + 0.5 - col, resampling) * _tap_weights(
            rows + 0.5 - row, resampling
        )

        block_size = self["block_size"][piece]
        side = self["side"][piece]
        keys = _piece_keys(
            self.layer[piece],
            rows - rows % block_size % side,
            cols - cols % block_size % side,
        )
        key_idx = arrays.find_sorted(self._keys, keys)
        indices = np.where(
            key_idx >= 0, self._places(self._newest[key_idx], cols, rows), -1
        )
        return indices.reshape(-1, len(offsets) ** 2), weights.astype(
            np.float32
        ).reshape(-1, 1, len(offsets) ** 2)
