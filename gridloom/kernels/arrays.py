"""Conversions between Arrow columns and NumPy matrices, and row-wise vector arithmetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gridloom.constants import BAND_COUNT, NODATA, QUANTISATION_SCALE

ArrowColumn = pa.Array | pa.ChunkedArray


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def matrix(vectors: ArrowColumn, width: int = BAND_COUNT) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list, skipping null lists."""
    return _combine_chunks(vectors).flatten().to_numpy().reshape(-1, width)


def to_list_column(rows: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a list column."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))


def binary_to_int8(blobs: ArrowColumn) -> np.ndarray:
    """Return the concatenated values of a binary column as a flat int8 array."""
    blobs = _combine_chunks(blobs).cast(pa.large_binary())
    _, offsets, data = blobs.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [blobs.offset, blobs.offset + len(blobs)]
    ]
    return np.frombuffer(data, np.int8)[start:stop]


def to_binary_column(
    rows: np.ndarray, run_starts: np.ndarray | None = None
) -> pa.Array:
    """Serialise a matrix to a binary column with one value per row, or per run of rows if given ``run_starts``."""
    bounds = (
        np.arange(len(rows) + 1)
        if run_starts is None
        else np.append(run_starts, len(rows))
    )
    buffers = [
        None,
        pa.py_buffer(bounds * rows.shape[1] * rows.itemsize),
        pa.py_buffer(rows.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_column(**fields) -> pa.StructArray:
    """Build a struct column from equal-length arrays, one per field."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], names=list(fields)
    )


def doubles(column: ArrowColumn) -> np.ndarray:
    """Convert a numeric column to a float64 array, mapping null to NaN."""
    return _combine_chunks(column).cast(pa.float64()).to_numpy(zero_copy_only=False)


def to_fixed_point(bands: np.ndarray) -> np.ndarray:
    """Convert raw bands to fixed-point integers stored as doubles, so products and sums stay exact."""
    values = bands.astype(np.float64)
    values *= np.abs(values)
    return values


def dequantise(bands: np.ndarray, dtype=np.float64) -> np.ndarray:
    """Dequantise raw bands to floating-point values, mapping nodata to NaN."""
    scaled = np.arange(256, dtype=np.uint8).view(np.int8) / QUANTISATION_SCALE
    lookup_table = (scaled * np.abs(scaled)).astype(dtype)
    lookup_table[NODATA] = np.nan
    return lookup_table[bands.view(np.uint8)]


def round_to_bands(values: np.ndarray) -> np.ndarray:
    """Round half away from zero and clip to int8, excluding the nodata value."""
    return np.clip(
        np.trunc(values + np.copysign(0.5, values)), NODATA + 1, -NODATA - 1
    ).astype(np.int8)


def quantise(vectors: np.ndarray) -> np.ndarray:
    """Quantise floating-point vectors to the nearest raw band values."""
    return round_to_bands(
        np.copysign(QUANTISATION_SCALE * np.sqrt(np.abs(vectors)), vectors)
    )


def row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products along the last axis."""
    return np.einsum("...i,...i->...", left, right)


def dot_table(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` so that identical rows give identical results at any position in a batch."""
    return np.einsum(
        "ik,jk->ij", np.ascontiguousarray(left), np.ascontiguousarray(right)
    )


def row_cosine_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine distances (1 - cosine similarity)."""
    return 1 - row_dot_products(left, right) / np.sqrt(
        row_dot_products(left, left) * row_dot_products(right, right)
    )


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each vector, leaving zero vectors unchanged."""
    norms = np.sqrt(np.square(vectors).sum(axis=-1, keepdims=True))
    return vectors / np.where(norms > 0, norms, 1)


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(is_run_start(sorted_values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For mostly distinct numbers, sorting is far faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def offsets_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is not found."""
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)
