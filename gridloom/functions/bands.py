"""Expressions over the raw bands, stored as 64 columns and processed as one ``array<tinyint>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.constants import (
    BAND_COUNT,
    BAND_NAMES,
    NODATA,
    QUANTISATION_SCALE,
    FIXED_POINT_SCALE,
)


def has_nodata(bands: str) -> Column:
    """Return whether any band is nodata."""
    return F.expr(f"array_contains({bands}, {NODATA}Y)")


def is_valid_embedding(bands: str) -> Column:
    """Return whether the bands form a non-zero vector without nodata values."""
    return F.expr(
        f"NOT array_contains({bands}, {NODATA}Y) AND {bands} != array_repeat(0Y, {BAND_COUNT})"
    )


def band_checksum() -> Column:
    """Sum the columns a00 to a63, including nodata values, as a cheap row checksum."""
    partial_sums = (
        " + ".join(f"int({name})" for name in BAND_NAMES[i : i + 8])
        for i in range(0, BAND_COUNT, 8)
    )
    return F.expr(" + ".join(f"({partial_sum})" for partial_sum in partial_sums))


def dequantised_sql(value: str) -> str:
    """Build SQL that dequantises one raw value, mapping nodata to null."""
    scaled = f"({value} / {QUANTISATION_SCALE}D)"
    return f"CASE WHEN {value} != {NODATA} THEN {scaled} * abs({scaled}) END"


def to_fixed_point(bands: str) -> Column:
    """Convert raw bands to fixed-point integers as ``array<double>``. The bands must not contain nodata."""
    return F.expr(f"transform({bands}, value -> value * abs(double(value)))")


def mean_vector(sums: str, count: str) -> Column:
    """Compute the mean of ``count`` vectors from their fixed-point sum."""
    return F.expr(
        f"transform({sums}, total -> total / ({count} * {FIXED_POINT_SCALE}D))"
    )
