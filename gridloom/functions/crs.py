"""Expressions that identify coordinate reference systems and reproject points and bounding boxes."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.constants import GRID_SRID, UTM_SRID_BASE, UTM_ZONE_COUNT, WGS84_SRID
from gridloom.functions.barriers import once
from gridloom.kernels import arrays, projection

BBOX_FIELDS = ("minx", "miny", "maxx", "maxy")

# An SRID is either an integer literal or a SQL expression evaluated per row.
Srid = int | str


def is_known_srid(srid: str) -> Column:
    """Return whether the SRID is supported for coordinate transforms."""
    utm_range = f"{UTM_SRID_BASE + 1} AND {UTM_SRID_BASE + UTM_ZONE_COUNT}"
    return F.expr(
        f"{srid} IN ({GRID_SRID}, {WGS84_SRID}) OR {srid} BETWEEN {utm_range}"
    )


def utm_srid(crs: str) -> Column:
    """Extract the SRID from ``EPSG:32601`` to ``EPSG:32660`` (case-insensitive); null for any other string."""
    return F.expr(
        rf"try_cast(regexp_extract({crs}, r'(?i)\AEPSG:(326(0[1-9]|[1-5][0-9]|60))\z', 1) AS int)"
    )


def transform_point(x: str, y: str, source_srid: Srid, target_srid: Srid) -> Column:
    """Reproject a point to the target CRS as ``struct<x, y>``, with NaN where the transform is undefined."""

    @F.arrow_udf("x double, y double")
    def transform(*columns: pa.Array) -> pa.Array:
        new_x, new_y = projection.transform(*map(arrays.doubles, columns))
        return arrays.to_struct_column(x=new_x, y=new_y)

    return once(transform)(
        *(F.expr(str(arg)) for arg in (x, y, source_srid, target_srid))
    )


def transform_box(
    bbox: tuple[str, str, str, str],
    source_srid: Srid,
    target_srid: Srid,
    method: str = "dense",
) -> Column:
    """Return the envelope of a reprojected bounding box as ``struct<minx, miny, maxx, maxy>``.

    ``method`` is ``two_corners``, ``four_corners`` or ``dense`` (21 points per side).
    """
    if method not in projection.ENVELOPE_METHODS:
        raise ValueError(
            f"method must be one of {', '.join(projection.ENVELOPE_METHODS)}, got {method!r}"
        )

    @F.arrow_udf("minx double, miny double, maxx double, maxy double")
    def envelope(*columns: pa.Array) -> pa.Array:
        return arrays.to_struct_column(
            **dict(
                zip(
                    BBOX_FIELDS,
                    projection.envelope(*map(arrays.doubles, columns), method),
                )
            )
        )

    return once(envelope)(
        *(F.expr(str(arg)) for arg in (*bbox, source_srid, target_srid))
    )
