"""Geometry expressions.

Spark's native geometry type does not support SRID 27700, so geometry is stored as WKB with an srid column.
Python only decodes WKB into an array of directed edges; all spatial predicates on those edges run in the JVM.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.constants import CELL_M, GRID_SRID
from gridloom.functions.barriers import once
from gridloom.functions.crs import Srid
from gridloom.kernels import arrays, projection, wkb

_SHAPE_METRICS_SCHEMA = (
    "minx double, miny double, maxx double, maxy double, area double"
)
_BYTE_LOOKUP_SQL = f"X'{bytes(range(256)).hex()}'"


def _upper_double_bits_sql(metres: str) -> str:
    """Build SQL for the upper 32 bits of an integer encoded as a double.

    The integer must be below 2^21, as all grid coordinates are, so that the lower 32 bits are 0.
    """
    exponent = f"int(log2({metres} + 0.5D))"
    return f"if({metres} = 0, 0, shiftleft(1022 + {exponent}, 20) + shiftleft({metres}, 20 - {exponent}))"


def _little_endian_sql(upper_bits: str) -> str:
    """Build SQL for a double's eight little-endian bytes from its upper 32 bits, using a byte lookup table."""
    upper_bytes = (
        f"substr({_BYTE_LOOKUP_SQL}, shiftright({upper_bits}, {shift}) % 256 + 1, 1)"
        for shift in (0, 8, 16, 24)
    )
    return f"concat(X'00000000', {', '.join(upper_bytes)})"


def with_square_wkb(
    df: DataFrame, minx: str, miny: str, size: int | str = CELL_M
) -> DataFrame:
    """Add geometry_wkb: a square with integer grid coordinates as a 93-byte polygon, ordered SW, SE, NE, NW, SW."""
    bounds = {
        "_west": minx,
        "_south": miny,
        "_east": f"{minx} + {size}",
        "_north": f"{miny} + {size}",
    }
    ring = "_west, _south, _east, _south, _east, _north, _west, _north, _west, _south"
    return (
        df.withColumns(
            {
                name: F.expr(_upper_double_bits_sql(metres))
                for name, metres in bounds.items()
            }
        )
        .withColumns({name: F.expr(_little_endian_sql(name)) for name in bounds})
        .withColumn(
            "geometry_wkb",
            F.expr(f"concat(X'{wkb.QUADRILATERAL_HEADER.hex()}', {ring})"),
        )
        .drop(*bounds)
    )


def box_wkb(minx: str, miny: str, maxx: str, maxy: str) -> Column:
    """Encode a box with arbitrary double coordinates as WKB, in the same layout as :func:`with_square_wkb`."""

    @F.arrow_udf("binary")
    def encode(*bounds: pa.Array) -> pa.Array:
        boxes = np.column_stack([arrays.doubles(bound) for bound in bounds])
        return arrays.to_binary_column(
            wkb.quadrilaterals(boxes[:, [0, 2, 2, 0]], boxes[:, [1, 1, 3, 3]])
        )

    return encode(*map(F.expr, (minx, miny, maxx, maxy)))


def box_geojson(minx: str, miny: str, maxx: str, maxy: str) -> Column:
    """Encode a bounding box as a GeoJSON polygon string."""
    corners = [(minx, miny), (maxx, miny), (maxx, maxy), (minx, maxy), (minx, miny)]
    ring = ", ".join(f"array({x}, {y})" for x, y in corners)
    return F.expr(
        f"to_json(named_struct('type', 'Polygon', 'coordinates', array(array({ring}))))"
    )


def transform_cell(easting: str, northing: str, target_srid: int) -> Column:
    """Reproject a cell's centre and footprint to the target CRS as ``struct<x, y, geometry_wkb>``."""
    corner_and_centre_offsets = CELL_M * np.array(
        [[0, 1, 1, 0, 0.5], [0, 0, 1, 1, 0.5]]
    )

    @F.arrow_udf("x double, y double, geometry_wkb binary")
    def transform(*origin: pa.Array) -> pa.Array:
        east, north = (
            arrays.doubles(axis)[:, None] + offsets
            for axis, offsets in zip(origin, corner_and_centre_offsets)
        )
        x, y = projection.transform(east, north, GRID_SRID, target_srid)
        footprint = arrays.to_binary_column(wkb.quadrilaterals(x[:, :4], y[:, :4]))
        return arrays.to_struct_column(x=x[:, 4], y=y[:, 4], geometry_wkb=footprint)

    return transform(F.expr(easting), F.expr(northing))


def _to_nullable_struct(shapes: wkb.Shapes, **fields) -> pa.Array:
    return arrays.to_struct_column(**fields).take(
        pa.array(np.cumsum(shapes.readable) - 1, mask=~shapes.readable)
    )


def parse_wkb(geometry_wkb: str) -> Column:
    """Parse a WKB polygon into ``struct<minx, miny, maxx, maxy, area, edges>``; null if parsing fails.

    The input must be a complete 2D Polygon or MultiPolygon in either byte order, with no empty parts and
    only closed rings of four or more finite points. Edges are oriented with the interior on their left.
    """

    @F.arrow_udf(
        f"{_SHAPE_METRICS_SCHEMA}, edges array<struct<x1: double, y1: double, x2: double, y2: double>>"
    )
    def decode(blobs: pa.Array) -> pa.Array:
        shapes = wkb.Shapes(blobs.to_pylist())
        offsets, endpoints = shapes.edges()
        edges = pa.ListArray.from_arrays(offsets, arrays.to_struct_column(**endpoints))
        return _to_nullable_struct(shapes, **shapes.measures(), edges=edges)

    return once(decode)(F.expr(geometry_wkb))


def is_parsable_wkb(geometry_wkb: str) -> Column:
    """Return whether :func:`parse_wkb` can parse the geometry."""

    @F.arrow_udf("boolean")
    def is_parsable(blobs: pa.Array) -> pa.Array:
        return pa.array(wkb.Shapes(blobs.to_pylist()).readable)

    return once(is_parsable)(F.expr(geometry_wkb))


def transform_shape(geometry_wkb: str, source_srid: Srid, target_srid: Srid) -> Column:
    """Reproject every vertex of a WKB polygon to the target CRS; null if parsing fails.

    The result struct contains little-endian geometry_wkb, its envelope and area, and polygon_count,
    hole_count and vertex_count. If the SRIDs are equal, only the byte order changes.
    """

    @F.arrow_udf(
        f"geometry_wkb binary, {_SHAPE_METRICS_SCHEMA}, polygon_count int, hole_count int, vertex_count int"
    )
    def transform(blobs: pa.Array, *srids: pa.Array) -> pa.Array:
        shapes = wkb.Shapes(blobs.to_pylist())
        vertex_srids = (shapes.per_point(arrays.doubles(srid)) for srid in srids)
        shapes.move_to(*projection.transform(shapes.x, shapes.y, *vertex_srids))
        encoded = pa.array(shapes.to_wkb(), pa.binary())
        return _to_nullable_struct(
            shapes, geometry_wkb=encoded, **shapes.measures(), **shapes.counts()
        )

    return once(transform)(
        *(F.expr(str(arg)) for arg in (geometry_wkb, source_srid, target_srid))
    )


def _orientation_sql(x: str, y: str) -> str:
    """Build SQL for an orientation test: positive left of the edge ``e``, negative right of it.

    Avoiding division keeps the result exactly 0 for a point on the edge.
    """
    return f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"


def _edge_bbox_overlaps_sql(minx: str, miny: str, maxx: str, maxy: str) -> str:
    return (
        f"least(e.x1, e.x2) <= {maxx} AND greatest(e.x1, e.x2) >= {minx} AND "
        f"least(e.y1, e.y2) <= {maxy} AND greatest(e.y1, e.y2) >= {miny}"
    )


def _positive_winding_sql(edges: str, x: str, y: str) -> str:
    """Build SQL testing for a positive winding number: more northward than southward edges east of the point."""
    return f"""aggregate({edges}, 0, (turns, e) -> CASE
        WHEN (e.y1 <= {y}) = (e.y2 <= {y}) OR ({_orientation_sql(x, y)} > 0) != (e.y2 > e.y1) THEN turns
        WHEN e.y2 > e.y1 THEN turns + 1 ELSE turns - 1 END) > 0"""


def covers_point(edges: str, x: str, y: str) -> Column:
    """Return whether a point lies inside a polygon or on its boundary.

    Edges entirely north or south of the point may be omitted.
    """
    on_boundary = f"exists({edges}, e -> {_edge_bbox_overlaps_sql(x, y, x, y)} AND {_orientation_sql(x, y)} = 0)"
    return F.expr(f"{_positive_winding_sql(edges, x, y)} OR {on_boundary}")


def intersects_box(edges: str, minx: str, miny: str, maxx: str, maxy: str) -> Column:
    """Return whether a polygon intersects a closed box. Edges entirely north or south of the box may be omitted."""
    orientations = ", ".join(
        _orientation_sql(x, y) for x in (minx, maxx) for y in (miny, maxy)
    )
    edge_intersects = f"{_edge_bbox_overlaps_sql(minx, miny, maxx, maxy)} AND least({orientations}) <= 0 AND greatest({orientations}) >= 0"
    return F.expr(
        f"{_positive_winding_sql(edges, minx, miny)} OR exists({edges}, e -> {edge_intersects})"
    )


def area_in_cell(edges: str, easting: str, northing: str) -> Column:
    """Compute the intersection area of a polygon and a cell.

    By Green's theorem, each edge contributes its rise within the cell's row times the mean width of the
    cell west of that edge. Edges entirely north or south of the cell may be omitted.
    """
    ya, yb = (
        f"least(greatest(e.{y}, {northing}), {northing} + {CELL_M})"
        for y in ("y1", "y2")
    )
    xa, xb = (
        f"e.x1 - {easting} + (e.x2 - e.x1) * ({y} - e.y1) / (e.y2 - e.y1)"
        for y in (ya, yb)
    )
    segments = f"transform(filter({edges}, e -> e.y1 != e.y2), e -> struct({xa} AS xa, {xb} AS xb, {yb} - {ya} AS rise))"
    wa, wb = (f"least(greatest(p.{x}, 0), {CELL_M})" for x in ("xa", "xb"))
    east_of_cell = f"(greatest(p.xb, {CELL_M}) - greatest(p.xa, {CELL_M}))"
    mean_width = f"if(p.xa = p.xb, {wa}, (({wb} - {wa}) * ({wa} + {wb}) / 2 + {CELL_M} * {east_of_cell}) / (p.xb - p.xa))"
    return F.expr(
        f"aggregate({segments}, 0D, (total, p) -> total + p.rise * {mean_width})"
    )
