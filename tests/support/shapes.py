"""Geometry helpers on nested lists: a shape is a list of polygons, and a polygon is a list of closed rings of points."""

import io
import math
import struct
from itertools import pairwise

from tests.support.geodesy import corners, envelope


def close_ring(points):
    return [*points, points[0]]


def encode(shape, byte_order="<", multi=None):
    """Encode a shape as WKB: a Polygon if it has exactly one part and ``multi`` is not set, otherwise a MultiPolygon."""

    def pack_header(geometry_type, count):
        return struct.pack(f"{byte_order}BII", byte_order == "<", geometry_type, count)

    wkb = pack_header(6, len(shape)) if multi or len(shape) != 1 else b""
    for polygon in shape:
        wkb += pack_header(3, len(polygon))
        for ring in polygon:
            wkb += struct.pack(f"{byte_order}I", len(ring)) + b"".join(
                struct.pack(f"{byte_order}dd", *point) for point in ring
            )
    return wkb


def box_wkb(*bbox):
    return encode([[close_ring(corners(*bbox))]])


def decode(wkb):
    """Decode WKB to a shape, or return None unless it is a well-formed, non-empty (multi)polygon of closed, finite rings."""
    stream = io.BytesIO(wkb or b"")

    def read_values(fmt):
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

    def read_geometry(allowed_types):
        byte_order = "><"[read_values("B")[0]]
        geometry_type, count = read_values(f"{byte_order}II")
        if geometry_type not in allowed_types or not count:
            raise ValueError
        if geometry_type == 6:
            return [read_geometry({3})[0] for _ in range(count)]
        return [
            [
                [
                    read_values(f"{byte_order}dd")
                    for _ in range(read_values(f"{byte_order}I")[0])
                ]
                for _ in range(count)
            ]
        ]

    try:
        shape = read_geometry({3, 6})
    except (struct.error, IndexError, ValueError):
        return None
    rings_closed = all(
        len(ring) >= 4 and ring[0] == ring[-1] for polygon in shape for ring in polygon
    )
    all_finite = all(
        math.isfinite(value) for point in vertices(shape) for value in point
    )
    return shape if rings_closed and all_finite and not stream.read() else None


def is_multi(wkb):
    return 6 in wkb[1:5]


def vertices(shape):
    return [point for polygon in shape for ring in polygon for point in ring]


def edges(shape):
    return [edge for polygon in shape for ring in polygon for edge in pairwise(ring)]


def boxes_intersect(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def _cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _segments_intersect(a, b, c, d):
    straddle = (
        _cross_product(a, b, c) * _cross_product(a, b, d) <= 0
        and _cross_product(c, d, a) * _cross_product(c, d, b) <= 0
    )
    return straddle and boxes_intersect(envelope([a, b]), envelope([c, d]))


def _edges_between(shape, miny, maxy):
    return [
        (a, b)
        for a, b in edges(shape)
        if (a[1] <= maxy or b[1] <= maxy) and (a[1] >= miny or b[1] >= miny)
    ]


def holds(shape, point):
    """Return whether a point is inside the shape (even-odd ray casting) or on its boundary."""
    x, y = point
    candidate_edges = _edges_between(shape, y, y)
    crossings = sum(
        (a[1] > y) != (b[1] > y)
        and x < a[0] + (y - a[1]) / (b[1] - a[1]) * (b[0] - a[0])
        for a, b in candidate_edges
    )
    return crossings % 2 == 1 or any(
        _segments_intersect(a, b, point, point) for a, b in candidate_edges
    )


def intersects_box(shape, bbox):
    """Return whether the shape intersects a bounding box, including its boundary."""
    bbox_ring = close_ring(corners(*bbox))
    candidate_edges = _edges_between(shape, bbox[1], bbox[3])
    return (
        any(boxes_intersect((*a, *a), bbox) for a, _ in candidate_edges)
        or holds(shape, bbox_ring[0])
        or any(
            _segments_intersect(*edge, *side)
            for edge in candidate_edges
            for side in pairwise(bbox_ring)
        )
    )


def _ring_area(ring):
    return abs(sum(_cross_product(ring[0], a, b) for a, b in pairwise(ring))) / 2


def area(shape):
    return sum(
        _ring_area(shell) - sum(map(_ring_area, holes)) for shell, *holes in shape
    )


def _clip_ring(ring, bbox):
    """Clip a ring to a bounding box, one side at a time, using the Sutherland-Hodgman algorithm."""
    for axis, bound, sign in (
        (0, bbox[0], 1),
        (1, bbox[1], 1),
        (0, bbox[2], -1),
        (1, bbox[3], -1),
    ):
        clipped = []
        for a, b in pairwise(ring):
            a_inside = sign * a[axis] >= sign * bound
            b_inside = sign * b[axis] >= sign * bound
            if a_inside:
                clipped.append(a)
            if a_inside != b_inside:
                fraction = (bound - a[axis]) / (b[axis] - a[axis])
                clipped.append(
                    (a[0] + fraction * (b[0] - a[0]), a[1] + fraction * (b[1] - a[1]))
                )
        ring = clipped + clipped[:1]
    return ring


def area_within(shape, bbox):
    return area([[_clip_ring(ring, bbox) for ring in polygon] for polygon in shape])
