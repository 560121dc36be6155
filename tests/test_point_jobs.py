"""Test the jobs that process field observations and user-entered grid references."""

import re
from itertools import product

import numpy as np

from gridloom.plans import points
from tests.support import geodesy, shapes
from tests.support.compare import assert_rows
from tests.support.dataset import EXTENT, square, intersecting_squares
from tests.support.geodesy import grid_ref


def test_valid_points_are_transformed_to_each_crs(spark, data):
    expected_geographic, expected_projected = [], []
    for point in data.points:
        if point.position:
            lon, lat = geodesy.transform(point.x, point.y, point.srid, 4326)
            zone = int(lon // 6) + 31
            expected_geographic.append((point.point_id, lon, lat))
            expected_projected.append(
                (
                    point.point_id,
                    *point.position,
                    zone,
                    *geodesy.transform(lon, lat, 4326, 32600 + zone),
                )
            )
    transformed_df = points.points_transform(spark, data.folder)
    assert_rows(transformed_df.select("point_id", "lon", "lat"), expected_geographic)
    assert_rows(transformed_df.drop("lon", "lat"), expected_projected, tolerance=1e-4)


def test_points_get_grid_refs_at_every_precision(spark, data):
    expected = [
        (point.point_id, *[None] * 9) for point in data.points if not point.cell
    ]
    for point in data.points:
        if point.cell:
            _, x, y = point.cell
            refs = [grid_ref(x, y, digits) for digits in range(5)]
            expected.append(
                (point.point_id, *refs, x, y, 999 - y % 10_000 // 10, x % 10_000 // 10)
            )
    assert_rows(points.points_grid_refs(spark, data.folder), expected)


def test_vectors_are_joined_as_of_observation_year(spark, data):
    def get_expected_match(point):
        if not point.cell:
            return "unplaced", None, None, None, None
        observed_year, x, y = point.cell
        if observed_year is None:
            return "undated", grid_ref(x, y), None, None, None
        for year in range(observed_year, 2000, -1):
            if (year, x, y) in data.vectors:
                return (
                    "ok",
                    grid_ref(x, y),
                    year,
                    observed_year - year,
                    data.vectors[year, x, y],
                )
        return "no_cell", grid_ref(x, y), None, None, None

    expected = [(point.point_id, *get_expected_match(point)) for point in data.points]
    assert_rows(points.points_attach_vectors(spark, data.folder), expected)


def test_buffer_means_use_thirty_metre_radius(spark, data):
    offsets = [
        (dx, dy)
        for dx, dy in product(range(-30, 31, 10), repeat=2)
        if np.hypot(dx, dy) <= 30
    ]
    expected = []
    for point in data.points:
        if point.cell and point.observed_at:
            year, x, y = point.cell
            vectors = [
                data.vectors[cell]
                for dx, dy in offsets
                if (cell := (year, x + dx, y + dy)) in data.vectors
            ]
            expected.append(
                (
                    point.point_id,
                    len(vectors),
                    np.mean(vectors, axis=0) if vectors else None,
                )
            )
    assert_rows(points.points_buffer_means(spark, data.folder), expected)


def test_grid_refs_are_parsed_to_bounding_boxes(spark, data):
    origins_by_prefix = {
        grid_ref(*corner, 0): corner for corner in intersecting_squares(EXTENT, 100_000)
    }

    def parse_grid_ref(raw_ref):
        match = re.fullmatch(
            "([A-Za-z]{2})((?:[0-9]{2}){0,5})", (raw_ref or "").replace(" ", "")
        )
        if not match or match[1].upper() not in origins_by_prefix:
            return [None] * 7
        (x, y), digits = origins_by_prefix[match[1].upper()], len(match[2]) // 2
        side = 10 ** (5 - digits)
        bbox = square(
            x + side * int("0" + match[2][:digits]),
            y + side * int("0" + match[2][digits:]),
            side,
        )
        return match[0].upper(), side, *bbox, shapes.box_wkb(*bbox)

    expected = [
        (lookup.lookup_id, *parse_grid_ref(lookup.grid_ref))
        for lookup in data.rows("ref_lookups", "lookup_id")
    ]
    assert_rows(points.refs_to_boxes(spark, data.folder), expected)
