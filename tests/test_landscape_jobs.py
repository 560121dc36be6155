"""Tests for cell neighbourhood jobs, checked against reference graph traversals."""

from collections import Counter

from gridloom.plans import change, landscape
from tests.support import neighbours, shapes
from tests.support.compare import assert_rows
from tests.support.dataset import group_by_key
from tests.support.geodesy import grid_ref
from tests.support.neighbours import EDGE_OFFSETS, around


def test_segments_match_reference(spark, data):
    assert_rows(
        landscape.segment_fields(spark, data.folder), neighbours.segments(data.vectors)
    )


def test_change_patches_match_reference(spark, data):
    assert_rows(
        change.change_patches(spark, data.folder),
        neighbours.change_patches(data.vectors),
    )


def test_holes_are_filled_from_outside_in(spark, data):
    assert_rows(
        landscape.hole_fill(spark, data.folder), neighbours.fill_holes(data.vectors)
    )


def test_labels_propagate_from_nearest_seed(spark, data):
    labels_by_cell = group_by_key(
        (point.cell, point.label) for point in data.matched_points if point.label
    )
    seed_labels = {
        cell: Counter(sorted(labels)).most_common(1)[0][0]
        for cell, labels in labels_by_cell.items()
    }
    assert_rows(
        landscape.label_spread(spark, data.folder),
        neighbours.spread_labels(data.vectors, seed_labels),
    )


def test_outlines_cover_exactly_the_loaded_cells(spark, data):
    cells_by_unit = group_by_key(
        ((grid_ref(x, y, 1), year), (year, x, y)) for year, x, y in data.current
    )
    rows = landscape.coverage_outlines(spark, data.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(cells_by_unit)
    for row in rows:
        cells, outline = set(cells_by_unit[row.chunk_ref, row.year]), shapes.decode(
            row.geometry_wkb
        )
        exterior_cells = [
            other
            for cell in cells
            for other in around(cell, EDGE_OFFSETS)
            if other not in cells
        ]
        areas = sorted(
            100 * len(component)
            for component in neighbours.connected_components(
                cells, lambda cell: around(cell, EDGE_OFFSETS)
            )
        )
        assert (row.polygon_count, row.area_m2, row.perimeter_m) == (
            len(areas),
            sum(areas),
            10 * len(exterior_cells),
        )
        assert (
            shapes.is_multi(row.geometry_wkb)
            and sorted(shapes.area([polygon]) for polygon in outline) == areas
        )
        assert all(shapes.holds(outline, (x + 5, y + 5)) for _, x, y in cells)
        assert not any(
            shapes.holds(outline, (x + 5, y + 5)) for _, x, y in exterior_cells
        )
        assert all(
            len(set(ring)) == len(ring) - 1 for polygon in outline for ring in polygon
        ), "a ring touches itself"
