"""Tests for raster catalogue jobs, checked against brute-force loops over all entries and chunks."""

import json
import math
from collections import Counter

from gridloom.plans import catalogue
from tests.support import geodesy, shapes
from tests.support.compare import assert_rows
from tests.support.dataset import EXTENT, group_by_key


def test_entries_are_normalised(spark, data):
    expected = [
        (e.entry_id, e.path, e.key, e.crs, e.year, e.problem is None)
        for e in data.entries
    ]
    assert_rows(catalogue.index_normalise(spark, data.folder), expected)


def test_scan_keeps_footprints_intersecting_grid_extent(spark, data):
    bbox = geodesy.envelope(
        geodesy.grid_to_wgs84(*point) for point in geodesy.densify_box(*EXTENT)
    )
    expected = []
    for entry in data.entries:
        if (
            entry.year in (2024, 2025)
            and entry.footprint
            and shapes.intersects_box(entry.footprint, bbox)
        ):
            is_inside = all(
                shapes.boxes_intersect((*point, *point), bbox)
                for point in shapes.vertices(entry.footprint)
            )
            expected.append(
                (entry.entry_id, entry.year, entry.path, entry.crs, is_inside)
            )
    assert_rows(catalogue.index_scan_extent(spark, data.folder), expected)


def test_chunk_tile_matches_are_ranked_in_merge_order(spark, data):
    by_unit = group_by_key(
        ((geodesy.grid_ref(*chunk, 1), e.year), e)
        for e in data.entries
        for chunk in e.chunks
    )
    expected = []
    for unit, entries in by_unit.items():
        by_path = group_by_key(
            (entry.path, (entry.entry_id, entry.crs)) for entry in entries
        )
        for rank, path in enumerate(sorted(by_path), start=1):
            expected.append(
                (*unit, path, min(by_path[path])[1], len(by_path[path]), rank)
            )
    assert_rows(catalogue.chunk_tile_matches(spark, data.folder), expected)


def test_bounding_boxes_are_exported_without_rounding(spark, data):
    boxes = {
        entry.entry_id: list(entry.bbox.values())
        for entry in data.entries
        if entry.bbox
    }
    boxes = {
        entry_id: bbox
        for entry_id, bbox in boxes.items()
        if None not in bbox and math.isfinite(sum(bbox))
    }
    result_df = catalogue.index_box_geojson(spark, data.folder)
    assert_rows(
        result_df.drop("geojson"),
        [(entry_id, shapes.box_wkb(*bbox), 4326) for entry_id, bbox in boxes.items()],
    )
    for row in result_df.collect():
        ring = [
            list(point)
            for point in shapes.close_ring(geodesy.corners(*boxes[row.entry_id]))
        ]
        assert json.loads(row.geojson) == {"type": "Polygon", "coordinates": [ring]}


def test_store_audit_reports_first_failed_check(spark, data):
    entries_by_key = group_by_key(
        (entry.key, entry) for entry in data.entries if entry.chunks
    )
    delivery_counts = Counter(delivery.object_key for delivery in data.deliveries)
    block_counts = Counter(key for key, _, _ in data.current_blocks)

    def get_expected_status(key):
        header = data.headers.get(key)
        if key not in entries_by_key:
            return "unlisted"
        if not header:
            return "no_header"
        if not any(entry.stored for entry in entries_by_key[key]):
            return "crs_mismatch"
        if not block_counts[key]:
            return "no_blocks"
        expected_blocks = math.ceil(header.width / header.block_size) * math.ceil(
            header.height / header.block_size
        )
        return "incomplete" if block_counts[key] < expected_blocks else "ok"

    keys = {*entries_by_key, *data.headers, *delivery_counts}
    expected = [
        (
            key,
            len(entries_by_key.get(key, [])),
            delivery_counts[key],
            get_expected_status(key),
        )
        for key in keys
    ]
    assert_rows(catalogue.index_store_audit(spark, data.folder), expected)
