"""Test the run request jobs against brute-force iteration over every requested grid square."""

from collections import Counter
from itertools import product

from gridloom.plans import requests
from tests.support import geodesy
from tests.support.compare import assert_rows
from tests.support.dataset import EXTENT, square, intersecting_squares


def test_valid_requests_are_stored_and_invalid_requests_quarantined(
    spark, odd, tmp_path
):
    requests.request_validate(spark, odd.folder, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted").select(
        "request_id", "bounds", "years", "chunk_size"
    )
    assert_rows(
        accepted_df,
        [(r.request_id, r.box, sorted(r.years), r.side) for r in odd.accepted_requests],
    )
    rejected_rows = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert len(rejected_rows) + len(odd.accepted_requests) == len(
        odd.rows("run_requests")
    )
    assert {row.status for row in rejected_rows if row.bounds == "1,2,3"} == {
        "bounds_count"
    }


def test_work_queue_counts_requests_per_grid_square(spark, data):
    digits_by_side = {1000: 2, 10_000: 1, 100_000: 0}
    request_counts = Counter(
        (request.side, corner, year)
        for request in data.accepted_requests
        if request.side in digits_by_side
        for corner, year in product(
            intersecting_squares(request.box, request.side), request.years
        )
    )
    expected = []
    for (side, corner, year), count in request_counts.items():
        bbox = square(*corner, side)
        wgs84_bbox = geodesy.transformed_envelope(bbox, 4326)
        expected.append(
            (
                geodesy.grid_ref(*corner, digits_by_side[side]),
                year,
                *bbox,
                side // 10,
                *wgs84_bbox,
                count,
            )
        )
    assert_rows(requests.request_work_queue(spark, data.folder), expected)


def test_envelopes_match_reference_for_each_method(spark, data):
    expected = []
    for request in data.accepted_requests:
        if intersecting_squares(request.box, 100_000):
            bbox = *map(max, request.box[:2], EXTENT[:2]), *map(
                min, request.box[2:], EXTENT[2:]
            )
            outlines = {
                "two_corners": [bbox[:2], bbox[2:]],
                "four_corners": geodesy.corners(*bbox),
                "dense": geodesy.densify_box(*bbox),
            }
            for method, outline in outlines.items():
                wgs84_bbox = geodesy.envelope(
                    geodesy.grid_to_wgs84(*point) for point in outline
                )
                expected.append((request.request_id, method, *wgs84_bbox))
    assert_rows(requests.request_envelopes(spark, data.folder), expected)


def test_backlog_counts_work_units_by_most_advanced_state(spark, data):
    states = {
        (chunk, entry.year): "listed"
        for entry in data.entries
        for chunk in entry.chunks
    }
    states |= {
        (chunk, entry.year): "ready"
        for entry in data.entries
        if entry.stored
        for chunk in entry.chunks
    }
    states |= {
        ((x - x % 10_000, y - y % 10_000), year): "loaded"
        for year, x, y in data.current
    }
    expected = []
    for request in data.accepted_requests:
        counts = Counter(
            states.get(unit)
            for unit in product(
                intersecting_squares(request.box, 10_000), request.years
            )
        )
        ordered_counts = [
            counts[state] for state in ("loaded", "ready", "listed", None)
        ]
        expected.append((request.request_id, counts.total(), *ordered_counts))
    assert_rows(requests.request_backlog(spark, data.folder), expected)
