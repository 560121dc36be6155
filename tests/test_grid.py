"""Tests for grid references, grid squares and their geometry."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom import EXTENT, RegridConfig, grid_squares, work_units
from gridloom.functions.geometry import with_square_wkb
from gridloom.functions.grid import DIGITS_BY_SIDE, parent_ref, grid_ref, parse_ref
from tests.support import geodesy, shapes
from tests.support.compare import assert_rows, collect_rows
from tests.support.dataset import square, intersecting_squares


def test_grid_ref_matches_known_locations(spark):
    expected_refs = {
        (410_000, 140_000): "SU10004000",
        (532_319, 181_305): "TQ32318130",
        (259_000, 665_000): "NS59006500",
        (447_000, 1_141_000): "HU47004100",
        (0, 0): "SV00000000",
        (-1, 0): None,
        (700_000, 0): None,
        (0, 1_300_000): None,
    }
    result_df = spark.createDataFrame(list(expected_refs), "x int, y int").withColumn(
        "ref", grid_ref("x", "y")
    )
    assert_rows(result_df, [(*point, ref) for point, ref in expected_refs.items()])


def test_half_size_squares_use_quadrant_suffixes(spark):
    refs_df = spark.range(1).select(
        *(grid_ref("537319", "181805", side) for side in (50_000, 5_000, 500))
    )
    assert tuple(refs_df.first()) == ("TQNW", "TQ38SE", "TQ3781NW")


def test_grid_ref_rejects_unsupported_square_size():
    with pytest.raises(ValueError, match="no reference"):
        grid_ref("x", "y", 3000)


@pytest.mark.parametrize("side", DIGITS_BY_SIDE)
def test_grid_ref_round_trips_in_every_100km_square(spark, side):
    rng = np.random.default_rng(side)
    points = [
        tuple(map(int, corner + rng.integers(100_000, size=2)))
        for corner in intersecting_squares(EXTENT, 100_000)
    ]
    refs_df = spark.createDataFrame(points, "x int, y int").withColumn(
        "ref", grid_ref("x", "y", side)
    )
    expected = [
        (geodesy.grid_ref(x, y, DIGITS_BY_SIDE[side]), side, x - x % side, y - y % side)
        for x, y in points
    ]
    assert_rows(
        refs_df.withColumn("square", parse_ref("ref")).select("ref", "square.*"),
        expected,
    )


def test_parent_ref_returns_enclosing_squares(spark):
    refs_df = spark.range(1).select(
        *(parent_ref("'TQ32318130'", side) for side in (100_000, 10_000, 1_000, 100))
    )
    assert tuple(refs_df.first()) == ("TQ", "TQ38", "TQ3281", "TQ323813")


def test_exact_chunk_bounds_return_single_chunk(spark):
    bbox = square(530_000, 180_000, 10_000)
    assert_rows(
        grid_squares(spark, bbox),
        [("TQ38", *bbox, 1000, *geodesy.transformed_envelope(bbox, 4326))],
    )


def test_grid_has_9100_chunks_and_none_outside_extent(spark):
    assert grid_squares(spark).select(F.count_distinct("square_ref")).first()[0] == 9100
    assert grid_squares(spark, (700_000, 0, 800_000, 10)).isEmpty()


def test_creates_one_work_unit_per_square_and_year(spark):
    units_df = work_units(
        spark, RegridConfig([2024, 2025], (530_000, 180_000, 550_000, 200_000))
    )
    expected = [
        (ref, year) for ref in ("TQ38", "TQ39", "TQ48", "TQ49") for year in (2024, 2025)
    ]
    assert_rows(units_df.select("square_ref", "year"), expected)


def test_square_wkb_is_exact_for_every_grid_coordinate(spark):
    corners_df = spark.range(0, 1_300_000, 10).selectExpr(
        "int(id % 700000) AS x", "int(id) AS y"
    )
    rows = collect_rows(with_square_wkb(corners_df, "x", "y"))
    assert len(rows) == 130_000 and all(
        wkb == shapes.box_wkb(*square(x, y, 10)) for x, y, wkb in rows
    )
