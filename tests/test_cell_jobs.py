"""Tests for jobs that convert and summarise the cell table."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from gridloom.plans import cells, change
from tests.support import geodesy, shapes
from tests.support.compare import assert_rows, collect_rows
from tests.support.dataset import cosine, group_by_key, square
from tests.support.geodesy import grid_ref


def test_geometry_is_deduplicated_across_years(spark, data):
    corners = {cell[1:] for cell in data.current}
    expected = [
        (grid_ref(x, y), shapes.box_wkb(*square(x, y, 10)), 27700, x + 5, y + 5)
        for x, y in corners
    ]
    assert_rows(cells.cells_geometry(spark, data.folder), expected)


def test_export_reprojects_each_cell_to_wgs84(spark, data):
    exported_df = cells.cells_export_wgs84(spark, data.folder)
    expected = [
        (grid_ref(x, y), year, bands, 4326, *geodesy.grid_to_wgs84(x + 5, y + 5))
        for (year, x, y), bands in data.current.items()
    ]
    assert_rows(exported_df.drop("geometry_wkb"), expected)
    geometries_by_ref = group_by_key(
        set(collect_rows(exported_df.select("bng_ref", "geometry_wkb")))
    )
    for x, y in {cell[1:] for cell in data.current}:
        (wkb,) = geometries_by_ref[grid_ref(x, y)]
        ring = [
            geodesy.grid_to_wgs84(*corner)
            for corner in shapes.close_ring(geodesy.corners(*square(x, y, 10)))
        ]
        assert np.abs(np.subtract(shapes.decode(wkb), [[ring]])).max() < 1e-9


def test_blocks_contain_exactly_the_current_rows(spark, data, tmp_path):
    pixels, counts = {}, Counter()
    for (year, x, y), bands in data.current.items():
        row = 999 - y % 10_000 // 10
        col = x % 10_000 // 10
        block_key = grid_ref(x, y, 1), year, row // 20, col // 20
        pixels.setdefault(block_key, np.full((64, 20, 20), -128, np.int8))[
            :, row % 20, col % 20
        ] = bands
        counts[block_key] += 1
    expected = [
        (*block_key, counts[block_key], values.tobytes())
        for block_key, values in pixels.items()
    ]
    assert_rows(cells.cells_to_blocks(spark, data.folder, str(tmp_path)), expected)

    chunks = {(year, x - x % 10_000, y - y % 10_000) for year, x, y in data.current}
    headers_df = spark.read.parquet(f"{tmp_path}/headers").select(
        "chunk_ref", "year", "crs", "width", "affine.*"
    )
    expected = [
        (
            grid_ref(x, y, 1),
            year,
            "EPSG:27700",
            1000,
            10.0,
            0.0,
            float(x),
            0.0,
            -10.0,
            y + 1e4,
        )
        for year, x, y in chunks
    ]
    assert_rows(headers_df, expected)


def test_approx_distinct_cell_count_is_within_tolerance(spark, data):
    refs_by_group = group_by_key(
        (group, row.bng_ref)
        for row in data.cell_rows
        for group in product((row.bng_ref[:2], "ALL"), (str(row.year), "ALL"))
    )
    estimates_df = cells.approx_distinct_cells(spark, data.folder)
    assert_rows(
        estimates_df.drop("distinct_cells"),
        [(*group, len(refs)) for group, refs in refs_by_group.items()],
    )
    for row in estimates_df.collect():
        assert row.distinct_cells == pytest.approx(
            len(set(refs_by_group[row.square_ref, row.period])), rel=0.05, abs=2
        )


def test_change_quantile_rank_error_is_within_half_a_percent(spark, data):
    distances = group_by_key(
        (year, 1 - cosine(vector, data.vectors[year - 1, x, y]))
        for (year, x, y), vector in data.vectors.items()
        if (year - 1, x, y) in data.vectors
    )
    rows = collect_rows(change.approx_change_quantiles(spark, data.folder))
    assert sorted(row[:2] for row in rows) == sorted(
        product(distances, (5, 25, 50, 75, 95, 99))
    )
    for year, percentile, count, distance in rows:
        lower_bound = np.percentile(
            distances[year], percentile - 0.5, method="inverted_cdf"
        )
        upper_bound = np.percentile(distances[year], percentile + 0.5, method="higher")
        assert (
            count == len(distances[year])
            and lower_bound - 1e-9 <= distance <= upper_bound + 1e-9
        )


def test_as_of_timestamp_is_inclusive(spark, odd):
    first_written_at = min(row.written_at for row in odd.cell_rows)
    expected = {
        (row.bng_ref, row.year)
        for row in odd.cell_rows
        if row.written_at == first_written_at
    }
    assert_rows(
        cells.cells_as_of(spark, odd.folder, first_written_at).select(
            "bng_ref", "year"
        ),
        expected,
    )
