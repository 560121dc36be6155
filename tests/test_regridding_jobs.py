"""Test the regridding jobs against a reference implementation that transforms each cell centre individually."""

import math
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from gridloom import Bounds, RasterStore, RegridConfig, run_regrid
from gridloom.kernels.shift_grid import UNSHIFTED_PROJECTION
from gridloom.plans import regridding
from tests.support import geodesy, odd_tables, tiff_files
from tests.support.compare import assert_rows, collect_rows
from tests.support.dataset import YEARS, Dataset, Raster, group_by_key, square
from tests.support.geodesy import grid_ref
from tests.support.odd_tables import make_cell_row, timestamp_at_day
from tests.support.shapes import box_wkb

LONDON_CHUNKS = (520_000, 170_000, 550_000, 190_000)
WELSH_CHUNKS = (150_000, 150_000, 390_000, 410_000)
BAND_COLUMNS = [(f"a{band:02d}", "tinyint") for band in range(64)]


def filter_cells(cells, bbox, years):
    return {
        (year, x, y): bands
        for (year, x, y), bands in cells.items()
        if year in years and bbox[0] <= x < bbox[2] and bbox[1] <= y < bbox[3]
    }


def with_geometry(cells):
    return [
        (grid_ref(x, y), year, bands, box_wkb(*square(x, y, 10)), 27700)
        for (year, x, y), bands in cells.items()
    ]


def band_sums_by_unit(rows):
    return group_by_key(
        ((year, grid_ref(x, y, 1)), bands.sum()) for (year, x, y), bands in rows
    )


def test_national_run_writes_cells_and_rejects(spark, data, tmp_path):
    assert_rows(
        regridding.regrid_to_table(spark, data.folder, str(tmp_path)),
        with_geometry(data.regridded),
    )
    assert spark.read.parquet(f"{tmp_path}/cells").dtypes[1:65] == BAND_COLUMNS
    skipped = {
        (row.stage, row.subject)
        for row in spark.read.parquet(f"{tmp_path}/cells_rejects").collect()
    }
    not_stored = [
        entry
        for entry in data.entries
        if entry.chunks and entry.year in YEARS and not entry.stored
    ]
    assert {subject for stage, subject in skipped if stage == "tile"} == {
        str(entry.entry_id) for entry in not_stored
    }
    assert {stage for stage, _ in skipped} == {"index", "tile", "block"}


def test_command_line_run_covers_whole_chunks(spark, data):
    expected = with_geometry(filter_cells(data.regridded, LONDON_CHUNKS, (2024, 2025)))
    assert_rows(regridding.regrid_command_line(spark, data.folder), expected)


def test_folder_run_outputs_coordinates_instead_of_geometry(spark, data):
    cells = filter_cells(data.regridded, WELSH_CHUNKS, [2025])
    expected = [
        (grid_ref(x, y), year, bands, x, y) for (year, x, y), bands in cells.items()
    ]
    assert_rows(regridding.regrid_to_folder(spark, data.folder), expected)


def tent(offset):
    return max(1 - abs(offset), 0)


def cubic_convolution(offset, a=-0.5):
    t = abs(offset)
    if t <= 1:
        return (a + 2) * t**3 - (a + 3) * t**2 + 1
    return a * (t**3 - 5 * t**2 + 8 * t - 4) if t < 2 else 0


def interpolate_bands(raster, cell, kernel):
    col, row = raster.cells[cell]
    weighted_sum = np.zeros(64)
    total_weight = np.zeros(64)
    for tap in product(
        *(range(math.floor(coord) - 2, math.floor(coord) + 3) for coord in (row, col))
    ):
        if tap in raster.pixels:
            weight = (
                kernel(tap[0] + 0.5 - row)
                * kernel(tap[1] + 0.5 - col)
                * (raster.pixels[tap] != -128)
            )
            weighted_sum = weighted_sum + weight * raster.pixels[tap]
            total_weight = total_weight + weight
    nodata_mask = raster.nearest(cell) == -128
    mean = weighted_sum / np.where(nodata_mask, 1, total_weight)
    return np.where(
        nodata_mask,
        -128,
        np.clip(np.sign(mean) * np.floor(np.abs(mean) + 0.5), -127, 127),
    )


@pytest.mark.parametrize(
    ("job", "kernel"),
    [(regridding.regrid_bilinear, tent), (regridding.regrid_cubic, cubic_convolution)],
)
def test_interpolation_uses_only_the_selected_source_raster(spark, data, job, kernel):
    expected = {
        (grid_ref(x, y), year): interpolate_bands(
            candidates[min(candidates)], (x, y), kernel
        )
        for (year, x, y), candidates in data.offers.items()
    }
    rows = collect_rows(job(spark, data.folder))
    assert sorted(row[:2] for row in rows) == sorted(expected)
    errors = np.abs([expected[ref, year] - bands for ref, year, bands in rows])
    # With single-precision sums, values near a .5 boundary may round in the opposite direction.
    assert errors.max() <= 1 and errors.mean() < 1e-3


def regrid_tile_files(files):
    """Map each cell to its bands and source object key, using the first file in key order that has data for it."""
    cells = {}
    for file in sorted(files, key=lambda file: file.object_key):
        image = tiff_files.read(file.content)
        if image and file.year is not None:
            raster = Raster(
                file.object_key,
                image.epsg,
                image.pixels.shape[2],
                image.pixels.shape[1],
                image.affine,
            )
            raster.paint(image.pixels)
            for corner in raster.cells:
                cells.setdefault(
                    (file.year, *corner), (raster.nearest(corner), file.object_key)
                )
    return cells


def test_files_are_merged_in_object_key_order(spark, data, tmp_path):
    expected = [
        (grid_ref(x, y), year, *rest)
        for (year, x, y), rest in regrid_tile_files(data.rows("tile_files")).items()
    ]
    assert_rows(
        regridding.regrid_tiff_files(spark, data.folder, str(tmp_path)), expected
    )
    reasons = dict(
        spark.read.parquet(f"{tmp_path}/tables/quarantine.parquet").collect()
    )
    for file in data.rows("tile_files"):
        if tiff_files.read(file.content):
            assert reasons.get(file.object_key) == (
                "no_year" if file.year is None else None
            )
        else:
            assert reasons[file.object_key]


def test_windowed_tiff_regrid_matches_full_regrid_within_chunk(spark, sample):
    cells = regrid_tile_files(sample.rows("tile_files"))
    _, east, north = min(cells)
    chunk = square(east - east % 10_000, north - north % 10_000, 10_000)
    chunk_cells = filter_cells(cells, chunk, {year for year, _, _ in cells})
    expected = [
        (grid_ref(x, y), year, *rest) for (year, x, y), rest in chunk_cells.items()
    ]
    assert len(expected) < len(cells)
    assert_rows(
        regridding.regrid_tiff_window(
            spark, sample.folder, bounds=Bounds(*square(east, north, 1))
        ),
        expected,
    )


def test_append_preserves_existing_rows(spark, data):
    expected = []
    for (year, chunk), sums in band_sums_by_unit(data.regridded.items()).items():
        num_runs = 2 if year == 2024 else 1
        expected.append(
            (year, chunk, num_runs * len(sums), len(sums), num_runs * sum(sums))
        )
    assert_rows(regridding.regrid_append_runs(spark, data.folder), expected)


def test_replace_overwrites_only_chunks_in_run_output(spark, data):
    old = band_sums_by_unit((row.cell, row.bands) for row in data.cell_rows)
    new = band_sums_by_unit(
        filter_cells(data.regridded, LONDON_CHUNKS, (2024, 2025)).items()
    )
    expected = [
        (*unit, unit in new, len(sums), sum(sums)) for unit, sums in (old | new).items()
    ]
    assert old.keys() & new.keys()
    assert_rows(regridding.regrid_replace_chunks(spark, data.folder), expected)


def test_merge_reports_upsert_action_per_cell(spark, data):
    old, new = data.current, data.regridded

    def get_merge_action(cell):
        if cell in old and cell in new:
            return "unchanged" if np.array_equal(old[cell], new[cell]) else "updated"
        return "kept" if cell in old else "inserted"

    expected = [
        (grid_ref(*cell[1:]), cell[0], bands, get_merge_action(cell))
        for cell, bands in (old | new).items()
    ]
    assert_rows(regridding.regrid_merge_cells(spark, data.folder), expected)


def test_rejects_include_every_skipped_input(spark, data, tmp_path):
    skipped = Counter(
        ("index", str(entry.entry_id), entry.problem)
        for entry in data.entries
        if entry.problem
    )
    for entry in data.entries:
        if entry.chunks and not entry.stored:
            skipped[
                "tile",
                str(entry.entry_id),
                "crs_mismatch" if entry.key in data.headers else "no_header",
            ] += 1
    for block in data.deliveries:
        if block.problem:
            skipped[
                "block",
                f"{block.object_key}#{block.block_row}#{block.block_col}",
                block.problem,
            ] += 1
    assert_rows(
        regridding.regrid_rejects(spark, data.folder, str(tmp_path)),
        [(*key, n) for key, n in skipped.items()],
    )
    by_reason = group_by_key(
        ((stage, reason), n) for (stage, _, reason), n in skipped.items()
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/counts"),
        [(*key, len(n), sum(n)) for key, n in by_reason.items()],
    )


def test_chunks_with_newer_blocks_or_catalogue_entries_are_stale(spark, tmp_path):
    tables = odd_tables.RasterTablesBuilder()
    rng = np.random.default_rng(0)
    for year in (2023, 2024, 2025, 2022):
        tables.add(
            str(year),
            odd_tables.make_image((529_980, 185_000), 32630, (8, 16), rng),
            year,
        )
    tables.deliver("2025", 0, 0, tables.blocks[0]["pixels"], timestamp_at_day(2))
    tables.deliver("2025", 0, 1, None, timestamp_at_day(3))
    year_easting_pairs = product((2022, 2024, 2025), (529_990, 530_000, 600_000))
    loaded_rows = [
        make_cell_row(year, x, 185_000, 1, timestamp_at_day(1))
        for year, x in year_easting_pairs
    ]
    expected = [
        *(
            (
                chunk,
                2022,
                timestamp_at_day(0),
                timestamp_at_day(1.2),
                timestamp_at_day(1),
                "stale",
            )
            for chunk in ("TQ28", "TQ38")
        ),
        *(
            (chunk, 2023, timestamp_at_day(0), timestamp_at_day(0), None, "not_loaded")
            for chunk in ("TQ28", "TQ38")
        ),
        *(
            (
                chunk,
                2024,
                timestamp_at_day(0),
                timestamp_at_day(0.4),
                timestamp_at_day(1),
                "fresh",
            )
            for chunk in ("TQ28", "TQ38")
        ),
        (
            "TQ28",
            2025,
            timestamp_at_day(2),
            timestamp_at_day(0.8),
            timestamp_at_day(1),
            "stale",
        ),
        (
            "TQ38",
            2025,
            timestamp_at_day(0),
            timestamp_at_day(0.8),
            timestamp_at_day(1),
            "fresh",
        ),
    ]
    folder = odd_tables.write_tables(
        tmp_path, grid_cells=loaded_rows, **tables.as_dict()
    )
    assert_rows(regridding.chunk_freshness(spark, folder), expected)


def test_nodata_only_chunks_are_fresh_after_run(spark, tmp_path):
    tables = odd_tables.RasterTablesBuilder()
    image = odd_tables.make_image(
        odd_tables.LONDON, 32630, (8, 8), np.random.default_rng(0)
    )
    tables.add("sea", image._replace(pixels=np.full_like(image.pixels, -128)), 2024)
    tables.add("blanked", image, 2025)
    tables.deliver("blanked", 0, 0, b"\x80" * 64 * 8 * 8, timestamp_at_day(1))
    for name, rows in tables.as_dict().items():
        odd_tables.make_input_df(spark, name, rows).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    config = RegridConfig([2024, 2025], output_path=f"{tmp_path}/grid_cells.parquet")
    assert run_regrid(RasterStore.read(spark, str(tmp_path)), config).read().isEmpty()
    status_df = regridding.chunk_freshness(spark, str(tmp_path)).select(
        "chunk_ref", "year", "status"
    )
    assert_rows(status_df, [("TQ38", 2024, "fresh"), ("TQ38", 2025, "fresh")])


def test_cells_outside_shift_grid_coverage_are_flagged_and_counted(spark, tmp_path):
    tables = odd_tables.RasterTablesBuilder()
    rng = np.random.default_rng(0)
    for key, easting in (("surveyed", 532_500), ("beside a filler", 535_500)):
        tables.add(
            key, odd_tables.make_image((easting, 181_400), 32630, (8, 8), rng), 2025
        )
    # Synthetic shift grid: positions are offset 20 m east of the Helmert transform result.
    nodes = []
    for x, y in product(range(531_000, 538_000, 1000), range(180_000, 184_000, 1000)):
        easting, northing = geodesy.transform(
            *map(float, UNSHIFTED_PROJECTION.unproject(x, y)), 4326, 27700
        )
        east_shift = -9999.0 if (x, y) == (535_000, 181_000) else easting - x + 20
        nodes += [
            {"x": x, "y": y, "east_shift": east_shift, "north_shift": northing - y}
        ] * 2
    data = Dataset(
        odd_tables.write_tables(tmp_path, datum_shifts=nodes, **tables.as_dict())
    )

    expected = [
        (
            (grid_ref(x + 20, y), bands, True)
            if x < 534_000
            else (grid_ref(x, y), bands, False)
        )
        for (_, x, y), bands in data.regridded.items()
    ]
    cells_df = regridding.regrid_shift_grid(spark, data.folder, f"{tmp_path}/run")
    assert_rows(cells_df.select("bng_ref", "bands", "shifted"), expected)
    unshifted_count = sum(not shifted for *_, shifted in expected)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/run/cells_unshifted"),
        [("TQ38", 2025, unshifted_count)],
    )


def test_provenance_counts_candidate_and_selected_cells(spark, data):
    flags_by_source = group_by_key(
        (
            (grid_ref(x, y, 1), year, path),
            (1, path == min(candidates), len(candidates) == 1),
        )
        for (year, x, y), candidates in data.offers.items()
        for path in candidates
    )
    expected = [
        (*key, *np.sum(flags, axis=0)) for key, flags in flags_by_source.items()
    ]
    assert_rows(regridding.merge_provenance(spark, data.folder), expected)


def test_seam_agreement_compares_overlapping_cells(spark, data):
    max_diffs = []
    for (year, x, y), candidates in data.offers.items():
        for left, right in combinations(
            sorted(set(candidates.values()), key=lambda raster: raster.key), 2
        ):
            band_diffs = [
                abs(a - b)
                for a, b in zip(left.nearest((x, y)), right.nearest((x, y)))
                if -128 not in (a, b)
            ]
            max_diffs.append(
                (
                    (year, left.key, right.key, left.srid != right.srid),
                    max(band_diffs, default=0),
                )
            )
    expected = [
        (*pair, len(diffs), sum(diff <= 1 for diff in diffs), max(diffs))
        for pair, diffs in group_by_key(max_diffs).items()
    ]
    assert_rows(regridding.seam_agreement(spark, data.folder), expected)


def test_small_datum_shift_changes_source_pixel_for_some_cells(spark, sample):
    baseline = {
        (grid_ref(x, y), year): bands.tolist()
        for (year, x, y), bands in sample.regridded.items()
    }
    source_pixels = {
        tuple(bands)
        for raster in sample.rasters.values()
        for bands in raster.pixels.values()
    }
    rows = collect_rows(regridding.regrid_shift_grid(spark, sample.folder))
    assert (
        len({row[:2] for row in rows}) == len(rows)
        and abs(len(rows) / len(baseline) - 1) < 0.03
    )
    assert all(tuple(row[2]) in source_pixels for row in rows)
    assert 0.4 < sum(baseline.get(row[:2]) == row[2] for row in rows) / len(rows) < 0.95
