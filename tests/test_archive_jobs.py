"""Tests for loading catalogued files into a cell table, checked against reading each file in full."""

import sys
from functools import cache

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from gridloom import read_table, rows_in_polygon
from gridloom.plans import archives
from gridloom.workspace import SESSION_DIR_CONF_KEY
from tests.support import geodesy, shapes, tiff_files
from tests.support.compare import assert_rows, get_physical_plan, collect_rows
from tests.support.dataset import YEARS, Dataset, Raster, group_by_key, square
from tests.support.geodesy import grid_ref


class Archive(Dataset):
    def rows(self, table, *key_columns):
        return super().rows(
            "archive_index" if table == "tile_index" else table, *key_columns
        )


@cache
def outcome(folder):
    """Return the expected (listed, missing, failed) path counts per work unit and band values per cell."""
    data, files = Archive(folder), {}
    for file in data.rows("archive_files"):
        image, corrupt_mask = tiff_files.read_tiff_best_effort(file.content)
        files[file.object_key] = image and (
            Raster(None, image.epsg, *image.pixels.shape[:0:-1], image.affine),
            corrupt_mask,
        )
        if image:
            files[file.object_key][0].paint(image.pixels)

    def is_valid_source(entry, chunk):
        raster, corrupt_mask = files.get(entry.key) or (None, None)
        if not raster or entry.crs.upper() != f"EPSG:{raster.srid}":
            return False
        bbox = np.add(
            geodesy.transformed_envelope(square(*chunk, 10_000), raster.srid),
            (-500, -500, 500, 500),
        )
        cols, rows = raster.window(bbox)
        return not corrupt_mask[np.ix_(rows, cols)].any()

    entries_by_unit = group_by_key(
        ((chunk, e.year), e)
        for e in data.entries
        if e.year in YEARS
        for chunk in e.chunks
    )
    counts, cells = {}, {}
    for (chunk, year), entries in entries_by_unit.items():
        listed = {e.path for e in entries}
        missing = {e.path for e in entries if e.key not in files}
        valid_sources = sorted(
            {
                (entry.path, entry.key)
                for entry in entries
                if is_valid_source(entry, chunk)
            }
        )
        counts[grid_ref(*chunk, 1), year] = (
            len(listed),
            len(missing),
            len(listed) - len(missing) - len(valid_sources),
        )
        for raster in (files[key][0] for _, key in valid_sources):
            for x, y in raster.cells:
                if (x - x % 10_000, y - y % 10_000) == chunk:
                    cells.setdefault((year, x, y), raster.nearest((x, y)))
    return counts, cells


def expected_units(folder):
    counts, cells = outcome(folder)
    sums = group_by_key(
        ((grid_ref(x, y, 1), year), bands.sum())
        for (year, x, y), bands in cells.items()
    )
    return [
        (*unit, *path_counts, len(sums.get(unit, [])), sum(sums.get(unit, [])))
        for unit, path_counts in counts.items()
    ]


def test_regrid_loads_each_chunk_from_valid_sources(spark, sample):
    assert_rows(
        archives.regrid_catalogue_files(spark, sample.folder),
        expected_units(sample.folder),
    )


@pytest.fixture
def remote(spark, tmp_path, monkeypatch):
    """Simulate a remote or serverless session by blocking gridloom's access to unsupported APIs."""
    blocked = {
        "sparkContext",
        "_sc",
        "_jvm",
        "_jsc",
        "_jsparkSession",
        "_jdf",
        "rdd",
        "checkpoint",
        "cache",
        "persist",
    }

    def guarded_getattribute(self, name):
        if name in blocked and sys._getframe(1).f_globals["__name__"].startswith(
            "gridloom"
        ):
            raise AttributeError(name)
        return object.__getattribute__(self, name)

    for cls in (SparkSession, DataFrame):
        monkeypatch.setattr(
            cls, "__getattribute__", guarded_getattribute, raising=False
        )
    spark.conf.set(SESSION_DIR_CONF_KEY, f"{tmp_path}/shared")
    yield spark
    spark.conf.unset(SESSION_DIR_CONF_KEY)


def test_regrid_writes_orc_and_records_rejects_without_jvm_access(
    remote, odd, tmp_path
):
    units_df = archives.regrid_catalogue_files(
        remote, odd.folder, str(tmp_path), table_format="orc"
    )
    assert_rows(units_df, expected_units(odd.folder))
    assert any((tmp_path / "cells").rglob("*.orc"))
    rejects = group_by_key(
        (row[0], row[1:3])
        for row in collect_rows(remote.read.orc(f"{tmp_path}/cells_rejects"))
    )
    assert dict(rejects["file"]) == {
        "lost": "missing",
        "cut": "cut",
        "error page": "not_a_tiff",
        "null": "empty",
    }
    assert rejects["window"] == [("a/spoilt strip#TQ28", "bad_tile")]
    assert [reason for _, reason in rejects["index"] + rejects["tile"]] == [
        "no_year",
        "crs_mismatch",
        "crs_mismatch",
    ]


def test_loads_and_queries_region_without_coordinate_columns(spark, data, tmp_path):
    loaded_cells = {
        (year, x, y): bands
        for (year, x, y), bands in outcome(data.folder)[1].items()
        if year >= 2024 and 520_000 <= x < 550_000 and 170_000 <= y < 190_000
    }
    expected = [
        (
            grid_ref(x, y),
            year,
            bands,
            shapes.box_wkb(*square(x, y, 10)),
            sum(cell[0] == year for cell in loaded_cells),
        )
        for (year, x, y), bands in loaded_cells.items()
        if shapes.boxes_intersect(
            square(x, y, 10), (526_975, 176_872, 532_322, 181_313)
        )
    ]
    result_df = archives.region_load_and_query(spark, data.folder, str(tmp_path))
    assert "GreaterThanOrEqual(bng_ref,TQ2696" in get_physical_plan(result_df)
    assert_rows(result_df, expected)
    assert not {"easting", "northing"} & set(
        spark.read.parquet(f"{tmp_path}/cells").columns
    )


@pytest.mark.parametrize("corners", [5, 40])
def test_filter_by_grid_ref_matches_filter_by_coordinates_across_four_squares(
    spark, odd, corners
):
    angles = np.linspace(0, 2 * np.pi, corners, endpoint=False)
    ring = shapes.close_ring(
        [
            f"{500_000 + 45 * np.cos(angle)} {200_000 + 45 * np.sin(angle)}"
            for angle in angles
        ]
    )
    cells_df = read_table(spark, odd.folder, "grid_cells")
    wkt = f"POLYGON (({', '.join(ring)}))"
    expected = collect_rows(rows_in_polygon(cells_df, wkt).select("bng_ref", "year"))
    assert_rows(rows_in_polygon(cells_df.select("bng_ref", "year"), wkt), expected)
