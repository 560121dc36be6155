"""Tests for polygon jobs, checked against a brute-force comparison of every polygon and cell."""

import numpy as np
import pytest

from gridloom.plans import areas
from tests.support import geodesy, shapes
from tests.support.compare import assert_rows, collect_rows
from tests.support.dataset import cosine, group_by_key, square


def get_area_vectors(dataset, area, year):
    return np.array(
        [
            dataset.vectors[year, x, y]
            for x, y in sorted(area.centred)
            if (year, x, y) in dataset.vectors
        ]
    )


def test_import_quarantines_invalid_crs_or_geometry(spark, data, tmp_path):
    accepted, rejected = [], []
    for area in data.areas:
        if geodesy.is_supported_srid(area.srid) and area.shape:
            vertices = shapes.vertices(area.shape)
            counts = (
                len(area.shape),
                sum(len(polygon) - 1 for polygon in area.shape),
                len(vertices),
            )
            wkb = shapes.encode(area.shape, multi=shapes.is_multi(area.geometry_wkb))
            accepted.append(
                (
                    area.area_id,
                    "ok",
                    area.srid,
                    *counts,
                    *geodesy.envelope(vertices),
                    wkb,
                )
            )
        else:
            status = (
                "no_crs"
                if area.srid is None
                else (
                    "bad_geometry"
                    if geodesy.is_supported_srid(area.srid)
                    else "unknown_crs"
                )
            )
            rejected.append((area.area_id, status, *[None] * 9))
    assert_rows(
        areas.areas_import(spark, data.folder, str(tmp_path)),
        accepted + rejected,
        tolerance=0,
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("area_id", "status"),
        [row[:2] for row in rejected],
    )
    assert spark.read.parquet(f"{tmp_path}/accepted").select(
        "name", "kind", "srid"
    ).count() == len(accepted)


def test_reprojection_transforms_every_vertex(spark, data):
    sources = {
        area.area_id: area
        for area in data.areas
        if geodesy.is_supported_srid(area.srid) and area.shape
    }
    rows = areas.areas_reproject(spark, data.folder).collect()
    assert sorted(row.area_id for row in rows) == sorted(sources)
    for row in rows:
        source, reprojected = sources[row.area_id], shapes.decode(row.geometry_wkb)
        expected = [
            geodesy.transform(*point, source.srid, 27700)
            for point in shapes.vertices(source.shape)
        ]
        assert row.source_srid == source.srid
        assert np.abs(np.subtract(shapes.vertices(reprojected), expected)).max() <= (
            0 if source.srid == 27700 else 1e-4
        )
        assert row.geometry_wkb == shapes.encode(
            reprojected, multi=shapes.is_multi(source.geometry_wkb)
        )
        assert (row.minx, row.miny, row.maxx, row.maxy) == geodesy.envelope(
            shapes.vertices(reprojected)
        )
        assert row.area_m2 == pytest.approx(shapes.area(reprojected))


def test_export_transforms_every_vertex_to_wgs84(spark, data):
    sources = {
        area.area_id: area
        for area in data.areas
        if geodesy.is_supported_srid(area.srid) and area.shape
    }
    rows = areas.areas_export_wgs84(spark, data.folder).collect()
    assert sorted((row.area_id, row.srid) for row in rows) == [
        (area_id, 4326) for area_id in sorted(sources)
    ]
    for row in rows:
        source = sources[row.area_id]
        assert (row.name, row.kind) == (source.name, source.kind)
        expected = [
            geodesy.transform(*point, source.srid, 4326)
            for point in shapes.vertices(source.shape)
        ]
        assert (
            np.abs(
                np.subtract(shapes.vertices(shapes.decode(row.geometry_wkb)), expected)
            ).max()
            < 1e-9
        )


def test_spatial_join_matches_cells_to_intersecting_areas(spark, data):
    years_by_corner = group_by_key((cell[1:], cell[0]) for cell in data.current)
    expected = [
        (
            area.area_id,
            geodesy.grid_ref(*corner),
            corner in area.centred,
            len(years_by_corner[corner]),
        )
        for area in data.grid_areas
        for corner in area.touched
    ]
    assert_rows(areas.cells_in_areas(spark, data.folder), expected)


def test_mean_vectors_use_cell_centres(spark, data):
    expected = []
    for year in {cell[0] for cell in data.vectors}:
        for area in data.grid_areas:
            vectors = get_area_vectors(data, area, year)
            if len(vectors):
                expected.append(
                    (
                        area.area_id,
                        year,
                        len(vectors),
                        vectors.mean(axis=0),
                        vectors.var(axis=0).sum(),
                    )
                )
    assert_rows(areas.area_mean_vectors(spark, data.folder), expected)


def test_coverage_weights_partial_cells_by_overlap_area(spark, data):
    expected = []
    years = {cell[0] for cell in data.current}
    for area in data.grid_areas:
        total_area = shapes.area(area.shape)
        overlaps = {
            corner: shapes.area_within(area.shape, square(*corner, 10))
            for corner in area.touched
        }
        for year in years:
            covered = sum(
                (
                    overlap
                    for corner, overlap in overlaps.items()
                    if (year, *corner) in data.current
                ),
                0.0,
            )
            expected.append(
                (
                    area.area_id,
                    year,
                    total_area,
                    covered,
                    covered / total_area if total_area else None,
                )
            )
    assert_rows(areas.area_coverage(spark, data.folder), expected, tolerance=1e-4)


def test_change_ranking_is_partitioned_by_area_kind(spark, data):
    changes = []
    for area in data.grid_areas:
        pairs = [
            (data.vectors.get((2024, x, y)), data.vectors.get((2025, x, y)))
            for x, y in area.centred
        ]
        distances = np.array(
            [
                1 - cosine(*pair)
                for pair in pairs
                if pair[0] is not None and pair[1] is not None
            ]
        )
        if len(distances):
            changes.append(
                (
                    area.area_id,
                    area.kind,
                    len(distances),
                    (distances > 0.3).sum(),
                    distances.mean(),
                )
            )
    expected = [
        (*row, rank)
        for rows in group_by_key((row[1], row) for row in changes).values()
        for rank, row in enumerate(
            sorted(rows, key=lambda row: (-row[3], row[0])), start=1
        )
    ]
    assert_rows(areas.area_change_ranking(spark, data.folder), expected)


def test_similarity_search_meets_recall_threshold(spark, data):
    by_area = {
        area.area_id: get_area_vectors(data, area, 2025) for area in data.grid_areas
    }
    mean_vectors = {
        area_id: vectors.mean(axis=0)
        for area_id, vectors in by_area.items()
        if vectors.sum(axis=0).any()
    }
    actual = group_by_key(
        (row[0], row[1:])
        for row in sorted(collect_rows(areas.area_lookalikes(spark, data.folder)))
    )
    assert actual.keys() == mean_vectors.keys()
    hits = []
    for area_id, matches in actual.items():
        exact_scores = {
            other_id: cosine(mean_vectors[area_id], vector)
            for other_id, vector in mean_vectors.items()
            if other_id != area_id
        }
        ranks, match_ids, similarities = zip(*matches)
        assert ranks == (1, 2, 3, 4, 5) and len(set(match_ids)) == 5
        assert similarities == pytest.approx(
            [exact_scores[match_id] for match_id in match_ids], abs=1e-9
        )
        assert matches == sorted(matches, key=lambda match: (-match[2], match[1]))
        hits += [
            similarity >= sorted(exact_scores.values())[-5] - 1e-6
            for similarity in similarities
        ]
    assert np.mean(hits) >= 0.95
