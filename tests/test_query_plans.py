"""Check the jobs' physical plans for predicate pushdown, column pruning and shuffle counts."""

import re

import pytest

from gridloom import RasterStore, RegridConfig, regrid
from gridloom.config import LONDON
from gridloom.operators.rasters import BadLengthTracker
from gridloom.operators.regrid import Regridder
from gridloom.plans import areas, catalogue, cells, change, landscape, points, requests
from gridloom.run import find_skipped_inputs, find_store_sources
from tests.support.compare import get_physical_plan


def count_column_shuffles(column, df):
    """Count the shuffles in the physical plan whose input includes the given column."""
    return sum(
        f"{column}#" in columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", get_physical_plan(df))
    )


def get_pushed_filters(df):
    return " ".join(re.findall("PushedFilters: (.*)", get_physical_plan(df)))


@pytest.mark.parametrize(
    "job",
    [
        areas.area_mean_vectors,
        cells.cells_revision_history,
        change.medoid_composite,
        change.year_change,
        landscape.focal_texture,
        landscape.spatial_variogram,
        points.points_buffer_means,
    ],
)
def test_vectors_are_shuffled_once(spark, sample, job):
    assert count_column_shuffles("bands", job(spark, sample.folder)) == 1


def test_regrid_pushes_down_raster_filters_and_shuffles_pixels_once(spark, sample):
    cells_df = regrid(
        RasterStore.read(spark, sample.folder), RegridConfig([2024, 2025], LONDON)
    )
    assert (
        count_column_shuffles("pixels", cells_df),
        count_column_shuffles("bands", cells_df),
    ) == (1, 0)
    assert "In(object_key" in get_pushed_filters(
        cells_df
    ) and "LessThanOrEqual(block_row" in get_pushed_filters(cells_df)


def test_run_with_many_rasters_pushes_down_filters_and_scans_pixels_once(
    spark, sample, monkeypatch
):
    monkeypatch.setattr("gridloom.operators.joins.PUSHED_VALUES", 2)
    store = RasterStore.read(spark, sample.folder)
    config = RegridConfig(range(2017, 2026))
    tracker = BadLengthTracker()
    cells_df = Regridder(find_store_sources(store, config)).cells(store.blocks, tracker)
    assert "GreaterThanOrEqual(object_key" in get_pushed_filters(cells_df)
    cells_df.write.format("noop").mode("append").save()
    dfs = cells_df, find_skipped_inputs(store, config), tracker.deliveries()
    assert [
        len(re.findall("ReadSchema: .*pixels", get_physical_plan(df))) for df in dfs
    ] == [1, 0, 0]


def test_spatial_and_temporal_filters_are_pushed_down(spark, sample):
    catalogue_filters = get_pushed_filters(
        catalogue.index_scan_extent(spark, sample.folder)
    )
    assert (
        "GreaterThanOrEqual(bbox.xmax" in catalogue_filters
        and "LessThan(datetime" in catalogue_filters
    )
    assert "GreaterThanOrEqual(easting" in get_pushed_filters(
        areas.cells_in_polygon(spark, sample.folder)
    )


@pytest.mark.parametrize(
    "job",
    [
        areas.area_coverage,
        areas.cells_in_areas,
        catalogue.index_store_audit,
        requests.request_backlog,
    ],
)
def test_spatial_joins_use_equi_joins_and_prune_band_columns(spark, sample, job):
    assert not re.search(
        "NestedLoop|Cartesian|a00", get_physical_plan(job(spark, sample.folder))
    )
