"""Jobs that process the global raster catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridloom.constants import PUBLISHED_YEARS
from gridloom.operators import audit, catalogue
from gridloom.operators.rasters import build_delivery_log
from gridloom.sources.tables import open_tables


def index_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each entry to one path, object key, CRS and year, using whichever catalogue fields supply them."""
    entries = catalogue.normalise(
        open_tables(spark, data_dir)["tile_index"], footprints=False
    )
    return entries.selectExpr(
        "entry_id", "path", "object_key", "crs", "year", "problem IS NULL AS usable"
    )


def index_scan_extent(
    spark: SparkSession, data_dir: str, years: Sequence[int] = PUBLISHED_YEARS[-2:]
) -> DataFrame:
    """Return the entries for the given years whose footprints intersect the grid extent."""
    return catalogue.find_intersecting_entries(
        open_tables(spark, data_dir)["tile_index"], years=years
    )


def index_box_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's bounding box as GeoJSON and as a WKB polygon."""
    return catalogue.build_bbox_geometries(open_tables(spark, data_dir)["tile_index"])


def chunk_tile_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlapping rasters for each chunk and year, with their merge order."""
    return catalogue.assign_merge_order(
        catalogue.join_entries_to_chunks(
            catalogue.find_nearby_entries(open_tables(spark, data_dir)["tile_index"])
        )
    )


def index_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalogue with the stored headers and blocks to find missing and orphaned rasters."""
    store = open_tables(spark, data_dir).rasters
    chunk_entries = catalogue.check_chunk_entries(
        catalogue.find_nearby_entries(store.index), store.headers
    )
    return audit.reconcile(
        chunk_entries, store.headers, build_delivery_log(store.blocks, store.headers)
    )
