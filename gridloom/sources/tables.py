"""The input tables and their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridloom.constants import BAND_NAMES
from gridloom.sources import folders

SCHEMAS = {
    "tile_index": (
        "entry_id bigint, datetime timestamp, year int, "
        "bbox struct<xmin: double, ymin: double, xmax: double, ymax: double>, geometry_wkb binary, "
        "path string, assets array<struct<name: string, href: string>>, "
        "proj_epsg int, crs string, epsg int, properties string, published_at timestamp"
    ),
    "tile_headers": (
        "object_key string, crs string, width int, height int, block_size int, "
        "affine struct<a: double, b: double, c: double, d: double, e: double, f: double>"
    ),
    "raster_blocks": "object_key string, block_row int, block_col int, pixels binary, fetched_at timestamp",
    "tile_files": "object_key string, year smallint, content binary, modified_at timestamp",
    "grid_cells": (
        f"bng_ref string, year smallint, {', '.join(f'{name} tinyint' for name in BAND_NAMES)}, "
        "easting int, northing int, chunk_ref string, written_at timestamp"
    ),
    "study_areas": "area_id bigint, name string, kind string, srid int, geometry_wkb binary",
    "survey_points": (
        "point_id bigint, x double, y double, srid int, observed_at timestamp, "
        "land_cover string, canopy_height double, note string"
    ),
    "ref_lookups": "lookup_id bigint, grid_ref string, year smallint, requested_at timestamp",
    "run_requests": (
        "request_id bigint, bounds string, years string, chunk_size int, resampling string, "
        "table_name string, submitted_at timestamp"
    ),
    "probe_vectors": "probe_id bigint, name string, embedding array<float>",
    "datum_shifts": "x int, y int, east_shift double, north_shift double",
}
SCHEMAS |= {
    "archive_index": SCHEMAS["tile_index"],
    "archive_files": SCHEMAS["tile_files"],
}

# Sidecar tables that pipeline runs maintain alongside a cell table.
REJECTS_SUFFIX = "_rejects"
UNITS_SUFFIX = "_units"
UNITS_SCHEMA = "chunk_ref string, year smallint, run_at timestamp"

# Delta-encoded band columns are as small as dictionary-encoded ones and a third faster to write.
BAND_ENCODING = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_parquet_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it has no data files yet."""
    return spark.read.schema(schema).parquet(
        *([path] if folders.list_data_files(spark, path) else [])
    )


def write_and_read(
    df: DataFrame, path: str, *partition_columns: str, **options: str
) -> DataFrame:
    """Write a new Parquet table and read it back, preserving column order and types."""
    df.write.options(**options).partitionBy(*partition_columns).parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.selectExpr(*df.columns) if partition_columns else stored


@dataclass(frozen=True)
class RasterStore:
    """The raster catalogue, plus the headers and block deliveries of the stored rasters."""

    index: DataFrame
    headers: DataFrame
    blocks: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RasterStore:
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("tile_index", "tile_headers", "raster_blocks")
            )
        )


@dataclass(frozen=True)
class InputTables:
    """Lazy access to the input tables in a directory. Only the tables a job reads need to exist."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def cells(self) -> DataFrame:
        """The cell table that earlier runs appended to."""
        return self["grid_cells"]

    @property
    def cells_as_stored(self) -> DataFrame:
        """The cell table with its schema inferred from the files, for validation jobs."""
        return self.spark.read.parquet(get_table_path(self.data_dir, "grid_cells"))

    @property
    def finished_units(self) -> DataFrame:
        """The (chunk, year) units completed by earlier runs. Empty if the cell table was produced externally."""
        path = get_table_path(self.data_dir, "grid_cells") + UNITS_SUFFIX
        return read_parquet_if_exists(self.spark, path, UNITS_SCHEMA)

    @property
    def rasters(self) -> RasterStore:
        return RasterStore.read(self.spark, self.data_dir)


def open_tables(spark: SparkSession, data_dir: str) -> InputTables:
    """Return the input tables in ``data_dir``. All built-in jobs use this to load their inputs."""
    return InputTables(spark, data_dir)
