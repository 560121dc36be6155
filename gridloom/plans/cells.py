"""Jobs that validate, maintain, convert and summarise the cell table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.constants import WGS84_SRID
from gridloom.functions.vectors import to_float_vector
from gridloom.operators import cells, history, pyramid, statistics
from gridloom.operators.cells import CELL_KEY, pack_bands
from gridloom.operators.current import current_rows
from gridloom.sources.cell_table import CellTable
from gridloom.sources.tables import BAND_ENCODING, open_tables, write_and_read
from gridloom.spatial import chunk_rasters
from gridloom.workspace import run_concurrently, make_scratch_path

EXPORT_BLOCK_SIZE = 20
# Start time of the second of two loads, used as the default cutoff timestamp.
SECOND_LOAD_TIME = datetime(2026, 3, 1, tzinfo=UTC)


def cells_verify_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a loaded table's schema and count its rows, cells, duplicates and conflicts by year."""
    return cells.counts_by_year(open_tables(spark, data_dir).cells_as_stored)


def cells_dequantise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dequantise the bands of every row, converting nodata to null."""
    dequantised = pack_bands(
        cells.dequantise(open_tables(spark, data_dir).cells_as_stored)
    )
    return dequantised.select(
        *CELL_KEY, "bands", "easting", "northing", "chunk_ref", "written_at"
    )


def cells_float_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each current row to a single-precision vector, with its norm and missing band count."""
    current = current_rows(open_tables(spark, data_dir).cells)
    return current.withColumn("vector", to_float_vector("bands")).select(
        *CELL_KEY, "vector.*"
    )


def cells_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a geometry table for all loaded cells, shared across years."""
    return cells.build_geometry_table(open_tables(spark, data_dir).cells)


def cells_export_wgs84(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the current rows to a directory with their centres and outlines in WGS84, for mapping tools."""
    reprojected = cells.with_projected_geometry(
        current_rows(open_tables(spark, data_dir).cells), WGS84_SRID
    )
    export = reprojected.selectExpr(
        *CELL_KEY, "bands", "srid", "x AS lon", "y AS lat", "geometry_wkb"
    )
    output_dir = output_dir or make_scratch_path(spark, "export")
    return pack_bands(
        write_and_read(cells.unpack_bands(export), output_dir, **BAND_ENCODING)
    )


def cells_keep_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = SECOND_LOAD_TIME,
) -> DataFrame:
    """Build a deduplicated table from rows written since ``cutoff``, then upsert older rows, keeping the latest per key."""
    source = open_tables(spark, data_dir).cells
    output_dir = output_dir or make_scratch_path(spark, "latest")
    is_newer = F.col("written_at") >= cutoff
    target = CellTable.create(current_rows(source.where(is_newer)), output_dir)
    target.merge(pack_bands(source.where(~is_newer)), history.keep_newer)
    return pack_bands(target.read()).select(*CELL_KEY, "bands", "written_at")


def cells_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's revisions across re-runs with their validity intervals, for point-in-time queries."""
    return history.build_revision_history(open_tables(spark, data_dir).cells)


def cells_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_LOAD_TIME
) -> DataFrame:
    """Return the rows that were current as of ``cutoff`` (inclusive), so that an analysis can be reproduced."""
    visible_rows = open_tables(spark, data_dir).cells.where(
        F.col("written_at") <= cutoff
    )
    return current_rows(visible_rows).select(*CELL_KEY, "bands", "written_at")


def cells_to_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the current rows back to north-up raster blocks, with a header for each chunk and year."""
    source, output_dir = open_tables(
        spark, data_dir
    ).cells, output_dir or make_scratch_path(spark, "blocks")
    blocks, _ = run_concurrently(
        spark,
        lambda: write_and_read(
            chunk_rasters.blocks(source, EXPORT_BLOCK_SIZE), f"{output_dir}/blocks"
        ),
        lambda: chunk_rasters.headers(source, EXPORT_BLOCK_SIZE).write.parquet(
            f"{output_dir}/headers"
        ),
    )
    return blocks


def chunk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage of each chunk per year, with the number of cells added and removed."""
    return cells.coverage_by_chunk(open_tables(spark, data_dir).cells)


def overview_pyramid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 100 m, 1 km, 10 km and 100 km embedding overviews in the same int8 encoding, partitioned by resolution."""
    levels = pyramid.overviews(open_tables(spark, data_dir).cells)
    return write_and_read(
        levels, output_dir or make_scratch_path(spark, "overviews"), "side_m"
    )


def band_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each band per year to detect drift and corrupt bands."""
    return statistics.profile_bands(current_rows(open_tables(spark, data_dir).cells))


def approx_distinct_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct cell count per 100 km square and year from stored, mergeable sketches."""
    sketches = statistics.build_cell_sketches(open_tables(spark, data_dir).cells)
    return statistics.estimate_distinct_cells(
        write_and_read(sketches, output_dir or make_scratch_path(spark, "sketches"))
    )
