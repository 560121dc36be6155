"""Streaming jobs, each backfilled from its source table in several micro-batches and across a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.config import RegridConfig
from gridloom.constants import PUBLISHED_YEARS
from gridloom.sources.tables import open_tables
from gridloom.streaming.blocks import LiveRegrid, TileCompletion
from gridloom.streaming.catalogue import ChunkQueue, CleanCatalogue
from gridloom.streaming.cells import ChangeAlerts, LoadProgress
from gridloom.streaming.points import ClassSignatures
from gridloom.streaming.replay import replay
from gridloom.workspace import make_scratch_path


def stream_regrid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the cell table up to date as raster blocks arrive, are corrected or are blanked."""
    tables = open_tables(spark, data_dir)
    job_dir = output_dir or make_scratch_path(spark, "live_regrid")
    job = LiveRegrid(
        spark,
        job_dir,
        tables["tile_index"],
        tables["tile_headers"],
        RegridConfig(PUBLISHED_YEARS),
    )
    return replay(job, tables)


def stream_tile_completion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track incoming blocks and report when each raster has been fully delivered."""
    tables = open_tables(spark, data_dir)
    job_dir = output_dir or make_scratch_path(spark, "completion")
    return replay(TileCompletion(spark, job_dir, tables["tile_headers"]), tables)


def stream_index_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a clean catalogue with the latest entry for each raster."""
    return replay(
        CleanCatalogue(spark, output_dir or make_scratch_path(spark, "catalogue")),
        open_tables(spark, data_dir),
    )


def stream_chunk_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a daily queue of chunks to regrid from newly published entries."""
    return replay(
        ChunkQueue(spark, output_dir or make_scratch_path(spark, "queue")),
        open_tables(spark, data_dir),
    )


def stream_load_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor appends to the cell table, aggregated by hour."""
    return replay(
        LoadProgress(spark, output_dir or make_scratch_path(spark, "progress")),
        open_tables(spark, data_dir),
    )


def stream_change_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise and retract land-change alerts as cells of any year are loaded or reloaded."""
    return replay(
        ChangeAlerts(spark, output_dir or make_scratch_path(spark, "alerts")),
        open_tables(spark, data_dir),
    )


def stream_class_signatures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running mean embedding for each land-cover class as field observations arrive."""
    tables = open_tables(spark, data_dir)
    job_dir = output_dir or make_scratch_path(spark, "signatures")
    return replay(ClassSignatures(spark, job_dir, tables.cells), tables)
