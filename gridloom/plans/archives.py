"""End-to-end jobs that ingest a catalogue of published files into a cell table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.config import LONDON, WESTMINSTER, Bounds, RegridConfig
from gridloom.constants import PUBLISHED_YEARS
from gridloom.operators.cells import (
    CELL_KEY,
    UNIT_KEY,
    validate_schema,
    pack_bands,
    summarise_units,
)
from gridloom.operators.chunks import estimate_work
from gridloom.operators.zonal import rows_in_polygon
from gridloom.run import run_regrid
from gridloom.sources import geotiff
from gridloom.sources.archive import FetchResult, fetch
from gridloom.sources.storage import Storage
from gridloom.sources.tables import open_tables
from gridloom.workspace import make_scratch_path, make_unique_name

logger = logging.getLogger(__name__)


def _fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    config: RegridConfig,
    storage: Storage | None,
) -> FetchResult:
    """Fetch the catalogued rasters. If ``storage`` is None, first export ``archive_files`` to a directory."""
    tables = open_tables(spark, data_dir)
    storage = storage or geotiff.export_files(
        tables["archive_files"], f"{output_dir}/files"
    )
    return fetch(tables["archive_index"], storage, config, f"{output_dir}/fetched")


def regrid_catalogue_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    storage: Storage | None = None,
    table_format: str = RegridConfig.table_format,
) -> DataFrame:
    """Run the main pipeline: find rasters in the catalogue, read each chunk's window, regrid and write the cells.

    For each chunk and year with a catalogue entry, returns the listed, missing and failed path counts and a
    summary of the rows written. Skipped entries, files and windows are recorded alongside the table.
    """
    output_dir = output_dir or make_scratch_path(spark, "archive")
    output_options = {
        "table_name": make_unique_name("cells"),
        "output_path": f"{output_dir}/cells",
    }
    config = RegridConfig(PUBLISHED_YEARS, table_format=table_format, **output_options)
    fetched = _fetch(spark, data_dir, output_dir, config, storage)
    unit_summary = summarise_units(
        run_regrid(fetched, config).read()
    ).withColumnRenamed("row_count", "cell_count")
    return fetched.paths_by_unit().join(unit_summary, UNIT_KEY, "left").fillna(0)


def region_load_and_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    storage: Storage | None = None,
    bounds: Bounds = LONDON,
    wkt: str = WESTMINSTER,
) -> DataFrame:
    """Estimate a region's size, load its last two years, compact and validate the table, and filter by polygon.

    The table has grid references and geometry but no coordinate columns. ``year_rows`` is its total row count per year.
    """
    output_dir = output_dir or make_scratch_path(spark, "region")
    output_options = {
        "table_name": make_unique_name("region"),
        "output_path": f"{output_dir}/cells",
    }
    config = RegridConfig(
        PUBLISHED_YEARS[-2:], bounds, coordinates=False, **output_options
    )
    estimate = estimate_work(spark, config)
    logger.info(
        "%d chunks can give at most %d rows", estimate.squares, estimate.most_rows
    )

    table = run_regrid(_fetch(spark, data_dir, output_dir, config, storage), config)
    table.compact()

    cells = table.read()
    validate_schema(cells)
    counts_by_year = dict(cells.groupBy("year").count().collect())
    logger.info(
        "%d rows in all; by year: %s", sum(counts_by_year.values()), counts_by_year
    )
    if sum(
        counts_by_year.values()
    ) > estimate.most_rows or not counts_by_year.keys() <= set(config.years):
        raise ValueError(
            f"{table.name} holds rows that its run cannot have made: {counts_by_year}"
        )

    year_rows = F.create_map(
        *(
            F.lit(item)
            for year in config.years
            for item in (year, counts_by_year.get(year, 0))
        )
    )
    selected = rows_in_polygon(pack_bands(cells), wkt)
    return selected.select(
        *CELL_KEY,
        "bands",
        "geometry_wkb",
        year_rows[F.col("year")].cast("long").alias("year_rows"),
    )
