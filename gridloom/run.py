"""The end-to-end regridding job, from configuration to output table.

Every run appends to two sidecar tables, at the output's path or name plus a suffix: ``_rejects`` lists skipped
inputs with reasons, and ``_units`` lists the fully processed chunks and years, including empty ones.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.config import EXTENT, Bounds, RegridConfig
from gridloom.constants import CHUNK_M
from gridloom.kernels.shift_grid import ShiftGrid
from gridloom.operators import audit, catalogue
from gridloom.operators.joins import build_scan_filter
from gridloom.operators.rasters import BadLengthTracker, validate_delivery_positions
from gridloom.operators.regrid import Regridder, to_storage_schema
from gridloom.operators.routes import select_first_paths, build_uncatalogued_sources
from gridloom.sources import geotiff
from gridloom.sources.archive import FetchResult
from gridloom.sources.cell_table import CellTable
from gridloom.sources.storage import Storage
from gridloom.sources.tables import REJECTS_SUFFIX, UNITS_SUFFIX, RasterStore
from gridloom.workspace import run_concurrently, materialise

logger = logging.getLogger(__name__)

# Raster input: either stored in tables or fetched from files for a single run.
Rasters = RasterStore | FetchResult


def find_run_sources(
    index: DataFrame, headers: DataFrame, config: RegridConfig
) -> DataFrame:
    """Return the source rasters for each chunk and year of a run."""
    return select_first_paths(
        catalogue.find_stored_sources(index, headers, config.region, config.years)
    )


def find_store_sources(store: Rasters, config: RegridConfig) -> DataFrame:
    """Return a run's source rasters for either store type. See :func:`find_run_sources`."""
    return (
        store.sources
        if isinstance(store, FetchResult)
        else find_run_sources(store.index, store.headers, config)
    )


def as_configured(cells: DataFrame, config: RegridConfig) -> DataFrame:
    """Select the configured output columns from regridded cells."""
    output_cells = to_storage_schema(cells, config.geometry)
    return (
        output_cells
        if config.coordinates
        else output_cells.drop("easting", "northing", "chunk_ref")
    )


def regrid(
    store: Rasters, config: RegridConfig, shift_grid: ShiftGrid | None = None
) -> DataFrame:
    """Return a run's regridded cells with packed bands, without writing them."""
    regridder = Regridder(
        find_store_sources(store, config), config.region, config.resampling, shift_grid
    )
    return as_configured(regridder.cells(store.blocks), config)


def find_skipped_inputs(store: Rasters, config: RegridConfig) -> DataFrame:
    """Return the inputs a run must skip, with reasons, using only checks that do not read stored pixel data."""
    if isinstance(store, FetchResult):
        return store.rejects()
    entries = materialise(
        catalogue.find_run_entries(store.index, config.region, config.years)
    )
    valid_keys = entries.where("problem IS NULL").select("object_key")
    deliveries = validate_delivery_positions(
        store.blocks.where(build_scan_filter(valid_keys, "object_key")), store.headers
    )
    return audit.rejects(
        entries,
        catalogue.check_chunk_entries(entries, store.headers, config.region),
        deliveries.join(valid_keys.distinct(), "object_key"),
    )


def run_regrid(
    store: Rasters, config: RegridConfig, shift_grid: ShiftGrid | None = None
) -> CellTable:
    """Regrid the rasters and write the cells to the configured table or path. Pixels are read only once."""
    spark = store.blocks.sparkSession
    run_at = F.lit(datetime.now(UTC))
    length_tracker = BadLengthTracker()
    table = CellTable(spark, config.output_path, config.table_name, config.table_format)

    def write_cells() -> DataFrame:
        regridder = Regridder(
            find_store_sources(store, config),
            config.region,
            config.resampling,
            shift_grid,
        )
        cells = as_configured(regridder.cells(store.blocks, length_tracker), config)
        if config.mode == "replace":
            table.replace_chunks(materialise(cells))
        else:
            table.append(cells)
        return regridder.whole_units()

    logger.info(
        "regridding %s for %s into %s",
        config.region,
        config.years,
        table.name or table.path,
    )
    units, rejects = run_concurrently(
        spark, write_cells, lambda: materialise(find_skipped_inputs(store, config))
    )
    rejects = rejects.union(audit.delivery_rejects(length_tracker.deliveries()))
    run_concurrently(
        spark,
        lambda: table.note(REJECTS_SUFFIX, rejects.withColumn("run_at", run_at)),
        lambda: table.note(UNITS_SUFFIX, units.withColumn("run_at", run_at)),
    )
    return table


def regrid_files(
    storage: Storage, listing: DataFrame, output_dir: str, bounds: Bounds | None = None
) -> DataFrame:
    """Regrid uncatalogued GeoTIFF files, tagging each cell with the object_key of its source file.

    If ``bounds`` is given, only the chunks that overlap it are read and regridded. The other arguments
    are passed to :func:`geotiff.ingest`, which records every skipped file.
    """
    region = bounds and bounds.snapped(CHUNK_M)
    ingested = geotiff.ingest(storage, listing, output_dir, region, needs_year=True)
    cells = Regridder(
        build_uncatalogued_sources(ingested.headers), region or EXTENT
    ).cells(ingested.blocks)
    return to_storage_schema(
        cells.withColumnRenamed("path", "object_key"), True, "object_key"
    )
