"""Jobs that regrid rasters into grid cells."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom import cli
from gridloom.config import LONDON, WALES, Bounds, RegridConfig
from gridloom.constants import DEFAULT_RESAMPLING, PUBLISHED_YEARS
from gridloom.operators import audit, catalogue, history, overlaps
from gridloom.operators.cells import CELL_KEY, UNIT_KEY, pack_bands, summarise_units
from gridloom.operators.current import current_rows
from gridloom.operators.rasters import validate_deliveries
from gridloom.operators.regrid import Regridder, with_shift_flag
from gridloom.operators.routes import select_first_paths
from gridloom.run import regrid, regrid_files, run_regrid
from gridloom.sources import geotiff
from gridloom.sources.cell_table import CellTable
from gridloom.sources.shift_grid import shift_grid_from_nodes
from gridloom.sources.tables import open_tables, write_and_read
from gridloom.workspace import (
    run_concurrently,
    materialise,
    make_scratch_path,
    make_unique_name,
)

RECENT_YEARS = PUBLISHED_YEARS[-2:]
_COLUMNS_WITH_GEOMETRY = [*CELL_KEY, "bands", "geometry_wkb", "srid"]


def _build_national_config(
    spark: SparkSession, output_dir: str | None, resampling: str = DEFAULT_RESAMPLING
) -> RegridConfig:
    """Build a config that regrids the full extent for all years into a new named table."""
    output_path = f"{output_dir or make_scratch_path(spark, 'regrid')}/cells"
    return RegridConfig(
        PUBLISHED_YEARS,
        resampling=resampling,
        table_name=make_unique_name("cells"),
        output_path=output_path,
    )


def _run_and_read(
    spark: SparkSession, data_dir: str, config: RegridConfig
) -> DataFrame:
    return pack_bands(run_regrid(open_tables(spark, data_dir).rasters, config).read())


def regrid_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job: regrid all rasters for all years to 10 m cells in a named table, and read them back.

    Each cell takes all of its bands from the first valid pixel under its centre, with the source
    rasters of its chunk ordered by path.
    """
    return _run_and_read(
        spark, data_dir, _build_national_config(spark, output_dir)
    ).select(*_COLUMNS_WITH_GEOMETRY)


def regrid_bilinear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job with bilinear resampling of each band from the 2x2 pixels around the cell centre."""
    return _run_and_read(
        spark, data_dir, _build_national_config(spark, output_dir, "bilinear")
    ).select(*CELL_KEY, "bands")


def regrid_cubic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job with cubic resampling of each band from the 4x4 pixels around the cell centre."""
    return _run_and_read(
        spark, data_dir, _build_national_config(spark, output_dir, "cubic")
    ).select(*CELL_KEY, "bands")


def regrid_shift_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job with the surveyed datum shift grid instead of the Helmert transform, which can be metres off.

    Cells with a missing grid node fall back to Helmert. They have ``shifted`` set to false, and their
    counts per chunk and year are written to a sidecar table with the suffix ``_unshifted``.
    """
    tables = open_tables(spark, data_dir)
    shift_grid = shift_grid_from_nodes(tables["datum_shifts"])
    table = run_regrid(
        tables.rasters, _build_national_config(spark, output_dir), shift_grid
    )
    cells = with_shift_flag(pack_bands(table.read()), shift_grid)
    table.note(
        "_unshifted",
        cells.where("NOT shifted")
        .groupBy(*UNIT_KEY)
        .agg(F.expr("count(1) AS cell_count")),
    )
    return cells.select(*_COLUMNS_WITH_GEOMETRY, "shifted")


def regrid_command_line(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regrid London for the last two years through the CLI, as a scheduled job would."""
    table_name = make_unique_name("london")
    output_path = f"{output_dir or make_scratch_path(spark, 'regrid')}/cells"
    io_args = [
        "--data-dir",
        str(data_dir),
        "--table-name",
        table_name,
        "--output-path",
        output_path,
    ]
    cli.main(
        [
            "regrid",
            "--bounds",
            "520830,170402,542137,187507,",
            "--years",
            "2024,2025",
            *io_args,
        ],
        spark,
    )
    return pack_bands(spark.table(table_name)).select(*_COLUMNS_WITH_GEOMETRY)


def regrid_to_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regrid Wales for the latest year into a directory, with coordinate columns and no geometry."""
    output_path = f"{output_dir or make_scratch_path(spark, 'regrid')}/cells"
    config = RegridConfig(
        PUBLISHED_YEARS[-1:], WALES, output_path=output_path, geometry=False
    )
    return _run_and_read(spark, data_dir, config).select(
        *CELL_KEY, "bands", "easting", "northing"
    )


def regrid_append_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all years but the last, append the last two, and summarise the table. The overlapping year is duplicated."""
    store = open_tables(spark, data_dir).rasters
    config = _build_national_config(spark, output_dir)
    run_regrid(store, replace(config, years=PUBLISHED_YEARS[:-1]))
    table = run_regrid(store, replace(config, years=RECENT_YEARS))
    return summarise_units(table.read(), cell_count="count(DISTINCT bng_ref)")


def regrid_replace_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regrid London, overwrite its chunks twice in a copy of the cell table, and summarise the result.

    New cells replace all existing rows for their chunk and year, so the write is idempotent.
    """
    tables, output_dir = open_tables(spark, data_dir), output_dir or make_scratch_path(
        spark, "replace"
    )
    existing_cells = pack_bands(tables.cells).withColumn("replaced", F.lit(False))
    new_cells, target = run_concurrently(
        spark,
        lambda: materialise(
            regrid(tables.rasters, RegridConfig(RECENT_YEARS, LONDON, geometry=False))
        ),
        lambda: CellTable.create(existing_cells, output_dir),
    )
    for _ in range(2):
        target.replace_chunks(new_cells.withColumn("replaced", F.lit(True)))
    summary = summarise_units(target.read(), replaced="bool_or(replaced)")
    return summary.select("year", "chunk_ref", "replaced", "row_count", "band_sum")


def regrid_merge_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly regridded cells into the current rows of the cell table, and report each row's merge action."""
    tables, output_dir = open_tables(spark, data_dir), output_dir or make_scratch_path(
        spark, "merge"
    )
    existing_cells = current_rows(tables.cells).withColumn("action", F.lit("kept"))
    new_cells, target = run_concurrently(
        spark,
        lambda: materialise(
            regrid(tables.rasters, RegridConfig(PUBLISHED_YEARS, geometry=False))
        ),
        lambda: CellTable.create(existing_cells, output_dir),
    )
    target.merge(new_cells, history.upsert)
    return pack_bands(target.read()).select(*CELL_KEY, "bands", "action")


def _regrid_tile_files(
    spark: SparkSession, data_dir: str, output_dir: str | None, bounds: Bounds | None
) -> DataFrame:
    output_dir = output_dir or make_scratch_path(spark, "regrid_files")
    tile_files = open_tables(spark, data_dir)["tile_files"]
    storage = geotiff.export_files(tile_files, f"{output_dir}/files")
    table = CellTable(spark, f"{output_dir}/cells", make_unique_name("cells"))
    table.append(regrid_files(storage, tile_files, f"{output_dir}/tables", bounds))
    return pack_bands(table.read()).select(*CELL_KEY, "bands", "object_key")


def regrid_tiff_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regrid a directory of uncatalogued GeoTIFF files. Each cell uses the first valid file by object key."""
    return _regrid_tile_files(spark, data_dir, output_dir, None)


def regrid_tiff_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bounds: Bounds = WALES,
) -> DataFrame:
    """Regrid one region from a directory of GeoTIFF files, reading only the tiles that overlap the region.

    Files are not validated in full, so a corrupt tile invalidates only its own pixels.
    """
    return _regrid_tile_files(spark, data_dir, output_dir, bounds)


def regrid_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every entry and delivery that regridding has to skip, and count them by stage and reason."""
    store = open_tables(spark, data_dir).rasters
    output_dir = output_dir or make_scratch_path(spark, "rejects")
    rejects = audit.rejects(
        catalogue.normalise(store.index, keep_copies=True, footprints=False),
        catalogue.check_chunk_entries(
            catalogue.find_nearby_entries(store.index), store.headers
        ),
        validate_deliveries(store.blocks, store.headers),
    )
    quarantine = write_and_read(rejects, f"{output_dir}/quarantine")
    audit.summarise_rejects(quarantine).write.parquet(f"{output_dir}/counts")
    return quarantine


def chunk_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which chunks and years need a run: never processed, or stale because of newer blocks or entries."""
    tables = open_tables(spark, data_dir)
    store = tables.rasters
    sources = materialise(
        catalogue.find_stored_sources(store.index, store.headers, years=PUBLISHED_YEARS)
    )
    valid_deliveries = validate_deliveries(store.blocks, store.headers).where(
        "problem IS NULL"
    )
    affected_patches = Regridder(select_first_paths(sources)).reached_patches(
        valid_deliveries
    )
    return audit.check_freshness(
        affected_patches, sources, tables.cells, tables.finished_units
    )


def merge_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells for which each raster is a candidate, the selected source or the only source, per chunk and year."""
    store = open_tables(spark, data_dir).rasters
    sources = catalogue.find_stored_sources(
        store.index, store.headers, years=PUBLISHED_YEARS
    )
    return overlaps.compute_merge_provenance(sources, store.blocks)


def seam_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely overlapping rasters agree on their shared cells, particularly across UTM zones."""
    store = open_tables(spark, data_dir).rasters
    sources = catalogue.find_stored_sources(
        store.index, store.headers, years=PUBLISHED_YEARS
    )
    return overlaps.compute_seam_agreement(sources, store.blocks)
