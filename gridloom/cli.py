"""Command-line interface. See ``python -m gridloom --help``."""

from __future__ import annotations

import argparse
import logging
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gridloom import plans
from gridloom.config import DEFAULT_FORMAT, WRITE_MODES, RegridConfig, parse_integers
from gridloom.constants import CHUNK_M, DEFAULT_RESAMPLING, RESAMPLING_RADIUS
from gridloom.operators.regrid import with_shift_flag
from gridloom.resume import ResumableRun
from gridloom.run import run_regrid
from gridloom.session import session_builder
from gridloom.sources import folders
from gridloom.sources.archive import Archive
from gridloom.sources.cell_table import CellTable
from gridloom.sources.shift_grid import read_shift_grid
from gridloom.sources.stac import as_tile_index
from gridloom.sources.storage import Storage
from gridloom.sources.tables import RasterStore

logger = logging.getLogger(__name__)


def _add_table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--table-name", help="the cell table in the catalog")
    parser.add_argument(
        "--output-path", help="its folder; with a name, the location of a new table"
    )
    parser.add_argument(
        "--format",
        default=DEFAULT_FORMAT,
        help="its format, by Spark's name (default: %(default)s)",
    )


def _add_regrid_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--bounds", required=True, help="minx,miny,maxx,maxy in grid metres")
    add("--years", required=True, help="for example 2024,2025")
    add(
        "--data-dir",
        help="folder with the tables tile_index, tile_headers and raster_blocks",
    )
    add(
        "--catalogue",
        help="in place of --data-dir: a STAC GeoParquet catalogue of GeoTIFF files",
    )
    add("--files", help="the folder or bucket in which the catalogue's object keys lie")
    add(
        "--anonymous",
        action="store_true",
        help="read --files without credentials, as from a public bucket",
    )
    add("--region", help="the region of the bucket in --files")
    add(
        "--endpoint", help="the address of a compatible object store that holds --files"
    )
    _add_table_options(parser)
    add("--resampling", choices=RESAMPLING_RADIUS, default=DEFAULT_RESAMPLING)
    add(
        "--chunk-size",
        type=int,
        default=CHUNK_M,
        help="the bounds grow to whole squares of this side in metres",
    )
    add(
        "--mode",
        choices=WRITE_MODES,
        default=WRITE_MODES[0],
        help="replace swaps the chunks that the run yields",
    )
    add(
        "--no-geometry", action="store_true", help="leave out each cell's square as WKB"
    )
    add(
        "--no-coordinates",
        action="store_true",
        help="leave out easting, northing and chunk_ref",
    )
    add("--shift-grid", help="CSV of datum shifts to use in place of the Helmert shift")
    add(
        "--resumable",
        action="store_true",
        help="keep a ledger below --output-path, so that a stopped run can go on",
    )
    add(
        "--units-per-wave",
        type=int,
        help="how many chunks and years a resumable run writes between two records",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gridloom", description="Satellite embeddings on the British National Grid."
    )
    parser.add_argument("--verbose", "-v", action="store_true", help="log progress")
    subparsers = parser.add_subparsers(dest="command", required=True)
    _add_regrid_options(
        subparsers.add_parser(
            "regrid", help="regrid UTM rasters to a table of 10 m cells"
        )
    )
    _add_table_options(
        subparsers.add_parser(
            "compact", help="rewrite a cell table as few, ordered files"
        )
    )
    job_parser = subparsers.add_parser("job", help="run one of the ready-made jobs")
    job_parser.add_argument(
        "name", choices=sorted(plans.jobs()), metavar="name", help="one of: %(choices)s"
    )
    job_parser.add_argument(
        "--data-dir", required=True, help="folder with the input tables"
    )
    job_parser.add_argument(
        "--output-path",
        help="new folder for the result; without one, its first rows are shown",
    )
    return parser


def _build_regrid_config(options: argparse.Namespace) -> RegridConfig:
    if bool(options.data_dir) == bool(options.catalogue) or bool(
        options.catalogue
    ) != bool(options.files):
        raise ValueError("give either --data-dir, or --catalogue and --files")
    if options.resumable and (options.table_name or options.mode == "replace"):
        raise ValueError(
            "--resumable goes with neither --table-name nor --mode replace"
        )
    return RegridConfig(
        years=parse_integers(options.years),
        bounds=parse_integers(options.bounds),
        chunk_size=options.chunk_size,
        resampling=options.resampling,
        table_name=options.table_name,
        output_path=options.output_path,
        mode=options.mode,
        geometry=not options.no_geometry,
        coordinates=not options.no_coordinates,
        table_format=options.format,
    )


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command != "job" and not (options.table_name or options.output_path):
        parser.error("give --table-name or --output-path")
    if options.command == "regrid":
        try:
            options.config = _build_regrid_config(options)
        except ValueError as exc:
            parser.error(str(exc))
    return options


def _run_regrid(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.data_dir:
        store = RasterStore.read(spark, options.data_dir)
    else:
        root = (
            options.files
            if "://" in options.files
            else folders.arrow_uri(spark, options.files)
        )
        storage = Storage(root, options.anonymous, options.region, options.endpoint)
        archive = Archive.for_run(
            as_tile_index(spark.read.parquet(options.catalogue)),
            storage,
            options.config,
        )
        store = archive if options.resumable else archive.fetch()
    shift_grid = (
        read_shift_grid(spark, options.shift_grid) if options.shift_grid else None
    )
    if options.resumable:
        run = ResumableRun(store, options.config, shift_grid)
        run.finish(options.units_per_wave)
        if pending_count := run.pending_units().count():
            raise OSError(
                f"files of {pending_count} units could not be reached; run the same command again"
            )
        read_cells = run.cells
    else:
        read_cells = run_regrid(store, options.config, shift_grid).read
    if shift_grid and (
        unshifted_count := with_shift_flag(read_cells(), shift_grid)
        .where("NOT shifted")
        .count()
    ):
        logger.warning(
            "%d rows of the table lie where the shift grid lacks nodes; Helmert placed them",
            unshifted_count,
        )


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    CellTable(spark, options.output_path, options.table_name, options.format).compact()


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    result = plans.jobs()[options.name](spark, options.data_dir)
    if options.output_path:
        result.write.parquet(options.output_path)
    else:
        result.show()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Invalid arguments exit with status 2 before Spark starts.

    Returns normally on success, because some job schedulers treat any explicit exit as a failure.
    """
    options = _parse_args(argv)
    if options.verbose:
        logging.basicConfig()
        logging.getLogger(__package__).setLevel(logging.INFO)
    start_time = time.monotonic()
    spark = spark or session_builder().getOrCreate()
    {"regrid": _run_regrid, "compact": _run_compact, "job": _run_job}[options.command](
        spark, options
    )
    logger.info("%s took %.0f s", options.command, time.monotonic() - start_time)
