"""Satellite embeddings on the British National Grid, with Spark."""

import sys

from pyspark import cloudpickle

from gridloom.config import EXTENT, Bounds, RegridConfig
from gridloom.operators.cells import dequantise, pack_bands, unpack_bands
from gridloom.operators.chunks import grid_squares, work_units
from gridloom.operators.current import complete_rows, current_rows
from gridloom.operators.zonal import rows_in_polygon
from gridloom.resume import ResumableRun
from gridloom.run import regrid, run_regrid
from gridloom.session import session_builder
from gridloom.sources.archive import Archive, fetch
from gridloom.sources.cell_table import CellTable
from gridloom.sources.tables import RasterStore, read_table

__all__ = [
    "EXTENT",
    "Archive",
    "Bounds",
    "CellTable",
    "RasterStore",
    "RegridConfig",
    "ResumableRun",
    "complete_rows",
    "current_rows",
    "dequantise",
    "fetch",
    "grid_squares",
    "pack_bands",
    "read_table",
    "regrid",
    "rows_in_polygon",
    "run_regrid",
    "session_builder",
    "unpack_bands",
    "work_units",
]

# Pickle the small NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
