"""Dissolve loaded cells into outline polygons."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.constants import CELL_M
from gridloom.kernels import outline, wkb
from gridloom.operators.cells import UNIT_KEY


def _dissolve(key: tuple, words: pa.Table) -> pa.Table:
    word_idx, bit_idx = np.nonzero(
        words["bits"].to_numpy()[:, None] >> np.arange(64) & 1
    )
    polygons, boundary_edge_count = outline.trace_polygons(
        words["word"].to_numpy()[word_idx] * 64 + bit_idx,
        words["y"].to_numpy()[word_idx],
    )
    return pa.table(
        {
            "chunk_ref": pa.repeat(key[0], 1),
            "year": pa.repeat(key[1], 1),
            "polygon_count": [len(polygons)],
            "area_m2": [len(word_idx) * CELL_M**2],
            "perimeter_m": [boundary_edge_count * CELL_M],
            "geometry_wkb": [
                wkb.multipolygon(
                    [[ring * CELL_M for ring in rings] for rings in polygons]
                )
            ],
        }
    )


def coverage_outlines(cells: DataFrame) -> DataFrame:
    """Return one MultiPolygon per chunk and year, covering exactly its loaded cells.

    Cells are first packed into a bitmap of 64-bit words, which also deduplicates them. The task
    for a full chunk then receives only 17,000 words.
    """
    row_idx = F.expr(f"northing div {CELL_M} AS y")
    word_idx = F.expr(f"easting div {64 * CELL_M} AS word")
    cells_by_word = cells.groupBy(*UNIT_KEY, row_idx, word_idx)
    schema = "chunk_ref string, year smallint, polygon_count long, area_m2 long, perimeter_m long, geometry_wkb binary"
    return (
        cells_by_word.agg(
            F.expr(f"bit_or(shiftleft(1L, int(easting div {CELL_M} % 64))) AS bits")
        )
        .groupBy(*UNIT_KEY)
        .applyInArrow(_dissolve, schema)
    )
