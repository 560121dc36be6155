"""Fill small holes and streaks by interpolating from neighbouring cells."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridloom.constants import BAND_COUNT
from gridloom.functions.grid import grid_ref
from gridloom.kernels import arrays, lattice
from gridloom.operators.joins import prefilter
from gridloom.spatial.tiles import TILE_CELLS, Tiling
from gridloom.workspace import materialise_with_metrics

MIN_NEIGHBOURS = 5
INITIAL_HALO = 16

# A cell has either raw bands or a filled embedding. The unused column is empty rather than null,
# because runs of null arrays are slow to transfer to Python.
_EMPTY_BANDS_EXPR = "cast(array() AS array<tinyint>) AS bands"
_EMPTY_EMBEDDING_EXPR = "cast(array() AS array<double>) AS embedding"


def _run_fill_pass(
    tiling: Tiling, known_cells: DataFrame, completed_rounds: int
) -> tuple[DataFrame, int]:
    """Run up to ``tiling.halo`` fill rounds. Return the filled cells and the last round that filled a cell."""

    def fill_tiles(table: pa.Table) -> dict:
        is_filled = pc.list_value_length(table["bands"]).to_numpy() == 0
        vectors = arrays.matrix(table["bands"]), arrays.matrix(table["embedding"])
        rounds = lattice.iter_gap_fill_rounds(
            tiling.lattice(table), is_filled, *vectors, MIN_NEIGHBOURS
        )
        empty_round = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty((0, BAND_COUNT)),
        )
        slots, counts, means = zip(empty_round, *islice(rounds, tiling.halo))
        return {
            "slot": np.concatenate(slots),
            "fill_round": completed_rounds
            + np.repeat(np.arange(len(slots)), list(map(len, slots))),
            "neighbour_count": np.concatenate(counts),
            "embedding": arrays.to_list_column(np.concatenate(means)),
        }

    fills = tiling.map(
        known_cells,
        fill_tiles,
        "slot long, fill_round int, neighbour_count int, embedding array<double>",
    )
    interior_fills = tiling.located(fills).where("depth >= 0").drop("slot", "depth")
    filled, metrics = materialise_with_metrics(
        interior_fills, last_round=f"coalesce(max(fill_round), {completed_rounds})"
    )
    return filled, metrics["last_round"]


def fill_holes(cells: DataFrame, tile_cells: int = TILE_CELLS) -> DataFrame:
    """Iteratively fill each missing cell with the mean of its neighbours, if at least five of the eight have values.

    Initially only complete rows have values. Each round reads immediate neighbours only, so a tile with
    a halo of n cells can run n rounds independently. If the last round still fills cells, another pass
    runs with a wider halo, restricted to the tiles near those cells.
    """

    def get_input_rows(tiling: Tiling) -> DataFrame:
        return tiling.complete_rows(cells).selectExpr("*", _EMPTY_EMBEDDING_EXPR)

    tiling = Tiling(tile_cells, min(INITIAL_HALO, tile_cells))
    filled, last_round = _run_fill_pass(tiling, get_input_rows(tiling), 0)
    completed_rounds = tiling.halo
    while last_round == completed_rounds:
        tiling = Tiling(tile_cells, min(4 * tiling.halo, tile_cells))
        active_tiles = tiling.placed(
            filled.where(f"fill_round = {completed_rounds}")
        ).select("tile")
        known_cells = get_input_rows(tiling).unionByName(
            tiling.placed(filled, _EMPTY_BANDS_EXPR, "embedding")
        )
        newly_filled, last_round = _run_fill_pass(
            tiling, prefilter(known_cells, active_tiles), completed_rounds
        )
        filled = filled.union(newly_filled)
        completed_rounds = completed_rounds + tiling.halo
    bng_ref = grid_ref("easting", "northing").alias("bng_ref")
    return filled.select(bng_ref, "year", "fill_round", "neighbour_count", "embedding")
