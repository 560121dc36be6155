"""Propagate labels through similar neighbours using multi-source shortest paths.

Each tile propagates its labels locally until convergence. Tiles then reconcile their shared boundary
cells, and those that receive a better path run again. The number of Spark passes therefore depends on how
many tiles a path crosses, not its length in cells, and each pass reads adjacency for frontier tiles only.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.constants import SIMILAR_DISTANCE_THRESHOLD
from gridloom.functions.grid import grid_ref
from gridloom.kernels import arrays, lattice
from gridloom.operators.joins import broadcast_if_small, build_scan_filter
from gridloom.sources.tables import write_and_read
from gridloom.spatial.tiles import TILE_CELLS, Tiling
from gridloom.workspace import materialise, materialise_with_metrics, make_scratch_path

# Halo width does not affect the result. This value lets most paths that cross a tile boundary finish in one pass.
HALO = 12

_CELL_KEY = ["year", "easting", "northing"]
_UNREACHED = 2**62
_DIRECTION_BITS = 1 << np.arange(len(lattice.NEIGHBOUR_OFFSETS_4))[:, None]


def _build_cell_adjacency(
    tiling: Tiling, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Return each complete row's slot and a ``links`` bitmask of its similar 4-connected neighbours."""

    def compute_adjacency(table: pa.Table) -> dict:
        grid = tiling.lattice(table)
        src, dst = lattice.alike_pairs(
            grid, arrays.matrix(table["bands"]), max_distance
        )
        direction = (grid.slots[dst] - grid.slots[src] > 1).astype(int)
        has_edge = np.zeros((len(_DIRECTION_BITS), len(table)), bool)
        has_edge[direction, src] = has_edge[direction + 2, dst] = True
        return {"slot": grid.slots, "links": (has_edge * _DIRECTION_BITS).sum(axis=0)}

    return tiling.map(
        tiling.complete_rows(cells), compute_adjacency, "slot long, links tinyint"
    )


def _propagate_within_tiles(tiling: Tiling, state: DataFrame) -> DataFrame:
    """Compute each cell's ``best`` (hops, label) within its tile from adjacency rows and candidate paths."""

    def propagate(table: pa.Table) -> dict:
        grid = tiling.lattice(table)
        link_masks = table["links"].to_numpy()
        neighbours = np.where(
            link_masks & _DIRECTION_BITS,
            grid.neighbours(lattice.NEIGHBOUR_OFFSETS_4),
            -1,
        )
        labels = pc.unique(table["label"].drop_null()).sort()
        # Encode (hops, label rank) as a single cost, so minimising it also breaks ties by label.
        hop_cost = max(len(labels), 1)
        initial_costs = pc.add(
            pc.multiply(table["hops"].cast(pa.int64()), hop_cost),
            pc.index_in(table["label"], labels),
        )
        costs = lattice.propagate_costs(
            neighbours.T,
            initial_costs.fill_null(_UNREACHED).to_numpy(),
            hop_cost,
            _UNREACHED,
        )
        hops, rank = (
            pa.array(part, mask=costs == _UNREACHED)
            for part in np.divmod(costs, hop_cost)
        )
        return {
            "slot": grid.slots,
            "links": link_masks,
            "hops": hops,
            "label": labels.take(rank),
        }

    rows = (
        tiling.with_tile(state)
        .repartition("tile")
        .groupBy("slot", "tile")
        .agg(F.max("links").alias("links"), F.min("best").alias("best"))
        .where("links IS NOT NULL")
        .select("tile", "slot", "links", "best.*")
    )
    propagated = tiling.map(
        rows, propagate, "slot long, links tinyint, hops int, label string"
    )
    return materialise(
        propagated.selectExpr(
            "slot", "links", "if(hops IS NULL, NULL, struct(hops, label)) AS best"
        )
    )


def _reconcile_tile_boundaries(
    tiling: Tiling, state: DataFrame
) -> tuple[DataFrame, int]:
    """Return the best path across tiles for slots on either side of a boundary, and the number of slots updated."""
    reconciled = (
        tiling.located(state)
        .where("depth IN (-1, 0)")
        .repartition(*_CELL_KEY)
        .groupBy(*_CELL_KEY, "slot")
        .agg(F.min("best").alias("own"))
        .selectExpr(
            "slot",
            "own",
            f"min(own) OVER (PARTITION BY {', '.join(_CELL_KEY)}) AS best",
        )
        .selectExpr("slot", "best", "NOT best <=> own AS news")
    )
    boundary_cells, metrics = materialise_with_metrics(
        reconciled, news="count_if(news)"
    )
    return boundary_cells, metrics["news"]


def _write_clustered_by_tile(tiling: Tiling, state: DataFrame) -> DataFrame:
    """Write rows clustered by tile, so that a pass over a few tiles can skip nearly all files."""
    clustered = (
        tiling.with_tile(state).repartitionByRange("tile").sortWithinPartitions("tile")
    )
    return write_and_read(clustered, make_scratch_path(state.sparkSession, "links"))


def propagate_labels(
    sources: DataFrame,
    cells: DataFrame,
    max_distance: float = SIMILAR_DISTANCE_THRESHOLD,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Assign each reachable complete row its nearest source's label and ``hops``, breaking ties by smallest label.

    Args:
        sources: One seed label per year, easting and northing. Seeds without a complete row are ignored.
        cells: The cell table.
        max_distance: Maximum embedding distance (inclusive) at which 4-connected neighbours are linked.
        tile_cells: Tile side length in cells.
    """
    tiling = Tiling(tile_cells, min(HALO, tile_cells // 4 + 1))
    seeds = tiling.placed(sources, "struct(0 AS hops, label) AS best").drop("tile")
    adjacency = _build_cell_adjacency(tiling, cells, max_distance)
    first_pass = _propagate_within_tiles(
        tiling, adjacency.unionByName(seeds, allowMissingColumns=True)
    )
    passes = [first_pass]
    boundary_cells, update_count = _reconcile_tile_boundaries(tiling, first_pass)
    clustered = _write_clustered_by_tile(tiling, first_pass) if update_count else None
    while update_count:
        frontier = broadcast_if_small(
            tiling.with_tile(boundary_cells.where("news")).select("tile").distinct()
        )
        state = clustered.where(build_scan_filter(frontier, "tile")).unionByName(
            tiling.with_tile(boundary_cells), True
        )
        passes.append(
            _propagate_within_tiles(tiling, state.join(frontier, "tile", "left_semi"))
        )
        boundary_cells, update_count = _reconcile_tile_boundaries(
            tiling, boundary_cells.drop("news").union(passes[-1].drop("links"))
        )

    reached = tiling.located(reduce(DataFrame.union, passes)).where(
        "depth >= 0 AND best IS NOT NULL"
    )
    if len(passes) > 1:
        reached = reached.groupBy("slot", *_CELL_KEY).agg(F.min("best").alias("best"))
    return reached.select(
        grid_ref("easting", "northing").alias("bng_ref"),
        "year",
        "best.label",
        "best.hops",
    )
