"""Connected-component labelling of cells, for components of any size.

Each tile first labels its local components (the ``piece`` column). Local components that share a cell
across tiles are then merged, so only the small graph of local components is resolved across the cluster.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.constants import (
    SIMILAR_DISTANCE_THRESHOLD,
    CELL_M,
    CHANGE_DISTANCE_THRESHOLD,
)
from gridloom.functions.grid import grid_ref
from gridloom.kernels import arrays, lattice
from gridloom.operators.change import compute_yearly_distances
from gridloom.operators.current import complete_by_cell
from gridloom.operators.joins import broadcast_if_small
from gridloom.spatial.components import find_connected_components, build_edges_by_key
from gridloom.spatial.tiles import TILE_CELLS, Tiling
from gridloom.workspace import materialise


def _with_roots(local_components: DataFrame, located_cells: DataFrame) -> DataFrame:
    """Add ``root``, the global component ID, by connecting local components that share a cell."""
    edges = build_edges_by_key(
        located_cells.where("depth <= 0"), ["year", "easting", "northing"], "piece"
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "piece")
    return local_components.join(roots.hint("merge"), "piece", "left").withColumn(
        "root", F.coalesce("root", "piece")
    )


def change_patches(cells: DataFrame, tile_cells: int = TILE_CELLS) -> DataFrame:
    """Return one row per year and 8-connected component of changed cells."""
    tiling = Tiling(tile_cells)

    def label_components(table: pa.Table) -> dict:
        grid = tiling.lattice(table)
        root_idx = lattice.label_connected_components(
            len(table), *grid.pairs(lattice.FORWARD_OFFSETS_8)
        )
        return {
            "slot": grid.slots,
            "piece": grid.slots[root_idx],
            "distance": table["distance"],
        }

    changed = compute_yearly_distances(complete_by_cell(cells)).where(
        f"distance > {CHANGE_DISTANCE_THRESHOLD}D"
    )
    labelled = tiling.map(
        tiling.placed(changed, "distance"),
        label_components,
        "slot long, piece long, distance double",
    )
    located_cells = tiling.located(materialise(labelled))
    local_components = (
        located_cells.where("depth >= 0")
        .groupBy("piece", "year")
        .agg(
            F.min(grid_ref("easting", "northing")).alias("first_ref"),
            F.count("*").alias("cells"),
            F.sum("distance").alias("distances"),
            F.min("easting").alias("minx"),
            F.min("northing").alias("miny"),
            F.max("easting").alias("maxx"),
            F.max("northing").alias("maxy"),
        )
    )
    return (
        _with_roots(local_components, located_cells)
        .groupBy("year", "root")
        .agg(
            F.expr("min(first_ref) AS patch_ref"),
            F.expr("sum(cells) AS cell_count"),
            F.expr("sum(distances) / sum(cells) AS mean_distance"),
            F.expr("min(minx) AS minx"),
            F.expr("min(miny) AS miny"),
            F.expr(f"max(maxx) + {CELL_M} AS maxx"),
            F.expr(f"max(maxy) + {CELL_M} AS maxy"),
        )
        .drop("root")
    )


def segment(
    cells: DataFrame,
    max_distance: float = SIMILAR_DISTANCE_THRESHOLD,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Assign each complete row to a segment: a 4-connected component of similar neighbours in the same year.

    Rows are joined to segments on their local component ID, so a very large segment does not cause join skew.
    """
    tiling = Tiling(tile_cells)

    def label_components(table: pa.Table) -> dict:
        grid = tiling.lattice(table)
        edges = lattice.alike_pairs(grid, arrays.matrix(table["bands"]), max_distance)
        return {
            "slot": grid.slots,
            "piece": grid.slots[lattice.label_connected_components(len(table), *edges)],
        }

    def mark_borders(table: pa.Table) -> dict:
        roots = table["root"].to_numpy()
        neighbours = tiling.lattice(table).neighbours(lattice.NEIGHBOUR_OFFSETS_4)
        on_border = ((neighbours < 0) | (roots[neighbours] != roots)).any(axis=0)
        return dict(zip(table.column_names, table.columns), on_border=on_border)

    labelled = materialise(
        tiling.map(
            tiling.complete_rows(cells), label_components, "slot long, piece long"
        )
    )
    located_cells = tiling.located(labelled)
    local_components = located_cells.groupBy("piece").agg(
        F.min(grid_ref("easting", "northing")).alias("first_ref"),
        F.expr("count_if(depth >= 0) AS cells"),
    )
    components = materialise(_with_roots(local_components, located_cells))
    totals = components.groupBy("root").agg(
        F.min("first_ref").alias("segment_ref"), F.sum("cells").alias("segment_cells")
    )
    segments = broadcast_if_small(
        components.select("piece", "root").join(totals, "root")
    )

    schema = "slot long, segment_ref string, segment_cells long, on_border boolean"
    marked = tiling.located(
        tiling.map(
            tiling.with_tile(labelled.join(segments, "piece")), mark_borders, schema
        )
    )
    return marked.where("depth >= 0").select(
        grid_ref("easting", "northing").alias("bng_ref"),
        "year",
        "segment_ref",
        "segment_cells",
        "on_border",
    )
