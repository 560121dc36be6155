"""Load a datum shift grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.constants import EXTENT_EAST, EXTENT_NORTH
from gridloom.kernels.arrays import doubles
from gridloom.kernels.shift_grid import NODE_SPACING_M, ShiftGrid

# Valid shifts are about 100 m. Larger magnitudes, such as -9999, are nodata sentinels.
SHIFT_LIMIT_M = 1000

_NODE_COLUMNS = ["x", "y", "east_shift", "north_shift"]


def shift_grid_from_nodes(nodes: DataFrame) -> ShiftGrid:
    """Build a shift grid from the columns x, y, east_shift and north_shift.

    Nodes are filtered to those with valid shifts on the 1 km lattice within the extent, then deduplicated.
    This caps the grid at 701 by 1301 nodes (7 MB) regardless of input size.
    """
    valid_nodes = nodes.where(
        f"""x BETWEEN 0 AND {EXTENT_EAST} AND x % {NODE_SPACING_M} = 0
        AND y BETWEEN 0 AND {EXTENT_NORTH} AND y % {NODE_SPACING_M} = 0
        AND abs(east_shift) < {SHIFT_LIMIT_M} AND abs(north_shift) < {SHIFT_LIMIT_M}"""
    )
    unique_nodes = valid_nodes.groupBy("x", "y").min("east_shift", "north_shift")
    node_table = (
        unique_nodes.toDF(*_NODE_COLUMNS)
        .toArrow()
        .sort_by([("x", "ascending"), ("y", "ascending")])
    )
    return ShiftGrid(*(doubles(node_table[name]) for name in _NODE_COLUMNS))


def read_shift_grid(spark: SparkSession, path: str) -> ShiftGrid:
    """Read a shift grid in OSTN15 format: a CSV with a header row whose leading columns are the
    node ID, the unshifted easting and northing, and the east and north shifts in metres.
    """
    schema = ", ".join(f"{name} double" for name in ["node", *_NODE_COLUMNS])
    shift_grid = shift_grid_from_nodes(spark.read.csv(path, schema, header=True))
    if not shift_grid.node_count:
        raise ValueError(f"{path} has no usable node")
    return shift_grid
