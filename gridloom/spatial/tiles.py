"""Partition each year's cells into square tiles, with a halo of cells replicated from adjacent tiles.

A single shuffle co-locates every cell with its neighbours, whereas a self-join would shuffle each
vector once per direction. Tile size is fixed by the grid, so group size stays bounded as the data grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.constants import CELL_M, EXTENT_EAST, EXTENT_NORTH
from gridloom.functions.bands import is_valid_embedding
from gridloom.kernels.lattice import Lattice
from gridloom.operators.current import get_current_rows_by_group, pack_and_reduce_skew
from gridloom.operators.groups import GroupFunction, map_groups

TILE_CELLS = 256


@dataclass(frozen=True)
class Tiling:
    """A layout of square tiles, each ``side`` cells wide and surrounded by a ``halo`` of cells.

    Each row in a tile is identified by a linear index, its ``slot``. Slots are in row-major order within
    a tile, so neighbours are at fixed offsets, and the slot alone encodes the tile, year and cell.
    """

    side: int = TILE_CELLS
    halo: int = 1

    @property
    def _border(self) -> int:
        """The halo width plus one ring of empty padding slots that separates rows and tiles."""
        return self.halo + 1

    @property
    def _stride(self) -> int:
        return self.side + 2 * self._border

    def _tiles_along(self, extent_m: int) -> int:
        return (extent_m // CELL_M + self.halo) // self.side + 1

    def placed(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replicate each row to every tile whose interior or halo contains it. Return tile, slot and ``columns``."""
        for name, axis in (("x", "easting"), ("y", "northing")):
            cell = f"{axis} div {CELL_M}"
            first_tile = f"greatest({cell} - {self.halo}, 0) div {self.side}"
            last_tile = f"({cell} + {self.halo}) div {self.side}"
            df = df.selectExpr(
                "*",
                f"{cell} AS cell_{name}",
                f"explode(sequence({first_tile}, {last_tile})) AS tile_{name}",
            )
        num_tiles_x = self._tiles_along(EXTENT_EAST)
        num_tiles_y = self._tiles_along(EXTENT_NORTH)
        tile = f"(bigint(year) * {num_tiles_y} + tile_y) * {num_tiles_x} + tile_x"
        local_x, local_y = (
            f"cell_{name} - tile_{name} * {self.side} + {self._border}" for name in "xy"
        )
        slot = f"(({tile}) * {self._stride} + {local_y}) * {self._stride} + {local_x}"
        return df.selectExpr(f"{tile} AS tile", f"{slot} AS slot", *columns)

    def with_tile(self, df: DataFrame) -> DataFrame:
        """Add a ``tile`` column derived from each row's slot."""
        return df.withColumn("tile", F.expr(f"slot div {self._stride**2}"))

    def located(self, df: DataFrame) -> DataFrame:
        """Add the year, easting, northing and ``depth`` within the tile, decoded from each row's slot.

        Depth is 0 in the outermost ring of the tile's interior and negative in its halo.
        """
        num_tiles_x = self._tiles_along(EXTENT_EAST)
        num_tiles_y = self._tiles_along(EXTENT_NORTH)
        tile = f"slot div {self._stride**2}"
        local_x = f"(slot % {self._stride} - {self._border})"
        local_y = f"(slot div {self._stride} % {self._stride} - {self._border})"
        return df.selectExpr(
            "*",
            f"smallint({tile} div {num_tiles_x * num_tiles_y}) AS year",
            f"int({tile} % {num_tiles_x} * {self.side} + {local_x}) * {CELL_M} AS easting",
            f"int({tile} div {num_tiles_x} % {num_tiles_y} * {self.side} + {local_y}) * {CELL_M} AS northing",
            f"least({local_x}, {local_y}, {self.side - 1} - greatest({local_x}, {local_y})) AS depth",
        )

    def current_rows(self, cells: DataFrame) -> DataFrame:
        """Return tile, slot and bands for the current rows, deduplicating in the shuffle that partitions by tile."""
        tiled_cells = self.placed(pack_and_reduce_skew(cells), "bands", "written_at")
        return get_current_rows_by_group(tiled_cells, ["tile"], ["slot"]).drop(
            "written_at"
        )

    def complete_rows(self, cells: DataFrame) -> DataFrame:
        """Return the :meth:`current_rows` that have a valid embedding."""
        return self.current_rows(cells).where(is_valid_embedding("bands"))

    def map(self, df: DataFrame, func: GroupFunction, schema: str) -> DataFrame:
        """Apply a function to whole tiles, sorted by slot. Input already partitioned by tile is not reshuffled."""
        return map_groups(
            df.repartition("tile").sortWithinPartitions("slot"), "tile", func, schema
        )

    def lattice(self, table: pa.Table) -> Lattice:
        """Build the neighbour lookup for a table passed to a :meth:`map` function."""
        return Lattice(table["slot"].to_numpy(), self._stride)
