"""Polygonise a set of grid cells by tracing their boundaries."""

from __future__ import annotations

import numpy as np

from gridloom.kernels.lattice import (
    FORWARD_OFFSETS_4,
    Lattice,
    label_connected_components,
)

# The direction and end corner of each side of a cell, in anticlockwise order:
# south, east, north, west.
_HEADINGS = np.array([(1, 0), (0, 1), (-1, 0), (0, -1)])
_END_CORNERS = np.array([(1, 0), (1, 1), (0, 1), (0, 0)])


def trace_polygons(x: np.ndarray, y: np.ndarray) -> tuple[list[list[np.ndarray]], int]:
    """Return one polygon (a list of closed rings) per 4-connected component, and the number of boundary edges.

    Rings are traced with the interior on the left. Where two cells of a component meet only at a corner,
    the trace crosses to the other cell, so that no ring touches itself and every polygon is valid.
    """
    order = np.lexsort((x, y))
    x, y = x[order], y[order]
    stride = x.max() + 2
    cell_count = len(x)
    lattice = Lattice(y * stride + x, stride)
    labels = np.append(
        label_connected_components(cell_count, *lattice.pairs(FORWARD_OFFSETS_4)), -1
    )

    boundary_edges, next_edges = [], []
    for side, heading in enumerate(_HEADINGS):
        outward_normal = _HEADINGS[side - 1]
        cells = np.flatnonzero(lattice.neighbours([outward_normal]) < 0)
        ahead, diagonal = lattice.neighbours([heading, heading + outward_normal])[
            :, cells
        ]
        turn_right = (side - 1) % 4 * cell_count + diagonal
        straight = side * cell_count + ahead
        turn_left = (side + 1) % 4 * cell_count + cells
        boundary_edges.append(side * cell_count + cells)
        next_edges.append(
            np.select(
                [labels[diagonal] == labels[cells], ahead >= 0],
                [turn_right, straight],
                turn_left,
            )
        )
    boundary_edges = np.concatenate(boundary_edges)
    next_edges = np.concatenate(next_edges)

    sides, cells = np.divmod(boundary_edges, cell_count)
    end_vertices = np.column_stack([x[cells], y[cells]]) + _END_CORNERS[sides]
    is_turn = (next_edges // cell_count != sides).tolist()
    unvisited = dict(enumerate(np.searchsorted(boundary_edges, next_edges).tolist()))

    # South edges come first, from the lowest row up, so each component's first ring is its exterior ring.
    polygons = {}
    for start in range(len(boundary_edges)):
        corners, edge_idx = [], start
        while edge_idx in unvisited:
            if is_turn[edge_idx]:
                corners.append(edge_idx)
            edge_idx = unvisited.pop(edge_idx)
        if corners:
            polygons.setdefault(labels[cells[start]], []).append(
                end_vertices[corners + corners[:1]]
            )
    return list(polygons.values()), len(boundary_edges)
