"""Reference implementations of the neighbourhood jobs over a dict of all vectors, keyed by (year, easting, northing)."""

import numpy as np

from tests.support.dataset import cosine, group_by_key
from tests.support.geodesy import envelope, grid_ref

EDGE_OFFSETS = [(10, 0), (-10, 0), (0, 10), (0, -10)]
EDGE_AND_CORNER_OFFSETS = [*EDGE_OFFSETS, (10, 10), (10, -10), (-10, 10), (-10, -10)]


def around(cell, offsets):
    year, x, y = cell
    return [(year, x + dx, y + dy) for dx, dy in offsets]


def connected_components(cells, get_adjacent):
    """Yield the connected components of ``cells``, with adjacency defined by ``get_adjacent(cell)``."""
    unvisited = set(cells)
    while unvisited:
        component = [unvisited.pop()]
        for cell in component:
            discovered = unvisited.intersection(get_adjacent(cell))
            unvisited -= discovered
            component += discovered
        yield component


def _similar_neighbours(vectors, cell):
    neighbours = [
        neighbour for neighbour in around(cell, EDGE_OFFSETS) if neighbour in vectors
    ]
    return [
        neighbour
        for neighbour in neighbours
        if 1 - cosine(vectors[cell], vectors[neighbour]) <= 0.05
    ]


def segments(vectors):
    for component in connected_components(
        vectors, lambda cell: _similar_neighbours(vectors, cell)
    ):
        members = set(component)
        min_ref = min(grid_ref(x, y) for _, x, y in component)
        for cell in component:
            yield grid_ref(*cell[1:]), cell[0], min_ref, len(
                component
            ), not members.issuperset(around(cell, EDGE_OFFSETS))


def change_patches(vectors):
    distances = {
        (year, x, y): 1 - cosine(vector, vectors[year - 1, x, y])
        for (year, x, y), vector in vectors.items()
        if (year - 1, x, y) in vectors
    }
    changed_cells = [cell for cell, distance in distances.items() if distance > 0.3]
    for component in connected_components(
        changed_cells, lambda cell: around(cell, EDGE_AND_CORNER_OFFSETS)
    ):
        minx, miny, maxx, maxy = envelope(cell[1:] for cell in component)
        min_ref = min(grid_ref(x, y) for _, x, y in component)
        mean_distance = np.mean([distances[cell] for cell in component])
        yield component[0][0], min_ref, len(
            component
        ), mean_distance, minx, miny, maxx + 10, maxy + 10


def fill_holes(vectors):
    known_vectors, iteration = dict(vectors), 1
    while True:
        contributions = (
            (hole, vector)
            for cell, vector in known_vectors.items()
            for hole in around(cell, EDGE_AND_CORNER_OFFSETS)
        )
        fillable = {
            hole: neighbours
            for hole, neighbours in group_by_key(contributions).items()
            if hole not in known_vectors and len(neighbours) >= 5
        }
        if not fillable:
            return
        for hole, neighbours in fillable.items():
            known_vectors[hole] = np.mean(neighbours, axis=0)
            yield grid_ref(*hole[1:]), hole[0], iteration, len(
                neighbours
            ), known_vectors[hole]
        iteration += 1


def spread_labels(vectors, seed_labels):
    frontier, visited, hops = dict(seed_labels), set(), 0
    while frontier:
        yield from (
            (grid_ref(x, y), year, label, hops)
            for (year, x, y), label in frontier.items()
        )
        visited.update(frontier)
        candidate_labels = group_by_key(
            (neighbour, label)
            for cell, label in frontier.items()
            for neighbour in _similar_neighbours(vectors, cell)
        )
        frontier, hops = {
            cell: min(labels)
            for cell, labels in candidate_labels.items()
            if cell not in visited
        }, hops + 1
