"""Grid algorithms on the cells of a few tiles: adjacency, connected components, gap filling and shortest paths."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gridloom.kernels import arrays

Offset = tuple[int, int]

# Forward offsets cover half of the directions, so each pair of neighbours appears only once.
FORWARD_OFFSETS_4: list[Offset] = [(1, 0), (0, 1)]
FORWARD_OFFSETS_8: list[Offset] = [*FORWARD_OFFSETS_4, (1, 1), (1, -1)]
NEIGHBOUR_OFFSETS_4: list[Offset] = [*FORWARD_OFFSETS_4, (-1, 0), (0, -1)]
NEIGHBOUR_OFFSETS_8: list[Offset] = [
    *NEIGHBOUR_OFFSETS_4,
    (1, 1),
    (1, -1),
    (-1, 1),
    (-1, -1),
]

_PAIR_BATCH_SIZE = 512


class Lattice(NamedTuple):
    """A sparse grid stored as sorted, unique linear indices (``slots``). East is +1 and north is +``stride``."""

    slots: np.ndarray
    stride: int

    def steps(self, offsets: list[Offset]) -> np.ndarray:
        """Convert (east, north) offsets to a column vector of slot offsets."""
        return np.array([[north * self.stride + east] for east, north in offsets])

    def neighbours(self, offsets: list[Offset]) -> np.ndarray:
        """Return neighbour indices with shape (offsets, cells), using -1 for missing neighbours."""
        return arrays.find_sorted(self.slots, self.slots + self.steps(offsets))

    def pairs(self, offsets: list[Offset]) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell and neighbour indices of every pair separated by one of the offsets."""
        neighbour_idx = self.neighbours(offsets)
        return np.nonzero(neighbour_idx >= 0)[1], neighbour_idx[neighbour_idx >= 0]


def pair_dot_products(
    vectors: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the dot products of the given pairs of rows in batches."""
    dots = np.empty(len(left_idx))
    for start in range(0, len(left_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        dots[batch] = arrays.row_dot_products(
            vectors[left_idx[batch]], vectors[right_idx[batch]]
        )
    return dots


def pair_cosine_distances(
    bands: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the cosine distances between the given pairs of rows of raw bands."""
    vectors = arrays.to_fixed_point(bands)
    sq_norms = arrays.row_dot_products(vectors, vectors)
    return 1 - pair_dot_products(vectors, left_idx, right_idx) / np.sqrt(
        sq_norms[left_idx] * sq_norms[right_idx]
    )


def alike_pairs(
    lattice: Lattice, bands: np.ndarray, max_distance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return (cell, east or north neighbour) index pairs with a cosine distance of at most ``max_distance``."""
    src, dst = lattice.pairs(FORWARD_OFFSETS_4)
    is_similar = pair_cosine_distances(bands, src, dst) <= max_distance
    return src[is_similar], dst[is_similar]


def label_connected_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to node_count - 1 with the smallest node in their component, given undirected edges.

    Each pass hooks roots onto smaller adjacent roots and compresses paths, so the number of passes is logarithmic.
    """
    root = np.arange(node_count)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        src, dst = root[src], root[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return root


def iter_gap_fill_rounds(
    lattice: Lattice,
    is_filled: np.ndarray,
    bands: np.ndarray,
    filled_vectors: np.ndarray,
    min_neighbours: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Iteratively fill gaps with enough neighbours, yielding each round's slots, neighbour counts and mean vectors.

    ``filled_vectors`` holds the cells marked ``is_filled`` and the raw ``bands`` hold the rest, both in cell order.
    """
    slots = lattice.slots
    slot_offsets = lattice.steps(NEIGHBOUR_OFFSETS_8)
    source_indices = (
        np.where(is_filled, len(bands) + np.cumsum(is_filled), np.cumsum(~is_filled))
        - 1
    )
    frontier = slots
    while True:
        adjacent_slots = frontier + slot_offsets
        gaps = arrays.distinct(
            adjacent_slots[arrays.find_sorted(slots, adjacent_slots) < 0]
        )
        neighbours = arrays.find_sorted(slots, gaps + slot_offsets)
        counts = (neighbours >= 0).sum(axis=0)
        fillable = counts >= min_neighbours
        if not fillable.any():
            return
        frontier = gaps[fillable]
        totals = np.zeros((fillable.sum(), bands.shape[1]))
        for neighbour in neighbours[:, fillable]:
            source_idx = np.where(neighbour >= 0, source_indices[neighbour], -1)
            was_observed = (source_idx >= 0) & (source_idx < len(bands))
            was_filled = source_idx >= len(bands)
            totals[was_observed] += arrays.dequantise(bands[source_idx[was_observed]])
            totals[was_filled] += filled_vectors[source_idx[was_filled] - len(bands)]
        means = totals / counts[fillable, None]
        yield frontier, counts[fillable], means

        insert_idx = np.searchsorted(slots, frontier)
        source_indices = np.insert(
            source_indices, insert_idx, len(source_indices) + np.arange(len(frontier))
        )
        slots = np.insert(slots, insert_idx, frontier)
        filled_vectors = np.vstack([filled_vectors, means])


def propagate_costs(
    adjacency: np.ndarray, costs: np.ndarray, edge_cost: int, unreached_cost: int
) -> np.ndarray:
    """Compute multi-source shortest-path costs from the initial ``costs``, adding ``edge_cost`` per edge.

    ``adjacency`` has one row of neighbour indices per node, with -1 for missing edges. Nodes are processed
    in buckets of ``cost // edge_cost``, lowest first, so each is expanded about once.
    """
    costs = costs.copy()
    frontier = np.flatnonzero(costs < unreached_cost)
    while len(frontier):
        buckets = costs[frontier] // edge_cost
        in_min_bucket = buckets == buckets.min()
        targets = adjacency[frontier[in_min_bucket]]
        candidate_costs = np.broadcast_to(
            costs[frontier[in_min_bucket], None] + edge_cost, targets.shape
        )
        improved = (targets >= 0) & (candidate_costs < costs[targets])
        np.minimum.at(costs, targets[improved], candidate_costs[improved])
        frontier = np.concatenate(
            [frontier[~in_min_bucket], arrays.distinct(targets[improved])]
        )
    return costs
