"""Distributed connected components over an edge list."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.kernels.lattice import label_connected_components
from gridloom.operators.joins import salted_join
from gridloom.workspace import materialise, materialise_with_count

EDGES_PER_TASK = 1_000_000

_ROOTS_SCHEMA = "node long, root long"


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [np.array([batch["low"], batch["high"]]) for batch in batches]
    if edges:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[
                    label_connected_components(len(nodes), *endpoints.reshape(2, -1))
                ],
            }
        )


def build_edges_by_key(
    memberships: DataFrame, key_columns: list[str], node_column: str
) -> DataFrame:
    """Return distinct edges (low, high) connecting all nodes that share a key. Assumes few nodes per key."""
    return (
        memberships.groupBy(*key_columns)
        .agg(F.expr(f"collect_set({node_column}) AS nodes"))
        .selectExpr("array_min(nodes) AS low", "explode(nodes) AS high")
        .where("low != high")
        .distinct()
    )


def _compose_mappings(mapping: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each node to the root of its representative (``stand_in``)."""
    joined = salted_join(
        mapping,
        roots.withColumnRenamed("node", "stand_in"),
        ["stand_in"],
        "node",
        "left",
    )
    return joined.selectExpr("node", "coalesce(root, stand_in) AS root")


def _find_roots_by_range(
    links: DataFrame, num_partitions: int, resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find components within each range partition of the edges, then merge those that share a node."""
    local_roots = materialise(
        links.repartitionByRange(num_partitions, "high", "low").mapInArrow(
            _find_partition_roots, _ROOTS_SCHEMA
        )
    )
    mapping = materialise(
        local_roots.groupBy("node").agg(F.expr("min(root) AS stand_in"))
    )
    return _compose_mappings(
        mapping, resolve(build_edges_by_key(local_roots, ["node"], "root"))
    )


def _find_roots_by_contraction(
    links: DataFrame, seed: int, resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find roots by merging each node into the lowest-hash node in its closed neighbourhood (Bögeholz et al., 2020)."""
    pairs_expr = (
        "stack(4, low, low, low, high, high, low, high, high) AS (node, neighbour)"
    )
    representative = F.expr(
        f"min(struct(xxhash64({seed}, neighbour), neighbour)).neighbour AS stand_in"
    )
    mapping = materialise(
        links.selectExpr(pairs_expr).groupBy("node").agg(representative)
    )
    for endpoint in ("low", "high"):
        endpoint_mapping = mapping.selectExpr(
            f"node AS {endpoint}", f"stand_in AS new_{endpoint}"
        )
        links = salted_join(links, endpoint_mapping, [endpoint], "low, high", "inner")
    links = links.selectExpr(
        "least(new_low, new_high) AS low", "greatest(new_low, new_high) AS high"
    )
    labelled = materialise(
        _compose_mappings(mapping, resolve(links.where("low != high").distinct()))
    )
    min_nodes = labelled.groupBy("root").agg(F.expr("min(node) AS smallest"))
    return salted_join(labelled, min_nodes, ["root"], "node", "inner").selectExpr(
        "node", "smallest AS root"
    )


def _find_roots(
    links: DataFrame, links_per_task: int, counts: tuple[int, ...]
) -> DataFrame:
    links, edge_count = materialise_with_count(links)
    if edge_count <= links_per_task:
        return links.coalesce(1).mapInArrow(_find_partition_roots, _ROOTS_SCHEMA)
    resolve = partial(
        _find_roots, links_per_task=links_per_task, counts=(*counts, edge_count)
    )
    if counts and 2 * edge_count > counts[-1]:
        return _find_roots_by_contraction(links, len(counts), resolve)
    return _find_roots_by_range(links, -(-edge_count // links_per_task), resolve)


def find_connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edge list (low, high) to its ``root``, the smallest node ID in its component.

    The graph is reduced recursively until it fits in one task. When node IDs are spatially ordered, resolving
    range partitions shrinks it by orders of magnitude. If a step fails to halve the edge count, the next uses
    randomised contraction, which removes about a quarter or more of the nodes of any graph.
    """
    return _find_roots(links, links_per_task, ())
