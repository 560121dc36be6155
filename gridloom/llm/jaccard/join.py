"""Find near-duplicate document pairs and group them into connected components."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.barriers import once
from gridloom.kernels.arrays import find_sorted
from gridloom.llm.frames import deduplicate_by_id, with_group_aggregates, exclude_ids
from gridloom.llm.jaccard import prefixes, tiles
from gridloom.llm.jaccard.shingles import (
    SHINGLE_SET_SCHEMA,
    ShingleSets,
    map_shingle_sets,
    segment_sums,
    splitmix64_mix,
)
from gridloom.operators.groups import top_n_per_group
from gridloom.operators.joins import JoinSide, broadcast_if_small, salted_join
from gridloom.spatial.components import find_connected_components
from gridloom.workspace import materialise, materialise_with_metrics

THRESHOLD = 0.8
SHINGLE_WORDS = 5

INITIAL_PASS_ROWS = 32
INITIAL_PASS_CANDIDATES = 3
INITIAL_QUOTA = 64
QUOTA_GROWTH = 16


def _group_identical_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each document's shingle set ``size``, ``screened`` shingle count and the smallest id with the same set."""

    def summarise(sets: ShingleSets) -> dict:
        return {
            "doc_id": sets.doc_ids,
            "size": sets.sizes,
            "screened": segment_sums(
                prefixes.is_screened(sets.hashes, threshold), sets.sizes
            ),
            "sum": segment_sums(sets.hashes, sets.sizes),
            "other_sum": segment_sums(splitmix64_mix(sets.hashes), sets.sizes),
        }

    fingerprints = map_shingle_sets(
        docs,
        shingle_words,
        summarise,
        "doc_id bigint, size bigint, screened bigint, sum bigint, other_sum bigint",
    )
    grouped_df = with_group_aggregates(
        materialise(fingerprints),
        ["size", "sum", "other_sum"],
        "doc_id",
        set_id=F.min("doc_id"),
    )
    return grouped_df.selectExpr(
        "doc_id",
        "size",
        "screened",
        "IF(size > 0 AND group_size > 1, set_id, doc_id) AS set_id",
    )


def _explode_pair_endpoints(pairs: DataFrame, *columns: str) -> DataFrame:
    """Order each distinct pair as (low, high) and emit one row per endpoint ``doc_id``."""
    ordered_pairs = pairs.selectExpr(
        "least(smaller, larger) AS low", "greatest(smaller, larger) AS high", *columns
    )
    return ordered_pairs.selectExpr("*", "explode(array(low, high)) AS doc_id")


def _compute_similarities(
    endpoints: JoinSide, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (low, high) pairs that meet the Jaccard threshold, with their ``overlap`` and ``similarity``."""

    @once
    @F.arrow_udf("bigint")
    def count_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        array_pairs = (
            [np.frombuffer(blob.as_buffer(), np.uint64) for blob in pair]
            for pair in zip(left, right)
        )
        return pa.array(
            [np.count_nonzero(find_sorted(*pair) >= 0) for pair in array_pairs],
            pa.int64(),
        )

    endpoint_shingles = endpoints.look_up(
        sets.select("doc_id", "shingles"), ["doc_id"], "low, high"
    )
    pair_shingles = endpoint_shingles.groupBy("low", "high").agg(
        F.expr("collect_list(shingles) AS arrays")
    )
    return (
        pair_shingles.withColumn(
            "overlap", count_overlap(F.col("arrays")[0], F.col("arrays")[1])
        )
        .withColumn(
            "either",
            F.expr("length(arrays[0]) DIV 8 + length(arrays[1]) DIV 8 - overlap"),
        )
        .where(f"{threshold.denominator} * overlap >= {threshold.numerator} * either")
        .selectExpr("low", "high", "overlap", "overlap / either AS similarity")
    )


def _verify_pairs(
    endpoints: JoinSide, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    return _compute_similarities(endpoints, sets, threshold).select("low", "high")


def _with_component(
    df: DataFrame, node_col: str, roots: JoinSide, row_id_col: str = "doc_id"
) -> DataFrame:
    joined_df = roots.onto(
        df.withColumn("node", F.col(node_col)), ["node"], row_id_col, "left"
    )
    return joined_df.withColumn("component", F.coalesce("root", "node")).drop(
        "root", "node"
    )


def _all_connected(endpoints: JoinSide, roots: JoinSide) -> bool:
    low_components = _with_component(
        endpoints.rows, "low", roots, "high"
    ).withColumnRenamed("component", "low_component")
    return (
        not _with_component(low_components, "high", roots, "low")
        .where("component != low_component")
        .count()
    )


def _find_components(
    signatures: DataFrame, sets: DataFrame, threshold: Fraction, tile_side: int
) -> JoinSide:
    """Return the connected component ``root`` of every ``node`` that has an edge.

    An initial pass checks a few likely candidates per set, which is enough to connect dense groups. Full passes
    then compare sets in different components, stopping only when no withheld candidate could merge two components.
    """
    singletons = signatures.withColumn("component", F.col("doc_id"))
    seed_pairs = tiles.generate_candidates(
        singletons, threshold, 1, tile_side, min(INITIAL_PASS_ROWS, tile_side)
    ).where("NOT withheld")
    seed_pairs = (
        seed_pairs.repartition("larger")
        .groupBy("smaller", "larger")
        .agg(F.expr("min(bound) AS bound"))
    )
    seed_pairs = top_n_per_group(
        seed_pairs,
        INITIAL_PASS_CANDIDATES,
        "rank",
        ["larger"],
        [F.desc("bound"), F.hash("smaller", "larger")],
    )
    roots = JoinSide.of(
        find_connected_components(
            _verify_pairs(
                JoinSide.of(_explode_pair_endpoints(seed_pairs)), sets, threshold
            )
        )
    )

    quota = INITIAL_QUOTA
    while True:
        candidates = tiles.generate_candidates(
            _with_component(signatures, "doc_id", roots), threshold, quota, tile_side
        )
        pairs = candidates.drop("bound").distinct()
        endpoints = JoinSide.of(
            _explode_pair_endpoints(pairs, "withheld"),
            given="count_if(NOT withheld)",
            withheld="count_if(withheld)",
        )
        if endpoints.measured["given"]:
            edges = _verify_pairs(
                endpoints.where("NOT withheld"), sets, threshold
            ).union(roots.rows.select("root", "node"))
            roots = JoinSide.of(find_connected_components(edges))
        if not endpoints.measured["withheld"] or _all_connected(
            endpoints.where("withheld"), roots
        ):
            return roots
        quota *= QUOTA_GROWTH


def _validate_parameters(
    threshold: float, shingle_words: int, tile_side: int
) -> Fraction:
    if not 0 < threshold <= 1 or shingle_words < 1 or tile_side < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and shingles and tiles must not be empty"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _build_index(
    docs: DataFrame, threshold: Fraction, shingle_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the members of every set, plus the shingle arrays and signatures of sets that could have a match."""
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    members, corpus_metrics = materialise_with_metrics(
        _group_identical_sets(docs, shingle_words, threshold), screened="sum(screened)"
    )

    shared_counts = prefixes.count_shared_screened_shingles(
        docs, shingle_words, threshold, corpus_metrics["screened"] or 0
    )
    candidates = members.where("doc_id = set_id AND size > 0").join(
        shared_counts.hint("merge"), "doc_id", "left"
    )
    max_overlap_expr = "size - screened + coalesce(shared, 0)"
    candidates = candidates.where(
        f"{threshold.denominator} * ({max_overlap_expr}) >= {threshold.numerator} * size"
    ).select("doc_id")
    candidate_docs = docs.join(broadcast_if_small(candidates), "doc_id", "left_semi")
    sets, set_metrics = materialise_with_metrics(
        map_shingle_sets(
            candidate_docs, shingle_words, ShingleSets.stored, SHINGLE_SET_SCHEMA
        ),
        postings="sum(size)",
    )

    return (
        members,
        sets,
        materialise(prefixes.signatures(sets, threshold, set_metrics["postings"] or 0)),
    )


def _find_near_duplicate_groups(
    docs: DataFrame, threshold: float, shingle_words: int, tile_side: int
) -> DataFrame:
    exact_threshold = _validate_parameters(threshold, shingle_words, tile_side)
    members, sets, signatures = _build_index(docs, exact_threshold, shingle_words)
    grouped_df = _with_component(
        members,
        "set_id",
        _find_components(signatures, sets, exact_threshold, tile_side),
    )
    return grouped_df.selectExpr(
        "doc_id", "size AS n_shingles", "component AS component_id"
    )


def similar_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_side: int = tiles.TILE_SIDE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Two documents are linked when the Jaccard similarity of their shingle sets is at least ``threshold``. Shingles
    are word n-grams over the full text, with A to Z lowercased; a text shorter than ``shingle_words`` is one shingle.
    Text that is null or has no words has no shingles and matches nothing. Ids are integers; rows with a null id
    are dropped, and rows that share an id count once. Only ``doc_id`` and ``text`` are read.
    ``tile_side`` bounds per-task memory and does not affect the result.
    """
    return _find_near_duplicate_groups(
        deduplicate_by_id(docs.select("doc_id", "text")),
        threshold,
        shingle_words,
        tile_side,
    )


@dataclass(frozen=True)
class Links:
    """The similarity graph of a corpus. Links between documents with identical shingle sets are implicit, not listed.

    Attributes:
        members: ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with the same shingles. A document
            without shingles forms its own set.
        pairs: One row per pair of linked sets, with their ids ``low`` and ``high``, ``overlap`` and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame

    def by_document(self) -> DataFrame:
        """Return the rows of :func:`similar_groups` plus ``n_links``, the number of other documents each is linked to."""
        member_counts = materialise(
            self.members.groupBy("set_id").agg(F.expr("count(1) AS copies"))
        )
        symmetric_edges = self.pairs.selectExpr(
            "stack(2, low, high, high, low) AS (own, set_id)"
        )
        neighbour_counts = salted_join(
            symmetric_edges, member_counts, ["set_id"], "own", "inner"
        ).selectExpr("own AS set_id", "copies")
        degrees = (
            member_counts.union(neighbour_counts)
            .groupBy("set_id")
            .agg(F.expr("sum(copies) - 1 AS n_links"))
        )
        roots = JoinSide.of(find_connected_components(self.pairs.select("low", "high")))
        sets = _with_component(degrees, "set_id", roots, "set_id")
        docs = salted_join(self.members, sets, ["set_id"], "doc_id", "inner")
        return docs.selectExpr(
            "doc_id", "n_shingles", "component AS component_id", "n_links"
        )


def similar_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_side: int = tiles.TILE_SIDE,
) -> Links:
    """Return all near-duplicate pairs and their similarities. See :func:`similar_groups` for arguments and edge cases.

    Cost scales with output size: identical sets add no pairs, but n distinct sets that all match produce n * n / 2
    pairs. If only the groups are needed, use :func:`similar_groups`, which stays linear in the number of sets.
    """
    exact_threshold = _validate_parameters(threshold, shingle_words, tile_side)
    members, sets, signatures = _build_index(
        deduplicate_by_id(docs.select("doc_id", "text")), exact_threshold, shingle_words
    )
    candidates = tiles.generate_candidates(
        signatures.withColumn("component", F.col("doc_id")),
        exact_threshold,
        None,
        tile_side,
    )
    endpoints = JoinSide.of(
        _explode_pair_endpoints(candidates.select("smaller", "larger").distinct())
    )
    pairs = materialise(_compute_similarities(endpoints, sets, exact_threshold))
    return Links(members.selectExpr("doc_id", "size AS n_shingles", "set_id"), pairs)


def drop_near_copies(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`similar_groups`, preserving all its columns."""
    docs = deduplicate_by_id(docs)
    groups = _find_near_duplicate_groups(
        docs, threshold, shingle_words, tiles.TILE_SIDE
    )
    return exclude_ids(docs, groups.where("doc_id != component_id"))
