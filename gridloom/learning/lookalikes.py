"""Find the most similar areas for each area with a nearest-neighbour self-join.

Signatures are deduplicated so that each is searched only once, then partitioned into inverted-file (IVF)
lists as in the search index. Each query probes only the lists likely to contain its matches. Lists with
many members or queries are split further, so that every task compares two blocks of bounded size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.barriers import once
from gridloom.kernels import arrays
from gridloom.kernels.nearest import IvfListStats, CoarseQuantiser, top_k_matches
from gridloom.learning.lists import train_ivf_lists
from gridloom.learning.search import DEFAULT_SEARCH_EFFORT
from gridloom.operators.groups import top_n_per_group
from gridloom.operators.joins import broadcast_if_small, salted_join
from gridloom.workspace import materialise, materialise_with_count

VECTORS_PER_BLOCK = 10_000


def _assign_ivf_lists(
    signatures: DataFrame,
    quantiser: CoarseQuantiser,
    list_stats: IvfListStats,
    k: int,
    thoroughness: float,
) -> DataFrame:
    """Explode each signature into one row for its assigned IVF list and one for each list it probes."""

    @F.arrow_udf("member array<int>, visitor array<int>")
    def get_list_ids(column: pa.Array) -> pa.Array:
        vectors = arrays.normalise_rows(arrays.matrix(column))
        query_idx, probed_list_ids = list_stats.visits(vectors, k, thoroughness)
        offsets = np.searchsorted(query_idx, np.arange(len(vectors) + 1)).astype(
            np.int32
        )
        return arrays.to_struct_column(
            member=arrays.to_list_column(quantiser.list_of(vectors)[:, None]),
            visitor=pa.ListArray.from_arrays(offsets, probed_list_ids.astype(np.int32)),
        )

    return (
        materialise(signatures.withColumn("lists", once(get_list_ids)("signature")))
        .selectExpr(
            "* EXCEPT (lists)",
            "stack(2, true, lists.member, false, lists.visitor) AS (is_member, list_ids)",
        )
        .selectExpr("* EXCEPT (list_ids)", "explode(list_ids) AS list_id")
    )


def _split_into_blocks(assignments: DataFrame) -> DataFrame:
    """Split each IVF list into blocks, pairing every query (``visitor``) block with every member block."""
    block_counts = assignments.groupBy("list_id").agg(
        F.expr(f"count_if(is_member) div {VECTORS_PER_BLOCK} + 1 AS member_blocks"),
        F.expr(
            f"count_if(NOT is_member) div {VECTORS_PER_BLOCK} + 1 AS visitor_blocks"
        ),
    )
    blocked_df = assignments.join(broadcast_if_small(block_counts), "list_id")
    for role, has_role in (("member", "is_member"), ("visitor", "NOT is_member")):
        assigned_block = f"array(pmod(xxhash64(signature_id), {role}_blocks))"
        all_blocks = f"sequence(0, {role}_blocks - 1)"
        blocked_df = blocked_df.selectExpr(
            "*",
            f"explode(if({has_role}, {assigned_block}, {all_blocks})) AS {role}_block",
        )
    return blocked_df


def _find_nearest_signatures(
    signatures: DataFrame, row_count: int, k: int, thoroughness: float
) -> DataFrame:
    """Return the area_ids and similarity of each signature_id's top-k matches in every block it probes."""

    def search_block(block: pa.Table) -> pa.Table:
        is_member = block["is_member"].to_numpy()
        members = block.filter(is_member).sort_by("signature_id")
        queries = block.filter(~is_member)
        query_vectors, member_vectors = (
            arrays.normalise_rows(arrays.matrix(side["signature"]))
            for side in (queries, members)
        )
        query_idx, member_idx, similarities = top_k_matches(
            query_vectors, member_vectors, k, np.inner
        )
        return pa.table(
            {
                "signature_id": queries["signature_id"].take(query_idx),
                "area_ids": members["area_ids"]
                .take(member_idx)
                .cast(pa.list_(pa.int64())),
                "similarity": similarities,
            }
        )

    quantiser, list_stats = train_ivf_lists(
        signatures,
        row_count,
        ["signature_id"],
        "signature",
        math.isqrt(row_count) // 4 + 1,
    )
    return (
        _split_into_blocks(
            _assign_ivf_lists(signatures, quantiser, list_stats, k, thoroughness)
        )
        .groupBy("list_id", "member_block", "visitor_block")
        .applyInArrow(
            search_block, "signature_id long, area_ids array<long>, similarity double"
        )
    )


def find_similar_areas(
    mean_vectors: DataFrame, k: int = 5, thoroughness: float = DEFAULT_SEARCH_EFFORT
) -> DataFrame:
    """Return the top-k other areas by cosine similarity for each area_id with a non-zero mean_vector.

    The search fetches ``k + 1`` matches because each area also matches itself.
    """
    areas = materialise(mean_vectors.selectExpr("area_id", "mean_vector AS signature"))
    areas = areas.where("exists(signature, x -> x != 0)")
    signatures, signature_count = materialise_with_count(
        top_n_per_group(areas, k + 1, "twin", ["signature"], ["area_id"])
        .groupBy("signature")
        .agg(
            F.expr("min(area_id) AS signature_id"),
            F.expr("collect_list(area_id) AS area_ids"),
        )
    )
    candidates = _find_nearest_signatures(
        signatures, signature_count, k + 1, thoroughness
    ).selectExpr("signature_id", "similarity", "explode(area_ids) AS other_area_id")
    matches = (
        top_n_per_group(
            candidates,
            k + 1,
            "place",
            ["signature_id"],
            [F.desc("similarity"), "other_area_id"],
        )
        .groupBy("signature_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, other_area_id, similarity))) AS matches"
            )
        )
        .join(signatures.select("signature_id", "signature"), "signature_id")
    )
    neighbours_expr = (
        f"slice(filter(matches, match -> match.other_area_id != area_id), 1, {k})"
    )
    return (
        salted_join(areas, matches, ["signature"], "area_id", "inner")
        .selectExpr("area_id", f"posexplode({neighbours_expr}) AS (place, match)")
        .selectExpr(
            "area_id",
            "place + 1 AS match_rank",
            "match.other_area_id",
            "match.similarity",
        )
    )
