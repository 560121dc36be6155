"""Mix sources to target weights using Sainte-Laguë apportionment, in pure Spark SQL.

A mix consists of equal-sized blocks. A source's k-th block (zero-based) has the quotient target / (2k + 1),
and the blocks with the highest quotients are assigned the *seats*, or positions, in the mix. Consecutive seats
are grouped into shards, so each shard has whole-block quotas close to the targets and rounding errors do not
accumulate across shards. Each source's documents are then concatenated in a seeded order, and its seats are
filled with blocks from that stream, which repeats when the source is used for more than one epoch.

The result depends on the seed but not on input partitioning. Null is treated as a separate source. Ties are
broken by source name, ascending with nulls last. Null text has size 0, and zero-size documents are never sampled.
Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are not read. Long
documents span multiple blocks, and empty input produces an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import (
    column,
    hash_stripe,
    deduplicate_by_id,
    with_offset,
    with_row_index,
)
from gridloom.llm.text import text_or_empty, word_count
from gridloom.operators.joins import JoinSide
from gridloom.workspace import materialise, materialise_with_metrics

BLOCK_SIZE = 256
BLOCKS_PER_SHARD = 4096
BLOCKS_PER_RUN = 16_384


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix. Sizes use the unit of the ``size`` passed to :func:`plan_mix`.

    Attributes:
        members: One row per document: ``doc_id``, ``source``, ``size``, ``source_size`` and the source's ``target``.
        seats: One row per block of the mix: ``source``, its ``block`` number, ``seat`` and ``shard``.
        excerpts: Document spans in each block: ``doc_id``, ``epoch``, ``start``, ``length``, ``seat`` and ``shard``.
    """

    members: DataFrame
    seats: DataFrame
    excerpts: DataFrame

    def quotas(self) -> DataFrame:
        """Count the ``blocks`` per ``shard`` and ``source``."""
        return self.seats.groupBy("shard", "source").agg(F.expr("count(1) AS blocks"))

    def takings(self) -> DataFrame:
        """Return ``members`` with ``taken``, each document's total sampled size across epochs."""
        sampled_sizes = self.excerpts.groupBy("doc_id").agg(
            F.expr("sum(length) AS taken")
        )
        return self.members.join(sampled_sizes, "doc_id", "left").fillna({"taken": 0})

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the original document rows, repeated once for each time they are sampled.

        A source's last block may end mid-document. That copy is included in full if at least half is sampled.
        """
        repeat_count_expr = "int((2 * taken + size) DIV (2 * size)) AS times"
        repeat_counts = (
            self.takings()
            .where("taken > 0")
            .selectExpr("doc_id", repeat_count_expr)
            .hint("merge")
        )
        unique_docs = deduplicate_by_id(docs).select(
            "doc_id", F.struct(*map(column, docs.columns)).alias("original")
        )
        repeated = unique_docs.join(repeat_counts, "doc_id").select(
            "original", F.expr("explode(array_repeat(0, times))")
        )
        return repeated.select("original.*")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources in code point order and nulls last."""
    sources = with_row_index(
        docs.select("source").distinct(), "place", [], [F.asc_nulls_last("source")]
    )
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return sources.select(
        "source", weights[F.col("place") % len(pattern)].alias("weight")
    )


def _with_targets(sources: DataFrame, budget: float) -> DataFrame:
    """Allocate a budget by ``weight``, capping each source at its ``ceiling`` and redistributing the excess."""
    budget_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_capped = F.col("ceiling") <= budget_per_weight * F.col("weight")
        capped_total, uncapped_weight, uncapped_count = sources.agg(
            F.sum(F.when(is_capped, F.col("ceiling"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(~is_capped),
        ).first()
        if not uncapped_weight or uncapped_count == prev_uncapped_count:
            return sources.withColumn(
                "target", F.least(F.col("ceiling"), budget_per_weight * F.col("weight"))
            )
        budget_per_weight = max(
            budget_per_weight, (budget - (capped_total or 0.0)) / uncapped_weight
        )
        prev_uncapped_count = uncapped_count


def _apportion_blocks(sources: DataFrame, block_size: int) -> DataFrame:
    """Select the blocks with the highest quotients, returning ``party``, ``block`` and ``seat``."""
    total_target, source_count = sources.agg(F.sum("target"), F.count("*")).first()
    seat_count = round((total_target or 0.0) / block_size)
    # The lowest selected quotient is at least total_target / (2 * seat_count + source_count), so prune later blocks.
    max_candidate_blocks = (
        F.floor(
            F.col("target") * ((seat_count + source_count / 2) / (total_target or 1.0))
        )
        + 2
    )
    eligible_sources = sources.where("target > 0").withColumn(
        "last", F.least(max_candidate_blocks, F.ceil(F.col("ceiling") / block_size)) - 1
    )
    block_ranges = eligible_sources.selectExpr(
        "party",
        "target",
        "last",
        f"explode(sequence(0L, last, {BLOCKS_PER_RUN})) AS first",
    )
    blocks = block_ranges.repartition("party", "first").selectExpr(
        "party",
        "target",
        f"explode(sequence(first, least(first + {BLOCKS_PER_RUN - 1}, last))) AS block",
    )
    quotients = blocks.selectExpr(
        "party", "block", "target / (2 * block + 1) AS quotient"
    )
    ranked = with_row_index(
        quotients, "seat", [], [F.desc("quotient"), F.asc_nulls_last("party.source")]
    )
    return ranked.where(F.col("seat") < seat_count).drop("quotient")


def _split_into_blocks(
    doc_offsets: DataFrame, block_size: int, most_epochs: float
) -> DataFrame:
    """Locate each document in its source's stream for every epoch, and split it at block boundaries."""
    doc_blocks = (
        doc_offsets.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most_epochs) - 1)))
        )
        .withColumn("low", F.expr("epoch * source_size + place"))
        .withColumn("high", F.expr("least(low + size, floor(ceiling))"))
        .where("low < high")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(low DIV {block_size}, (high - 1) DIV {block_size}))"
            ),
        )
    )
    start_expr = f"greatest(low, block * {block_size})"
    end_expr = f"least(high, (block + 1) * {block_size})"
    span_exprs = f"{start_expr} - low AS start", f"{end_expr} - {start_expr} AS length"
    return doc_blocks.selectExpr("party", "block", "doc_id", "epoch", *span_exprs)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    most_epochs: float = 1.0,
    size: Column | None = None,
    block_size: int = BLOCK_SIZE,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix using only document ids and sizes. Text is read once and never shuffled.

    Args:
        docs: Documents with ``doc_id``, ``source`` and ``text`` columns.
        weights: ``source`` and ``weight`` rows, summed per source. Sources without a positive weight are excluded.
        size_ratio: The size of the mix as a share of the total corpus size. May exceed 1.
        most_epochs: The maximum number of times any source or document is sampled.
        size: Document size expression, such as a token count column. Defaults to the word count.
        block_size: The unit of apportionment. A source deviates from its target by about half a block.
        blocks_per_shard: The number of blocks in every shard except the last.
        seed: Determines which documents are sampled in a partial epoch.
    """
    if size_ratio < 0 or most_epochs <= 0 or block_size < 1 or blocks_per_shard < 1:
        raise ValueError(
            "share must not be negative, and epochs, block size and blocks per shard must be positive"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias("party")
    size = F.greatest(
        (word_count(text_or_empty()) if size is None else size).cast("long"), F.lit(0)
    )
    doc_sizes = deduplicate_by_id(docs).select("doc_id", source_key, size.alias("size"))
    doc_sizes, corpus_metrics = materialise_with_metrics(
        doc_sizes, rows="count(1)", size="sum(size)"
    )

    source_weights = weights.groupBy(source_key).agg(
        F.expr("sum(double(weight)) AS weight")
    )
    sources = (
        doc_sizes.groupBy("party")
        .agg(F.expr("sum(size) AS source_size"))
        .join(source_weights, "party", "left")
    )
    sources = sources.withColumns(
        {
            "weight": F.expr("greatest(weight, 0D)"),
            "ceiling": float(most_epochs) * F.col("source_size"),
        }
    )
    sources = _with_targets(
        materialise(sources), size_ratio * (corpus_metrics["size"] or 0)
    )
    seats = _apportion_blocks(sources, block_size).withColumn(
        "shard", F.expr(f"seat DIV {blocks_per_shard}")
    )

    source_lookup = JoinSide.of(sources.drop("weight"))
    hashed_docs = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    stripe = hash_stripe(F.col("draw"), corpus_metrics["rows"])
    doc_offsets = with_offset(
        hashed_docs, "place", F.col("size"), ["party"], stripe, ["draw", "doc_id"]
    )
    doc_offsets, members = (
        source_lookup.onto(df, ["party"], "doc_id") for df in (doc_offsets, doc_sizes)
    )
    excerpts = _split_into_blocks(doc_offsets, block_size, most_epochs).join(
        seats.hint("merge"), ["party", "block"]
    )
    return MixPlan(
        members=members.select(
            "doc_id", "party.source", "size", "source_size", "target"
        ),
        seats=seats.select("party.source", "block", "seat", "shard"),
        excerpts=excerpts.drop("party", "block"),
    )
