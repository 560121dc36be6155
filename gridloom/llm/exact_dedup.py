"""Exact deduplication by most-significant-digit radix partitioning, comparing bytes rather than hashes.

Texts are duplicates if they are identical after collapsing each run of whitespace to one space. Null text is
treated as empty, and empty texts are duplicates of each other. Rows with a null id are dropped, and rows that
share an id count as one document (see :func:`~gridloom.llm.frames.deduplicate_by_id`). Only ``doc_id`` and
``text`` are read. Texts are compared in full, regardless of length. Empty input produces no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import deduplicate_by_id, with_group_aggregates, exclude_ids
from gridloom.llm.text import collapse_whitespace, text_or_empty
from gridloom.workspace import materialise_with_metrics

FIRST_DIGIT_BYTES = 256
DIGIT_GROWTH = 32
MAX_DIGIT_BYTES = 2**23


def _split_buckets(buckets: DataFrame, digit_bytes: int) -> DataFrame:
    """Split each bucket (keyed by ``keep_id``) on the next bytes of ``rest``, which becomes null once resolved."""
    digits = buckets.selectExpr(
        "doc_id",
        "keep_id AS bucket",
        f"substr(rest, 1, {digit_bytes}) AS digit",
        f"substr(rest, {digit_bytes + 1}) AS rest",
    )
    return with_group_aggregates(
        digits, ["bucket", "digit"], "doc_id", first_id=F.min("doc_id")
    ).selectExpr(
        "doc_id",
        "coalesce(first_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        f"IF(first_id IS NOT NULL AND length(digit) = {digit_bytes}, rest, NULL) AS rest",
    )


def _find_duplicate_groups(docs: DataFrame, digit_bytes: int, growth: int) -> DataFrame:
    if digit_bytes < 1 or growth < 1:
        raise ValueError("digits must be at least one byte wide and must not shrink")
    unresolved_df = docs.select(
        "doc_id",
        F.lit(0).alias("keep_id"),
        collapse_whitespace(text_or_empty()).cast("binary").alias("rest"),
    )
    resolved_dfs = []
    while True:
        buckets, metrics = materialise_with_metrics(
            _split_buckets(unresolved_df, digit_bytes), unsettled="count(rest)"
        )
        resolved_dfs.append(buckets.where("rest IS NULL").drop("rest"))
        if not metrics["unsettled"]:
            return reduce(DataFrame.union, resolved_dfs).withColumn(
                "kept", F.expr("doc_id = keep_id")
            )
        unresolved_df = buckets.where("rest IS NOT NULL")
        digit_bytes = min(digit_bytes * growth, MAX_DIGIT_BYTES)


def find_duplicate_groups(
    docs: DataFrame,
    first_digit_bytes: int = FIRST_DIGIT_BYTES,
    growth: int = DIGIT_GROWTH,
) -> DataFrame:
    """Return each document's ``doc_id``, ``keep_id`` (the smallest id with equal text), ``group_size`` and ``kept``.

    All documents start in one bucket. Each pass splits the buckets on their next radix *digit*, a run of bytes.
    A bucket is resolved once it holds a single document or its texts are fully read. Only unread bytes are carried
    to the next pass. Digit width grows by a factor of ``growth`` per pass, so even long texts need few passes.
    """
    return _find_duplicate_groups(
        deduplicate_by_id(docs.select("doc_id", "text")), first_digit_bytes, growth
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each group of exact duplicates, preserving all its columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        _find_duplicate_groups(docs, FIRST_DIGIT_BYTES, DIGIT_GROWTH).where("NOT kept"),
    )
