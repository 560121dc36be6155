"""Corpus-wide shingle counting, used to prune documents that cannot match and to build prefixes for the rest.

A document whose Jaccard similarity with another reaches the threshold t shares at least a fraction t of its
shingles with it. A document therefore has no match if more than 1 - t of its shingles are unique to it, and any
match must contain one of its rarest 1 - t (the prefix filter of Chaudhuri et al., 2006).

Postings, or (shingle, document) pairs, are shuffled as packed arrays into buckets of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.kernels.arrays import (
    to_binary_column,
    find_sorted,
    find_run_starts,
    binary_to_int8,
    is_run_start,
    to_struct_column,
)
from gridloom.llm.jaccard.shingles import (
    ShingleSets,
    map_shingle_sets,
    segment_sums,
    splitmix64_mix,
)
from gridloom.llm.text import lengths_to_offsets, slice_batches

POSTINGS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 64
POSTINGS_PER_SLICE = 500_000

# Very frequent shingles would skew the buckets, so the most common are found first and handled map-side.
COMMON_MIN_SLICE_FREQUENCY = 4
COMMON_MIN_CORPUS_FREQUENCY = 1_000
MAX_COMMON_SHINGLES = 1_000_000

PACKED_POSTINGS_SCHEMA = "bucket bigint, keys binary, owners binary"
PASSAGE_COUNTS_SCHEMA = (
    "doc_id bigint, frequency bigint, passage bigint, shingles bigint"
)


def _bucket_count(num_postings: int) -> int:
    return max(MIN_BUCKETS, num_postings // POSTINGS_PER_BUCKET)


def _pack_postings(buckets: np.ndarray, keys: np.ndarray, doc_ids: np.ndarray) -> dict:
    """Pack postings into one row per bucket. Document IDs keep their input order, which compresses well."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(buckets[order])
    return {
        "bucket": buckets[order[starts]].astype(np.int64),
        "keys": to_binary_column(keys[order, None], starts),
        "owners": to_binary_column(doc_ids[order, None], starts),
    }


def _unpack_postings(
    packed_postings: pa.Table, key_type: type
) -> tuple[np.ndarray, np.ndarray]:
    return binary_to_int8(packed_postings["keys"]).view(key_type), binary_to_int8(
        packed_postings["owners"]
    ).view(np.int64)


def is_screened(hashes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return a mask of the hashes sampled for the initial screening pass.

    The sample covers 1.5 * (1 - threshold) of the hash space, 50% more than is needed to rule out a set.
    """
    return hashes <= min(int(Fraction(3, 2) * (1 - threshold) * 2**64), 2**64 - 1)


def count_shared_screened_shingles(
    docs: DataFrame, width: int, threshold: Fraction, num_postings: int
) -> DataFrame:
    """Count the screened shingles that each document shares with another, omitting documents with none.

    Keys are truncated to 32 bits, so ``shared`` may overcount slightly but never undercounts. Within a slice,
    a shingle's third and later postings are known to be shared. They are given key 0 and bucketed by document,
    so that a common shingle does not skew any bucket.
    """
    bucket_count = _bucket_count(num_postings)

    def bucket_postings(shingle_sets: ShingleSets) -> dict:
        screened = is_screened(shingle_sets.hashes, threshold)
        hashes = shingle_sets.hashes[screened]
        doc_ids = shingle_sets.owners[screened]
        order = np.argsort(hashes)
        known_shared = order[2:][hashes[order[2:]] == hashes[order[:-2]]]
        hashes[known_shared] = splitmix64_mix(doc_ids[known_shared]) << 32
        return _pack_postings(
            (hashes >> 32) % bucket_count, hashes.astype(np.uint32), doc_ids
        )

    def count_shared(packed_postings: pa.Table) -> pa.Table:
        keys, posting_doc_ids = _unpack_postings(packed_postings, np.uint32)
        order = np.argsort(keys)
        is_first = is_run_start(keys[order])
        is_unique = is_first & np.append(is_first[1:], True) & (keys[order] != 0)
        doc_ids, shared_counts = np.unique(
            posting_doc_ids[order[~is_unique]], return_counts=True
        )
        return pa.table({"doc_id": doc_ids, "shared": shared_counts})

    counts = (
        map_shingle_sets(docs, width, bucket_postings, PACKED_POSTINGS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_shared, "doc_id bigint, shared bigint")
    )
    return counts.groupBy("doc_id").agg(F.expr("sum(shared) AS shared"))


def _group_postings_by_hash(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group postings by shingle hash.

    Returns:
        The distinct hashes, their document frequencies, a fingerprint of each hash's document set, and all
        document IDs in hash order.
    """
    order = np.argsort(hashes)
    hashes, doc_ids = hashes[order], doc_ids[order]
    starts = find_run_starts(hashes)
    fingerprints = np.bitwise_xor.reduceat(splitmix64_mix(doc_ids), starts).view(
        np.int64
    )
    return hashes[starts], np.diff(starts, append=len(hashes)), fingerprints, doc_ids


def _count_postings_by_passage(
    doc_ids: np.ndarray, frequencies: np.ndarray, passages: np.ndarray
) -> dict:
    """Count postings by document and passage."""
    order = np.lexsort((passages, doc_ids))
    doc_ids = doc_ids[order]
    frequencies = frequencies[order]
    passages = passages[order]
    starts = np.flatnonzero(
        is_run_start(doc_ids) | is_run_start(passages) | is_run_start(frequencies)
    )
    return {
        "doc_id": doc_ids[starts],
        "frequency": frequencies[starts],
        "passage": passages[starts],
        "shingles": np.diff(starts, append=len(doc_ids)),
    }


def _find_common_indices(common_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (
        find_sorted(common_hashes, hashes)
        if len(common_hashes)
        else np.full(len(hashes), -1)
    )


def _iter_set_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[ShingleSets]:
    return map(
        ShingleSets.of_stored,
        slice_batches(batches, "shingles", 8 * POSTINGS_PER_SLICE),
    )


def _find_common_shingles(
    sets: DataFrame, min_frequency: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the most frequent shingles, up to ``MAX_COMMON_SHINGLES``.

    Returns:
        The hashes in ascending order, the rank of each hash's passage, and the passages ordered by rank.
    """

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shingle_sets in _iter_set_slices(batches):
            hashes, frequencies, passages, _ = _group_postings_by_hash(
                shingle_sets.hashes, shingle_sets.owners
            )
            slice_counts = pa.record_batch(
                {
                    "hash": hashes.view(np.int64),
                    "frequency": frequencies,
                    "passage": passages,
                }
            )
            yield slice_counts.filter(frequencies >= COMMON_MIN_SLICE_FREQUENCY)

    counts = sets.mapInArrow(
        count_frequencies, "hash bigint, frequency bigint, passage bigint"
    ).groupBy("hash")
    totals = counts.agg(
        F.expr("sum(frequency) AS frequency"), F.expr("bit_xor(passage) AS passage")
    )
    most_common = (
        totals.where(F.col("frequency") >= min_frequency)
        .orderBy(F.desc("frequency"))
        .limit(MAX_COMMON_SHINGLES)
    )
    hashes, frequencies, passages = (
        column.to_numpy() for column in most_common.toArrow().columns
    )
    ranked_passages, ranks = np.unique(
        np.column_stack([-frequencies, passages]), axis=0, return_inverse=True
    )
    order = np.argsort(hashes.view(np.uint64))
    return hashes.view(np.uint64)[order], ranks[order], ranked_passages[:, 1]


def _count_rare_passages(
    sets: DataFrame, num_postings: int, common_shingles: Broadcast
) -> DataFrame:
    """Return ``PASSAGE_COUNTS_SCHEMA`` rows for the shingles that are shared but not common."""
    bucket_count = _bucket_count(num_postings)

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingle_sets in _iter_set_slices(batches):
            is_rare = (
                _find_common_indices(common_shingles.value[0], shingle_sets.hashes) < 0
            )
            yield pa.record_batch(
                _pack_postings(
                    shingle_sets.hashes[is_rare] % bucket_count,
                    shingle_sets.hashes[is_rare],
                    shingle_sets.owners[is_rare],
                )
            )

    def count_shared(packed_postings: pa.Table) -> pa.Table:
        _, frequencies, passages, doc_ids = _group_postings_by_hash(
            *_unpack_postings(packed_postings, np.uint64)
        )
        frequencies, passages = np.repeat(frequencies, frequencies), np.repeat(
            passages, frequencies
        )
        is_shared = frequencies > 1
        return pa.table(
            _count_postings_by_passage(
                doc_ids[is_shared], frequencies[is_shared], passages[is_shared]
            )
        )

    counts = (
        sets.mapInArrow(bucket_postings, PACKED_POSTINGS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_shared, PASSAGE_COUNTS_SCHEMA)
    )
    return counts.groupBy("doc_id", "frequency", "passage").agg(
        F.expr("sum(shingles) AS shingles")
    )


def _with_common_passages(
    sets: DataFrame, threshold: Fraction, common_shingles: Broadcast
) -> DataFrame:
    """Replace ``shingles`` with each set's count of ``common`` shingles and the ``prefix`` entries they contribute."""

    def build_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ranks, passages = common_shingles.value
        for batch in slice_batches(batches, "shingles", 8 * POSTINGS_PER_SLICE):
            shingle_sets = ShingleSets.of_stored(batch)
            indices = _find_common_indices(hashes, shingle_sets.hashes)
            counts = segment_sums(indices >= 0, shingle_sets.sizes)
            row_rank_keys = np.sort(
                np.repeat(np.arange(len(batch)) << 32, counts)
                | ranks[indices[indices >= 0]]
            )
            run_ends = np.append(find_run_starts(row_rank_keys), len(row_rank_keys))[1:]
            row_indices, passage_ranks = np.divmod(row_rank_keys[run_ends - 1], 2**32)
            suffix_sizes = run_ends - lengths_to_offsets(counts)[row_indices]
            in_prefix = (
                threshold.denominator * suffix_sizes
                >= threshold.numerator * shingle_sets.sizes[row_indices]
            )
            entries = to_struct_column(
                passage=passages[passage_ranks[in_prefix]], rest=suffix_sizes[in_prefix]
            )
            prefixes = pa.ListArray.from_arrays(
                lengths_to_offsets(
                    np.bincount(row_indices[in_prefix], minlength=len(batch))
                ),
                entries,
            )
            yield batch.drop_columns("shingles").append_column(
                "common", counts
            ).append_column("prefix", prefixes)

    prefix_field = "prefix array<struct<passage: bigint, rest: bigint>>"
    return sets.mapInArrow(
        build_prefixes,
        f"doc_id bigint, size bigint, bitmap binary, common bigint, {prefix_field}",
    )


def signatures(sets: DataFrame, threshold: Fraction, num_postings: int) -> DataFrame:
    """Return ``doc_id``, ``size``, ``bitmap`` and ``prefix`` for each set that may have a match.

    Shingles that occur in exactly the same sets are grouped into one *passage*, so two near-duplicates are
    compared once rather than once per shingle. Passages are ordered rarest first. The prefix lists those at which
    an overlap could begin, each with ``rest``: the number of the set's shingles in that passage and later ones.
    """
    common_shingles = sets.sparkSession.sparkContext.broadcast(
        _find_common_shingles(sets.drop("bitmap"), COMMON_MIN_CORPUS_FREQUENCY)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), F.desc("passage")
    )
    rare_passages = (
        _count_rare_passages(sets.drop("bitmap"), num_postings, common_shingles)
        .withColumn("rest", F.sum("shingles").over(frequency_window))
        .groupBy("doc_id")
        .agg(F.expr("collect_list(struct(passage, rest)) AS rare"))
    )
    rare_entries = "transform(coalesce(rare, array()), found -> struct(found.passage, found.rest + common AS rest))"
    prefix_condition = (
        f"{threshold.denominator} * found.rest >= {threshold.numerator} * size"
    )
    return (
        _with_common_passages(sets, threshold, common_shingles)
        .join(rare_passages.hint("merge"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "size",
            "bitmap",
            f"concat(filter({rare_entries}, found -> {prefix_condition}), prefix) AS prefix",
        )
        .where("array_size(prefix) > 0")
    )
