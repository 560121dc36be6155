"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into maximum-length chunks, and the remainder is split by the binary digits of its length.
Each chunk is a complete sequence, and sequences are bucketed by length. No tokens are padded or dropped, and no
sequence crosses a document boundary.

Every input row is packed, including duplicates and null ids, so upsampling in a mix is preserved. Null or empty
text produces only the EOS token. Texts are never truncated. Only ``doc_id`` and ``text`` are read, and
empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.kernels.arrays import to_binary_column
from gridloom.llm.text import lengths_to_offsets, slice_batches
from gridloom.llm.tokenizer import Encoder
from gridloom.operators.joins import broadcast_if_small
from gridloom.workspace import materialise

MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
BATCH_TOKENS = 2**19
SEQUENCE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, token_ids binary"


def _check_power_of_two(name: str, value: int) -> None:
    if value < 1 or value.bit_count() != 1:
        raise ValueError(f"{name} must be a power of two, not {value}")


def split_into_powers_of_two(
    counts: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each count into power-of-two chunks, longest first. Return each chunk's input index and length."""
    powers = longest >> np.arange(longest.bit_length())
    chunk_counts = counts[:, None] // powers
    chunk_counts[:, 1:] %= 2
    return np.repeat(np.arange(len(counts)), chunk_counts.sum(axis=1)), np.repeat(
        np.tile(powers, len(counts)), chunk_counts.ravel()
    )


def decompose(
    docs: DataFrame,
    longest: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split the result into sequences, without a shuffle.

    Returns one row per sequence: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, and ``token_ids`` as little-endian unsigned 32-bit integers.
    """
    _check_power_of_two("longest", longest)
    encoder = Encoder(docs.sparkSession, tokenizer_path)
    eos = np.array([eos_token_id], np.uint32)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            encoded = [encoder.ids(text) for text in batch["text"].to_pylist()]
            token_ids = np.concatenate(
                [part for tokens in encoded for part in (tokens, eos)], dtype="<u4"
            )
            counts = np.array([len(tokens) + 1 for tokens in encoded])
            doc_indices, lengths = split_into_powers_of_two(counts, longest)
            starts = lengths_to_offsets(lengths)[:-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts - lengths_to_offsets(counts)[doc_indices],
                    "length": lengths,
                    "doc_tokens": counts[doc_indices],
                    "token_ids": to_binary_column(token_ids[:, None], starts),
                }
            )

    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(
        tokenize_and_split,
        StructType([texts.schema["doc_id"], *StructType.fromDDL(SEQUENCE_SCHEMA)]),
    )


def assign_length_buckets(
    sequences: DataFrame, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """Add ``bucket`` (log2 of ``length``), ``sequence_id``, ``offset`` (always 0) and ``batch``.

    Sequence ids are contiguous from 0, ordered by descending length and then by input order. Batches are
    numbered from 0 within each bucket, and all but the last contain ``batch_tokens`` tokens. Only counts are
    shuffled: each partition numbers its own sequences, offset by the same bucket's count in earlier partitions.
    """
    _check_power_of_two("batch_tokens", batch_tokens)
    sorted_sequences = sequences.sortWithinPartitions(
        F.desc("length"), F.monotonically_increasing_id()
    )
    sorted_sequences = materialise(
        sorted_sequences.withColumns(
            {"task": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    partition_counts = sorted_sequences.groupBy("length", "task").agg(
        F.expr("count(1) AS pieces"), F.expr("min(row) AS first_row")
    )
    partition_counts = materialise(partition_counts)

    def count_preceding_sequences(window: Window):
        return F.sum("pieces").over(window) - F.col("pieces")

    buckets = partition_counts.groupBy("length").agg(F.expr("sum(pieces) AS pieces"))
    buckets = buckets.select(
        "length",
        count_preceding_sequences(Window.orderBy(F.desc("length"))).alias(
            "bucket_start"
        ),
    )
    row_offset = count_preceding_sequences(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("first_row")
    partition_offsets = partition_counts.select(
        "length", "task", row_offset.alias("shift")
    ).join(F.broadcast(buckets), "length")
    return sorted_sequences.join(
        broadcast_if_small(partition_offsets), ["length", "task"]
    ).selectExpr(
        *sequences.columns,
        "bit_count(length - 1) AS bucket",
        "bucket_start + row + shift AS sequence_id",
        "0L AS offset",
        f"(row + shift) DIV greatest({batch_tokens} DIV length, 1) AS batch",
    )


def pack(
    docs: DataFrame,
    longest: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    batch_tokens: int = BATCH_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack documents into token sequences by applying :func:`decompose`, then :func:`assign_length_buckets`."""
    return assign_length_buckets(
        decompose(docs, longest, eos_token_id, tokenizer_path), batch_tokens
    )
