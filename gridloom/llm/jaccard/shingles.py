"""Convert texts to sorted arrays of shingle hashes, each with a bitmap signature."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridloom.kernels.arrays import (
    to_binary_column,
    offsets_within_runs,
    binary_to_int8,
    is_run_start,
)
from gridloom.llm.text import lengths_to_offsets, slice_batches, utf8_bytes

MIN_BITS_PER_SHINGLE = 4


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = values.view(np.uint64) + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return values ^ (values >> 31)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each segment modulo 2^64, as signed integers. Segments may be empty."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[lengths_to_offsets(lengths)]).view(np.int64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each ASCII-lowercased word in 8-byte chunks, returning the hashes and the word count of each text."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, text_offsets = utf8_bytes(
        pc.ascii_lower(pc.binary_join_element_wise(texts.fill_null(""), empty, space))
    )
    word_bounds = np.flatnonzero(
        np.diff((data != 0x20) & (data - 0x09 > 0x0D - 0x09), prepend=False)
    )
    starts = word_bounds[0::2]
    lengths = word_bounds[1::2] - word_bounds[0::2]
    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(7, np.uint8)), strides=1
    )

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
        return splitmix64_mix(
            splitmix64_mix(uint64_windows[offsets] << unused_bits)
            + remaining_bytes.view(np.uint64)
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    chunk_offsets = 8 * (offsets_within_runs(extra_chunks) + 1)
    word_indices = np.repeat(long_words, extra_chunks)
    hashes[long_words] += segment_sums(
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
        extra_chunks,
    ).view(np.uint64)
    return hashes, np.diff(np.searchsorted(starts, text_offsets))


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of documents. ``hashes`` concatenates the sets, each sorted in ascending order."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of_texts(cls, docs: pa.RecordBatch, width: int) -> ShingleSets:
        """Build each text's set of distinct ``width``-word shingles.

        A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
        """
        word_hashes, word_counts = _hash_words(docs["text"])
        padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), width - 1), 0)
        windows = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            windows *= 0xD1342543DE82EF95
            windows += padded[offset : offset + len(windows)]
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        windows = splitmix64_mix(windows)
        segments = zip(
            lengths_to_offsets(word_counts + width - 1).tolist(),
            shingle_counts.tolist(),
        )
        hashes = np.concatenate(
            [np.sort(windows[start : start + count]) for start, count in segments]
        )
        is_first = is_run_start(hashes)
        is_first[lengths_to_offsets(shingle_counts)[:-1][shingle_counts > 0]] = True
        return cls(
            docs["doc_id"].to_numpy(),
            segment_sums(is_first, shingle_counts),
            hashes[is_first],
        )

    @classmethod
    def of_stored(cls, batch: pa.RecordBatch) -> ShingleSets:
        """Deserialise shingle sets from the columns produced by :meth:`stored`."""
        return cls(
            batch["doc_id"].to_numpy(),
            batch["size"].to_numpy(),
            binary_to_int8(batch["shingles"]).view(np.uint64),
        )

    @property
    def owners(self) -> np.ndarray:
        """The document ID for each hash."""
        return np.repeat(self.doc_ids, self.sizes)

    def stored(self) -> dict:
        """Serialise the sets and their bitmaps to ``SHINGLE_SET_SCHEMA`` columns.

        Each shingle flips one bit of a bitmap whose length is a power of two. Shared shingles cancel when two
        bitmaps are XORed, so the popcount is a lower bound on the size of the symmetric difference
        (Sandes et al., 2020). XORing the two halves of a bitmap gives the bitmap of half the length.
        """
        num_bits = 2 ** np.ceil(
            np.log2(np.maximum(MIN_BITS_PER_SHINGLE * self.sizes, 64))
        ).astype(np.int64)
        bit_offsets = lengths_to_offsets(num_bits)
        bit_indices = np.repeat(bit_offsets[:-1], self.sizes) + (
            self.hashes.view(np.int64) & np.repeat(num_bits - 1, self.sizes)
        )
        bitmaps = np.zeros(bit_offsets[-1] // 8, np.uint8)
        np.bitwise_xor.at(
            bitmaps, bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)
        )
        return {
            "doc_id": self.doc_ids,
            "size": self.sizes,
            "shingles": to_binary_column(
                self.hashes[:, None], lengths_to_offsets(self.sizes)[:-1]
            ),
            "bitmap": to_binary_column(bitmaps[:, None], bit_offsets[:-1] // 8),
        }


SHINGLE_SET_SCHEMA = "doc_id bigint, size bigint, shingles binary, bitmap binary"


def map_shingle_sets(
    docs: DataFrame, width: int, func: Callable[[ShingleSets], dict], schema: str
) -> DataFrame:
    """Apply a function to the shingle sets of whole documents, about a megabyte of text at a time."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(func(ShingleSets.of_texts(batch, width)))

    return docs.mapInArrow(process_batches, schema)
