"""Per-section token counts computed from a single encoding of each document.

Encoding sections separately gives wrong counts because tokens merge across section boundaries. Instead, each token
keeps its character span, and a sort-merge interval join assigns it to the sections containing its *anchor* character.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.kernels.arrays import offsets_within_runs
from gridloom.llm.frames import column
from gridloom.llm.text import lengths_to_offsets, slice_batches, text_or_empty
from gridloom.llm.tokenizer import Encoder

SECTIONS_SCHEMA = "array<struct<name: string, start: bigint, stop: bigint>>"
TOKEN_COUNTS_SCHEMA = "section int, name string, start bigint, stop bigint, tokens bigint, crossing_tokens bigint, doc_tokens bigint"

# Each rule selects the anchor character, which determines the section of a token that crosses a boundary.
ANCHOR_RULES = {
    "first": lambda starts, ends: starts,
    "middle": lambda starts, ends: starts + (ends - starts - 1) // 2,
    "last": lambda starts, ends: ends - 1,
}


def _split_line_sections(texts: pa.Array) -> pa.ListArray:
    """Return one section per line, including its newline. A trailing newline adds no line; empty text has none."""
    lines = pc.split_pattern(texts, "\n")
    doc_idx = pc.list_parent_indices(lines).to_numpy()
    line_offsets = lengths_to_offsets(pc.utf8_length(lines.flatten()).to_numpy() + 1)
    doc_starts = line_offsets[lines.offsets.to_numpy()[doc_idx]]
    starts = line_offsets[:-1] - doc_starts
    stops = line_offsets[1:] - doc_starts
    in_bounds = starts < pc.utf8_length(texts).to_numpy()[doc_idx]
    fields = {
        "name": pa.repeat("line", in_bounds.sum()),
        "start": starts[in_bounds],
        "stop": stops[in_bounds],
    }
    list_offsets = lengths_to_offsets(
        np.bincount(doc_idx[in_bounds], minlength=len(texts))
    )
    return pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(fields).to_struct_array()
    )


def _attribute_tokens(
    docs: pa.RecordBatch, encoder: Encoder, rule: str
) -> Iterator[dict]:
    """Yield per-section token counts for a batch of documents, then the counts of tokens outside all sections."""
    sections = (
        docs["sections"]
        if "sections" in docs.column_names
        else _split_line_sections(docs["text"])
    )
    section_counts = pc.list_value_length(sections).fill_null(0).to_numpy()
    doc_idx, (names, starts, stops) = (
        np.repeat(np.arange(len(docs)), section_counts),
        sections.flatten().flatten(),
    )
    doc_lengths = pc.utf8_length(docs["text"]).to_numpy()
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, doc_lengths[doc_idx])
    stops = np.clip(
        stops.fill_null(np.iinfo(np.int64).max).to_numpy(), starts, doc_lengths[doc_idx]
    )

    doc_tokens, token_starts, token_ends = encoder.spans(docs["text"])
    low, high = (
        np.stack([starts, stops]) + lengths_to_offsets(doc_lengths)[doc_idx]
    ).astype(token_starts.dtype)
    anchors = np.maximum.accumulate(
        np.maximum(ANCHOR_RULES[rule](token_starts, token_ends), token_starts)
    )
    doc_offsets = lengths_to_offsets(doc_tokens)
    start_idx, stop_idx = np.clip(
        np.searchsorted(anchors, [low, high]),
        doc_offsets[doc_idx],
        doc_offsets[doc_idx + 1],
    )
    num_overlapping = np.searchsorted(token_starts, high) - np.searchsorted(
        token_ends, low, "right"
    )
    num_contained = np.maximum(
        np.searchsorted(token_ends, high, "right") - np.searchsorted(token_starts, low),
        0,
    )
    yield {
        "doc_id": docs["doc_id"].take(doc_idx),
        "section": offsets_within_runs(section_counts),
        "name": names,
        "start": starts,
        "stop": stops,
        "tokens": stop_idx - start_idx,
        "crossing_tokens": np.where(starts < stops, num_overlapping - num_contained, 0),
        "doc_tokens": doc_tokens[doc_idx],
    }

    sort_order = np.argsort(start_idx, kind="stable")
    prev_max_stop = np.append(0, np.maximum.accumulate(stop_idx[sort_order]))[:-1]
    newly_covered = np.maximum(
        stop_idx[sort_order] - np.maximum(start_idx[sort_order], prev_max_stop), 0
    )
    num_unassigned = doc_tokens - np.bincount(
        doc_idx[sort_order], newly_covered, len(docs)
    ).astype(np.int64)
    unassigned_idx = np.flatnonzero((num_unassigned > 0) | (section_counts == 0))
    yield dict.fromkeys(
        ["section", "name", "start", "stop", "crossing_tokens"],
        pa.nulls(len(unassigned_idx)),
    ) | {
        "doc_id": docs["doc_id"].take(unassigned_idx),
        "tokens": num_unassigned[unassigned_idx],
        "doc_tokens": doc_tokens[unassigned_idx],
    }


def count_section_tokens(
    docs_df: DataFrame,
    sections: Column | None = None,
    rule: str = "middle",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return each section's ``doc_id``, index, name, span, ``tokens``, ``crossing_tokens`` and ``doc_tokens``.

    Tokens not assigned to any section are reported in an extra row with a null ``section``, so the counts sum to
    ``doc_tokens`` when sections do not overlap. A document without sections produces only that row, as does null
    or empty text split into lines. Each input row is counted independently, including duplicates and null ids.
    Texts are encoded in full regardless of length, and no shuffle is needed. Empty input produces no rows.

    Args:
        docs_df: Documents with ``doc_id`` and ``text``. Other columns are ignored unless ``sections`` uses them.
        sections: An array of (name, start, stop) giving 0-based, half-open code point spans. Spans may overlap,
            nest or leave gaps, and are clipped to the text; a null bound is open-ended. Defaults to lines.
        rule: Whether a token that crosses a boundary is assigned by its ``first``, ``middle`` or ``last`` character.
            ``crossing_tokens`` counts the tokens that partially overlap a section, wherever they are assigned.
        tokenizer_path: Path to a ``tokenizers`` file; see :func:`~gridloom.llm.tokenizer.default_path`.
    """
    if rule not in ANCHOR_RULES:
        raise ValueError(f"rule must be one of {', '.join(ANCHOR_RULES)}")
    encoder = Encoder(docs_df.sparkSession, tokenizer_path)
    section_cols = (
        [] if sections is None else [sections.cast(SECTIONS_SCHEMA).alias("sections")]
    )
    input_df = docs_df.select("doc_id", text_or_empty().alias("text"), *section_cols)
    schema = StructType(
        [input_df.schema["doc_id"], *StructType.fromDDL(TOKEN_COUNTS_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for columns in _attribute_tokens(batch, encoder, rule):
                yield from pa.table(columns, arrow_schema).to_batches()

    return input_df.mapInArrow(count_tokens, schema)


def count_field_tokens(
    docs_df: DataFrame,
    fields: Sequence[str],
    separator: str = "\n\n",
    rule: str = "middle",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Concatenate ``fields`` and run :func:`count_section_tokens` with one section each. Nulls are treated as empty."""
    values = [F.coalesce(column(name).cast("string"), F.lit("")) for name in fields]
    spans, start = [], F.lit(0)
    for name, value in zip(fields, values):
        stop = start + F.length(value)
        spans.append(
            F.struct(
                F.lit(name).alias("name"), start.alias("start"), stop.alias("stop")
            )
        )
        start = stop + len(separator)
    concat_df = docs_df.select(
        "doc_id",
        F.concat_ws(separator, *values).alias("text"),
        F.array(*spans).alias("fields"),
    )
    return count_section_tokens(concat_df, F.col("fields"), rule, tokenizer_path)
