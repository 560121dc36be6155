"""Text canonicalisation, loosely following the SPDX matching guidelines.

Normalises differences in case, punctuation, whitespace, comment and list markers, copyright lines and
equivalent spellings. Line breaks are preserved so that lines and paragraphs can still be identified.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.barriers import once
from gridloom.llm.text import slice_batches

_LINE_PREFIX = r"(?m)^[^\pL\pN\n]*"
_COPYRIGHT_LINE = (
    _LINE_PREFIX + r"(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*\d{4}).*"
)
_LIST_MARKER = _LINE_PREFIX + r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
_RIGHTS_RESERVED_TEXT = r"all rights reserved"

# Regex patterns and their replacements, applied in order to lower-case text. Spellings that differ only in
# spaces or hyphens, such as "non-commercial", need no entry.
EQUIVALENTS = {
    "ﬁ": "fi",
    "ﬂ": "fl",
    r"(^|\s)&(\s|$)": r"\1and\2",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    r"copyright([^\pL\pN]+)owner": r"copyright\1holder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    r"\bversion\b": "",
    r"\bv\.?(\s*\d)": r"\1",
    r"gplv(\d)": r"gpl\1",
    r"(\d)\.0\b": r"\1",
    "whilst": "while",
    "wilful": "willful",
}

_ASCII_BYTES_TO_STRIP = bytes(
    set(range(128)) - set(f"{string.ascii_lowercase}{string.digits}\n".encode())
)


def _apply_rewrites(texts: pa.Array, rewrites: dict[str, str]) -> pa.Array:
    """Apply regex replacements in order, first using one combined regex to select the few texts that match."""
    has_match = pc.match_substring_regex(
        texts, "|".join(f"(?:{pattern})" for pattern in rewrites)
    )
    rewritten = texts.filter(has_match)
    for pattern, replacement in rewrites.items():
        rewritten = pc.replace_substring_regex(rewritten, pattern, replacement)
    return (
        pc.replace_with_mask(texts, has_match, rewritten)
        if np.any(has_match)
        else texts
    )


def canonicalise_texts(texts: pa.Array) -> pa.Array:
    """Convert texts to canonical form, keeping only letters, digits and line breaks.

    Copyright lines are removed, apart from the phrase "all rights reserved".
    """
    line_rewrites = {
        r"\r\n?": "\n",
        f"{_COPYRIGHT_LINE}{_RIGHTS_RESERVED_TEXT}.*": _RIGHTS_RESERVED_TEXT,
        _COPYRIGHT_LINE: "",
        _LIST_MARKER: "",
    }
    normalised = _apply_rewrites(
        _apply_rewrites(pc.utf8_lower(texts.fill_null("")), line_rewrites), EQUIVALENTS
    )
    stripped = [
        text.translate(None, _ASCII_BYTES_TO_STRIP)
        for text in normalised.cast(pa.binary()).to_pylist()
    ]
    return _apply_rewrites(
        pa.array(stripped, pa.binary()).cast(pa.string()), {r"[^\pL\pN\n]+": ""}
    )


def canonicalise(text: Column) -> Column:
    """Apply :func:`canonicalise_texts` to a column using an Arrow UDF."""

    @once
    @F.arrow_udf("string")
    def canonicalise_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            canonicalise_texts(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})], "text")
        ]
        return pa.concat_arrays(chunks) if chunks else texts

    return canonicalise_udf(text)
