"""Encode text into token ids and character spans with a tokenizer broadcast once to each Python worker."""

from __future__ import annotations

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gridloom.llm.text import lengths_to_offsets, utf8_bytes

DEFAULT_FILE = "byte_bpe_50k.json"

# The regex that the byte-level pre-tokenizer uses to split text.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def default_path() -> str:
    """Return the path of the default byte-level tokenizer file, using the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def _is_ranked_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with token ids that increase in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported = [config["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if any(unsupported):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    base_vocab = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    return len(base_vocab) == 256 + len(merge_ids) and all(
        prev < curr for prev, curr in pairwise(merge_ids)
    )


def _build_tiktoken_encoding(config: dict) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Convert the vocabulary to a ``tiktoken`` encoding and return it with the byte length of each token id."""
    printable = [
        *range(ord("!"), ord("~") + 1),
        *range(ord("¡"), ord("¬") + 1),
        *range(ord("®"), ord("ÿ") + 1),
    ]
    byte_decoder = {
        256 + i: byte for i, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocab = config["model"]["vocab"].items()
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocab
        if token not in added
    }
    encoding = tiktoken.Encoding(
        "vocabulary",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added,
    )
    byte_lengths = np.zeros(encoding.n_vocab, np.int32)
    for token, rank in [
        *ranks.items(),
        *((token.encode(), rank) for token, rank in added.items()),
    ]:
        byte_lengths[rank] = len(token)
    return encoding, byte_lengths


class Encoder:
    """Encodes full texts like ``tokenizers`` with ``add_special_tokens=False``, without truncation or padding.

    Only the driver needs access to the tokenizer file. Plain byte-level BPE runs on ``tiktoken``, which
    produces the same ids about four times as fast.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        config_json = Path(path or default_path()).read_text(encoding="utf-8")
        hf_tokenizer = Tokenizer.from_str(config_json)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        config = json.loads(config_json)
        broadcast = spark.sparkContext.broadcast
        self._general = broadcast(hf_tokenizer)
        self._ranked = (
            broadcast(_build_tiktoken_encoding(config))
            if _is_ranked_bpe(config)
            else None
        )

    def ids(self, text: str | None) -> np.ndarray:
        """Return the token ids of ``text`` as a uint32 array, which is empty for ``None``."""
        text = text or ""
        if self._ranked is None:
            return self._general_ids(text)
        try:
            return self._ranked.value[0].encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # Fall back to tokenizers: tiktoken's regex engine fails on runs of about a million similar characters.
            return self._general_ids(text)

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text token counts and each token's start and end character offsets in the concatenated texts.

        A character that is split across several tokens is included in each of their spans.
        """
        texts = texts.fill_null("")
        if self._ranked is None:
            encodings = self._general.value.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            counts = np.array([len(encoding) for encoding in encodings])
            offsets = np.concatenate(
                [
                    np.array(encoding.offsets, np.int64).reshape(-1, 2)
                    for encoding in encodings
                ]
            )
            text_starts = np.repeat(
                lengths_to_offsets(pc.utf8_length(texts).to_numpy())[:-1], counts
            )
            return counts, offsets[:, 0] + text_starts, offsets[:, 1] + text_starts
        token_ids = [self.ids(text) for text in texts.to_pylist()]
        byte_offsets = lengths_to_offsets(
            self._ranked.value[1][np.concatenate(token_ids)]
        )
        char_ends = np.cumsum(utf8_bytes(texts)[0] & 0xC0 != 0x80, dtype=np.int32)
        return (
            np.array([len(ids) for ids in token_ids]),
            char_ends[byte_offsets[:-1]] - 1,
            char_ends[byte_offsets[1:] - 1],
        )

    def _general_ids(self, text: str) -> np.ndarray:
        return np.array(
            self._general.value.encode(text, add_special_tokens=False).ids, np.uint32
        )
