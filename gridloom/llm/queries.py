"""Queries that run each operator with its standard settings, given a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import (
    exact_dedup,
    jaccard,
    licences,
    mixing,
    packing,
    quality,
    sharding,
    token_counts,
    warc,
)
from gridloom.llm.frames import deduplicate_by_id
from gridloom.llm.text import collapse_whitespace, text_or_empty
from gridloom.sources.tables import get_table_path
from gridloom.workspace import make_scratch_path

REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE_RATIO = 1.5
MAX_EPOCHS = 2
SHARD_COUNT = 8


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``source`` and any other columns."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def plan_training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix 1.5 times the corpus size, with cyclic source weights 5, 2, 1 and at most two epochs per source."""
    return mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MIX_SIZE_RATIO,
        MAX_EPOCHS,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails either base rule, and whether it passes all rules."""
    docs = documents(spark, data_dir)
    results = quality.RuleCascade.fit(docs, report=REPORTED_METRICS).verdicts(docs)
    base_failed_expr = f"{quality.TOO_FEW_WORDS.rejects} OR {quality.REPEATED_PHRASES.rejects} AS base_failed"
    return results.selectExpr("doc_id", *REPORTED_METRICS, base_failed_expr, "kept")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read back each page's record metadata."""
    warc_dir = output_dir or make_scratch_path(spark, "warc")
    warc.write_warc(spark.read.parquet(get_table_path(data_dir, "pages")), warc_dir)
    digest_expr = "substring_index(payload_digest, ':', -1) AS payload_digest"
    records = warc.read_warc(spark, warc_dir, payloads=False)
    return records.selectExpr(
        "page_id", "payload_bytes", digest_expr, "record_type", "refers_to"
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens on each line of each document."""
    return token_counts.count_section_tokens(documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a digest that identifies its text to other systems."""
    docs = documents(spark, data_dir)
    digests = deduplicate_by_id(docs).select(
        "doc_id", F.sha2(collapse_whitespace(text_or_empty()), 256).alias("text_sha256")
    )
    return exact_dedup.find_duplicate_groups(docs).join(digests.hint("merge"), "doc_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard.similar_groups(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, replacing the token ids with a checksum."""
    sequences = packing.decompose(documents(spark, data_dir))
    checksummed = sequences.selectExpr(
        "doc_id", "start", "length", "crc32(token_ids) AS ids_crc32", "doc_tokens"
    )
    return packing.assign_length_buckets(checksummed).select(
        *checksummed.columns, "sequence_id", "offset", "bucket", "batch"
    )


def mix_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    sampled_sizes = plan_training_mix(documents(spark, data_dir)).takings()
    return sampled_sizes.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into eight shards with equal row counts, and return each document's shard and slot."""
    text_bytes = text_or_empty().cast("binary")
    doc_metadata = documents(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.shuffle_into_shards(doc_metadata, SHARD_COUNT).selectExpr(
        *doc_metadata.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences detected in each document and their most restrictive category."""
    return licences.scan_licences(documents(spark, data_dir))
