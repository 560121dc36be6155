"""Build training sequences from raw documents: quality filtering, exact and fuzzy deduplication, mixing, packing.

Each stage is checkpointed as Parquet on shared storage and read back by the next, so losing an executor
recomputes at most part of one stage. Run with ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Null and empty texts fail the quality rules. Duplicate rows and rows with a null id reach exact
deduplication, which keeps one row per id. Among exact and near duplicates, the smallest id is kept. A null
source is mixed like any other. Text is never truncated, extra columns pass through unchanged until packing,
and every stage returns empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import exact_dedup, jaccard, packing, quality
from gridloom.llm.queries import documents, plan_training_mix
from gridloom.session import session_builder
from gridloom.sources.tables import write_and_read
from gridloom.workspace import make_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return quality.RuleCascade.fit(docs).passing(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the smallest id in each group of identical texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each group of similar texts."""
    return jaccard.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, so each appears zero, one or two times."""
    return plan_training_mix(docs).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into one row per training sequence, with its token ids and their checksum."""
    return packing.pack(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each to a new directory named after it."""
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the output of every stage")
    args = parser.parse_args()
    sequences = run(
        session_builder("corpus pipeline").getOrCreate(), args.data_dir, args.output_dir
    )
    print(f"{sequences.count()} sequences")


if __name__ == "__main__":
    main()
