"""Detect licences by hash-joining document digests to the digests of known licence texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.licences.canonical import canonicalise
from gridloom.llm.licences.catalogue import (
    ALL_RIGHTS_RESERVED,
    LICENCE_CATEGORIES,
    built_in_catalogue,
)
from gridloom.operators.joins import broadcast_if_small

# Ordered from widest to narrowest.
SCOPES = ("text", "paragraph", "line")

_RIGHTS_RESERVED_CANONICAL = "allrightsreserved"


def _digest(canonical_text: Column) -> Column:
    """Hash canonical text with SHA-256, ignoring line breaks and, if other text is present, "all rights reserved"."""
    single_line = F.replace(canonical_text, F.lit("\n"))
    return F.sha2(
        F.when(single_line == _RIGHTS_RESERVED_CANONICAL, single_line).otherwise(
            F.replace(single_line, F.lit(_RIGHTS_RESERVED_CANONICAL))
        ),
        256,
    )


def _rank(ordered_values: tuple[str, ...], value: Column) -> Column:
    return F.array_position(F.lit(list(ordered_values)), value).cast("int")


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return the matched ``licences``, strictest ``terms``, widest ``scope`` and ``text_digest`` per ``doc_id``.

    Each paragraph and line is looked up as well as the full text, because most documents contain a notice
    rather than consisting of a licence. Matching is exact after canonicalisation, so mentions and reworded
    licences do not match. "All rights reserved" determines the terms only if no other licence matches.

    Unmatched documents, including null or empty ones, have no licences and null terms and scope. Rows with
    the same id, including null, are aggregated into one row with all their licences and the minimum digest.
    Only ``doc_id`` and ``text`` are read, and only a narrow row for each document and match is shuffled.
    Texts are never truncated. Empty input returns no rows.

    Args:
        docs: The documents to scan.
        catalogue: The texts to match. Defaults to :func:`built_in_catalogue`. Catalogues can be unioned.
    """
    catalogue = (
        built_in_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    strictness = F.coalesce(
        F.nullif(_rank(LICENCE_CATEGORIES, F.col("terms")), F.lit(0)),
        _rank(LICENCE_CATEGORIES, F.lit("unclassified")),
    )
    licence_lookup = catalogue.select(
        "licence",
        strictness.alias("strictness"),
        canonicalise(F.col("text")).alias("unit"),
    )
    licence_lookup = licence_lookup.where(r"unit RLIKE '[^\n]'").select(
        "licence", "strictness", _digest(F.col("unit")).alias("digest")
    )

    # Skip paragraphs and lines equal to the full text, which is already looked up.
    split_exprs = (
        rf"filter(split(whole, '{delimiter}'), part -> part != '' AND part != whole)"
        for delimiter in (r"\n\n", r"\n")
    )
    segment_digests = (
        docs.select("doc_id", canonicalise(F.col("text")).alias("whole"))
        .selectExpr(
            "doc_id",
            f"posexplode(array(array(whole), {', '.join(split_exprs)})) AS (scope, units)",
        )
        .selectExpr("doc_id", "scope", "explode(units) AS unit")
        .select("doc_id", "scope", _digest(F.col("unit")).alias("digest"))
    )
    joined = segment_digests.join(
        broadcast_if_small(licence_lookup.distinct()), "digest", "left"
    )
    matches = joined.where("scope = 0 OR licence IS NOT NULL")
    max_granted_strictness = F.max(
        F.when(F.col("licence") != ALL_RIGHTS_RESERVED, F.col("strictness"))
    )
    return matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("licence")).alias("licences"),
        F.get(
            F.lit(list(LICENCE_CATEGORIES)),
            F.coalesce(max_granted_strictness, F.max("strictness")) - 1,
        ).alias("terms"),
        F.get(
            F.lit(list(SCOPES)),
            F.min(F.when(F.col("licence").isNotNull(), F.col("scope"))),
        ).alias("scope"),
        F.min(F.when(F.col("scope") == 0, F.col("digest"))).alias("text_digest"),
    )
