"""Audit reports on the entries and deliveries that regridding rejects or has not yet processed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.constants import CHUNK_M
from gridloom.functions.grid import grid_ref
from gridloom.operators.cells import UNIT_KEY
from gridloom.operators.rasters import BLOCK_COUNT_SQL, BLOCK_KEY


def _select_rejects(
    df: DataFrame, stage: str, subject_sql: str, occurrence_sql: str = "NULL"
) -> DataFrame:
    return df.where("problem IS NOT NULL").selectExpr(
        f"'{stage}' AS stage",
        f"{subject_sql} AS subject",
        "problem AS reason",
        f"{occurrence_sql} AS occasion",
    )


def _select_block_rejects(deliveries: DataFrame) -> DataFrame:
    return _select_rejects(
        deliveries, "block", f"concat_ws('#', {', '.join(BLOCK_KEY)})", "fetched_at"
    )


def _count_occurrences(rejected: DataFrame) -> DataFrame:
    return (
        rejected.distinct()
        .groupBy("stage", "subject", "reason")
        .agg(F.count("*").alias("occurrences"))
    )


def rejects(
    entries: DataFrame, chunk_entries: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return one row per stage, subject and rejection reason, with its occurrence count.

    Args:
        entries: Normalised entries. Invalid ones are reported under the ``index`` stage.
        chunk_entries: Entries joined to their chunks. Those not stored are reported under the ``tile`` stage.
        deliveries: Validated deliveries. Invalid ones are reported under the ``block`` stage.
    """
    rejected_entries = _select_rejects(entries, "index", "string(entry_id)").union(
        _select_rejects(chunk_entries, "tile", "string(entry_id)")
    )
    return _count_occurrences(_select_block_rejects(deliveries).union(rejected_entries))


def entry_rejects(entries: DataFrame) -> DataFrame:
    """Return only the ``index`` stage of :func:`rejects`."""
    return _count_occurrences(_select_rejects(entries, "index", "string(entry_id)"))


def delivery_rejects(deliveries: DataFrame) -> DataFrame:
    """Return only the ``block`` stage of :func:`rejects`."""
    return _count_occurrences(_select_block_rejects(deliveries))


def summarise_rejects(rejected: DataFrame) -> DataFrame:
    """Count subjects and occurrences per stage and reason."""
    by_reason = rejected.groupBy("stage", "reason")
    return by_reason.agg(
        F.count("*").alias("subjects"), F.sum("occurrences").alias("occurrences")
    )


def reconcile(
    chunk_entries: DataFrame, headers: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the entry count, delivery count and first failed check for each object key in any input."""
    entry_counts = (
        chunk_entries.select("object_key", "entry_id", "problem")
        .distinct()
        .selectExpr(
            "object_key", "1L AS entries", "bigint(problem IS NULL) AS stored_entries"
        )
    )
    expected_blocks = headers.selectExpr(
        "object_key", f"{BLOCK_COUNT_SQL} AS positions"
    )
    delivery_counts = (
        deliveries.groupBy(*BLOCK_KEY)
        .agg(
            F.expr("count(1) AS deliveries"),
            F.expr("bigint(bool_or(problem IS NULL)) AS sound_positions"),
        )
        .drop("block_row", "block_col")
    )
    counts = entry_counts.unionByName(
        expected_blocks, allowMissingColumns=True
    ).unionByName(delivery_counts, allowMissingColumns=True)
    sum_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts.columns[1:]
    )
    status = """CASE
        WHEN entries = 0 THEN 'unlisted'
        WHEN positions = 0 THEN 'no_header'
        WHEN stored_entries = 0 THEN 'crs_mismatch'
        WHEN sound_positions = 0 THEN 'no_blocks'
        WHEN sound_positions < positions THEN 'incomplete'
        ELSE 'ok' END"""
    totals = counts.groupBy("object_key").agg(*sum_exprs)
    return totals.selectExpr(
        "object_key",
        "entries AS entry_count",
        "deliveries AS delivery_count",
        f"{status} AS status",
    )


def check_freshness(
    delivery_patches: DataFrame,
    sources: DataFrame,
    cells: DataFrame,
    completed_units: DataFrame,
) -> DataFrame:
    """Report whether each chunk and year with valid deliveries has been processed since its inputs last changed.

    Args:
        delivery_patches: Valid deliveries with the patches they affect, from :meth:`Regridder.reached_patches`.
        sources: Stored entries joined to their chunks. A new entry can change which raster takes precedence.
        cells: The cell table.
        completed_units: Work units completed by previous runs. These account for runs that wrote no cells.
    """
    chunk_ref = grid_ref("minx", "miny", CHUNK_M).alias("chunk_ref")
    last_fetched = delivery_patches.groupBy(chunk_ref, "year").agg(
        F.max("fetched_at").alias("last_fetched_at")
    )
    last_published = sources.groupBy(*UNIT_KEY).agg(
        F.max("published_at").alias("last_published_at")
    )
    runs = completed_units.select(*UNIT_KEY, "run_at").union(
        cells.select(*UNIT_KEY, "written_at")
    )
    last_run = runs.groupBy(*UNIT_KEY).agg(F.max("run_at").alias("last_run_at"))
    status = """CASE WHEN last_run_at IS NULL THEN 'not_loaded'
        WHEN last_run_at < greatest(last_fetched_at, last_published_at) THEN 'stale' ELSE 'fresh' END"""
    timestamps = last_fetched.join(last_published, UNIT_KEY, "left").join(
        last_run, UNIT_KEY, "left"
    )
    return timestamps.selectExpr("*", f"{status} AS status")
