"""Upserts and revision history for reprocessed cells."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.cells import CELL_KEY, pack_bands
from gridloom.operators.current import has_skewed_hectares
from gridloom.operators.groups import latest, with_rank
from gridloom.operators.joins import broadcast_if_small
from gridloom.workspace import materialise

# A (cell, year) key with more writes than this is treated as hot and processed across multiple tasks.
MAX_WINDOW_HISTORY_ROWS = 2_000


def keep_newer(existing: DataFrame, loaded: DataFrame) -> DataFrame:
    """Merge two DataFrames, keeping the row with the latest written_at for each cell and year."""
    return latest(existing.unionByName(loaded), CELL_KEY, "written_at")


def upsert(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert whole rows from ``fresh``, recording the outcome in ``action``. Inputs must be unique by cell and year."""
    values = F.struct(*(name for name in fresh.columns if name not in CELL_KEY))
    old = existing.select(*CELL_KEY, values.alias("old"))
    new = fresh.select(*CELL_KEY, values.alias("new"))
    action = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
        WHEN old.bands = new.bands THEN 'unchanged' ELSE 'updated' END"""
    merged = old.join(new, CELL_KEY, "full").withColumn(
        "merged", F.coalesce("new", "old")
    )
    return merged.selectExpr(*CELL_KEY, "merged.*", f"{action} AS action")


def _sequence_with_window(
    rows: DataFrame, place: str, before: str, after: str
) -> DataFrame:
    """Add row number ``place``, the lag of ``before`` and the lead of ``after``, per cell and year in time order."""
    over_clause = "OVER (PARTITION BY bng_ref, year ORDER BY written_at)"
    return rows.selectExpr(
        "*",
        f"row_number() {over_clause} AS {place}",
        f"lag({before}) {over_clause} AS before",
        f"lead({after}) {over_clause} AS after",
    )


def _sequence_with_joins(
    rows: DataFrame, place: str, before: str, after: str
) -> DataFrame:
    """Like :func:`_sequence_with_window`, but use self-joins to distribute a single key's history across tasks."""
    ranked = materialise(with_rank(rows, place, CELL_KEY, ["written_at"]))
    previous_rows = ranked.selectExpr(
        *CELL_KEY, f"{place} + 1 AS {place}", f"{before} AS before"
    )
    next_rows = ranked.selectExpr(
        *CELL_KEY, f"{place} - 1 AS {place}", f"{after} AS after"
    )
    return ranked.join(previous_rows, [*CELL_KEY, place], "left").join(
        next_rows, [*CELL_KEY, place], "left"
    )


def _filter_revision_boundaries(
    rows: DataFrame, sequence_func: Callable[[DataFrame, str, str, str], DataFrame]
) -> DataFrame:
    """Build revisions from the writes that start one and each key's last write, which marks the end of its history."""
    writes = rows.dropDuplicates([*CELL_KEY, "written_at"])
    change_flags = "zip_with(bands, before, (new, old) -> int(new != old))"
    boundaries = (
        sequence_func(writes, "write", "bands", "written_at")
        .where("NOT bands <=> before OR after IS NULL")
        .selectExpr(
            *CELL_KEY,
            "written_at",
            "write",
            "NOT bands <=> before AS starts",
            f"aggregate({change_flags}, 0, (total, one) -> total + one) AS bands_changed",
        )
    )
    return (
        sequence_func(
            boundaries, "revision", "write", "struct(write, written_at, starts)"
        )
        .where("starts")
        .selectExpr(
            *CELL_KEY,
            "int(revision) AS revision",
            "written_at AS valid_from",
            "if(after.starts, after.written_at, NULL) AS valid_to",
            "coalesce(after.write - write + if(after.starts, 0L, 1L), 1) AS write_count",
            "bands_changed",
        )
    )


def build_revision_history(cells: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval of unchanged bands for each cell and year."""
    rows = pack_bands(cells).select(*CELL_KEY, "written_at", "bands")
    if not has_skewed_hectares(cells):
        return _filter_revision_boundaries(
            rows.repartition(*CELL_KEY), _sequence_with_window
        )
    hot_keys = broadcast_if_small(
        cells.groupBy(*CELL_KEY).count().where(f"count > {MAX_WINDOW_HISTORY_ROWS}")
    )
    regular_rows, skewed_rows = (
        rows.join(hot_keys, CELL_KEY, how) for how in ("left_anti", "left_semi")
    )
    return _filter_revision_boundaries(
        regular_rows.repartition(*CELL_KEY), _sequence_with_window
    ).union(_filter_revision_boundaries(skewed_rows, _sequence_with_joins))
