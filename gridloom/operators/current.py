"""Deduplicate the cell table to the latest row per cell and year.

Runs append, so a cell and year may have several rows. The *current* row is the one written last. It
is *complete* if no band is nodata and not all bands are 0; only complete rows have a valid embedding.

Most analyses then group these rows by cell or by neighbourhood. Repartitioning by that key first
lets the deduplication and the analysis share a single shuffle of the vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.bands import is_valid_embedding
from gridloom.operators.cells import CELL_KEY, pack_bands
from gridloom.operators.groups import latest
from gridloom.operators.joins import broadcast_if_small

# A hectare has 100 cells, so this allows 20 writes per cell and year.
MAX_ROWS_PER_HECTARE = 2_000
NEIGHBOURHOOD_M = 1_000


def current_rows(cells: DataFrame) -> DataFrame:
    """Return the latest row for each cell and year, with its bands packed."""
    return latest(pack_bands(cells), CELL_KEY, "written_at")


def complete_rows(cells: DataFrame) -> DataFrame:
    """Return the current rows that are complete. There is no fallback to an older row if the latest is incomplete."""
    return current_rows(cells).where(is_valid_embedding("bands"))


def _hectare_key() -> Column:
    return F.expr(
        "shiftleft(bigint(year), 32) + shiftleft(easting div 100, 16) + northing div 100"
    )


def _find_skewed_hectares(cells: DataFrame) -> DataFrame:
    return (
        cells.groupBy(_hectare_key().alias("piled_up"))
        .count()
        .where(f"count > {MAX_ROWS_PER_HECTARE}")
    )


def has_skewed_hectares(cells: DataFrame) -> bool:
    """Return whether duplicates or re-runs have skewed any hectare. Reads only three narrow columns."""
    return _find_skewed_hectares(cells).orderBy("piled_up").first() is not None


def pack_and_reduce_skew(cells: DataFrame) -> DataFrame:
    """Pack the bands and reduce skew ahead of a shuffle on a spatial key.

    Only rows in skewed hectares are deduplicated up front, using an aggregation.
    """
    if not has_skewed_hectares(cells):
        return pack_bands(cells)
    skewed_keys = broadcast_if_small(_find_skewed_hectares(cells))
    unskewed_rows, skewed_rows = (
        cells.join(skewed_keys, _hectare_key() == F.col("piled_up"), how)
        for how in ("left_anti", "left_semi")
    )
    return pack_bands(unskewed_rows).unionByName(current_rows(skewed_rows))


def get_current_rows_by_group(
    df: DataFrame, partition_columns: Sequence[str], sort_columns: Sequence[str]
) -> DataFrame:
    """Return the current rows from :func:`pack_and_reduce_skew` output, partitioned by ``partition_columns``.

    ``sort_columns`` identify each cell and year within a group, and the result is sorted by them.
    """
    dedup_key = list(dict.fromkeys([*sort_columns, *partition_columns]))
    return latest(df.repartition(*partition_columns), dedup_key, "written_at")


def partition_by_cell(df: DataFrame) -> DataFrame:
    """Return the complete rows from :func:`pack_and_reduce_skew` output, partitioned by cell and in year order."""
    return get_current_rows_by_group(df, ["bng_ref"], CELL_KEY).where(
        is_valid_embedding("bands")
    )


def partition_by_neighbourhood(df: DataFrame) -> DataFrame:
    """Like :func:`partition_by_cell`, but by 1 km square and year, so spatial sums benefit from partial aggregation."""
    with_neighbourhood = df.selectExpr(
        "*",
        f"int(easting div {NEIGHBOURHOOD_M}) AS neighbourhood_x",
        f"int(northing div {NEIGHBOURHOOD_M}) AS neighbourhood_y",
    )
    current = get_current_rows_by_group(
        with_neighbourhood,
        ["neighbourhood_x", "neighbourhood_y", "year"],
        ["easting", "northing"],
    )
    return current.where(is_valid_embedding("bands"))


def complete_by_cell(cells: DataFrame) -> DataFrame:
    """Return the same rows as :func:`complete_rows`, partitioned for window functions over each cell's years."""
    return partition_by_cell(pack_and_reduce_skew(cells))
