"""Parse user-supplied grid references and resolve them to bounding boxes and mean vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.constants import CELL_M
from gridloom.functions.bands import to_fixed_point, mean_vector
from gridloom.functions.geometry import with_square_wkb
from gridloom.functions.grid import grid_ref, parse_ref, normalise_ref
from gridloom.operators.current import complete_rows
from gridloom.operators.joins import prefilter, salted_join
from gridloom.operators.pyramid import sum_by_square
from gridloom.workspace import materialise


def parse_lookups(lookups: DataFrame) -> DataFrame:
    """Deduplicate lookups and parse each reference into square_ref, side_m, minx and miny (null if invalid)."""
    return (
        lookups.select("lookup_id", "year", normalise_ref("grid_ref").alias("tidy"))
        .distinct()
        .withColumn("square", parse_ref("tidy"))
        .selectExpr(
            "lookup_id",
            "year",
            "if(square IS NULL, NULL, tidy) AS square_ref",
            "square.*",
        )
    )


def build_boxes(lookups: DataFrame) -> DataFrame:
    """Return the bounds and polygon of each lookup's square, or nulls for an invalid reference."""
    squares = parse_lookups(lookups).selectExpr(
        "* EXCEPT (year)", "minx + side_m AS maxx", "miny + side_m AS maxy"
    )
    return with_square_wkb(squares, "minx", "miny", "side_m")


def compute_mean_vectors(lookups: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the mean vector of each lookup's square for its year, defaulting to the latest year with data.

    Each square is aggregated once, however many lookups reference it. A 1 m square resolves to its containing cell.
    """
    resolved_ref = F.when(
        F.expr(f"side_m < {CELL_M}"), grid_ref("minx", "miny")
    ).otherwise(F.col("square_ref"))
    resolved_lookups = materialise(
        parse_lookups(lookups).select(
            "lookup_id", "year", resolved_ref.alias("square_ref")
        )
    )
    matched_cells = complete_rows(
        prefilter(cells, resolved_lookups.selectExpr("square_ref AS bng_ref"))
    )
    histories = (
        sum_by_square(cells)
        .select("square_ref", "year", "cell_count", "sums")
        .union(
            matched_cells.select("bng_ref", "year", F.lit(1), to_fixed_point("bands"))
        )
        .groupBy("square_ref")
        .agg(F.expr("collect_list(struct(year, cell_count, sums)) AS history"))
    )
    status = "CASE WHEN square_ref IS NULL THEN 'bad_ref' WHEN found IS NULL THEN 'no_data' ELSE 'ok' END"
    return (
        salted_join(resolved_lookups, histories, ["square_ref"], "lookup_id", "left")
        .selectExpr(
            "*",
            "array_max(filter(history, row -> year IS NULL OR row.year = year)) AS found",
        )
        .select(
            "lookup_id",
            F.expr(f"{status} AS status"),
            F.expr("found.year AS year_used"),
            F.expr("coalesce(found.cell_count, 0) AS cell_count"),
            mean_vector("found.sums", "found.cell_count").alias("mean_vector"),
        )
    )
