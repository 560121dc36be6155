"""Spatial joins between polygons and grid cells, and zonal statistics.

Each polygon is sliced into 10 m grid rows, and each row into 64-cell segments (the ``stretch`` column).
A slice holds only the edges that intersect its row, which is all the per-cell spatial predicates need.
This turns the spatial join into an equi-join, in which a region with thousands of vertices costs no
more per cell, and causes no more key skew, than a small parcel.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.constants import (
    CELL_M,
    CHANGE_DISTANCE_THRESHOLD,
    EXTENT_EAST,
    EXTENT_NORTH,
    LETTERED_SQUARE_M,
)
from gridloom.functions.geometry import area_in_cell, covers_point, intersects_box
from gridloom.functions.grid import get_cell_origin, explode_range, grid_ref
from gridloom.kernels import wkb
from gridloom.operators import areas as area_shapes
from gridloom.operators.change import compute_yearly_distances
from gridloom.operators.current import (
    partition_by_cell,
    partition_by_neighbourhood,
    pack_and_reduce_skew,
)
from gridloom.operators.groups import with_rank
from gridloom.operators.joins import broadcast_if_small, prefilter, salted_join
from gridloom.operators.sums import compute_vector_means
from gridloom.workspace import run_concurrently

STRETCH_M = 64 * CELL_M
BITMAP_WORD_M = 64 * STRETCH_M
MOST_EDGES_IN_A_FILTER = 16
AREAS_PER_SALT = 500

_SLICE_KEY = ["northing", "stretch"]
_CELL_BOUNDS = ("easting", "northing", f"easting + {CELL_M}", f"northing + {CELL_M}")
_CELL_CENTRE = (f"easting + {CELL_M // 2}", f"northing + {CELL_M // 2}")


def _cell_range_sql(low: str, high: str, extent: int) -> tuple[str, str]:
    """Return SQL for the first and last grid row or column whose closed interval intersects [low, high]."""
    return (
        f"int(ceil(least(greatest({low}, 1), {extent + 1}) / {CELL_M})) - 1",
        f"int(floor(greatest(least({high}, {extent - 1}), -1) / {CELL_M}))",
    )


def _build_occupancy_bitmap(cells: DataFrame) -> DataFrame:
    """Build a bitmap of the 640 m squares that contain cells. The whole grid needs under 37,000 64-bit words."""
    words = cells.groupBy(
        F.expr(f"northing div {STRETCH_M} AS band"),
        F.expr(f"int(easting div {BITMAP_WORD_M}) AS word"),
    )
    return words.agg(
        F.expr(f"bit_or(shiftleft(1L, int(easting div {STRETCH_M} % 64))) AS loaded")
    )


def _slice_edges(edges: DataFrame, cells: DataFrame) -> DataFrame:
    """Convert one row per (area_id, edge) into one slice per intersecting (area_id, grid row, stretch).

    Slices are only generated where cells are loaded, so a large region over sparse data produces few rows.
    """
    first_x, last_x = _cell_range_sql(
        "min(least(x1, x2))", "max(greatest(x1, x2))", EXTENT_EAST
    )
    scanlines = (
        edges.withColumn(
            "y",
            explode_range(
                *_cell_range_sql("least(y1, y2)", "greatest(y1, y2)", EXTENT_NORTH)
            ),
        )
        .repartition("area_id", "y")
        .groupBy("area_id", "y")
        .agg(
            F.expr("collect_list(struct(x1, y1, x2, y2)) AS edges"),
            F.expr(f"({first_x}) * {CELL_M} AS first_easting"),
            F.expr(f"{last_x} * {CELL_M} AS last_easting"),
        )
        .selectExpr(
            "*", f"y * {CELL_M} AS northing", f"y * {CELL_M} div {STRETCH_M} AS band"
        )
    )
    first_stretch = f"greatest(first_easting div {STRETCH_M}, word * 64)"
    last_stretch = f"least(last_easting div {STRETCH_M}, word * 64 + 63)"
    stretch_bounds = (
        f"stretch * {STRETCH_M}",
        "northing",
        f"(stretch + 1) * {STRETCH_M}",
        f"northing + {CELL_M}",
    )
    return broadcast_if_small(
        scanlines.withColumn(
            "word",
            explode_range(
                f"first_easting div {BITMAP_WORD_M}",
                f"last_easting div {BITMAP_WORD_M}",
            ),
        )
        .join(F.broadcast(_build_occupancy_bitmap(cells)), ["band", "word"])
        .withColumn("stretch", explode_range(first_stretch, last_stretch))
        .where(
            F.expr("getbit(loaded, stretch % 64) = 1")
            & intersects_box("edges", *stretch_bounds)
        )
        .select(
            "area_id", "northing", "stretch", "first_easting", "last_easting", "edges"
        )
    )


def _slice_areas(areas: DataFrame, cells: DataFrame) -> DataFrame:
    return _slice_edges(
        area_shapes.on_grid(areas).selectExpr("area_id", "inline(edges)"), cells
    )


def _prefilter_by_slices(
    cells: DataFrame, areas: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the skew-reduced cells and the area slices, dropping cells far from every area to avoid shuffling them."""
    packed, slices = run_concurrently(
        cells.sparkSession,
        lambda: pack_and_reduce_skew(cells),
        lambda: _slice_areas(areas, cells),
    )
    return prefilter(_with_stretch(packed), slices.select(*_SLICE_KEY)), slices


def _with_stretch(df: DataFrame) -> DataFrame:
    return df.withColumn("stretch", F.expr(f"int(easting div {STRETCH_M})"))


def _join_candidate_areas(df: DataFrame, slices: DataFrame) -> DataFrame:
    """Join each cell to every area it might intersect, adding area_id and the area's edges in that grid row.

    The join is salted to distribute heavily overlapping areas across tasks.
    """
    candidates = salted_join(
        slices, _with_stretch(df), _SLICE_KEY, "area_id", "inner", AREAS_PER_SALT
    )
    return candidates.where("easting BETWEEN first_easting AND last_easting")


def _join_containing_areas(df: DataFrame, slices: DataFrame) -> DataFrame:
    return _join_candidate_areas(df, slices).where(covers_point("edges", *_CELL_CENTRE))


def _join_intersecting_areas(df: DataFrame, slices: DataFrame) -> DataFrame:
    return _join_candidate_areas(df, slices).where(
        intersects_box("edges", *_CELL_BOUNDS)
    )


def _build_ref_range_filter(minx: int, miny: int, maxx: int, maxy: int) -> Column:
    """Build a bng_ref predicate covering all cells in a bounding box, with one range per intersecting 100 km square."""

    def split_range(low: int, high: int, extent: int) -> list[tuple[str, str]]:
        starts = range(
            max(low, 0) // LETTERED_SQUARE_M * LETTERED_SQUARE_M,
            min(high + 1, extent),
            LETTERED_SQUARE_M,
        )
        return [
            (str(max(low, start)), str(min(high, start + LETTERED_SQUARE_M - 1)))
            for start in starts
        ]

    boxes = product(
        split_range(minx, maxx, EXTENT_EAST), split_range(miny, maxy, EXTENT_NORTH)
    )
    ranges = (
        F.col("bng_ref").between(grid_ref(xs[0], ys[0]), grid_ref(xs[1], ys[1]))
        for xs, ys in boxes
    )
    return reduce(or_, ranges, F.lit(False))


def rows_in_polygon(cells: DataFrame, wkt: str) -> DataFrame:
    """Return the rows whose cell, including its boundary, intersects a WKT polygon in grid coordinates.

    The envelope filter is pushed down to the scan, as bng_ref ranges if the table lacks easting and northing.
    A polygon with few edges is then applied as a plain filter; one with more is sliced and joined.
    """
    shape = wkb.Shapes([wkb.from_wkt(wkt)])
    minx, miny = (int(max(coords.min(), 0)) - CELL_M for coords in (shape.x, shape.y))
    maxx, maxy = (int(min(coords.max(), EXTENT_NORTH)) for coords in (shape.x, shape.y))
    candidates = cells
    edges = pa.table(shape.edges()[1])
    if not {"easting", "northing"} <= set(cells.columns):
        origin = F.struct(
            *(
                axis.alias(name)
                for axis, name in zip(get_cell_origin(cells), ("easting", "northing"))
            )
        )
        candidates = candidates.where(
            _build_ref_range_filter(minx, miny, maxx, maxy)
        ).select("*", F.inline(F.array(origin)))
    candidates = candidates.where(
        f"easting BETWEEN {minx} AND {maxx} AND northing BETWEEN {miny} AND {maxy}"
    )
    if len(edges) <= MOST_EDGES_IN_A_FILTER:
        fields = (
            ", ".join(f"{value}D AS {name}" for name, value in edge.items())
            for edge in edges.to_pylist()
        )
        matched = candidates.where(
            intersects_box(
                f"array({', '.join(f'struct({edge})' for edge in fields)})",
                *_CELL_BOUNDS,
            )
        )
    else:
        area_edges = cells.sparkSession.createDataFrame(edges).withColumn(
            "area_id", F.lit(0)
        )
        matched = _join_intersecting_areas(
            candidates, _slice_edges(area_edges, candidates)
        )
    return matched.selectExpr(*(f"`{name}`" for name in cells.columns))


def find_cells_in_areas(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per intersecting area and loaded cell, flagging whether the cell's centre is inside the area."""
    loaded = cells.groupBy("bng_ref", "easting", "northing").agg(
        F.expr("int(count(DISTINCT year)) AS year_count")
    )
    return _join_intersecting_areas(loaded, _slice_areas(areas, cells)).select(
        "area_id",
        "bng_ref",
        covers_point("edges", *_CELL_CENTRE).alias("centre_inside"),
        "year_count",
    )


def compute_mean_vectors(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the cell count, mean vector and spread per area and year, over cells whose centres are in the area."""
    candidates, slices = _prefilter_by_slices(cells, areas)
    means = compute_vector_means(
        _join_containing_areas(partition_by_neighbourhood(candidates), slices),
        ["area_id", "year"],
    )
    return means.withColumnRenamed("count", "cell_count")


def compute_coverage(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the exact cell coverage of each area for every year in the cell table."""
    years = [row.year for row in cells.select("year").distinct().collect()]
    loaded = cells.groupBy("easting", "northing").agg(
        F.expr("collect_set(year) AS years")
    )
    intersections = (
        _join_candidate_areas(loaded, _slice_areas(areas, cells))
        .select(
            "area_id",
            "years",
            area_in_cell("edges", "easting", "northing").alias("covered_m2"),
        )
        .selectExpr("area_id", "explode(years) AS year", "0D AS area_m2", "covered_m2")
    )
    explode_years_sql = (
        f"explode(cast(array({', '.join(map(str, years))}) AS array<smallint>))"
    )
    return (
        intersections.union(
            area_shapes.on_grid(areas).selectExpr(
                "area_id", explode_years_sql, "area_m2", "0D"
            )
        )
        .groupBy("area_id", "year")
        .agg(
            F.expr("sum(area_m2) AS area_m2"),
            F.expr("greatest(sum(round(covered_m2, 10)), 0) AS covered_m2"),
        )
        .selectExpr("*", "try_divide(covered_m2, area_m2) AS covered_share")
    )


def rank_areas_by_change(cells: DataFrame, areas: DataFrame, year: int) -> DataFrame:
    """Rank areas within each kind by the number of cells that changed between ``year - 1`` and ``year``."""
    candidates, slices = _prefilter_by_slices(
        cells.where(f"year IN ({year - 1}, {year})"), areas
    )
    change_stats = (
        _join_containing_areas(
            compute_yearly_distances(partition_by_cell(candidates)), slices
        )
        .groupBy("area_id")
        .agg(
            F.expr("count(1) AS paired_cells"),
            F.expr(
                f"count_if(distance > {CHANGE_DISTANCE_THRESHOLD}D) AS changed_cells"
            ),
            F.expr("avg(distance) AS mean_distance"),
        )
    )
    stats_with_kind = areas.select("area_id", "kind").join(change_stats, "area_id")
    return with_rank(
        stats_with_kind, "kind_rank", ["kind"], [F.desc("changed_cells"), "area_id"]
    )
