"""Validate submitted job parameters and derive the work they request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.config import CHUNK_SIZE_STEP, INTEGER_ITEM_PATTERN
from gridloom.constants import (
    CELL_M,
    CHUNK_M,
    DEFAULT_RESAMPLING,
    EXTENT_EAST,
    EXTENT_NORTH,
    GRID_SRID,
    RESAMPLING_RADIUS,
    WGS84_SRID,
)
from gridloom.functions.barriers import evaluate_once
from gridloom.functions.crs import BBOX_FIELDS, transform_box
from gridloom.functions.grid import DIGITS_BY_SIDE, grid_ref
from gridloom.kernels.projection import ENVELOPE_METHODS
from gridloom.operators.chunks import with_square_bounds
from gridloom.operators.joins import broadcast_if_small

SIDES_WITH_REFS = [side for side in DIGITS_BY_SIDE if side % CHUNK_SIZE_STEP == 0]
# Possible states of a unit (a chunk and year), in order of precedence.
UNIT_STATES = ("loaded", "ready", "listed")

_HAS_AREA = "minx < maxx AND miny < maxy"
_SQUARE_COUNT = f"if({_HAS_AREA}, (last_x - first_x + 1L) * (last_y - first_y + 1), 0)"


def _parse_int_array_sql(column: str) -> str:
    """Return SQL that parses a comma-separated parameter into an array, or null if any item is not an integer."""
    trimmed = f"trim(BOTH ',' FROM trim({column}))"
    int_list_pattern = rf"r'\A{INTEGER_ITEM_PATTERN}(?:,{INTEGER_ITEM_PATTERN})*+\z'"
    return f"CASE WHEN {trimmed} RLIKE {int_list_pattern} THEN cast(split({trimmed}, ',') AS array<int>) END"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's validation status, with typed settings if the status is ``ok``.

    An unknown resampling method does not reject a request: it defaults to nearest and sets ``fallback``.
    """
    is_known_method = f"resampling IN ({', '.join(map(repr, RESAMPLING_RADIUS))})"
    arrays_expr = f"struct({_parse_int_array_sql('bounds')} AS bounds, sort_array(array_distinct({_parse_int_array_sql('years')})) AS years)"
    parsed = requests.withColumn(
        "lists", evaluate_once(F.expr(arrays_expr))
    ).selectExpr(
        "request_id",
        "table_name",
        "lists.*",
        f"coalesce(chunk_size, {CHUNK_M}) AS chunk_size",
        f"if({is_known_method}, resampling, '{DEFAULT_RESAMPLING}') AS resampling",
        f"coalesce(NOT {is_known_method}, false) AS fallback",
    )
    status_expr = f"""CASE
        WHEN years IS NULL THEN 'bad_years'
        WHEN bounds IS NULL THEN 'bad_bounds'
        WHEN chunk_size <= 0 OR chunk_size % {CHUNK_SIZE_STEP} != 0 THEN 'bad_chunk_size'
        WHEN size(bounds) != 4 THEN 'bounds_count'
        WHEN bounds[0] >= bounds[2] OR bounds[1] >= bounds[3] THEN 'bounds_order'
        ELSE 'ok' END"""
    setting_exprs = (
        f"if(status = 'ok', {name}, NULL) AS {name}" for name in parsed.columns[2:]
    )
    return parsed.selectExpr("*", f"{status_expr} AS status").selectExpr(
        "request_id", "status", *setting_exprs, "table_name"
    )


def accepted(requests: DataFrame) -> DataFrame:
    """Return valid requests with years, chunk_size and bounds clipped to the extent. Clipped bounds may be empty."""
    return (
        validate_requests(requests)
        .where("status = 'ok'")
        .selectExpr(
            "request_id",
            "years",
            "chunk_size",
            "greatest(get(bounds, 0), 0) AS minx",
            "greatest(get(bounds, 1), 0) AS miny",
            f"least(get(bounds, 2), {EXTENT_EAST}) AS maxx",
            f"least(get(bounds, 3), {EXTENT_NORTH}) AS maxy",
        )
    )


def _with_square_range(boxes: DataFrame, side: int | str) -> DataFrame:
    """Add the first and last column (x) and row (y) of the grid squares that overlap each box."""
    first_exprs = (f"int(min{axis} div {side}) AS first_{axis}" for axis in "xy")
    last_exprs = (f"int((max{axis} - 1) div {side}) AS last_{axis}" for axis in "xy")
    return boxes.selectExpr("*", *first_exprs, *last_exprs)


def estimate_work(requests: DataFrame) -> DataFrame:
    """Return the square, year and task counts and the maximum row count for each accepted request."""
    cells_per_square = f"(chunk_size div {CELL_M}) * (chunk_size div {CELL_M})"
    return (
        _with_square_range(accepted(requests), "chunk_size")
        .selectExpr(
            "request_id",
            "chunk_size",
            f"{_SQUARE_COUNT} AS square_count",
            "size(years) AS year_count",
        )
        .selectExpr(
            "* EXCEPT (chunk_size)",
            "square_count * year_count AS task_count",
            f"try_multiply(square_count * year_count, {cells_per_square}) AS max_rows",
        )
    )


def build_work_queue(requests: DataFrame) -> DataFrame:
    """Return one row per requested square and year, with the number of accepted requests for it.

    Requests are exploded one axis at a time and aggregated in between. This merges duplicate requests
    early and distributes a nationwide request over many tasks.
    """
    boxes = accepted(requests).where(
        f"{_HAS_AREA} AND chunk_size IN ({', '.join(map(str, SIDES_WITH_REFS))})"
    )
    strips = (
        _with_square_range(boxes, "chunk_size")
        .selectExpr("*", "explode(years) AS year")
        .selectExpr("*", "explode(sequence(first_x, last_x)) AS x")
        .groupBy("chunk_size", "year", "x", "first_y", "last_y")
        .count()
    )
    squares = (
        strips.selectExpr("*", "explode(sequence(first_y, last_y)) AS y")
        .groupBy(
            "chunk_size",
            "year",
            F.expr("x * chunk_size AS minx"),
            F.expr("y * chunk_size AS miny"),
        )
        .agg(F.expr("sum(count) AS request_count"))
    )
    square_ref = F.coalesce(
        *(
            F.when(F.col("chunk_size") == side, grid_ref("minx", "miny", side))
            for side in SIDES_WITH_REFS
        )
    )
    return with_square_bounds(squares, "chunk_size").select(
        square_ref.alias("square_ref"),
        "year",
        *BBOX_FIELDS,
        "pixels_per_side",
        "west",
        "south",
        "east",
        "north",
        "request_count",
    )


def compute_envelopes(requests: DataFrame) -> DataFrame:
    """Compute each accepted request's WGS84 envelope with every method, to show what the simpler methods miss."""
    boxes = accepted(requests).where(_HAS_AREA).select("request_id", *BBOX_FIELDS)
    envelopes = boxes.withColumns(
        {
            method: transform_box(BBOX_FIELDS, GRID_SRID, WGS84_SRID, method)
            for method in ENVELOPE_METHODS
        }
    )
    return envelopes.unpivot(
        "request_id", list(ENVELOPE_METHODS), "method", "box"
    ).selectExpr(
        "request_id",
        "method",
        "box.minx AS west",
        "box.miny AS south",
        "box.maxx AS east",
        "box.maxy AS north",
    )


def _build_summed_area_table(cells: DataFrame, chunk_entries: DataFrame) -> DataFrame:
    """Build a summed-area table: for each year and chunk (x, y), the unit count per state up to that column and row."""
    loaded = cells.selectExpr(
        "year",
        f"easting div {CHUNK_M} AS x",
        f"northing div {CHUNK_M} AS y",
        "0 AS state",
    )
    listed = chunk_entries.selectExpr(
        "year",
        f"chunk_x div {CHUNK_M}",
        f"chunk_y div {CHUNK_M}",
        "if(problem IS NULL, 1, 2)",
    )
    units = (
        loaded.union(listed)
        .groupBy("year", "x", "y")
        .agg(F.expr("min(state) AS state"))
    )
    row_prefix_sums = (
        units.selectExpr(
            "year",
            "y",
            "state",
            f"explode(sequence(x, {EXTENT_EAST // CHUNK_M - 1})) AS x",
        )
        .groupBy("year", "x", "y")
        .agg(
            *(
                F.expr(f"count_if(state = {rank}) AS {state}")
                for rank, state in enumerate(UNIT_STATES)
            )
        )
    )
    window_spec = "OVER (PARTITION BY year, x ORDER BY y)"
    return row_prefix_sums.selectExpr(
        "year",
        "x",
        "y",
        f"lead(y, 1, {EXTENT_NORTH // CHUNK_M}) {window_spec} AS next_y",
        *(f"sum({state}) {window_spec} AS {state}" for state in UNIT_STATES),
    ).selectExpr("year", "x", "explode(sequence(y, next_y - 1)) AS y", *UNIT_STATES)


def compute_backlog(
    requests: DataFrame, cells: DataFrame, chunk_entries: DataFrame
) -> DataFrame:
    """Count each accepted request's (chunk, year) units by state: loaded, ready to run, listed only, or uncovered.

    Each request takes four summed-area table lookups per year, regardless of the size of its bounds.

    Args:
        requests: The submitted requests.
        cells: The cell table.
        chunk_entries: Catalogue entries with the chunks they cover, from :func:`catalogue.check_chunk_entries`.
    """
    corners = "last_x, last_y, 1, first_x - 1, last_y, -1, last_x, first_y - 1, -1, first_x - 1, first_y - 1, 1"
    lookups = (
        _with_square_range(accepted(requests), CHUNK_M)
        .selectExpr("*", f"{_SQUARE_COUNT} * size(years) AS wanted_units")
        .selectExpr("*", "explode(years) AS year")
        .selectExpr(
            "request_id",
            "wanted_units",
            "year",
            f"stack(4, {corners}) AS (x, y, weight)",
        )
    )
    agg_exprs = (
        f"coalesce(sum(if(wanted_units > 0, weight * {state}, 0)), 0) AS {state}_units"
        for state in UNIT_STATES
    )
    return (
        lookups.join(
            broadcast_if_small(_build_summed_area_table(cells, chunk_entries)),
            ["year", "x", "y"],
            "left",
        )
        .groupBy("request_id", "wanted_units")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            "wanted_units - loaded_units - ready_units - listed_units AS uncovered_units",
        )
    )
