"""Expressions for building and parsing British National Grid references."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.constants import (
    CELL_M,
    EXTENT_EAST,
    EXTENT_NORTH,
    GRID_LETTERS,
    LETTERED_SQUARE_M,
)

# Digits per axis in a grid reference, keyed by square size in metres.
DIGITS_BY_SIDE = {LETTERED_SQUARE_M // 10**digits: digits for digits in range(6)}
# Squares of half those sizes are referenced with a quadrant suffix.
QUADRANT_SIDES = [size // 2 for size in DIGITS_BY_SIDE if size > 1]

# SQL for the 100 km square of a row in the cell table.
GRID_LETTERS_SQL = "substr(bng_ref, 1, 2)"


def _in_extent_sql(easting: str, northing: str) -> str:
    return f"({easting} >= 0 AND {easting} < {EXTENT_EAST} AND {northing} >= 0 AND {northing} < {EXTENT_NORTH})"


def in_extent(easting: str, northing: str) -> Column:
    """Return whether a point is within the grid extent; false for NaN."""
    return F.expr(_in_extent_sql(easting, northing))


def grid_ref(easting: str, northing: str, size: int = CELL_M) -> Column:
    """Return the grid reference of the ``size``-metre square containing a point; null outside the extent.

    The first letter identifies a 500 km square and the second a 100 km square within it, both indexed
    in row-major order from the north-west of a 5 by 5 block. The point (532319, 181305) is ``TQ`` at
    100 km, ``TQ38`` at 10 km, ``TQ38SW`` at 5 km and ``TQ32318130`` at 10 m.
    """
    if size in QUADRANT_SIDES:
        north_south = f"if(({northing}) % {2 * size} < {size}, 'S', 'N')"
        quadrant = f"{north_south} || if(({easting}) % {2 * size} < {size}, 'W', 'E')"
        return F.concat(grid_ref(easting, northing, 2 * size), F.expr(quadrant))
    if size not in DIGITS_BY_SIDE:
        raise ValueError(
            f"squares of {size} m have no reference; use one of {[*DIGITS_BY_SIDE, *QUADRANT_SIDES]}"
        )
    squares_per_axis = LETTERED_SQUARE_M // size
    east = f"int({easting})"
    north = f"int({northing})"
    col = f"({east} div {LETTERED_SQUARE_M} + 10)"
    row = f"(19 - {north} div {LETTERED_SQUARE_M})"
    digits = f"{east} % {LETTERED_SQUARE_M} div {size} * {squares_per_axis} + {north} % {LETTERED_SQUARE_M} div {size}"
    return F.expr(
        f"""CASE WHEN {_in_extent_sql(f"({easting})", f"({northing})")} THEN concat(
            substr('{GRID_LETTERS}', int({row} div 5 * 5 + {col} div 5) + 1, 1),
            substr('{GRID_LETTERS}', int({row} % 5 * 5 + {col} % 5) + 1, 1),
            substr(string({squares_per_axis**2}L + {digits}), 2)) END"""
    )


def parent_ref(bng_ref: str, size: int) -> Column:
    """Return the grid reference of the ``size``-metre square containing the cell ``bng_ref``."""
    digits = DIGITS_BY_SIDE[size]
    return F.expr(
        f"left({bng_ref}, {2 + digits}) || substr({bng_ref}, {3 + DIGITS_BY_SIDE[CELL_M]}, {digits})"
    )


def normalise_ref(raw_ref: str) -> Column:
    """Remove spaces from a user-entered grid reference and convert it to upper case; null if malformed."""
    normalised = (
        f"translate({raw_ref}, '{string.ascii_lowercase} ', '{string.ascii_uppercase}')"
    )
    return F.expr(
        rf"nullif(regexp_extract({normalised}, r'\A[{GRID_LETTERS}]{{2}}([0-9][0-9]){{0,5}}\z', 0), '')"
    )


def parse_ref(ref: str) -> Column:
    """Parse a well-formed grid reference into ``struct<side_m, minx, miny>``; null outside the extent."""
    first, second = (
        f"(instr('{GRID_LETTERS}', substr({ref}, {pos}, 1)) - 1)" for pos in (1, 2)
    )
    east = f"({first} % 5 * 5 + {second} % 5 - 10) * {LETTERED_SQUARE_M}"
    north = f"int(19 - {first} div 5 * 5 - {second} div 5) * {LETTERED_SQUARE_M}"
    digits = f"int(length({ref}) div 2 - 1)"
    return F.expr(f"""CASE WHEN {_in_extent_sql(east, north)} THEN named_struct(
            'side_m', int(rpad('1', 6 - {digits}, '0')),
            'minx', {east} + int(rpad(substr({ref}, 3, {digits}), 5, '0')),
            'miny', {north} + int(rpad(substr({ref}, 3 + {digits}), 5, '0'))) END""")


def get_cell_origin(cells: DataFrame) -> tuple[Column, Column]:
    """Return the easting and northing columns, deriving them from bng_ref if either is missing."""
    if {"easting", "northing"} <= set(cells.columns):
        return F.col("easting"), F.col("northing")
    return parse_ref("bng_ref")["minx"], parse_ref("bng_ref")["miny"]


def explode_range(first: str, last: str, unit: int | str = 1) -> Column:
    """Generate one row per integer from ``first`` to ``last`` inclusive, or no rows if ``last < first``.

    With ``unit``, generate the indices of the buckets of that width that the range overlaps.
    """
    indices = f"sequence(int(({first}) div ({unit})), int(({last}) div ({unit})))"
    return F.expr(f"explode(CASE WHEN {first} <= {last} THEN {indices} END)")
