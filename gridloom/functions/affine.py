"""Affine transforms between pixel and world coordinates: x = a * col + b * row + c, y = d * col + e * row + f."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pixel_to_world(affine: str, col: str, row: str) -> list[Column]:
    """Convert a fractional pixel position to the world coordinate columns x and y."""
    return [
        F.expr(f"{affine}.a * ({col}) + {affine}.b * ({row}) + {affine}.c AS x"),
        F.expr(f"{affine}.d * ({col}) + {affine}.e * ({row}) + {affine}.f AS y"),
    ]


def invert_affine(affine: str) -> Column:
    """Return the inverse affine struct, which maps world coordinates to pixels."""
    a, b, c, d, e, f = (f"{affine}.{name}" for name in "abcdef")
    adjugate = (
        e,
        f"-{b}",
        f"{b} * {f} - {e} * {c}",
        f"-{d}",
        a,
        f"{d} * {c} - {a} * {f}",
    )
    fields = (
        f"try_divide({value}, {a} * {e} - {b} * {d}) AS {name}"
        for name, value in zip("abcdef", adjugate)
    )
    return F.expr(f"struct({', '.join(fields)})")


def affine_transform_box(
    affine: str, minx: str, miny: str, maxx: str, maxy: str
) -> Column:
    """Return the envelope of a box's four transformed corners as ``struct<minx, miny, maxx, maxy>``.

    Taking the min or max of each term separately handles bottom-up, north-up and rotated rasters.
    """

    def bound_sql(extremum_func: str, coefficients: str) -> str:
        x_coeff, y_coeff, offset = (f"{affine}.{name}" for name in coefficients)
        return (
            f"{extremum_func}({x_coeff} * ({minx}), {x_coeff} * ({maxx})) + "
            f"{extremum_func}({y_coeff} * ({miny}), {y_coeff} * ({maxy})) + {offset}"
        )

    return F.expr(
        f"""struct({bound_sql("least", "abc")} AS minx, {bound_sql("least", "def")} AS miny,
        {bound_sql("greatest", "abc")} AS maxx, {bound_sql("greatest", "def")} AS maxy)"""
    )
