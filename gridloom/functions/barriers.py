"""Optimizer barriers that prevent expensive expressions from being evaluated repeatedly.

Spark pushes a filter below a projection by inlining the projected expressions into it, once per reference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Mark a UDF as nondeterministic so it runs once per row, however often its result is referenced."""
    return udf.asNondeterministic()


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression in a single-row generator so it is evaluated once per row."""
    return F.explode(F.array(expression))
