"""Size-aware joins that avoid oversized broadcasts and mitigate key skew."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gridloom.workspace import materialise, materialise_with_metrics

BROADCAST_BYTES = 64 * 2**20
BITMAP_WORDS = 2**21
PUSHED_VALUES = 1_000
MAX_PUSHDOWN_RANGES = 64
MAX_PREFIX_LENGTH = 64
ROWS_PER_SALT = 20_000
# Keys beyond this limit each hold less than 1 / MOST_HOT_KEYS of all rows and are joined without salting.
MOST_HOT_KEYS = 100_000


def _value_size_sql(value: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's size in a row, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_size_sql(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_size = _value_size_sql("element", data_type.elementType)
        return f"coalesce(aggregate({value}, 24L, (total, element) -> total + ({element_size})), 8L)"
    return "8L"


def _total_size_sql(df: DataFrame) -> str:
    row_bytes = " + ".join(
        f"({_value_size_sql(f'`{field.name}`', field.dataType)})" for field in df.schema
    )
    return f"coalesce(sum(16L + {row_bytes}), 0)"


def _materialise_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    materialised, metrics = materialise_with_metrics(df, size=_total_size_sql(df))
    return materialised, metrics["size"]


def _with_join_hint(df: DataFrame, size: int) -> DataFrame:
    """Hint broadcast within the size limit and sort-merge above it, as Spark underestimates the size of exploded rows."""
    return df.hint("broadcast" if size <= BROADCAST_BYTES else "merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise one side of a join and hint a broadcast or sort-merge join based on its measured size."""
    return _with_join_hint(*_materialise_with_size(df))


def broadcast_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`broadcast_if_small`, but also evaluate SQL aggregates in the same pass."""
    side = JoinSide.of(df, **aggregates)
    return _with_join_hint(side.rows, side.size), side.measured


def prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows with no match in ``keys`` to reduce downstream work, without shuffling ``df``.

    A key set too large to broadcast is replaced by a fixed-size hash bitmap, which allows false positives.
    """
    distinct_keys, size = _materialise_with_size(keys.distinct())
    if size <= BROADCAST_BYTES:
        return df.join(F.broadcast(distinct_keys), keys.columns, "left_semi")
    bit_index = f"pmod(xxhash64({', '.join(f'string({name})' for name in keys.columns)}), {64 * BITMAP_WORDS})"
    keys_by_word = distinct_keys.groupBy(F.expr(f"{bit_index} div 64 AS bitmap_word"))
    bitmap = keys_by_word.agg(
        F.expr(f"bit_or(shiftleft(1L, int({bit_index} % 64))) AS bitmap_bits")
    )
    is_set = F.expr(
        f"{bit_index} div 64 = bitmap_word AND getbit(bitmap_bits, int({bit_index} % 64)) = 1"
    )
    return df.join(F.broadcast(bitmap), is_set, "left_semi")


def is_one_of(column: str, values: Iterable[str | int]) -> Column:
    """Build the equivalent of ``isin`` in a single call. Strings are hex-encoded to avoid escaping."""
    literals = [
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else str(value)
        for value in values
    ]
    return F.expr(f"{column} IN ({', '.join(literals)})" if literals else "false")


def _covering_ranges(values: DataFrame, column: str) -> list[Row]:
    """Cover all values with at most ``MAX_PUSHDOWN_RANGES`` (low, high) ranges, using the longest prefix that fits."""
    if isinstance(values.schema[column].dataType, StringType):
        prefix = f"left({column}, digits)"
    else:
        prefix = f"if(digits = 0, 0, shiftright(bigint({column}), {MAX_PREFIX_LENGTH} - digits))"
    ranges = (
        values.selectExpr("*", f"explode(sequence(0, {MAX_PREFIX_LENGTH})) AS digits")
        .groupBy("digits", F.expr(prefix))
        .agg(F.min(column).alias("low"), F.max(column).alias("high"))
    )
    ranges = materialise(ranges.select("digits", "low", "high"))
    (prefix_length,) = (
        ranges.groupBy("digits")
        .count()
        .where(f"count <= {MAX_PUSHDOWN_RANGES}")
        .selectExpr("max(digits)")
        .first()
    )
    return ranges.where(f"digits = {prefix_length}").select("low", "high").collect()


def build_scan_filter(keys: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate from the values of a string or integer column.

    Uses an IN list for up to ``PUSHED_VALUES`` values and covering ranges otherwise. Ranges can match
    extra rows, so the downstream join is still required.
    """
    distinct_values = keys.select(column).distinct()
    collected_values = [
        row[0] for row in distinct_values.orderBy(column).take(PUSHED_VALUES + 1)
    ]
    if len(collected_values) <= PUSHED_VALUES:
        return is_one_of(column, collected_values)
    return reduce(
        or_,
        (
            F.col(column).between(*bounds)
            for bounds in _covering_ranges(distinct_values, column)
        ),
    )


class SaltedFrame:
    """A DataFrame whose hot keys are detected once and then salted in every join.

    Only right-side rows with a hot key are replicated, once per salt bucket of that key.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: list[str],
        id_col: str,
        rows_per_salt: int | None = None,
    ):
        self._rows = rows
        self._keys = keys
        self._row_id = id_col
        salt_count = F.expr(
            f"int(ceil(count(1) / {rows_per_salt or ROWS_PER_SALT})) AS salts"
        )
        hot_keys = (
            rows.groupBy(*keys)
            .agg(salt_count)
            .where("salts > 1")
            .orderBy(F.desc("salts"))
            .limit(MOST_HOT_KEYS)
        )
        self._hot, self._size = _materialise_with_size(hot_keys)

    def _with_salt(self, df: DataFrame, salt: str) -> DataFrame:
        join_condition = F.expr(
            " AND ".join(f"side.{key} <=> hot.{key}" for key in self._keys)
        )
        joined = df.alias("side").join(
            _with_join_hint(self._hot, self._size).alias("hot"), join_condition, "left"
        )
        with_salt_counts = joined.selectExpr(
            "side.*", "coalesce(hot.salts, 1) AS salts"
        )
        return with_salt_counts.selectExpr("*", f"{salt} AS salt").drop("salts")

    def join(self, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``right``, salting any hot keys."""
        if not self._size:
            return self._rows.join(right, self._keys, how)
        salted_left = self._with_salt(
            self._rows, f"int(pmod(xxhash64({self._row_id}), salts))"
        )
        replicated_right = self._with_salt(right, "explode(sequence(0, salts - 1))")
        return salted_left.join(
            replicated_right.hint("merge"), [*self._keys, "salt"], how
        ).drop("salt")


def salted_join(
    rows: DataFrame,
    right: DataFrame,
    keys: list[str],
    id_col: str,
    how: str,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Perform a one-off join through :class:`SaltedFrame`. ``rows`` is read twice."""
    return SaltedFrame(rows, keys, id_col, rows_per_salt).join(right, how)


@dataclass(frozen=True)
class JoinSide:
    """A materialised input to skewed joins. It is broadcast if its ``size`` allows; otherwise the join is salted."""

    rows: DataFrame
    size: int
    measured: dict[str, Any]

    @classmethod
    def of(cls, df: DataFrame, **aggregates: str) -> JoinSide:
        """Materialise a DataFrame, computing its size in bytes and any SQL aggregates in the same pass."""
        rows, metrics = materialise_with_metrics(
            df, total_bytes=_total_size_sql(df), **aggregates
        )
        return cls(rows, metrics["total_bytes"], metrics)

    def where(self, condition: str) -> JoinSide:
        """Filter the rows, retaining the size and metrics of the unfiltered data."""
        return replace(self, rows=self.rows.where(condition))

    def onto(
        self, left: DataFrame, keys: list[str], id_col: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``left``, which may have hot keys, with this side on the right."""
        if self.size <= BROADCAST_BYTES:
            return left.join(F.broadcast(self.rows), keys, how)
        return salted_join(left, self.rows.hint("merge"), keys, id_col, how)

    def look_up(self, right: DataFrame, keys: list[str], id_col: str) -> DataFrame:
        """Inner-join this side, which may have hot keys, with ``right``.

        Hot keys are salted even if this side is small, as a broadcast would emit all matches for a right row in one task.
        """
        if self.size <= BROADCAST_BYTES:
            if (
                self.rows.groupBy(*keys)
                .count()
                .where(F.col("count") > ROWS_PER_SALT)
                .isEmpty()
            ):
                return F.broadcast(self.rows).join(right, keys)
            right = right.join(F.broadcast(self.rows), keys, "left_semi")
        return salted_join(self.rows, right.hint("merge"), keys, id_col, "inner")
