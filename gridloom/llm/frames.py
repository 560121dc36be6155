"""Skew-resistant DataFrame operations that stay distributed when one group holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.operators.joins import broadcast_if_small
from gridloom.workspace import materialise

SALTS_PER_PARTITION = 4
ROWS_PER_STRIPE = 250_000
MIN_STRIPE_BITS = 9


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, even if the name contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep one row per id, so that results can identify each row uniquely.

    Rows with a null id are dropped. Among rows that share an id, the one that sorts first by ``content_col`` is
    kept. The ids alone are checked for duplicates first, so full rows are not shuffled if ids are already unique.
    """
    non_null_df = df.where(column(id_col).isNotNull())
    if non_null_df.groupBy(id_col).count().where("count > 1").isEmpty():
        return non_null_df
    row_struct = F.struct(*map(column, df.columns))
    first_row = F.min_by(
        row_struct, F.struct(column(content_col), F.md5(F.to_json(row_struct)))
    )
    return non_null_df.groupBy(id_col).agg(first_row.alias("first")).select("first.*")


def exclude_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_df``, preserving column order."""
    remaining_df = docs.join(
        broadcast_if_small(excluded_df.select("doc_id")), "doc_id", "left_anti"
    )
    return remaining_df.select(*map(column, docs.columns))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], row_id_col: str, **aggregates: Column
) -> DataFrame:
    """Add ``group_size`` and the given aggregates, grouped by ``keys``. All are null for single-row groups.

    Groups use partial aggregation, and the results are joined back with a salted join. A group's aggregates are
    replicated once per salt among its rows, so no task ever holds an entire large group. Keys must not be null.
    """
    salt_count = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = df.withColumn("salt", F.pmod(F.hash(row_id_col), F.lit(salt_count)))
    agg_exprs = {
        "group_size": F.count("*"),
        "salt": F.collect_set("salt"),
        **aggregates,
    }
    group_stats = salted_df.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in agg_exprs.items())
    )
    salted_stats = group_stats.where("group_size > 1").withColumn(
        "salt", F.explode("salt")
    )
    return salted_df.join(salted_stats.hint("merge"), [*keys, "salt"], "left").drop(
        "salt"
    )


def with_offset(
    df: DataFrame,
    name: str,
    size: Column,
    group_by: Sequence[str],
    stripe: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``size`` within each group. Null keys form a group of their own.

    ``stripe`` splits a group into task-sized ranges and must be non-decreasing in ``order_by`` order. Each stripe
    is summed independently, starting from the total of the preceding stripes. The input is read twice.
    """
    striped_df = df.withColumn("stripe", F.struct(stripe.alias("number"), *group_by))
    group_window = Window.partitionBy(
        *(F.col("stripe")[key] for key in group_by)
    ).orderBy("stripe.number")
    stripe_totals = striped_df.groupBy("stripe").agg(F.sum(size).alias("total"))
    stripe_offsets = stripe_totals.select(
        "stripe", (F.sum("total").over(group_window) - F.col("total")).alias(name)
    )
    stripe_window = (
        Window.partitionBy("stripe")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = striped_df.join(stripe_offsets.hint("merge"), "stripe")
    return joined_df.withColumn(
        name, F.col(name) + F.sum(size).over(stripe_window) - size
    ).drop("stripe")


def hash_stripe(hash_value: Column, row_count: int) -> Column:
    """Return the stripe for rows ordered by a 64-bit hash, using as many leading bits as the row count requires."""
    return F.shiftright(
        hash_value,
        64 - max(MIN_STRIPE_BITS, (row_count // ROWS_PER_STRIPE).bit_length()),
    )


def with_row_index(
    df: DataFrame, name: str, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based row index per group for any ordering. Stripes are sampled ranges, fixed by a checkpoint."""
    partitioned_df = materialise(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    return with_offset(
        partitioned_df, name, F.lit(1), group_by, F.col("range"), order_by
    ).drop("range")
