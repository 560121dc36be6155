"""Tests for the DataFrame helpers shared by the operators."""

from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from gridloom.llm.frames import (
    deduplicate_by_id,
    with_group_aggregates,
    with_offset,
    with_row_index,
)
from tests.llm.corpus import SCHEMA, make_jvm_df


def test_deduplicate_keeps_one_row_per_id(spark):
    rows = [
        (1, "b", "x"),
        (1, "a", "y"),
        (1, "a", "y"),
        (2, None, None),
        (None, "c", "z"),
    ]
    assert sorted(
        map(tuple, deduplicate_by_id(make_jvm_df(spark, rows, SCHEMA)).collect())
    ) == [(1, "a", "y"), (2, None, None)]


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(3000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS value")
    result = with_group_aggregates(df, ["value"], "id", last=F.max("id")).withColumn(
        "task", F.spark_partition_id()
    )
    skewed_rows = result.where("value = -1 OR group_size IS NOT NULL").collect()
    assert len(skewed_rows) == 1000 and {
        (row.group_size, row.last) for row in skewed_rows
    } == {(1000, 2997)}
    assert max(Counter(row.task for row in skewed_rows).values()) < 400


def test_offsets_accumulate_across_buckets(spark):
    df = spark.range(200).selectExpr(
        "id", "nullif(id % 2, 0) AS parity", "id % 7 AS size"
    )
    rows = (
        with_offset(
            df, "before", F.col("size"), ["parity"], F.expr("id DIV 16"), ["id"]
        )
        .orderBy("id")
        .collect()
    )
    for group in (rows[0::2], rows[1::2]):
        assert [row.before + row.size for row in group] == list(
            accumulate(row.size for row in group)
        )


def test_row_index_follows_sort_order_within_each_group(spark):
    df = spark.range(500).selectExpr("id", "id < 450 AS hot")
    rows = with_row_index(df, "place", ["hot"], [F.desc("id")]).collect()
    assert len(rows) == 500 and all(
        row.place == (449 if row.hot else 499) - row.id for row in rows
    )
