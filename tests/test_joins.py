"""Tests for skewed joins, where one join key accounts for a third of all rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridloom.operators import joins
from gridloom.spatial.components import find_connected_components

ROW_COUNT = 3000
SKEWED_KEY_EXPR = "IF(id % 3 = 0, 0, id) AS key"


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with AQE disabled so that Spark does not split or coalesce partitions."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def make_labels_df(spark):
    return spark.range(0, ROW_COUNT, 2).selectExpr("id AS key", "-id AS label")


@pytest.mark.parametrize("broadcast_bytes", [1000, joins.BROADCAST_BYTES])
def test_hot_key_is_spread_across_partitions_for_either_join_side(
    session, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    skewed_df = session.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id", SKEWED_KEY_EXPR
    )
    expected = [
        (i, -i if i % 3 else 0) for i in range(ROW_COUNT) if i % 3 == 0 or i % 2 == 0
    ]
    onto_result_df = joins.JoinSide.of(make_labels_df(session)).onto(
        skewed_df, ["key"], "id"
    )
    lookup_result_df = joins.JoinSide.of(skewed_df).look_up(
        make_labels_df(session), ["key"], "id"
    )
    for joined_df in (onto_result_df, lookup_result_df):
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
        assert sorted((row.id, row.label) for row in rows) == expected
        assert (
            max(Counter(row.task for row in rows if row.key == 0).values())
            < ROW_COUNT / 9
        )


def test_salted_join_preserves_rows_beyond_hot_key_limit(session, monkeypatch):
    monkeypatch.setattr(joins, "MOST_HOT_KEYS", 2)
    left_df = session.range(500).selectExpr("id", "nullif(id % 10, 9) AS key")
    rows = (
        joins.salted_join(left_df, make_labels_df(session), ["key"], "id", "left")
        .select("id", "label")
        .collect()
    )
    assert sorted(rows) == [(i, None if i % 2 else -(i % 10)) for i in range(500)]


def test_star_graph_exceeding_task_edge_limit_is_one_component(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    edges_df = spark.range(1, 600).selectExpr("0L AS low", "id AS high")
    assert sorted(
        find_connected_components(edges_df, links_per_task=100).collect()
    ) == [(node, 0) for node in range(600)]
