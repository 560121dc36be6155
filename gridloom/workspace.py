"""Shared working directory for checkpoints and for outputs with no explicit destination."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
# Fallback for clusters with no checkpoint directory, since Spark's own key cannot be set on a running session.
SESSION_DIR_CONF_KEY = "spark.gridloom.sharedFolder"
DEFAULT_TASK_SLOTS = 200


def is_remote(spark: SparkSession) -> bool:
    """Return whether the session is a remote client (e.g. Spark Connect) with no SparkContext or JVM."""
    return not hasattr(spark, "sparkContext")


def slots(spark: SparkSession) -> int:
    """Estimate how many tasks can run concurrently. Remote sessions use the shuffle partition count."""
    if not is_remote(spark):
        return spark.sparkContext.defaultParallelism
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return int(partitions) if partitions.isdigit() else DEFAULT_TASK_SLOTS


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all nodes, as configured by ``spark.checkpoint.dir``.

    Only local-mode sessions fall back to a temporary directory when none is configured.
    """
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or spark.conf.get(
        SESSION_DIR_CONF_KEY, None
    )
    if not is_remote(spark):
        sc = spark.sparkContext
        shared_dir = shared_dir or sc.getCheckpointDir()
        if not shared_dir and re.fullmatch(r"local(\[.*\])?", sc.master):
            shared_dir = tempfile.mkdtemp(prefix="gridloom-")
        if shared_dir and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    if not shared_dir:
        raise ValueError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    return shared_dir.rstrip("/")


def make_unique_name(prefix: str) -> str:
    """Generate a table or directory name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/gridloom/{make_unique_name(prefix)}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so it is computed once and survives executor loss.

    Serverless sessions do not support checkpoints, so remote sessions write to Parquet instead.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, "materialised")
    if not is_remote(spark):
        return df.checkpoint()
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialise`, but also compute SQL aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [
        F.expr(aggregate).alias(name) for name, aggregate in aggregates.items()
    ]
    materialised_df = materialise(df.observe(observation, *metric_exprs))
    return materialised_df, observation.get


def materialise_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialise`, but also return the row count."""
    materialised_df, metrics = materialise_with_metrics(df, rows="count(1)")
    return materialised_df, metrics["rows"]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
