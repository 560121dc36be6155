"""Recommended Spark tuning settings for these jobs. They do not affect results."""

from __future__ import annotations

from pyspark.sql import SparkSession

QUERY_SETTINGS = {
    # Whole-stage codegen over 64 bands emits one huge method, which the JVM JIT-compiles late or never.
    # With these limits Spark generates many short methods instead, and scans run several times faster.
    "spark.sql.codegen.maxFields": "60",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Footprints, polygons and bit masks are small but CPU-intensive, so preserve parallelism in small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# These only take effect when a session starts.
START_UP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def session_builder(app_name: str = "gridloom") -> SparkSession.Builder:
    """Return a session builder with the recommended settings; the master comes from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(
        map=QUERY_SETTINGS | START_UP_SETTINGS
    )
