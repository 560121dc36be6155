"""Directory utilities for any file system that Spark is configured to use.

``list_data_files``, ``get_size_bytes`` and ``arrow_uri`` work in any session. The others need the JVM
of a classic (non-Connect) session.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from gridloom.workspace import is_remote


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_entry_names(spark: SparkSession, directory: str) -> Iterator[str]:
    """List the names of a directory's immediate children that Spark would read; empty if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    statuses = file_system.listStatus(path) if file_system.exists(path) else []
    names = (status.getPath().getName() for status in statuses)
    return (name for name in names if not name.startswith(("_", ".")))


def list_partition_values(
    spark: SparkSession, directory: str, **patterns: object
) -> list[tuple[str, ...]]:
    """List the partition values of the nested ``name=value`` directories that match the given glob patterns."""
    file_system, glob = _resolve_hadoop_path(
        spark,
        "/".join([directory, *(f"{name}={value}" for name, value in patterns.items())]),
    )
    paths = (
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    )
    return [
        tuple(
            segment.partition("=")[2] for segment in path.split("/")[-len(patterns) :]
        )
        for path in paths
    ]


def list_data_files(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list the files in a directory that Spark would read; empty if it does not exist."""
    # Spark logs an error when there are no files to read, so check first where possible.
    if not is_remote(spark) and not any(list_entry_names(spark, directory)):
        return []
    try:
        return spark.read.load(
            f"{directory}/[^_.]*", "binaryFile", recursiveFileLookup=True
        ).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all data files under a directory."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr("coalesce(sum(length), 0)").first()[0]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute, with the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an Arrow file system URI, for tasks that read or write files directly.

    In a remote session, a path without a scheme is assumed to be mounted on every node.
    """
    if not is_remote(spark):
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        path = file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    return re.sub("^s3[an]:", "s3:", path)


def create(spark: SparkSession, directory: str) -> None:
    """Create a directory if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to a target path, which must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")
