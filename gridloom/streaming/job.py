"""Base class for streaming jobs, handling source setup, checkpointing and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridloom.sources.tables import SCHEMAS

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# No watermark bounds the state, so keep it on disk in RocksDB rather than on the heap. Session config takes precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, Any]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StreamingJob(ABC):
    """A job that stores its tables and checkpoints in one shared directory and resumes from it on restart."""

    source_table: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Build a writer for each query on the source stream, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self,
        input_path: str,
        files_per_batch: int | None = None,
        partitions: int | None = None,
        **trigger: Any,
    ) -> list[StreamingQuery]:
        """Start the job's queries on the Parquet files that arrive at ``input_path``.

        Args:
            input_path: Source directory or glob.
            files_per_batch: Maximum number of files per micro-batch.
            partitions: Overrides the session's shuffle partitions. Stateful queries keep their first run's count.
            **trigger: Options for ``DataStreamWriter.trigger``. By default, process all available files and stop.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.source_table])
        stream = (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        ).parquet(input_path)
        writers, trigger = self.writers(stream), trigger or {"availableNow": True}
        settings = {
            name: value
            for name, value in STATE_SETTINGS.items()
            if self.spark.conf.get(name, None) is None
        }
        # Each query copies the session config at startup, so it is safe to restore the config afterwards.
        with _temporary_conf(
            self.spark,
            settings | ({_SHUFFLE_PARTITIONS_KEY: partitions} if partitions else {}),
        ):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/progress/{name}"
                )
                for name, writer in writers.items()
            ]

    def catch_up(
        self,
        input_path: str,
        files_per_batch: int | None = None,
        partitions: int | None = None,
    ) -> None:
        """Process all new files and block until the queries finish."""
        queries = self.start(input_path, files_per_batch, partitions)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
