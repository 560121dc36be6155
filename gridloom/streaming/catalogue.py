"""Streaming jobs that consume catalogue entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridloom.functions.times import utc_date
from gridloom.operators import catalogue
from gridloom.streaming.job import StreamingJob
from gridloom.streaming.tables import UpsertTable


class CleanCatalogue(StreamingJob):
    """Maintain the latest valid entry per raster and year. Invalid entries go to the ``quarantine`` directory."""

    source_table = "tile_index"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "object_key string, year int, entry_id bigint, path string, crs string, "
            "published_at timestamp, first_published_at timestamp"
        )
        self._table = UpsertTable(
            spark, f"{folder}/catalogue", schema, ["object_key", "year"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        entries = catalogue.normalise(stream, keep_copies=True, footprints=False)
        latest_entries = (
            entries.where("problem IS NULL")
            .groupBy(*self._table.key)
            .agg(
                F.expr("max(struct(published_at, entry_id, path, crs)) AS newest"),
                F.expr("min(published_at) AS first_published_at"),
            )
            .select(*self._table.key, "newest.*", "first_published_at")
        )
        invalid_entries = entries.where("problem IS NOT NULL")
        return {
            "catalogue": latest_entries.writeStream.outputMode("update").foreachBatch(
                self._table.upsert
            ),
            "quarantine": invalid_entries.writeStream.format("parquet").option(
                "path", f"{self.folder}/quarantine"
            ),
        }

    def result(self) -> DataFrame:
        return self._table.read()


class ChunkQueue(StreamingJob):
    """Queue the chunks and years covered by newly catalogued rasters, grouped by publication date."""

    source_table = "tile_index"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "queue_day date, chunk_ref string, year int, "
            "entry_count bigint, first_path string, last_published_at timestamp"
        )
        self._table = UpsertTable(
            spark, f"{folder}/queue", schema, ["queue_day", "chunk_ref", "year"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        queue = (
            catalogue.join_entries_to_chunks(catalogue.find_nearby_entries(stream))
            .groupBy(utc_date("published_at").alias("queue_day"), "chunk_ref", "year")
            .agg(
                F.expr("count(1) AS entry_count"),
                F.expr("min(path) AS first_path"),
                F.expr("max(published_at) AS last_published_at"),
            )
        )
        return {
            "queue": queue.writeStream.outputMode("update").foreachBatch(
                self._table.upsert
            )
        }

    def result(self) -> DataFrame:
        return self._table.read()
