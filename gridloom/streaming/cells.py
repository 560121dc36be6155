"""Streaming jobs that consume rows appended to the cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridloom.constants import CELL_M, CHANGE_DISTANCE_THRESHOLD
from gridloom.functions.bands import has_nodata
from gridloom.functions.grid import GRID_LETTERS_SQL
from gridloom.functions.times import utc_hour
from gridloom.operators.cells import CELL_KEY, pack_bands
from gridloom.operators.change import compute_yearly_distances
from gridloom.operators.current import partition_by_cell, current_rows
from gridloom.operators.joins import build_scan_filter
from gridloom.streaming.job import StreamingJob
from gridloom.streaming.tables import AppendTable, UpsertTable


class LoadProgress(StreamingJob):
    """Count rows, damaged (nodata) rows, chunks and commits per hour and year.

    Row-level deduplication would need a state entry for every key in the table. Instead, each commit
    keeps a 64-bit mask per 8x8 block of cells, which duplicate rows leave unchanged.
    """

    source_table = "grid_cells"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "written_at timestamp, year smallint, chunk_ref string, x long, y long, loaded long, damaged long"
        key = ["written_at", "year", "chunk_ref", "x", "y"]
        self._masks = UpsertTable(
            spark, f"{folder}/masks", schema, key, part="substr(chunk_ref, 1, 2)"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        masks = (
            pack_bands(stream)
            .selectExpr(
                "*",
                f"easting div {8 * CELL_M} AS x",
                f"northing div {8 * CELL_M} AS y",
                f"shiftleft(1L, int(northing div {CELL_M} % 8 * 8 + easting div {CELL_M} % 8)) AS bit",
            )
            .groupBy(*self._masks.key)
            .agg(
                F.bit_or("bit").alias("loaded"),
                F.bit_or(F.when(has_nodata("bands"), F.col("bit")).otherwise(0)).alias(
                    "damaged"
                ),
            )
        )
        return {
            "masks": masks.writeStream.outputMode("update").foreachBatch(
                self._masks.upsert
            )
        }

    def result(self) -> DataFrame:
        commit_counts = (
            self._masks.read()
            .groupBy("written_at", "year", "chunk_ref")
            .agg(
                F.expr("sum(bit_count(loaded)) AS loaded"),
                F.expr("sum(bit_count(damaged)) AS damaged"),
            )
        )
        return commit_counts.groupBy(
            utc_hour("written_at").alias("hour_start"), "year"
        ).agg(
            F.expr("sum(loaded) AS row_count"),
            F.expr("sum(damaged) AS damaged_rows"),
            F.expr("count(DISTINCT chunk_ref) AS chunk_count"),
            F.expr("count(DISTINCT written_at) AS commit_count"),
        )


class ChangeAlerts(StreamingJob):
    """Alert on large year-over-year changes in a cell, retracting alerts that no longer apply after a reload.

    There are too many cells for a state store, so each batch appends its current rows to a table. It then
    reads back all years for the affected cells only, scanning just their 100 km grid square partitions.
    """

    source_table = "grid_cells"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key = [*CELL_KEY, "chunk_ref"]
        key_schema = "bng_ref string, year smallint, chunk_ref string"
        cell_schema = f"{key_schema}, bands array<tinyint>, written_at timestamp"
        alert_schema = f"{key_schema}, distance double, raised_at timestamp"
        self._cells = AppendTable(
            spark, f"{folder}/cells", cell_schema, CELL_KEY, GRID_LETTERS_SQL
        )
        self._alerts = UpsertTable(
            spark, f"{folder}/alerts", alert_schema, key, GRID_LETTERS_SQL
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._cells.write(current_rows(batch_df).drop("easting", "northing"), batch_id)
        new_rows = self._cells.written_by(batch_id)
        affected_partitions = self._cells.parts(batch_id)
        chunk_filter = build_scan_filter(new_rows, "chunk_ref")

        def filter_affected(df: DataFrame) -> DataFrame:
            return df.where(chunk_filter).join(
                new_rows.select("bng_ref"), "bng_ref", "left_semi"
            )

        alerts = (
            compute_yearly_distances(
                partition_by_cell(
                    filter_affected(self._cells.read(affected_partitions))
                ),
                "written_at",
            )
            .where(f"distance > {CHANGE_DISTANCE_THRESHOLD}D")
            .withColumn("raised_at", F.greatest("written_at", "written_at_before"))
        )
        self._alerts.replace(affected_partitions, filter_affected, alerts, batch_id)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"alerts": stream.writeStream.foreachBatch(self._apply)}

    def result(self) -> DataFrame:
        return self._alerts.read().drop("chunk_ref")
