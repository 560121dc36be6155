"""Streaming jobs that consume field observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridloom.constants import CHUNK_M
from gridloom.functions.bands import mean_vector
from gridloom.functions.grid import grid_ref
from gridloom.operators.cells import CELL_KEY
from gridloom.operators.current import complete_rows
from gridloom.operators.joins import broadcast_with_metrics
from gridloom.operators.points import prepare_observations
from gridloom.operators.sums import compute_vector_sums
from gridloom.sources.cell_table import filter_by_chunks
from gridloom.streaming.job import StreamingJob
from gridloom.streaming.tables import UpsertTable
from gridloom.workspace import materialise


class ClassSignatures(StreamingJob):
    """Maintain a running mean vector of the survey points for each label and year.

    A stream-static join would shuffle the whole cell table for every batch. Instead, each batch
    looks up only the cells containing its new points and adds them to the previous batch's totals.
    """

    source_table = "survey_points"

    def __init__(self, spark: SparkSession, folder: str, cells: DataFrame):
        super().__init__(spark, folder)
        self._cells = cells
        schema = "label string, year smallint, point_count bigint, totals array<double>, last_observed_at timestamp"
        self._totals = UpsertTable(spark, f"{folder}/totals", schema, ["label", "year"])

    def _apply(self, new_points: DataFrame, batch_id: int) -> None:
        point_counts, metrics = broadcast_with_metrics(
            new_points.groupBy(
                grid_ref("easting", "northing", CHUNK_M).alias("chunk_ref"),
                *CELL_KEY,
                "label",
            ).agg(F.count("*").alias("weight"), F.max("observed_at").alias("newest")),
            chunks="collect_set(chunk_ref)",
        )
        observed_cells = filter_by_chunks(self._cells, metrics["chunks"]).join(
            point_counts, CELL_KEY, "left_semi"
        )
        matched = materialise(
            complete_rows(observed_cells)
            .select(*CELL_KEY, "bands")
            .join(point_counts, CELL_KEY)
        )
        key = self._totals.key
        deltas = compute_vector_sums(matched, key).join(
            matched.groupBy(*key).agg(F.max("newest").alias("newest")), key
        )
        totals = deltas.join(self._totals.read(batch_id - 1), key, "left").selectExpr(
            *key,
            "count + coalesce(point_count, 0) AS point_count",
            "coalesce(zip_with(totals, sums, (old, new) -> old + new), sums) AS totals",
            "greatest(newest, last_observed_at) AS last_observed_at",
        )
        self._totals.upsert(totals, batch_id)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        labelled_points = prepare_observations(stream.where("trim(land_cover) != ''"))
        return {"totals": labelled_points.writeStream.foreachBatch(self._apply)}

    def result(self) -> DataFrame:
        mean = mean_vector("totals", "point_count").alias("mean_vector")
        return self._totals.read().select(
            "label", "year", "point_count", mean, "last_observed_at"
        )
