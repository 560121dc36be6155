"""Streaming jobs that consume raster block deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridloom.config import RegridConfig
from gridloom.constants import CHUNK_M, LETTERED_SQUARE_M
from gridloom.functions.crs import utm_srid
from gridloom.functions.grid import GRID_LETTERS_SQL, grid_ref
from gridloom.operators.cells import CELL_KEY
from gridloom.operators.joins import is_one_of
from gridloom.operators.rasters import BLOCK_COUNT_SQL, BLOCK_KEY, validate_deliveries
from gridloom.operators.regrid import Regridder
from gridloom.operators.routes import patch_number
from gridloom.run import find_run_sources
from gridloom.sources.tables import SCHEMAS
from gridloom.streaming.job import StreamingJob
from gridloom.streaming.tables import AppendTable, UpsertTable
from gridloom.workspace import run_concurrently, materialise_with_metrics

_INVALID_DELIVERY_SCHEMA = "object_key string, block_row int, block_col int, fetched_at timestamp, problem string"
_CELL_SCHEMA = "chunk_ref string, year smallint, bng_ref string, easting int, northing int, bands array<tinyint>, path string"
_ARRIVAL_SCHEMA = (
    "object_key string, block_row int, block_col int, failed_at timestamp, "
    "blocks_expected bigint, first_fetched_at timestamp"
)
_STATUS_SCHEMA = (
    "object_key string, blocks_expected bigint, blocks_received bigint, "
    "bad_deliveries bigint, first_fetched_at timestamp, completed_at timestamp"
)


def _origin_partition_key() -> Column:
    """Build a partition key from the UTM zone and 100 km square of a header's origin.

    The key is stable because it does not depend on the catalogue.
    """
    east, north = (
        f"int(least(greatest(affine.{term} / {LETTERED_SQUARE_M}, 0), 99))"
        for term in "cf"
    )
    return F.concat_ws(
        "_", F.lit("utm"), utm_srid("crs"), F.expr(east), F.expr(north)
    ).alias("home")


class LiveRegrid(StreamingJob):
    """Incrementally update the cell table as blocks arrive, are corrected or are blanked.

    Valid deliveries are partitioned by raster location. Each micro-batch regrids only the affected
    patches, using nearby deliveries, and inserts, updates or deletes the cells that changed.
    """

    source_table = "raster_blocks"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        index: DataFrame,
        headers: DataFrame,
        config: RegridConfig,
    ):
        super().__init__(spark, folder)
        self._headers = headers
        self._regridder = Regridder(
            find_run_sources(index, headers, config), config.region, config.resampling
        )
        self._blocks = AppendTable(
            spark, f"{folder}/blocks", SCHEMAS["raster_blocks"], BLOCK_KEY, "home"
        )
        self._cells = UpsertTable(
            spark,
            f"{folder}/cells",
            _CELL_SCHEMA,
            [*CELL_KEY, "chunk_ref"],
            GRID_LETTERS_SQL,
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", _INVALID_DELIVERY_SCHEMA, BLOCK_KEY
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        validated = validate_deliveries(batch, self._headers)
        valid_deliveries = validated.where("problem IS NULL").select(
            *batch.columns, _origin_partition_key()
        )
        invalid_deliveries = validated.where("problem IS NOT NULL").select(
            *BLOCK_KEY, "fetched_at", "problem"
        )
        chunk = grid_ref("minx", "miny", CHUNK_M).alias("chunk")
        affected_patches = self._regridder.reached_patches(batch).select("patch", chunk)
        (patches, metrics), _, _ = run_concurrently(
            self.spark,
            lambda: materialise_with_metrics(
                affected_patches.distinct(), chunks="collect_set(chunk)"
            ),
            lambda: self._blocks.write(valid_deliveries, batch_id),
            lambda: self.quarantine.write(invalid_deliveries, batch_id),
        )

        def filter_to_affected_patches(cells: DataFrame) -> DataFrame:
            """Keep cells in the affected patches. The grid size bounds the chunk list and the broadcast patches."""
            candidates = cells.where(is_one_of("chunk_ref", metrics["chunks"]))
            in_patch = patch_number("year", "easting", "northing") == F.col("patch")
            return candidates.join(F.broadcast(patches), in_patch, "left_semi")

        regridder = self._regridder.restricted_to(patches)
        partitions = (
            self._headers.join(regridder.rasters_in_use(), "object_key")
            .select(_origin_partition_key())
            .distinct()
            .collect()
        )
        cells = regridder.cells(self._blocks.read(row.home for row in partitions))
        self._cells.replace(
            {chunk[:2] for chunk in metrics["chunks"]},
            filter_to_affected_patches,
            cells,
            batch_id,
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"cells": stream.writeStream.foreachBatch(self._apply)}

    def result(self) -> DataFrame:
        return self._cells.read().select(*CELL_KEY, "bands", "path")


class TileCompletion(StreamingJob):
    """Track each raster's delivery progress and completion time.

    The state holds one *arrival* row for all valid deliveries of a block position, and one per invalid
    delivery. Duplicates leave it unchanged, and a large raster is distributed across all partitions.
    """

    source_table = "raster_blocks"

    def __init__(self, spark: SparkSession, folder: str, headers: DataFrame):
        super().__init__(spark, folder)
        self._headers = headers
        self._arrivals = UpsertTable(
            spark, f"{folder}/arrivals", _ARRIVAL_SCHEMA, [*BLOCK_KEY, "failed_at"]
        )
        self._status = UpsertTable(
            spark, f"{folder}/status", _STATUS_SCHEMA, ["object_key"]
        )

    def _apply(self, changed_arrivals: DataFrame, batch_id: int) -> None:
        self._arrivals.upsert(changed_arrivals, batch_id)
        changed_keys = (
            self._arrivals.changed_in(batch_id).select("object_key").distinct()
        )
        status = (
            self._arrivals.read(
                batch_id,
                scope=lambda df: df.join(changed_keys, "object_key", "left_semi"),
            )
            .selectExpr(
                "*", "if(failed_at IS NULL, first_fetched_at, NULL) AS received_at"
            )
            .groupBy("object_key", "blocks_expected")
            .agg(
                F.expr("count(received_at) AS blocks_received"),
                F.expr("count(failed_at) AS bad_deliveries"),
                F.expr("min(first_fetched_at) AS first_fetched_at"),
                F.expr(
                    "if(count(received_at) = blocks_expected, max(received_at), NULL) AS completed_at"
                ),
            )
        )
        self._status.upsert(status, batch_id)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        arrivals = (
            validate_deliveries(stream, self._headers)
            .where("block_size IS NOT NULL")
            .withColumn("failed_at", F.expr("if(problem IS NULL, NULL, fetched_at)"))
            .groupBy(
                *self._arrivals.key, F.expr(f"{BLOCK_COUNT_SQL} AS blocks_expected")
            )
            .agg(F.min("fetched_at").alias("first_fetched_at"))
        )
        return {
            "status": arrivals.writeStream.outputMode("update").foreachBatch(
                self._apply
            )
        }

    def result(self) -> DataFrame:
        return self._status.read()
