"""Jobs that validate and analyse submitted run requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import catalogue, requests
from gridloom.sources.tables import open_tables
from gridloom.workspace import run_concurrently, materialise, make_scratch_path


def request_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all requests before any run starts; write valid ones as typed settings and quarantine the rest."""
    run_requests, output_dir = open_tables(spark, data_dir)[
        "run_requests"
    ], output_dir or make_scratch_path(spark, "requests")
    validated = materialise(requests.validate_requests(run_requests))
    rejected = run_requests.join(
        validated.where("status != 'ok'").select("request_id", "status"), "request_id"
    )
    run_concurrently(
        spark,
        lambda: validated.where("status = 'ok'")
        .drop("status")
        .write.parquet(f"{output_dir}/accepted"),
        lambda: rejected.write.parquet(f"{output_dir}/quarantine"),
    )
    return validated.drop("table_name")


def request_work_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many grid squares, tasks and rows each requested run can produce."""
    return requests.estimate_work(open_tables(spark, data_dir)["run_requests"])


def request_work_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single work queue of all requested grid squares and years, with bounds in both coordinate systems."""
    return requests.build_work_queue(open_tables(spark, data_dir)["run_requests"])


def request_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's WGS84 envelope three ways: from two corners, four corners and densified edges."""
    return requests.compute_envelopes(open_tables(spark, data_dir)["run_requests"])


def request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each request is already loaded, is ready to run, is only catalogued, or has no raster."""
    tables = open_tables(spark, data_dir)
    chunk_entries = catalogue.check_chunk_entries(
        catalogue.find_nearby_entries(tables["tile_index"]), tables["tile_headers"]
    )
    return requests.compute_backlog(tables["run_requests"], tables.cells, chunk_entries)
