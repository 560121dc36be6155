"""Backfill a streaming job from a static table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridloom.sources import folders
from gridloom.sources.tables import InputTables, get_table_path
from gridloom.streaming.job import StreamingJob
from gridloom.workspace import slots

# The table is split into three batches. The job processes two, stops, and is restarted for the third.
BATCHES_BY_RUN = ((0, 1), (2,))
FILE_BYTES = 128 * 2**20
# Each streaming task maintains its own files, so avoid spreading a small table across every core.
MIN_TASK_BYTES = 2**20


def replay(job: StreamingJob, tables: InputTables) -> DataFrame:
    """Stream the whole source table through the job in arbitrary order and return the job's result."""
    spark = job.spark
    num_batches = sum(map(len, BATCHES_BY_RUN))
    size_bytes = folders.get_size_bytes(
        spark, get_table_path(tables.data_dir, job.source_table)
    )
    num_tasks = max(
        min(size_bytes // MIN_TASK_BYTES + 2, slots(spark)), size_bytes // FILE_BYTES
    )
    staging_dir = f"{job.folder}/waiting"
    input_dir = f"{job.folder}/inbox"

    df = tables[job.source_table].repartition(num_batches * num_tasks)
    df.selectExpr(
        "*", f"spark_partition_id() div {num_tasks} AS part"
    ).write.partitionBy("part").parquet(staging_dir)
    staged_entries = set(folders.list_entry_names(spark, staging_dir))
    folders.create(spark, input_dir)
    for batch_ids in BATCHES_BY_RUN:
        for batch_id in batch_ids:
            if f"part={batch_id}" in staged_entries:
                folders.move(
                    spark, f"{staging_dir}/part={batch_id}", f"{input_dir}/{batch_id}"
                )
        job.catch_up(f"{input_dir}/*", files_per_batch=num_tasks, partitions=num_tasks)
    return job.result()
