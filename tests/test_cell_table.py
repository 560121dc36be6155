"""Tests for CellTable append, replace, merge and compaction."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from gridloom import CellTable, pack_bands
from gridloom.operators import history
from gridloom.workspace import make_unique_name
from tests.support.compare import assert_rows, collect_rows
from tests.support.odd_tables import make_cell_row, timestamp_at_day, make_input_df

EXISTING_ROWS = [
    (2024, 0, 1),
    (2024, 10, 1),
    (2024, 10_000, 1),
    (2025, 0, 1),
    (2024, 100_000, 1),
]


def cells(spark, rows, northing=0):
    """Build a cell DataFrame from (year, easting, value) tuples; value sets every band and the write day."""
    cell_rows = [
        make_cell_row(year, easting, northing, value, timestamp_at_day(value))
        for year, easting, value in rows
    ]
    return pack_bands(make_input_df(spark, "grid_cells", cell_rows))


def assert_holds(table, expected):
    assert_rows(table.read().select("year", "easting", "a63"), expected)


@pytest.fixture(
    params=[("folder", "parquet"), ("named", "parquet"), ("named", "orc")], ids="-".join
)
def table(request, spark, tmp_path):
    table_type, table_format = request.param
    location_kwargs = (
        {"path": f"{tmp_path}/cells"}
        if table_type == "folder"
        else {"name": make_unique_name("cells")}
    )
    CellTable(spark, **location_kwargs, table_format=table_format).append(
        cells(spark, EXISTING_ROWS)
    )
    reopened = CellTable(spark, **location_kwargs)
    assert all(file.endswith(table_format) for file in reopened.read().inputFiles())
    return reopened


def test_replace_chunks_is_idempotent_and_rewrites_only_affected_partitions(
    spark, table
):
    unaffected_files = {
        file
        for file in table.read().inputFiles()
        if "year=2025" in file or "=SW/" in file
    }
    for _ in range(2):
        table.replace_chunks(cells(spark, [(2024, 20, 2), (2023, 0, 2)]))
    assert_holds(table, [(2024, 20, 2), (2023, 0, 2), *EXISTING_ROWS[2:]])
    assert len(unaffected_files) == 2 and unaffected_files <= set(
        table.read().inputFiles()
    )


def test_merge_upserts_rows_and_ignores_stale_updates(spark, table):
    table.merge(
        cells(spark, [(2024, 0, 0), (2024, 10, 2), (2024, 10, 2), (2024, 20, 0)]),
        history.keep_newer,
    )
    assert_holds(
        table, [EXISTING_ROWS[0], (2024, 10, 2), (2024, 20, 0), *EXISTING_ROWS[2:]]
    )


def test_compaction_preserves_rows_in_fewer_non_overlapping_files(spark, tmp_path):
    rows = [(year, 10 * i, 1) for year in (2024, 2025) for i in range(200)] + [
        (2024, 500, 1)
    ] * 200
    table = CellTable(spark, str(tmp_path), make_unique_name("cells"))
    # In sort order, a chunk's grid references interleave with those of the chunk to its north.
    table.append(
        cells(spark, rows).union(cells(spark, rows, northing=10_000)).repartition(12)
    )
    table.compact(target_file_bytes=200_000)

    assert_holds(table, rows * 2)
    assert len(list(tmp_path.rglob("*.parquet"))) == len(table.read().inputFiles()) < 12
    sort_key = F.struct("year", "bng_ref")
    file_stats_df = (
        table.read()
        .groupBy("_metadata.file_path")
        .agg(F.min(sort_key), F.max(sort_key))
    )
    key_ranges = sorted(row[1:] for row in file_stats_df.collect())
    assert len(key_ranges) > 2 and all(
        prev[1] <= curr[0] for prev, curr in pairwise(key_ranges)
    )
    assert "1200 rows" in str(
        collect_rows(spark.sql(f"DESCRIBE EXTENDED {table.name}"))
    )


def test_rejects_mismatched_partition_layout(spark, tmp_path):
    cells(spark, EXISTING_ROWS).write.partitionBy("year").parquet(f"{tmp_path}/cells")
    with pytest.raises(ValueError, match="not partitioned by"):
        CellTable(spark, f"{tmp_path}/cells")


def test_empty_table_supports_read_and_merge(spark, tmp_path):
    CellTable(spark, str(tmp_path)).append(cells(spark, []))
    table = CellTable(spark, str(tmp_path))
    assert table.read().isEmpty() and table.read().dtypes[1:3] == [
        ("year", "smallint"),
        ("a00", "tinyint"),
    ]
    table.merge(cells(spark, EXISTING_ROWS), history.keep_newer)
    assert_holds(table, EXISTING_ROWS)
