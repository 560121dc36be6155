"""Test corrections, late rows and replayed batches, restarting streaming jobs between micro-batches."""

from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridloom import CellTable, RegridConfig, pack_bands, read_table
from gridloom.streaming import tables
from gridloom.streaming.blocks import LiveRegrid
from gridloom.streaming.cells import ChangeAlerts
from gridloom.streaming.points import ClassSignatures
from tests.support import odd_tables
from tests.support.compare import assert_rows, collect_rows
from tests.support.odd_tables import (
    LONDON,
    WALES,
    make_cell_row,
    timestamp_at_day,
    make_input_df,
)


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes rows to the source directory, runs a job on them and returns its result."""
    file_ids = count()
    (tmp_path / "inbox").mkdir()

    def run_batch(job, rows):
        pq.write_table(
            odd_tables.as_table(job.source_table, rows),
            tmp_path / f"inbox/{next(file_ids)}.parquet",
        )
        job.catch_up(f"{tmp_path}/inbox", partitions=2)
        return job.result()

    return run_batch


def test_nodata_cells_fall_back_to_next_raster_then_are_deleted(
    spark, deliver, tmp_path
):
    rasters = odd_tables.RasterTablesBuilder()
    for key in "ab":
        rasters.add(
            key,
            odd_tables.make_image(LONDON, 32630, (8, 8), np.random.default_rng(0)),
            2025,
        )
    index_df = make_input_df(spark, "tile_index", rasters.index)
    headers_df = make_input_df(spark, "tile_headers", rasters.headers)
    job = LiveRegrid(
        spark, f"{tmp_path}/job", index_df, headers_df, RegridConfig([2025])
    )
    block_a, block_b = rasters.blocks

    def run_and_get_paths(*deliveries):
        return {row.path[-1] for row in deliver(job, list(deliveries)).collect()}

    nodata_update = {"pixels": b"\x80" * 64 * 8 * 8, "fetched_at": timestamp_at_day(5)}
    assert run_and_get_paths(block_a, block_b) == {"a"}
    assert run_and_get_paths(block_a | nodata_update) == {"b"}
    assert (
        run_and_get_paths(
            block_b | nodata_update, block_a | {"fetched_at": timestamp_at_day(2)}
        )
        == set()
    )


def test_alerts_are_raised_and_retracted(spark, deliver, tmp_path):
    def run_and_get_alert_years(*rows):
        return sorted(
            row.year
            for row in deliver(
                ChangeAlerts(spark, f"{tmp_path}/job"), list(rows)
            ).collect()
        )

    assert (
        run_and_get_alert_years(
            make_cell_row(2025, *LONDON, 9), make_cell_row(2023, *LONDON, 9)
        )
        == []
    )
    assert run_and_get_alert_years(
        make_cell_row(2024, *LONDON, -9, timestamp_at_day(2))
    ) == [2024, 2025]
    assert run_and_get_alert_years(
        make_cell_row(2024, *LONDON, 9, timestamp_at_day(1)),
        make_cell_row(2025, *LONDON, 0, timestamp_at_day(1)),
    ) == [2024]


@contextmanager
def unreadable(directory):
    """Temporarily corrupt the Parquet files under a directory so that any attempt to read them fails."""
    original_contents = {
        file: file.read_bytes()
        for file in directory.rglob("*.parquet")
        if file.is_file()
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_live_regrid_skips_files_of_other_grid_squares(spark, deliver, tmp_path):
    rasters = odd_tables.RasterTablesBuilder()
    for key, location in (("london", LONDON), ("wales", WALES)):
        rasters.add(
            key,
            odd_tables.make_image(location, 32630, (8, 8), np.random.default_rng(0)),
            2025,
        )
    index_df = make_input_df(spark, "tile_index", rasters.index)
    headers_df = make_input_df(spark, "tile_headers", rasters.headers)
    job = LiveRegrid(
        spark, f"{tmp_path}/job", index_df, headers_df, RegridConfig([2025])
    )
    deliver(job, rasters.blocks[:1])
    with unreadable(tmp_path / "job"):
        cells_df = deliver(job, rasters.blocks[1:])
    assert cells_df.select("path").distinct().count() == 2


def test_change_alerts_skip_files_of_other_grid_squares(spark, deliver, tmp_path):
    job = ChangeAlerts(spark, f"{tmp_path}/job")
    deliver(job, [make_cell_row(2024, *LONDON, 9), make_cell_row(2025, *LONDON, -9)])
    with unreadable(tmp_path / "job"):
        alerts_df = deliver(
            job, [make_cell_row(2024, *WALES, 9), make_cell_row(2025, *WALES, -9)]
        )
    assert alerts_df.count() == 2


def test_class_signatures_prune_cell_partitions_and_persist_state(
    spark, deliver, tmp_path
):
    cells_df = make_input_df(
        spark,
        "grid_cells",
        [make_cell_row(2026, *location, 9) for location in (LONDON, WALES)],
    )
    CellTable.create(pack_bands(cells_df), f"{tmp_path}/grid_cells.parquet")
    job = ClassSignatures(
        spark, f"{tmp_path}/job", read_table(spark, str(tmp_path), "grid_cells")
    )
    point = {
        "point_id": 1,
        "x": WALES[0],
        "y": WALES[1],
        "srid": 27700,
        "observed_at": timestamp_at_day(0),
        "land_cover": "moor",
    }
    with unreadable(tmp_path / "grid_cells.parquet/year=2026/square_100km=TQ"):
        assert_rows(deliver(job, [point]).select("label", "point_count"), [("moor", 1)])
    assert any((tmp_path / "job/progress").rglob("*.changelog"))


def test_batch_replay_is_idempotent_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 2)
    table = tables.UpsertTable(spark, str(tmp_path), "key long, value long", ["key"])
    for batch_id in (0, 1, 2, 2, 3, 3):
        batch_df = spark.range(batch_id, batch_id + 3).selectExpr(
            "id AS key", f"id * {batch_id // 2} AS value"
        )
        table.replace(
            None, lambda existing_df: existing_df.where("key > 0"), batch_df, batch_id
        )
        assert_rows(table.read(), {(0, 0), *collect_rows(batch_df)})
