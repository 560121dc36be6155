"""Check that each streaming job's final output matches a batch computation over all rows."""

from datetime import UTC

import numpy as np

from gridloom.plans import streams
from tests.support.compare import assert_rows
from tests.support.dataset import group_by_key
from tests.support.geodesy import grid_ref


def test_streaming_regrid_matches_batch_result(spark, data, tmp_path):
    expected = [
        (grid_ref(*cell[1:]), cell[0], data.regridded[cell], min(candidates))
        for cell, candidates in data.offers.items()
    ]
    assert_rows(streams.stream_regrid(spark, data.folder, str(tmp_path)), expected)
    invalid_deliveries = [
        (d.object_key, d.block_row, d.block_col, d.fetched_at, d.problem)
        for d in data.deliveries
        if d.problem
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows(
        quarantine_df.select(
            "object_key", "block_row", "block_col", "fetched_at", "problem"
        ).distinct(),
        invalid_deliveries,
    )


def test_catalogue_keeps_latest_entry_per_raster(spark, data, tmp_path):
    expected = []
    for raster_key, entries in group_by_key(
        ((e.key, e.year), e) for e in data.entries if not e.problem
    ).items():
        latest = max(entries, key=lambda entry: (entry.published_at, entry.entry_id))
        first_published_at = min(entry.published_at for entry in entries)
        expected.append(
            (
                *raster_key,
                latest.entry_id,
                latest.path,
                latest.crs,
                latest.published_at,
                first_published_at,
            )
        )
    assert_rows(
        streams.stream_index_catalog(spark, data.folder, str(tmp_path)), expected
    )
    quarantine_df = (
        spark.read.parquet(f"{tmp_path}/quarantine")
        .select("entry_id", "problem")
        .distinct()
    )
    assert_rows(
        quarantine_df,
        [(entry.entry_id, entry.problem) for entry in data.entries if entry.problem],
    )


def test_chunk_queue_counts_entries_by_publication_date(spark, data):
    grouped_entries = group_by_key(
        (
            (
                entry.published_at.astimezone(UTC).date(),
                grid_ref(*chunk, 1),
                entry.year,
            ),
            entry,
        )
        for entry in data.entries
        for chunk in entry.chunks
    )
    expected = [
        (
            *key,
            len(entries),
            min(entry.path for entry in entries),
            max(entry.published_at for entry in entries),
        )
        for key, entries in grouped_entries.items()
    ]
    assert_rows(streams.stream_chunk_queue(spark, data.folder), expected)


def test_signatures_count_each_point_once(spark, data):
    points_by_label_year = group_by_key(
        ((point.label, point.cell[0]), point)
        for point in data.matched_points
        if point.label
    )
    expected = []
    for key, points in points_by_label_year.items():
        mean = np.mean([data.vectors[point.cell] for point in points], axis=0)
        expected.append(
            (*key, len(points), mean, max(point.observed_at for point in points))
        )
    assert_rows(streams.stream_class_signatures(spark, data.folder), expected)
