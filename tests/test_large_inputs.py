"""Test the code paths for large or skewed inputs, using low thresholds and small tiles to trigger them."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom import RasterStore, RegridConfig, pack_bands, read_table, regrid
from gridloom.learning import land_cover, lookalikes, search
from gridloom.operators import groups, joins
from gridloom.operators.current import has_skewed_hectares, pack_and_reduce_skew
from gridloom.operators.sums import compute_vector_means
from gridloom.plans import (
    areas,
    cells,
    change,
    landscape,
    models,
    points,
    regridding,
    sql,
)
from gridloom.spatial import holes, segments, spread
from gridloom.spatial.components import find_connected_components
from tests.support import geodesy, neighbours, odd_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
)
from tests.support.dataset import Dataset, cosine, group_by_key
from tests.support.odd_tables import LONDON, make_cell_row, timestamp_at_day


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that groups span multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture(scope="module")
def piled_up(spark, odd, tmp_path_factory):
    """Write a skewed edge-case cell table with thousands of duplicates of one cell and revisions of another."""
    duplicates = [make_cell_row(2024, *LONDON, 9, timestamp_at_day(30))] * 2500
    revisions = [
        make_cell_row(2025, *LONDON, i // 3 % 5 + 1, timestamp_at_day(30 + i / 100))
        for i in range(2500)
    ]
    rows = list(map(vars, odd.rows("grid_cells"))) + duplicates + revisions
    return odd_tables.write_tables(tmp_path_factory.mktemp("piled_up"), grid_cells=rows)


@pytest.fixture(scope="module")
def maze(spark, tmp_path_factory):
    """Build a serpentine corridor across a 100 km grid line (2024) and a long hole that is slow to fill (2023)."""
    rows = []
    for x, y in product(range(44), range(7)):
        in_corridor = y % 2 == 0 or x == (43 if y % 4 == 1 else 0)
        coords = 499_800 + 10 * x, 199_970 + 10 * y
        rows.append(
            make_cell_row(
                2024, *coords, np.where(np.arange(64) % 2 == in_corridor, 50, 1)
            )
        )
        if not (y in (2, 3) and 1 < x < 42):
            rows.append(
                make_cell_row(2023, *coords, np.where(np.arange(64) % 2, 1 + y, 40 + x))
            )
    return Dataset(
        odd_tables.write_tables(tmp_path_factory.mktemp("maze"), grid_cells=rows)
    )


@pytest.mark.parametrize(
    "job", [change.year_change, landscape.focal_texture, cells.cells_revision_history]
)
def test_jobs_match_sql_on_skewed_input(spark, odd, piled_up, job):
    assert has_skewed_hectares(read_table(spark, piled_up, "grid_cells"))
    assert not has_skewed_hectares(read_table(spark, odd.folder, "grid_cells"))
    assert_matches_sql(
        job(spark, piled_up), sql.build_statement(job.__name__), piled_up
    )


def test_skew_reduction_deduplicates_only_hot_keys(spark, piled_up):
    cells_df = read_table(spark, piled_up, "grid_cells")
    is_hot = f"year >= 2024 AND easting div 100 = {LONDON[0] // 100} AND northing div 100 = {LONDON[1] // 100}"
    reduced_df = pack_and_reduce_skew(cells_df)
    assert (
        reduced_df.where(is_hot).count()
        == cells_df.where(is_hot).select("bng_ref", "year").distinct().count()
    )
    assert (
        reduced_df.where(f"NOT ({is_hot})").count()
        == cells_df.where(f"NOT ({is_hot})").count()
    )


@pytest.mark.parametrize(
    "value", ["format_string('2024/%02dN/%d.tif', id div 1000, id)", "id * 7 - 40000"]
)
def test_scan_filter_with_many_values_is_pushed_down(spark, tmp_path, value):
    spark.range(9000).selectExpr("id", f"{value} AS value").write.parquet(
        f"{tmp_path}/rows"
    )
    df = spark.read.parquet(f"{tmp_path}/rows")
    pruned_df = df.where(
        joins.build_scan_filter(df.where("id div 1000 IN (2, 6)"), "value")
    )
    assert "GreaterThanOrEqual(value" in get_physical_plan(pruned_df)
    assert_rows(
        pruned_df.select("id"),
        [(row_id,) for row_id in range(9000) if row_id // 1000 in (2, 6)],
    )


def test_prefilter_handles_keys_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    filtered_df = joins.prefilter(
        spark.range(5000), spark.range(0, 5000, 10).selectExpr("int(id) AS id")
    )
    assert filtered_df.where("id % 10 = 0").count() == 500 and filtered_df.count() < 505


def test_segments_and_change_patches_span_multiple_tiles(spark, maze, tiny_batches):
    cells_df = read_table(spark, maze.folder, "grid_cells")
    assert_rows(
        segments.segment(cells_df, tile_cells=4), neighbours.segments(maze.vectors)
    )
    assert_rows(
        segments.change_patches(cells_df, tile_cells=4),
        neighbours.change_patches(maze.vectors),
    )


def test_hole_filling_continues_beyond_tile_halo(spark, maze):
    expected = list(neighbours.fill_holes(maze.vectors))
    assert max(row[2] for row in expected) > 2 * 8
    assert_rows(
        holes.fill_holes(read_table(spark, maze.folder, "grid_cells"), tile_cells=8),
        expected,
    )


def test_label_propagation_follows_paths_that_reenter_a_tile(spark, maze):
    seed_labels = {
        (2024, 499_800, 199_970): "woodland",
        (2024, 499_800, 200_030): "arable",
    }
    rows = [(*cell, label) for cell, label in seed_labels.items()] + [
        (2019, 0, 0, "not on a cell")
    ]
    labels_df = spark.createDataFrame(
        rows, "year smallint, easting int, northing int, label string"
    )
    result_df = spread.propagate_labels(
        labels_df, read_table(spark, maze.folder, "grid_cells"), tile_cells=20
    )
    assert_rows(result_df, neighbours.spread_labels(maze.vectors, seed_labels))


def test_components_are_merged_across_tasks(spark):
    chains = np.random.default_rng(0).permutation(600).reshape(3, 200).tolist()
    edges = [
        (min(pair), max(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "low long, high long"), links_per_task=150
    )
    assert_rows(roots_df, [(node, min(chain)) for chain in chains for node in chain])


def test_single_raster_with_large_blocks_fills_chunk_without_merge(spark, tmp_path):
    rng = np.random.default_rng(2)
    tables = odd_tables.RasterTablesBuilder()
    image = odd_tables.make_image((535_000, 185_000), 32630, (1100, 1100), rng)
    image.pixels[:, 550] = 1
    tables.add("full", image, 2025, block_size=256)
    store = RasterStore.read(
        spark, odd_tables.write_tables(tmp_path, **tables.as_dict())
    )

    result_df = regrid(
        store,
        RegridConfig([2025], (530_000, 180_000, 540_000, 190_000), geometry=False),
    )
    sample_expr = "collect_list(if(easting % 1110 = 0 AND northing % 1230 = 0, struct(easting, northing, bands), NULL))"
    count, sampled_cells = result_df.selectExpr("count(1)", sample_expr).first()
    assert (
        count == 1_000_000
        and "min_by" not in get_physical_plan(result_df)
        and len(sampled_cells) > 50
    )
    for easting, northing, bands in sampled_cells:
        x, y = geodesy.transform(easting + 5, northing + 5, 27700, 32630)
        assert (
            bands
            == image.pixels[
                :, int(y - image.affine[5]) // 10, int(x - image.affine[2]) // 10
            ].tolist()
        )


def test_regrid_handles_overlapping_rasters_and_duplicate_blocks(spark, tmp_path):
    rng = np.random.default_rng(3)
    tables = odd_tables.RasterTablesBuilder()
    for i in range(6):
        coords = LONDON[0] + 20 * i, LONDON[1] + 10 * i
        tables.add(
            f"stack/{i}",
            odd_tables.make_image(coords, 32630 + i % 2, (12, 12), rng),
            2025,
        )
    tables.add(
        "calm", odd_tables.make_image(odd_tables.WALES, 32630, (9, 9), rng), 2025
    )
    tables.blocks += [tables.blocks[0]] * 700
    tables.deliver("stack/0", 0, 0, b"\x80" * 64 * 8 * 8, timestamp_at_day(1))
    data = Dataset(odd_tables.write_tables(tmp_path, **tables.as_dict()))

    result_df = regrid(RasterStore.read(spark, data.folder), RegridConfig([2025]))
    assert "min_by" in get_physical_plan(result_df)
    expected = [(*cell, bands) for cell, bands in data.regridded.items()]
    assert_rows(result_df.select("year", "easting", "northing", "bands"), expected)


@pytest.mark.parametrize(
    "job",
    [
        areas.area_coverage,
        areas.area_mean_vectors,
        landscape.segment_fields,
        points.points_attach_vectors,
        points.points_buffer_means,
        points.refs_lookup_vectors,
        regridding.seam_agreement,
    ],
)
def test_salted_shuffle_joins_match_broadcast_joins(spark, odd, monkeypatch, job):
    expected = collect_rows(job(spark, odd.folder))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr("gridloom.operators.overlaps.RASTERS_PER_SALT", 1)
    monkeypatch.setattr("gridloom.operators.zonal.AREAS_PER_SALT", 2)
    assert_rows(job(spark, odd.folder), expected)


@pytest.mark.parametrize(
    "job", [models.similar_cells_exact, models.land_cover_transitions]
)
def test_batching_probes_or_labels_preserves_results(spark, odd, monkeypatch, job):
    expected = collect_rows(job(spark, odd.folder))
    monkeypatch.setattr(search, "PROBES_PER_PASS", 3)
    monkeypatch.setattr(land_cover, "LABELS_PER_PASS", 3)
    assert_rows(job(spark, odd.folder), expected)


def test_large_group_is_ranked_across_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_RANKING_TASK", 20)
    df = spark.range(300).selectExpr("id", "if(id % 3 = 0, 'third', NULL) AS kind")
    by_kind = group_by_key(
        (None if row_id % 3 else "third", row_id) for row_id in reversed(range(300))
    )
    expected = [
        (row_id, kind, rank)
        for kind in by_kind
        for rank, row_id in enumerate(by_kind[kind], start=1)
    ]
    assert_rows(groups.with_rank(df, "rank", ["kind"], [F.desc("id")]), expected)


def test_map_groups_passes_complete_groups_to_function(spark, tiny_batches):
    def count_by_key(batch):
        return dict(zip(("key", "size"), np.unique(batch["key"], return_counts=True)))

    df = (
        spark.range(400)
        .selectExpr("int(sqrt(id)) AS key", "1000 AS work")
        .repartition(2, "key")
    )
    sizes_df = groups.map_groups(
        df.sortWithinPartitions("key"),
        "key",
        count_by_key,
        "key int, size int",
        weight="work",
    )
    assert_rows(sizes_df, [(key, 2 * key + 1) for key in range(20)])


def test_vector_sums_accumulate_across_batches(spark, maze, tiny_batches):
    by_year = group_by_key((cell[0], vector) for cell, vector in maze.vectors.items())
    expected = [
        (year, len(rows), np.mean(rows, axis=0), np.var(rows, axis=0).sum())
        for year, rows in by_year.items()
    ]
    packed_df = pack_bands(read_table(spark, maze.folder, "grid_cells"))
    assert_rows(compute_vector_means(packed_df.repartition(3), ["year"]), expected)


def test_similar_areas_handles_duplicate_vectors_and_split_lists(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "VECTORS_PER_BLOCK", 25)
    vectors = np.random.default_rng(0).normal(size=(120, 64))
    vectors[80:] = vectors[0]
    areas_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "area_id long, mean_vector array<double>"
    )
    expected = []
    for area_id, vector in enumerate(vectors):
        candidates = sorted(
            (-cosine(vector, other), i)
            for i, other in enumerate(vectors)
            if i != area_id
        )
        expected += [
            (area_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(candidates[:5], start=1)
        ]
    assert_rows(lookalikes.find_similar_areas(areas_df, thoroughness=np.inf), expected)


def test_rare_vectors_among_duplicates_form_separate_clusters(spark, tmp_path):
    rows = [make_cell_row(2024, 10 * i, 0, 1 + i if i < 7 else 100) for i in range(900)]
    clusters_df = models.land_clusters(
        spark, odd_tables.write_tables(tmp_path, grid_cells=rows)
    )
    sizes_df = (
        clusters_df.groupBy("cluster_id")
        .agg(F.count("*"), F.max("squared_error"))
        .drop("cluster_id")
    )
    assert_rows(sizes_df, [(1, 0.0)] * 7 + [(893, 0.0)])


def test_approximate_search_matches_exact_search_on_mostly_duplicate_vectors(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    rows = [
        make_cell_row(2024, 10 * i, 0, rng.integers(-99, 99, 64) if i < 30 else 77)
        for i in range(2000)
    ]
    probes = [
        {"probe_id": i, "embedding": rng.normal(i - 2, 1, 64).tolist()}
        for i in range(5)
    ]
    folder = odd_tables.write_tables(tmp_path, grid_cells=rows, probe_vectors=probes)
    assert_rows(
        models.similar_cells_approx(spark, folder),
        collect_rows(models.similar_cells_exact(spark, folder)),
    )
