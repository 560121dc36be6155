"""Machine learning and similarity search jobs over the embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.learning import canopy, land_cover, moments
from gridloom.learning.clusters import fit_clusters
from gridloom.learning.land_cover import HOLDOUT_CONDITION
from gridloom.learning.search import SearchIndex, exact_search
from gridloom.operators.cells import CELL_KEY
from gridloom.operators.current import complete_rows
from gridloom.operators.points import with_bands
from gridloom.sources.tables import InputTables, open_tables, write_and_read
from gridloom.workspace import (
    run_concurrently,
    materialise,
    materialise_with_count,
    make_scratch_path,
)


def _load_vectors(tables: InputTables, *extra_exprs: str) -> DataFrame:
    return complete_rows(tables.cells).selectExpr(*CELL_KEY, "bands", *extra_exprs)


def _load_labelled_examples(tables: InputTables) -> DataFrame:
    return with_bands(
        materialise(land_cover.count_labels(tables["survey_points"])), tables.cells
    )


def band_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the 64 bands over the whole table."""
    return moments.correlation_table(
        spark, moments.compute_moments(_load_vectors(open_tables(spark, data_dir)))
    )


def pca_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the embeddings' top eight principal components and save them with the band means for reuse."""
    components = moments.component_table(
        spark, moments.compute_moments(_load_vectors(open_tables(spark, data_dir)))
    )
    return write_and_read(
        components.coalesce(1), output_dir or make_scratch_path(spark, "components")
    ).drop("band_means")


def pca_rgb_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cell's top three principal components to RGB, using the same contrast stretch for all years."""
    vectors = materialise(_load_vectors(open_tables(spark, data_dir)))
    return moments.compute_false_colours(vectors, moments.compute_moments(vectors))


def cell_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 outlier cells per year for manual review."""
    vectors = materialise(_load_vectors(open_tables(spark, data_dir)))
    return moments.find_outliers(vectors, moments.compute_moments(vectors))


def land_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster all cells into eight land types without labels, and save the clusters for reuse."""
    vectors, row_count = materialise_with_count(
        _load_vectors(open_tables(spark, data_dir))
    )
    clusters = fit_clusters(vectors, row_count)
    clusters.table(spark).coalesce(1).write.parquet(
        output_dir or make_scratch_path(spark, "clusters")
    )
    return clusters.assign(vectors).drop("bands")


def land_cover_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a land-cover classifier on field observations, save it, evaluate it on a holdout set and classify every cell."""
    tables, output_dir = open_tables(spark, data_dir), output_dir or make_scratch_path(
        spark, "land_cover"
    )
    examples = materialise(_load_labelled_examples(tables))
    model = write_and_read(
        land_cover.fit_lda_model(examples.where(f"NOT {HOLDOUT_CONDITION}")),
        f"{output_dir}/model",
    )
    predictions, _ = run_concurrently(
        spark,
        lambda: land_cover.classify(
            _load_vectors(tables, f"{HOLDOUT_CONDITION} AS held_out"), model
        ),
        lambda: land_cover.compute_confusion_matrix(
            examples.where(HOLDOUT_CONDITION), model
        ).write.parquet(f"{output_dir}/confusion"),
    )
    return predictions.drop("bands")


def land_cover_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all cells by nearest class centroid, and sum the hectares per class transition and year."""
    tables = open_tables(spark, data_dir)
    model = land_cover.fit_nearest_centroid_model(_load_labelled_examples(tables))
    return land_cover.count_transitions(
        land_cover.classify(_load_vectors(tables), model)
    )


def canopy_height_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a vegetation height model to field measurements, save it with its error, and predict each cell's height."""
    tables = open_tables(spark, data_dir)
    measurements = materialise(canopy.aggregate_heights(tables["survey_points"]))
    model = canopy.fit_height_model(materialise(with_bands(measurements, tables.cells)))
    model.write.parquet(output_dir or make_scratch_path(spark, "canopy"))
    heights = measurements.selectExpr(*CELL_KEY, "height AS measured_height")
    vectors = _load_vectors(tables).join(heights, CELL_KEY, "left")
    return canopy.predict_heights(vectors, model).select(
        *CELL_KEY, "predicted_height", "measured_height"
    )


def similar_cells_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 cells most similar to each query vector by exact nearest-neighbour search."""
    tables = open_tables(spark, data_dir)
    return exact_search(tables["probe_vectors"], _load_vectors(tables))


def similar_cells_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save an approximate nearest-neighbour index of all cells, then search it for each query vector."""
    tables = open_tables(spark, data_dir)
    index = SearchIndex.build(
        _load_vectors(tables), output_dir or make_scratch_path(spark, "search_index")
    )
    return index.search(tables["probe_vectors"])
