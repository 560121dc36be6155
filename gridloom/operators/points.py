"""Map field observations to grid cells and enrich them with embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.constants import CELL_M, CHUNK_M, GRID_SRID, UTM_SRID_BASE, WGS84_SRID
from gridloom.functions.bands import dequantised_sql, is_valid_embedding
from gridloom.functions.crs import transform_point
from gridloom.functions.grid import parent_ref, explode_range, grid_ref, in_extent
from gridloom.functions.times import utc_year
from gridloom.operators.cells import CELL_KEY
from gridloom.operators.current import (
    complete_rows,
    get_current_rows_by_group,
    pack_and_reduce_skew,
)
from gridloom.operators.groups import deduplicate_by_id
from gridloom.operators.joins import prefilter, salted_join
from gridloom.operators.sums import compute_vector_means
from gridloom.workspace import run_concurrently, materialise

_REF_SIDES = {
    "ref_100km": 100_000,
    "ref_10km": 10_000,
    "ref_1km": 1_000,
    "ref_100m": 100,
}


def with_grid_location(points: DataFrame) -> DataFrame:
    """Add grid location columns and the UTC ``observed_year``.

    ``position`` holds the exact coordinates; bng_ref, easting and northing identify the cell. All four
    are null unless the point has finite coordinates, uses a supported CRS and lies within the extent.
    """
    projected = points.withColumn(
        "position", transform_point("x", "y", "srid", GRID_SRID)
    )
    validated = projected.withColumn(
        "position", F.when(in_extent("position.x", "position.y"), F.col("position"))
    )
    return validated.withColumns(
        {
            "bng_ref": grid_ref("position.x", "position.y"),
            "easting": F.expr(f"int(position.x) - int(position.x) % {CELL_M}"),
            "northing": F.expr(f"int(position.y) - int(position.y) % {CELL_M}"),
            "observed_year": utc_year("observed_at"),
        }
    )


def _locate_distinct_points(points: DataFrame) -> DataFrame:
    return with_grid_location(
        points.select("point_id", "x", "y", "srid", "observed_at").distinct()
    )


def prepare_observations(points: DataFrame) -> DataFrame:
    """Return deduplicated points that have a valid cell and year, with their canopy_height and normalised label."""
    normalised = points.selectExpr(
        "point_id",
        "x",
        "y",
        "srid",
        "observed_at",
        "canopy_height",
        "nullif(lower(trim(land_cover)), '') AS label",
    )
    return (
        with_grid_location(deduplicate_by_id(normalised, "point_id"))
        .withColumn("year", F.expr("try_cast(observed_year AS smallint)"))
        .where("easting IS NOT NULL AND year IS NOT NULL")
        .select(
            "point_id",
            *CELL_KEY,
            "easting",
            "northing",
            "observed_at",
            "canopy_height",
            "label",
        )
    )


def with_bands(df: DataFrame, cells: DataFrame) -> DataFrame:
    """Inner-join a materialised DataFrame to the bands of complete cell rows on bng_ref and year."""
    complete_cells = complete_rows(prefilter(cells, df.select(*CELL_KEY)))
    return df.join(complete_cells.select(*CELL_KEY, "bands"), CELL_KEY)


def project_to_all_systems(points: DataFrame) -> DataFrame:
    """Project each point with a valid location to grid coordinates, WGS84 and its local UTM zone."""
    return (
        _locate_distinct_points(points)
        .where("position IS NOT NULL")
        .withColumn("degrees", transform_point("x", "y", "srid", WGS84_SRID))
        .withColumn("utm_zone", F.expr("int(floor(degrees.x / 6)) + 31"))
        .withColumn(
            "utm",
            transform_point(
                "degrees.x", "degrees.y", WGS84_SRID, f"{UTM_SRID_BASE} + utm_zone"
            ),
        )
        .selectExpr(
            "point_id",
            "position.x AS easting",
            "position.y AS northing",
            "degrees.x AS lon",
            "degrees.y AS lat",
            "utm_zone",
            "utm.x AS utm_x",
            "utm.y AS utm_y",
        )
    )


def with_grid_refs(points: DataFrame) -> DataFrame:
    """Return each point's grid references from 100 km to cell level, and the cell's row and column in its chunk."""
    return _locate_distinct_points(points).select(
        "point_id",
        *(parent_ref("bng_ref", side).alias(name) for name, side in _REF_SIDES.items()),
        "bng_ref",
        "easting",
        "northing",
        F.expr(
            f"int(({CHUNK_M - CELL_M} - northing % {CHUNK_M}) div {CELL_M}) AS chunk_row"
        ),
        F.expr(f"int(easting % {CHUNK_M} div {CELL_M}) AS chunk_col"),
    )


def attach_vectors(points: DataFrame, cells: DataFrame) -> DataFrame:
    """As-of join each point to its cell's latest embedding in or before the observation year."""
    located = materialise(
        _locate_distinct_points(points).select("point_id", "bng_ref", "observed_year")
    )
    histories = (
        complete_rows(prefilter(cells, located.select("bng_ref")))
        .groupBy("bng_ref")
        .agg(F.expr("collect_list(struct(year, bands)) AS history"))
    )
    return (
        salted_join(located, histories, ["bng_ref"], "point_id", "left")
        .selectExpr(
            "*", "array_max(filter(history, row -> row.year <= observed_year)) AS found"
        )
        .select(
            "point_id",
            F.expr(
                """CASE WHEN bng_ref IS NULL THEN 'unplaced' WHEN observed_year IS NULL THEN 'undated'
                WHEN found IS NULL THEN 'no_cell' ELSE 'ok' END AS status"""
            ),
            "bng_ref",
            "found.year",
            F.expr("observed_year - found.year AS lag_years"),
            F.expr(
                f"transform(found.bands, value -> {dequantised_sql('value')}) AS embedding"
            ),
        )
    )


def compute_buffer_means(
    points: DataFrame, cells: DataFrame, radius_m: int = 30
) -> DataFrame:
    """Compute the mean vector of cells centred within ``radius_m`` of each point's cell, for the observation year.

    Points with the same cell and year are deduplicated into one *site*. Sites are equi-joined to cells
    on spatial bins as wide as a buffer, so each buffer overlaps at most four bins.
    """
    site_key = ["site_x", "site_y", "site_year"]
    bin_key = ["bin_x", "bin_y", "site_year"]
    bin_m = 2 * radius_m + CELL_M
    point_sites = (
        _locate_distinct_points(points)
        .select("point_id", "easting", "northing", "observed_year")
        .toDF("point_id", *site_key)
    )
    located, packed_cells = run_concurrently(
        points.sparkSession,
        lambda: materialise(point_sites.dropna()),
        lambda: pack_and_reduce_skew(cells),
    )
    sites = located.select(*site_key).distinct()
    for axis in "xy":
        lower_bound = f"greatest(site_{axis} - {radius_m}, 0)"
        upper_bound = f"site_{axis} + {radius_m}"
        sites = sites.withColumn(
            f"bin_{axis}", explode_range(lower_bound, upper_bound, unit=bin_m)
        )

    binned_cells = packed_cells.selectExpr(
        "*",
        f"int(easting div {bin_m}) AS bin_x",
        f"int(northing div {bin_m}) AS bin_y",
        "int(year) AS site_year",
    )
    buffer_cells = (
        get_current_rows_by_group(
            prefilter(binned_cells, sites.select(*bin_key)),
            bin_key,
            [*bin_key, "easting", "northing"],
        )
        .where(is_valid_embedding("bands"))
        .join(sites.hint("merge"), bin_key)
        .selectExpr("*", "easting - site_x AS east", "northing - site_y AS north")
        .where(f"east * east + north * north <= {radius_m**2}")
    )
    return salted_join(
        located,
        compute_vector_means(buffer_cells, site_key),
        site_key,
        "point_id",
        "left",
    ).selectExpr("point_id", "int(coalesce(count, 0)) AS cell_count", "mean_vector")
