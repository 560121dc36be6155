"""Normalise entries of the global raster catalogue and spatially join them to chunks.

An entry is *valid* if it has a path, a CRS, a year and a parsable footprint. It *matches* each chunk
whose WGS84 envelope intersects its footprint. It is *stored* if a header exists for its object key
and specifies the same northern UTM zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.config import EXTENT, Bounds
from gridloom.constants import CHUNK_M, GRID_SRID, WGS84_SRID
from gridloom.functions.crs import utm_srid
from gridloom.functions.geometry import (
    box_geojson,
    box_wkb,
    is_parsable_wkb,
    intersects_box,
    parse_wkb,
)
from gridloom.functions.grid import explode_range
from gridloom.functions.times import in_utc_years, utc_year
from gridloom.kernels import projection
from gridloom.operators.chunks import grid_squares
from gridloom.operators.groups import with_rank, deduplicate_by_id
from gridloom.operators.joins import is_one_of

DegreeBox = tuple[float, float, float, float]

# Footprints and chunks are joined on quarter-degree bins, which are slightly larger than a chunk.
BINS_PER_DEGREE = 4
# Exceeds the maximum deviation of the full grid's outline between two adjacent sample points.
OUTLINE_MARGIN_DEGREES = 0.01

# Spark's JSON parser stops after the first value and returns partial results for truncated input.
# Parsing the properties in an array with a trailing sentinel checks that they are fully well-formed.
_PROPERTIES_SQL = """from_json(concat('[', properties, ', {"proj:epsg": -1}]'), 'array<struct<`proj:epsg`: bigint>>',
    map('allowSingleQuotes', 'false'))['proj:epsg']"""
_CRS_SQL = f"""coalesce(
    'EPSG:' || nullif(proj_epsg, 0),
    nullif(crs, ''),
    'EPSG:' || nullif(epsg, 0),
    CASE WHEN slice({_PROPERTIES_SQL}, 2, 2) = array(-1L) THEN 'EPSG:' || nullif(get({_PROPERTIES_SQL}, 0), 0) END)"""
_PATH_SQL = (
    "coalesce(nullif(path, ''), get(filter(assets.href, href -> href != ''), 0))"
)
_PROBLEM_SQL = """CASE WHEN path IS NULL THEN 'no_path' WHEN crs IS NULL THEN 'no_crs'
    WHEN year IS NULL THEN 'no_year' WHEN footprint IS NULL THEN 'no_footprint' END"""


def _fields(index: DataFrame) -> DataFrame:
    entries = index.select(
        "entry_id",
        "published_at",
        F.expr(f"{_PATH_SQL} AS path"),
        F.expr(f"{_CRS_SQL} AS crs"),
        F.coalesce(utc_year("datetime"), "year").alias("year"),
        "geometry_wkb",
    )
    return entries.selectExpr(
        "*", r"regexp_replace(path, r'\As3://[^/]*/?', '') AS object_key"
    )


def _with_footprints(entries: DataFrame) -> DataFrame:
    parsed = entries.withColumn("footprint", parse_wkb("geometry_wkb"))
    return parsed.selectExpr("* EXCEPT (geometry_wkb)", f"{_PROBLEM_SQL} AS problem")


def normalise(
    index: DataFrame, keep_copies: bool = False, footprints: bool = True
) -> DataFrame:
    """Normalise each entry to one row with a path, object_key, crs, year and, optionally, a parsed footprint.

    ``problem`` is null for a valid entry and otherwise identifies the first missing field. Where duplicates
    are harmless, ``keep_copies`` skips deduplication to avoid a shuffle or streaming state.
    """
    entries = (
        _fields(index) if keep_copies else deduplicate_by_id(_fields(index), "entry_id")
    )
    if footprints:
        return _with_footprints(entries)
    validated = entries.withColumn(
        "footprint", F.when(is_parsable_wkb("geometry_wkb"), True)
    )
    return validated.selectExpr(
        "* EXCEPT (geometry_wkb, footprint)", f"{_PROBLEM_SQL} AS problem"
    )


def search_box(bounds: Bounds, margin: float = 0.0) -> DegreeBox:
    """Return the WGS84 envelope (west, south, east, north) of grid bounds, sampled along their whole outline."""
    west, south, east, north = map(
        float, projection.envelope(*bounds, GRID_SRID, WGS84_SRID)
    )
    return west - margin, south - margin, east + margin, north + margin


def _filter_candidates(
    index: DataFrame, box: DegreeBox, years: Sequence[int] | None
) -> DataFrame:
    """Prefilter rows by bbox and year, using predicates that are pushed down to the Parquet scan."""
    west, south, east, north = box
    comparisons = {
        "xmax": f">= {west}D",
        "ymax": f">= {south}D",
        "xmin": f"<= {east}D",
        "ymin": f"<= {north}D",
    }
    bbox_predicates = (
        f"(bbox.{side} {comparison} OR bbox.{side} IS NULL OR bbox.{side} = double('NaN'))"
        for side, comparison in comparisons.items()
    )
    candidates = index.where(" AND ".join(bbox_predicates))
    if years is None:
        return candidates
    return candidates.where(
        in_utc_years("datetime", years)
        | (F.expr("datetime IS NULL") & is_one_of("year", years))
    )


def _chunk_aligned_search_box(bounds: Bounds) -> DegreeBox:
    return search_box(bounds.snapped(CHUNK_M), OUTLINE_MARGIN_DEGREES)


def find_nearby_entries(
    index: DataFrame, bounds: Bounds = EXTENT, years: Sequence[int] | None = None
) -> DataFrame:
    """Return normalised entries for the given years (default: all) that may match a chunk in the bounds."""
    return normalise(
        _filter_candidates(index, _chunk_aligned_search_box(bounds), years)
    )


def find_run_entries(
    index: DataFrame, bounds: Bounds, years: Sequence[int]
) -> DataFrame:
    """Like :func:`find_nearby_entries`, but include entries without a year, which a run must also audit."""
    undated_or_in_years = F.expr("datetime IS NULL") & (
        F.expr("year IS NULL") | is_one_of("year", years)
    )
    return find_nearby_entries(
        index.where(in_utc_years("datetime", years) | undated_or_in_years), bounds
    )


def find_intersecting_entries(
    index: DataFrame, bounds: Bounds = EXTENT, years: Sequence[int] | None = None
) -> DataFrame:
    """Return one row per entry in the given years whose footprint intersects the search box of the bounds."""
    box = search_box(bounds)
    west, south, east, north = (f"{side}D" for side in box)
    is_contained = (
        f"footprint.minx >= {west} AND footprint.miny >= {south} "
        f"AND footprint.maxx <= {east} AND footprint.maxy <= {north}"
    )
    return (
        normalise(_filter_candidates(index, box, years))
        .where(intersects_box("footprint.edges", west, south, east, north))
        .selectExpr(
            "entry_id", "year", "path", "crs", f"{is_contained} AS wholly_inside"
        )
    )


def _explode_to_bins(
    df: DataFrame, bbox_columns: Sequence[str], clip_box: DegreeBox
) -> DataFrame:
    """Explode each row into one row per bin (bin_x, bin_y) that its bounding box covers, clipped to ``clip_box``."""

    def explode_axis(axis: int) -> Column:
        first_bin = f"floor(greatest({bbox_columns[axis]}, {clip_box[axis]}D) * {BINS_PER_DEGREE})"
        last_bin = f"floor(least({bbox_columns[axis + 2]}, {clip_box[axis + 2]}D) * {BINS_PER_DEGREE})"
        return explode_range(first_bin, last_bin)

    return df.withColumns({"bin_x": explode_axis(0), "bin_y": explode_axis(1)})


def join_entries_to_chunks(entries: DataFrame, bounds: Bounds = EXTENT) -> DataFrame:
    """Join valid entries to their matching chunks in the bounds, adding chunk_ref, chunk_x and chunk_y.

    The spatial join runs as an equi-join on coarse bins. A pair is kept only in the bin containing
    the south-west corner of its overlap, which avoids duplicates without a shuffle. The chunks
    are broadcast, as the whole grid has only 9,100.
    """
    box = _chunk_aligned_search_box(bounds)
    chunks = _explode_to_bins(
        grid_squares(entries.sparkSession, bounds),
        ("west", "south", "east", "north"),
        box,
    )
    bbox_columns = (
        "footprint.minx",
        "footprint.miny",
        "footprint.maxx",
        "footprint.maxy",
    )
    is_first_common_bin = F.expr(
        f"""footprint.minx <= east AND footprint.maxx >= west AND footprint.miny <= north AND footprint.maxy >= south
        AND bin_x = floor(greatest(footprint.minx, west) * {BINS_PER_DEGREE})
        AND bin_y = floor(greatest(footprint.miny, south) * {BINS_PER_DEGREE})"""
    )
    passthrough_columns = [
        name for name in entries.columns if name not in ("footprint", "problem")
    ]
    return (
        _explode_to_bins(entries.where("problem IS NULL"), bbox_columns, box)
        .join(F.broadcast(chunks), ["bin_x", "bin_y"])
        .where(
            is_first_common_bin
            & intersects_box("footprint.edges", "west", "south", "east", "north")
        )
        .selectExpr(
            *passthrough_columns,
            "square_ref AS chunk_ref",
            "minx AS chunk_x",
            "miny AS chunk_y",
        )
    )


def _select_georeferencing(headers: DataFrame) -> DataFrame:
    return headers.select(
        "object_key",
        "width",
        "height",
        "block_size",
        "affine",
        utm_srid("crs").alias("srid"),
    )


def check_chunk_entries(
    entries: DataFrame, headers: DataFrame, bounds: Bounds = EXTENT
) -> DataFrame:
    """Like :func:`join_entries_to_chunks`, adding ``problem``: why an entry is not stored, or null if it is."""
    reason = F.when(F.expr("width IS NULL"), "no_header").when(
        utm_srid("crs") == F.col("srid"), None
    )
    with_headers = entries.join(_select_georeferencing(headers), "object_key", "left")
    validated = with_headers.withColumn("reason", reason.otherwise("crs_mismatch"))
    return join_entries_to_chunks(validated, bounds).withColumnRenamed(
        "reason", "problem"
    )


def find_stored_sources(
    index: DataFrame,
    headers: DataFrame,
    bounds: Bounds = EXTENT,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return the source rasters for each chunk and year: stored entries with their headers, including duplicates.

    Headers are joined first so that footprints are parsed only for stored rasters.
    """
    with_headers = _fields(
        _filter_candidates(index, _chunk_aligned_search_box(bounds), years)
    ).join(_select_georeferencing(headers), "object_key")
    return join_entries_to_chunks(
        _with_footprints(with_headers.where(utm_srid("crs") == F.col("srid"))), bounds
    )


def assign_merge_order(chunk_entries: DataFrame) -> DataFrame:
    """Return one row per chunk, year and path, with the path's rank in the first-valid merge."""
    paths = chunk_entries.groupBy("chunk_ref", "year", "path").agg(
        F.min_by("crs", "entry_id").alias("crs"), F.count("*").alias("entry_count")
    )
    ranked = with_rank(paths, "merge_rank", ["chunk_ref", "year"], ["path"])
    return ranked.withColumn("merge_rank", F.col("merge_rank").cast("int"))


def build_bbox_geometries(index: DataFrame) -> DataFrame:
    """Convert each entry's bbox to GeoJSON and a WKB polygon, keeping only those with four finite coordinates."""
    bbox_columns = ("bbox.xmin", "bbox.ymin", "bbox.xmax", "bbox.ymax")
    return (
        index.select("entry_id", "bbox")
        .where(
            " AND ".join(
                f"abs({column}) < double('Infinity')" for column in bbox_columns
            )
        )
        .dropDuplicates(["entry_id"])
        .select(
            "entry_id",
            box_geojson(*bbox_columns).alias("geojson"),
            box_wkb(*bbox_columns).alias("geometry_wkb"),
            F.lit(WGS84_SRID).alias("srid"),
        )
    )
