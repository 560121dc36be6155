"""Validation and reprojection of user-supplied polygons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.constants import GRID_SRID
from gridloom.functions.crs import BBOX_FIELDS, is_known_srid
from gridloom.functions.geometry import parse_wkb, transform_shape


def validate_areas(areas: DataFrame) -> DataFrame:
    """Assign each area a validation status. For ``ok`` areas, add geometry statistics and little-endian WKB."""
    status = (
        F.when(F.expr("srid IS NULL"), "no_crs")
        .when(~is_known_srid("srid"), "unknown_crs")
        .otherwise(F.expr("if(shape IS NULL, 'bad_geometry', 'ok')"))
    )
    shape_fields = (
        "polygon_count",
        "hole_count",
        "vertex_count",
        *BBOX_FIELDS,
        "geometry_wkb",
    )
    return (
        areas.withColumn("shape", transform_shape("geometry_wkb", GRID_SRID, GRID_SRID))
        .withColumn("status", status)
        .selectExpr(
            "area_id",
            "name",
            "kind",
            "status",
            "if(status = 'ok', srid, NULL) AS srid",
            *(
                f"if(status = 'ok', shape.{name}, NULL) AS {name}"
                for name in shape_fields
            ),
        )
    )


def reproject(
    areas: DataFrame, target_srid: int = GRID_SRID, keep: Sequence[str] = ()
) -> DataFrame:
    """Reproject every vertex of each area to the target CRS, and add the area's envelope and planar area.

    Areas with an unknown CRS or unparsable geometry are dropped. The ``keep`` columns are placed after area_id.
    """
    shape_columns = (f"shape.{name}" for name in ("geometry_wkb", *BBOX_FIELDS, "area"))
    return (
        areas.where(is_known_srid("srid"))
        .withColumn("shape", transform_shape("geometry_wkb", "srid", target_srid))
        .where("shape IS NOT NULL")
        .selectExpr("area_id", *keep, "srid AS source_srid", *shape_columns)
    )


def on_grid(areas: DataFrame) -> DataFrame:
    """Return area_id, area_m2 and edges for areas that are in the grid CRS and have a parsable geometry."""
    return (
        areas.where(f"srid = {GRID_SRID}")
        .select("area_id", parse_wkb("geometry_wkb").alias("shape"))
        .where("shape IS NOT NULL")
        .selectExpr("area_id", "shape.area AS area_m2", "shape.edges")
    )
