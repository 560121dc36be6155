"""Convert a STAC GeoParquet catalogue to the tile_index schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType

from gridloom.sources.tables import SCHEMAS

# Maps tile_index column names to their STAC GeoParquet equivalents.
_STAC_COLUMN_MAPPING = {
    "geometry_wkb": "geometry",
    "proj_epsg": "proj:epsg",
    "crs": "proj:code",
    "published_at": "updated",
}


def _assets_to_array(data_type: DataType) -> Column:
    """Convert a map or struct of assets keyed by name to an array of (name, href) structs."""
    assets = F.col("assets")
    if isinstance(data_type, MapType):
        return F.transform(
            F.map_entries(assets),
            lambda asset: F.struct(asset["key"], asset["value"]["href"]),
        )
    if isinstance(data_type, StructType):
        return F.array(
            *(
                F.struct(F.lit(name), assets[name]["href"].alias("href"))
                for name in data_type.names
            )
        )
    return assets


def as_tile_index(items: DataFrame) -> DataFrame:
    """Convert STAC items to the tile_index schema. Missing columns are null; entry_id defaults to a row hash."""
    source_types = {field.name: field.dataType for field in items.schema}
    columns = {
        target: F.col(f"`{name}`")
        for target, name in _STAC_COLUMN_MAPPING.items()
        if name in source_types
    }
    columns |= {name: F.col(f"`{name}`") for name in source_types}
    if "assets" in source_types:
        columns["assets"] = _assets_to_array(source_types["assets"])
    if "bbox" in source_types:
        columns["bbox"] = F.struct("bbox.xmin", "bbox.ymin", "bbox.xmax", "bbox.ymax")
    if isinstance(source_types.get("properties"), (MapType, StructType)):
        columns["properties"] = F.to_json("properties")

    schema = StructType.fromDDL(SCHEMAS["tile_index"])
    cast_columns = (
        columns.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
        for field in schema
    )
    index = items.select(*cast_columns)
    return index.withColumn(
        "entry_id", F.coalesce("entry_id", F.xxhash64(*index.columns))
    )
