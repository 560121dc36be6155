"""Band conversions, geometry and load summaries for the cell table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.constants import BAND_NAMES, CELL_M, CHUNK_M, GRID_SRID, PUBLISHED_YEARS
from gridloom.functions.bands import band_checksum, dequantised_sql
from gridloom.functions.barriers import evaluate_once
from gridloom.functions.geometry import transform_cell, with_square_wkb

CELL_KEY = ["bng_ref", "year"]
UNIT_KEY = ["chunk_ref", "year"]


def pack_bands(cells: DataFrame) -> DataFrame:
    """Replace columns a00 to a63 with a ``bands`` array, which cuts the shuffle size to a sixth."""
    bands_expr = f"array({', '.join(BAND_NAMES)}) AS bands"
    columns = (name for name in cells.columns if name.lower() not in BAND_NAMES[1:])
    return cells.selectExpr(
        *(
            bands_expr if name.lower() == BAND_NAMES[0] else f"`{name}`"
            for name in columns
        )
    )


def unpack_bands(cells: DataFrame) -> DataFrame:
    """Replace the ``bands`` array with columns a00 to a63."""
    band_exprs = [
        f"get(bands, {band}) AS {name}" for band, name in enumerate(BAND_NAMES)
    ]
    columns = [f"`{name}`" for name in cells.columns]
    bands_index = cells.columns.index("bands")
    return cells.selectExpr(
        *columns[:bands_index], *band_exprs, *columns[bands_index + 1 :]
    )


def validate_schema(cells: DataFrame) -> None:
    """Raise ValueError unless the schema starts with bng_ref, year and the 64 bands, in order and correctly typed."""
    expected_fields = [
        ("bng_ref", "string"),
        ("year", "smallint"),
        *((name, "tinyint") for name in BAND_NAMES),
    ]
    actual_fields = [(name.lower(), data_type) for name, data_type in cells.dtypes] + [
        None
    ] * len(expected_fields)
    for position, (expected, actual) in enumerate(
        zip(expected_fields, actual_fields), start=1
    ):
        if expected != actual:
            raise ValueError(
                f"column {position} of a cell table must be {expected}, found {actual}"
            )


def dequantise(
    cells: DataFrame,
    *,
    skip_missing: bool = False,
    dtype: str = "double",
    nan: bool = False,
) -> DataFrame:
    """Convert the quantised band columns to floating-point values; other columns pass through.

    Args:
        cells: A table with the band columns a00 to a63 (case-insensitive).
        skip_missing: Convert the available bands instead of raising an error if some are missing.
        dtype: ``double`` or ``float``.
        nan: Convert nodata to NaN instead of null.
    """
    if dtype not in ("double", "float"):
        raise ValueError(f"dtype must be double or float, got {dtype!r}")
    missing = sorted(set(BAND_NAMES) - {name.lower() for name in cells.columns})
    if missing and not skip_missing:
        raise ValueError(f"the table lacks the band columns {', '.join(missing)}")

    def dequantise_band(name: str) -> str:
        value = (
            f"coalesce({dequantised_sql(name)}, double('NaN'))"
            if nan
            else dequantised_sql(name)
        )
        return f"{dtype}({value}) AS {name}"

    return cells.selectExpr(
        *(
            dequantise_band(name) if name.lower() in BAND_NAMES else f"`{name}`"
            for name in cells.columns
        )
    )


def summarise_units(cells: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Compute row_count, band_sum and any extra SQL aggregates per year and chunk of a stored table."""
    extra_exprs = (
        F.expr(aggregate).alias(name) for name, aggregate in extra_aggregates.items()
    )
    by_unit = cells.withColumn("total", evaluate_once(band_checksum())).groupBy(
        "year", "chunk_ref"
    )
    return by_unit.agg(
        F.count("*").alias("row_count"), *extra_exprs, F.sum("total").alias("band_sum")
    )


def counts_by_year(cells: DataFrame) -> DataFrame:
    """Count rows, distinct cells, duplicated cells and cells with conflicting rows per year, sorted by year.

    Rows are compared by a 64-bit hash of their bands to avoid shuffling the band values.
    """
    validate_schema(cells)
    per_cell = (
        cells.selectExpr(*CELL_KEY, f"xxhash64({', '.join(BAND_NAMES)}) AS digest")
        .groupBy(*CELL_KEY)
        .agg(
            F.expr("count(1) AS copies"),
            F.expr("min(digest) != max(digest) AS conflicting"),
        )
    )
    per_year = per_cell.groupBy("year").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("count(1) AS cell_count"),
        F.expr("count_if(copies > 1) AS repeated_cells"),
        F.expr("count_if(conflicting) AS conflicting_cells"),
    )
    return per_year.selectExpr("*", "sum(row_count) OVER () AS total_rows").orderBy(
        "year"
    )


def coverage_by_chunk(
    cells: DataFrame, years: Sequence[int] = PUBLISHED_YEARS
) -> DataFrame:
    """Compute cell coverage per loaded chunk and requested year, with year-over-year gains and losses."""
    base_year = min(years) - 1
    if max(years) - base_year > 63:
        raise ValueError("the years must lie within 63 years of each other")
    year_bit = f"if(year BETWEEN {base_year} AND {max(years)}, shiftleft(1L, year - {base_year}), 0L)"
    bitmask_counts = (
        cells.groupBy("chunk_ref", "easting", "northing")
        .agg(F.expr(f"bit_or({year_bit}) AS history"))
        .groupBy("chunk_ref", "history")
        .count()
    )
    current_bit = f"getbit(history, year - {base_year})"
    previous_bit = f"getbit(history, year - {base_year + 1})"
    return (
        bitmask_counts.selectExpr(
            "*",
            f"explode(array({', '.join(f'{year}S' for year in sorted(set(years)))})) AS year",
        )
        .groupBy(*UNIT_KEY)
        .agg(
            F.expr(f"sum(count * {current_bit}) AS cell_count"),
            F.expr(
                f"sum(count * {current_bit}) / {(CHUNK_M // CELL_M) ** 2} AS coverage"
            ),
            F.expr(
                f"sum(if({current_bit} > {previous_bit}, count, 0)) AS gained_cells"
            ),
            F.expr(f"sum(if({current_bit} < {previous_bit}, count, 0)) AS lost_cells"),
        )
    )


def build_geometry_table(cells: DataFrame) -> DataFrame:
    """Return one row per loaded cell across all years, with its square as WKB and its centre coordinates."""
    distinct_cells = cells.select("bng_ref", "easting", "northing").distinct()
    return with_square_wkb(distinct_cells, "easting", "northing").selectExpr(
        "bng_ref",
        "geometry_wkb",
        f"{GRID_SRID} AS srid",
        f"easting + {CELL_M // 2} AS centre_easting",
        f"northing + {CELL_M // 2} AS centre_northing",
    )


def with_projected_geometry(df: DataFrame, srid: int) -> DataFrame:
    """Add srid, and each cell's centre (x, y) and outline (geometry_wkb) reprojected to that CRS."""
    projected = df.withColumn("moved", transform_cell("easting", "northing", srid))
    return projected.selectExpr("* EXCEPT (moved)", f"{srid} AS srid", "moved.*")
