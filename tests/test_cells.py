"""Tests for converting, validating and filtering cell table rows."""

import math

import numpy as np
import pytest

from gridloom import dequantise, pack_bands, read_table, rows_in_polygon, unpack_bands
from gridloom.operators.cells import validate_schema
from tests.support import shapes
from tests.support.compare import assert_rows, collect_rows
from tests.support.dataset import square
from tests.support.odd_tables import make_cell_row, make_input_df


@pytest.fixture
def every_value(spark):
    """Return four rows whose bands together contain each int8 value exactly once."""
    bands = np.arange(-128, 128).reshape(4, 64)
    return make_input_df(
        spark,
        "grid_cells",
        [make_cell_row(2024, 10 * i, 0, values) for i, values in enumerate(bands)],
    )


def test_dequantised_values_are_symmetric_increasing_and_below_one(every_value):
    rows = sorted(
        collect_rows(pack_bands(dequantise(every_value)).select("easting", "bands"))
    )
    nodata, *values = (value for _, bands in rows for value in bands)
    assert (
        nodata is None
        and values[127] == 0
        and values[-1] == pytest.approx((127 / 127.5) ** 2)
    )
    assert values == sorted(set(values)) == [-value for value in reversed(values)]


def test_dequantise_to_float_with_nan_preserves_other_column_types(every_value):
    result_df = dequantise(every_value, dtype="float", nan=True)
    assert result_df.dtypes == [
        (name, "float" if dtype == "tinyint" else dtype)
        for name, dtype in every_value.dtypes
    ]
    assert math.isnan(result_df.where("easting = 0").first().a00)


def test_dequantise_rejects_missing_bands_unless_skipped(spark):
    single_band_df = spark.createDataFrame(
        [("TQ30001000", 51)], "bng_ref string, A00 tinyint"
    )
    with pytest.raises(ValueError, match="a01"):
        dequantise(single_band_df)
    assert_rows(dequantise(single_band_df, skip_missing=True), [("TQ30001000", 0.16)])


def test_pack_unpack_round_trip(every_value):
    restored_df = unpack_bands(pack_bands(every_value))
    assert restored_df.dtypes == every_value.dtypes
    assert_rows(restored_df, collect_rows(every_value))


def test_validate_schema_rejects_mistyped_reordered_or_missing_columns(every_value):
    validate_schema(every_value)
    widened_df = every_value.withColumn("a07", every_value.a07.cast("int"))
    for invalid_df in (
        widened_df,
        every_value.select(*sorted(every_value.columns)),
        every_value.select("bng_ref", "year"),
    ):
        with pytest.raises(ValueError, match="cell table"):
            validate_schema(invalid_df)


@pytest.mark.parametrize("most_edges", [0, 100], ids=["sliced", "as a filter"])
def test_rows_in_polygon_selects_intersecting_cells(
    spark, odd, monkeypatch, most_edges
):
    monkeypatch.setattr("gridloom.operators.zonal.MOST_EDGES_IN_A_FILTER", most_edges)
    shell = [
        (532_260, 181_260),
        (532_390, 181_275),
        (532_325, 181_370),
        (532_260, 181_260),
    ]
    hole = [
        (532_300, 181_280),
        (532_350, 181_280),
        (532_350, 181_315),
        (532_305, 181_315),
        (532_300, 181_280),
    ]
    multipolygon = [[shell, hole], [[(-50, -50), (10, 10), (-50, 20), (-50, -50)]]]
    rings = [
        ["(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in polygon]
        for polygon in multipolygon
    ]
    wkt = (
        "MULTIPOLYGON ("
        + ", ".join(f"({', '.join(polygon)})" for polygon in rings)
        + ")"
    )
    expected = [
        row.cell
        for row in odd.cell_rows
        if shapes.intersects_box(multipolygon, square(*row.cell[1:], 10))
    ]
    result_df = rows_in_polygon(read_table(spark, odd.folder, "grid_cells"), wkt)
    assert_rows(result_df.select("year", "easting", "northing"), expected)
