"""Tests for GeoTIFF files and STAC catalogues."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from gridloom.operators.catalogue import normalise
from gridloom.sources.stac import as_tile_index
from tests.support.compare import assert_rows
from tests.support.odd_tables import LONDON, make_image

IMAGE = make_image(LONDON, 32630, (18, 21), np.random.default_rng(0))


def test_accepts_stac_assets_and_properties_as_map_columns(spark):
    assets = {"preview": {"title": "none"}, "data": {"href": "s3://made-up/a.tif"}}
    items_df = spark.createDataFrame(
        [{"year": 2024, "assets": assets, "properties": {"proj:epsg": 32630}}]
    )
    entries_df = normalise(as_tile_index(items_df)).select(
        "object_key", "crs", "year", "problem"
    )
    assert_rows(entries_df, [("a.tif", "EPSG:32630", 2024, "no_footprint")])
