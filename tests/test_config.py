"""Tests for run configuration defaults, validation and parsing."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridloom import EXTENT, Bounds, RegridConfig
from gridloom.config import LONDON, parse_integers
from tests.support.dataset import intersecting_squares


def test_defaults_cover_full_grid_extent():
    config = RegridConfig([2025, 2024, 2025])
    assert (config.years, config.region, config.resampling, config.mode) == (
        (2024, 2025),
        EXTENT,
        "nearest",
        "append",
    )


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"years": []}, "years"),
        ({"years": [0]}, "years"),
        ({"bounds": (0, 0, 10)}, "four numbers"),
        ({"bounds": (0, 0, 9.5, 9)}, "whole metres"),
        ({"bounds": (5, 0, 5, 9)}, "minx < maxx"),
        ({"bounds": (0, 9, 5, 1)}, "miny < maxy"),
        ({"chunk_size": 0}, "kilometres"),
        ({"chunk_size": 1500}, "kilometres"),
        ({"chunk_size": 5000, "mode": "replace"}, "whole chunks"),
        ({"resampling": "Cubic"}, "resampling"),
        ({"mode": "overwrite"}, "mode"),
    ],
)
def test_rejects_invalid_settings(settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        RegridConfig(**{"years": [2024], **settings})


def test_region_snaps_to_chunk_boundaries():
    assert RegridConfig([2024], LONDON).region == (520_000, 170_000, 550_000, 190_000)
    assert RegridConfig([2024], LONDON, chunk_size=1000).region == (
        520_000,
        170_000,
        543_000,
        188_000,
    )


@given(
    st.lists(st.integers(-50_000, 1_400_000), min_size=4, max_size=4),
    st.sampled_from([10_000, 30_000, 100_000]),
)
def test_snapping_preserves_overlapping_squares(bbox, side):
    assert intersecting_squares(
        Bounds(*bbox).snapped(side), side
    ) == intersecting_squares(bbox, side)


def test_parse_integers_ignores_surrounding_spaces_and_commas():
    assert parse_integers(" ,2024, +2025 ,-3,, ") == (2024, 2025, -3)


@pytest.mark.parametrize(
    "text", ["", ",", "1,,2", "1.5", "2020-2024", "1234567890", "２", "1\n"]
)
def test_parse_integers_rejects_malformed_input(text):
    with pytest.raises(ValueError, match="whole numbers"):
        parse_integers(text)
