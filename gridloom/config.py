"""Configuration for a regridding run, validated before any Spark work starts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from numbers import Integral
from typing import NamedTuple

from gridloom.constants import (
    CHUNK_M,
    DEFAULT_RESAMPLING,
    EXTENT_EAST,
    EXTENT_NORTH,
    RESAMPLING_RADIUS,
)

# Matches one item of a comma-separated job parameter. Valid as both a Python and a Java regex.
INTEGER_ITEM_PATTERN = " *[+-]?[0-9]{1,9} *"
CHUNK_SIZE_STEP = 1000
WRITE_MODES = ("append", "replace")
DEFAULT_FORMAT = "parquet"
CALENDAR_YEARS = range(1, 9999)


class Bounds(NamedTuple):
    """A half-open bounding box in national grid metres. Only the west and south edges are inclusive."""

    minx: int
    miny: int
    maxx: int
    maxy: int

    def snapped(self, size: int) -> Bounds:
        """Snap the bounds outward to multiples of ``size`` and clip them to the grid extent.

        Returns empty bounds if the box shares no area with the extent.
        """
        minx, miny, maxx, maxy = self._clipped()
        if minx >= maxx or miny >= maxy:
            return Bounds(0, 0, 0, 0)
        return Bounds(
            minx - minx % size,
            miny - miny % size,
            maxx + -maxx % size,
            maxy + -maxy % size,
        )._clipped()

    def _clipped(self) -> Bounds:
        return Bounds(
            max(self.minx, 0),
            max(self.miny, 0),
            min(self.maxx, EXTENT_EAST),
            min(self.maxy, EXTENT_NORTH),
        )


EXTENT = Bounds(0, 0, EXTENT_EAST, EXTENT_NORTH)

# Default regions for the built-in jobs.
LONDON = Bounds(520830, 170402, 542137, 187507)
CENTRAL_LONDON = Bounds(530000, 180000, 540000, 190000)
WALES = Bounds(153325, 157362, 381182, 400529)
WESTMINSTER = "POLYGON ((532322 176872, 532322 181313, 526975 181313, 526975 176872, 532322 176872))"


def parse_integers(text: str) -> tuple[int, ...]:
    """Parse a job parameter such as ``"2024,2025,"``. Leading and trailing spaces and commas are ignored."""
    items = text.strip(" ").strip(",").split(",")
    if not all(re.fullmatch(INTEGER_ITEM_PATTERN, item) for item in items):
        raise ValueError(f"{text!r} is not a comma-separated list of whole numbers")
    return tuple(int(item) for item in items)


@dataclass(frozen=True)
class RegridConfig:
    """Input and output settings for a regridding run.

    Attributes:
        years: Years to regrid; duplicates are ignored.
        bounds: Area of interest. Every ``chunk_size`` square that overlaps it is
            regridded in full.
        chunk_size: Side length of those squares in metres, a multiple of 1000.
        resampling: ``nearest``, ``bilinear`` or ``cubic``.
        table_name: Catalog table to write to. If unset, cells are written to ``output_path``.
        output_path: Output directory, or the location of a catalog table that does not exist yet.
        mode: ``append`` adds rows. ``replace`` overwrites the chunks and years that the run produces, so
            reruns are idempotent.
        geometry: Include each cell's polygon as WKB, with its SRID.
        coordinates: Include easting, northing and chunk_ref, all of which can be derived from bng_ref.
        table_format: Any format that the Spark session can write. An existing catalog table keeps its own.
    """

    years: tuple[int, ...]
    bounds: Bounds = EXTENT
    chunk_size: int = CHUNK_M
    resampling: str = DEFAULT_RESAMPLING
    table_name: str | None = None
    output_path: str | None = None
    mode: str = "append"
    geometry: bool = True
    coordinates: bool = True
    table_format: str = DEFAULT_FORMAT

    def __post_init__(self) -> None:
        errors = list(self._problems())
        if errors:
            raise ValueError("; ".join(errors))
        object.__setattr__(self, "years", tuple(sorted(set(self.years))))
        object.__setattr__(self, "bounds", Bounds(*self.bounds))

    def _problems(self) -> Iterator[str]:
        if not self.years or any(year not in CALENDAR_YEARS for year in self.years):
            yield f"years needs one or more calendar years, got {self.years!r}"
        if len(self.bounds) != len(Bounds._fields):
            yield f"bounds needs the four numbers minx, miny, maxx, maxy, got {self.bounds!r}"
        elif not all(isinstance(coord, Integral) for coord in self.bounds):
            yield f"bounds must be whole metres, got {self.bounds!r}"
        elif not all(low < high for low, high in zip(self.bounds[:2], self.bounds[2:])):
            yield f"bounds must have minx < maxx and miny < maxy, got {self.bounds!r}"
        if self.chunk_size < CHUNK_SIZE_STEP or self.chunk_size % CHUNK_SIZE_STEP:
            yield f"chunk_size must be one or more whole kilometres in metres, got {self.chunk_size}"
        elif self.mode == "replace" and self.chunk_size % CHUNK_M:
            yield f"replace swaps whole chunks, so chunk_size must be a multiple of {CHUNK_M}"
        if self.resampling not in RESAMPLING_RADIUS:
            yield f"resampling must be one of {', '.join(RESAMPLING_RADIUS)}, got {self.resampling!r}"
        if self.mode not in WRITE_MODES:
            yield f"mode must be one of {', '.join(WRITE_MODES)}, got {self.mode!r}"

    @property
    def region(self) -> Bounds:
        """The area that the run covers: ``bounds`` snapped to ``chunk_size``."""
        return self.bounds.snapped(self.chunk_size)
