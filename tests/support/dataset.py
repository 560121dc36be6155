"""Load a folder of input tables into plain Python, with loop-based reference implementations of shared job logic."""

import json
import math
import re
from collections import defaultdict
from functools import cache, cached_property
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from tests.support import geodesy, shapes

YEARS = range(2017, 2026)
EXTENT = (0, 0, 700_000, 1_300_000)


def dequantise_bands(bands):
    return np.sign(bands) * (np.asarray(bands) / 127.5) ** 2


def cosine(a, b):
    return float(a @ b / math.sqrt((a @ a) * (b @ b)))


def group_by_key(pairs):
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def square(x, y, side):
    return x, y, x + side, y + side


def intersecting_squares(bbox, side):
    """Return the lower-left corners of the grid squares in the extent that overlap a bounding box with non-zero area."""
    minx = max(bbox[0], 0)
    miny = max(bbox[1], 0)
    maxx = min(bbox[2], EXTENT[2])
    maxy = min(bbox[3], EXTENT[3])
    if minx >= maxx or miny >= maxy:
        return []
    axes = (
        range(int(low // side) * side, math.ceil(high), side)
        for low, high in ((minx, maxx), (miny, maxy))
    )
    return list(product(*axes))


@cache
def chunk_envelopes():
    return {
        chunk: geodesy.transformed_envelope(square(*chunk, 10_000), 4326)
        for chunk in intersecting_squares(EXTENT, 10_000)
    }


def utm_srid(crs):
    srid_by_crs = {f"EPSG:{srid}": srid for srid in range(32601, 32661)}
    return srid_by_crs.get((crs or "").upper())


class Raster:
    """A raster header and its valid ``pixels``, keyed by (row, column)."""

    def __init__(self, key, srid, width, height, affine, block_size=None):
        self.key = key
        self.srid = srid
        self.width = width
        self.height = height
        self.block_size = block_size
        self.matrix = np.array([affine[:3], affine[3:], [0, 0, 1]])
        self.pixels = {}

    def paint(self, values, row_offset=0, col_offset=0):
        """Add the valid pixels of a (band, row, column) array at the given offset."""
        for row, col in zip(*np.nonzero(values.max(axis=0) > -128)):
            if row_offset + row < self.height and col_offset + col < self.width:
                self.pixels[row_offset + int(row), col_offset + int(col)] = values[
                    :, row, col
                ].astype(int)

    def position(self, x, y):
        """Return the fractional (column, row) of a point given in the raster's CRS."""
        return tuple(np.linalg.solve(self.matrix, [x, y, 1])[:2])

    def window(self, bbox):
        """Return the column and row ranges that cover a bounding box given in the raster's CRS."""
        left, top, right, bottom = geodesy.envelope(
            self.position(*corner) for corner in geodesy.corners(*bbox)
        )
        cols = range(max(math.floor(left), 0), min(math.ceil(right), self.width))
        return cols, range(max(math.floor(top), 0), min(math.ceil(bottom), self.height))

    @cached_property
    def cells(self):
        """Map each cell whose centre lies on a valid pixel to the fractional (column, row) of that centre."""
        candidate_cells = set()
        for row, col in {(row // 8 * 8, col // 8 * 8) for row, col in self.pixels}:
            outline = [
                (self.matrix @ [*corner, 1])[:2]
                for corner in geodesy.corners(*square(col, row, 8))
            ]
            bbox = geodesy.envelope(
                geodesy.transform(*point, self.srid, 27700) for point in outline
            )
            candidate_cells.update(
                intersecting_squares(bbox, 10) if math.isfinite(sum(bbox)) else []
            )
        centres = {
            (x, y): self.position(*geodesy.transform(x + 5, y + 5, 27700, self.srid))
            for x, y in candidate_cells
        }
        return {
            cell: (col, row)
            for cell, (col, row) in centres.items()
            if (row // 1, col // 1) in self.pixels
        }

    def nearest(self, cell):
        col, row = self.cells[cell]
        return self.pixels[row // 1, col // 1]


def _parse_epsg_property(properties):
    try:
        epsg = json.loads(properties)["proj:epsg"]
    except (TypeError, ValueError, KeyError):
        return None
    return epsg if type(epsg) is int else None


def _parse_integers(text):
    tokens = (text or "").strip(" ").strip(",").split(",")
    return (
        list(map(int, tokens))
        if all(re.fullmatch(" *[+-]?[0-9]{1,9} *", token) for token in tokens)
        else []
    )


class Dataset:
    """Input tables and the reference results derived from them. Cells are keyed by (year, easting, northing)."""

    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, table, *key_columns):
        """Read a table's rows, deduplicating on ``key_columns`` if given."""
        rows = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        if key_columns:
            rows = {
                tuple(row[name] for name in key_columns): row for row in rows
            }.values()
        return [SimpleNamespace(**row) for row in rows]

    @cached_property
    def headers(self):
        return {header.object_key: header for header in self.rows("tile_headers")}

    @cached_property
    def deliveries(self):
        deliveries = self.rows(
            "raster_blocks", "object_key", "block_row", "block_col", "fetched_at"
        )
        for delivery in deliveries:
            header = self.headers.get(delivery.object_key)
            if not header:
                delivery.problem = "no_header"
                continue
            delivery.top, delivery.left = (
                delivery.block_row * header.block_size,
                delivery.block_col * header.block_size,
            )
            if not (
                0 <= delivery.top < header.height and 0 <= delivery.left < header.width
            ):
                delivery.problem = "outside"
            else:
                delivery.problem = (
                    None
                    if len(delivery.pixels or b"") == 64 * header.block_size**2
                    else "bad_length"
                )
        return deliveries

    @cached_property
    def current_blocks(self):
        oldest_first = sorted(self.deliveries, key=lambda delivery: delivery.fetched_at)
        return {
            (block.object_key, block.block_row, block.block_col): block
            for block in oldest_first
            if not block.problem
        }

    @cached_property
    def rasters(self):
        rasters = {
            key: Raster(
                key,
                utm_srid(header.crs),
                header.width,
                header.height,
                list(header.affine.values()),
                header.block_size,
            )
            for key, header in self.headers.items()
        }
        for block in self.current_blocks.values():
            raster = rasters[block.object_key]
            raster.paint(
                np.frombuffer(block.pixels, np.int8).reshape(64, raster.block_size, -1),
                block.top,
                block.left,
            )
        return rasters

    @cached_property
    def entries(self):
        entries = self.rows("tile_index", "entry_id")
        for entry in entries:
            hrefs = [asset and asset["href"] for asset in entry.assets or []]
            entry.path = next(filter(None, [entry.path, *hrefs]), None)
            entry.key = (
                entry.path[5:].partition("/")[2]
                if (entry.path or "").startswith("s3://")
                else entry.path
            )
            crs = (
                entry.proj_epsg
                or entry.crs
                or entry.epsg
                or _parse_epsg_property(entry.properties)
                or None
            )
            entry.crs = f"EPSG:{crs}" if isinstance(crs, int) else crs
            entry.year = entry.datetime.year if entry.datetime else entry.year
            entry.footprint = shapes.decode(entry.geometry_wkb)
            missing_fields = [
                name
                for name in ("path", "crs", "year", "footprint")
                if getattr(entry, name) is None
            ]
            entry.problem = f"no_{missing_fields[0]}" if missing_fields else None
            entry.chunks = (
                [] if missing_fields else self._chunks_meeting(entry.footprint)
            )
            raster = self.rasters.get(entry.key)
            entry.stored = bool(
                not missing_fields
                and raster
                and raster.srid
                and raster.srid == utm_srid(entry.crs)
            )
        return entries

    @staticmethod
    def _chunks_meeting(footprint):
        footprint_bbox = geodesy.envelope(shapes.vertices(footprint))
        chunk_bboxes = chunk_envelopes().items()
        return [
            chunk
            for chunk, bbox in chunk_bboxes
            if shapes.boxes_intersect(footprint_bbox, bbox)
            and shapes.intersects_box(footprint, bbox)
        ]

    @cached_property
    def offers(self):
        """Map each cell to the rasters that have a valid pixel for it, keyed by path in ascending order."""
        rasters_by_cell = defaultdict(dict)
        stored_entries = [
            entry
            for entry in self.entries
            if entry.stored and entry.year in YEARS and entry.chunks
        ]
        for entry in sorted(stored_entries, key=lambda entry: entry.path):
            raster = self.rasters[entry.key]
            for x, y in raster.cells:
                if (x - x % 10_000, y - y % 10_000) in entry.chunks:
                    rasters_by_cell[entry.year, x, y][entry.path] = raster
        return dict(rasters_by_cell)

    @cached_property
    def regridded(self):
        """Map each cell to its band values after nearest-neighbour regridding."""
        return {
            cell: candidates[min(candidates)].nearest(cell[1:])
            for cell, candidates in self.offers.items()
        }

    @cached_property
    def cell_rows(self):
        rows = self.rows("grid_cells")
        for row in rows:
            row.cell = row.year, row.easting, row.northing
            row.bands = np.array([getattr(row, f"a{band:02d}") for band in range(64)])
        return rows

    @cached_property
    def current(self):
        return {
            row.cell: row.bands
            for row in sorted(self.cell_rows, key=lambda row: row.written_at)
        }

    @cached_property
    def vectors(self):
        return {
            cell: dequantise_bands(bands)
            for cell, bands in self.current.items()
            if bands.min() > -128 and bands.any()
        }

    @cached_property
    def points(self):
        """Return survey points with their grid ``position``, ``cell`` and ``label``, each None if unavailable."""
        points = self.rows("survey_points", "point_id")
        for point in points:
            point.position = point.cell = None
            point.label = (point.land_cover or "").strip(" ").lower() or None
            if (
                geodesy.is_supported_srid(point.srid)
                and None not in (point.x, point.y)
                and math.isfinite(point.x + point.y)
            ):
                x, y = geodesy.transform(point.x, point.y, point.srid, 27700)
                if 0 <= x < EXTENT[2] and 0 <= y < EXTENT[3]:
                    point.position = x, y
                    point.cell = (
                        point.observed_at and point.observed_at.year,
                        int(x) // 10 * 10,
                        int(y) // 10 * 10,
                    )
        return points

    @cached_property
    def matched_points(self):
        return [point for point in self.points if point.cell in self.vectors]

    @cached_property
    def areas(self):
        areas = self.rows("study_areas")
        for area in areas:
            area.shape = shapes.decode(area.geometry_wkb)
        return areas

    @cached_property
    def grid_areas(self):
        """Return BNG areas with the origins of loaded cells that intersect them (``touched``) or are ``centred`` in them."""
        cell_origins = {cell[1:] for cell in self.current}
        areas = [area for area in self.areas if area.srid == 27700 and area.shape]
        for area in areas:
            area_bbox = geodesy.envelope(shapes.vertices(area.shape))
            candidates = [
                origin
                for origin in cell_origins
                if shapes.boxes_intersect(area_bbox, square(*origin, 10))
            ]
            area.touched = [
                origin
                for origin in candidates
                if shapes.intersects_box(area.shape, square(*origin, 10))
            ]
            area.centred = {
                (x, y)
                for x, y in area.touched
                if shapes.holds(area.shape, (x + 5, y + 5))
            }
        return areas

    @cached_property
    def accepted_requests(self):
        accepted = []
        for request in self.rows("run_requests"):
            bbox = _parse_integers(request.bounds)
            years = set(_parse_integers(request.years))
            chunk_size = 10_000 if request.chunk_size is None else request.chunk_size
            if (
                years
                and chunk_size > 0
                and chunk_size % 1000 == 0
                and len(bbox) == 4
                and bbox[0] < bbox[2]
                and bbox[1] < bbox[3]
            ):
                accepted.append(
                    SimpleNamespace(
                        request_id=request.request_id,
                        box=bbox,
                        years=years,
                        side=chunk_size,
                    )
                )
        return accepted
