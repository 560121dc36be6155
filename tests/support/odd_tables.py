"""A small set of input tables in which most rows are edge cases.

All data is synthetic, and the malformed JSON, WKB and TIFF content is corrupted on purpose.
"""

import math
from datetime import UTC, datetime, timedelta
from itertools import count, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.sources.tables import SCHEMAS
from tests.support import geodesy, tiff_files
from tests.support.geodesy import corners, grid_ref
from tests.support.shapes import box_wkb, close_ring, encode

LONDON = (532_320, 181_310)
FOUR_SQUARES_CORNER = (500_000, 200_000)
WALES = (280_000, 250_000)
ORIGIN, FAR_CORNER = (0, 0), (700_000, 1_300_000)
CLASSES = ("arable", "urban", "water", "woodland")


def timestamp_at_day(day_offset):
    return datetime(2026, 2, 25, tzinfo=UTC) + timedelta(days=float(day_offset))


def make_cell_row(year, easting, northing, bands, written_at=timestamp_at_day(0)):
    """Build a row of the ``grid_cells`` table."""
    grid_refs = {
        "bng_ref": grid_ref(easting, northing),
        "chunk_ref": grid_ref(easting, northing, 1),
    }
    band_values = {
        f"a{band:02d}": int(value)
        for band, value in enumerate(np.broadcast_to(bands, 64))
    }
    return {
        "year": year,
        "easting": easting,
        "northing": northing,
        "written_at": written_at,
        **grid_refs,
        **band_values,
    }


def as_table(name, rows):
    """Build an Arrow table from dict rows using the named input table's schema. Missing values become null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(folder, **tables):
    """Write every input table to a folder as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(as_table(name, tables.get(name, [])), f"{folder}/{name}.parquet")
    return str(folder)


def make_image(place, srid, size, rng, pixel=(10, 10), turn=0.0):
    """Build a random raster centred on a BNG point, with a nodata stripe, a partial-nodata pixel and an all-zero pixel."""
    pixels = rng.integers(-127, 128, (64, *size), dtype=np.int8)
    pixels[:, size[0] // 2, 1:] = -128
    pixels[5:9, 1, 1], pixels[:, 2, 2] = -128, 0
    x, y = geodesy.transform(*place, 27700, srid)
    cos, sin = math.cos(turn), math.sin(turn)
    a = pixel[0] * cos
    b = -pixel[1] * sin
    d = pixel[0] * sin
    e = pixel[1] * cos
    c = x - (a * size[1] + b * size[0]) / 2
    f = y - (d * size[1] + e * size[0]) / 2
    return tiff_files.Image(pixels, (a, b, round(c, -1), d, e, round(f, -1)), srid)


class RasterTablesBuilder:
    """Collects rows for the ``tile_index``, ``tile_headers`` and ``raster_blocks`` tables."""

    def __init__(self):
        self.index, self.headers, self.blocks = [], [], []

    def as_dict(self):
        return {
            "tile_index": self.index,
            "tile_headers": self.headers,
            "raster_blocks": self.blocks,
        }

    def deliver(
        self, key, block_row, block_col, pixels, fetched_at=timestamp_at_day(0)
    ):
        block_key = {"object_key": key, "block_row": block_row, "block_col": block_col}
        self.blocks.append({**block_key, "pixels": pixels, "fetched_at": fetched_at})

    def hold(self, key, image, block_size=8, **overrides):
        """Add a header and one ``raster_blocks`` row for each block of the image."""
        _, height, width = image.pixels.shape
        dimensions = {"width": width, "height": height, "block_size": block_size}
        georeference = {
            "crs": f"EPSG:{image.epsg}",
            "affine": dict(zip("abcdef", image.affine)),
        }
        self.headers.append(
            {"object_key": key, **dimensions, **georeference, **overrides}
        )
        padded = np.pad(
            image.pixels,
            ((0, 0), (0, -height % block_size), (0, -width % block_size)),
            constant_values=9,
        )
        for top, left in product(
            range(0, height, block_size), range(0, width, block_size)
        ):
            block = padded[:, top : top + block_size, left : left + block_size]
            self.deliver(key, top // block_size, left // block_size, block.tobytes())

    def enter(self, key, image, year, **overrides):
        """Add a catalogue entry."""
        (a, b, c, d, e, f), (_, height, width) = image.affine, image.pixels.shape
        outline = [
            (a * col + b * row + c, d * col + e * row + f)
            for col, row in corners(0, 0, width, height)
        ]
        ring = [geodesy.transform(*point, image.epsg, 4326) for point in outline]
        entry = {
            "entry_id": len(self.index) - 3,
            "year": year,
            "path": f"s3://made-up/{key}",
            "proj_epsg": image.epsg,
            "geometry_wkb": encode(
                [[close_ring(ring)]],
                "<>"[len(self.index) % 2],
                multi=len(self.index) % 3 == 0,
            ),
            "bbox": dict(zip(("xmin", "ymin", "xmax", "ymax"), geodesy.envelope(ring))),
            "published_at": timestamp_at_day(len(self.index) % 5 * 0.4),
        }
        self.index.append(entry | overrides)

    def add(self, key, image, year, block_size=8):
        self.hold(key, image, block_size)
        self.enter(key, image, year)


def _add_edge_case_entries(builder, image):
    no_epsg = {"proj_epsg": None}
    polygon_with_hole = [
        close_ring(corners(-3.0, 52.0, -2.0, 52.6)),
        close_ring(corners(-2.8, 52.1, -2.2, 52.5)),
    ]
    footprints = [
        encode([polygon_with_hole]),
        encode([[close_ring([(-4.0, 55.0), (-3.0, 55.6), (-3.0, 55.59)])]]),
        encode([[close_ring([(-12.0, 61.0), (-9.0, 64.0), (-12.0, 64.0)])]]),
        box_wkb(-10.0, 61.4, -9.3, 62.0),
        box_wkb(100.0, -20.0, 101.0, -19.0),
        box_wkb(0, 51, 1, 52)[:40],
        box_wkb(0, 51, 1, 52) + b"\0",
        box_wkb(0, 51, math.inf, 52),
        encode([[corners(0, 51, 1, 52)]]),
        encode([]),
        None,
    ]
    properties = ['{"proj:epsg": 32630}', '{"proj:epsg": "32630"}']
    properties += ['{"proj:epsg": 32630, "cut', '{"proj:epsg": 32630} x']
    properties += [
        '{"proj:epsg": 32630.5}',
        '{"deep": {"proj:epsg": 32630}}',
        '[{"proj:epsg": 32630}]',
        "",
        "null",
    ]
    variants = [
        {"path": "s3://another-bucket/london/b"},
        {
            "path": "",
            "assets": [
                None,
                {"name": "preview", "href": ""},
                {"name": "data", "href": "london/b"},
            ],
        },
        {"path": None, "assets": []},
        {"path": "s3://bucket-alone"},
        {"path": "S3://made-up/london/b"},
        {"proj_epsg": 0, "crs": "epsg:32630", "epsg": 4326, "bbox": None},
        {"proj_epsg": None, "crs": "", "epsg": 32631},
        {"year": None},
        {"year": 2016},
        {"year": 2025, "datetime": datetime(2019, 12, 31, 23, 59, 59, tzinfo=UTC)},
        *({**no_epsg, "properties": text} for text in properties),
        *(
            {"geometry_wkb": footprint, "bbox": None, "path": "not/held"}
            for footprint in footprints
        ),
    ]
    for overrides in variants:
        builder.enter("london/b", image, **{"year": 2025, **overrides})


def _make_raster_tables(rng):
    builder = RasterTablesBuilder()
    london = make_image(LONDON, 32630, (21, 19), rng)
    builder.add("london/b", london, 2025)
    builder.add(
        "london/c",
        london._replace(pixels=np.where(london.pixels > 100, 100, london.pixels | 1)),
        2025,
        16,
    )
    builder.add(
        "london/a",
        make_image((LONDON[0] + 90, LONDON[1]), 32631, (14, 14), rng, (10, -10)),
        2025,
        5,
    )
    builder.add("london/é", make_image((530_000, 180_000), 32630, (12, 12), rng), 2024)
    builder.add(
        "edge/turned",
        make_image((550_000, 190_000), 32631, (13, 17), rng, turn=0.6),
        2024,
    )
    builder.add(
        "edge/coarse",
        make_image(FOUR_SQUARES_CORNER, 32630, (6, 7), rng, (30, -30)),
        2020,
        4,
    )
    builder.add(
        "edge/fine",
        make_image(FOUR_SQUARES_CORNER, 32630, (75, 90), rng, (3, 3)),
        2020,
        70,
    )
    builder.add("edge/origin", make_image(ORIGIN, 32629, (12, 12), rng), 2017)
    builder.add("edge/far", make_image(FAR_CORNER, 32631, (12, 12), rng), 2017)
    builder.add("wales", make_image(WALES, 32630, (12, 12), rng), 2025)
    sparse = make_image((400_300, 500_300), 32630, (8, 8), rng)
    builder.hold("sparse", sparse, width=100_000, height=100_000, crs="epsg:32630")
    builder.enter("sparse", sparse, 2021)
    builder.add(
        "blank", sparse._replace(pixels=np.full_like(sparse.pixels, -128)), 2022
    )
    builder.add("undelivered", sparse, 2023)
    builder.blocks.pop()
    builder.hold("unlisted", make_image(LONDON, 32630, (5, 5), rng))
    builder.hold("no crs", sparse, crs=None)
    builder.enter("no crs", sparse, 2021)
    _add_edge_case_entries(builder, london)

    def make_random_block():
        return rng.integers(-127, 128, 64 * 8 * 8, dtype=np.int8).tobytes()

    builder.deliver("london/b", 0, 0, make_random_block(), timestamp_at_day(1))
    builder.deliver("london/b", 0, 1, make_random_block(), timestamp_at_day(-1))
    builder.deliver("london/a", 1, 0, b"\x80" * 64 * 5 * 5, timestamp_at_day(2))
    builder.deliver("wales", 0, 0, b"\x80" * 64 * 8 * 8, timestamp_at_day(2))
    for day_offset, pixels in enumerate(
        [make_random_block()[:-1], make_random_block() + b"\0", b"", None], start=3
    ):
        builder.deliver("london/b", 1, 1, pixels, timestamp_at_day(day_offset))
    for position in [(-1, 0), (0, 3), (2**31 - 1, 0)]:
        builder.deliver("london/b", *position, make_random_block())
    builder.deliver("orphan", 0, 0, make_random_block())
    return builder.as_dict()


def _make_tile_files(rng):
    def make_tile_image(srid=32630, **image_options):
        centre = (
            FOUR_SQUARES_CORNER[0] + 30 * int(rng.integers(4)),
            FOUR_SQUARES_CORNER[1],
        )
        return make_image(centre, srid, (18, 21), rng, **image_options)

    valid_tiff = tiff_files.write(make_tile_image())
    contents = [
        valid_tiff,
        tiff_files.write(make_tile_image(32631), ">", by_band=True),
        tiff_files.write(
            make_tile_image(pixel=(10, -10)), deflate=False, tie_point=True
        ),
        tiff_files.write(
            make_tile_image(turn=1.0), ">", by_band=True, deflate=False, tile=(16, 32)
        ),
        tiff_files.write(make_tile_image(), tags={34735: None}),
        tiff_files.write(make_tile_image(), tags={317: ("H", [2])}),
        tiff_files.write(make_tile_image(), tags={339: ("H", [1] * 64)}),
        tiff_files.write(make_tile_image()._replace(epsg=27700)),
        valid_tiff[: len(valid_tiff) // 2],
        valid_tiff[:20_000] + bytes(100) + valid_tiff[20_100:],
        b"<html>Not found</html>",
        b"",
        None,
    ]
    files = [
        {"object_key": f"../odd name/{i}.tif", "year": 2024, "content": data}
        for i, data in enumerate(contents)
    ]
    files.append({"object_key": "", "year": 2025, "content": valid_tiff})
    files.append({"object_key": "_undated", "content": valid_tiff})
    files.append(
        {
            "object_key": "far away",
            "year": 2024,
            "content": tiff_files.write(make_tile_image()._replace(epsg=32660)),
        }
    )
    return [{**file, "modified_at": timestamp_at_day(0)} for file in files]


def _make_archive(rng):
    """Build London archive files and their index. A two-chunk strip has a corrupt tile well inside the western chunk."""
    builder = RasterTablesBuilder()
    strip = make_image((530_000, 181_000), 32630, (5, 400), rng)
    patch = make_image(LONDON, 32631, (18, 21), rng)
    valid_tiff = tiff_files.write(strip)
    files = {
        "a/spoilt strip": (strip, valid_tiff[:100] + bytes(50) + valid_tiff[150:]),
        "b/strip": (
            strip,
            tiff_files.write(
                strip._replace(pixels=strip.pixels[::-1]), ">", by_band=True, big=True
            ),
        ),
        "../patch": (patch, tiff_files.write(patch, deflate=False)),
        "cut": (patch, tiff_files.write(patch)[:-20]),
        "error page": (patch, b"<html>Not found</html>"),
        "null": (patch, None),
    }
    for key, (image, _) in files.items():
        builder.enter(key, image, 2025)
    builder.enter("lost", patch, 2025)
    builder.enter("../patch", patch, 2024, proj_epsg=None, crs="epsg:32631")
    builder.enter("../patch", patch, 2024, proj_epsg=32630)
    builder.enter("../patch", patch, 2023, proj_epsg=32630)
    builder.enter("../patch", make_image(WALES, 32631, (9, 9), rng), 2022)
    builder.enter("../patch", patch, None)
    builder.enter("b/strip", strip, 2024, path="s3://another-bucket/b/strip")
    contents = {key: content for key, (_, content) in files.items()} | {
        "unlisted": valid_tiff
    }
    rows = [
        {
            "object_key": key,
            "year": 2017,
            "content": data,
            "modified_at": timestamp_at_day(0),
        }
        for key, data in contents.items()
    ]
    return {"archive_index": builder.index + builder.index[::3], "archive_files": rows}


def _get_land_class(year, easting, northing):
    """Return a cell's land cover class index, assigned per 5 by 4 cell parcel. Some parcels change in 2021 or 2025."""
    parcel = (easting + 20) // 50 * 7 + (northing + 20) // 40 * 2
    return (
        parcel + (year >= 2021 and parcel % 3 == 0) + (year >= 2025 and parcel % 5 < 2)
    ) % len(CLASSES)


def _make_grid_cells(rng, class_centroids):
    rows = []
    for (centre_x, centre_y), dx, dy in product(
        (LONDON, FOUR_SQUARES_CORNER, ORIGIN, FAR_CORNER), range(-7, 7), range(-6, 6)
    ):
        easting = centre_x + 10 * dx
        northing = centre_y + 10 * dy
        for year in (2017, 2018, 2020, 2021, 2024, 2025):
            in_hole = year == 2020 and -2 <= dx <= 1 and -1 <= dy <= 0
            if (
                not (0 <= easting < 700_000 and 0 <= northing < 1_300_000)
                or in_hole
                or rng.random() < 0.04
            ):
                continue
            vector = class_centroids[
                _get_land_class(year, easting, northing)
            ] + rng.normal(0, 0.02, 64) * (dx % 5 > 0)
            bands = np.clip(
                np.round(np.sign(vector) * 127.5 * np.sqrt(np.abs(vector))), -127, 127
            )
            partial_nodata = np.where(np.arange(64) % 9, bands, -128)
            histories = [
                [bands, -bands, bands],
                [bands, partial_nodata],
                [partial_nodata, bands],
                [0],
                [127],
                [bands, bands, -bands],
            ]
            history = (
                histories[rng.integers(len(histories))]
                if rng.random() < 0.06
                else [bands]
            )
            for commit_day, values in zip(count(rng.integers(3) / 50, 2), history):
                rows.append(
                    make_cell_row(
                        year, easting, northing, values, timestamp_at_day(commit_day)
                    )
                )
    return rows


def _make_study_areas(rng):
    def make_polygon(origin, *rings):
        return [
            close_ring([(origin[0] + x, origin[1] + y) for x, y in ring])
            for ring in rings
        ]

    def make_star_ring(max_radius, num_vertices):
        angles = np.linspace(0, 2 * np.pi, num_vertices, endpoint=False)
        radii = max_radius * rng.uniform(0.5, 1, num_vertices)
        return list(zip(radii * np.cos(angles), radii * np.sin(angles)))

    bng_shapes = [
        [make_polygon(LONDON, corners(-50, -40, 50, 40), corners(-25, -25, 25, 15))],
        [make_polygon(LONDON, corners(2, 2, 4, 4)[::-1])],
        [make_polygon(LONDON, [(-25, -25), (35, 35), (-25, 35)])],
        [make_polygon(LONDON, [(-25, -25), (35, 35), (-25, 35)])],
        [
            make_polygon(LONDON, make_star_ring(30, 7)),
            make_polygon(
                FOUR_SQUARES_CORNER, make_star_ring(60, 9), make_star_ring(20, 5)
            ),
        ],
        [make_polygon(FOUR_SQUARES_CORNER, [(-900, -601), (900, 600), (900, 601)])],
        [make_polygon(ORIGIN, corners(-30, -30, 0, 0))],
        [make_polygon(FAR_CORNER, make_star_ring(50, 6))],
        [make_polygon((516_000, 190_000), make_star_ring(30_000, 400))],
        [make_polygon((-5000, -5000), corners(0, 0, 10, 10))],
        *(
            [
                make_polygon(
                    np.add(centre, rng.uniform(-60, 60, 2)), make_star_ring(25, 6)
                )
            ]
            for centre in (LONDON, FOUR_SQUARES_CORNER) * 8
        ),
    ]
    areas = [
        (27700, encode(shape, "<>"[i % 2], multi=i % 3 == 0))
        for i, shape in enumerate(bng_shapes)
    ]
    for srid in (4326, 32630, 32631):
        reprojected = [
            [
                [geodesy.transform(*point, 27700, srid) for point in ring]
                for ring in polygon
            ]
            for polygon in bng_shapes[4]
        ]
        areas.append((srid, encode(reprojected, ">")))
    valid_wkb = areas[0][1]
    point = bytes.fromhex("0101000000") + bytes(16)
    areas += [(None, valid_wkb), (3857, valid_wkb), (32661, None)]
    areas += [
        (27700, invalid_wkb)
        for invalid_wkb in (valid_wkb[:-3], point, encode([[]]), b"", None)
    ]
    kinds = ("parcel", "Parcel", None)
    return [
        {
            "area_id": i - 1,
            "name": f"area {i}",
            "kind": kinds[i % 3],
            "srid": srid,
            "geometry_wkb": wkb,
        }
        for i, (srid, wkb) in enumerate(areas)
    ]


def _make_survey_points(rng):
    points = []
    for i in range(420):
        x, y = np.add((LONDON, FOUR_SQUARES_CORNER)[i % 2], rng.uniform(-75, 75, 2))
        year, srid = (
            int(rng.choice([2016, 2018, 2019, 2021, 2024, 2025, 2025])),
            (27700, 4326, 32630)[i % 3],
        )
        if i % 21 == 0:
            x, y = LONDON
        class_index = _get_land_class(year, int(x), int(y)) if i % 10 else i % 4
        x, y = geodesy.transform(x, y, 27700, srid)
        label = [CLASSES[class_index], f" {CLASSES[class_index].title()} ", "  ", None][
            rng.choice(4, p=[0.7, 0.2, 0.05, 0.05])
        ]
        height = [5 * class_index + rng.normal(), math.nan, math.inf, None][
            rng.choice(4, p=[0.85, 0.05, 0.05, 0.05])
        ]
        observed_at = datetime(year, 12, 31, 23, i % 60, tzinfo=UTC) if i % 40 else None
        observation = {
            "observed_at": observed_at,
            "land_cover": label,
            "canopy_height": height,
        }
        points.append({"x": x, "y": y, "srid": srid, **observation})
    edge_case_coords = [
        (0.0, 0.0, 27700),
        (-0.5, 5.0, 27700),
        (699_999.99, 1_299_999.99, 27700),
        (700_000.0, 5.0, 27700),
    ]
    edge_case_coords += [
        (math.nan, 5.0, 27700),
        (5.0, None, 27700),
        (1e300, math.inf, 32630),
    ]
    edge_case_coords += [(51.5, -0.1, 4326), (0.0, 0.0, 4326)]
    edge_case_coords += [
        (532_320.0, 181_310.0, srid) for srid in (None, 4326, 3857, 32630)
    ]
    points += [
        points[1] | {"x": x, "y": y, "srid": srid} for x, y, srid in edge_case_coords
    ]
    return [{"point_id": i, **point} for i, point in enumerate(points)]


def _make_ref_lookups():
    valid_refs = [
        "TQ",
        "tq 38",
        "TQ3281",
        " T Q 323 813 ",
        "TQ32328131",
        "TQ3232981319",
        "SV00",
        "JM99999999",
        "NN",
        "SU99",
    ]
    invalid_refs = [
        "TQ3",
        "TI38",
        "AA00",
        "TQ38NE",
        "TQ\t38",
        "TQ38\n",
        "TQ٣٨",
        "ſV00",
        "TQ" + "12" * 6,
        "T",
        "",
        None,
    ]
    lookups = product(valid_refs + invalid_refs, (None, 2020, 2019))
    return [
        {
            "lookup_id": i,
            "grid_ref": ref,
            "year": year,
            "requested_at": timestamp_at_day(0),
        }
        for i, (ref, year) in enumerate(lookups)
    ]


def _make_run_requests():
    defaults = {
        "bounds": "520830,170402,542137,187507",
        "years": "2024,2025",
        "submitted_at": timestamp_at_day(0),
    }
    bounds = [
        "530000,180000,540000,190000",
        " ,-5000, +20 ,15000,20001,, ",
        "690000,1290000,999999999,999999999",
    ]
    bounds += ["250000,190000,510000,260000", "700000,0,710000,10", "-9,-9,0,9"]
    bounds += ["1,2,3", "1,2,3,4,5", "5,5,5,9", "9,9,1,1"]
    bounds += ["1.5,2,3,4", "1,,2,3,4", "1,2,3,1234567890", "1,2,3,4\n", "", None]
    variants = [
        *({"bounds": text, "years": "2017,2020,2025"} for text in bounds),
        *(
            {"years": text}
            for text in [
                "2025, 2017,2025,",
                "-1,99999",
                "2020-2024",
                "２025",
                ",",
                "\t2025",
                None,
            ]
        ),
        *(
            {"chunk_size": chunk_size}
            for chunk_size in [1000, 3000, 100_000, 2_000_000_000, 1500, 0, -1000]
        ),
        *({"resampling": method} for method in ["bilinear", "cubic", "Cubic", ""]),
    ]
    return [
        {"request_id": i, **defaults, **overrides}
        for i, overrides in enumerate(variants)
    ]


def _make_probe_vectors(rng, class_centroids):
    valid_vectors = [*class_centroids, class_centroids[0] * 1000, rng.normal(0, 1, 64)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [0.0] * 64,
        [math.nan] * 64,
        [math.inf] + [1.0] * 63,
        [None] + [1.0] * 63,
    ]
    return [
        {"probe_id": i, "embedding": values}
        for i, values in enumerate([*map(list, valid_vectors), *invalid_vectors])
    ]


def build(folder):
    """Write the tables to a folder in random row order, adding duplicate rows to the tables that allow them."""
    rng = np.random.default_rng(7)
    class_centroids = rng.normal(0, 1 / 8, (len(CLASSES), 64))
    tables_to_duplicate = {
        **_make_raster_tables(rng),
        "grid_cells": _make_grid_cells(rng, class_centroids),
        "survey_points": _make_survey_points(rng),
        "ref_lookups": _make_ref_lookups(),
    }
    tables = {
        **{name: rows + rows[::7] for name, rows in tables_to_duplicate.items()},
        "tile_files": _make_tile_files(rng),
        "study_areas": _make_study_areas(rng),
        "run_requests": _make_run_requests(),
        "probe_vectors": _make_probe_vectors(rng, class_centroids),
        "tile_headers": tables_to_duplicate["tile_headers"],
        **_make_archive(np.random.default_rng(8)),
    }
    return write_tables(
        folder, **{name: list(rng.permutation(rows)) for name, rows in tables.items()}
    )


def make_input_df(spark, name, rows):
    """Build a DataFrame from dict rows using the named input table's schema."""
    return spark.createDataFrame(as_table(name, rows))
