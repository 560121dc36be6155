"""GeoTIFF test helpers: a writer for every supported layout and a minimal reference reader."""

import struct
import zlib
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Maps struct format codes to TIFF field types.
FIELD_TYPES = {"H": 3, "I": 4, "d": 12}


class Image(NamedTuple):
    """A georeferenced raster. ``pixels`` is an int8 array of (band, row, column); ``affine`` is (a, b, c, d, e, f)."""

    pixels: np.ndarray
    affine: tuple
    epsg: int


def write(
    image,
    byte_order="<",
    by_band=False,
    deflate=True,
    tile=(16, 16),
    tie_point=False,
    tags=None,
    big=False,
):
    """Encode an image as tiled GeoTIFF bytes, or as a Zstandard-compressed BigTIFF if ``big`` is set.

    ``tags`` overrides the default tags; a value of None removes the tag.
    """
    bands, height, width = image.pixels.shape
    padded = np.pad(
        image.pixels,
        ((0, 0), (0, -height % tile[0]), (0, -width % tile[1])),
        constant_values=77,
    )
    origins = product(range(0, height, tile[0]), range(0, width, tile[1]))
    tiles = [
        padded[:, top : top + tile[0], left : left + tile[1]] for top, left in origins
    ]
    if by_band:
        buffers = [values[band].tobytes() for band in range(bands) for values in tiles]
    else:
        buffers = [values.transpose(1, 2, 0).tobytes() for values in tiles]
    compression = 50000 if big else 8 if deflate else 1
    compress = {
        1: bytes,
        8: zlib.compress,
        50000: lambda buf: pa.compress(buf, "zstd", asbytes=True),
    }[compression]
    buffers = list(map(compress, buffers))
    byte_counts = [len(buf) for buf in buffers]

    a, b, c, d, e, f = image.affine
    tie_point_tags = {
        33550: ("d", [a, -e, 0]),
        33922: ("d", [2, 3, 0, c + 2 * a, f + 3 * e, 0]),
    }
    transform_tags = {34264: ("d", [a, b, 0, c, d, e, 0, f, 0, 0, 0, 0, 0, 0, 0, 1])}
    fields = {
        256: ("I", [width]),
        257: ("H", [height]),
        258: ("H", [8] * bands),
        259: ("H", [compression]),
        277: ("H", [bands]),
        284: ("H", [2 if by_band else 1]),
        322: ("H", [tile[1]]),
        323: ("H", [tile[0]]),
        324: ("I", np.cumsum([16 if big else 8, *byte_counts[:-1]]).tolist()),
        325: ("I", byte_counts),
        339: ("H", [2] * bands),
        34735: ("H", [1, 1, 0, 2, 1025, 0, 1, 1, 3072, 0, 1, image.epsg]),
        **(tie_point_tags if tie_point else transform_tags),
        **(tags or {}),
    }
    return _assemble_tiff(b"".join(buffers), fields, byte_order, big)


def _assemble_tiff(body, fields, byte_order, big):
    """Concatenate the header, tile data, out-of-line tag values and image file directory (IFD)."""
    count_fmt, offset_fmt, offset_size = ("Q", "Q", 8) if big else ("H", "I", 4)
    entries = []
    for tag, (code, values) in sorted(
        (tag, field) for tag, field in fields.items() if field
    ):
        data = struct.pack(f"{byte_order}{len(values)}{code}", *values)
        if len(data) > offset_size:
            body, data = body + data, struct.pack(
                byte_order + offset_fmt, 2 * offset_size + len(body)
            )
        entries.append(
            struct.pack(
                f"{byte_order}HH{offset_fmt}{offset_size}s",
                tag,
                FIELD_TYPES[code],
                len(values),
                data,
            )
        )
    version = (
        struct.pack(f"{byte_order}HHH", 43, 8, 0)
        if big
        else struct.pack(f"{byte_order}H", 42)
    )
    header = (
        (b"II" if byte_order == "<" else b"MM")
        + version
        + struct.pack(byte_order + offset_fmt, 2 * offset_size + len(body))
    )
    return (
        header
        + body
        + struct.pack(byte_order + count_fmt, len(entries))
        + b"".join(entries)
        + bytes(offset_size)
    )


def _read_tags(content, extended):
    byte_order, count_fmt, offset_fmt = {
        b"II*\0": "<HI",
        b"MM\0*": ">HI",
        b"II+\0": "<QQ",
        b"MM\0+": ">QQ",
    }[content[:4]]
    codes = {16: "Q"} | {type_id: code for code, type_id in FIELD_TYPES.items()}
    offset_size = struct.calcsize(offset_fmt)
    if offset_size == 8 and not extended:
        raise ValueError("BigTIFF")
    (ifd_offset,) = struct.unpack_from(byte_order + offset_fmt, content, offset_size)
    tags = {}
    for i in range(struct.unpack_from(byte_order + count_fmt, content, ifd_offset)[0]):
        entry_offset = (
            ifd_offset + struct.calcsize(count_fmt) + (4 + 2 * offset_size) * i
        )
        tag, field_type, count, offset = struct.unpack_from(
            f"{byte_order}HH{offset_fmt}{offset_fmt}", content, entry_offset
        )
        if field_type in codes:
            value_fmt = f"{byte_order}{count}{codes[field_type]}"
            start = (
                offset
                if struct.calcsize(value_fmt) > offset_size
                else entry_offset + 4 + offset_size
            )
            tags[tag] = struct.unpack_from(value_fmt, content, start)
    return tags


def _decompress_tile(content, offset, byte_count, compression, expected_size):
    """Return the decompressed bytes of a tile, or None if it is corrupt or truncated."""
    decompress = {
        1: bytes,
        8: zlib.decompress,
        32946: zlib.decompress,
        50000: _decompress_zstd,
    }[compression]
    try:
        data = decompress(content[offset : offset + byte_count])
    except (zlib.error, OSError):
        return None
    return (
        data
        if len(data) == expected_size and offset + byte_count <= len(content)
        else None
    )


def _decompress_zstd(data):
    return pa.CompressedInputStream(pa.BufferReader(data), "zstd").read()


def _read(content, extended):
    tags = _read_tags(content, extended)
    (width,), (height,), (tile_width,), (tile_height,) = (
        tags[tag] for tag in (256, 257, 322, 323)
    )
    epsg = dict(zip(tags[34735][4::4], tags[34735][7::4]))[3072]
    if (
        not 32601 <= epsg <= 32660
        or set(tags[339]) != {2}
        or tags.get(317, (1,)) != (1,)
    ):
        raise ValueError("not an embedding raster")
    by_band = tags.get(284) == (2,)
    tiles_down = -(-height // tile_height)
    tiles_across = -(-width // tile_width)
    tile_nbytes = tile_width * tile_height * (1 if by_band else 64)
    buffers = [
        _decompress_tile(content, *byte_range, tags[259][0], tile_nbytes)
        for byte_range in zip(tags[324], tags[325])
    ]
    values = np.frombuffer(
        b"".join(buf or b"\x80" * tile_nbytes for buf in buffers), np.int8
    )
    if by_band:
        values = values.reshape(
            64, tiles_down, tiles_across, tile_height, tile_width
        ).transpose(0, 1, 3, 2, 4)
    else:
        values = values.reshape(
            tiles_down, tiles_across, tile_height, tile_width, 64
        ).transpose(4, 0, 2, 1, 3)
    if 34264 in tags:
        affine = tuple(tags[34264][i] for i in (0, 1, 3, 4, 5, 7))
    else:
        (col, row, _, x, y, _), (scale_x, scale_y, _) = tags[33922], tags[33550]
        affine = (scale_x, 0.0, x - col * scale_x, 0.0, -scale_y, y + row * scale_y)
    corrupt_tiles = (
        np.array([buf is None for buf in buffers])
        .reshape(-1, tiles_down, tiles_across)
        .any(axis=0)
    )
    corrupt_mask = corrupt_tiles.repeat(tile_height, axis=0).repeat(tile_width, axis=1)[
        :height, :width
    ]
    return (
        Image(
            values.reshape(64, tiles_down * tile_height, -1)[:, :height, :width],
            affine,
            epsg,
        ),
        corrupt_mask,
    )


def read_tiff_best_effort(content, extended=True):
    """Return the image and a mask of the pixels in corrupt tiles, or (None, None) if the file is unreadable."""
    try:
        return _read(content or b"", extended)
    except (KeyError, ValueError, struct.error):
        return None, None


def read(content):
    """Return the image in a classic TIFF, or None if the file is unreadable or has corrupt tiles."""
    image, corrupt_mask = read_tiff_best_effort(content, extended=False)
    return image if image and not corrupt_mask.any() else None
