"""Point-by-point reference coordinate transforms that use different formulas from the library's.

Transverse Mercator is computed from its definition: the meridian arc as an analytic function of the
isometric latitude, integrated numerically in the complex plane.
"""

import cmath
import math
from functools import cache

import numpy as np

# Semi-axes of the two ellipsoids, and the Helmert transformation from OSGB36 to WGS84.
AIRY = (6377563.396, 6356256.909)
WGS84 = (6378137.0, 6356752.314245179)
TRANSLATION = np.array([446.448, -125.157, 542.060])
RX, RY, RZ = (
    math.radians(arcseconds / 3600) for arcseconds in (0.1500, 0.2470, 0.8421)
)
ROTATION = (1 - 20.4894e-6) * np.array([[1, -RZ, RY], [RZ, 1, -RX], [-RY, RX, 1]])
GRID_SCALE = 0.9996012717
LETTERS = "ABCDEFGHJKLMNOPQRSTUVWXYZ"

_QUADRATURE = [
    (float(node + 1) / 2, float(weight) / 2)
    for node, weight in zip(*np.polynomial.legendre.leggauss(8))
]


def _eccentricity(ellipsoid):
    return math.sqrt(1 - (ellipsoid[1] / ellipsoid[0]) ** 2)


def _isometric_latitude(lat, e):
    return cmath.atanh(cmath.sin(lat)) - e * cmath.atanh(e * cmath.sin(lat))


def _from_isometric(psi, e):
    sin_lat = 0
    for _ in range(8):
        sin_lat = cmath.tanh(psi + e * cmath.atanh(e * sin_lat))
    return cmath.asin(sin_lat)


def _meridian_arc(lat, ellipsoid):
    e = _eccentricity(ellipsoid)
    mean = sum(
        weight * (1 - (e * cmath.sin(lat * node)) ** 2) ** -1.5
        for node, weight in _QUADRATURE
    )
    return ellipsoid[0] * (1 - e * e) * lat * mean


def project(lon, lat, ellipsoid):
    """Project degrees from the central meridian and the equator to ``northing + i * easting`` at scale factor 1."""
    e = _eccentricity(ellipsoid)
    return _meridian_arc(
        _from_isometric(
            _isometric_latitude(math.radians(lat), e) + 1j * math.radians(lon), e
        ),
        ellipsoid,
    )


def _unproject(position, ellipsoid):
    e, lat = _eccentricity(ellipsoid), 0
    for _ in range(8):
        lat += (position - _meridian_arc(lat, ellipsoid)) / ellipsoid[0]
    psi = _isometric_latitude(lat, e)
    return math.degrees(psi.imag), math.degrees(_from_isometric(psi.real, e).real)


@cache
def grid_to_wgs84(easting, northing):
    lon, lat = _unproject(
        complex(northing + 100_000, easting - 400_000) / GRID_SCALE
        + project(0, 49, AIRY),
        AIRY,
    )
    lon = math.radians(lon - 2)
    lat = math.radians(lat)
    e2 = _eccentricity(AIRY) ** 2
    direction = np.array(
        [
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            (1 - e2) * math.sin(lat),
        ]
    )
    x, y, z = (
        ROTATION @ direction * AIRY[0] / math.sqrt(1 - e2 * math.sin(lat) ** 2)
        + TRANSLATION
    )
    e2 = _eccentricity(WGS84) ** 2
    for _ in range(6):
        lat = math.atan2(
            z + e2 * WGS84[0] * math.sin(lat) / math.sqrt(1 - e2 * math.sin(lat) ** 2),
            math.hypot(x, y),
        )
    return math.degrees(math.atan2(y, x)), math.degrees(lat)


def _wgs84_to_grid(lon, lat):
    """Invert ``grid_to_wgs84`` by fixed-point iteration."""
    target = project(lon + 2, lat, WGS84)
    estimate = complex(500_000, 400_000)
    for _ in range(5):
        estimated_lon, estimated_lat = grid_to_wgs84(estimate.imag, estimate.real)
        estimate += GRID_SCALE * (
            target - project(estimated_lon + 2, estimated_lat, WGS84)
        )
    return estimate.imag, estimate.real


def is_supported_srid(srid):
    return srid in (27700, 4326) or srid in range(32601, 32661)


def transform(x, y, source_srid, target_srid):
    """Reproject a point, returning NaNs if it is too far from the British Isles for the British National Grid (BNG)."""
    if source_srid == target_srid:
        return x, y
    if source_srid == 27700:
        x, y = grid_to_wgs84(x, y)
    elif source_srid != 4326:
        if not (abs(x) < 3e6 and abs(y) < 9e6):
            return math.nan, math.nan
        x, y = _unproject(complex(y, x - 500_000) / 0.9996, WGS84)
        x += 6 * (source_srid - 32600) - 183
    if target_srid == 27700:
        return (
            _wgs84_to_grid(x, y)
            if abs(x) < 20 and 40 < y < 70
            else (math.nan, math.nan)
        )
    if target_srid == 4326:
        return x, y
    position = 0.9996 * project(x - 6 * (target_srid - 32600) + 183, y, WGS84)
    return 500_000 + position.imag, position.real


def corners(minx, miny, maxx, maxy):
    return [(minx, miny), (maxx, miny), (maxx, maxy), (minx, maxy)]


def envelope(points):
    xs, ys = zip(*points)
    return min(xs), min(ys), max(xs), max(ys)


def transformed_envelope(bbox, target_srid):
    """Return the envelope of the four reprojected corners of a BNG bounding box."""
    return envelope(transform(*corner, 27700, target_srid) for corner in corners(*bbox))


def grid_ref(easting, northing, digits=4):
    easting, northing = int(easting), int(northing)
    x = easting // 100_000
    y = 19 - northing // 100_000
    letters = LETTERS[y - y % 5 + (x + 10) // 5] + LETTERS[5 * y % 25 + x % 5]
    return (
        letters
        + f"{easting % 100_000:05d}"[:digits]
        + f"{northing % 100_000:05d}"[:digits]
    )


def densify_box(minx, miny, maxx, maxy):
    """Return 21 evenly spaced points along each side of a bounding box."""
    horizontal_points = [
        (x, y) for x in np.linspace(minx, maxx, 21) for y in (miny, maxy)
    ]
    return horizontal_points + [
        (x, y) for x in (minx, maxx) for y in np.linspace(miny, maxy, 21)
    ]
