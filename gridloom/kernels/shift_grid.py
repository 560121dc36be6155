"""Survey-grade datum transformation between the national grid and GNSS coordinates, using a shift grid."""

from __future__ import annotations

import hashlib

import numpy as np

from gridloom.kernels.projection import (
    NATIONAL_GRID,
    Coordinates,
    Ellipsoid,
    wgs84_to_grid,
)

NODE_SPACING_M = 1000
GRS80 = Ellipsoid(6378137.0, 6356752.314140356)
# The national grid projection applied to GNSS coordinates without a datum shift.
UNSHIFTED_PROJECTION = NATIONAL_GRID._replace(ellipsoid=GRS80)


class ShiftGrid:
    """Datum shifts from the unshifted projection to the national grid, interpolated bilinearly between nodes.

    Shifts are stored as residuals from the Helmert transformation, which is the fallback wherever one of the
    four surrounding nodes is missing. Positions are complex numbers, east + i * north.
    """

    def __init__(
        self,
        x: np.ndarray,
        y: np.ndarray,
        east_shift: np.ndarray,
        north_shift: np.ndarray,
    ):
        shifts = east_shift + 1j * north_shift
        helmert_east, helmert_north = wgs84_to_grid(
            *UNSHIFTED_PROJECTION.unproject(x, y)
        )
        residuals = helmert_east - x + 1j * (helmert_north - y) - shifts
        self.largest_departure = float(np.abs(residuals).max(initial=0))

        self._trend = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x, y]), shifts)[
            0
        ]
        self._origin = complex(x.min(), y.min()) if len(x) else 0j
        node_coords = (x + 1j * y - self._origin) / NODE_SPACING_M
        columns, rows = (
            np.rint(axis).astype(int) for axis in (node_coords.real, node_coords.imag)
        )
        self._departures = np.full(
            (rows.max(initial=0) + 2, columns.max(initial=0) + 2), np.nan, np.complex64
        )
        self._departures[rows, columns] = residuals

        self.node_count = len(x)
        sorted_nodes = np.column_stack([x, y, east_shift, north_shift])[
            np.lexsort((x, y))
        ]
        self.digest = hashlib.sha256(sorted_nodes.tobytes()).hexdigest()

    def departures(self, easting: np.ndarray, northing: np.ndarray) -> Coordinates:
        """Return the east and north corrections to add to grid positions before the Helmert transformation."""
        residuals = np.nan_to_num(self._interpolated(easting, northing))
        return residuals.real, residuals.imag

    def covers(self, easting: np.ndarray, northing: np.ndarray) -> np.ndarray:
        """Return a mask of the grid positions that have all four surrounding nodes."""
        return ~np.isnan(self._interpolated(easting, northing))

    def _interpolated(self, easting: np.ndarray, northing: np.ndarray) -> np.ndarray:
        """Interpolate the residuals at grid positions, returning NaN where a node is missing.

        Nodes are looked up by unshifted coordinates. The linear trend of the shifts estimates these to within
        a few metres, over which a residual changes by less than a millimetre.
        """
        approx_shift = (
            self._trend[0] + self._trend[1] * easting + self._trend[2] * northing
        )
        coords = (
            easting + 1j * northing - approx_shift - self._origin
        ) / NODE_SPACING_M
        height, width = self._departures.shape
        in_bounds = (
            (coords.real >= 0)
            & (coords.real < width - 1)
            & (coords.imag >= 0)
            & (coords.imag < height - 1)
        )
        coords = np.where(in_bounds, coords, 0)
        column = coords.real.astype(int)
        row = coords.imag.astype(int)
        frac_x = coords.real - column
        frac_y = coords.imag - row
        lower = (
            self._departures[row, column] * (1 - frac_x)
            + self._departures[row, column + 1] * frac_x
        )
        upper = (
            self._departures[row + 1, column] * (1 - frac_x)
            + self._departures[row + 1, column + 1] * frac_x
        )
        return np.where(in_bounds, lower * (1 - frac_y) + upper * frac_y, np.nan)
