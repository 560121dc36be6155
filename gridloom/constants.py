"""Constants that define the embeddings and the grid."""

# Embeddings: 64 signed bytes per pixel. A stored value v dequantises to sign(v) * (v / 127.5)^2.
BAND_COUNT = 64
BAND_NAMES = tuple(f"a{band:02d}" for band in range(BAND_COUNT))
NODATA = -128
QUANTISATION_SCALE = 127.5
PUBLISHED_YEARS = tuple(range(2017, 2026))

# v * |v| is a fixed-point integer in which this scale represents 1.0. Fixed-point sums are
# exact, so they do not depend on how Spark partitions or orders the rows.
FIXED_POINT_SCALE = QUANTISATION_SCALE**2

# Coordinate reference systems: the British National Grid, WGS84, and northern UTM (base + zone).
GRID_SRID = 27700
WGS84_SRID = 4326
UTM_SRID_BASE = 32600
UTM_ZONE_COUNT = 60

# Grid dimensions in metres. Grid references use the letters A-Z, excluding I.
EXTENT_EAST = 700_000
EXTENT_NORTH = 1_300_000
CELL_M = 10
CHUNK_M = 10_000
LETTERED_SQUARE_M = 100_000
GRID_LETTERS = "ABCDEFGHJKLMNOPQRSTUVWXYZ"

# Kernel radius of each resampling method, in pixels beyond the one containing the cell's centre.
RESAMPLING_RADIUS = {"nearest": 0, "bilinear": 1, "cubic": 2}
DEFAULT_RESAMPLING = "nearest"

# Cosine distance thresholds: a cell has changed above the first; two cells are similar at or below the second.
CHANGE_DISTANCE_THRESHOLD = 0.3
SIMILAR_DISTANCE_THRESHOLD = 0.05
