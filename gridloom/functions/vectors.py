"""Vector arithmetic on embeddings.

Spark interprets higher-order functions element by element. For cosine similarity over 64 bands, that takes
about eight times as long as a round trip through Arrow and NumPy, so these functions use Arrow UDFs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.constants import NODATA, FIXED_POINT_SCALE
from gridloom.functions.barriers import once
from gridloom.kernels import arrays

# Values closer than this are treated as tied, so floating-point error never breaks a tie.
TIE_TOLERANCE = 1e-9


def distance(bands: str, other_bands: str) -> Column:
    """Compute the cosine distance between two embeddings given as raw bands. Neither may contain nodata."""

    @F.arrow_udf("double")
    def cosine_distance(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            arrays.row_cosine_distances(
                *(arrays.to_fixed_point(arrays.matrix(col)) for col in (left, right))
            )
        )

    return once(cosine_distance)(bands, other_bands)


def distance_with_top_band(bands: str, other_bands: str) -> Column:
    """Return ``struct<distance, top_band>``: :func:`distance` and the first band with the largest difference."""

    @F.arrow_udf("distance double, top_band int")
    def compare_vectors(left: pa.Array, right: pa.Array) -> pa.Array:
        left_vectors, right_vectors = (
            arrays.to_fixed_point(arrays.matrix(col)) for col in (left, right)
        )
        top_band = np.abs(left_vectors - right_vectors).argmax(axis=1).astype(np.int32)
        return arrays.to_struct_column(
            distance=arrays.row_cosine_distances(left_vectors, right_vectors),
            top_band=top_band,
        )

    return compare_vectors(bands, other_bands)


def normalise_bands(bands: str) -> Column:
    """L2-normalise an embedding and requantise it to raw bands."""

    @F.arrow_udf("array<tinyint>")
    def normalise(column: pa.Array) -> pa.Array:
        return arrays.to_list_column(
            arrays.quantise(
                arrays.normalise_rows(arrays.to_fixed_point(arrays.matrix(column)))
            )
        )

    return normalise(bands)


def linear_transform(bands: str, weights: np.ndarray, bias: np.ndarray) -> Column:
    """Compute ``weights @ vector + bias`` for the dequantised vector, as ``array<double>``."""

    @F.arrow_udf("array<double>")
    def apply(column: pa.Array) -> pa.Array:
        return arrays.to_list_column(
            arrays.dot_table(arrays.dequantise(arrays.matrix(column)), weights) + bias
        )

    return apply(bands)


def to_float_vector(bands: str) -> Column:
    """Dequantise bands to float32, with NaN for nodata, as ``struct<embedding, missing_bands, vector_length>``."""

    @F.arrow_udf("embedding array<float>, missing_bands int, vector_length double")
    def to_floats(column: pa.Array) -> pa.Array:
        raw = arrays.matrix(column)
        nodata_mask = raw == NODATA
        fixed_point = arrays.to_fixed_point(raw * ~nodata_mask)
        return arrays.to_struct_column(
            embedding=arrays.to_list_column(arrays.dequantise(raw, np.float32)),
            missing_bands=nodata_mask.sum(axis=1, dtype=np.int32),
            vector_length=np.sqrt(arrays.row_dot_products(fixed_point, fixed_point))
            / FIXED_POINT_SCALE,
        )

    return to_floats(bands)


def interpolate_bands(bands: str, other_bands: str, fraction: str) -> Column:
    """Linearly interpolate the dequantised vectors, from ``bands`` at fraction 0 to ``other_bands`` at 1."""

    @F.arrow_udf("array<double>")
    def interpolate(left: pa.Array, right: pa.Array, fractions: pa.Array) -> pa.Array:
        start, end = (arrays.dequantise(arrays.matrix(col)) for col in (left, right))
        return arrays.to_list_column(
            start + (end - start) * arrays.doubles(fractions)[:, None]
        )

    return interpolate(bands, other_bands, F.expr(fraction))


def normalise_and_quantise(vector: str) -> Column:
    """Return ``struct<bands, length>``: the L2-normalised vector as raw bands, and its original norm."""

    @F.arrow_udf("bands array<tinyint>, length double")
    def normalise(column: pa.Array) -> pa.Array:
        vectors = arrays.matrix(column).astype(np.float64)
        bands = arrays.to_list_column(arrays.quantise(arrays.normalise_rows(vectors)))
        return arrays.to_struct_column(
            bands=bands, length=np.sqrt(arrays.row_dot_products(vectors, vectors))
        )

    return normalise(vector)
