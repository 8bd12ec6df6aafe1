"""Validate and quantize vector columns in Spark, and convert Arrow vectors to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    forall,
    format_string,
    lit,
    raise_error,
    transform,
    when,
)

from stocktide.functions.numbers import finite_or_null


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return coalesce(
        forall(vector, lambda x: finite_or_null(x.cast("double")).isNotNull()),
        lit(False),
    )


def quantize(vector: Column | str, scale: int) -> Column:
    """Multiply each component by `scale` and floor it. Results that are non-finite or overflow a long become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def quantize_strict(vector: Column | str, scale: int, vec_id: Column | str) -> Column:
    """Apply `quantize`, but raise an error if a valid vector overflows, so that it is not silently dropped."""
    quantized = quantize(vector, scale)
    message = f"A component of vector %s does not fit 64 bits in {scale}ths."
    overflow_error = raise_error(format_string(message, vec_id))
    return when(
        ~is_valid_vector(quantized) & is_valid_vector(vector), overflow_error
    ).otherwise(quantized)


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padding shorter vectors to `width`."""
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), components.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = components
    return matrix
