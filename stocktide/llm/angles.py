"""Inner product bounds derived from angles to a few reference directions.

A vector's angular coordinates (its bearing) are its norm followed by its angle to each reference. By the triangle
inequality, the angle between two vectors is at least the difference and at most the sum of their angles to any
reference. The cosines of these two limits, multiplied by the norms, bound the inner product.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from stocktide.llm.vectors import as_matrix

_CLUSTERING_ITERATIONS = 5

# Applied both in radians and as a fraction of the product of the norms. Arccos loses half its significant digits near
# 0 or pi, and coordinates are stored as float32; this is several times the error the two can introduce in a bound.
_BOUND_TOLERANCE = 2e-5


class Region(NamedTuple):
    """Lower and upper bounds on angular coordinates, indexed along the first axis. Equal for single vectors."""

    least: np.ndarray
    most: np.ndarray


def fit_reference_directions(
    vectors_df: DataFrame, dim: int, n_references: int, sample_size: int
) -> np.ndarray:
    """Cluster `sample_size` rows of a `vec_id, vector` table and return `n_references` unit centroids as rows.

    Bounds are tight for vectors near a reference. They hold for any references, so sampling never affects results.
    """
    sample_table = (
        vectors_df.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    sample = as_matrix(sample_table["vector"].combine_chunks(), dim)
    sample = _l2_normalize(np.vstack([sample[sample.any(axis=1)], np.ones(dim)]))
    centroids = sample[:1]
    while len(centroids) < n_references:
        centroids = np.vstack(
            [centroids, sample[(sample @ centroids.T).max(axis=1).argmin()]]
        )
    for _ in range(_CLUSTERING_ITERATIONS):
        cluster_sums = (
            np.eye(n_references)[(sample @ centroids.T).argmax(axis=1)].T @ sample
        )
        centroids = _l2_normalize(
            np.where(cluster_sums.any(axis=1, keepdims=True), cluster_sums, centroids)
        )
    return centroids


def angular_coordinates(vector: Column | str, references: np.ndarray) -> Column:
    """Return a vector's norm and its angle to each reference as an array of floats."""

    def measure_angles(vectors: pa.Array) -> pa.Array:
        coords = bearings(as_matrix(vectors, references.shape[1]), references)
        return pa.FixedSizeListArray.from_arrays(coords.ravel(), coords.shape[1]).cast(
            pa.list_(pa.float32())
        )

    return arrow_udf(measure_angles, "array<float>")(vector)


def bearings(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Compute the angular coordinates of each row. A zero vector is treated as orthogonal to every reference."""
    vectors = vectors.astype(float)
    angles = np.arccos((_l2_normalize(vectors) @ references.T).clip(-1, 1))
    return np.column_stack([np.linalg.norm(vectors, axis=1), angles]).astype(np.float32)


def score_bounds(left: Region, right: Region) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the integer inner product of vectors from two regions."""
    min_angle = np.maximum(
        left.least[1:] - right.most[1:], right.least[1:] - left.most[1:]
    ).max(axis=0)
    max_angle_sums = left.most[1:] + right.most[1:]
    min_angle_sums = left.least[1:] + right.least[1:]
    max_angle = np.minimum(
        max_angle_sums.min(axis=0), 2 * np.pi - min_angle_sums.max(axis=0)
    )
    min_cos = np.cos(np.minimum(max_angle + _BOUND_TOLERANCE, np.pi)) - _BOUND_TOLERANCE
    max_cos = np.cos(np.maximum(min_angle - _BOUND_TOLERANCE, 0)) + _BOUND_TOLERANCE
    min_scale, max_scale = (
        a[0].astype(float) * b[0].astype(float) for a, b in zip(left, right)
    )
    low = np.minimum(min_scale * min_cos, max_scale * min_cos)
    high = np.maximum(min_scale * max_cos, max_scale * max_cos)
    return np.ceil(low), np.floor(high)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
