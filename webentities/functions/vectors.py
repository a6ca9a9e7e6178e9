"""Arithmetic on short ``array<double>`` vectors.

Expressions are unrolled for a known dimension. Unlike an aggregate over the array, this supports
whole-stage code generation.
"""

import operator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import sqrt


def dot(left: Column, right: Column, dim: int) -> Column:
    """Return the dot product, summed from left to right, or null if either vector is null."""
    return reduce(operator.add, (left[i] * right[i] for i in range(dim)))


def norm(vector: Column, dim: int) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(dot(vector, vector, dim))


def squared_distance(left: Column, right: Column, dim: int) -> Column:
    """Return the squared Euclidean distance."""
    return reduce(operator.add, ((left[i] - right[i]) ** 2 for i in range(dim)))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow batch of vectors to a NumPy matrix with one row per vector, for use inside a task."""
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dim)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array; the inverse of :func:`to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
