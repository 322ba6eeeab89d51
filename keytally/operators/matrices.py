"""Conversions between list columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from keytally.execution import register_module_by_value

register_module_by_value(__name__)


def get_parent_row_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element of `lists.flatten()`."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def build_profile_matrix(profiles: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return a profile-by-keyword matrix of hit counts and the keywords that label its columns."""
    entries = profiles.flatten()
    keywords = entries.field("keyword").dictionary_encode()
    matrix = np.zeros((len(profiles), len(keywords.dictionary)))
    matrix[get_parent_row_indices(profiles), keywords.indices.to_numpy()] = (
        entries.field("n").to_numpy()
    )
    return matrix, keywords.dictionary


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row so that dot products are cosine similarities. No row may be all zeros."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def lists_to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a list column to a matrix with one row per list.

    The column must be non-empty and contain no nulls, and all lists must have the same length.
    """
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def sum_partial_rows(partial_rows: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum `(row, values)` pairs, such as per-task partial sums, into a matrix of the given shape."""
    cells = partial_rows.select("row", posexplode("values").alias("column", "value"))
    rows, columns, sums = (
        cells.groupBy("row", "column").agg(F.sum("value")).toArrow().columns
    )
    matrix = np.zeros(shape)
    matrix[rows.to_numpy(), columns.to_numpy()] = sums.to_numpy()
    return matrix
