"""Embeddings (`vec_id`, `embedding`) as matrices inside a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit

from tiffinhouse.llm.ragged import from_lists


def is_valid_vector() -> Column:
    """Whether a row has an id and a vector that is not zero, with no null or non-finite component."""
    finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    has_direction = exists("embedding", lambda component: component != 0)
    return coalesce(col("vec_id").isNotNull() & finite & has_direction, lit(False))


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows in double precision. Those shorter than `width` are filled up with zeros."""
    values, offsets = from_lists(vectors)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Non-zero rows scaled to length 1, even where their squares would overflow or vanish."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
