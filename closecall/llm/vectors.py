"""Shared helpers for embedding operators: vector validation, deduplication and matrix conversion."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.llm.arrays import flat, list_lengths
from closecall.llm.frames import checkpoint_and_release_shuffles


class DistinctVectors(NamedTuple):
    """Deduplicated vectors and their summary statistics.

    ``nodes`` (node, embedding, copies) has one row per distinct valid vector, keyed by its minimum id.
    ``width`` is the maximum vector dimension and ``magnitude`` is the maximum absolute component.
    """

    nodes: DataFrame
    n_nodes: int
    width: int
    magnitude: float


def magnitude(vector: Column) -> Column:
    """Return the maximum absolute component (the L-infinity norm)."""
    return F.greatest(F.array_max(vector), -F.array_min(vector)).cast("double")


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and non-zero, with no null or non-finite components."""
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.coalesce(all_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one valid embedding per non-null vec_id, taking the minimum if an id has several."""
    with_ids = vectors.select(F.col("vec_id").cast("long"), "embedding").dropna(
        subset="vec_id"
    )
    return (
        with_ids.filter(is_valid_vector(F.col("embedding")))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def deduplicate_vectors(vectors: DataFrame) -> tuple[DistinctVectors, DataFrame]:
    """Deduplicate valid vectors into nodes and return them with a (vec_id, node) mapping."""
    valid_vectors = select_valid_vectors(vectors)
    nodes = checkpoint_and_release_shuffles(
        valid_vectors.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    vector = F.col("embedding")
    n_nodes, width, max_magnitude = nodes.agg(
        F.count("*"), F.max(F.size(vector)), F.max(magnitude(vector))
    ).first()
    id_to_node = valid_vectors.join(nodes, "embedding").select("vec_id", "node")
    return DistinctVectors(nodes, n_nodes, width or 0, max_magnitude or 1.0), id_to_node


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack vectors of at most ``width`` components as matrix rows, zero-padding shorter ones."""
    values = flat(vectors)
    lengths = list_lengths(vectors)
    if len(values) == len(lengths) * width:
        return values.astype(dtype).reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
