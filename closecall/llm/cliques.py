"""Dense clusters of near-duplicates whose links can be counted without pairwise comparison.

Two vectors that each lie within half the threshold angle of a centroid lie within the full angle of
each other. All vectors in such a ball therefore form a *clique*, regardless of its size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_CLIQUE = -1

_PROBES = 2048
_MIN_PROBES = 3

# Much larger than the rounding error of a cosine, so a clique never includes a pair below the threshold.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Unit-length clique centroids and the cosine similarity a vector must exceed to be a member."""

    centres: np.ndarray
    least_cosine: float

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the clique index of each unit vector, or ``NO_CLIQUE``."""
        cosines = np.column_stack(
            [
                np.full(len(unit_vectors), self.least_cosine),
                unit_vectors @ self.centres.T,
            ]
        )
        return cosines.argmax(axis=1) + NO_CLIQUE


def fit_cliques(
    sample: np.ndarray, threshold: float, least_share: float, seed: int
) -> Cliques:
    """Fit a centroid to each cluster that contains at least ``least_share`` of the sampled unit vectors.

    Centroids only affect how links are found. Clusters missed by the sample fall back to pairwise comparison.
    """
    probes = sample[np.random.default_rng(seed).permutation(len(sample))[:_PROBES]]
    adjacency = probes @ probes.T >= threshold
    centroids = [np.empty((0, sample.shape[1]))]
    degrees = adjacency.sum(axis=1)
    while degrees.max(initial=0) >= max(_MIN_PROBES, least_share * len(probes)):
        member_indices = np.flatnonzero(adjacency[degrees.argmax()])
        vector_sum = probes[member_indices].sum(axis=0)
        centroids.append(vector_sum / (np.linalg.norm(vector_sum) or 1))
        degrees -= adjacency[:, member_indices].sum(axis=1)
        adjacency[:, member_indices] = False
    return Cliques(np.vstack(centroids), np.sqrt((1 + threshold) / 2) + _MARGIN)


def build_clique_links(nodes_df: DataFrame) -> DataFrame:
    """Link each clique member to the smallest node in its clique.

    Takes (node, copies, clique) rows and returns (node, parent, n_links).
    """
    members_df = nodes_df.filter(F.col("clique") != NO_CLIQUE)
    totals_df = members_df.groupBy("clique").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("total")
    )
    # Safe to broadcast: there are fewer cliques than probes.
    return members_df.join(F.broadcast(totals_df), "clique").selectExpr(
        "node", "parent", "total - copies AS n_links"
    )
