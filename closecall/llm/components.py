"""Distributed connected components over an edge list. No component has to fit in a single task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.llm.frames import checkpoint_and_release_shuffles

LINK_SCHEMA = "node long, parent long"

_MAX_BUFFERED_LINKS = 2**20


def connected_components(links_df: DataFrame) -> DataFrame:
    """Label each node in ``links_df`` (node, parent) with the smallest node in its component.

    Returns (node, component), with no row for the smallest node itself. Each iteration hooks every node
    to its smallest neighbour, does one pointer jump and contracts links within each partition (based on
    Liu and Tarjan, 2019), so long chains converge quickly. High-degree nodes only pass through partial
    aggregations and joins that Spark can split to handle skew.
    """
    links_df = checkpoint_and_release_shuffles(
        links_df.select("node", "parent").mapInArrow(_contract_batches, LINK_SCHEMA)
    )
    while not _is_star_forest(links_df):
        min_parent_df = links_df.groupBy("node").agg(F.min("parent").alias("least"))
        grandparent_df = min_parent_df.select(
            F.col("node").alias("parent"), F.col("least").alias("above")
        )
        joined_df = links_df.join(min_parent_df, "node").join(
            grandparent_df, "parent", "left"
        )
        relinked_df = joined_df.select(
            F.when(F.col("parent") == F.col("least"), F.col("node"))
            .otherwise(F.col("least"))
            .alias("node"),
            F.coalesce("above", "parent").alias("parent"),
        )
        links_df = checkpoint_and_release_shuffles(
            relinked_df.mapInArrow(_contract_batches, LINK_SCHEMA)
        )
    return links_df.select("node", F.col("parent").alias("component")).distinct()


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable through the given links from each node 0 to ``n_nodes`` - 1."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def reduce_to_spanning_links(
    links: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of links, in bounded batches, into star graphs with the same connectivity."""
    buffer, buffer_size = [], 0
    for endpoints in links:
        buffer.append(np.stack(endpoints))
        buffer_size += len(endpoints[0]) + 1
        if buffer_size >= _MAX_BUFFERED_LINKS:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, buffer_size = [], 0
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(links: np.ndarray) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(links.ravel(), return_inverse=True)
    parents = nodes[
        find_local_roots(len(nodes), *endpoint_indices.reshape(links.shape))
    ]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(nodes != parents)


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return reduce_to_spanning_links(
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )


def _is_star_forest(links_df: DataFrame) -> bool:
    assignments_df = links_df.select(
        F.explode(F.array("node", "parent")).alias("node"), "parent"
    )
    conflicts_df = assignments_df.groupBy("node").agg(
        (F.min("parent") != F.max("parent")).alias("torn")
    )
    return conflicts_df.filter("torn").isEmpty()
