"""Find near-duplicate embeddings with an inverted multi-index (Babenko and Lempitsky, 2012).

Unit vectors are split into two halves, each with its own codebook. A *cell* is a pair of codes, one from
each. Every vector is indexed in its nearest cell and probes cells in order of distance to find candidates.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from closecall.llm.arrays import to_list_array, lengths_to_offsets
from closecall.llm.cliques import NO_CLIQUE, Cliques, build_clique_links, fit_cliques
from closecall.llm.components import connected_components, find_local_roots
from closecall.llm.frames import checkpoint_and_release_shuffles
from closecall.llm.vectors import DistinctVectors, to_matrix, deduplicate_vectors

_KMEANS_STEPS = 12
_SAMPLE_VALUES = 2**23
_CALIBRATION_PAIRS = 8192
_CHUNK_ROWS = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a probe radius (``reach``), in squared distance beyond a vector's nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    def distances(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return, for each half, every vector's squared distances to the centroids, minus their minimum."""
        return [
            _compute_excess_distances(half, codebook)
            for half, codebook in zip(
                np.array_split(unit_vectors, 2, axis=1), self.codebooks
            )
        ]

    def visits(self, unit_vectors: np.ndarray) -> pa.ListArray:
        """Return the cells within each vector's probe radius, nearest first, by multi-sequence traversal.

        With the codes of both halves sorted by distance, the frontier pairs each first-half code with its
        nearest unvisited second-half code. Each step pops the closest pair and advances its cursor.
        """
        distances = self.distances(unit_vectors)
        codes = [np.argsort(half, axis=1, kind="stable") for half in distances]
        first_dists, second_dists = (
            np.take_along_axis(half, order, axis=1)
            for half, order in zip(distances, codes)
        )
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = first_dists.copy()
        cursors = np.zeros(first_dists.shape, int)
        active = np.arange(len(unit_vectors))
        rows = []
        cells = []
        while len(active):
            i = frontier[active, : len(rows) + 1].argmin(axis=1)
            in_radius = frontier[active, i] <= self.reach
            active, i = active[in_radius], i[in_radius]
            j = cursors[active, i]
            rows.append(active)
            cells.append(
                codes[0][active, i] * len(self.codebooks[1]) + codes[1][active, j]
            )
            cursors[active, i], frontier[active, i] = (
                j + 1,
                first_dists[active, i] + second_dists[active, j + 1],
            )
        rows = np.concatenate(rows)
        return to_list_array(
            np.concatenate(cells)[np.argsort(rows, kind="stable")],
            lengths_to_offsets(np.bincount(rows)),
        )


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    target_recall: float = 0.99,
    cell_size: int = 64,
    block_size: int = 1024,
    sample_size: int = 2**16,
    seed: int = 0,
) -> DataFrame:
    """Group ``vectors`` (vec_id, embedding) by cosine similarity; return vec_id, n_links, component_id and kept.

    Every link is verified in double precision. Recall is about ``target_recall`` for pairs exactly at
    ``threshold`` and higher for more similar pairs; a target of 1 probes every cell.
    The codebooks target ``cell_size`` vectors per cell and are fitted on at most ``sample_size``
    vectors, but all vectors are indexed and searched. Large cells are compared in tiles of about
    ``block_size`` by ``block_size``, each emitting only counts and spanning links. For a dense cluster
    that exceeds the cell size, the triangle inequality verifies all pairs at once, in linear time.

    Null vectors, zero vectors, vectors with null or non-finite components and rows with a null id are
    never linked. Shorter vectors are zero-padded. Rows with the same id are treated as one vector,
    but each appears in the output. Other columns are ignored; empty input gives empty output.
    """
    if not -1 <= threshold <= 1 or not 0 < target_recall <= 1:
        raise ValueError("threshold must lie in [-1, 1] and target_recall in (0, 1]")
    distinct, members = deduplicate_vectors(vectors)
    sample = _sample_unit_vectors(distinct, sample_size, seed)
    cliques = fit_cliques(sample, threshold, cell_size / max(distinct.n_nodes, 1), seed)
    unclustered = sample[cliques.of(sample) == NO_CLIQUE]
    n_cells = distinct.n_nodes * len(unclustered) / max(len(sample), 1) / cell_size
    index = fit_multi_index(
        unclustered, cliques.centres, n_cells, threshold, target_recall, seed
    )
    routed = checkpoint_and_release_shuffles(
        _assign_cells_and_cliques(distinct, index, cliques)
    )
    tile_links = _verified_tiles(routed, distinct.width, threshold, block_size)
    links = checkpoint_and_release_shuffles(
        tile_links.unionByName(build_clique_links(routed))
    )
    components = connected_components(links.filter("node != parent"))
    groups = (
        distinct.nodes.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(components, "node", "left")
        .selectExpr(
            "node",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    # Large duplicate groups skew this join, and Spark can only split it if the other side is materialised.
    members = members.join(checkpoint_and_release_shuffles(groups), "node")
    rows = vectors.select(F.col("vec_id").cast("long")).join(members, "vec_id", "left")
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce("component", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def fit_multi_index(
    unit_vectors: np.ndarray,
    centres: np.ndarray,
    n_cells: float,
    threshold: float,
    target_recall: float,
    seed: int,
) -> MultiIndex:
    """Fit about ``n_cells`` cells to sampled ``unit_vectors`` and calibrate the probe radius to ``target_recall``.

    Each clique centre in ``centres`` adds exactly one code per codebook. With zero or several codes per
    clique, many cells would be nearly equidistant and every member would probe them all.

    The radius is calibrated on the worst-case pairs that must match: sample vectors or centres, paired
    with copies rotated towards other sample vectors by exactly the threshold angle.
    """
    width = unit_vectors.shape[1]
    if len(unit_vectors) < 2 or width < 2:
        return MultiIndex(tuple(np.array_split(np.zeros((1, width)), 2, axis=1)))

    rng = np.random.default_rng(seed)
    n_codes = int(np.clip(np.sqrt(n_cells), 1, max(1, len(unit_vectors) // 16)))
    halves = zip(
        np.array_split(unit_vectors, 2, axis=1), np.array_split(centres, 2, axis=1)
    )
    index = MultiIndex(
        tuple(
            np.vstack([_fit_kmeans(half, n_codes, rng), fixed_centroids])
            for half, fixed_centroids in halves
        )
    )
    if target_recall == 1:
        return replace(index, reach=np.finfo(float).max)

    def calibrate_radius(anchors: np.ndarray) -> float:
        required_radii = []
        for _ in range(_CALIBRATION_PAIRS // _CHUNK_ROWS):
            queries = rng.choice(anchors, _CHUNK_ROWS)
            tangents = rng.choice(unit_vectors, _CHUNK_ROWS) + rng.normal(
                scale=1e-6, size=queries.shape
            )
            tangents -= queries * (tangents * queries).sum(axis=1, keepdims=True)
            rotated = threshold * queries + np.sqrt(
                1 - threshold**2
            ) * _normalise_rows(tangents)
            distance_pairs = zip(index.distances(queries), index.distances(rotated))
            required_radii.append(
                sum(
                    query_dists[np.arange(_CHUNK_ROWS), rotated_dists.argmin(axis=1)]
                    for query_dists, rotated_dists in distance_pairs
                )
            )
        return float(np.quantile(required_radii, target_recall, method="higher")) + 1e-9

    return replace(
        index,
        reach=max(
            calibrate_radius(anchors)
            for anchors in (unit_vectors, centres)
            if len(anchors)
        ),
    )


def _sample_unit_vectors(
    distinct: DistinctVectors, sample_size: int, seed: int
) -> np.ndarray:
    sample_size = min(sample_size, _SAMPLE_VALUES // max(distinct.width, 1))
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "node"), F.lit(max(distinct.n_nodes, 1))
    )
    sample = (
        distinct.nodes.filter(hash_bucket < sample_size)
        .orderBy("node")
        .limit(sample_size)
        .select("embedding")
    )
    return _to_unit_vectors(sample.toArrow()["embedding"], distinct.width)


def _assign_cells_and_cliques(
    distinct: DistinctVectors, index: MultiIndex, cliques: Cliques
) -> DataFrame:
    """Add each node's ``cells`` to probe, starting with the one it is indexed in, and its ``clique``."""
    width = distinct.width

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CHUNK_ROWS):
                chunk = batch.slice(start, _CHUNK_ROWS)
                unit_vectors = _to_unit_vectors(chunk["embedding"], width)
                chunk = chunk.append_column("cells", index.visits(unit_vectors))
                yield chunk.append_column("clique", pa.array(cliques.of(unit_vectors)))

    new_columns = {
        "cells": F.lit(None).cast("array<long>"),
        "clique": F.lit(None).cast("long"),
    }
    return distinct.nodes.mapInArrow(
        assign_batches, distinct.nodes.withColumns(new_columns).schema
    )


def _verified_tiles(
    routed: DataFrame, width: int, threshold: float, block_size: int
) -> DataFrame:
    """Return, per tile, each linked node's link count and the smallest node in its local component.

    Members of the same clique are never compared in a tile.
    """

    def verify_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids = [side["node"].to_numpy() for side in (queries, candidates)]
        cosines = (
            _to_unit_vectors(queries["embedding"], width)
            @ _to_unit_vectors(candidates["embedding"], width).T
        )
        # Require the query to have the smaller node id, so each pair is counted in exactly one tile.
        query_idx, candidate_idx = np.nonzero(
            (cosines >= threshold) & (ids[0][:, None] < ids[1])
        )
        nodes, node_indices = np.unique(np.concatenate(ids), return_inverse=True)
        left = node_indices[query_idx]
        right = node_indices[len(queries) + candidate_idx]
        n_links = np.bincount(
            left, candidates["copies"].to_numpy()[candidate_idx], len(nodes)
        )
        n_links += np.bincount(
            right, queries["copies"].to_numpy()[query_idx], len(nodes)
        )
        parents = nodes[find_local_roots(len(nodes), left, right)]
        return pa.table(
            {"node": nodes, "parent": parents, "n_links": n_links.astype(np.int64)}
        ).filter(n_links > 0)

    def count_blocks(rows: DataFrame, side: str) -> DataFrame:
        grouped = rows.groupBy("cell", F.col("clique").alias(f"{side}_clique"))
        return grouped.agg(F.ceil(F.count("*") / block_size).alias(f"{side}_blocks"))

    probes = routed.select(
        "node", "embedding", "copies", "clique", F.explode("cells").alias("cell")
    )
    postings = routed.select(
        "node", "embedding", "copies", "clique", F.col("cells")[0].alias("cell")
    )
    group_pairs = count_blocks(probes, "visitor").join(
        count_blocks(postings, "resident"), "cell"
    )
    group_pairs = checkpoint_and_release_shuffles(
        group_pairs.filter(
            f"visitor_clique != resident_clique OR visitor_clique = {NO_CLIQUE}"
        )
    )

    def group_by_tile(rows: DataFrame, side: str, other_side: str) -> GroupedData:
        rows = rows.withColumnRenamed("clique", f"{side}_clique").join(
            group_pairs, ["cell", f"{side}_clique"]
        )
        rows = rows.withColumn(
            f"{side}_block", F.pmod(F.xxhash64("node"), F.col(f"{side}_blocks"))
        )
        rows = rows.withColumn(
            f"{other_side}_block",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
        )
        tile = F.struct(
            "cell",
            "visitor_clique",
            "resident_clique",
            "visitor_block",
            "resident_block",
        )
        rows = rows.select(tile, "node", "embedding", "copies")
        return rows.toDF("tile", "node", "embedding", "copies").groupBy("tile")

    tiles = group_by_tile(probes, "visitor", "resident").cogroup(
        group_by_tile(postings, "resident", "visitor")
    )
    return tiles.applyInArrow(verify_tile, "node long, parent long, n_links long")


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = to_matrix(vectors, width)
    return _normalise_rows(
        matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_excess_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = (centroids**2).sum(axis=1) - 2 * points @ centroids.T
    return distances - distances.min(axis=1, keepdims=True)


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    chunks = np.array_split(points, 1 + len(points) // _CHUNK_ROWS)
    for _ in range(_KMEANS_STEPS):
        labels = np.concatenate(
            [
                _compute_excess_distances(chunk, centroids).argmin(axis=1)
                for chunk in chunks
            ]
        )
        sums = np.stack(
            [np.bincount(labels, column, n_clusters) for column in points.T], axis=1
        )
        counts = np.bincount(labels, minlength=n_clusters)[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
