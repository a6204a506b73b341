"""Build an inner-product nearest-neighbour graph with NN-descent (Dong et al., 2011).

A node's candidate *pool* holds its neighbours and reverse neighbours. Each iteration joins the pools
with their members' vectors and compares the members pairwise (the local join). Nodes are hash-partitioned
into blocks of bounded size, so a vector is shuffled once per block that needs it rather than once per pair.

With random initialisation alone, the iteration count grows with table size. The graph is therefore also
seeded with edges within *cells*, which group nodes by cosine similarity to pivots from a bounded sample.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from closecall.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    flat,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from closecall.llm.frames import checkpoint_and_release_shuffles
from closecall.llm.vectors import DistinctVectors, to_matrix, deduplicate_vectors

_EDGE_DTYPE = np.dtype(
    [
        ("node", "<i8"),
        ("other", "<i8"),
        ("score", "<f4"),
        ("fresh", "?"),
        ("reverse", "?"),
    ]
)
_EDGE_MESSAGE_SCHEMA = "block int, edges binary"
_POOL_SCHEMA = "node long, vector binary, members array<long>, fresh binary, scores binary, floor float, n_new int"
_VECTOR_MESSAGE_SCHEMA = "block int, nodes binary, vectors binary, floors binary"

_PRIME, _MULTIPLIER = 2**31 - 1, 950706376
_MIN_BLOCK_NODES = 512
_SEED_GROUP_NODES = 384
_SHORTCUTS = 8
_POOLS_PER_PRODUCT = 128
_MAX_BUFFERED_EDGES = 2**20
_SEARCH_BLOCK_NODES = 2**16

# A cell holds about _CELL_GROWTH * sqrt(n_nodes) nodes. Both cell size and pivot count are capped.
_CELLS_PER_NODE = 12
_CELL_GROWTH = 6
_MAX_CELL_NODES = 2**13
_MAX_PIVOTS = 2**14
_NODES_PER_PRODUCT = 512


@dataclass(frozen=True)
class BlockPartitioner:
    """Partition nodes evenly into blocks, using a hash that is identical in Spark SQL and NumPy."""

    n: int

    def of_column(self, node_col: str) -> Column:
        """Return the block id of each node in a column."""
        return (
            (F.pmod(node_col, F.lit(_PRIME)) * _MULTIPLIER % _PRIME % self.n)
            .cast("int")
            .alias("block")
        )

    def of(self, nodes: np.ndarray) -> np.ndarray:
        """Return the block id of each node in an array."""
        return (nodes % _PRIME * _MULTIPLIER % _PRIME % self.n).astype(np.int32)

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per ``block``. Rehashing would give some tasks several blocks and others none."""
        return rows.repartitionById(self.n, "block")


class NeighbourGraph(NamedTuple):
    """A nearest-neighbour index over distinct vectors.

    ``links`` holds each node's adjacency list and its single-precision vector, divided by ``scale``.
    ``nodes`` holds its original embedding, and ``members`` the ids that share it. NN-descent can resume
    from ``pools``, in which ``unsettled`` is the fraction of new edges. Search needs only block-local
    vectors, so ``search_blocks`` are larger and each query is routed to fewer of them.
    """

    links: DataFrame
    nodes: DataFrame
    members: DataFrame
    blocks: BlockPartitioner
    width: int
    scale: float
    n_nodes: int
    degree: int
    pools: DataFrame
    shortcuts: DataFrame
    unsettled: float
    search_blocks: BlockPartitioner


def build_neighbour_graph(
    vectors: DataFrame,
    degree: int = 40,
    settled: float = 0.15,
    block_nodes: int = 10_000,
    seed: int = 0,
) -> NeighbourGraph:
    """Link each distinct valid vector in ``vectors`` (vec_id, embedding) to ``degree`` approximate nearest neighbours.

    The graph is initialised from random groups and cells, then refined until the fraction of new edges
    is at most ``settled``. Cells are centred on at most 16,384 sampled pivots, and every node belongs to
    several. A few long-range edges from the random groups are kept as shortcuts between dense clusters.
    Identical vectors share one node, and a hub keeps only its ``degree`` nearest reverse neighbours.
    """
    distinct, members = deduplicate_vectors(vectors)
    n_nodes = distinct.n_nodes
    width = distinct.width
    scale = distinct.magnitude
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = BlockPartitioner(
        max(
            math.ceil(n_nodes / block_nodes),
            min(parallelism, n_nodes // _MIN_BLOCK_NODES),
            1,
        )
    )

    def build_seed_messages(group: pa.Table) -> pa.Table:
        return _pack_edge_messages(
            _compute_seed_edges(*_scale_vectors(group, width, scale), degree), blocks
        )

    def build_shortcuts(group: pa.Table) -> pa.Table:
        nodes, matrix = _scale_vectors(group, width, scale)
        neighbours = _compute_seed_edges(nodes, matrix, _SHORTCUTS)["other"].copy()
        offsets = lengths_to_offsets(np.full(len(nodes), len(neighbours) // len(nodes)))
        return pa.table(
            {"node": nodes, "shortcuts": to_list_array(neighbours, offsets)}
        )

    nodes = distinct.nodes
    group = F.pmod(
        F.xxhash64(F.lit(seed), "node"), F.lit(1 + n_nodes // _SEED_GROUP_NODES)
    )
    groups = nodes.select("node", "embedding", group.alias("group")).groupBy("group")
    shortcuts = checkpoint_and_release_shuffles(
        groups.applyInArrow(build_shortcuts, "node long, shortcuts array<long>")
    )
    initial_edges = groups.applyInArrow(build_seed_messages, _EDGE_MESSAGE_SCHEMA)
    if n_nodes >= _SEED_GROUP_NODES:
        initial_edges = initial_edges.union(
            _build_cell_edge_messages(distinct, blocks, degree, seed)
        )
    pools = _build_candidate_pools(initial_edges, nodes, blocks, width, scale, degree)
    search_blocks = BlockPartitioner(
        max(math.ceil(n_nodes / _SEARCH_BLOCK_NODES), min(parallelism, blocks.n))
    )
    graph = NeighbourGraph(
        _build_links(pools, shortcuts),
        nodes,
        members,
        blocks,
        width,
        scale,
        n_nodes,
        degree,
        pools,
        shortcuts,
        1.0,
        search_blocks,
    )
    return refine_graph(graph, settled)


def refine_graph(graph: NeighbourGraph, settled: float) -> NeighbourGraph:
    """Run NN-descent until the fraction of new edges is at most ``settled``.

    Edges are only ever replaced by better ones, so this converges without an iteration limit.
    """
    if settled < 0:
        raise ValueError("settled must not be negative")
    pools = graph.pools
    update_rate = graph.unsettled
    blocks = graph.blocks
    degree = graph.degree
    if update_rate <= settled:
        return graph
    while update_rate > settled:
        pools = _build_candidate_pools(
            _propose_edges(pools, blocks, degree),
            graph.nodes,
            blocks,
            graph.width,
            graph.scale,
            degree,
        )
        update_rate = (pools.agg(F.sum("n_new")).first()[0] or 0) / max(
            1, degree * graph.n_nodes
        )
    return graph._replace(
        links=checkpoint_and_release_shuffles(_build_links(pools, graph.shortcuts)),
        pools=pools,
        unsettled=update_rate,
    )


def sort_vectors_by_node(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return ``rows`` (node, vector, ...) sorted by node, along with their vectors as a matrix."""
    rows = rows.sort_by("node")
    return rows, _concat_binaries(rows["vector"], np.float32).reshape(len(rows), -1)


def _scale_vectors(
    rows: pa.Table, width: int, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("node")
    return rows["node"].to_numpy(), (
        to_matrix(rows["embedding"], width) / scale
    ).astype(np.float32)


def _build_cell_edge_messages(
    distinct: DistinctVectors, blocks: BlockPartitioner, degree: int, seed: int
) -> DataFrame:
    """Build edge messages within the cells of each node's nearest pivots. Oversized cells are split by salting."""
    nodes, n_nodes, width, scale = distinct
    cell_size = min(_CELL_GROWTH * math.isqrt(n_nodes), _MAX_CELL_NODES)
    n_pivots = min(math.ceil(n_nodes * _CELLS_PER_NODE / cell_size), _MAX_PIVOTS)
    sample = (
        nodes.orderBy(F.xxhash64("node", F.lit(seed)), "node").limit(n_pivots).toArrow()
    )
    pivots = _scale_vectors(sample, width, scale)[1]
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True).clip(
        np.finfo(np.float32).tiny
    )
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _NODES_PER_PRODUCT):
                node_ids, matrix = _scale_vectors(
                    pa.table(batch.slice(start, _NODES_PER_PRODUCT)), width, scale
                )
                nearest = np.argpartition(
                    matrix @ broadcast_pivots.value.T, -_CELLS_PER_NODE, axis=1
                )[:, -_CELLS_PER_NODE:]
                row_offsets = np.arange(len(node_ids) + 1)
                cells = to_list_array(
                    nearest.astype(np.int32).ravel(), row_offsets * _CELLS_PER_NODE
                )
                yield pa.record_batch(
                    {
                        "node": node_ids,
                        "vector": to_binary_array(matrix, row_offsets * width),
                        "cells": cells,
                    }
                )

    def build_cell_messages(cell: pa.Table) -> pa.Table:
        cell, matrix = sort_vectors_by_node(cell)
        return _pack_edge_messages(
            _compute_cell_edges(cell["node"].to_numpy(), matrix, math.ceil(degree / 3)),
            blocks,
        )

    partitioned = blocks.dealt(
        nodes.select(blocks.of_column("node"), "node", "embedding")
    )
    assignments = checkpoint_and_release_shuffles(
        partitioned.mapInArrow(
            assign_cells, "node long, vector binary, cells array<int>"
        )
    )
    assignments = assignments.select("node", "vector", F.explode("cells").alias("cell"))
    salt = F.pmod(F.xxhash64("cell", "node"), F.ceil(F.col("count") / (2 * cell_size)))
    subcells = assignments.join(
        F.broadcast(assignments.groupBy("cell").count()), "cell"
    )
    subcells = subcells.select(
        "node", "vector", (salt * n_pivots + F.col("cell")).alias("cell")
    )
    return (
        subcells.repartition(2 * blocks.n, "cell")
        .groupBy("cell")
        .applyInArrow(build_cell_messages, _EDGE_MESSAGE_SCHEMA)
    )


def _build_candidate_pools(
    candidate_edges: DataFrame,
    nodes: DataFrame,
    blocks: BlockPartitioner,
    width: int,
    scale: float,
    degree: int,
) -> DataFrame:
    def build_block_pools(local_nodes: pa.Table, messages: pa.Table) -> pa.Table:
        return _build_pool_table(
            *_scale_vectors(local_nodes, width, scale), messages, degree
        )

    selected = blocks.dealt(candidate_edges).groupBy("block")
    selected = selected.applyInArrow(
        lambda messages: _pack_edge_messages(
            _select_and_reverse_edges(messages, degree), blocks
        ),
        _EDGE_MESSAGE_SCHEMA,
    )
    nodes = nodes.select(blocks.of_column("node"), "node", "embedding")
    cogrouped = (
        blocks.dealt(nodes)
        .groupBy("block")
        .cogroup(blocks.dealt(selected).groupBy("block"))
    )
    return checkpoint_and_release_shuffles(
        cogrouped.applyInArrow(build_block_pools, _POOL_SCHEMA)
    )


def _build_links(pools: DataFrame, shortcuts: DataFrame) -> DataFrame:
    return pools.join(shortcuts, "node").select(
        "node", "vector", F.array_union("members", "shortcuts").alias("links")
    )


def _propose_edges(
    pools: DataFrame, blocks: BlockPartitioner, degree: int
) -> DataFrame:
    """Return each node's current edges, plus edges to two-hop neighbours that outscore its worst edge."""
    block_pools = pools.select(
        blocks.of_column("node"), "node", "members", "fresh", "scores"
    )

    def propose_block_edges(pools: pa.Table, vector_messages: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _pack_edge_messages(edges, blocks)
            for edges in _local_join(pools, vector_messages, degree)
        )

    cogrouped = (
        blocks.dealt(block_pools)
        .groupBy("block")
        .cogroup(blocks.dealt(_build_vector_messages(pools, blocks)).groupBy("block"))
    )
    return cogrouped.applyInArrow(propose_block_edges, _EDGE_MESSAGE_SCHEMA)


def _build_vector_messages(pools: DataFrame, blocks: BlockPartitioner) -> DataFrame:
    """Fetch pool members' vectors and score thresholds, as one row per (requesting block, owning block) pair."""

    def build_requests(pools: pa.Table) -> pa.Table:
        requested = pc.unique(pc.list_flatten(pools["members"])).to_numpy()
        owners, nodes = _group_by_block(requested, blocks.of(requested))
        return pa.table(
            {
                "block": owners,
                "home": np.full_like(owners, pools["block"][0].as_py()),
                "nodes": nodes,
            }
        )

    def build_responses(local_nodes: pa.Table, requests: pa.Table) -> pa.Table:
        local_nodes, matrix = sort_vectors_by_node(local_nodes)
        requested, offsets = get_bytes_and_offsets(requests["nodes"].combine_chunks())
        indices = _find_node_indices(
            requested.view(np.int64), local_nodes["node"].to_numpy()
        )
        offsets = offsets // 8
        return pa.table(
            {
                "block": requests["home"],
                "nodes": requests["nodes"],
                "vectors": to_binary_array(
                    matrix.take(indices, axis=0).ravel(), offsets * matrix.shape[1]
                ),
                "floors": to_binary_array(
                    local_nodes["floor"].to_numpy().take(indices), offsets
                ),
            }
        )

    def group_pools_by_block(*columns: str) -> GroupedData:
        return blocks.dealt(pools.select(blocks.of_column("node"), *columns)).groupBy(
            "block"
        )

    requests = group_pools_by_block("members").applyInArrow(
        build_requests, "block int, home int, nodes binary"
    )
    cogrouped = group_pools_by_block("node", "vector", "floor").cogroup(
        blocks.dealt(requests).groupBy("block")
    )
    return cogrouped.applyInArrow(build_responses, _VECTOR_MESSAGE_SCHEMA)


def _compute_cell_edges(
    nodes: np.ndarray, matrix: np.ndarray, n_edges: int
) -> np.ndarray:
    """Return each node's best edge into each of ``n_edges`` or more chunks of its cell, which avoids a sort."""
    edge_buffers, indices = [], np.arange(len(nodes))
    for chunk in np.array_split(
        indices, min(max(n_edges, len(nodes) // _NODES_PER_PRODUCT), len(nodes))
    ):
        scores = matrix @ matrix[chunk].T
        scores[chunk, chunk - chunk[0]] = -np.inf
        best = scores.argmax(axis=1)
        edge_buffers.append(
            _make_edges(
                nodes, nodes[chunk[best]], scores[indices, best], fresh=True
            ).view(np.uint8)
        )
    edges = np.concatenate(edge_buffers).view(_EDGE_DTYPE)
    return edges.compress(edges["node"] != edges["other"])


def _compute_seed_edges(
    nodes: np.ndarray, matrix: np.ndarray, degree: int
) -> np.ndarray:
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    k = min(degree, len(nodes) - 1)
    src = np.repeat(np.arange(len(nodes)), k)
    dst = np.argpartition(-scores, k, axis=1)[:, :k].ravel()
    return _make_edges(nodes[src], nodes[dst], scores[src, dst], fresh=True)


def _local_join(
    pools: pa.Table, vector_messages: pa.Table, degree: int
) -> Iterator[np.ndarray]:
    pools = pools.sort_by("node")
    members = flat(pools["members"])
    sizes = list_lengths(pools["members"])
    scores, offsets = get_bytes_and_offsets(pools["scores"].combine_chunks())
    out_degrees = np.diff(offsets) // 4
    neighbours = members[concat_ranges(np.cumsum(sizes) - sizes, out_degrees)]
    yield _make_edges(
        np.repeat(pools["node"].to_numpy(), out_degrees),
        neighbours,
        scores.view(np.float32),
        fresh=False,
    )
    if not len(members):
        return

    nodes = _concat_binaries(vector_messages["nodes"], np.int64)
    matrix = _concat_binaries(vector_messages["vectors"], np.float32).reshape(
        len(nodes), -1
    )
    is_member = np.arange(sizes.max()) < sizes[:, None]
    indices = np.zeros(is_member.shape, np.intp)
    is_new = np.zeros(is_member.shape, bool)
    indices[is_member], is_new[is_member] = _find_node_indices(
        members, nodes
    ), _concat_binaries(pools["fresh"], bool)
    thresholds = np.where(
        is_member,
        _concat_binaries(vector_messages["floors"], np.float32)[indices],
        np.inf,
    )
    off_diagonal = ~np.eye(is_member.shape[1], dtype=bool)
    edge_buffers = []
    for start in range(0, len(pools), _POOLS_PER_PRODUCT):
        chunk = slice(start, start + _POOLS_PER_PRODUCT)
        pool_vectors = matrix[indices[chunk]]
        products = pool_vectors @ pool_vectors.transpose(0, 2, 1).copy()
        # Skip pairs where neither member is new, since they have already been compared.
        is_new_pair = (
            (is_new[chunk, :, None] | is_new[chunk, None, :])
            & is_member[chunk, None, :]
            & off_diagonal
        )
        candidate_idx = np.flatnonzero(
            is_new_pair & (products > thresholds[chunk, :, None])
        )
        pool, src, dst = np.unravel_index(candidate_idx, products.shape)
        ids = nodes[indices[chunk]]
        edge_buffers.append(
            _make_edges(
                ids[pool, src], ids[pool, dst], products.take(candidate_idx), fresh=True
            )
        )
        if sum(map(len, edge_buffers)) >= _MAX_BUFFERED_EDGES or chunk.stop >= len(
            pools
        ):
            yield _select_top_edges(
                _deduplicate_edges(np.concatenate(edge_buffers)), degree
            )
            edge_buffers = []


def _select_and_reverse_edges(messages: pa.Table, degree: int) -> np.ndarray:
    """Return each node's top edges, plus the top reverse edges for their destination nodes."""
    edges = _unpack_edge_messages(messages)
    top_edges = _select_top_edges(
        _deduplicate_edges(edges.take(np.argsort(edges["fresh"], kind="stable"))),
        degree,
    )
    reverse_edges = _make_edges(
        top_edges["other"],
        top_edges["node"],
        top_edges["score"],
        top_edges["fresh"],
        reverse=True,
    )
    return np.concatenate([top_edges, _select_top_edges(reverse_edges, degree)])


def _build_pool_table(
    nodes: np.ndarray, matrix: np.ndarray, messages: pa.Table, degree: int
) -> pa.Table:
    """Build one pool row per node. Forward neighbours come first, by descending score, and only they have scores."""
    edges = _unpack_edge_messages(messages)
    edges = _deduplicate_edges(
        np.concatenate(
            [
                _select_top_edges(edges.compress(edges["reverse"] == direction), degree)
                for direction in (0, 1)
            ]
        )
    )
    edges = edges.take(np.argsort(edges["node"], kind="stable"))
    forward_edges = edges.compress(~edges["reverse"])
    offsets, forward_offsets = (
        np.append(np.searchsorted(edge_set["node"], nodes), len(edge_set))
        for edge_set in (edges, forward_edges)
    )
    thresholds = np.full(len(nodes), -np.inf, np.float32)
    is_full = np.diff(forward_offsets) == degree
    thresholds[is_full] = forward_edges["score"][forward_offsets[1:][is_full] - 1]
    return pa.table(
        {
            "node": nodes,
            "vector": to_binary_array(
                matrix, np.arange(len(nodes) + 1) * matrix.shape[1]
            ),
            "members": to_list_array(edges["other"].copy(), offsets),
            "fresh": to_binary_array(edges["fresh"].copy(), offsets),
            "scores": to_binary_array(forward_edges["score"].copy(), forward_offsets),
            "floor": thresholds,
            "n_new": np.diff(
                np.append(0, np.cumsum(forward_edges["fresh"]))[forward_offsets]
            ).astype(np.int32),
        }
    )


def _make_edges(
    src: np.ndarray,
    dst: np.ndarray,
    score: np.ndarray,
    fresh: np.ndarray | bool,
    reverse: bool = False,
) -> np.ndarray:
    edges = np.empty(len(src), _EDGE_DTYPE)
    for name, values in zip(_EDGE_DTYPE.names, (src, dst, score, fresh, reverse)):
        edges[name] = values
    return edges


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, in order of first appearance."""
    return (
        pa.array(np.ascontiguousarray(values))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _deduplicate_edges(edges: np.ndarray) -> np.ndarray:
    """Keep the first edge for each (node, other) pair, preserving input order."""
    pairs = _factorize(_factorize(edges["node"]) << 32 | _factorize(edges["other"]))
    return edges.compress(np.diff(np.maximum.accumulate(pairs), prepend=-1) > 0)


def _select_top_edges(edges: np.ndarray, degree: int) -> np.ndarray:
    """Return each node's top ``degree`` edges, best first. A packed integer key sorts faster than two columns."""
    bits = (-edges["score"]).view(np.int32)
    codes = _factorize(edges["node"])
    order = np.argsort((codes << 32) + np.where(bits < 0, bits ^ 0x7FFFFFFF, bits))
    offsets = find_run_offsets(codes[order])
    return edges.take(
        order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), degree))]
    )


def _pack_edge_messages(edges: np.ndarray, blocks: BlockPartitioner) -> pa.Table:
    """Serialise edges into one row per source-node block."""
    return pa.table(
        list(_group_by_block(edges, blocks.of(edges["node"]))), names=["block", "edges"]
    )


def _group_by_block(
    values: np.ndarray, block_ids: np.ndarray
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return the distinct block ids and each block's values as bytes. Narrow integer keys sort in linear time."""
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))), kind="stable"
    )
    offsets = find_run_offsets(block_ids[order])
    return block_ids[order[offsets[:-1]]], to_binary_array(
        values.take(order).view(np.uint8), offsets * values.itemsize
    )


def _find_node_indices(requested: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return pc.index_in(requested, pa.array(nodes)).to_numpy()


def _unpack_edge_messages(messages: pa.Table) -> np.ndarray:
    """Deserialise edges, sorting the messages so task retries are deterministic regardless of arrival order."""
    return _concat_binaries(messages["edges"].sort(), _EDGE_DTYPE)


def _concat_binaries(binaries: pa.ChunkedArray, dtype: type | np.dtype) -> np.ndarray:
    return get_bytes_and_offsets(binaries.combine_chunks())[0].view(dtype)
