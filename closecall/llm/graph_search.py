"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a *beam* of the best nodes visited so far. Each iteration expands the nodes newly added
to the beam, and the search stops when no beam improves. The required search effort grows with the table,
so recall is measured against brute force and the search continues until it reaches the target.
"""

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closecall.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    flat,
    list_lengths,
    lengths_to_offsets,
    find_run_offsets,
)
from closecall.llm.frames import checkpoint_and_release_shuffles, bind_once
from closecall.llm.neighbour_graph import (
    BlockPartitioner,
    NeighbourGraph,
    refine_graph,
    sort_vectors_by_node,
)
from closecall.llm.vectors import to_matrix, magnitude, select_valid_vectors

_BEAM_TYPE = "array<struct<cost: float, node: long>>"
_REQUEST_SCHEMA = (
    "block int, search long, direction array<float>, bar float, candidates binary"
)
_ENTRY_NODES = 32
_SEARCHES_PER_SPLIT = 128

# This sample size estimates a recall of 0.95 with a standard error under 0.01, at any table size.
_PROBES = 512

# NN-descent has converged once the fraction of new edges drops to this value (Dong et al., 2011).
_CONVERGENCE_THRESHOLD = 0.001

_log = logging.getLogger(__name__)


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam_width: int = 128,
    exclude_own_id: bool = True,
    target_recall: float = 0.95,
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each row of ``queries`` (vec_id, embedding).

    Returns query_id, rank, vec_id and score. ``score`` is the double-precision inner product of the
    original vectors, with ties broken by the smaller id. A query that equals an indexed vector also
    uses that node as an entry point. Identical queries share one search.

    The initial beam width is ``beam_width``. The graph is refined and the width doubled until recall@k
    on a sample of queries reaches ``target_recall``. Recall counts distinct vectors other than the query.

    On both the query and index sides, rows are dropped if the id is null or the vector is null, zero or
    has null or non-finite components. Shorter vectors are zero-padded, and rows that share an id count
    as one vector. Other columns are ignored. The result is empty if either side is empty.
    """
    if not 0 <= target_recall <= 1:
        raise ValueError("target_recall must lie in 0..1")
    valid_queries = checkpoint_and_release_shuffles(
        select_valid_vectors(queries).toDF("query_id", "embedding")
    )
    searches = valid_queries.groupBy("embedding").agg(F.min("query_id").alias("search"))
    searches = checkpoint_and_release_shuffles(
        searches.join(graph.nodes.select("embedding", "node"), "embedding", "left")
    )
    beams = _search_to_target_recall(
        graph, searches, k, max(beam_width, k + 1), target_recall
    )

    products = F.zip_with(
        "query", "embedding", lambda a, b: F.coalesce(a.cast("double") * b, F.lit(0.0))
    )
    scored = (
        beams.join(searches.selectExpr("search", "embedding AS query"), "search")
        .select("search", "query", F.explode("beam.node").alias("node"))
        .join(graph.nodes, "node")
        .select(
            "search",
            "node",
            F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x).alias("score"),
        )
    )
    # Only the k + 1 smallest ids in a group of identical vectors can appear in a result.
    members = _select_top_n(
        graph.members, Window.partitionBy("node").orderBy("vec_id"), k + 1
    ).drop("rank")
    nearest_first = (F.desc("score"), "vec_id")
    top_matches = _select_top_n(
        scored.join(members, "node"),
        Window.partitionBy("search").orderBy(*nearest_first),
        k + 1,
    )
    neighbours = valid_queries.join(searches.select("embedding", "search"), "embedding")
    neighbours = neighbours.join(
        checkpoint_and_release_shuffles(top_matches.drop("rank")), "search"
    )
    if exclude_own_id:
        neighbours = neighbours.filter("vec_id != query_id")
    ranked = _select_top_n(
        neighbours, Window.partitionBy("query_id").orderBy(*nearest_first), k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _select_top_n(df: DataFrame, window: WindowSpec, n: int) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= n)


def _search_to_target_recall(
    graph: NeighbourGraph,
    searches: DataFrame,
    k: int,
    beam_width: int,
    target_recall: float,
) -> DataFrame:
    """Return the final beam of each search, sorted by ascending cost (the negated inner product)."""
    unit_vector = F.transform(
        F.slice("embedding", 1, graph.width),
        lambda x: (x / F.col("size")).cast("float"),
    )
    searches = searches.withColumn("size", magnitude(F.col("embedding")))
    searches = searches.select("search", "node", unit_vector.alias("direction"))
    recall_sample = checkpoint_and_release_shuffles(
        searches.orderBy(F.xxhash64("search"), "search").limit(_PROBES)
    )
    ground_truth = _compute_exact_beams(graph, recall_sample, k + 1).withColumnRenamed(
        "beam", "truth"
    )
    ground_truth = checkpoint_and_release_shuffles(
        ground_truth.join(recall_sample.select("search", "node"), "search")
    )

    empty_beam = F.array().cast(_BEAM_TYPE)
    initial_frontier = F.array_compact(F.array("node"))
    state = searches.select(
        "search",
        "direction",
        empty_beam.alias("beam"),
        initial_frontier.alias("frontier"),
    )
    n_entries = _ENTRY_NODES
    while True:
        beams = _run_beam_search(graph, state, beam_width, n_entries)
        recall = _compute_recall(beams, ground_truth, k)
        _log.info(
            "beams of %d among %d nodes have a recall of %.3f",
            beam_width,
            graph.n_nodes,
            recall,
        )
        if recall >= target_recall:
            return beams.select("search", "beam")
        beam_width = 2 * beam_width
        n_entries = 2 * n_entries
        if beam_width >= graph.n_nodes:
            # Fall back to brute force: a beam this wide would scan the graph anyway, but miss unreachable nodes.
            return _compute_exact_beams(graph, searches, beam_width)
        graph = refine_graph(graph, max(graph.unsettled / 2, _CONVERGENCE_THRESHOLD))
        state = beams.withColumn("frontier", F.col("beam.node"))


def _compute_exact_beams(
    graph: NeighbourGraph, searches: DataFrame, beam_width: int
) -> DataFrame:
    """Compute exact beams by brute force, scoring every search against every block."""
    block = F.explode(F.sequence(F.lit(0), F.lit(graph.search_blocks.n - 1))).alias(
        "block"
    )
    requests = searches.select(block, "search", "direction")
    requests = requests.withColumns(
        {"bar": F.lit(None).cast("float"), "candidates": F.lit(None).cast("binary")}
    )
    scored = _score_candidates(graph, requests, beam_width, graph.n_nodes + 1).select(
        "search", F.inline("found")
    )
    top_nodes = _select_top_n(
        scored, Window.partitionBy("search").orderBy("cost", "node"), beam_width
    )
    return top_nodes.groupBy("search").agg(
        F.sort_array(F.collect_list(F.struct("cost", "node"))).alias("beam")
    )


def _compute_recall(beams: DataFrame, ground_truth: DataFrame, k: int) -> float:
    """Compute recall@k over the sampled searches, counting ties with a true neighbour as hits.

    The query's own node is excluded because the search starts from it.
    """

    def get_top_k_costs(beam_col: str) -> Column:
        return F.slice(
            F.filter(beam_col, lambda entry: ~entry["node"].eqNullSafe(F.col("node"))),
            1,
            k,
        )["cost"]

    costs = ground_truth.join(beams, "search").select(
        get_top_k_costs("truth").alias("wanted"), get_top_k_costs("beam").alias("found")
    )
    hits = F.filter("found", lambda cost: cost <= F.array_max("wanted"))
    n_hits, n_expected = costs.agg(F.sum(F.size(hits)), F.sum(F.size("wanted"))).first()
    return n_hits / n_expected if n_expected else 1.0


def _run_beam_search(
    graph: NeighbourGraph, state: DataFrame, beam_width: int, n_entries: int
) -> DataFrame:
    """Iterate each search in ``state`` (search, direction, beam, frontier) until its beam converges."""
    entry_requests = state.select(
        graph.search_blocks.of_column("search"), "search", "direction"
    )
    requests = _build_score_requests(graph, state, beam_width).unionByName(
        entry_requests, allowMissingColumns=True
    )
    finished = None
    while True:
        scored = _score_candidates(graph, requests, beam_width, n_entries)
        scored = scored.groupBy("search").agg(
            F.flatten(F.collect_list("found")).alias("found")
        )
        merged_beam = bind_once(
            F.sort_array(F.concat("beam", F.coalesce("found", F.array()))),
            _deduplicate_sorted,
        )
        state = state.join(scored, "search", "left").withColumn(
            "next", F.slice(merged_beam, 1, beam_width)
        )
        frontier = F.array_except("next.node", "beam.node").alias("frontier")
        state = checkpoint_and_release_shuffles(
            state.select("search", "direction", F.col("next").alias("beam"), frontier)
        )
        converged = state.filter(F.size("frontier") == 0).drop("frontier")
        finished = converged if finished is None else finished.union(converged)
        state = state.filter(F.size("frontier") > 0)
        if state.isEmpty():
            return finished
        requests = _build_score_requests(graph, state, beam_width)


def _deduplicate_sorted(ordered: Column) -> Column:
    """Deduplicate a sorted beam by node. Unlike ``array_distinct``, this takes linear time for structs."""
    return F.filter(
        ordered,
        lambda entry, i: ~entry["node"].eqNullSafe(F.get(ordered, i - 1)["node"]),
    )


def _build_score_requests(
    graph: NeighbourGraph, state: DataFrame, beam_width: int
) -> DataFrame:
    """Build one request per search and block for frontier nodes and their neighbours not yet in the beam."""
    frontier_links = state.select("search", F.explode("frontier").alias("node")).join(
        graph.links, "node"
    )
    neighbours = (
        frontier_links.repartition("search")
        .groupBy("search")
        .agg(F.flatten(F.collect_list("links")).alias("reached"))
    )
    candidates = state.join(neighbours, "search").select(
        "search",
        "direction",
        F.get("beam.cost", beam_width - 1).alias("bar"),
        F.array_except(F.concat("frontier", "reached"), "beam.node").alias(
            "candidates"
        ),
    )
    partitioner = graph.search_blocks
    return candidates.mapInArrow(
        lambda batches: _split_by_block(batches, partitioner), _REQUEST_SCHEMA
    )


def _split_by_block(
    batches: Iterable[pa.RecordBatch], partitioner: BlockPartitioner
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SEARCHES_PER_SPLIT):
            chunk = batch.slice(start, _SEARCHES_PER_SPLIT)
            nodes = flat(chunk["candidates"])
            key = np.repeat(
                np.arange(len(chunk)), list_lengths(chunk["candidates"])
            ) * partitioner.n + partitioner.of(nodes)
            order = np.argsort(key)
            offsets = find_run_offsets(key[order])
            row, block = np.divmod(key[order[offsets[:-1]]], partitioner.n)
            requests = (
                chunk.drop_columns("candidates")
                .take(row)
                .add_column(0, "block", pa.array(block, pa.int32()))
            )
            yield requests.append_column(
                "candidates", to_binary_array(nodes[order], offsets)
            )


def _score_candidates(
    graph: NeighbourGraph, requests: DataFrame, beam_width: int, n_entries: int
) -> DataFrame:
    """Score each request's candidates and return the best ones within its cost threshold (``bar``).

    A request without candidates is scored against up to ``n_entries`` entry nodes from its block.
    Each task keeps its block's vectors in memory and streams the requests, so it can handle any number.
    """
    n_dims = graph.width

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector_batches, nodes, matrix = [], None, None
        for batch in batches:
            n_vectors = batch["search"].null_count
            if n_vectors:
                vector_batches.append(
                    batch.slice(0, n_vectors).select(["node", "vector"])
                )
            if n_vectors < len(batch) and vector_batches:
                if nodes is None:
                    rows, matrix = sort_vectors_by_node(
                        pa.Table.from_batches(vector_batches)
                    )
                    nodes = rows["node"].to_numpy()
                yield _score_request_batch(
                    batch.slice(n_vectors), nodes, matrix, n_dims, beam_width, n_entries
                )

    vectors = graph.links.select(
        graph.search_blocks.of_column("node"), "node", "vector"
    )
    partitioned = graph.search_blocks.dealt(
        vectors.unionByName(requests, allowMissingColumns=True)
    )
    return partitioned.sortWithinPartitions(F.col("search").isNotNull()).mapInArrow(
        score_partition, f"search long, found {_BEAM_TYPE}"
    )


def _score_request_batch(
    requests: pa.RecordBatch,
    nodes: np.ndarray,
    matrix: np.ndarray,
    n_dims: int,
    beam_width: int,
    n_entries: int,
) -> pa.RecordBatch:
    candidates, offsets = get_bytes_and_offsets(requests["candidates"].fill_null(b""))
    candidate_indices = pc.index_in(
        candidates.view(np.int64), pa.array(nodes)
    ).to_numpy()
    query_vectors = to_matrix(requests["direction"], n_dims, np.float32)
    thresholds = requests["bar"].fill_null(np.inf).to_numpy()
    entry_indices = np.arange(0, len(nodes), 1 + len(nodes) // n_entries)
    result_indices = []
    costs = []
    for indices, query_vector, threshold in zip(
        np.split(candidate_indices, offsets[1:-1] // 8), query_vectors, thresholds
    ):
        indices = indices if len(indices) else entry_indices
        # Unlike a matrix product, einsum gives the same floating-point rounding regardless of row position.
        cost = -np.einsum("ij,j->i", matrix.take(indices, axis=0), query_vector)
        selected = np.flatnonzero(cost <= threshold)
        if len(selected) > beam_width:
            selected = np.flatnonzero(
                cost <= np.partition(cost, beam_width - 1)[beam_width - 1]
            )
            selected = selected[
                np.lexsort((indices[selected], cost[selected]))[:beam_width]
            ]
        result_indices.append(indices[selected])
        costs.append(cost[selected])
    results = pa.StructArray.from_arrays(
        [np.concatenate(costs), nodes[np.concatenate(result_indices)]], ["cost", "node"]
    )
    return pa.record_batch(
        {
            "search": requests["search"],
            "found": to_list_array(
                results, lengths_to_offsets(list(map(len, result_indices)))
            ),
        }
    )
