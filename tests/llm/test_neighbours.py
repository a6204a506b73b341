from collections import defaultdict

import numpy as np
import pytest

from closecall.llm.graph_search import find_nearest_neighbours
from closecall.llm.neighbour_graph import build_neighbour_graph
from tests.llm.corpus import embeddings, make_invalid_vectors


def collect_neighbours_by_query(neighbours_df):
    by_query = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(by_query[row.query_id])
    return by_query


def brute_force_top_k(matrix, query, k, exclude_id=None):
    scores = (matrix.astype(float) * query).sum(axis=1)
    return [
        (i, scores[i])
        for i in np.argsort(-scores, kind="stable")[: k + 1]
        if i != exclude_id
    ][:k]


def test_recall_for_indexed_and_new_queries_with_clusters_and_unequal_norms(spark):
    rng = np.random.default_rng(1)
    clusters = np.repeat(rng.normal(size=(10, 24)), 100, axis=0) + rng.normal(
        scale=0.05, size=(1000, 24)
    )
    matrix = np.vstack(
        [rng.normal(size=(3000, 24)) * rng.uniform(0.5, 1.5, (3000, 1)), clusters]
    ).astype(np.float32)
    queries = {i: matrix[i] for i in range(0, len(matrix), 40)}
    queries |= dict(enumerate(rng.normal(size=(50, 24)).astype(np.float32), 10_000))

    graph = build_neighbour_graph(
        embeddings(spark, list(enumerate(matrix))), block_nodes=900
    )
    actual = collect_neighbours_by_query(
        find_nearest_neighbours(graph, embeddings(spark, list(queries.items())), k=10)
    )
    hits = 0
    for query_id, query in queries.items():
        ids, scores = map(list, zip(*actual[query_id]))
        assert len(set(ids) - {query_id}) == 10 and scores == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(matrix[ids].astype(float) @ query, rel=1e-12)
        hits += len(
            set(ids) & {i for i, _ in brute_force_top_k(matrix, query, 10, query_id)}
        )
    assert hits >= 0.95 * 10 * len(queries)


@pytest.mark.parametrize("n_vectors, degree, k", [(1000, 16, 10), (60, 1, 30)])
def test_search_widens_narrow_beam_to_maintain_recall(spark, n_vectors, degree, k):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(n_vectors, 64)).astype(np.float32)
    queries = list(enumerate(rng.normal(size=(100, 64)).astype(np.float32), 10_000))
    graph = build_neighbour_graph(
        embeddings(spark, list(enumerate(matrix))), degree=degree
    )
    actual = collect_neighbours_by_query(
        find_nearest_neighbours(graph, embeddings(spark, queries), k, beam_width=k + 1)
    )
    hits = sum(
        len(dict(actual[i]).keys() & dict(brute_force_top_k(matrix, query, k)))
        for i, query in queries
    )
    assert hits >= 0.95 * k * len(queries)


def test_nn_descent_starts_with_most_true_neighbours(spark):
    matrix = np.random.default_rng(4).normal(size=(6000, 64)).astype(np.float32)
    graph = build_neighbour_graph(
        embeddings(spark, list(enumerate(matrix))), settled=1.0
    )
    links = dict(graph.links.select("node", "links").collect())
    assert len(links) == len(matrix)
    hits = sum(
        len(dict(brute_force_top_k(matrix, matrix[i], 10, i)).keys() & set(links[i]))
        for i in range(100)
    )
    assert hits >= 0.7 * 10 * 100


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    rng = np.random.default_rng(2)
    matrix = np.vstack([rng.integers(1, 4, (60, 3)) * [1, -1, 1], [[3, -3, 3]] * 40])
    matrix = rng.permutation(matrix).astype(np.float32)
    vectors = embeddings(
        spark,
        [
            *enumerate(matrix),
            *make_invalid_vectors(100, 3),
            (7, matrix[7]),
            (None, [9.0, 0, 9]),
        ],
    )
    actual = collect_neighbours_by_query(
        find_nearest_neighbours(build_neighbour_graph(vectors), vectors, k=45)
    )
    assert actual == {
        i: brute_force_top_k(matrix, query, 45, i) for i, query in enumerate(matrix)
    }


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], {}),
        ([(1, [1.0])], {}),
        (
            [(-5, [2.0]), (2**62, [-3.0, 1.0])],
            {-5: [(2**62, -6.0)], 2**62: [(-5, -6.0)]},
        ),
    ],
)
def test_fewer_than_k_candidates(spark, rows, expected):
    vectors = embeddings(spark, rows)
    assert (
        collect_neighbours_by_query(
            find_nearest_neighbours(build_neighbour_graph(vectors), vectors, k=20)
        )
        == expected
    )
