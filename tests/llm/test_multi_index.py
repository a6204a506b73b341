import numpy as np
import pytest

from closecall.llm import multi_index
from closecall.llm.cliques import NO_CLIQUE, fit_cliques
from closecall.llm.multi_index import (
    MultiIndex,
    group_similar_embeddings,
    fit_multi_index,
)
from tests.llm.corpus import (
    embeddings,
    reference_connected_components,
    make_invalid_vectors,
)


def make_clustered_vectors(n_centroids, seed):
    """Generate pairs on both sides of the similarity threshold, plus one near- and one exact-duplicate cluster."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(n_centroids, 16))
    near_duplicates = np.vstack([centroids, np.tile(centroids[0], (150, 1))])
    near_duplicates = (
        near_duplicates + rng.normal(scale=0.27, size=near_duplicates.shape)
    ) * rng.uniform(0.1, 9, (len(near_duplicates), 1))
    return rng.permutation(
        np.vstack([centroids, near_duplicates, np.tile(centroids[1], (200, 1))])
    ).astype(np.float32)


def make_overlapping_clusters(seed):
    """Generate two overlapping clusters, each with a dense core and sparse border points, plus background noise."""
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        [np.eye(16)[0], np.eye(16)[0] + 0.45 * np.eye(16)[1]], 250, axis=0
    )
    noise_scale = rng.choice([0.01, 0.01, 0.01, 0.04, 0.07], (len(centroids), 1))
    cluster_points = centroids + noise_scale * rng.normal(size=centroids.shape)
    return rng.permutation(
        np.vstack([cluster_points, cluster_points[::50], rng.normal(size=(300, 16))])
    ).astype(np.float32)


def exact_adjacency_matrix(vectors):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_probes_cells_within_margin_in_distance_order():
    rng = np.random.default_rng(1)
    index = MultiIndex((rng.normal(size=(6, 3)), rng.normal(size=(6, 2))), 4.0)
    points = rng.normal(size=(50, 5))
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    for point, probed_cells in zip(
        points, index.visits(points).to_pylist(), strict=True
    ):
        distances = ((centroids - point) ** 2).sum(axis=1)
        assert probed_cells == [
            cell
            for cell in np.argsort(distances)
            if distances[cell] <= distances.min() + 4
        ]


def test_exhaustive_search_with_small_tiles_matches_brute_force(spark):
    vectors = make_clustered_vectors(120, seed=2)
    adjacency = exact_adjacency_matrix(vectors)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(vectors))
    ]
    invalid_rows = make_invalid_vectors(len(vectors), 16)

    rows = [*enumerate(vectors), *invalid_rows, (0, vectors[0]), (None, vectors[0])]
    actual = group_similar_embeddings(
        embeddings(spark, rows), target_recall=1, block_size=64
    ).collect()
    assert len(actual) == len(rows)
    assert set(map(tuple, actual)) == {
        *expected,
        *((i, 0, i, True) for i, _ in invalid_rows),
        (None, 0, None, True),
    }


def test_recall_meets_target_for_pairs_near_threshold(spark):
    vectors = make_clustered_vectors(2000, seed=3)
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    actual = group_similar_embeddings(
        embeddings(spark, list(enumerate(vectors))), cell_size=16, sample_size=1000
    )
    n_links = actual.orderBy("vec_id").toArrow()["n_links"].to_numpy()
    assert (n_links <= expected).all() and n_links[expected == 1].mean() >= 0.97


def test_all_clique_pairs_meet_similarity_threshold_in_2d():
    angles = np.linspace(-0.3, 0.3, 1001)
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    members = unit_vectors[
        fit_cliques(unit_vectors, 0.95, least_share=0.5, seed=0).of(unit_vectors)
        != NO_CLIQUE
    ]
    assert 0.95 <= (members @ members.T).min() < 0.951


def test_cluster_with_dedicated_codeword_probes_one_cell():
    points = np.random.default_rng(6).normal(size=(2001, 64))
    centroid, unit_vectors = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [1]
    )
    with_codeword, without_codeword = (
        fit_multi_index(unit_vectors, centroids, 100, 0.95, 0.99, 0)
        for centroids in (centroid, centroid[:0])
    )
    assert (
        len(with_codeword.visits(centroid)[0])
        == 1
        < len(without_codeword.visits(centroid)[0])
    )


def test_overlapping_clusters_with_border_points_match_brute_force(spark):
    vectors = make_overlapping_clusters(seed=4)
    adjacency = exact_adjacency_matrix(vectors)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    actual = group_similar_embeddings(
        embeddings(spark, list(enumerate(vectors))), target_recall=1, block_size=64
    )
    expected = [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(vectors))
    ]
    assert sorted(map(tuple, actual.collect())) == expected


def test_dense_cluster_links_are_counted_without_pairwise_verification(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    original_verified_tiles = multi_index._verified_tiles
    captured_tiles = []

    def verified_tiles_spy(*args):
        captured_tiles.append(original_verified_tiles(*args))
        return captured_tiles[-1]

    monkeypatch.setattr(multi_index, "_verified_tiles", verified_tiles_spy)
    vectors = np.vstack(
        [1 + rng.normal(scale=0.03, size=(20_000, 16)), rng.normal(size=(500, 16))]
    )
    actual = group_similar_embeddings(
        embeddings(spark, list(enumerate(vectors.astype(np.float32))))
    )
    assert actual.filter("n_links = 19999 AND component_id = 0").count() == 20_000
    assert captured_tiles[0].isEmpty()


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(4, [2.0])], [(4, 0, 4, True)]),
        (
            [(1, [3.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])],
            [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
        ),
    ],
)
def test_handles_small_inputs_and_mixed_dimensions(spark, rows, expected):
    assert (
        sorted(map(tuple, group_similar_embeddings(embeddings(spark, rows)).collect()))
        == expected
    )
