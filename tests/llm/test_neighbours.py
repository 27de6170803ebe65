import numpy as np
import pytest

from tests.llm.corpus import documents, landed
from tests.support import NAN, assert_rows_equal, table_to_rows
from verdigrid.llm.centroids import CentroidGraph, fit_balanced_centroids
from verdigrid.llm.neighbours import (
    IndexSettings,
    build_index,
    find_exact_neighbours,
    measure_recall,
    search_index,
)
from verdigrid.llm.queries import nearest_embeddings

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(rows, is_query, k=5):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([embedding for _, embedding in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for query_id, vector in zip(ids.tolist(), vectors):
        if is_query(query_id):
            scores = (vectors * vector).sum(axis=1)
            top_k = [
                i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
            ][:k]
            for rank, i in enumerate(top_k, start=1):
                expected.append((query_id, rank, int(ids[i]), float(scores[i])))
    return expected


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))[rng.zipf(1.4, count) % 40]
    vectors = centres + rng.normal(0, 0.5, (count, 16))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    vectors = make_clustered_vectors(12_000).astype(np.float32)
    graph = CentroidGraph.of(fit_balanced_centroids(vectors, 300, seed=0), degree=16)
    nearest = (vectors @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(nearest).max() <= 2.5 * 40
    row_indices, list_ids = graph.assign(vectors, replicas=4, ratio=1.15)
    assert set(np.bincount(row_indices)) == {1, 2, 3, 4}
    assert (
        list_ids[np.searchsorted(row_indices, np.arange(12_000))] == nearest
    ).mean() > 0.999
    assert (
        graph.search(vectors[:600], beam=12)[0][:, 0] == nearest[:600]
    ).mean() >= 0.98


def test_pruned_search_meets_recall_target_with_many_duplicate_vectors(spark):
    vectors = make_clustered_vectors(4000).tolist()
    rows = list(enumerate(vectors + vectors[:1] * 2000))
    df = documents(spark, rows, SCHEMA)
    index = build_index(df, settings=IndexSettings(3000, list_size=50, tile_rows=500))
    assert (
        index.pruning.beam < len(index.graph.centroids) / 3
        and index.trial_recall >= 0.97
    )
    assert index.vectors.filter("size(lists) > 0").count() == len(rows)
    actual = table_to_rows(search_index(index, df.filter("vec_id % 20 = 0")))
    assert (
        recall(
            actual, brute_force_neighbours(rows, lambda query_id: query_id % 20 == 0)
        )
        >= 0.9
    )


def test_handles_edge_case_vectors_and_ties(spark, as_if_huge):
    valid_rows = [
        (5, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (4, [4.0, 0.0]),
        (8, [-1.0, 1.0]),
        (9, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [-float("inf"), 1.0],
    ]
    rows = [
        *valid_rows[:4],
        valid_rows[1],
        (9, [1e300]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=20),
    ]
    df = documents(spark, rows, SCHEMA)
    approximate_df = search_index(build_index(df), df)
    assert_rows_equal(approximate_df, brute_force_neighbours(valid_rows, bool))
    exact_df = find_exact_neighbours(df, df, k=2, tile_rows=2)
    assert_rows_equal(exact_df, brute_force_neighbours(valid_rows, bool, k=2))
    assert measure_recall(approximate_df.filter("rank = 1"), exact_df) == 0.5


def test_query_finds_true_nearest_neighbours(spark, small_data):
    rows = table_to_rows(
        landed(small_data, "embeddings").select(["vec_id", "embedding"])
    )
    expected = brute_force_neighbours(rows, lambda query_id: query_id % 50 == 0)
    actual = table_to_rows(nearest_embeddings(spark, small_data))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    expected_scores = {row[::2]: row[3] for row in expected}
    assert all(
        row[3] == pytest.approx(expected_scores.get(row[::2], row[3]), abs=1e-14)
        for row in actual
    )
