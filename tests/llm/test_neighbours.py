import math

import numpy as np
import pytest

from logfold.llm.kmeans_tree import KMeansTree
from logfold.llm.neighbours import TreeIndex, nearest_neighbours
from tests.comparing import rows
from tests.llm.corpus import table, with_conflicting_columns


def make_vectors_df(spark, records):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", records)
    )


def brute_force_knn(points: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    neighbours = []
    for query in range(0, len(points), query_stride):
        scores = (unit_vectors * unit_vectors[query]).sum(axis=1)
        ranked_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query
        ]
        neighbours += [
            (query, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return neighbours


def recall(results: list[tuple], ground_truth: list[tuple]) -> float:
    scores = {(query, vec_id): score for query, _, vec_id, score in ground_truth}
    hits = [
        (score, scores[query, vec_id])
        for query, _, vec_id, score in results
        if (query, vec_id) in scores
    ]
    assert all(
        actual == pytest.approx(expected, abs=1e-12) for actual, expected in hits
    )
    return len(hits) / len(ground_truth)


def test_calibration_generalizes_to_other_queries_and_prunes_most_leaves(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=5000)]
    points += 0.5 * rng.normal(size=points.shape)
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    queries_df = vectors_df.where("vec_id % 10 = 0")

    index = TreeIndex.build(vectors_df, sample_rows=2000, leaf_rows=50, block_rows=400)
    calibration = index.calibrate(queries_df, 5, 0.96, sample_queries=100)
    actual = rows(index.search(queries_df, 5, calibration.leaf_visits))
    assert index.rows.count() == 5000 and len(actual) == 2500
    assert (
        calibration.recall >= 0.96
        and recall(actual, brute_force_knn(points, 10, 5)) >= 0.9
    )
    assert calibration.leaf_visits < len(index.router.cells) / 4


def test_breaks_ties_by_lowest_id_when_duplicate_vectors_span_many_blocks(spark):
    points = np.random.default_rng(1).normal(size=(600, 8))
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 4 = 0"), 5, recall=1.0, block_rows=40
    )
    assert [row[:3] for row in rows(neighbours_df)] == [
        row[:3] for row in brute_force_knn(points, 4, 5)
    ]


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (1, [1e300, 1e300]),
        (2, [-3.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    actual = rows(
        nearest_neighbours(vectors_df, vectors_df.where("vec_id NOT IN (1, 2)"), 5)
    )
    assert actual == [(0, 1, 1, pytest.approx(math.sqrt(0.5))), (0, 2, 2, -1.0)]


def test_empty_vectors_or_queries_return_no_neighbours(spark):
    vectors_df = make_vectors_df(spark, [(0, [1.0]), (1, [2.0])])
    empty_df = make_vectors_df(spark, [])
    assert nearest_neighbours(empty_df, vectors_df, 5).count() == 0
    assert nearest_neighbours(vectors_df, empty_df, 5).count() == 0


def test_traversal_starts_at_assigned_leaf_and_visits_every_leaf_once():
    points = np.random.default_rng(2).normal(size=(500, 4))
    tree = KMeansTree.fit(points, branching=3, leaf_size=10, seed=0)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    for point, assigned_leaf in zip(points[:50], tree.leaves_of(points)):
        visit_order = list(tree.best_bins_first(point))
        assert visit_order[0] == assigned_leaf and sorted(visit_order) == leaves
