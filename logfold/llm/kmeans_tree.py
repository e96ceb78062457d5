"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009).

The tree stores only centroids, so it is small enough to be serialised with the tasks that use it to
assign rows to leaves and route queries.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """The centroid and child ids of each node. Node 0 is the root, and leaves have no children."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, points: np.ndarray, branching: int, leaf_size: int, seed: int) -> Self:
        """Split nodes until every leaf has at most ``leaf_size`` distinct points."""
        rng = np.random.default_rng(seed)
        centroids = [np.zeros(points.shape[1])]
        children = [range(0)]
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) <= leaf_size:
                continue
            child_centroids, labels = _k_means(
                node_points,
                min(branching, math.ceil(len(node_points) / leaf_size)),
                rng,
            )
            if len(child_centroids) > 1:
                children[node] = range(
                    len(centroids), len(centroids) + len(child_centroids)
                )
                centroids.extend(child_centroids)
                children.extend([range(0)] * len(child_centroids))
                stack += [
                    (child, node_points[labels == i])
                    for i, child in enumerate(children[node])
                ]
        return cls(np.array(centroids), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf id of each point, found by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if len(indices) and (children := self.children[node]):
                labels = _relative_squared_distances(
                    points[indices], self.centres[children]
                ).argmin(axis=1)
                stack += [
                    (child, indices[labels == i]) for i, child in enumerate(children)
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        Each descent pushes the unexplored branches onto a priority queue keyed by distance to the
        query, and the next descent starts from the nearest one.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                centroids = self.centres[children.start : children.stop]
                (_, node), *siblings = sorted(
                    zip(
                        _relative_squared_distances(query, centroids).tolist(), children
                    )
                )
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield node


def _k_means(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` centroids and each point's cluster label, using k-means++ initialisation."""
    initial_centroids = [points[rng.integers(len(points))]]
    min_sq_dists = np.full(len(points), np.inf)
    while len(initial_centroids) < k:
        min_sq_dists = np.minimum(
            min_sq_dists, ((points - initial_centroids[-1]) ** 2).sum(axis=1)
        )
        if not min_sq_dists.any():
            break
        initial_centroids.append(
            points[rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())]
        )
    centroids = np.array(initial_centroids)
    for _ in range(_ITERATIONS):
        nonempty_clusters, labels = np.unique(
            _relative_squared_distances(points, centroids).argmin(axis=1),
            return_inverse=True,
        )
        centroids = np.array(
            [points[labels == i].mean(axis=0) for i in range(len(nonempty_clusters))]
        )
    return centroids, labels


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T
