"""A hierarchical k-means tree over unit vectors with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Internal node n has `children[n]`, whose centroids are the rows of `centres[n]`.

    A negative child c encodes leaf id `~c`. Leaves are numbered depth first, so nearby ids are close in vector space.
    """

    centres: list[np.ndarray]
    children: list[list[int]]
    leaf_count: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaf_size: float, branching: int = 32, seed: int = 0
    ) -> "KMeansTree":
        """Recursively partition the sample with spherical k-means until each leaf has about `leaf_size` vectors."""
        rng = np.random.default_rng(seed)
        centres: list[np.ndarray] = []
        children: list[list[int]] = []
        leaf_count = 0

        def build_subtree(points: np.ndarray) -> int:
            nonlocal leaf_count
            node = len(centres)
            child_centres, labels = _kmeans(
                points, int(np.clip(round(len(points) / leaf_size), 1, branching)), rng
            )
            centres.append(child_centres)
            children.append([])
            for cluster_id in range(len(child_centres)):
                cluster_points = points[labels == cluster_id]
                if 1.5 * leaf_size <= len(cluster_points) < len(points):
                    children[node].append(build_subtree(cluster_points))
                else:
                    children[node].append(~leaf_count)
                    leaf_count += 1
            return node

        build_subtree(np.unique(sample, axis=0))
        return cls(centres, children, leaf_count)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if node < 0:
                leaf_ids[indices] = ~node
                continue
            nearest = (vectors[indices] @ self.centres[node].T).argmax(axis=1)
            stack += [
                (self.children[node][child], indices[nearest == child])
                for child in np.unique(nearest)
            ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue. After reaching a leaf,
        the search resumes from the queued branch with the nearest centre, regardless of depth.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while node >= 0:
                (_, node), *siblings = sorted(
                    zip((-(self.centres[node] @ query)).tolist(), self.children[node])
                )
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield ~node


def _kmeans(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return up to `max_clusters` unit-length centres and each point's cluster label."""
    centres = points[
        rng.choice(len(points), min(max_clusters, len(points)), replace=False)
    ]
    for _ in range(_ITERATIONS):
        membership = (points @ centres.T).argmax(axis=1) == np.arange(len(centres))[
            :, None
        ]
        sums = membership @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-30), centres)
    non_empty_clusters, labels = np.unique(
        (points @ centres.T).argmax(axis=1), return_inverse=True
    )
    return centres[non_empty_clusters], labels
