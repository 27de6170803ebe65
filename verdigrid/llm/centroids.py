"""In-memory part of the vector index: balanced centroids and a proximity graph for searching them.

All vectors are unit-normalized, so Euclidean distance gives the same ranking as cosine similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BLOCK_ROWS = 512
_ENTRY_POINTS = 32


def fit_balanced_centroids(
    sample: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Return the centroids of ``num_clusters`` equal-sized clusters, with duplicates removed.

    Uses bisecting k-means, with each split constrained to keep cluster sizes proportional.
    """
    rng = np.random.default_rng(seed)
    centroids = []
    stack = [(sample, min(num_clusters, len(sample)))]
    while stack:
        vectors, k = stack.pop()
        if k == 1:
            centroid = vectors.mean(axis=0)
            norm = np.linalg.norm(centroid)
            centroids.append(centroid / norm if norm > 1e-6 else vectors[0])
            continue
        split_index = len(vectors) * (k // 2) // k
        direction = rng.normal(size=vectors.shape[1]).astype(np.float32)
        for _ in range(12):
            left, right = np.split(
                vectors[np.argsort(vectors @ direction, kind="stable")], [split_index]
            )
            direction = right.mean(axis=0) - left.mean(axis=0)
        stack += (left, k // 2), (right, k - k // 2)
    centroids = np.array(centroids, np.float32)
    return centroids[
        np.sort(np.unique(centroids.round(5), axis=0, return_index=True)[1])
    ]


@dataclass(frozen=True)
class CentroidGraph:
    """Graph of centroids with nearest-neighbour links and a few long-range links."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, degree: int) -> CentroidGraph:
        """Build the graph, linking each centroid to its ``degree`` nearest neighbours.

        Long-range links at index offsets 1, 2, 4, ... make every centroid reachable in a few hops.
        """
        count = len(centroids)
        knn_links = [
            _top_k_indices(block @ centroids.T, degree + 1)
            for block in _split_into_blocks(centroids)
        ]
        long_range_links = (
            np.arange(count)[:, None] + 2 ** np.arange(count.bit_length())
        ) % count
        links = np.sort(np.hstack([np.vstack(knn_links), long_range_links]), axis=1)
        is_duplicate = np.diff(links, axis=1, prepend=-1) == 0
        return cls(
            centroids,
            np.where(is_duplicate, np.arange(count)[:, None], links).astype(np.int32),
        )

    def assign(
        self, vectors: np.ndarray, replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign vectors to posting lists, returning parallel arrays of row indices and list ids.

        Each vector goes to its nearest list, and boundary vectors go to up to ``replicas`` lists.
        An additional list qualifies if its centroid is at most ``ratio`` times as far as the
        nearest one, and is closer to the vector than to every centroid already selected.
        """
        candidate_blocks, mask_blocks = [], []
        for block in _split_into_blocks(vectors):
            cosines = block @ self.centroids.T
            list_ids = _top_k_indices(cosines, 2 * replicas)
            cosines = np.take_along_axis(cosines, list_ids, axis=1)
            selected = _cosine_to_distance(cosines) <= ratio * _cosine_to_distance(
                cosines[:, :1]
            )
            centroids = self.centroids[list_ids]
            pairwise_cosines = centroids @ centroids.transpose(0, 2, 1)
            for rank in range(1, list_ids.shape[1]):
                occluded = selected[:, :rank] & (
                    pairwise_cosines[:, rank, :rank] > cosines[:, rank, None]
                )
                selected[:, rank] &= ~occluded.any(axis=1) & (
                    selected[:, :rank].sum(axis=1) < replicas
                )
            candidate_blocks.append(list_ids)
            mask_blocks.append(selected)
        rows, ranks = np.nonzero(np.vstack(mask_blocks))
        return rows, np.vstack(candidate_blocks)[rows, ranks]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` nearest list ids and distances, using best-first search."""
        results = [
            self._walk(block, min(beam, len(self.links)))
            for block in _split_into_blocks(queries)
        ]
        list_ids, distances = zip(*results)
        return np.vstack(list_ids), np.vstack(distances)

    def _walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        entry_points = np.arange(
            0, len(self.links), max(1, len(self.links) // max(beam, _ENTRY_POINTS))
        )
        cosines = queries @ self.centroids[entry_points].T
        nearest = _top_k_indices(cosines, beam)
        list_ids = entry_points[nearest]
        distances = _cosine_to_distance(np.take_along_axis(cosines, nearest, axis=1))
        unexplored = np.ones(list_ids.shape, bool)
        visited = np.zeros((len(queries), len(self.links)), bool)
        visited[:, entry_points] = True
        while len(active := np.flatnonzero(unexplored.any(axis=1))):
            best = np.where(unexplored[active], distances[active], np.inf).argmin(
                axis=1
            )
            unexplored[active, best] = False
            neighbours = self.links[list_ids[active, best]]
            is_new = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            cosines = (self.centroids[neighbours] @ queries[active, :, None])[:, :, 0]
            new_distances = np.where(is_new, _cosine_to_distance(cosines), np.inf)
            order = np.argsort(np.hstack([distances[active], new_distances]), axis=1)[
                :, :beam
            ]
            for current, new in (
                (list_ids, neighbours),
                (distances, new_distances),
                (unexplored, is_new),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], new]), order, axis=1
                )
        return list_ids, distances


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_BLOCK_ROWS, len(rows), _BLOCK_ROWS))


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _top_k_indices(cosines: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` largest cosines in each row, largest first."""
    k = min(k, cosines.shape[1])
    top_k = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    order = np.argsort(-np.take_along_axis(cosines, top_k, axis=1), axis=1)
    return np.take_along_axis(top_k, order, axis=1)
