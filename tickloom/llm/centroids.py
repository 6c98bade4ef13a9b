"""In-memory structures of a vector index: balanced centroids and their search graph."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickloom.llm.support.vectors import squared_distances, squared_norms

_SPLIT_PASSES = 8
_REFINING_PASSES = 12
_MAX_REFINE_CENTROIDS = 256
_IMBALANCE_PENALTY = 0.02
_NEAR_LINKS, _FAR_LINKS = 24, 6
_MIN_ENTRY_POINTS = 32
_POINT_BATCH_SIZE = 512


def fit_balanced_centroids(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit up to ``n_centroids`` distinct centroids with roughly equal cluster sizes."""
    regions = _bisect_points(points, n_centroids, _MAX_REFINE_CENTROIDS)
    centroids = np.concatenate(
        [_refine_centroids(members, n_clusters) for members, n_clusters in regions]
    )
    return np.unique(centroids.round(6), axis=0)


@dataclass(frozen=True)
class CentroidGraph:
    """Graph linking each centroid to its nearest neighbours, random nodes and a ring successor."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> CentroidGraph:
        n_centroids = len(centroids)
        rng = np.random.default_rng(0)
        degree = min(_NEAR_LINKS + _FAR_LINKS + 1, n_centroids)
        links = []
        for start in range(0, n_centroids, _POINT_BATCH_SIZE):
            distances = squared_distances(
                centroids[start : start + _POINT_BATCH_SIZE], centroids
            )
            rows = np.arange(len(distances))
            distances[rows, (start + rows + 1) % n_centroids] = -1
            distances[rows, rng.integers(n_centroids, size=(_FAR_LINKS, len(rows)))] = (
                -1
            )
            distances[rows, start + rows] = np.inf
            links.append(
                np.argpartition(distances, degree - 1)[:, :degree].astype(np.int32)
            )
        return cls(centroids, np.concatenate(links))

    def nearest(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and distances of each point's approximate nearest centroids, nearest first."""
        starts = range(0, len(points), _POINT_BATCH_SIZE)
        results = [
            self._walk(points[start : start + _POINT_BATCH_SIZE], beam_width)
            for start in starts
        ]
        ids, distances = map(np.concatenate, zip(*results))
        return ids, np.sqrt(distances)

    def _walk(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorised best-first search until no point's beam has an unexpanded centroid."""
        n_centroids = len(self.centroids)
        beam_width = min(beam_width, n_centroids)
        ids = np.zeros((len(points), beam_width), np.int32)
        distances = np.full(ids.shape, np.inf)
        unexpanded = np.zeros(ids.shape, bool)
        visited = np.zeros((len(points), n_centroids), bool)
        active = np.arange(len(points))
        entry_points = np.arange(
            0, n_centroids, max(n_centroids // _MIN_ENTRY_POINTS, 1), dtype=np.int32
        )
        candidates = np.tile(entry_points, (len(points), 1))
        while len(active):
            unvisited = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            candidate_distances = np.full(candidates.shape, np.inf)
            query_idx = active[np.nonzero(unvisited)[0]]
            candidate_distances[unvisited] = squared_norms(
                points[query_idx] - self.centroids[candidates[unvisited]]
            )
            top_k = np.argsort(
                np.hstack([distances[active], candidate_distances]), kind="stable"
            )[:, :beam_width]
            for current, new in (
                (distances, candidate_distances),
                (ids, candidates),
                (unexpanded, unvisited),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], new]), top_k, axis=1
                )
            active = active[unexpanded[active].any(axis=1)]
            closest = unexpanded[active].argmax(axis=1)
            unexpanded[active, closest] = False
            candidates = self.links[ids[active, closest]]
        return ids, distances


def _bisect_points(
    points: np.ndarray, n_centroids: int, max_centroids: int
) -> list[tuple[np.ndarray, int]]:
    """Split points by balanced 2-means until each region is allocated at most ``max_centroids``."""
    if n_centroids <= max_centroids:
        return [(points, n_centroids)]
    n_left = n_centroids // 2
    split_idx = len(points) * n_left // n_centroids
    centred = points - points.mean(axis=0)
    axis = centred[squared_norms(centred).argmax()]
    for _ in range(_SPLIT_PASSES):
        order = np.argpartition(centred @ axis, split_idx)
        axis = centred[order[split_idx:]].mean(axis=0)
    left = points[order[:split_idx]]
    right = points[order[split_idx:]]
    return _bisect_points(left, n_left, max_centroids) + _bisect_points(
        right, n_centroids - n_left, max_centroids
    )


def _refine_centroids(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm from a balanced split, with a cumulative penalty on large clusters."""
    centroids = np.array(
        [region.mean(axis=0) for region, _ in _bisect_points(points, n_centroids, 1)]
    )
    penalties = np.zeros(n_centroids, points.dtype)
    for _ in range(_REFINING_PASSES):
        distances = squared_distances(points, centroids)
        mean_sq_distance = distances.min(axis=1).mean()
        distances += penalties
        assignments = distances.argmin(axis=1)
        sizes = np.bincount(assignments, minlength=n_centroids)
        sums = np.stack(
            [np.bincount(assignments, column, n_centroids) for column in points.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        penalties += (
            _IMBALANCE_PENALTY
            * mean_sq_distance
            * np.clip(sizes / sizes.mean() - 1, -1, 1)
        )
    return centroids
