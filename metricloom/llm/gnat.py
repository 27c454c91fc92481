"""Geometric near-neighbour access tree (GNAT, Brin 1995) with batched queries.

Each node has several split points, and each of its points is assigned to the subtree of the nearest one. Every split
point stores its minimum and maximum distance to each of the node's subtrees. A range query for the points within an
annulus computes distances to the split points only, then uses the triangle inequality to prune every subtree whose
distance range does not intersect the annulus.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Upper bound on the rounding error of a distance, relative to the norms of the vectors involved.
_ROUNDING_TOLERANCE = 1e-6
_CANDIDATES_PER_SPLIT = 3

# Takes query indices and their lower and upper distance bounds to a subtree; returns a mask of those that must visit it.
RangePredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Gnat(NamedTuple):
    """An array-backed tree whose node ``n`` holds the points ``order[spans[n, 0]:spans[n, 1]]``; node 0 is the root.

    ``inner[n]`` is an inner node's index into the remaining arrays, or -1 for a leaf. ``nearest[., i, j]`` and
    ``farthest[., i, j]`` bound the distances from split point ``i`` to the subtree ``children[., j]``.
    """

    order: np.ndarray
    spans: np.ndarray
    inner: np.ndarray
    children: np.ndarray
    splits: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, degree: int, leaf_size: int) -> "Gnat":
        """Build a tree with at most ``max(leaf_size, degree)`` points per leaf. Duplicates are distributed evenly."""
        rng = np.random.default_rng(0)
        order = np.arange(len(points))
        spans, inner, nodes = [(0, len(points))], [], []
        for start, end in spans:
            inner.append(len(nodes) if end - start > max(leaf_size, degree) else -1)
            if inner[-1] < 0:
                continue
            members = order[start:end].copy()
            split_indices = _farthest_point_sample(points[members], degree, rng)
            distances = pairwise_distances(
                points[members], points[members[split_indices]]
            )
            ties = distances <= distances.min(
                axis=1, keepdims=True
            ) + _ROUNDING_TOLERANCE * np.linalg.norm(points[members[0]])
            assignments = np.argmax(ties * (1 + rng.random(ties.shape)), axis=1)
            assignments[split_indices] = np.arange(degree)
            by_child = np.argsort(assignments, kind="stable")
            child_starts = np.searchsorted(assignments[by_child], np.arange(degree))
            ranges = (
                ufunc.reduceat(distances[by_child], child_starts).T
                for ufunc in (np.minimum, np.maximum)
            )
            nodes.append(
                (len(spans) + np.arange(degree), members[split_indices], *ranges)
            )
            order[start:end] = members[by_child]
            spans += zip(
                start + child_starts, [*(start + child_starts[1:]), end], strict=True
            )
        return cls(
            order,
            *map(
                np.array,
                (spans, inner, *(zip(*nodes, strict=True) if nodes else [()] * 4)),
            ),
        )

    def leaves(
        self, points: np.ndarray, queries: np.ndarray, should_visit: RangePredicate
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's point indices with the queries that cannot prune it. No query visits a leaf twice.

        Every query first visits the leaf that it falls in. ``should_visit`` is re-evaluated before each further
        subtree, so the caller can narrow its search ranges based on the results so far.
        """
        all_query_ids = np.arange(len(queries))
        initial_leaf = np.zeros(len(queries), np.int64)
        tolerance = _ROUNDING_TOLERANCE * (
            np.linalg.norm(queries, axis=1) + np.linalg.norm(points, axis=1).max()
        )
        descent_stack = [(0, all_query_ids)]
        while descent_stack:
            node, query_ids = descent_stack.pop()
            if (inner_index := self.inner[node]) < 0:
                initial_leaf[query_ids] = node
                yield self.order[slice(*self.spans[node])], query_ids
            else:
                closest = pairwise_distances(
                    queries[query_ids], points[self.splits[inner_index]]
                ).argmin(axis=1)
                descent_stack += [
                    (self.children[inner_index, branch], query_ids[closest == branch])
                    for branch in np.unique(closest)
                ]

        search_stack = [
            (0, all_query_ids, np.zeros(len(queries)), np.full(len(queries), np.inf))
        ]
        while search_stack:
            node, query_ids, lower, upper = search_stack.pop()
            query_ids = query_ids[
                should_visit(
                    query_ids,
                    lower - tolerance[query_ids],
                    upper + tolerance[query_ids],
                )
                & (initial_leaf[query_ids] != node)
            ]
            if len(query_ids) and (inner_index := self.inner[node]) < 0:
                yield self.order[slice(*self.spans[node])], query_ids
            elif len(query_ids):
                split_distances = pairwise_distances(
                    points[self.splits[inner_index]], queries[query_ids]
                )
                for child, min_dist, max_dist in zip(
                    self.children[inner_index],
                    self.nearest[inner_index].T,
                    self.farthest[inner_index].T,
                ):
                    lower = np.maximum(
                        min_dist[:, None] - split_distances,
                        split_distances - max_dist[:, None],
                    ).max(axis=0)
                    search_stack.append(
                        (
                            child,
                            query_ids,
                            lower,
                            (split_distances + max_dist[:, None]).min(axis=0),
                        )
                    )


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the matrix of Euclidean distances between ``points`` and ``others``."""
    squared_norms, other_squared_norms = (
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (points, others)
    )
    return np.sqrt(
        (squared_norms[:, None] + other_squared_norms - 2 * (points @ others.T)).clip(
            min=0
        )
    )


def _farthest_point_sample(
    points: np.ndarray, num_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Select point indices from a small random sample, greedily taking the one farthest from those already selected."""
    candidates = rng.choice(
        len(points),
        min(_CANDIDATES_PER_SPLIT * num_samples, len(points)),
        replace=False,
    )
    distances = pairwise_distances(points[candidates], points[candidates])
    selected = [0]
    np.fill_diagonal(distances, -1)
    while len(selected) < num_samples:
        selected.append(distances[selected].min(axis=0).argmax())
    return candidates[selected]
