"""Test hard negative mining and GNAT distance ranges against brute-force pairwise computation."""

import numpy as np
import pytest

from metricloom.llm.gnat import Gnat
from metricloom.llm.hard_negatives import (
    WindowSearch,
    mine_hard_negatives,
    lift_to_sphere,
)
from metricloom.llm.vectors import INT64_INFO
from metricloom.runtime import create_literal_df
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, label int, weights array<long>"


def reference_hard_negatives(
    anchors: list[tuple], vectors: list[tuple], k: int, percent: tuple[int, int]
) -> list[tuple]:
    def filter_valid_rows(rows: list[tuple]) -> list[tuple]:
        return [
            (*row[:2], tuple(row[2]))
            for row in rows
            if None not in row and None not in row[2]
        ]

    triples = []
    for anchor_id, anchor_label, anchor in set(filter_valid_rows(anchors)):
        dot_products = (
            (sum(a * b for a, b in zip(anchor, row[2])), *row[:2])
            for row in filter_valid_rows(vectors)
        )
        ranked = sorted(
            (-min(max(score, INT64_INFO.min), INT64_INFO.max), vec_id, label)
            for score, vec_id, label in dot_products
        )
        positives = [
            (-cost, i)
            for cost, i, label in ranked
            if label == anchor_label and i != anchor_id
        ]
        for positive_score, positive_id in positives[:k]:
            negatives = [
                (-cost, vec_id)
                for cost, vec_id, label in ranked
                if label != anchor_label
            ]
            hard_negatives = [
                row
                for row in negatives
                if percent[0] * positive_score
                <= 100 * row[0]
                <= percent[1] * positive_score
            ][:k]
            triples += [
                (anchor_id, positive_id, rank, i, positive_score, score)
                for rank, (score, i) in enumerate(hard_negatives, 1)
            ]
    return sorted(triples)


def generate_clustered_vectors(n_rows: int, dim: int, spread: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.integers(-100, 100, (30, dim))[
        rng.integers(30, size=n_rows)
    ] + rng.integers(spread, size=(n_rows, dim))


@pytest.mark.parametrize(
    ("percent", "sizes"),
    [
        ((80, 100), {}),
        (
            (50, 120),
            {"degree": 3, "leaf_size": 4, "segment_size": 90, "batch_size": 20},
        ),
    ],
)
def test_triples_match_brute_force_regardless_of_partitioning(spark, percent, sizes):
    rows = [
        (i, 0 if i % 3 == 0 else i % 7, weights.tolist())
        for i, weights in enumerate(generate_clustered_vectors(400, 5, 30) // 20)
    ]
    duplicates = [(1000 + i, i % 2, rows[0][2]) for i in range(200)]
    overflow_rows = [
        (2000 + i, i % 2, [sign * 2**62 + i] * 5)
        for i, sign in enumerate([1, 1, 1, 1, -1, -1])
    ]
    edge_cases = [
        (None, 1, [1]),
        (3000, None, [1]),
        (3001, 1, None),
        (3002, 1, [1, None]),
        (3003, 1, []),
        (3004, 99, [5] * 9),
    ]
    vectors = [*rows, *duplicates, *overflow_rows, *edge_cases, rows[1], (2, 5, [9, 9])]
    anchors = [*rows[::10], rows[0], *overflow_rows, *edge_cases]
    input_dfs = (
        with_conflicting_columns(create_literal_df(spark, table, VECTOR_SCHEMA))
        for table in (anchors, vectors)
    )
    actual = mine_hard_negatives(*input_dfs, 3, 3, percent, **sizes).collect()
    assert (
        sorted(map(tuple, actual))
        == reference_hard_negatives(anchors, vectors, 3, percent)
        != []
    )


@pytest.mark.parametrize(
    ("anchors", "vectors"), [([], [(1, 1, [1])]), ([(1, 1, [1])], [])]
)
def test_empty_input_returns_no_triples(spark, anchors, vectors):
    assert (
        mine_hard_negatives(
            *(
                create_literal_df(spark, rows, VECTOR_SCHEMA)
                for rows in (anchors, vectors)
            )
        ).collect()
        == []
    )


def test_gnat_stores_pivot_distance_ranges_and_splits_duplicate_points():
    points = np.vstack([generate_clustered_vectors(500, 4, 20), np.zeros((500, 4))])
    tree = Gnat.build(points, degree=4, leaf_size=10)
    assert (
        sorted(tree.order) == list(range(1000))
        and np.diff(tree.spans[tree.inner < 0]).max() <= 10
    )
    for children, pivots, min_distances, max_distances in zip(*tree[3:], strict=True):
        for i, child in enumerate(children):
            distances = np.linalg.norm(
                points[pivots][:, None] - points[tree.order[slice(*tree.spans[child])]],
                axis=2,
            )
            np.testing.assert_allclose(
                [min_distances[:, i], max_distances[:, i]],
                [distances.min(axis=1), distances.max(axis=1)],
            )


@pytest.mark.parametrize("around", [1.0, 0.0])
def test_search_prunes_subtrees_that_do_not_intersect_annulus(around):
    weights = generate_clustered_vectors(6000, 8, 3)
    ids = np.arange(6000)
    segment = {
        "ids": ids,
        "labels": ids,
        "weights": weights,
        **Gnat.build(lift_to_sphere(weights), 8, 32)._asdict(),
    }
    centres = (around * (weights[:100] ** 2).sum(axis=1, keepdims=True)).astype(
        np.int64
    )
    anchors = {"keys": ids[:100], "labels": ids[:100], "weights": weights[:100]}
    search = WindowSearch(
        anchors | {"lows": centres - 500, "highs": centres + 500}, k=5, same_label=False
    )
    search.visit(segment)
    assert search.results().num_rows > 200 and search.scored < 0.2 * 100 * 6000
