"""Tests for block-max search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from metricloom.llm import search
from metricloom.llm.search import BlockIndex, batch_count, top_k_search
from metricloom.llm.vectors import quantize_vector
from metricloom.runtime import create_literal_df
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, weights array<long>"


def reference_top_k_search(queries: list, vectors: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        dot_products = (
            (sum(a * b for a, b in zip(query, weights)), vec_id)
            for vec_id, weights in vectors
        )
        scores = (
            (min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for score, vec_id in dot_products
        )
        ranked = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def test_quantization_floors_weights_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001, 0.999], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings_df = create_literal_df(spark, zip(vectors), "embedding array<float>")
    weights = [
        row[0] for row in embeddings_df.select(quantize_vector("embedding")).collect()
    ]
    assert weights == [[128, -1, 255], [], None, None, None, None]


def test_search_matches_brute_force_across_segments_with_ties_and_edge_cases(spark):
    vectors = list(
        enumerate(np.random.default_rng(0).integers(-3, 4, size=(400, 4)).tolist())
    )
    vectors += [(vec_id, [3, 3, 3, 3]) for vec_id in range(400, 600)]
    vectors += [
        vectors[0],
        (610, [0, 0, 0, 0]),
        (620, []),
        (630, [128]),
        *[(631, [-9, 1, 1, 1, 7])] * 2,
    ]
    vectors_df = with_conflicting_columns(
        create_literal_df(
            spark, [*vectors, (None, [9, 9, 9, 9]), (640, None)], VECTOR_SCHEMA
        )
    )
    results_df = top_k_search(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        block_size=4,
        segment_size=150,
        batch_size=25,
    )
    queries = [
        (vec_id, weights)
        for vec_id, weights in dict(vectors).items()
        if vec_id % 10 == 0
    ]
    assert sorted(results_df.collect()) == reference_top_k_search(queries, vectors, 5)


def test_search_is_exact_with_large_weights_and_fewer_than_k_candidates(spark):
    vectors = [(0, [2**31, 1]), (1, [2**31, 2]), (2, [2**31, 3]), (3, [-(2**63), 0])]
    vectors_df = create_literal_df(spark, vectors, VECTOR_SCHEMA)
    assert sorted(
        top_k_search(vectors_df, vectors_df, 5).collect()
    ) == reference_top_k_search(vectors, vectors, 5)


@pytest.mark.parametrize("large", [2895, 4097, 2**26 - 1, 2**27 + 1])
def test_consecutive_scores_stay_distinct_near_float_precision_limits(large):
    weights = np.array([[large, offset] for offset in range(40)])
    ((ids, scores),) = BlockIndex.build(np.arange(40), weights, 4).search(
        np.array([-1]), np.array([[large, 1]]), 3
    )
    assert ids.tolist() == [39, 38, 37] and scores.tolist() == [
        large * large + offset for offset in (39, 38, 37)
    ]


def test_large_batch_returns_results_for_every_query():
    weights = np.random.default_rng(0).integers(-50, 50, size=(1100, 3))
    results = BlockIndex.build(np.arange(100), weights[:100], 8).search(
        np.full(1100, -1), weights, 1
    )
    assert [scores[0] for _, scores in results] == (weights @ weights[:100].T).max(
        axis=1
    ).tolist()


def test_index_is_replicated_only_for_full_batches_or_idle_tasks():
    assert batch_count(1_000_000, 10_000, segments=3000, tasks=2000) == 100
    assert batch_count(8000, 10_000, segments=25, tasks=100) == 4
    assert (
        batch_count(200, 10_000, segments=1, tasks=100)
        == batch_count(0, 10_000, segments=1, tasks=100)
        == 1
    )


def test_search_prunes_most_blocks_for_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-100, 100, size=(40, 16))
    weights = centroids[rng.integers(40, size=4000)] + rng.integers(
        -3, 4, size=(4000, 16)
    )
    index = BlockIndex.build(np.arange(4000), weights, 16)
    scored_blocks = []
    original_score_blocks = search.score_blocks

    def score_blocks_spy(forward_index, blocks, query):
        scored_blocks.extend(blocks)
        return original_score_blocks(forward_index, blocks, query)

    monkeypatch.setattr(search, "score_blocks", score_blocks_spy)
    for query, (_, scores) in zip(
        weights, index.search(np.full(20, -1), weights[:20], 5)
    ):
        assert scores.tolist() == sorted(weights @ query, reverse=True)[:5]
    assert len(scored_blocks) < 0.2 * 20 * len(index.ids)
