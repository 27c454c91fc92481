"""Tests for balanced label propagation: even shard sizes, contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from metricloom.llm.sharding import assign_shards, compute_move_quotas, shard_documents
from metricloom.runtime import create_literal_df
from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def compute_shard_sizes(assignments: list, num_shards: int) -> list[int]:
    rows_by_shard = [
        [row for row in assignments if row.shard == shard]
        for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(assignments)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard
    )
    return [sum(row["size"] for row in rows) for rows in rows_by_shard]


def test_move_quotas_allow_swaps_and_share_spare_capacity():
    requested_moves = {(0, 1): 10, (1, 0): 4, (2, 1): 18}
    assert compute_move_quotas(requested_moves, [0, 8, 0]) == {
        (0, 1): 6,
        (1, 0): 4,
        (2, 1): 6,
    }
    assert compute_move_quotas(requested_moves, [-1, 100, 0]) == {
        (0, 1): 10,
        (1, 0): 3,
        (2, 1): 18,
    }


def test_duplicates_are_colocated_but_hot_key_is_split_across_shards(spark):
    hot_text = generate_text(0, 60)
    texts = [
        generate_text(seed, 10 + seed % 90)
        for seed in [*range(1, 300), *range(1, 20), *range(1, 8)]
    ] + [hot_text] * 170
    rows = with_edge_case_rows(enumerate(texts))
    assignments = shard_documents(
        with_conflicting_columns(create_corpus_df(spark, rows)), shards=4
    ).collect()

    encoded = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    assert Counter(row[:3] for row in assignments) == Counter(
        (i, len(text) + 1, zlib.crc32(text)) for i, text in encoded
    )
    shard_sizes = compute_shard_sizes(assignments, 4)
    assert max(shard_sizes) - min(shard_sizes) < 0.04 * max(shard_sizes)
    shards_by_checksum = defaultdict(set)
    for row in assignments:
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert [
        checksum for checksum, shards in shards_by_checksum.items() if len(shards) > 1
    ] == [zlib.crc32(hot_text.encode())]


def test_group_stays_split_only_if_none_of_its_shards_has_capacity(spark):
    texts = [generate_text(seed, 20 + seed % 30) for seed in range(120)] * 4
    assignments = shard_documents(
        create_corpus_df(spark, enumerate(texts)), shards=6, slack=0.05
    ).collect()
    shard_sizes = compute_shard_sizes(assignments, 6)
    groups = defaultdict(Counter)
    for row in assignments:
        groups[row.text_crc32][row.shard] += row["size"]
    split_groups = [group for group in groups.values() if len(group) > 1]
    capacity = 1.05 * sum(shard_sizes) / 6
    assert all(
        shard_sizes[shard] + group.total() - size > capacity
        for group in split_groups
        for shard, size in group.items()
    )
    assert len(split_groups) <= 6 and max(shard_sizes) < 1.03 * capacity


def test_document_exceeding_shard_capacity_is_not_split(spark):
    rows = [
        (0, generate_text(0, 50_000)),
        *((seed, generate_text(seed, 20)) for seed in range(1, 30)),
    ]
    assignments = shard_documents(create_corpus_df(spark, rows), shards=3).collect()
    assert (
        len(assignments) == 30
        and max(compute_shard_sizes(assignments, 3)) == len(rows[0][1]) + 1
    )


def test_swaps_reduce_edge_cut_when_all_shards_are_full(spark):
    shuffled_nodes = random.Random(0).sample(range(600), 600)
    edges = [
        pair
        for start in range(0, 600, 4)
        for pair in combinations(shuffled_nodes[start : start + 4], 2)
    ]
    edges_df = create_literal_df(
        spark,
        [*edges, edges[0], (5, 5), (5, 9999), (None, 5)],
        "node long, neighbour long",
    )
    assignments = assign_shards(
        spark.range(600).selectExpr("id AS node", "1L AS size"), edges_df, 3, passes=3
    ).collect()
    shard_by_node = {row.node: row.shard for row in assignments}
    assert max(compute_shard_sizes(assignments, 3)) <= 202
    # Random assignment would cut two thirds of the edges.
    assert sum(shard_by_node[a] != shard_by_node[b] for a, b in edges) < 0.2 * len(
        edges
    )
