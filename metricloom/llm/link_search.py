"""Find near-duplicate edges within MinHash buckets without enumerating all pairs in a bucket.

Each node is first compared with the leaders of its buckets, which connects a large duplicate cluster with one
or two edges per member. Only buckets that still span multiple components are then searched, tile by tile, for
edges between those components. Both steps use odd sketches to prefilter candidates. The remaining candidates
are verified on their full shingle sets in small groups (the ``panel`` column), and each group emits only the
edges of a spanning forest.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    split_groups_by_size,
    run_starts,
    splitmix64,
    split_batches_by_size,
    align_batches_to_groups,
)
from metricloom.llm.components import with_component
from metricloom.llm.frames import Materializer, top_n_per_group, repartition_by_group
from metricloom.llm.minhash import TEXT_BYTES_PER_BATCH, SimilarityConfig
from metricloom.operators.joins import spread_join

_MAX_LEADER_ATTEMPTS = 2
_SHINGLES_PER_BLOCK = 1 << 19
# Above this many mixed blocks, comparing a bucket's tiles costs more than counting its members' shingles to prune them.
_SKEW_THRESHOLD_BLOCKS = 4


@dataclass(frozen=True)
class LinkSearch:
    """Edge search over ``candidates`` (nodes that share a bucket) and ``members`` (their bucket memberships)."""

    candidates: DataFrame
    members: DataFrame
    similarity: SimilarityConfig
    store: Materializer

    def links_to_leaders(self) -> DataFrame:
        """Return verified edges ``(a, b)`` between each node and its most similar bucket leaders."""
        scored_members = self.members.join(
            self.candidates.select("node", "company"), "node"
        )
        leaders = scored_members.groupBy("bucket").agg(
            F.max(F.struct("company", "node"))["node"].alias("b")
        )
        leader_pairs = spread_join(self.members, leaders, ["bucket"]).select(
            F.col("node").alias("a"), "b"
        )
        pairs = self.store(leader_pairs.filter("a != b").distinct())
        for side in ("a", "b"):
            sketches = self.candidates.select(
                F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}")
            )
            pairs = spread_join(pairs, sketches, [side])
        xor_bit_counts = F.zip_with(
            "sketch_a",
            "sketch_b",
            lambda left, right: F.bit_count(left.bitwiseXOR(right)),
        )
        distance = F.aggregate(
            xor_bit_counts, F.lit(0), lambda total, bits: total + bits
        ).alias("distance")
        close_pairs = pairs.select("a", "b", distance).filter(
            F.col("distance") <= self.similarity.max_distance
        )
        nearest_pairs = top_n_per_group(
            close_pairs, ["a"], ["distance", "b"], _MAX_LEADER_ATTEMPTS
        )
        return self._confirmed(
            nearest_pairs.selectExpr(
                "xxhash64(a, b) AS panel", "explode(array(a, b)) AS node"
            )
        )

    def links_between(self, components: DataFrame, block_size: int) -> DataFrame:
        """Return verified edges ``(a, b)`` connecting all similar nodes that share a bucket but not a component."""
        similarity = self.similarity

        def compare_tiles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _build_candidate_groups(batch, similarity)
                for batch in align_batches_to_groups(batches, "tile")
            )

        nodes = with_component(self.candidates.select("node", "n_shingles"), components)
        blocked_members = self.store(
            _assign_blocks(self.store(self.members.join(nodes, "node")), block_size)
        )
        skewed_members = blocked_members.filter(
            F.col("mixed_blocks") > _SKEW_THRESHOLD_BLOCKS
        )
        if not skewed_members.isEmpty():
            remaining_members = blocked_members.join(
                self.misfits(skewed_members), ["bucket", "node"], "left_anti"
            )
            blocked_members = _assign_blocks(self.store(remaining_members), block_size)
        sketches = blocked_members.join(
            self.candidates.select("node", "sketch"), "node"
        )
        tiles = sketches.select(
            F.explode(_tiles_for_block()).alias("tile"),
            "node",
            "component",
            "n_shingles",
            "sketch",
        )
        candidate_groups = repartition_by_group(tiles, "tile", "n_shingles").mapInArrow(
            compare_tiles, "panel long, node long"
        )
        return self._confirmed(candidate_groups.distinct())

    def misfits(self, members: DataFrame) -> DataFrame:
        """Return the ``members`` that have too many unique shingles to match any other node in their bucket.

        ``members`` must contain complete buckets. This prunes, in linear time, buckets of dissimilar texts that
        collide only because they share boilerplate or a template.
        """
        similarity = self.similarity

        def explode_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches, "text", TEXT_BYTES_PER_BATCH):
                shingles, offsets = similarity.shingle_sets(batch["text"])
                nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets))
                yield pa.record_batch(
                    {"node": nodes, "shingle": shingles.astype(np.int64)}
                )

        texts = self.candidates.select("node", "text").join(
            members, "node", "left_semi"
        )
        doc_freqs = texts.mapInArrow(
            explode_shingles, "node long, shingle long"
        ).groupBy("shingle")
        doc_freqs = doc_freqs.agg(
            F.count("*").alias("holders"), F.min("node").alias("node")
        )
        unique_counts = (
            doc_freqs.filter("holders = 1")
            .groupBy("node")
            .agg(F.count("*").alias("own"))
        )
        # Upper bound on Jaccard similarity: the best match has every non-unique shingle and is as small as possible.
        max_overlap = F.col("n_shingles") - F.col("own")
        min_union = F.col("own") + F.greatest(max_overlap, "shortest")
        return (
            members.join(unique_counts, "node")
            .filter(100 * max_overlap < similarity.percent * min_union)
            .select("bucket", "node")
        )

    def _confirmed(self, candidate_groups: DataFrame) -> DataFrame:
        similarity = self.similarity

        def verify_groups(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_groups_by_size(
                batches, "panel", "text", TEXT_BYTES_PER_BATCH
            ):
                yield _find_spanning_edges(batch, similarity)

        texts = spread_join(
            self.store(candidate_groups),
            self.candidates.select("node", "text"),
            ["node"],
        )
        return repartition_by_group(texts, "panel").mapInArrow(
            verify_groups, "a long, b long"
        )


def _assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each multi-component bucket into blocks of about ``block_size`` members, fewer for long texts.

    The bucket's largest component gets its own blocks, numbered from ``mixed_blocks`` upward.
    """
    members = members.select("bucket", "node", "component", "n_shingles")
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("count"),
        F.min("n_shingles").alias("shortest"),
        F.max("n_shingles").alias("longest"),
    )
    capped_size = F.least(
        F.ceil(_SHINGLES_PER_BLOCK / F.max("longest")), F.lit(block_size)
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / capped_size).alias("mixed_blocks"),
        F.ceil(F.max("count") / capped_size).alias("settled_blocks"),
        F.min("shortest").alias("shortest"),
    )
    node_hash = F.xxhash64("node")
    n_mixed = F.col("mixed_blocks")
    largest_component_block = F.when(
        F.col("component") == F.col("largest"),
        n_mixed + F.pmod(node_hash, "settled_blocks"),
    )
    unresolved_members = spread_join(
        members, bucket_stats.filter(n_mixed > 0), ["bucket"]
    )
    return unresolved_members.withColumn(
        "block", largest_component_block.otherwise(F.pmod(node_hash, n_mixed))
    )


def _tiles_for_block() -> Column:
    """Return the tile ids for a row's block. A tile pairs two distinct blocks of a bucket, at least one of them mixed."""
    block = F.col("block")
    n_mixed = F.col("mixed_blocks")
    n_blocks = n_mixed + F.when(block < n_mixed, F.col("settled_blocks")).otherwise(0)
    return F.transform(
        F.array_remove(F.sequence(F.lit(0), n_blocks - 1), block),
        lambda other_block: F.xxhash64(
            "bucket", F.least(block, other_block), F.greatest(block, other_block)
        ),
    )


def _build_candidate_groups(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Group the nodes of each tile that pass the size and sketch filters against a node of another component.

    Each tile must be sorted by set size. The group id is a hash of its members, so a group that occurs in
    several bands is verified only once.
    """
    tile, node, component, size = (
        tiles[name].to_numpy() for name in ("tile", "node", "component", "n_shingles")
    )
    sketches = (
        tiles["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(node), -1)
    )
    left = np.arange(len(node))
    step = 0
    selected = np.zeros(len(node), bool)
    while len(left):
        step += 1
        left = left[left + step < len(node)]
        left = left[
            (tile[left] == tile[left + step])
            & (100 * size[left] >= similarity.percent * size[left + step])
        ]
        to_compare = left[
            (component[left] != component[left + step])
            & ~(selected[left] & selected[left + step])
        ]
        distances = np.bitwise_count(
            sketches[to_compare] ^ sketches[to_compare + step]
        ).sum(axis=1)
        matches = to_compare[distances <= similarity.max_distance]
        selected[matches] = selected[matches + step] = True
    starts = run_starts(tile[selected])
    group_ids = np.add.reduceat(splitmix64(node[selected]), starts).astype(np.int64)
    return pa.record_batch(
        {
            "panel": np.repeat(group_ids, np.diff(starts, append=selected.sum())),
            "node": node[selected],
        }
    )


def _find_spanning_edges(
    candidate_groups: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Within each group, emit an edge from every non-root node to the smallest node reachable through verified matches."""
    shingles, offsets = similarity.shingle_sets(candidate_groups["text"])
    nodes = candidate_groups["node"].to_numpy()
    roots = nodes.copy()
    for start, end in pairwise(
        [*run_starts(candidate_groups["panel"].to_numpy()), len(nodes)]
    ):
        adjacency = similarity.links_among(
            shingles[offsets[start] : offsets[end]], np.diff(offsets[start : end + 1])
        )
        labels = roots[start:end]
        while not np.array_equal(
            labels, new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
        ):
            labels[:] = new_labels
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
