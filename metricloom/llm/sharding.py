"""Sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom 2013).

Linked nodes are initially assigned at random. In each pass, a node with more neighbours in another shard than
in its own proposes a move there, and quotas admit as many moves as shard capacity allows. Leaf nodes in the
same shard as their only neighbour move together with it. Isolated nodes can go in any shard, so they are
assigned last to balance the shard sizes.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.numbers import constant
from metricloom.llm.frames import (
    Materializer,
    top_n_per_group,
    scratch_tables,
    materialize,
    text_or_empty,
    unpack_row,
    with_exclusive_running_total,
)
from metricloom.operators.joins import spread_join
from metricloom.runtime import create_literal_df

# Bytes moved, keyed by (source shard, target shard).
Flows = Mapping[tuple[int, int], int]


def shard_documents(
    documents: DataFrame, shards: int, slack: float = 0.01
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, balancing bytes and co-locating duplicate texts.

    Returns ``doc_id``, ``size`` (the text's UTF-8 length plus one), ``text_crc32``, ``shard`` and ``slot``.
    Null text is treated as empty, null and duplicate ids get no special handling, and other columns are ignored.
    A group of duplicates stays split only if none of its shards has capacity for the rest of the group. A single
    text is never split, so one larger than a shard overfills that shard. Empty input gives empty output.
    """
    text = text_or_empty()
    doc_metadata = documents.select(
        F.monotonically_increasing_id().alias("node"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    with scratch_tables(documents.sparkSession) as store:
        nodes = store(doc_metadata)
        # Link each duplicate to the first copy, which connects the group without generating all pairs.
        groups = nodes.groupBy("digest").agg(
            F.min("node").alias("neighbour"), F.count("*").alias("copies")
        )
        links = spread_join(
            nodes.select("digest", "node"), groups.filter("copies > 1"), ["digest"]
        )
        return assign_shards(nodes.drop("digest"), links, shards, slack).drop("node")


def assign_shards(
    nodes: DataFrame,
    links: DataFrame,
    shards: int,
    slack: float = 0.01,
    passes: int | None = None,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns to rows with a unique, non-null ``node`` and a positive ``size``.

    ``links`` holds undirected edges between ``node`` and ``neighbour``; duplicate edges count once, and edges with
    an unknown endpoint are ignored. Moves may fill a shard up to ``1 + slack`` times the mean shard size. Each pass
    reduces the edge cut, and passes run until convergence unless limited by ``passes``. Existing ``shard`` and
    ``slot`` columns are overwritten. ``nodes`` is read several times and should be materialized.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    with scratch_tables(nodes.sparkSession) as store:
        both_directions = F.struct("node", "neighbour"), F.expr(
            "struct(neighbour AS node, node AS neighbour)"
        )
        edges = store(
            links.filter("node != neighbour")
            .select(F.inline(F.array(*both_directions)))
            .distinct()
        )
        degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
        graph = store(
            nodes.select("node", "size", F.struct("*").alias("row")).join(
                degrees, "node", "left"
            )
        )
        total_size, mean_size = (
            value or 0 for value in graph.agg(F.sum("size"), F.avg("size")).first()
        )

        linked_nodes = store(_level(graph.filter(F.isnotnull("degree")), [0] * shards))
        assignments = _propagate_labels(
            linked_nodes,
            edges,
            shards,
            (1 + slack) * total_size / shards,
            passes,
            store,
        )
        # Assign small nodes last to correct the imbalance left by the large ones.
        for size_filter in (F.col("size") > mean_size, F.col("size") <= mean_size):
            assignments = assignments.unionByName(
                store(
                    _level(
                        graph.filter(F.isnull("degree") & size_filter),
                        _shard_sizes(assignments, shards),
                    )
                )
            )
        with_slots = with_exclusive_running_total(
            assignments, "slot", F.lit(1), "node", by=["shard"]
        )
        return materialize(
            unpack_row(with_slots, shard=F.col("shard"), slot=F.col("slot")), "shards"
        )


def _shard_sizes(assignments: DataFrame, shards: int) -> list[int]:
    sizes = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return [sizes.get(shard, 0) for shard in range(shards)]


def _level(nodes: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Assign nodes at random by water-filling, raising the least-loaded shards to a common target load."""
    total_size = nodes.agg(F.sum("size")).first()[0] or 0
    target_load = min(
        (total_size + cumulative_load) / n
        for n, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = F.lit(
        list(accumulate(max(target_load - load, 0.0) for load in loads[:-1]))
    ).cast("array<double>")
    midpoint = F.col("ahead") + F.col("size") / 2
    with_offsets = with_exclusive_running_total(nodes, "ahead", F.col("size"), "node")
    return with_offsets.withColumn(
        "shard", F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint))
    ).drop("ahead")


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: float,
    passes: int | None,
    store: Materializer,
) -> DataFrame:
    headroom = [capacity - load for load in _shard_sizes(assignments, shards)]
    for iteration in islice(count(), passes):
        with_groups = store(_with_move_groups(assignments, edges))
        move_groups = with_groups.groupBy(F.col("carrier").alias("node"), "shard")
        move_groups = store(
            move_groups.agg(
                F.sum("size").alias("size"), F.max("degree").alias("degree")
            )
        )
        if (
            moves := _admit_moves(
                store(_propose_moves(move_groups, edges, headroom, iteration)),
                headroom,
                store,
            )
        ) is None:
            break
        with_targets = with_groups.join(
            moves.selectExpr("node AS carrier", "target"), "carrier", "left"
        )
        assignments = store(
            with_targets.withColumn("shard", F.coalesce("target", "shard")).drop(
                "carrier", "target"
            )
        )
    return assignments


def _with_move_groups(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the move group key ``carrier``: a node's only neighbour if both share a shard, otherwise the node itself."""
    neighbours = assignments.selectExpr(
        "node AS neighbour", "shard", "degree AS host_degree"
    )
    colocated_leaves = spread_join(
        edges.join(assignments.filter("degree = 1"), "node"),
        neighbours,
        ["neighbour", "shard"],
    )
    leaf_groups = colocated_leaves.filter(
        "host_degree > 1 OR neighbour < node"
    ).selectExpr("node", "neighbour AS carrier")
    return assignments.join(leaf_groups, "node", "left").withColumn(
        "carrier", F.coalesce("carrier", "node")
    )


def _admit_moves(
    proposals: DataFrame, headroom: list[float], store: Materializer
) -> DataFrame | None:
    """Return the admitted moves, or None if there are none, and update ``headroom`` in place.

    Per-pair quotas are applied first. A quota can be smaller than a node, so each shard's remaining capacity is
    then pooled across all rejected proposals that target it.
    """

    def apply_flows(flows: Flows) -> bool:
        for (shard, target), size in flows.items():
            headroom[shard] += size
            headroom[target] -= size
        return bool(flows)

    demand = _aggregate_flows(proposals)
    if (quotas := compute_move_quotas(demand, headroom)) == demand:
        return proposals if apply_flows(demand) else None
    quota_moves = store(_apply_quotas(proposals, ["shard", "target"], quotas))
    has_quota_moves = apply_flows(_aggregate_flows(quota_moves))
    pooled_quotas = {
        (target,): int(remaining) for target, remaining in enumerate(headroom)
    }
    pooled_moves = store(
        _apply_quotas(
            proposals.join(quota_moves, "node", "left_anti"), ["target"], pooled_quotas
        )
    )
    return (
        quota_moves.unionByName(pooled_moves)
        if apply_flows(_aggregate_flows(pooled_moves)) or has_quota_moves
        else None
    )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, headroom: Sequence[float], iteration: int
) -> DataFrame:
    """Return non-conflicting moves for the nodes that would ``gain`` neighbours in a ``target`` shard.

    Moving towards a neighbour that is itself leaving gains nothing, so one of the two moves is deferred.
    Priority goes to a node that fits in its target's ``headroom``, then to the node with the lower degree.
    """
    neighbour_shards = assignments.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("target")
    )
    neighbour_counts = (
        spread_join(edges, neighbour_shards, ["neighbour"])
        .groupBy("node", "target")
        .count()
    )
    count_maps = neighbour_counts.groupBy("node").agg(
        F.map_from_entries(F.collect_list(F.struct("target", "count"))).alias("tally")
    )
    candidates = count_maps.join(assignments, "node").select(
        "*", F.explode("tally").alias("target", "count")
    )
    gains = candidates.withColumn(
        "gain",
        F.col("count") - F.coalesce(F.try_element_at("tally", "shard"), F.lit(0)),
    )
    tiebreaker = F.xxhash64("node", "target", F.lit(iteration))
    exceeds_capacity = (
        F.col("size") > constant(list(headroom), "array<double>")[F.col("target")]
    )
    priority = F.struct(
        exceeds_capacity.alias("crowded"), "degree", tiebreaker.alias("chance")
    )
    best_moves = top_n_per_group(
        gains.filter("gain > 0"),
        ["node"],
        [exceeds_capacity, F.desc("gain"), tiebreaker],
    )
    proposals = best_moves.select(
        "node", "size", "gain", "shard", "target", priority.alias("turn")
    )

    def key_proposals_by(key_col: str, struct_col: str) -> DataFrame:
        return proposals.select(
            F.col("node").alias(key_col),
            F.struct("shard", "target", "turn").alias(struct_col),
        )

    proposal_edges = spread_join(edges, key_proposals_by("node", "own"), ["node"])
    pairs = spread_join(
        proposal_edges, key_proposals_by("neighbour", "other"), ["neighbour"]
    )
    deferred = pairs.filter(
        "(own.target = other.shard OR other.target = own.shard) AND other.turn < own.turn"
    )
    return proposals.join(deferred.select("node").distinct(), "node", "left_anti").drop(
        "turn"
    )


def _aggregate_flows(moves: DataFrame) -> Flows:
    return {
        (shard, target): size
        for shard, target, size in moves.groupBy("shard", "target")
        .sum("size")
        .collect()
    }


def compute_move_quotas(demand: Flows, headroom: Sequence[float]) -> Flows:
    """Compute how many bytes may move between each pair of shards.

    Two shards may swap equal amounts without using capacity. A shard's ``headroom`` is allocated in proportion
    to the demand left after swaps, and a shard that is over capacity scales down its incoming swaps.
    """
    swaps = {
        (shard, target): min(size, demand.get((target, shard), 0))
        for (shard, target), size in demand.items()
    }
    incoming_swaps = Counter()
    unmet_demand = Counter()
    for (shard, target), swap in swaps.items():
        incoming_swaps[target] += swap
        unmet_demand[target] += demand[shard, target] - swap

    def compute_quota(shard: int, target: int) -> int:
        swap = swaps[shard, target]
        if headroom[target] < 0:
            return int(
                swap * max(1 + headroom[target] / max(incoming_swaps[target], 1), 0)
            )
        return swap + int(
            (demand[shard, target] - swap)
            * min(headroom[target] / max(unmet_demand[target], 1), 1)
        )

    return {pair: compute_quota(*pair) for pair in demand}


def _apply_quotas(
    proposals: DataFrame, group_cols: Sequence[str], quotas: Mapping[tuple, int]
) -> DataFrame:
    """Admit each group's proposals, highest gains first, until its quota is exhausted."""
    schema = ", ".join([*(f"{name} int" for name in group_cols), "quota long"])
    quotas_df = create_literal_df(
        proposals.sparkSession,
        ((*group, quota) for group, quota in quotas.items()),
        schema,
    )
    eligible = spread_join(proposals, quotas_df, group_cols).filter("size <= quota")
    with_offsets = with_exclusive_running_total(
        eligible,
        "ahead",
        F.col("size"),
        "node",
        group_cols,
        priority=-F.floor(F.log2("gain")),
    )
    return with_offsets.filter("ahead + size <= quota")
