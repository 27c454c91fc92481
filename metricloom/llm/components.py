"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.frames import Materializer
from metricloom.operators.joins import spread_join


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to its ``component``, the smallest reachable node; roots are omitted.

    Every node hooks onto its smallest neighbour, the resulting trees are flattened by pointer jumping, and
    the edges between different trees go into the next iteration. The number of trees at least halves every two
    iterations. High-degree nodes appear only in aggregations and joins, so they need no dedicated task.
    """
    edges = materializer(_normalize_edges(edges))
    parents = edges.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    ).limit(0)
    while not edges.isEmpty():
        min_neighbors = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("component")
        )
        parents = _compress_paths(
            materializer(parents.unionByName(min_neighbors)), materializer
        )
        edges = materializer(
            _normalize_edges(
                with_component(
                    with_component(edges, parents, "a", "a"), parents, "b", "b"
                )
            )
        )
    return parents


def with_component(
    df: DataFrame,
    components: DataFrame,
    node_col: str = "node",
    output_col: str = "component",
) -> DataFrame:
    """Set ``output_col`` to the component of ``node_col``, defaulting to the node itself if it has no match."""
    lookup = components.select(
        F.col("node").alias(node_col), F.col("component").alias("_parent")
    )
    return (
        spread_join(df, lookup, [node_col], "left")
        .withColumn(output_col, F.coalesce("_parent", node_col))
        .drop("_parent")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _compress_paths(parents: DataFrame, materializer: Materializer) -> DataFrame:
    while True:
        grandparents = materializer(
            with_component(parents, parents, "component", "above")
        )
        parents = grandparents.select("node", F.col("above").alias("component"))
        if grandparents.filter("above != component").isEmpty():
            return parents
