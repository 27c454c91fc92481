"""Market basket analysis: association rules for products bought together (Agrawal and Srikant 1994)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.numbers import safe_divide
from metricloom.operators.joins import spread_join
from metricloom.runtime import materialize, get_parallelism

# The self-join of a large basket is split into tiles of roughly _TILE x _TILE products.
_TILE = 256


def association_rules(
    orders: DataFrame, order_lines: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Compute support, confidence and lift in both directions for product pairs in at least ``min_orders`` baskets.

    A basket is the set of distinct products in the ``order_lines`` of one of the ``orders``. All baskets are
    counted, but two optimizations avoid most of the pair generation. Products in fewer than ``min_orders``
    baskets are pruned, since they cannot form a frequent pair. Every frequent pair also occurs outside the
    ``min_orders - 1`` largest baskets, so those are excluded from the self-join and counted by lookup.
    """
    items = order_lines.select("order_id", "product_id").distinct()
    items = materialize(
        spread_join(
            materialize(items), orders.select("order_id"), ["order_id"], "left_semi"
        )
    )
    basket_sizes = materialize(
        items.groupBy("order_id").agg(F.count("*").alias("size"))
    )
    largest_baskets = basket_sizes.orderBy(F.desc("size"), "order_id").take(
        max(min_orders - 1, 0)
    )
    in_largest_baskets = F.col("order_id").isin(
        [basket.order_id for basket in largest_baskets]
    )
    product_stats = items.groupBy("product_id").agg(
        F.count("*").alias("orders"),
        F.collect_set(F.when(in_largest_baskets, F.col("order_id"))).alias("giants"),
    )
    product_stats = materialize(product_stats.filter(F.col("orders") >= min_orders))

    frequent_items = product_stats.select(
        "product_id", F.size("giants").alias("in_giants")
    )
    frequent_items = spread_join(
        items.filter(~in_largest_baskets), frequent_items, ["product_id"]
    )
    pairs = _count_pairs(
        spread_join(frequent_items, basket_sizes.filter("size > 1"), ["order_id"])
    )
    pairs = materialize(pairs.filter(F.col("count") + F.col("in_giants") >= min_orders))
    for side in ("a", "b"):
        product_lookup = product_stats.select(
            F.col("product_id").alias(f"{side}_id"), F.struct("*").alias(side)
        )
        pairs = spread_join(pairs, product_lookup, [f"{side}_id"])
    frequent_pairs = pairs.withColumn(
        "pair_orders",
        F.col("count") + F.size(F.array_intersect("a.giants", "b.giants")),
    )
    frequent_pairs = frequent_pairs.filter(F.col("pair_orders") >= min_orders)
    rules = frequent_pairs.selectExpr("pair_orders", "stack(2, a, b, b, a) AS (a, b)")
    basket_count = F.lit(basket_sizes.count())
    confidence = safe_divide("pair_orders", "a.orders")
    return rules.select(
        "a.product_id",
        F.col("b.product_id").alias("other_product_id"),
        "pair_orders",
        F.col("a.orders").alias("product_orders"),
        F.col("b.orders").alias("other_orders"),
        safe_divide("pair_orders", basket_count).alias("support"),
        confidence.alias("confidence"),
        safe_divide(confidence, safe_divide("b.orders", basket_count)).alias("lift"),
    )


def _count_pairs(items: DataFrame) -> DataFrame:
    """Count baskets per pair ``a_id < b_id``, with an upper bound on how many of the largest baskets contain both.

    Pairs are partially aggregated in the task that generates them, before the shuffle.
    """
    num_blocks = F.ceil(F.col("size") / _TILE)
    product_block = F.pmod(F.xxhash64("product_id"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    join_keys = ["order_id", "row", "column"]
    num_partitions = get_parallelism(items.sparkSession)
    a_columns, b_columns = (
        [
            F.col("product_id").alias(f"{side}_id"),
            F.col("in_giants").alias(f"{side}_giants"),
        ]
        for side in "ab"
    )
    left = items.select(
        "order_id", product_block.alias("row"), all_blocks.alias("column"), *a_columns
    )
    right = items.select(
        "order_id", all_blocks.alias("row"), product_block.alias("column"), *b_columns
    )
    pairs = (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .filter("a_id < b_id")
    )
    return pairs.groupBy(
        "a_id", "b_id", F.least("a_giants", "b_giants").alias("in_giants")
    ).count()
