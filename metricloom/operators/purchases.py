"""Sales metrics for the online store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.numbers import safe_divide, total
from metricloom.functions.periods import (
    Grain,
    DateOrDatetime,
    day_of,
    in_time_range,
    period_start,
)
from metricloom.functions.text import unknown_if_null
from metricloom.operators.joins import spread_join
from metricloom.operators.ranking import top_items

COMPLETED_STATUS = "delivered"


def is_completed() -> Column:
    """Return the default predicate for orders that count as purchases."""
    return F.col("status") == COMPLETED_STATUS


def filter_completed_orders(
    orders: DataFrame, as_of: DateOrDatetime | None = None
) -> DataFrame:
    """Return completed orders with a non-null ``user_id`` that were placed before ``as_of``."""
    return orders.filter(
        is_completed() & F.col("user_id").isNotNull() & in_time_range("ts", end=as_of)
    )


def summarize_purchases(
    orders: DataFrame, grain: Grain = "month", completed: Column | None = None
) -> DataFrame:
    """Aggregate per period: orders placed, completion rate, and completed order count, buyers, revenue and average value."""
    completed = is_completed() if completed is None else completed
    completed_amount = F.when(completed, F.col("amount_cents"))
    summary_df = orders.groupBy(period_start("ts", grain).alias(grain)).agg(
        F.count("*").alias("placed_orders"),
        F.count_if(completed).alias("orders"),
        F.count_distinct(F.when(completed, F.col("user_id"))).alias("buyers"),
        total(completed_amount).alias("revenue_cents"),
        safe_divide(F.sum(completed_amount), F.count(completed_amount)).alias(
            "avg_order_cents"
        ),
    )
    return summary_df.withColumn(
        "completion_rate", safe_divide("orders", "placed_orders")
    )


def summarize_purchase_frequency(orders: DataFrame) -> DataFrame:
    """Compute each user's order count, first and last order dates, mean days between orders and days to second order."""
    day, order_count = F.col("day"), F.sum("count")
    daily_counts_df = orders.groupBy("user_id", day_of("ts").alias("day")).count()
    daily_counts_df = daily_counts_df.withColumn(
        "first_date", F.min(day).over(Window.partitionBy("user_id"))
    )
    second_order_date = F.min(
        F.when((day > F.col("first_date")) | (F.col("count") > 1), day)
    )
    return daily_counts_df.groupBy("user_id").agg(
        order_count.alias("orders"),
        (order_count == 1).alias("one_time_buyer"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        safe_divide(F.datediff(F.max(day), F.min(day)), order_count - 1).alias(
            "mean_gap_days"
        ),
        F.datediff(second_order_date, F.min(day))
        .cast("bigint")
        .alias("days_to_second"),
    )


def best_sellers(order_lines: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue in each category, counting only lines that belong to ``orders``."""
    matched_lines_df = spread_join(
        order_lines, orders.select("order_id"), ["order_id"], "left_semi"
    )
    product_sales_df = matched_lines_df.groupBy(
        unknown_if_null("category").alias("category"), "product_id"
    ).agg(
        total("amount_cents").alias("revenue_cents"),
        total("quantity").alias("units"),
        F.count_distinct("order_id").alias("orders"),
    )
    return top_items(
        product_sales_df, "product_id", "revenue_cents", k, ["category"]
    ).select(
        "category",
        F.col("rank").alias("product_rank"),
        "product_id",
        "revenue_cents",
        "units",
        "orders",
        F.col("share").alias("revenue_share"),
    )


def order_value_quantiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    grain: Grain = "month",
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate order value percentiles per period, with a rank error of at most ``orders / accuracy``."""
    quantiles = F.percentile_approx(
        "amount_cents", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        orders.dropna(subset="amount_cents")
        .groupBy(period_start("ts", grain).alias(grain))
        .agg(F.count("*").alias("orders"), quantiles.alias("amount_cents"))
        .select(
            grain,
            "orders",
            F.inline(
                F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "amount_cents")
            ),
        )
        .select(grain, "percent", "orders", "amount_cents")
    )
