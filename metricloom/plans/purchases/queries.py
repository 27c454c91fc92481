"""E-commerce queries: orders, sales, buyer cohorts and RFM."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.periods import DAY
from metricloom.jobs.orders import clean_changes, merge_changes
from metricloom.jobs.purchase_study import learn_buyer_clusters
from metricloom.operators.baskets import association_rules
from metricloom.operators.cohorts import retention_by_age, revenue_by_age
from metricloom.operators.profiling import histogram
from metricloom.operators.purchases import (
    best_sellers,
    filter_completed_orders,
    summarize_purchase_frequency,
    is_completed,
    order_value_quantiles,
    summarize_purchases,
)
from metricloom.operators.quality import reconcile_orders
from metricloom.operators.rfm import segment_buyers, segment_migration
from metricloom.plans.dates import AS_OF, LAST_QUARTER
from metricloom.runtime import new_workspace_path
from metricloom.sources.files import read_table, read_tables


def clean_purchase_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per order from the raw CDC export, with types cast and unparseable values flagged."""
    changes = read_table(spark, data_dir, "purchase_changes")
    return clean_changes(changes, new_workspace_path(spark, "order-changes")).accepted


def purchase_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all daily CDC exports into the order table and return the result."""
    orders, changes = read_tables(spark, data_dir, "purchases", "purchase_changes")
    return merge_changes(orders, changes, new_workspace_path(spark, "current-orders"))


def order_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders against their line items and return the mismatches."""
    return reconcile_orders(
        *read_tables(spark, data_dir, "purchases", "purchase_items")
    )


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly orders, buyers, revenue, average order value and order completion rate."""
    return summarize_purchases(read_table(spark, data_dir, "purchases"), "month")


def order_value_histogram(
    spark: SparkSession, data_dir: str, max_cents: int = 50_000, bins: int = 25
) -> DataFrame:
    """Build a histogram of completed order values, with underflow (negative) and overflow bins."""
    completed_orders = read_table(spark, data_dir, "purchases").filter(is_completed())
    return histogram(completed_orders, "amount_cents", 0, max_cents, bins).select(
        "bin",
        F.col("lower_edge").cast("bigint").alias("from_cents"),
        F.col("upper_edge").cast("bigint").alias("to_cents"),
        F.col("count").alias("orders"),
        "share",
    )


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quantiles of completed order values."""
    return order_value_quantiles(
        read_table(spark, data_dir, "purchases").filter(is_completed())
    )


def repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify buyers as one-time or repeat and measure their time to repurchase."""
    return summarize_purchase_frequency(
        filter_completed_orders(read_table(spark, data_dir, "purchases"))
    )


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` products per category by revenue from completed orders."""
    line_items, orders = read_tables(spark, data_dir, "purchase_items", "purchases")
    return best_sellers(line_items, orders.filter(is_completed()), k)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for product pairs that co-occur in at least three completed orders."""
    orders, line_items = read_tables(spark, data_dir, "purchases", "purchase_items")
    return association_rules(orders.filter(is_completed()), line_items)


def purchase_cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    orders = filter_completed_orders(read_table(spark, data_dir, "purchases"), as_of)
    return retention_by_age(orders, "month", as_of - DAY).withColumnRenamed(
        "age", "age_months"
    )


def cohort_revenue(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute revenue by monthly buyer cohort and cohort age, plus cumulative revenue per original member."""
    orders = filter_completed_orders(read_table(spark, data_dir, "purchases"), as_of)
    return revenue_by_age(orders, "month", as_of - DAY).withColumnRenamed(
        "age", "age_months"
    )


def rfm_segments(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value, exact quintile scores and RFM segment."""
    return segment_buyers(
        filter_completed_orders(read_table(spark, data_dir, "purchases")), as_of
    )


def rfm_migration(
    spark: SparkSession,
    data_dir: str,
    from_date: date = LAST_QUARTER,
    to_date: date = AS_OF,
) -> DataFrame:
    """Compute buyer transitions between RFM segments from ``from_date`` to ``to_date``."""
    return segment_migration(
        filter_completed_orders(read_table(spark, data_dir, "purchases")),
        from_date,
        to_date,
    )


def rfm_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, k: int = 5
) -> DataFrame:
    """Cluster buyers on RFM features, as an alternative to rule-based segments."""
    orders = read_table(spark, data_dir, "purchases")
    return learn_buyer_clusters(
        orders, as_of, new_workspace_path(spark, "buyer-clusters"), k
    )
