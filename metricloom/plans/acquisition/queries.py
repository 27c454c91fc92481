"""Installs, funnels and acquisition channels."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.periods import DAY, HOUR, in_time_range
from metricloom.jobs.product_study import analyze_product
from metricloom.operators.acquisition import (
    normalized_channel,
    cohort_conversion,
    count_installs,
    filter_in_app_events,
    payback_by_age,
    rank_channels,
)
from metricloom.operators.attribution import attribute_conversions
from metricloom.operators.cohorts import cohort_matrix, retention_by_age
from metricloom.operators.funnels import (
    filter_user_events,
    funnel_conversion,
    funnel_progress,
    step_durations,
)
from metricloom.operators.users import enrich_users
from metricloom.plans.dates import AS_OF, LAST_DAY
from metricloom.runtime import new_workspace_path
from metricloom.sources.files import read_table, read_tables

SHOPPING_FUNNEL = {
    f"{step}_ts": step
    for step in ("open", "search", "view_item", "add_to_cart", "purchase")
}


def product_analytics_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report MAU, installs, install retention, purchase conversion and the best-converting channel per month."""
    return analyze_product(spark, data_dir, new_workspace_path(spark, "product-study"))


def monthly_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count app installs per month, split into first installs and reinstalls."""
    return count_installs(read_table(spark, data_dir, "app_events"), "month")


def install_cohort_matrix(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, weeks: int = 8
) -> DataFrame:
    """Build retention heatmap data: one row per weekly install cohort and one column per week since install."""
    events = read_table(spark, data_dir, "app_events").filter(
        in_time_range("ts", end=as_of)
    )
    installs = (
        filter_user_events(events, "install")
        .groupBy("user_id")
        .agg(F.min("ts").alias("ts"))
    )
    activity = filter_in_app_events(events).filter(F.col("event_type") != "install")
    cohorts = retention_by_age(activity, "week", as_of - DAY, installs)
    return cohort_matrix(cohorts, "retention", weeks, prefix="week").withColumnRenamed(
        "cohort", "cohort_week"
    )


def install_cohort_conversion(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the seven-day purchase conversion rate of each daily install cohort."""
    return cohort_conversion(
        read_table(spark, data_dir, "app_events"), as_of
    ).withColumnRenamed("users", "installs")


def purchase_funnel(
    spark: SparkSession, data_dir: str, within: timedelta = 72 * HOUR
) -> DataFrame:
    """Compute the conversion at each step of the ordered funnel from app open to purchase, per OS."""
    events, users = read_tables(spark, data_dir, "app_events", "app_users")
    progress = enrich_users(
        funnel_progress(events, SHOPPING_FUNNEL, within), users, ["os"], skewed=False
    )
    return funnel_conversion(progress, SHOPPING_FUNNEL, ["os"])


def funnel_step_durations(
    spark: SparkSession, data_dir: str, within: timedelta = 72 * HOUR
) -> DataFrame:
    """Measure the duration of each purchase funnel step to show where users hesitate."""
    progress = funnel_progress(
        read_table(spark, data_dir, "app_events"), SHOPPING_FUNNEL, within
    )
    return step_durations(progress, SHOPPING_FUNNEL)


def attribute_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-touch and last-touch attribution of each in-app purchase to the buyer's prior ad clicks."""
    events = read_table(spark, data_dir, "app_events")
    purchases = events.filter(F.col("event_type") == "purchase").select(
        "event_id", "user_id", "ts", "amount_cents"
    )
    touches = filter_user_events(events, "ad_click").withColumn(
        "channel", normalized_channel()
    )
    return attribute_conversions(purchases, touches).drop("ts").distinct()


def channel_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank acquisition channels by conversion, with revenue, cost per user and return on ad spend."""
    return rank_channels(*read_tables(spark, data_dir, "app_events", "channel_costs"))


def channel_payback(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Compute the payback of ad spend for each channel and monthly acquisition cohort."""
    events, costs = read_tables(spark, data_dir, "app_events", "channel_costs")
    return payback_by_age(events, costs, last_day, "month").withColumnRenamed(
        "age", "age_months"
    )
