"""Queries for daily reports and core feed and messenger metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.periods import HOUR
from metricloom.jobs.marts import load_replies
from metricloom.jobs.reports import backfill_reports, send_app_report, send_feed_report
from metricloom.operators.activity import (
    build_activity_log,
    daily_metrics,
    most_viewed_posts,
    period_metrics,
)
from metricloom.operators.grids import complete
from metricloom.operators.series import (
    build_series,
    compare_periods,
    to_long,
    weekly_seasonality,
)
from metricloom.operators.users import enrich_users
from metricloom.plans.dates import AS_OF, FEED_START, LAST_DAY, LAST_MONTH
from metricloom.runtime import new_workspace_path
from metricloom.sources.files import filter_by_period, read_table, read_tables
from metricloom.sources.outbox import read_outbox


def daily_feed_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Send yesterday's feed report, retry it, and return chart data with each day's outbox message count and body."""
    feed = read_table(spark, data_dir, "feed_actions")
    output_path = new_workspace_path(spark, "feed-report")
    outbox_path = f"{output_path}/outbox"
    send_feed_report(feed, as_of, output_path, outbox_path)
    chart_data = send_feed_report(feed, as_of, output_path, outbox_path)
    outbox_by_day = read_outbox(spark, outbox_path).groupBy(
        F.col("period").alias("day")
    )
    outbox_by_day = outbox_by_day.agg(
        F.count("*").alias("outbox_messages"), F.max("body").alias("body")
    )
    return complete(chart_data, outbox_by_day, ["outbox_messages"])


def daily_app_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Send yesterday's feed and messenger report, retry it, and return the stored metrics and their changes."""
    feed, messages = read_tables(spark, data_dir, "feed_actions", "messages")
    output_path = new_workspace_path(spark, "app-report")
    send_app_report(feed, messages, as_of, output_path, f"{output_path}/outbox")
    return send_app_report(feed, messages, as_of, output_path, f"{output_path}/outbox")


def report_outbox_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily reports in two overlapping runs and return one message per day and service."""
    feed, messages = read_tables(spark, data_dir, "feed_actions", "messages")
    outbox_path = f"{new_workspace_path(spark, 'report-backfill')}/outbox"
    backfill_reports(feed, messages, FEED_START, date(2024, 6, 15), outbox_path, run=1)
    return backfill_reports(feed, messages, LAST_MONTH, LAST_DAY, outbox_path, run=2)


def feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed users, posts, views, likes and CTR by day, week and month."""
    activity_log = build_activity_log(read_table(spark, data_dir, "feed_actions"))
    return period_metrics(activity_log, ("users", "posts", "views", "likes", "ctr"))


def messenger_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messages, senders, receivers and messages per sender by day, week and month."""
    activity_log = build_activity_log(messages=read_table(spark, data_dir, "messages"))
    return period_metrics(
        activity_log, ("messages", "senders", "receivers", "messages_per_sender")
    )


def messenger_reply_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily messenger engagement metrics: conversations, answered turns and reply time."""
    return load_replies(
        read_table(spark, data_dir, "messages"), new_workspace_path(spark, "replies")
    )


def metric_period_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed metrics per region with day-over-day and week-over-week changes."""
    feed, users = read_tables(spark, data_dir, "feed_actions", "app_users")
    metrics = ("users", "views", "likes")
    daily_by_region = daily_metrics(
        enrich_users(build_activity_log(feed), users, ["region"]), metrics, ["region"]
    )
    comparison = compare_periods(
        to_long(daily_by_region, metrics), ["region", "metric"]
    )
    return comparison.select(
        "day",
        "region",
        "metric",
        "value",
        "diff_day",
        "change_day",
        "diff_week",
        "change_week",
    )


def top_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most viewed posts per day, with reach, likes and share of daily views."""
    return most_viewed_posts(read_table(spark, data_dir, "feed_actions"), k)


def activity_heatmap(
    spark: SparkSession, data_dir: str, start: date = FEED_START, end: date = AS_OF
) -> DataFrame:
    """Build heatmap data of typical and peak users, views, likes and messages by hour of the week."""
    logs = read_tables(spark, data_dir, "feed_actions", "messages")
    activity_log = build_activity_log(
        *(filter_by_period(df, start, end) for df in logs)
    )
    return weekly_seasonality(
        build_series(
            activity_log, ("users", "views", "likes", "messages"), HOUR, start, end
        )
    )
