"""Daily report jobs: write the metrics and post report messages to the outbox."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.periods import DAY, WEEK, dates_in_range
from metricloom.operators.activity import FEED_METRICS, build_activity_log
from metricloom.operators.reports import (
    app_report,
    build_app_report_messages,
    daily_report_metrics,
    format_metrics_message,
)
from metricloom.sources.logs import EventLog, Log, activity_logs
from metricloom.sources.outbox import post_messages, read_outbox
from metricloom.sources.tables import DatePartitionedTable


def send_feed_report(
    feed: Log, as_of: date, output_path: str, outbox_path: str
) -> DataFrame:
    """Report the feed metrics for the day before ``as_of``.

    Posts one message, and writes that day and the preceding week to its ``report_day`` partition of ``feed_chart``.
    """
    day = as_of - DAY
    activity = build_activity_log(
        EventLog.of(feed, "feed_actions").between(day - WEEK, as_of)
    )
    metrics = daily_report_metrics(activity, FEED_METRICS, day - WEEK, day).withColumn(
        "report_day", F.lit(day)
    )
    chart_table = DatePartitionedTable(
        activity.sparkSession,
        f"{output_path}/feed_chart",
        metrics.schema,
        "report_day",
        summary=True,
    )
    chart_table.replace_days(metrics)

    chart = chart_table.read([day]).drop("report_day")
    body = format_metrics_message("feed", **{metric: metric for metric in FEED_METRICS})
    message = chart.filter(F.col("day") == day).select(
        F.lit("feed_summary").alias("kind"),
        F.col("day").alias("period"),
        body.alias("body"),
    )
    post_messages(message, outbox_path, periods=[day])
    return chart


def send_app_report(
    feed: Log, messages: Log, as_of: date, output_path: str, outbox_path: str
) -> DataFrame:
    """Write ``app_report`` for the day before ``as_of`` and post one message per service (feed and messenger)."""
    day = as_of - DAY
    activity = build_activity_log(
        *(
            log.on_days([day, day - DAY, day - WEEK])
            for log in activity_logs(feed, messages)
        )
    )
    report = app_report(activity, day)
    report_table = DatePartitionedTable(
        activity.sparkSession, f"{output_path}/app_report", report.schema, summary=True
    )
    report_table.replace_days(report)
    stored_report = report_table.read([day])
    post_messages(build_app_report_messages(stored_report), outbox_path, periods=[day])
    return stored_report


def backfill_reports(
    feed: Log,
    messages: Log,
    first_day: date,
    last_day: date,
    outbox_path: str,
    run: int,
) -> DataFrame:
    """Post any missing daily per-service reports in an inclusive date range; return all such reports in the outbox.

    ``run`` is stored with each new message, so that it can be traced to the run that posted it.
    """
    activity = build_activity_log(
        *(
            log.between(first_day, last_day + DAY)
            for log in activity_logs(feed, messages)
        )
    )
    service_metrics = {
        "feed": ("feed_users", "actions"),
        "messenger": ("senders", "messages"),
    }
    metrics = daily_report_metrics(
        activity,
        [metric for pair in service_metrics.values() for metric in pair],
        first_day,
        last_day,
    )
    report_structs = (
        F.struct(
            F.lit(service).alias("kind"),
            F.col("day").alias("period"),
            F.col(users_col).alias("users"),
            F.col(events_col).alias("events"),
            F.lit(run).alias("posted_in_run"),
            format_metrics_message(service, users=users_col, events=events_col).alias(
                "body"
            ),
        )
        for service, (users_col, events_col) in service_metrics.items()
    )
    post_messages(
        metrics.select(F.inline(F.array(*report_structs))),
        outbox_path,
        periods=dates_in_range(first_day, last_day + DAY),
    )
    posted_messages = read_outbox(
        activity.sparkSession,
        outbox_path,
        "users bigint, events bigint, posted_in_run int",
    )
    return posted_messages.filter(F.col("kind").isin(*service_metrics)).select(
        "kind", "period", "users", "events", "posted_in_run", "message_id", "body"
    )
