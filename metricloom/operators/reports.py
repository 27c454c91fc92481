"""Metrics and message formatting for the daily reports."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions import ColumnOrName
from metricloom.functions.periods import DAY, day_of, in_time_range
from metricloom.operators.series import (
    DAY_AND_WEEK_LAGS,
    bucket_metrics,
    compare_periods,
)

# App report lines in display order, as (service, label, metric).
REPORT_LINES = (
    ("app", "users", "users"),
    ("feed", "users", "feed_users"),
    ("feed", "views", "views"),
    ("feed", "likes", "likes"),
    ("feed", "ctr", "ctr"),
    ("feed", "posts", "posts"),
    ("messenger", "senders", "senders"),
    ("messenger", "receivers", "receivers"),
    ("messenger", "messages", "messages"),
    ("messenger", "messages_per_sender", "messages_per_sender"),
)


def daily_report_metrics(
    events: DataFrame, metrics: Sequence[str], first_day: date, last_day: date
) -> DataFrame:
    """Compute ``metrics`` for every ``day`` in an inclusive date range, including days with no events."""
    metrics_df = bucket_metrics(events, metrics, DAY, first_day, last_day + DAY)
    return metrics_df.select(day_of("bucket").alias("day"), *metrics)


def app_report(events: DataFrame, report_date: date) -> DataFrame:
    """Return one row per report line for ``report_date``, with day-over-day and week-over-week comparisons."""
    dates = [
        report_date - timedelta(days=lag) for lag in (0, *DAY_AND_WEEK_LAGS.values())
    ]
    filtered_df = events.filter(
        reduce(or_, (in_time_range("ts", day, day + DAY) for day in dates))
    )
    metrics_df = daily_report_metrics(
        filtered_df, [metric for _, _, metric in REPORT_LINES], min(dates), report_date
    )
    lines = F.array(
        *(
            F.struct(
                F.lit(service).alias("service"),
                F.lit(label).alias("metric"),
                F.col(metric).cast("double").alias("value"),
            )
            for service, label, metric in REPORT_LINES
        )
    )
    return (
        compare_periods(
            metrics_df.select("day", F.inline(lines)), ["service", "metric"]
        )
        .filter(F.col("day") == report_date)
        .select(
            "day",
            "service",
            "metric",
            "value",
            "day_before",
            "week_before",
            "change_day",
            "change_week",
        )
    )


def build_app_report_messages(report_df: DataFrame) -> DataFrame:
    """Build one outbox message per day and service from an ``app_report`` result, with lines in display order."""
    display_order = F.lit([f"{service} {label}" for service, label, _ in REPORT_LINES])
    position = F.array_position(display_order, F.concat_ws(" ", "service", "metric"))
    line = F.format_string(
        "%s: %s (%s on the day, %s on the week)",
        "metric",
        format_metric_value("value"),
        _format_percent_change("change_day"),
        _format_percent_change("change_week"),
    )
    lines = F.sort_array(F.collect_list(F.struct(position, line.alias("text")))).text
    return (
        report_df.groupBy("day", "service")
        .agg(lines.alias("lines"))
        .select(
            F.concat("service", F.lit("_changes")).alias("kind"),
            F.col("day").alias("period"),
            F.concat_ws("\n", _format_heading(F.col("service")), "lines").alias("body"),
        )
    )


def format_metrics_message(service: str, **metrics: ColumnOrName) -> Column:
    """Format a message for one service and the row's ``day``, with one labeled line per metric."""
    lines = (
        F.concat(F.lit(f"{label}: "), format_metric_value(metric))
        for label, metric in metrics.items()
    )
    return F.concat_ws("\n", _format_heading(F.lit(service)), *lines)


def format_metric_value(value: ColumnOrName) -> Column:
    """Format a value for display: whole numbers without decimals, others to four decimal places, null as ``n/a``."""
    value = F.round(value, 4)
    return (
        F.when(value.isNull(), "n/a")
        .when(value == F.floor(value), value.cast("bigint").cast("string"))
        .otherwise(F.format_string("%.4f", value.cast("double")))
    )


def _format_percent_change(change_col: str) -> Column:
    return F.when(F.col(change_col).isNull(), "n/a").otherwise(
        F.format_string("%+.1f%%", 100 * F.col(change_col))
    )


def _format_heading(service: Column) -> Column:
    return F.format_string(
        "Daily %s report for %s", service, F.col("day").cast("string")
    )
