"""ETL jobs for the dashboard data marts: daily metrics by segment, sessions and their base tables."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.periods import DAY
from metricloom.operators.acquisition import filter_in_app_events
from metricloom.operators.activity import build_activity_log, slice_metrics, user_days
from metricloom.operators.audience import build_daily_sketches
from metricloom.operators.dialogues import daily_reply_metrics
from metricloom.operators.paths import rank_sequences, build_step_events
from metricloom.operators.quality import audit_log
from metricloom.operators.sessions import sessionize, build_session_events, time_spent
from metricloom.operators.users import enrich_users
from metricloom.sources.logs import EventLog, Log, activity_logs
from metricloom.sources.schemas import validate_table_schema
from metricloom.sources.tables import DatePartitionedTable, publish


def load_slices(
    feed: Log, users: DataFrame, first_day: date, last_day: date, output: str
) -> DatePartitionedTable:
    """Load feed metrics by gender, age and OS into ``feed_slices`` for an inclusive date range.

    Daily loads and backfills run as the same single job. Only the requested dates are overwritten, and a
    date with no results is cleared.
    """
    events = EventLog.of(feed, "feed_actions").between(first_day, last_day + DAY)
    slices = slice_metrics(
        build_activity_log(events), validate_table_schema(users, "app_users")
    )
    table = DatePartitionedTable(
        users.sparkSession, f"{output}/feed_slices", slices.schema, summary=True
    )
    table.replace_range(slices, first_day, last_day)
    return table


def load_sessions(
    feed: DataFrame,
    messages: DataFrame,
    events: DataFrame,
    output: str,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize the three logs with inactivity timeout ``gap``; write ``sessions`` and the ``time_spent`` rollup."""
    logs = (
        validate_table_schema(feed, "feed_actions"),
        validate_table_schema(messages, "messages"),
        validate_table_schema(events, "app_events"),
    )
    sessions = publish(sessionize(build_session_events(*logs), gap), output, "sessions")
    publish(time_spent(sessions), output, "time_spent")
    return sessions


def load_session_paths(
    feed: DataFrame,
    messages: DataFrame,
    events: DataFrame,
    output: str,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Write ranked session paths, transitions and exits to ``session_paths``, with inactivity timeout ``gap``."""
    logs = (
        validate_table_schema(feed, "feed_actions"),
        validate_table_schema(messages, "messages"),
        validate_table_schema(events, "app_events"),
    )
    return publish(
        rank_sequences(build_step_events(*logs), gap), output, "session_paths"
    )


def load_replies(messages: DataFrame, output: str) -> DataFrame:
    """Write daily conversation counts, reply rate per turn and response time to ``messenger_replies``."""
    return publish(
        daily_reply_metrics(validate_table_schema(messages, "messages")),
        output,
        "messenger_replies",
    )


def load_user_days(
    feed: Log,
    messages: Log,
    output: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DatePartitionedTable:
    """Load each user's daily activity into ``user_days``, for an inclusive date range or the full history."""
    daily_activity = user_days(
        *(
            log.between(first_day, last_day and last_day + DAY)
            for log in activity_logs(feed, messages)
        )
    )
    table = DatePartitionedTable(
        daily_activity.sparkSession, f"{output}/user_days", daily_activity.schema
    )
    table.replace_range(daily_activity, first_day or date.min, last_day or date.max)
    return table


def load_audience_sketches(
    events: Log, users: DataFrame, first_day: date, last_day: date, output: str
) -> DatePartitionedTable:
    """Load a sketch of the active users per day and OS into ``audience_sketches``, for an inclusive date range."""
    activity = filter_in_app_events(
        EventLog.of(events, "app_events").between(first_day, last_day + DAY)
    ).select("user_id", "ts")
    sketches = build_daily_sketches(
        enrich_users(activity, validate_table_schema(users, "app_users"), ["os"]),
        ["os"],
    )
    table = DatePartitionedTable(
        users.sparkSession, f"{output}/audience_sketches", sketches.schema, summary=True
    )
    table.replace_range(sketches, first_day, last_day)
    return table


def audit_logs(
    feed: DataFrame, messages: DataFrame, events: DataFrame, output: str
) -> DataFrame:
    """Validate the three event log schemas and write data quality issues per arrival day to ``log_audit``."""
    logs = (
        ("feed_actions", feed, "user_id"),
        ("messages", messages, "receiver_id"),
        ("app_events", events, "user_id"),
    )
    audits = (
        audit_log(validate_table_schema(log, name), user_column).select(
            F.lit(name).alias("log_name"), "*"
        )
        for name, log, user_column in logs
    )
    return publish(reduce(DataFrame.unionByName, audits), output, "log_audit")
