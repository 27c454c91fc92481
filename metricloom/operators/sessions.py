"""Sessionization of user event logs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.numbers import safe_divide, total
from metricloom.functions.periods import bucket_number, day_of
from metricloom.operators.acquisition import filter_in_app_events
from metricloom.operators.counting import bitmap_bit_mask, bitmap_word_index

_COUNTED_KINDS = {
    "views": "view",
    "likes": "like",
    "messages": "message",
    "purchases": "purchase",
}


def build_session_events(
    feed: DataFrame, messages: DataFrame, tracker: DataFrame
) -> DataFrame:
    """Union identified users' in-app events as ``(kind, event_id, user_id, ts)``. IDs are unique within a kind."""
    action = F.col("action")
    columns = ("event_id", "user_id", "ts")
    feed_events = feed.select(
        F.when(action.isin("view", "like"), action).otherwise("feed").alias("kind"),
        *columns
    )
    message_events = messages.withColumnRenamed("sender_id", "user_id").select(
        F.lit("message"), *columns
    )
    tracker_kind = F.when(F.col("event_type") == "purchase", "purchase").otherwise(
        "tracker"
    )
    tracker_events = filter_in_app_events(tracker).select(tracker_kind, *columns)
    return (
        feed_events.union(message_events).union(tracker_events).dropna(subset="user_id")
    )


def sessionize(events: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate ``build_session_events`` output into one row per session, splitting on gaps longer than ``max_gap``.

    A user's events within a time bucket of length ``max_gap`` always share a session, so they are pre-aggregated in
    parallel. This limits skew: the window processes at most one row per bucket, even for the most active user.
    """
    time_range_aggs = F.min("start_ts").alias("start_ts"), F.max("end_ts").alias(
        "end_ts"
    )
    distinct_count = F.bit_count("bits")
    count_aggs = (
        total(F.when(F.col("kind") == kind, distinct_count)).alias(name)
        for name, kind in _COUNTED_KINDS.items()
    )
    buckets = (
        events.withColumns({"start_ts": F.col("ts"), "end_ts": F.col("ts")})
        .withColumn("slot", bucket_number("ts", datetime.min, max_gap))
        .groupBy("user_id", "slot", "kind", bitmap_word_index("event_id"))
        .agg(*time_range_aggs, F.bit_or(bitmap_bit_mask("event_id")).alias("bits"))
        .groupBy("user_id", "slot")
        .agg(*time_range_aggs, F.sum(distinct_count).alias("events"), *count_aggs)
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    inactivity_gap = F.col("start_ts") - F.lag("end_ts").over(user_window)
    return (
        buckets.withColumn("resumes", inactivity_gap > F.lit(max_gap))
        .withColumn("session_no", 1 + F.count_if("resumes").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            *time_range_aggs,
            *(F.sum(name).alias(name) for name in ("events", *_COUNTED_KINDS))
        )
    )


def time_spent(sessions: DataFrame) -> DataFrame:
    """Return the session count, distinct ``users`` and total duration in ``seconds`` by session start ``day``."""
    duration_seconds = (F.col("end_ts") - F.col("start_ts")).cast("decimal(20,6)")
    daily_totals = sessions.groupBy(day_of("start_ts").alias("day")).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.sum(duration_seconds).cast("double").alias("seconds"),
    )
    return daily_totals.withColumn("seconds_per_user", safe_divide("seconds", "users"))
