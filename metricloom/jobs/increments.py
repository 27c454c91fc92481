"""Incremental loads of the feed log by arrival time, rewriting only the data affected by new rows.

Each load reads the rows received from the previous watermark up to ``until`` (exclusive). Duplicates of an
event share the same arrival time, so no event spans two loads. ``until`` must not be in the
future; if omitted, the load runs to the end of the log.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.functions.numbers import zero_if_null, total
from metricloom.functions.periods import (
    MICROSECOND,
    DateOrDatetime,
    as_datetime,
    day_of,
    in_time_range,
    timestamp_literal,
)
from metricloom.operators.activity import build_activity_log, daily_metrics
from metricloom.operators.joins import IdSet
from metricloom.runtime import create_literal_df, materialize
from metricloom.sources.keyed_table import KeyedTable
from metricloom.sources.logs import EventLog, Log
from metricloom.sources.tables import DatePartitionedTable, read_committed_table

_DAILY_SCHEMA = "day date, events bigint, users bigint, views bigint, likes bigint, first_load_events bigint, writes bigint"
_JOURNAL_SCHEMA = "until timestamp_ntz, day date, new_events bigint"
_ACTIVITY_SCHEMA = (
    "user_id bigint, first_ts timestamp_ntz, last struct<ts: timestamp_ntz, event_id: bigint, post_id: bigint>, "
    "days array<date>, views bigint, likes bigint"
)
_WATERMARK_LABEL_FORMAT = "until-%Y%m%dT%H%M%S.%f"


def restate_feed_days(
    feed: Log, output: str, until: DateOrDatetime | None = None
) -> DatePartitionedTable:
    """Update ``feed_days``, rewriting only the days that have newly arrived rows.

    ``feed_days_journal`` records how many events each load added to each day. It is the only state and is
    written last, so an interrupted load can simply be rerun. Each day's ``first_load_events`` and number of
    ``writes`` are derived from it and show how much the day has been restated.
    """
    feed = EventLog.of(feed, "feed_actions")
    spark = feed.rows.sparkSession
    table = DatePartitionedTable(
        spark, f"{output}/feed_days", StructType.fromDDL(_DAILY_SCHEMA), summary=True
    )
    journal_path = f"{output}/feed_days_journal"
    journal = read_committed_table(spark, journal_path, _JOURNAL_SCHEMA)
    first_load_end, watermark = journal.agg(F.min("until"), F.max("until")).first()
    until = _resolve_load_end(feed, watermark, until)
    if until is None:
        return table

    new_events = build_activity_log(feed.between(watermark, until, "received_at"))
    new_counts_by_day = dict(daily_metrics(new_events, ["actions"]).collect())
    # An empty load still writes a journal entry, with a null day, so that the watermark advances.
    entries = create_literal_df(
        spark,
        [(until, *entry) for entry in new_counts_by_day.items()] or [(until, None, 0)],
        _JOURNAL_SCHEMA,
    )
    if new_counts_by_day:
        first_load_events = F.when(
            F.col("until") == timestamp_literal(first_load_end or until),
            F.col("new_events"),
        )
        history = journal.unionByName(entries).groupBy("day")
        history = history.agg(
            total(first_load_events).alias("first_load_events"),
            F.count("*").alias("writes"),
        )
        activity = build_activity_log(
            feed.on_days(new_counts_by_day).filter(
                in_time_range("received_at", end=until)
            )
        )
        metrics = daily_metrics(
            activity, ["actions", "users", "views", "likes"]
        ).withColumnRenamed("actions", "events")
        table.replace_days(metrics.join(history, "day"))
    entries.coalesce(1).write.parquet(journal_path, mode="append")
    return table


def update_user_activity(
    feed: Log, output: str, until: DateOrDatetime | None = None
) -> DataFrame:
    """Merge newly arrived actions into ``user_activity``, which holds each user's first and last action and totals.

    The table stores each user's distinct active dates, because a late-arriving row may fall on a date
    that was already counted. Each increment is committed atomically with its watermark.
    """
    feed = EventLog.of(feed, "feed_actions")
    table = KeyedTable(
        feed.rows.sparkSession,
        f"{output}/user_activity",
        _ACTIVITY_SCHEMA,
        ["user_id"],
        indexed=True,
    )
    watermark = max(
        (
            datetime.strptime(label, _WATERMARK_LABEL_FORMAT)
            for label in table.applied()
        ),
        default=None,
    )
    until = _resolve_load_end(feed, watermark, until)
    if until is not None:
        increment = materialize(
            _activity_by_user(feed.between(watermark, until, "received_at"))
        )
        stored = table.look_up(IdSet(increment, "user_id"))
        table.upsert(
            until.strftime(_WATERMARK_LABEL_FORMAT), _merge_activity(stored, increment)
        )
    return table.read().select(
        "user_id",
        "first_ts",
        F.col("last.ts").alias("last_ts"),
        F.size("days").cast("bigint").alias("active_days"),
        "views",
        "likes",
        F.col("last.post_id").alias("last_post_id"),
    )


def _resolve_load_end(
    feed: EventLog, watermark: datetime | None, until: DateOrDatetime | None
) -> datetime | None:
    """Return the exclusive end of this load, or None if earlier loads already cover it."""
    if until is None:
        max_received_at = feed.last_arrival()
        until = max_received_at and max_received_at + MICROSECOND
    return (
        as_datetime(until)
        if until and as_datetime(until) > (watermark or datetime.min)
        else None
    )


def _activity_by_user(feed: DataFrame) -> DataFrame:
    actions = (
        feed.filter(F.col("user_id").isNotNull())
        .select("event_id", "ts", "user_id", "post_id", "action")
        .distinct()
    )
    return actions.groupBy("user_id").agg(
        F.min("ts").alias("first_ts"),
        F.max(F.struct("ts", "event_id", "post_id")).alias("last"),
        F.collect_set(day_of("ts")).alias("days"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
    )


def _merge_activity(stored: DataFrame, increment: DataFrame) -> DataFrame:
    previous = stored.select("user_id", F.struct("*").alias("before"))
    return increment.join(previous, "user_id", "left").select(
        "user_id",
        F.least("first_ts", "before.first_ts").alias("first_ts"),
        F.greatest("last", "before.last").alias("last"),
        F.coalesce(F.array_union("before.days", "days"), "days").alias("days"),
        *(
            (F.col(name) + zero_if_null(f"before.{name}")).alias(name)
            for name in ("views", "likes")
        ),
    )
