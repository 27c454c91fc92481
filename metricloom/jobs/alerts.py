"""Scheduled anomaly alerting jobs for the whole app and for each user slice.

Each run stores the metric series with their bounds, maintains a table with one row per incident, and sends one
alert per incident. Ongoing incidents are extended, and those invalidated by late-arriving data are retracted.
After any sequence of runs, the alerts match what the last run alone would produce. Processing is incremental:
a run aggregates only new buckets and days whose rows have changed, and reruns detection only from the earliest
of them. ``as_of`` must never be in the future.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.functions.numbers import constant
from metricloom.functions.periods import (
    DAY,
    HOUR,
    MICROSECOND,
    QUARTER_HOUR,
    DateOrDatetime,
    as_datetime,
    day_of,
    dates_in_range,
    floor_datetime,
    in_time_range,
    monday_of,
    period_start,
)
from metricloom.jobs.first_days import FirstSeenTable
from metricloom.operators.activity import build_activity_log
from metricloom.operators.anomalies import (
    Detector,
    SeasonalBand,
    SigmaBand,
    build_alerts,
    format_alert_text,
    detect_anomalies,
)
from metricloom.operators.reports import format_metric_value
from metricloom.operators.series import (
    ALL_USERS_LABEL,
    SLICE_KEYS,
    build_series,
    fill_series_gaps,
    slice_counts,
)
from metricloom.operators.users import select_profiles
from metricloom.runtime import materialize
from metricloom.sources.changes import InputChanges
from metricloom.sources.keyed_table import DELETED_COLUMN, KeyedTable
from metricloom.sources.logs import EventLog, Log, activity_logs
from metricloom.sources.outbox import get_outbox_table, post_messages
from metricloom.sources.schemas import validate_table_schema
from metricloom.sources.tables import DatePartitionedTable, collect_distinct_dates
from metricloom.sources.versions import Manifest

MONITORED_METRICS = ("feed_users", "views", "likes", "ctr", "messages", "senders")
MONITORED_COUNTS = ("feed_users", "views", "likes", "messages")

_SLICE_SCHEMA = "dimension string, dimension_value string"
_POINT_SCHEMA = "metric string, bucket timestamp_ntz"
_RUN_SCHEMA = (
    "metric string, run_start timestamp_ntz, run_end timestamp_ntz, direction string"
)
_ALERT_SCHEMA = f"{_RUN_SCHEMA}, max_deviation double, message string"
_SLICE_ALERT_SCHEMA = f"{_SLICE_SCHEMA}, {_RUN_SCHEMA}, value bigint, expected double, app_wide boolean, message string"


def raise_alerts(
    feed: Log,
    messages: Log,
    start: DateOrDatetime,
    as_of: DateOrDatetime,
    output: str,
    outbox: str,
    detector: Detector = SigmaBand(),
) -> DataFrame:
    """Detect app-wide anomalies in full hours from ``start`` to ``as_of``; write ``alert_series``, return all ``alerts``."""
    logs = activity_logs(feed, messages)
    store = _MetricSeriesStore(
        f"{output}/alert_series",
        f"{_POINT_SCHEMA}, value double",
        logs,
        None,
        HOUR,
        start,
        as_of,
        detector,
    )
    alerts_table = KeyedTable(
        store.spark, f"{output}/alerts", _ALERT_SCHEMA, ["metric", "run_start"]
    )
    with store.rewriting(store.stale_days):
        if store.stale_days:
            recomputed = build_series(
                store.stale_activity(), MONITORED_METRICS, HOUR, start, as_of
            )
            scored = store.judge(
                store.with_recounted(recomputed), min(store.stale_days)
            )
            _publish_alerts(
                build_alerts(scored, HOUR).withColumn("message", _alert_message()),
                alerts_table,
                start,
                "alert",
                outbox,
            )
    return alerts_table.read()


def raise_slice_alerts(
    feed: Log,
    messages: Log,
    users: DataFrame,
    start: DateOrDatetime,
    as_of: DateOrDatetime,
    output: str,
    outbox: str,
    step: timedelta = QUARTER_HOUR,
    dimensions: Sequence[str] = ("gender", "os", "region"),
    detector: Detector = SeasonalBand(min_change=15),
) -> DataFrame:
    """Detect anomalies per profile dimension value and app-wide; write ``slice_series``, return ``slice_alerts``.

    An alert is ``app_wide`` if the app-level metric breached its bounds in the same direction when the alert began.
    When a profile is inserted, updated or deleted, the user's past activity is reassigned to their current slices.
    That activity is read only from the user's first-seen date onward, so a signup does not trigger a full history scan.
    """
    logs = activity_logs(feed, messages)
    profiles = select_profiles(validate_table_schema(users, "app_users"), dimensions)
    schema = f"{_SLICE_SCHEMA}, {_POINT_SCHEMA}, value bigint"
    store = _MetricSeriesStore(
        f"{output}/slice_series", schema, logs, profiles, step, start, as_of, detector
    )
    alerts_table = KeyedTable(
        store.spark,
        f"{output}/slice_alerts",
        _SLICE_ALERT_SCHEMA,
        [*store.keys, "run_start"],
    )

    first_seen_table = FirstSeenTable(f"{output}/slice_series_users", logs)
    deltas = None
    affected_days = set(store.stale_days)
    if store.changes.users and (
        since := first_seen_table.start_of(store.changes.users)
    ):
        deltas = materialize(_slice_change_deltas(store, dimensions, since))
        affected_days.update(
            collect_distinct_dates(deltas.select(day_of("bucket").alias("day")))
        )
    with store.rewriting(affected_days):
        if affected_days:
            # Materialize once: first-seen dates, hot key detection, task sizing and aggregation all read these rows.
            activity = materialize(
                store.stale_activity().drop("post_id", "receiver_id")
            )
            if store.stale_days:
                first_seen_table.apply(
                    first_seen_table.moves(activity.withColumn("day", day_of("ts")))
                )
            recomputed = slice_counts(
                activity,
                profiles,
                MONITORED_COUNTS,
                [*dimensions, ALL_USERS_LABEL],
                step,
            )
            counts = store.with_recounted(recomputed)
            if deltas is not None:
                counts = (
                    counts.unionByName(deltas)
                    .groupBy(*store.keys, "bucket")
                    .agg(F.sum("value").alias("value"))
                )
            scored = store.judge(
                fill_series_gaps(
                    counts, step, store.baseline_start(min(affected_days)), as_of
                ),
                min(affected_days),
            )
            _publish_alerts(
                _find_slice_alert_runs(scored, step, store.keys),
                alerts_table,
                start,
                "slice_alert",
                outbox,
            )
    return alerts_table.read()


class _MetricSeriesStore:
    """A job's metric series, partitioned by ``week``, and the ``stale_days`` that must be recomputed from the logs."""

    def __init__(
        self,
        path: str,
        schema: str,
        logs: Sequence[EventLog],
        profiles: DataFrame | None,
        step: timedelta,
        start: DateOrDatetime,
        as_of: DateOrDatetime,
        detector: Detector,
    ):
        self.spark = logs[0].rows.sparkSession
        self.logs = logs
        self.step = step
        self._detector = detector
        self.start = as_datetime(start)
        self.end = max(floor_datetime(as_of, step), as_datetime(start))
        self._table = DatePartitionedTable(
            self.spark,
            path,
            StructType.fromDDL(f"{schema}, week date"),
            "week",
            summary=True,
        )
        self.keys = [
            name
            for name in self._table.schema.names
            if name not in ("bucket", "value", "week")
        ]

        settings = self.start, step, detector, profiles is not None and profiles.columns
        self.changes = InputChanges(self.spark, path, logs, profiles, settings)
        processed_until = datetime.fromisoformat(
            self.changes.progress or self.start.isoformat()
        )
        self.stale_days = self.changes.days & dates_in_range(
            self.start, self.end + MICROSECOND
        )
        self.stale_days |= dates_in_range(*sorted([processed_until, self.end]))
        if self.changes.everything:
            self.stale_days.add(self.start.date())

    def rewriting(self, days: Collection[date]):
        return self.changes.rewriting(days, progress=self.end.isoformat())

    def is_stale(self) -> Column:
        """Return a predicate for whether ``bucket`` overlaps a stale day."""
        bucket_days = F.sequence(
            day_of("bucket"), day_of(F.col("bucket") + F.lit(self.step - MICROSECOND))
        )
        return F.arrays_overlap(
            bucket_days,
            constant(sorted(day.isoformat() for day in self.stale_days), "array<date>"),
        )

    def stale_activity(self) -> DataFrame:
        """Return the activity rows needed to recompute the stale buckets."""
        days = set()
        for day_start in map(as_datetime, self.stale_days):
            first_bucket, last_bucket = (
                floor_datetime(ts, self.step)
                for ts in (day_start, day_start + DAY - MICROSECOND)
            )
            days |= dates_in_range(first_bucket, last_bucket + self.step)
        return build_activity_log(*(log.on_days(days) for log in self.logs))

    def with_recounted(self, recomputed: DataFrame) -> DataFrame:
        """Return the stored series with stale buckets replaced by their ``recomputed`` values."""
        stored = self._table.read([] if self.changes.everything else None).drop("week")
        return stored.filter(~self.is_stale()).unionByName(
            recomputed.filter(self.is_stale())
        )

    def baseline_start(self, day: date) -> datetime:
        """Return the earliest bucket needed to run detection from the week of ``day`` onward."""
        return max(
            floor_datetime(monday_of(day), self.step) - self._detector.reach(self.step),
            self.start,
        )

    def judge(self, series: DataFrame, day: date) -> DataFrame:
        """Score the gap-filled series for anomalies, write it from the week of ``day`` on, and return the full table."""
        detector_input = series.filter(
            in_time_range("bucket", self.baseline_start(day), self.end)
        )
        scored = detect_anomalies(detector_input, self._detector, self.keys).withColumn(
            "week", period_start("bucket", "week")
        )
        table = replace(self._table, schema=scored.schema)
        week_start = monday_of(day)
        rows_to_write = scored.filter(in_time_range("bucket", week_start))
        table.replace_range(
            rows_to_write, date.min if self.changes.everything else week_start, date.max
        )
        return table.read()


def _slice_change_deltas(
    store: _MetricSeriesStore, dimensions: Sequence[str], since: date
) -> DataFrame:
    """Return count deltas for users whose profiles changed: positive for their new slices, negative for the old ones.

    A user belongs to one slice per dimension, so even distinct counts can be corrected without other users' rows.
    """
    all_activity = build_activity_log(
        *(
            log.between(max(store.start, as_datetime(since)), store.end)
            for log in store.logs
        )
    )
    changed_user_activity = materialize(store.changes.users.pick(all_activity))
    old_counts, new_counts = (
        slice_counts(
            changed_user_activity, profiles, MONITORED_COUNTS, dimensions, store.step
        )
        for profiles in (
            store.changes.profiles_before(),
            store.changes.profiles_after(),
        )
    )
    return new_counts.unionByName(
        old_counts.withColumn("value", -F.col("value"))
    ).filter(~store.is_stale())


def _find_slice_alert_runs(
    scored: DataFrame, step: timedelta, keys: Sequence[str]
) -> DataFrame:
    app_anomalies = scored.filter(
        F.col("is_anomaly") & (F.col("dimension") == ALL_USERS_LABEL)
    )
    app_anomalies = app_anomalies.selectExpr(
        "metric", "bucket AS run_start", "direction", "true AS app_wide"
    )
    runs = build_alerts(scored, step, keys).join(
        app_anomalies, ["metric", "run_start", "direction"], "left"
    )
    scope_label = F.when(F.col("app_wide"), "like the whole app").otherwise(
        "unlike the whole app"
    )
    message = F.format_string(
        "%s %s, %s: %s", *SLICE_KEYS, scope_label, _alert_message()
    )
    return runs.withColumn("message", message).fillna({"app_wide": False})


def _alert_message() -> Column:
    return F.concat(
        format_alert_text(),
        F.lit("; largest deviation "),
        format_metric_value("max_deviation"),
    )


def _publish_alerts(
    detected: DataFrame,
    alerts_table: KeyedTable,
    start: DateOrDatetime,
    kind: str,
    outbox: str,
) -> None:
    """Send alerts for the new incidents in ``detected``, and sync the stored incidents since ``start`` to match it.

    Late-arriving rows can shift an incident's start or end, so an incident is not new if it overlaps a previously sent
    or stored one with the same series and direction. Alerts are sent before the upsert, so every stored incident has
    already been sent.
    """
    key_columns, (*series_keys, _) = list(alerts_table.key), alerts_table.key
    incident_columns = [*series_keys, "direction", "run_start", "run_end"]
    payload = F.struct(
        *(name for name in alerts_table.columns if name not in key_columns)
    )
    stored = (
        alerts_table.read()
        .filter(in_time_range("run_start", start))
        .select(*key_columns, payload.alias("before"))
    )
    changes = stored.join(
        detected.select(*key_columns, payload.alias("after")), key_columns, "full"
    )
    changes = materialize(changes.filter("before IS DISTINCT FROM after"))
    if not (
        changed_ranges := changes.select(day_of("run_start"), day_of("after.run_end"))
        .distinct()
        .collect()
    ):
        return

    if date_ranges := [
        (first_day, last_day) for first_day, last_day in changed_ranges if last_day
    ]:
        previous, current = (
            changes.dropna(subset=side).select(*key_columns, f"{side}.*")
            for side in ("before", "after")
        )
        incident_ddl = ", ".join(
            " ".join(column) for column in current.select(*incident_columns).dtypes
        )
        sent = _read_overlapping_messages(
            date_ranges,
            alerts_table,
            get_outbox_table(alerts_table.spark, outbox, incident_ddl),
        ).filter(F.col("kind") == kind)
        known_incidents = (
            previous.select(*incident_columns)
            .union(sent.select(*incident_columns))
            .select(F.struct("*").alias("told"))
        )
        join_conditions = [
            F.col(name) == F.col(f"told.{name}") for name in (*series_keys, "direction")
        ]
        new_incidents = current.join(
            known_incidents,
            [
                *join_conditions,
                F.expr("run_start < told.run_end AND told.run_start < run_end"),
            ],
            "left_anti",
        )
        header_columns = F.lit(kind).alias("kind"), day_of("run_start").alias("period")
        notifications = new_incidents.select(
            *header_columns, *incident_columns, F.col("message").alias("body")
        )
        post_messages(
            notifications,
            outbox,
            ["kind", *key_columns, "direction"],
            {first_day for first_day, _ in date_ranges},
        )
    alerts_table.upsert(
        f"run-{uuid.uuid4().hex}",
        changes.select(
            *key_columns, "after.*", F.isnull("after").alias(DELETED_COLUMN)
        ),
    )


def _read_overlapping_messages(
    date_ranges: Sequence[tuple[date, date]],
    alerts_table: KeyedTable,
    outbox: DatePartitionedTable,
) -> DataFrame:
    """Read outbox messages that may overlap ``date_ranges``, looking back by the longest incident duration so far."""
    manifest = Manifest(alerts_table.spark, f"{alerts_table.path}_longest")
    lookback_days = max(
        manifest.read().get("days", 0),
        *((last_day - first_day).days for first_day, last_day in date_ranges),
    )
    manifest.commit({"days": lookback_days})
    return outbox.read(
        set().union(
            *(
                dates_in_range(first_day - lookback_days * DAY, last_day + DAY)
                for first_day, last_day in date_ranges
            )
        )
    )
