"""Streaming anomaly alerts on hourly feed metrics."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.periods import (
    HOUR,
    DateOrDatetime,
    as_datetime,
    day_of,
    in_time_range,
)
from metricloom.operators.anomalies import (
    Detector,
    QuartileFence,
    build_alerts,
    format_alert_text,
    detect_anomalies,
)
from metricloom.operators.grids import complete
from metricloom.operators.series import bucket_grid, to_long
from metricloom.runtime import materialize
from metricloom.sources.files import read_table_stream
from metricloom.sources.outbox import post_messages, read_outbox
from metricloom.sources.tables import read_committed_table
from metricloom.streaming.buckets import aggregate_closed_buckets
from metricloom.streaming.running import RunningJob, start_foreach_batch

MONITORED_METRICS = ("users", "views", "likes")

_MESSAGE_KIND = "live_alert"
_HISTORY_SCHEMA = "bucket timestamp_ntz, users bigint, views bigint, likes bigint"
_ALERT_COLUMNS = {
    "metric": "string",
    "run_start": "timestamp_ntz",
    "direction": "string",
    "value": "bigint",
    "lower_bound": "double",
    "upper_bound": "double",
}


@dataclass(frozen=True)
class LiveAlerts:
    """Checks each hour for anomalies as it closes and posts one alert per incident.

    Evaluation starts at ``first_hour`` and stops before ``end``, if given. ``hourly_history`` stores the evaluated
    hours, with empty hours zero-filled. Each micro-batch posts its alerts first and then appends to the history in
    a single file, so after a failure it is either fully reprocessed or skipped.
    """

    spark: SparkSession
    output: str
    outbox: str
    first_hour: DateOrDatetime
    end: DateOrDatetime | None = None
    detector: Detector = QuartileFence()
    max_delay: timedelta = 2 * HOUR

    def start(self, input_dir: str) -> RunningJob:
        feed = read_table_stream(self.spark, input_dir, "feed_actions")
        closed_buckets = aggregate_closed_buckets(
            feed, self.output, MONITORED_METRICS, HOUR, self.max_delay
        )
        return start_foreach_batch(
            closed_buckets, self.output, "live_alerts", self.apply
        )

    def apply(self, closed_buckets: DataFrame, batch_id: int) -> None:
        closed_buckets = materialize(closed_buckets)
        (last_closed,) = closed_buckets.agg(F.max("bucket")).first()
        if last_closed is None:
            return
        history = self.read_history()
        (last_evaluated,) = history.agg(F.max("bucket")).first()
        start = (
            last_evaluated + HOUR if last_evaluated else as_datetime(self.first_hour)
        )
        end = min(last_closed + HOUR, as_datetime(self.end or last_closed + HOUR))
        if end <= start:
            return

        hourly_metrics = complete(
            bucket_grid(self.spark, HOUR, start, end), closed_buckets, MONITORED_METRICS
        )
        evaluated = detect_anomalies(
            to_long(history.unionByName(hourly_metrics), MONITORED_METRICS),
            self.detector,
        )
        alerts = build_alerts(evaluated, HOUR).filter(in_time_range("run_start", start))
        messages = alerts.select(
            F.lit(_MESSAGE_KIND).alias("kind"),
            day_of("run_start").alias("period"),
            *_ALERT_COLUMNS,
            format_alert_text().alias("body"),
        )
        post_messages(messages, self.outbox, ("kind", "metric", "run_start"))
        hourly_metrics.repartition(1).write.parquet(
            f"{self.output}/hourly_history", mode="append"
        )

    def read_history(self) -> DataFrame:
        """Read the hourly metrics evaluated so far."""
        return read_committed_table(
            self.spark, f"{self.output}/hourly_history", _HISTORY_SCHEMA
        )

    def read(self) -> DataFrame:
        """Read the alerts posted so far, each with the value and bounds of its first hour."""
        extra_columns = ", ".join(
            f"{name} {data_type}" for name, data_type in _ALERT_COLUMNS.items()
        )
        return (
            read_outbox(self.spark, self.outbox, extra_columns)
            .filter(F.col("kind") == _MESSAGE_KIND)
            .select(*_ALERT_COLUMNS, "body")
        )
