"""Feed metrics per time bucket, emitted once when the watermark closes the bucket.

Files must arrive in ``received_at`` order. Only on-time rows are counted: those received no earlier than their
``ts`` and at most ``max_delay`` after it. This ensures that no counted row falls behind the watermark and that a
device clock running ahead cannot close buckets early.

The watermark advances only when rows arrive, so an idle source would leave the last buckets open and an
outage undetected. The producer therefore also sends heartbeats, each guaranteeing that all rows received
before a given time have been delivered.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.periods import (
    HOUR,
    MICROSECOND,
    QUARTER_HOUR,
    DateOrDatetime,
    as_datetime,
    tumbling_window,
    format_interval,
    to_utc_timestamp_ntz,
    to_zoned_timestamp,
)
from metricloom.operators.activity import build_activity_log, compute_metrics
from metricloom.operators.cleaning import clock_error_reason
from metricloom.runtime import create_literal_df
from metricloom.sources import folders
from metricloom.sources.files import read_table_stream
from metricloom.sources.schemas import TABLE_SCHEMAS
from metricloom.sources.tables import read_committed_table
from metricloom.streaming.running import RunningJob, create_checkpointed_writer

_HEARTBEAT_SCHEMA = "delivered_until timestamp_ntz"
# Spark drops rows exactly at the watermark, but a delay of exactly ``max_delay`` still counts as on time.
_WATERMARK_MARGIN = timedelta(seconds=1)


def send_heartbeat(
    spark: SparkSession, output: str, delivered_until: DateOrDatetime
) -> None:
    """Signal to the jobs using ``output`` that all rows received before ``delivered_until`` have been delivered."""
    heartbeat = create_literal_df(
        spark, [(as_datetime(delivered_until),)], _HEARTBEAT_SCHEMA
    )
    heartbeat.write.parquet(f"{output}/heartbeats", mode="append")


def aggregate_closed_buckets(
    feed: DataFrame,
    output: str,
    metrics: Sequence[str],
    bucket_size: timedelta,
    max_delay: timedelta,
) -> DataFrame:
    """Return a stream of exact ``metrics`` per closed ``bucket``. A heartbeat may produce a row of zeros.

    Structured Streaming has no built-in exact distinct count, but the batch metrics use two ordinary aggregations
    over ID bitmaps and work here unchanged. The streaming state holds the bitmap words of the open buckets.
    """
    watermark_delay = max_delay + _WATERMARK_MARGIN
    activity_log = (
        _read_heartbeat_markers(feed.sparkSession, output, bucket_size, watermark_delay)
        .unionByName(
            build_activity_log(feed.filter(clock_error_reason(max_delay).isNull())),
            allowMissingColumns=True,
        )
        .withColumn("ts", to_zoned_timestamp("ts"))
        .withWatermark("ts", format_interval(watermark_delay))
        .select("*", tumbling_window("ts", bucket_size))
    )
    return compute_metrics(activity_log, metrics, ["window"]).select(
        to_utc_timestamp_ntz("window.start").alias("bucket"), *metrics
    )


def _read_heartbeat_markers(
    spark: SparkSession, output: str, bucket_size: timedelta, watermark_delay: timedelta
) -> DataFrame:
    """Return a stream with two timestamps per heartbeat.

    One advances the watermark; the other ensures that the last closed bucket is emitted even if it is empty.
    """
    folders.create_dir(spark, f"{output}/heartbeats")
    heartbeat_ts = F.col("delivered_until")
    return (
        spark.readStream.schema(_HEARTBEAT_SCHEMA)
        .parquet(f"{output}/heartbeats")
        .withColumn(
            "first_open",
            tumbling_window(heartbeat_ts - F.lit(watermark_delay), bucket_size).start,
        )
        .select(
            F.explode(
                F.array(heartbeat_ts, F.col("first_open") - F.lit(MICROSECOND))
            ).alias("ts")
        )
    )


@dataclass(frozen=True)
class LiveMetrics:
    """Appends each closed, non-empty bucket to ``live_metrics``, and rows that are not on time to ``not_on_time``."""

    spark: SparkSession
    output: str
    step: timedelta = QUARTER_HOUR
    max_delay: timedelta = 2 * HOUR

    def start(self, input_dir: str) -> RunningJob:
        feed = read_table_stream(self.spark, input_dir, "feed_actions")
        metrics = ("actions", "users", "views", "likes", "ctr")
        closed_buckets = aggregate_closed_buckets(
            feed, self.output, metrics, self.step, self.max_delay
        )
        closed_buckets = closed_buckets.filter(F.col("actions") > 0).drop("actions")
        rejected = feed.withColumn(
            "reject_reason", clock_error_reason(self.max_delay)
        ).dropna(subset="reject_reason")
        tables = {"live_metrics": closed_buckets, "not_on_time": rejected}
        writers = {
            name: create_checkpointed_writer(df, self.output, name)
            for name, df in tables.items()
        }
        return RunningJob(
            [
                writer.start(f"{self.output}/{name}", "parquet")
                for name, writer in writers.items()
            ]
        )

    def read(self) -> DataFrame:
        """Read the metrics of the buckets closed so far."""
        schema = (
            "bucket timestamp_ntz, users bigint, views bigint, likes bigint, ctr double"
        )
        return read_committed_table(self.spark, f"{self.output}/live_metrics", schema)

    def read_set_aside(self) -> DataFrame:
        """Read all delivered rows rejected as not on time, each with its ``reject_reason``."""
        return read_committed_table(
            self.spark,
            f"{self.output}/not_on_time",
            f"{TABLE_SCHEMAS['feed_actions']}, reject_reason string",
        )
