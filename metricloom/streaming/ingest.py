"""Exactly-once ingestion of feed actions and incremental updates of daily metrics.

These jobs accept arbitrarily late rows, and duplicates may arrive any time apart, so a watermark cannot bound
the state of a streaming deduplication. The target table serves as the state instead: duplicates share a date
partition, so each batch is compared only with the event ids in the partitions it affects.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.functions.numbers import zero_if_null, total
from metricloom.functions.periods import WEEK, day_of, is_on_dates
from metricloom.operators.activity import (
    build_activity_log,
    count_id_columns,
    with_ratios,
)
from metricloom.operators.cleaning import clock_error_reason
from metricloom.operators.counting import bitmap_bit_mask, bitmap_word_index
from metricloom.operators.joins import IdSet
from metricloom.operators.users import enrich_users
from metricloom.runtime import materialize, run_concurrently
from metricloom.sources.files import read_table_stream
from metricloom.sources.keyed_table import KeyedTable
from metricloom.sources.schemas import TABLE_SCHEMAS, validate_table_schema
from metricloom.sources.tables import DatePartitionedTable, collect_distinct_dates
from metricloom.streaming.running import RunningJob, start_foreach_batch

_EVENT_SCHEMA = f"{TABLE_SCHEMAS['feed_actions']}, day date"
_QUARANTINE_SCHEMA = (
    f"{TABLE_SCHEMAS['feed_actions']}, reject_reason string, arrival_day date"
)
_SLICE = ("day", "gender", "os")
_COUNTS = ("users", "views", "likes")
_COUNT_SCHEMA = (
    "day date, gender string, os string, users bigint, views bigint, likes bigint"
)
_SLICE_SCHEMA = f"{_COUNT_SCHEMA}, ctr double"
_BITMAP_KEY_COLUMNS = ("day", "word", "counter", "gender", "os")
_BITMAP_SCHEMA = (
    "day date, word bigint, counter string, gender string, os string, bits bigint"
)


@dataclass(frozen=True)
class FeedIngest:
    """Ingests feed actions into ``feed_events``, partitioned by the date of ``ts``.

    Actions with future timestamps, or older than ``max_age`` on arrival, go to ``feed_quarantine`` with a
    reject reason. Their event times are unreliable, so that table is partitioned by arrival date.
    """

    spark: SparkSession
    output: str
    max_age: timedelta = WEEK

    @property
    def events(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.output}/feed_events", StructType.fromDDL(_EVENT_SCHEMA)
        )

    @property
    def quarantine(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark,
            f"{self.output}/feed_quarantine",
            StructType.fromDDL(_QUARANTINE_SCHEMA),
            "arrival_day",
        )

    def start(self, input_dir: str, files_per_batch: int | None = None) -> RunningJob:
        feed_stream = read_table_stream(
            self.spark, input_dir, "feed_actions", files_per_batch
        )
        return start_foreach_batch(feed_stream, self.output, "feed_ingest", self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = batch_df.withColumns(
            {
                "reject_reason": clock_error_reason(self.max_age),
                "day": day_of("ts"),
                "arrival_day": day_of("received_at"),
            }
        )
        has_error = F.col("reject_reason").isNotNull()
        partitions_df = flagged_df.select(
            has_error, F.when(has_error, F.col("arrival_day")).otherwise(F.col("day"))
        ).distinct()
        partition_dates = {False: [], True: []}
        for is_rejected, day in partitions_df.collect():
            partition_dates[is_rejected].append(day)
        run_concurrently(
            self.spark,
            lambda: self.events.append_unseen(
                flagged_df.filter(~has_error), "event_id", partition_dates[False]
            ),
            lambda: self.quarantine.append_unseen(
                flagged_df.filter(has_error), "event_id", partition_dates[True]
            ),
        )


@dataclass(frozen=True)
class LiveSlices:
    """Incrementally maintains ``live_slices``, the daily feed metrics by gender and OS, matching a full recompute.

    ``live_slice_ids`` stores each slice's users, views and likes as bitmap words. A batch looks up only the words
    it affects and adds the number of newly set bits to ``live_slice_counts``. Duplicates set no new bits.
    """

    spark: SparkSession
    output: str
    users: DataFrame

    @property
    def slices(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark,
            f"{self.output}/live_slices",
            StructType.fromDDL(_SLICE_SCHEMA),
            summary=True,
        )

    def start(self, input_dir: str, files_per_batch: int | None = None) -> RunningJob:
        validate_table_schema(self.users, "app_users")
        feed_stream = read_table_stream(
            self.spark, input_dir, "feed_actions", files_per_batch
        )
        return start_foreach_batch(feed_stream, self.output, "live_slices", self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bitmap_table = KeyedTable(
            self.spark,
            f"{self.output}/live_slice_ids",
            _BITMAP_SCHEMA,
            _BITMAP_KEY_COLUMNS,
        )
        counts_table = KeyedTable(
            self.spark, f"{self.output}/live_slice_counts", _COUNT_SCHEMA, _SLICE
        )
        incoming_df = materialize(self._words_of(batch_df))
        date_filter = is_on_dates("day", collect_distinct_dates(incoming_df))
        word_indexes = IdSet(incoming_df, "word")
        existing_df = bitmap_table.read(
            lambda df: word_indexes.pick(df.filter(date_filter))
        ).withColumnRenamed("bits", "known")
        joined_df = materialize(
            incoming_df.join(existing_df, list(_BITMAP_KEY_COLUMNS), "left")
        )
        new_bits = F.col("bits").bitwiseAND(F.bitwise_not(zero_if_null("known")))
        increments = (
            total(F.when(F.col("counter") == name, F.bit_count(new_bits))).alias(name)
            for name in _COUNTS
        )

        # Write the counts first: if the job stopped after writing only the bitmaps, a retry would find no new bits.
        counts_table.add(
            f"batch-{batch_id}", joined_df.groupBy(*_SLICE).agg(*increments)
        )
        bitmap_table.upsert(
            f"batch-{batch_id}",
            joined_df.filter(new_bits != 0).withColumn(
                "bits", new_bits.bitwiseOR(zero_if_null("known"))
            ),
        )
        self.slices.replace_days(
            with_ratios(
                counts_table.read(lambda df: df.filter(date_filter)), [*_COUNTS, "ctr"]
            )
        )

    def _words_of(self, batch_df: DataFrame) -> DataFrame:
        """Encode the batch's ids as bitmap words per slice. Rows without an id get a null word to retain their slice."""
        activity_df = enrich_users(
            build_activity_log(batch_df), self.users, ["gender", "os"]
        ).withColumn("day", day_of("ts"))
        ids_df = activity_df.withColumns(count_id_columns(_COUNTS)).unpivot(
            list(_SLICE), list(_COUNTS), "counter", "id"
        )
        return (
            ids_df.withColumn("word", bitmap_word_index("id"))
            .groupBy(*_BITMAP_KEY_COLUMNS)
            .agg(F.bit_or(bitmap_bit_mask("id")).alias("bits"))
        )
