"""Store an event log partitioned by day, and compact the small files created by appends.

When stored as ``<folder>/<table>.parquet``, other jobs can read it as a raw table with partition pruning. Each append
or compaction is a single commit, so an interruption leaves every partition in either its old or its new state.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.numbers import constant
from metricloom.functions.periods import day_of
from metricloom.operators.counting import count_distinct_ids
from metricloom.runtime import create_literal_df, get_parallelism
from metricloom.sources.schemas import validate_table_schema, get_table_schema
from metricloom.sources.tables import DatePartitionedTable

EVENT_LOGS = {
    "feed_actions": "user_id",
    "messages": "sender_id",
    "app_events": "user_id",
}
TARGET_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class StoredLog:
    """One of the ``EVENT_LOGS`` at ``path``, partitioned by the date of ``ts``. Supports one writer at a time."""

    spark: SparkSession
    path: str
    name: str

    @property
    def table(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark,
            self.path,
            get_table_schema(self.name).add("day", "date"),
            keep=0,
        )

    def append(self, batch: DataFrame) -> None:
        """Append a batch of rows without deduplicating."""
        self.table.append(
            validate_table_schema(batch, self.name).withColumn("day", day_of("ts"))
        )

    def compact(self, run: int, file_bytes: int = TARGET_FILE_BYTES) -> list[date]:
        """Compact the partitions that have received rows since their last compaction, and return their dates.

        Each partition is deduplicated, rewritten as time-sorted files with a target size of ``file_bytes``, and tagged
        with ``run``. The new files are read back to verify event counts before they replace the old ones. Replaced
        files are deleted if this process wrote them, and are otherwise left for cleanup via ``find_expired_dirs``.
        """
        table = self.table
        compacted = self.table.versions.tags()
        if not (
            days := [day for day in table.days() if table.part(day) not in compacted]
        ):
            return []
        file_sizes = table.file_sizes(days)
        df = table.read(days)
        row_counts, event_counts = _count_rows_and_events_by_day(df)
        estimated_bytes = {
            day: sum(file_sizes[day]) * event_counts[day] // row_counts[day]
            for day in days
        }
        files_per_day = {
            day.isoformat(): max(size // file_bytes, 1)
            for day, size in estimated_bytes.items()
        }

        bucket = F.pmod(
            F.xxhash64("event_id"),
            constant(files_per_day, "map<string, bigint>")[F.col("day").cast("string")],
        )
        num_partitions = max(
            get_parallelism(self.spark), sum(estimated_bytes.values()) // file_bytes
        )
        repartitioned = df.dropDuplicates(["day", "event_id"]).repartition(
            num_partitions, "day", bucket
        )
        staged = table.versions.draft(
            repartitioned.sortWithinPartitions(
                "day", "ts", "event_id"
            ).write.partitionBy("day")
        )
        if (
            _count_events_by_day(
                self.spark.read.schema(table.schema).parquet(staged.path)
            )
            != event_counts
        ):
            raise OSError(
                f"the compacted files of {self.path} lack events; the table was left as it was"
            )
        table.versions.commit(staged, replacing=staged.parts, tag=run)
        return days

    def describe(self) -> DataFrame:
        """Return per-``day`` statistics: event and user counts, time range, compaction run, ``files`` and ``bytes``."""
        table = self.table
        compaction_runs = self.table.versions.tags()
        sizes = table.file_sizes(table.days())
        file_stats_rows = (
            (
                day,
                compaction_runs.get(table.part(day)),
                len(sizes[day]),
                sum(sizes[day]),
            )
            for day in sizes
        )
        file_stats = create_literal_df(
            self.spark,
            file_stats_rows,
            "day date, compacted_in_run int, files bigint, bytes bigint",
        )
        event_stats = (
            table.read()
            .groupBy("day")
            .agg(
                F.count("*").alias("events"),
                F.count_distinct(EVENT_LOGS[self.name]).alias("users"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )
        return event_stats.join(file_stats, "day").select(
            F.lit(self.name).alias("log_name"), "*"
        )


def _count_rows_and_events_by_day(
    df: DataFrame,
) -> tuple[dict[date, int], dict[date, int]]:
    """Count rows and distinct events per day in one scan. Rows get sequential IDs, which pack into few bitmap words."""
    counts = count_distinct_ids(
        df, {"rows": F.monotonically_increasing_id(), "events": "event_id"}, ["day"]
    ).collect()
    return {row.day: row.rows for row in counts}, {
        row.day: row.events for row in counts
    }


def _count_events_by_day(df: DataFrame) -> dict[date, int]:
    return dict(count_distinct_ids(df, {"events": "event_id"}, ["day"]).collect())
