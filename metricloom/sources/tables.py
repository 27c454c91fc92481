"""Result tables stored as plain Parquet directories, with atomic commits to support idempotent writes.

Only directories initialized by this library can be overwritten, so a mistyped output path cannot destroy
unrelated files. See ``versions`` for the commit protocol and crash recovery.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metricloom.operators.joins import IdSet
from metricloom.runtime import run_concurrently
from metricloom.sources.versions import StagedVersion, TableVersions


def read_committed_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a result table as of its last commit, or return an empty DataFrame if it was never written."""
    return TableVersions(spark, path).read(schema)


def publish(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` under ``output`` with ``rows`` and return the stored data.

    A failed write leaves the previous version intact, and ``rows`` may be derived from that version.
    """
    versions = TableVersions(rows.sparkSession, f"{output}/{name}")
    staged = versions.draft(rows.write)
    versions.commit(staged, replacing=staged.parts)
    return versions.read(rows.schema)


def publish_tables(output: str, **tables: DataFrame) -> list[DataFrame]:
    """Run ``publish`` concurrently for independent tables."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *(partial(publish, rows, output, name) for name, rows in tables.items())
    )


def collect_distinct_dates(rows: DataFrame, column: str = "day") -> list[date]:
    """Collect a column's distinct dates in sorted order. Dates have low cardinality, so the result is small."""
    return sorted(day for (day,) in rows.select(column).distinct().collect())


@dataclass(frozen=True)
class DatePartitionedTable:
    """A single-writer table partitioned by date. Each write is one atomic commit.

    Set ``summary`` if each partition is small enough for one task to write. Otherwise Spark splits large partitions
    across tasks according to their size. Partitions replaced by the last ``keep`` commits are retained.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str = "day"
    summary: bool = False
    keep: int = 1

    @property
    def versions(self) -> TableVersions:
        return TableVersions(self.spark, self.path, self.day_column, self.keep)

    def part(self, day: date) -> str:
        """Return the partition directory name for ``day``."""
        return f"{self.day_column}={day.isoformat()}"

    def days(self) -> list[date]:
        """Return the dates that have a partition."""
        return [
            date.fromisoformat(partition_name.partition("=")[2])
            for partition_name in self.versions.parts()
        ]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only those for ``days`` without listing files in other partitions."""
        partitions = None if days is None else set(map(self.part, days))
        return self.versions.read(self.schema, partitions).select(*self.schema.names)

    def file_sizes(self, days: Collection[date]) -> dict[date, list[int]]:
        """Return the data file sizes in bytes for each of ``days``. Only the writer may call this."""
        sizes = self.versions.file_sizes(list(map(self.part, days)))
        return {day: sizes[self.part(day)] for day in days}

    def replace_days(self, rows: DataFrame, days: Collection[date] = ()) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others in ``days``. The rest are untouched."""
        staged = self._draft(rows)
        self.versions.commit(staged, replacing={*staged.parts, *map(self.part, days)})

    def replace_range(self, rows: DataFrame, first_day: date, last_day: date) -> None:
        """Overwrite an inclusive date range with ``rows``, clearing partitions that have no new rows."""
        self.replace_days(
            rows, [day for day in self.days() if first_day <= day <= last_day]
        )

    def append(self, rows: DataFrame) -> None:
        """Atomically append rows to their partitions. Not idempotent: repeating the call duplicates the rows."""
        self.versions.commit(self._draft(rows))

    def append_unseen(
        self, rows: DataFrame, key: str, days: Collection[date] | None = None
    ) -> None:
        """Deduplicate by the integer ``key`` and append rows with new keys. Rows that share a key must be identical.

        Duplicates fall in the same partition, so stored keys are read only for the ``days`` present in ``rows``, and
        only keys that also occur in ``rows`` are shuffled. Passing ``days`` avoids a scan of ``rows``.
        """
        days = collect_distinct_dates(rows, self.day_column) if days is None else days
        new_rows = rows.dropDuplicates([key])
        if set(days) & set(self.days()):
            new_rows = new_rows.join(
                IdSet(rows, key).pick(self.read(days).select(key)), key, "left_anti"
            )
        if days:
            self.append(new_rows)

    def _draft(self, rows: DataFrame) -> StagedVersion:
        rows = rows.select(*self.schema.names)
        if self.summary:
            rows = rows.repartition(
                self.spark.sparkContext.defaultParallelism, self.day_column
            )
        else:
            rows = rows.hint("rebalance", self.day_column)
        return self.versions.draft(rows.write.partitionBy(self.day_column))
