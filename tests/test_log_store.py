"""Tests for compaction of day-partitioned event logs: deduplication, partition rewrites and file cleanup."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metricloom.jobs.log_store import StoredLog
from metricloom.plans.etl import queries
from metricloom.sources.files import filter_by_days, read_table, table_path
from tests.building import action, at, create_raw_df
from tests.comparing import assert_same_rows, connect_duckdb
from tests.measuring import measure_execution

MAY_1, MAY_2 = date(2024, 5, 1), date(2024, 5, 2)


@pytest.fixture
def log(spark, output) -> StoredLog:
    return StoredLog(spark, table_path(output, "feed_actions"), "feed_actions")


def list_parquet_files(output: str) -> set[Path]:
    return {path for path in Path(output).rglob("*.parquet") if path.is_file()}


def test_compacted_partitions_match_reference_sql(spark, data_dir):
    actual = queries.event_log_compaction(spark, data_dir).collect()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(
            Path(queries.__file__).with_name("event_log_days.sql").read_text()
        ).fetchall()
    assert_same_rows((row[:-2] for row in actual), expected)
    assert all(row.files == 1 and row.bytes > 0 for row in actual)


def test_compaction_deduplicates_events_and_preserves_all_columns(
    spark, awkward_dir, output
):
    events = read_table(spark, awkward_dir, "app_events")
    log = StoredLog(spark, f"{output}/events", "app_events")
    log.append(events.union(events))
    log.compact(run=1)
    assert_same_rows(
        log.table.read().drop("day").collect(), events.distinct().collect()
    )


def test_compaction_rewrites_only_changed_partitions_and_removes_stale_files(
    spark, log, output
):
    for batch in (
        [action(1, at("05-01")), action(2, at("05-02"))],
        [action(1, at("05-01"))],
    ):
        log.append(create_raw_df(spark, "feed_actions", batch))
    assert log.compact(run=1) == [MAY_1, MAY_2]
    initial_files = list_parquet_files(output)
    log.append(
        create_raw_df(
            spark, "feed_actions", [action(3, at("05-02"), received_at=at("06-01"))]
        )
    )
    assert (log.compact(run=2), log.compact(run=3)) == ([MAY_2], [])
    (unchanged_file,) = initial_files & list_parquet_files(output)
    assert (unchanged_file.parent.name, len(list_parquet_files(output))) == (
        "day=2024-05-01",
        2,
    )
    partition_stats = log.describe().select("day", "events", "compacted_in_run")
    assert_same_rows(partition_stats.collect(), [(MAY_1, 1, 1), (MAY_2, 2, 2)])

    # Corrupt the May 2 file so the read fails unless that partition is pruned.
    (list_parquet_files(output) - initial_files).pop().write_text("not parquet")
    assert (
        len(
            filter_by_days(read_table(spark, output, "feed_actions"), [MAY_1]).collect()
        )
        == 1
    )


def test_compaction_scans_only_ids_before_and_after_rewrite(spark, log, tmp_path):
    events = [action(event_id, at("05-01")) for event_id in range(100)]
    log.append(create_raw_df(spark, "feed_actions", input_rows := events * 3))
    metrics = measure_execution(spark, lambda: log.compact(run=1), tmp_path)
    assert metrics.rows_read == 2 * len(input_rows) + len(events)
    assert [
        scan["ReadSchema"] == "struct<event_id:bigint>" for scan in metrics.scans
    ] == [True, False, True]


def test_null_and_reused_ids_are_deduplicated_per_day(spark, log):
    reused_id_rows = [
        action(1, at("05-01")),
        action(1, at("05-01 09:00"), None),
        action(1, at("05-02")),
    ]
    null_id_rows = [action(None, at("05-02")), action(None, at("05-03"))]
    log.append(create_raw_df(spark, "feed_actions", reused_id_rows + null_id_rows * 2))
    log.compact(run=1)
    expected = [(MAY_1, 1), (MAY_2, 1), (MAY_2, None), (date(2024, 5, 3), None)]
    assert_same_rows(log.table.read().select("day", "event_id").collect(), expected)


def test_duplicate_batches_do_not_increase_compacted_file_count(spark, log):
    for _ in range(4):
        log.append(
            create_raw_df(
                spark,
                "feed_actions",
                [action(event_id, at("05-01")) for event_id in range(100)],
            )
        )
    log.compact(run=1, file_bytes=max(log.table.file_sizes([MAY_1])[MAY_1]))
    assert len(log.table.file_sizes([MAY_1])[MAY_1]) == 1


def test_large_partition_is_split_into_files_near_target_size(spark, log):
    template = create_raw_df(spark, "feed_actions", [action(0, at("05-01"))])
    log.append(
        template.withColumn(
            "event_id",
            F.explode(F.expr("transform(sequence(1, 40000), n -> xxhash64(n))")),
        )
    )
    log.compact(run=1, file_bytes=80_000)
    file_sizes = log.table.file_sizes([MAY_1])[MAY_1]
    assert len(file_sizes) > 1 and min(file_sizes) > 60_000


def test_compaction_keeps_original_data_when_output_is_missing_events(
    spark, log, monkeypatch
):
    log.append(
        create_raw_df(
            spark, "feed_actions", [action(1, at("05-01")), action(2, at("05-01"))]
        )
    )
    monkeypatch.setattr(
        type(spark.range(0)), "dropDuplicates", lambda df, _: df.filter("event_id = 1")
    )
    with pytest.raises(OSError, match="lack events"):
        log.compact(run=1)
    assert log.table.read().count() == 2
