"""Tests for raw table reads and the guarantees of each stored table type."""

import random
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from metricloom.operators.joins import IdSet
from metricloom.runtime import (
    create_literal_df,
    materialize,
    new_workspace_path,
    get_shared_dir,
)
from metricloom.sources import folders
from metricloom.sources.files import filter_by_period, read_table
from metricloom.sources.keyed_table import KeyedTable
from metricloom.sources.outbox import MAX_FILES_PER_PERIOD, post_messages, read_outbox
from metricloom.sources.schemas import SchemaError, validate_table_schema
from metricloom.sources.tables import DatePartitionedTable, publish
from tests.building import action, at, create_raw_df, write_rows
from tests.comparing import assert_same_rows
from tests.measuring import measure_execution

MAY_1, MAY_2, MAY_3 = (date(2024, 5, day) for day in (1, 2, 3))
DATED_SCHEMA = "day date, id int"


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_workspace_path(spark, "trial").startswith(f"{checkpoint_dir}/trial-")
    materialized_df = materialize(spark.range(3))
    assert list(Path(checkpoint_dir).glob("*/rdd-*")) and materialized_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_schema_validation_reports_all_errors(spark):
    invalid_df = (
        create_raw_df(spark, "messages").drop("ts").withColumn("sender_id", F.lit("x"))
    )
    with pytest.raises(
        SchemaError, match="messages: ts is missing; sender_id is string, not bigint"
    ):
        validate_table_schema(invalid_df, "messages")


def test_int_ids_and_zoned_timestamps_are_read_as_declared_types(spark, tmp_path):
    source_df = spark.sql(
        "SELECT 1 AS user_id, 'e' AS experiment, 'a' AS arm, TIMESTAMP '2024-05-01 10:00:00Z' AS assigned_ts"
    )
    source_df.write.parquet(f"{tmp_path}/assignments.parquet")
    assert_same_rows(
        read_table(spark, str(tmp_path), "assignments").collect(),
        [(1, "e", "a", at("05-01 10:00"))],
    )


@pytest.mark.parametrize(
    ("time", "partition"), [("ts", "day"), ("received_at", "arrival_day")]
)
def test_period_filter_prunes_partitions(spark, tmp_path, time, partition):
    may_1_dir, may_2_dir = (
        tmp_path / f"feed_actions.parquet/{partition}={day}" for day in (MAY_1, MAY_2)
    )
    write_rows(
        may_1_dir / "a.parquet",
        "feed_actions",
        [action(1, at("05-01")), action(2, at("05-01 12:00"))],
    )
    # Write a corrupt file so the query fails if this partition is read.
    may_2_dir.mkdir()
    (may_2_dir / "b.parquet").write_text("not parquet")
    feed = read_table(spark, str(tmp_path), "feed_actions")
    assert [
        row.event_id
        for row in filter_by_period(feed, at("05-01 06:00"), MAY_2, time).collect()
    ] == [2]
    assert filter_by_period(feed, end=MAY_2, time=time).count() == 2


def test_publish_overwrites_only_tables_created_by_library(spark, tmp_path):
    for size in (3, 2):
        assert publish(spark.range(size), str(tmp_path), "ours").count() == size
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs/notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(tmp_path), "theirs")
    assert (tmp_path / "theirs/notes.txt").read_text() == "keep"


def test_failed_publish_leaves_previous_version_readable(spark, output):
    published_df = publish(spark.range(3), output, "numbers")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish(
            spark.range(0, 4, numPartitions=4).selectExpr("6 DIV id AS id"),
            output,
            "numbers",
        )
    assert_same_rows(spark.read.parquet(f"{output}/numbers").collect(), zip(range(3)))
    assert_same_rows(
        publish(published_df.filter("id > 0"), output, "numbers").collect(),
        [(1,), (2,)],
    )


class TestDailyTable:
    @pytest.fixture
    def table(self, spark, output) -> DatePartitionedTable:
        table = DatePartitionedTable(spark, output, StructType.fromDDL(DATED_SCHEMA))
        assert table.read().isEmpty()
        table.replace_days(
            create_literal_df(spark, [(MAY_1, 1), (MAY_2, 2), (MAY_3, 3)], DATED_SCHEMA)
        )
        return table

    def test_replace_range_clears_days_without_new_rows_only_within_range(
        self, spark, table
    ):
        table.replace_range(
            create_literal_df(spark, [(MAY_3, 4)], DATED_SCHEMA), MAY_2, MAY_3
        )
        assert_same_rows(table.read().collect(), [(MAY_1, 1), (MAY_3, 4)])
        assert spark.read.parquet(table.path).count() == 2

    def test_failed_load_leaves_partitions_unchanged(self, spark, table):
        failing_df = spark.range(0, 4, numPartitions=4).select(
            F.lit(MAY_1).alias("day"), (1 / F.col("id")).cast("int").alias("id")
        )
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            table.replace_days(failing_df)
        assert_same_rows(table.read().collect(), [(MAY_1, 1), (MAY_2, 2), (MAY_3, 3)])

    def test_append_unseen_skips_duplicates(self, spark, table):
        table.append_unseen(
            create_literal_df(
                spark, [(MAY_1, 1), (MAY_1, 5), (MAY_1, 5)], DATED_SCHEMA
            ),
            "id",
        )
        assert_same_rows(table.read([MAY_1]).collect(), [(MAY_1, 1), (MAY_1, 5)])


def test_posted_message_is_never_duplicated_or_overwritten(spark, output):
    schema = "kind string, period date, body string"
    post_messages(
        create_literal_df(spark, [("report", MAY_1, "first")], schema), output
    )
    post_messages(
        create_literal_df(
            spark, [("report", MAY_1, "revised"), ("report", MAY_2, "second")], schema
        ),
        output,
    )
    assert sorted(row.body for row in read_outbox(spark, output).collect()) == [
        "first",
        "second",
    ]


def test_post_messages_prunes_partitions_and_compacts_files(spark, output):
    schema = "kind string, period date, body string"
    post_messages(
        create_literal_df(spark, [("report", MAY_2, "elsewhere")], schema), output
    )
    # Corrupt the other period's partition so posting fails if it is read.
    next(Path(output, f"period={MAY_2}").glob("*.parquet")).write_text("not parquet")
    post_messages(
        create_literal_df(
            spark,
            [("alert", MAY_1, "with a column of its own", 7)],
            f"{schema}, users bigint",
        ),
        output,
    )
    for i in range(MAX_FILES_PER_PERIOD + 1):
        post_messages(
            create_literal_df(spark, [(f"report {i}", MAY_1, "plain")], schema), output
        )
        assert (
            len(list(Path(output).parent.rglob(f"period={MAY_1}/*.parquet")))
            <= MAX_FILES_PER_PERIOD
        )
    messages = (
        read_outbox(spark, output, "users bigint")
        .filter(F.col("period") == MAY_1)
        .collect()
    )
    assert Counter(row.users for row in messages) == {
        7: 1,
        None: MAX_FILES_PER_PERIOD + 1,
    }


class TestKeyedTable:
    SCHEMA = "id int, version int, label string"

    def rows(self, spark, *rows):
        return create_literal_df(spark, rows, f"{self.SCHEMA}, deleted boolean")

    def test_upsert_is_last_write_wins_and_idempotent_per_label(self, spark, output):
        table = KeyedTable(spark, output, self.SCHEMA, ["id"])
        table.upsert(
            "a", self.rows(spark, (1, 9, "old", False), (2, 9, "doomed", False))
        )
        table.upsert("b", self.rows(spark, (1, 1, None, False), (2, 1, None, True)))
        table.upsert("a", self.rows(spark, (1, 9, "replayed", False)))
        assert (table.applied(), list(map(tuple, table.read().collect()))) == (
            ["a", "b"],
            [(1, 1, None)],
        )

    def test_tombstone_survives_compaction_and_stale_updates(self, spark, output):
        table = KeyedTable(
            spark, output, self.SCHEMA, ["id"], version="version", merge_after=1
        )
        table.seed(
            self.rows(spark, (1, None, "seeded", False), (2, None, "seeded", False))
        )
        table.upsert("delete", self.rows(spark, (1, 5, None, True)))
        table.upsert(
            "late", self.rows(spark, (1, 4, "revived", False), (2, 3, "changed", False))
        )
        assert_same_rows(table.read().collect(), [(2, 3, "changed")])
        assert len({Path(file).parent for file in table.read().inputFiles()}) == 1

    def test_small_upserts_do_not_shuffle_or_rewrite_snapshot(
        self, spark, output, tmp_path
    ):
        table = KeyedTable(
            spark, output, self.SCHEMA, ["id"], version="version", merge_after=2
        )
        table.seed(
            spark.range(20_000).selectExpr(
                "int(id) AS id", "3 AS version", "md5(string(id)) AS label"
            )
        )
        table.upsert("a", self.rows(spark, (1, 5, None, True), (2, 2, "stale", False)))
        table.upsert(
            "b", self.rows(spark, (3, 4, "changed", False), (-1, 1, "added", False))
        )
        table.upsert("c", self.rows(spark, (1, 4, "revived", False)))
        assert (
            measure_execution(spark, table.read().collect, tmp_path).shuffled_rows < 100
        )
        assert len(list(Path(output).glob("*-snapshot"))) == 1 and table.applied() == [
            "a",
            "b",
            "c",
        ]
        expected = {-1: 1, 0: 3, 2: 3, 3: 4}
        assert dict(table.read().filter("id < 4").drop("label").collect()) == expected
        assert (
            dict(table.read(lambda df: df.filter("id < 4")).drop("label").collect())
            == expected
        )

    def test_uncommitted_upsert_is_invisible_and_can_be_retried(
        self, spark, output, monkeypatch
    ):
        table = KeyedTable(spark, output, self.SCHEMA, ["id"])
        with monkeypatch.context() as patch:
            patch.setattr(folders, "write_text", lambda *_: None)
            table.upsert("a", self.rows(spark, (1, 1, "half written", False)))
        assert table.read().isEmpty() and table.applied() == []
        table.upsert("a", self.rows(spark, (2, 1, "whole", False)))
        assert_same_rows(table.read().collect(), [(2, 1, "whole")])

    def test_random_changes_match_reference_dict_with_bounded_directory_count(
        self, spark, output
    ):
        rng, ids, expected = (
            random.Random(0),
            [*range(-3000, 3000, 97), 2**31 - 1, -(2**31)],
            {},
        )
        table = KeyedTable(
            spark, output, self.SCHEMA, ["id"], merge_after=2, indexed=True, file_rows=8
        )
        for step in range(8):
            changes = [
                (key, step, None, rng.random() < 0.3)
                for key in rng.sample(ids, 4 if step > 1 else 60)
            ]
            table.upsert(f"step-{step}", self.rows(spark, *changes))
            expected |= {
                key: None if deleted else step for key, _, _, deleted in changes
            }
        expected = {key: step for key, step in expected.items() if step is not None}
        assert dict(table.read().drop("label").collect()) == expected
        assert sum(child.is_dir() for child in Path(output).iterdir()) <= 5

        lookup_ids = [ids[0], ids[30], *ids[-2:], 5]
        matched_df = table.look_up(
            IdSet(create_literal_df(spark, zip(lookup_ids), "id int"), "id")
        )
        assert dict(matched_df.drop("label").collect()) == {
            key: expected[key] for key in lookup_ids if key in expected
        }
        assert len(matched_df.inputFiles()) < len(table.read().inputFiles())
