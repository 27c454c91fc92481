"""Tests for commit atomicity with a failure injected at each step, and for retention of replaced versions."""

import shutil
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from metricloom.runtime import create_literal_df
from metricloom.sources import folders
from metricloom.sources.keyed_table import KeyedTable
from metricloom.sources.tables import (
    DatePartitionedTable,
    publish,
    read_committed_table,
)
from metricloom.sources.versions import Manifest, TableVersions, find_expired_dirs

MAY_1, MAY_2, MAY_3 = (date(2024, 5, day) for day in (1, 2, 3))
DATED_SCHEMA = "day date, id int"


class FailingObjectStore:
    """A fake object store that renames by copying and deleting each file, and fails after ``steps`` operations."""

    def __init__(self, steps: int):
        self.steps = steps
        self.write_whole = folders.write_text

    def step(self) -> None:
        self.steps -= 1
        if self.steps < 0:
            raise ConnectionError

    def rename(self, _, path: str, new_path: str) -> None:
        source = Path(path)
        for file in [source] if source.is_file() else sorted(source.glob("*.parquet")):
            target = Path(new_path, file.relative_to(source))
            target.parent.mkdir(parents=True, exist_ok=True)
            shutil.copy(file, target)
            self.step()
            file.unlink()
        if source.is_dir():
            shutil.rmtree(source)
        self.step()

    def write_text(self, spark, path: str, text: str) -> None:
        self.write_whole(spark, path, text[: len(text) // 2])
        self.step()
        self.write_whole(spark, path, text)


@pytest.mark.parametrize("change", ["publish", "replace_range", "append"])
def test_commit_is_atomic_on_failure_at_any_step(spark, tmp_path, monkeypatch, change):
    old_rows = [(MAY_1, 1), (MAY_2, 2)]
    new_rows = [(MAY_2, 3), (MAY_3, 4)]
    recovery_rows = [(MAY_2, 5)]

    def write(output: str, rows: list[tuple]) -> None:
        rows = create_literal_df(spark, rows, DATED_SCHEMA)
        table = DatePartitionedTable(spark, f"{output}/table", rows.schema)
        if change == "publish":
            publish(rows.repartition(2), output, "table")
        else:
            (
                table.append(rows)
                if change == "append"
                else table.replace_range(rows, MAY_1, MAY_3)
            )

    def read(output: str) -> list[tuple]:
        table = DatePartitionedTable(
            spark, f"{output}/table", StructType.fromDDL(DATED_SCHEMA)
        )
        df = (
            read_committed_table(spark, table.path, DATED_SCHEMA)
            if change == "publish"
            else table.read()
        )
        return sorted(map(tuple, df.collect()))

    write(str(tmp_path / "start"), old_rows)
    outcomes, interrupted = [], True
    for steps in count():
        if not interrupted:
            break
        output, store = str(
            shutil.copytree(tmp_path / "start", tmp_path / str(steps))
        ), FailingObjectStore(steps)
        with monkeypatch.context() as patch:
            patch.setattr(folders, "rename", store.rename)
            patch.setattr(folders, "write_text", store.write_text)
            try:
                write(output, new_rows)
                interrupted = False
            except ConnectionError:
                pass
        outcomes.append(read(output))
        write(output, recovery_rows)
        parquet_rows = (
            spark.read.parquet(f"{output}/table").select("day", "id").collect()
        )
        assert sorted(map(tuple, parquet_rows)) == (
            sorted(outcomes[-1] + recovery_rows)
            if change == "append"
            else recovery_rows
        )

    committed_rows = old_rows + new_rows if change == "append" else new_rows
    assert len(outcomes) > 5 and outcomes == [old_rows] + [committed_rows] * (
        len(outcomes) - 1
    )


def test_manifest_falls_back_to_previous_version_on_checksum_failure(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    for version in (1, 2):
        manifest.commit({"number": version})
    # Corrupt the manifest to simulate a crash between writing a file and its checksum.
    (tmp_path / "_manifest-0.json").write_text('[2, {"numb')
    assert manifest.read() == {"number": 1}


def test_manifest_read_retries_when_racing_with_two_commits(
    spark, tmp_path, monkeypatch
):
    manifest = Manifest(spark, str(tmp_path))
    original_read = folders.read_text
    read_counter = count()
    for version in (1, 2, 3):
        manifest.commit({"number": version})
    # The first read of each manifest file sees a partial write.
    monkeypatch.setattr(
        folders,
        "read_text",
        lambda *args: original_read(*args)[: 5 if next(read_counter) < 2 else None],
    )
    assert manifest.read() == {"number": 3}


def test_corrupt_manifest_reads_as_empty_only_for_first_commit(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    # Deliberately corrupted files.
    (tmp_path / "_manifest-1.json").write_text('[1, {"numb')
    assert manifest.read() == {}
    (tmp_path / "_manifest-0.json").write_text('[2, {"numb')
    for operation in (manifest.read, lambda: manifest.commit({})):
        with pytest.raises(OSError, match="damaged"):
            operation()


def test_keyed_table_rejects_directory_with_unmanaged_data(spark, output):
    spark.range(3).write.parquet(output)
    table = KeyedTable(spark, output, "id bigint", ["id"])
    files = sorted(Path(output).iterdir())
    for operation in (
        table.read,
        lambda: table.upsert("first", spark.range(1)),
        lambda: table.replace(spark.range(1)),
    ):
        with pytest.raises(FileExistsError, match="no manifest"):
            operation()
    assert sorted(Path(output).iterdir()) == files


def test_keyed_table_recovers_from_interrupted_first_commit(spark, output, monkeypatch):
    table = KeyedTable(spark, output, "id bigint", ["id"])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(folders, "write_text", FailingObjectStore(steps=0).write_text)
        table.upsert("first", spark.range(5))
    assert table.read().collect() == []
    table.upsert("first", spark.range(2))
    assert sorted(row.id for row in table.read().collect()) == [0, 1]


def test_expired_versions_from_current_process_are_deleted(spark, output):
    for size in (1, 2, 3, 4):
        publish(spark.range(size).coalesce(1), output, "numbers")
    (previous_dir,) = TableVersions(spark, f"{output}/numbers").history()
    assert spark.read.parquet(previous_dir).count() == 3
    assert (
        len(list(Path(output).rglob("*.parquet"))) == 2
        and find_expired_dirs(spark, output) == []
    )


def test_expired_versions_from_other_processes_are_listed_but_not_deleted(
    spark, output, monkeypatch
):
    publish(spark.range(1).coalesce(1), output, "numbers")
    # Simulate a new process, which has no record of the files this one wrote.
    monkeypatch.setattr(folders, "_own_files", set())
    for size in (2, 3, 4):
        publish(spark.range(size).coalesce(1), output, "numbers")
    (expired_dir,) = find_expired_dirs(spark, output)
    assert spark.read.parquet(f"{expired_dir}/old").count() == 1
    folders.remove_owned_dir(spark, f"{output}/numbers")
    assert spark.read.parquet(f"{output}/numbers").count() == 4
