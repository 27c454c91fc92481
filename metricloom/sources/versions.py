"""Atomic commits for plain Parquet directories: a crash at any point leaves either the old or the new version.

A change is first written to a staging directory and takes effect atomically when the manifest references it.
Only then are the old files moved out and the new ones moved in, so that any Parquet reader can use the directory.
If the moves are interrupted, readers locate the files through the manifest, and the next writer completes the moves.
"""

import json
import posixpath
import time
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from metricloom.runtime import create_literal_df
from metricloom.sources import folders

VERSIONS_DIR = "_versions"

_PARTIAL_WRITE_EXCEPTIONS = (
    "ChecksumException",
    "EOFException",
    "FileNotFoundException",
)
_READ_BACKOFF_SECONDS = (0, 0.05, 0.2, 1)


@dataclass(frozen=True)
class Manifest:
    """A small JSON state stored in ``folder`` and updated atomically. Supports one writer at a time.

    Commits alternate between two files, and readers use the latest complete one. An interrupted commit therefore
    leaves the previous one intact, and neither atomic renames nor directory listings are needed.
    """

    spark: SparkSession
    folder: str

    def read(self) -> dict:
        """Return the last committed state (empty before the first commit). Raise ``OSError`` if it is unrecoverable."""
        return self._latest()[1]

    def commit(self, state: dict) -> None:
        commit_id = self._latest()[0] + 1
        folders.write_text(
            self.spark, self._file(commit_id), json.dumps([commit_id, state])
        )

    def _latest(self) -> tuple[int, dict]:
        """Return the latest commit ID and state. Retry, as a read overlapping two commits can see two partial files."""
        for delay in _READ_BACKOFF_SECONDS:
            time.sleep(delay)
            if valid_commits := [
                commit for slot in (0, 1) if (commit := self._load(self._file(slot)))
            ]:
                return max(valid_commits, key=lambda commit: commit[0])
            # The second commit starts only after the first completes, so without its file nothing is committed yet.
            if not folders.exists(self.spark, self._file(2)):
                return 0, {}
        raise OSError(
            f"the manifest in {self.folder} is damaged: neither of its files can be read"
        )

    def _load(self, file: str) -> list | None:
        try:
            return (
                json.loads(folders.read_text(self.spark, file))
                if folders.exists(self.spark, file)
                else None
            )
        except ValueError:
            return None
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                in _PARTIAL_WRITE_EXCEPTIONS
            ):
                return None
            raise

    def _file(self, commit_id: int) -> str:
        return f"{self.folder}/_manifest-{commit_id % 2}.json"


class StagedVersion(NamedTuple):
    """Uncommitted data staged in a new ``version`` directory, and the partitions (``parts``) it contains."""

    version: str
    parts: list[str]

    @property
    def path(self) -> str:
        return f"{self.version}/new"


class TableVersions:
    """Manages commits for the single-writer table at ``path``.

    Partitions are the directories of the ``partition`` column. An unpartitioned table has one partition named ``''``.
    Data replaced by the last ``keep`` commits stays available through ``history``. Older versions expire: those
    written by this process are deleted, and ``find_expired_dirs`` lists the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = None,
        keep: int = 1,
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._partition = partition
        self._keep = keep
        parent, name = posixpath.split(self._path)
        self._home = posixpath.join(parent, VERSIONS_DIR, name)
        self._manifest = Manifest(spark, self._home)

    def parts(self) -> list[str]:
        """Return the sorted names of the current partitions."""
        return sorted(
            {
                partition
                for partition_by_path in self._places().values()
                for partition in partition_by_path.values()
            }
        )

    def tags(self) -> dict[str, int]:
        """Return the tag of each partition's last commit, omitting untagged partitions."""
        return self._manifest.read().get("tags", {})

    def history(self) -> list[str]:
        """Return the Parquet directories holding data replaced by recent commits, newest first."""
        return [
            f"{self._home}/{version}/old"
            for version in self._manifest.read().get("in_use", [])
        ]

    def read(
        self, schema: StructType | str | None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions``. Merge file schemas if ``schema`` is None."""
        scans = []
        for base_path, partition_by_path in self._places().items():
            if paths := [
                path
                for path, partition in partition_by_path.items()
                if partitions is None or partition in partitions
            ]:
                reader = (
                    self._spark.read.schema(schema)
                    if schema
                    else self._spark.read.option("mergeSchema", True)
                )
                scans.append(
                    (
                        reader.option("basePath", base_path)
                        if self._partition
                        else reader
                    ).parquet(*paths)
                )
        if not scans:
            return create_literal_df(self._spark, [], schema)
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), scans
        )

    def file_sizes(self, partitions: Collection[str]) -> dict[str, list[int]]:
        """Return the data file sizes in bytes for each of ``partitions``. Only the writer may call this."""
        self._finish()
        listings = {
            partition: folders.file_sizes(self._spark, f"{self._path}/{partition}")
            for partition in partitions
        }
        return {
            partition: [sizes[file] for file in filter(folders.holds_rows, sizes)]
            for partition, sizes in listings.items()
        }

    def draft(self, writer: DataFrameWriter) -> StagedVersion:
        """Stage data, which may be derived from this table. It is not visible to readers until ``commit``."""
        if not self._manifest.read() and folders.list_child_names(
            self._spark, self._path
        ):
            raise FileExistsError(
                f"{self._path} holds files that this library did not write; choose another folder"
            )
        staged = StagedVersion(folders.new_unique_dir_path(self._home, "version"), [])
        writer.parquet(staged.path)
        return staged._replace(
            parts=sorted(
                set(
                    map(
                        posixpath.dirname,
                        folders.register_written_files(self._spark, staged.path),
                    )
                )
            )
        )

    def commit(
        self,
        staged: StagedVersion,
        replacing: Collection[str] = (),
        tag: int | None = None,
    ) -> None:
        """Atomically clear the partitions in ``replacing`` and append the staged rows to their partitions."""
        state = self._finish()
        replaced_partitions = (
            sorted(set(replacing) & set(self.parts())) if replacing else []
        )
        version = posixpath.basename(staged.version)
        previous_versions = state.get("in_use", [])
        retained_versions = (
            [version, *previous_versions] if replaced_partitions else previous_versions
        )[: self._keep]
        if replaced_partitions or staged.parts:
            changed = {*replaced_partitions, *staged.parts}
            tags = {
                partition: old_tag
                for partition, old_tag in state.get("tags", {}).items()
                if partition not in changed
            }
            tags |= {} if tag is None else dict.fromkeys(staged.parts, tag)
            pending_moves = {
                "version": version,
                "leaving": replaced_partitions,
                "entering": staged.parts,
            }
            self._manifest.commit(
                {**pending_moves, "tags": tags, "in_use": retained_versions}
            )
            self._finish()
        for expired_version in {version, *previous_versions}.difference(
            retained_versions
        ):
            folders.remove_owned_dir(self._spark, f"{self._home}/{expired_version}")

    def _finish(self) -> dict:
        """Complete any pending file moves from the last commit and return the manifest state."""
        state = self._manifest.read()
        version_dir = f"{self._home}/{state.get('version')}"
        moves = {
            "leaving": (self._path, f"{version_dir}/old"),
            "entering": (f"{version_dir}/new", self._path),
        }
        for phase, (source, target) in moves.items():
            if state.get(phase):
                for partition in state[phase]:
                    folders.move_files(
                        self._spark, f"{source}/{partition}", f"{target}/{partition}"
                    )
                state[phase] = []
                self._manifest.commit(state)
        return state

    def _places(self) -> dict[str, dict[str, str]]:
        """Return the locations of the current data as ``{base_path: {path: partition}}``."""
        state = self._manifest.read()
        names = folders.list_child_names(self._spark, self._path)
        if self._partition:
            partitions = {
                name for name in names if name.startswith(f"{self._partition}=")
            }
        else:
            partitions = {""} if names else set()
        active_partitions = sorted(partitions.difference(state.get("leaving", ())))
        locations = {
            self._path: {
                f"{self._path}/{partition}": partition
                for partition in active_partitions
            }
        }
        if state.get("entering"):
            staging_dir = f"{self._home}/{state['version']}/new"
            staged_files = filter(
                folders.holds_rows, folders.file_sizes(self._spark, staging_dir)
            )
            pending_files = (
                file
                for file in staged_files
                if not folders.exists(self._spark, f"{self._path}/{file}")
            )
            locations[staging_dir] = {
                f"{staging_dir}/{file}": posixpath.dirname(file)
                for file in pending_files
            }
        return locations


def find_expired_dirs(spark: SparkSession, output: str) -> list[str]:
    """Return the directories that no table in ``output`` references. Delete them only while no job is writing there.

    These are expired versions written by earlier processes and staged versions that were never committed.
    """
    expired_dirs = []
    for parent in (output, f"{output}/{VERSIONS_DIR}"):
        for manifest_dir in (
            f"{parent}/{name}" for name in folders.list_child_names(spark, parent)
        ):
            if "in_use" in (state := Manifest(spark, manifest_dir).read()):
                names = filter(
                    folders.holds_rows, folders.list_child_names(spark, manifest_dir)
                )
                expired_dirs += [
                    f"{manifest_dir}/{name}"
                    for name in names
                    if name not in _get_referenced_versions(state)
                ]
    return expired_dirs


def _get_referenced_versions(state: dict) -> list[str]:
    pending_moves = state.get("leaving") or state.get("entering")
    return [*state["in_use"], state["version"]] if pending_moves else state["in_use"]
