"""A merge-on-read table that supports upserts and deletes on plain Parquet.

Rewriting a large table for each small change is too expensive, so each delta is written to its own directory and
becomes visible once the manifest lists it. Reads join the deltas to the snapshot, which is not shuffled as long as
they are small. Accumulated deltas are compacted into one layer, together with any older layers that are not much
larger. This keeps both the number of layers and the number of rewrites per row logarithmic.
"""

import json
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.operators.cleaning import latest_per_key
from metricloom.operators.joins import IdSet
from metricloom.runtime import create_literal_df
from metricloom.sources import folders
from metricloom.sources.versions import Manifest

DELETED_COLUMN = "deleted"

_MAX_RETAINED_LABELS = 1000
_COMPACTION_RATIO_THRESHOLD = 0.25
# A lookup opens every delta file, so deltas are compacted and indexed once they exceed this total size.
_MAX_UNINDEXED_BYTES = 1 << 20
_INDEX_FILE = "_key_ranges.json"
# Small pages without dictionary encoding minimize read amplification for key lookups. At this size, reading a
# page costs about as much as reading the file's page index.
_LOOKUP_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 3000,
    "parquet.enable.dictionary": False,
}


class _Layer(NamedTuple):
    folder: str
    size: int
    settled: bool


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one row per ``key``. Key columns must not be null.

    If ``version`` names a column, the row with the highest value in it takes precedence, regardless of
    arrival order. Otherwise, the last write wins.

    An ``indexed`` table requires an integer first key column. It is sorted by key into files of at most ``file_rows``
    rows and stores each file's key range for ``look_up``. The rows of a hot ID may span any number of files.

    A directory with unrelated data and no manifest is rejected, since it would be mistaken for an empty table.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    version: str | None = None
    merge_after: int = 8
    indexed: bool = False
    file_rows: int = 1 << 18

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def applied(self) -> list[str]:
        """Return the labels of the last 1,000 applied deltas, oldest first."""
        return self._state().get("applied", [])

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from ``df``, which must be unique by key. Do nothing if already initialized."""
        if not self._layers():
            self.replace(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must be unique by key."""
        self._commit(df, below=[])

    def upsert(self, label: str, df: DataFrame) -> None:
        """Apply a delta unless its label is already in ``applied``.

        ``df`` must have one row per key. Rows where ``deleted`` is true are tombstones that delete their key.
        """
        if label in self.applied():
            return
        layers = self._commit(df, self._layers(), label)
        delta_sizes = [layer.size for layer in layers if not layer.settled]
        if len(delta_sizes) >= self.merge_after or (
            self.indexed and sum(delta_sizes) > _MAX_UNINDEXED_BYTES
        ):
            base_layers = layers[: -len(delta_sizes)]
            compaction_bytes = sum(delta_sizes)
            while (
                base_layers
                and compaction_bytes
                >= _COMPACTION_RATIO_THRESHOLD * base_layers[-1].size
            ):
                compaction_bytes += base_layers.pop().size
            merged = self._latest(layers[len(base_layers) :])
            # Retain tombstones if they must mask rows in older layers or late-arriving older versions.
            self._commit(
                (
                    merged
                    if base_layers or self.version
                    else merged.filter(~F.col(DELETED_COLUMN))
                ),
                base_layers,
            )

    def add(self, label: str, changes: DataFrame) -> None:
        """Add ``changes`` to the non-key columns of a small table of totals, unless ``label`` was already applied."""
        grouped = self.read().unionByName(changes).groupBy(*self.key)
        self.upsert(
            label,
            grouped.agg(
                *(
                    F.sum(name).alias(name)
                    for name in self.columns
                    if name not in self.key
                )
            ),
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows. The optional ``key_filter`` selects rows by key before deduplication."""
        layers = self._layers()
        df = (
            self._latest(layers)
            if key_filter is None
            else self._newest(key_filter(self._versions(self._folders(layers))))
        )
        return df.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)

    def look_up(self, ids: IdSet) -> DataFrame:
        """Return the current rows whose first key column is in ``ids``.

        An indexed table prunes files by key range, so the cost scales with the number of IDs rather than the
        table size, until there are more IDs than files.
        """
        layers = self._layers()
        indexed_dirs = self._folders(
            [layer for layer in layers if self.indexed and layer.settled]
        )
        key_ranges = {
            f"{layer_dir}/{file}": key_range
            for layer_dir in indexed_dirs
            for file, *key_range in json.loads(
                folders.read_text(self.spark, f"{layer_dir}/{_INDEX_FILE}")
            )
        }
        paths = [
            layer_dir
            for layer_dir in self._folders(layers)
            if layer_dir not in indexed_dirs
        ]
        paths += compress(key_ranges, ids.meets(list(key_ranges.values())))
        row_versions = ids.pick(self._versions(paths)) if paths else self._versions([])
        return (
            self._newest(row_versions)
            .filter(~F.col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )

    def _latest(self, layers: Sequence[_Layer]) -> DataFrame:
        if len(layers) > 1 and not layers[0].settled:
            return self._newest(self._versions(self._folders(layers)))
        snapshot = self._versions(self._folders(layers[:1])).drop("_step").alias("old")
        if not (change_dirs := self._folders(layers[1:])):
            return snapshot
        changes = self._versions(change_dirs).alias("new")
        key_conditions = [
            F.col(f"old.{name}") == F.col(f"new.{name}") for name in self.key
        ]
        unchanged = snapshot.join(
            changes, [*key_conditions, ~self._comes_too_late()], "left_anti"
        )
        updates = self._newest(self._versions(change_dirs)).alias("new")
        if self.version:
            stale_keys = snapshot.join(
                updates, [*key_conditions, self._comes_too_late()], "left_semi"
            ).select(*self.key)
            updates = self._newest(self._versions(change_dirs)).join(
                stale_keys, list(self.key), "left_anti"
            )
        return unchanged.unionByName(updates)

    def _comes_too_late(self) -> Column:
        """Return a predicate for changes older than the snapshot row. Struct comparison orders null versions first."""
        return (
            F.expr(f"struct(old.{self.version}) > struct(new.{self.version})")
            if self.version
            else F.lit(False)
        )

    def _versions(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, {DELETED_COLUMN} boolean, _step int"
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )

    def _newest(self, row_versions: DataFrame) -> DataFrame:
        order_by = [self.version, "_step"] if self.version else ["_step"]
        return latest_per_key(row_versions, self.key, order_by).select(
            *self.columns, DELETED_COLUMN
        )

    def _commit(
        self, df: DataFrame, below: Sequence[_Layer], label: str | None = None
    ) -> list[_Layer]:
        """Commit ``df`` on top of the layers ``below``: as a delta if ``label`` is set, else as a compacted layer.

        Replaced directories are retained until the next compaction so that in-flight reads can finish.
        """
        state = self._state()
        previous_layers = self._layers()
        step = state.get("step", 0) + 1
        applied_labels = state.get("applied", []) + [label] * bool(label)
        suffix = label or ("folded" if below else "snapshot")
        layers = [
            *below,
            self._write(df.withColumn("_step", F.lit(step)), suffix, settled=not label),
        ]
        retained_dirs = (
            state.get("in_use", [])
            if label
            else [layer.folder for layer in previous_layers]
        )
        in_use = sorted({*retained_dirs, *(layer.folder for layer in layers)})
        applied_labels = applied_labels[-_MAX_RETAINED_LABELS:]
        self._manifest.commit(
            {
                "step": step,
                "applied": applied_labels,
                "layers": layers,
                "in_use": in_use,
            }
        )
        for expired_dir in set(state.get("in_use", ())).difference(in_use):
            folders.remove_owned_dir(self.spark, f"{self.path}/{expired_dir}")
        return layers

    def _write(self, df: DataFrame, suffix: str, settled: bool) -> _Layer:
        deleted_column = (
            DELETED_COLUMN
            if DELETED_COLUMN in df.columns
            else F.lit(False).alias(DELETED_COLUMN)
        )
        df = df.select(*self.columns, deleted_column, "_step")
        layer_dir = folders.new_unique_dir_path(self.path, suffix)
        if self.indexed and settled:
            df = df.repartitionByRange(*self.key)
        write_options = (
            {"maxRecordsPerFile": self.file_rows, **_LOOKUP_PARQUET_OPTIONS}
            if self.indexed
            else {}
        )
        # Sort by key so readers can skip pages outside the requested key range.
        df.sortWithinPartitions(*self.key).write.options(**write_options).parquet(
            layer_dir
        )
        if self.indexed and settled:
            key_ranges = (
                self._versions([layer_dir])
                .groupBy("_metadata.file_name")
                .agg(F.min(self.key[0]), F.max(self.key[0]))
            )
            folders.write_text(
                self.spark,
                f"{layer_dir}/{_INDEX_FILE}",
                json.dumps(key_ranges.collect()),
            )
        return _Layer(
            posixpath.basename(layer_dir),
            sum(folders.register_written_files(self.spark, layer_dir).values()),
            settled,
        )

    def _layers(self) -> list[_Layer]:
        return [_Layer(*layer) for layer in self._state().get("layers", [])]

    def _state(self) -> dict:
        """Return the last committed state. Before the first commit, only data from interrupted writes may exist."""
        if not (state := self._manifest.read()):
            names = filter(
                folders.holds_rows, folders.list_child_names(self.spark, self.path)
            )
            if not all(map(folders.is_new_folder_name, names)):
                raise FileExistsError(
                    f"{self.path} holds files that no manifest lists; choose another folder"
                )
        return state

    def _folders(self, layers: Sequence[_Layer]) -> list[str]:
        return [f"{self.path}/{layer.folder}" for layer in layers]

    @property
    def _manifest(self) -> Manifest:
        return Manifest(self.spark, self.path)
