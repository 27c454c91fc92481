"""Detect changes in a job's inputs since its last successful run.

Arrival timestamps are not enough: rows can be updated, deleted or delivered long after they were received, and
profiles have no update timestamp. Instead, each job stores a fingerprint per log and day plus a profile snapshot,
and compares them with the current inputs.
"""

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.hashing import fingerprint
from metricloom.operators.joins import IdSet
from metricloom.runtime import materialize
from metricloom.sources.keyed_table import DELETED_COLUMN, KeyedTable
from metricloom.sources.logs import EventLog
from metricloom.sources.versions import Manifest

_PROFILES = "profiles"


class InputChanges:
    """Changes to ``logs``, ``profiles`` and ``settings`` since the table at ``path`` was last computed.

    ``altered_days`` holds the dates with inserted, updated or deleted log rows, and ``days`` also includes dates
    left unfinished by an interrupted run. ``users`` holds the users whose profile was inserted, deleted or updated
    in one of the given columns, or None if there are none. ``everything`` signals a full refresh: no run has
    completed with these settings, so all days and no users are reported. ``progress`` is the marker saved by the
    last successful run.

    State is stored next to the table, in ``<path>_inputs`` and ``<path>_profiles``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        logs: Sequence[EventLog],
        profiles: DataFrame | None,
        settings: object,
    ):
        self._manifest = Manifest(spark, f"{path}_inputs")
        self._snapshot = KeyedTable(
            spark, f"{path}_profiles", "user_id bigint, profile string", ["user_id"]
        )
        self._profiles = profiles
        self._settings = repr(settings)
        self._state = self._manifest.read()
        self._fingerprints = _fingerprints(logs, profiles)
        self.everything = self._state.get("settings") != self._settings
        self.progress: str | None = None if self.everything else self._state["progress"]

        previous = self._state.get("fingerprints", {})
        current = self._fingerprints
        changed_keys = {
            key
            for key in previous | current
            if self.everything or previous.get(key) != current.get(key)
        }
        self.altered_days = {
            date.fromisoformat(key.partition(" ")[2])
            for key in changed_keys - {_PROFILES}
        }
        self.days = self.altered_days.union(
            map(date.fromisoformat, self._state.get("unfinished", []))
        )
        self._moves = (
            self._compare_profiles()
            if _PROFILES in changed_keys and not self.everything
            else None
        )
        self.users = None if self._moves is None else IdSet(self._moves, "user_id")

    def profiles_before(self) -> DataFrame:
        """Return the previous profiles of the changed ``users``, with null attributes for those who had none."""
        return self._unpacked("before")

    def profiles_after(self) -> DataFrame:
        """Return the current profiles of the changed ``users``."""
        return self._unpacked("profile")

    @contextmanager
    def rewriting(
        self, days: Collection[date], progress: str | None = None
    ) -> Iterator[None]:
        """Wrap the writes that refresh ``days`` and mark the inputs as processed once they succeed.

        The days are first marked as unfinished, so after a failure the next run recomputes them regardless of its inputs.
        """
        if days or self.everything or self.users:
            unfinished_days = sorted(day.isoformat() for day in {*self.days, *days})
            fingerprints = self._state.get("fingerprints", {}) | {_PROFILES: None}
            pending_state = {
                "unfinished": unfinished_days,
                "fingerprints": fingerprints,
            }
            self._manifest.commit(
                self._state
                | pending_state
                | {"settings": None if self.everything else self._settings}
            )
        yield
        if self.users:
            self._snapshot.upsert(
                f"run-{uuid.uuid4().hex}",
                self._moves.withColumn(DELETED_COLUMN, F.isnull("profile")),
            )
        elif self.everything and self._profiles is not None:
            self._snapshot.replace(self._packed())
        final_state = {
            "settings": self._settings,
            "fingerprints": self._fingerprints,
            "progress": progress,
        }
        if final_state != self._manifest.read():
            self._manifest.commit(final_state)

    def _packed(self) -> DataFrame:
        attributes = F.struct(*self._profiles.drop("user_id").columns)
        return self._profiles.select("user_id", F.to_json(attributes).alias("profile"))

    def _unpacked(self, column: str) -> DataFrame:
        attributes = F.from_json(column, self._profiles.drop("user_id").schema).alias(
            "attributes"
        )
        return self._moves.select("user_id", attributes).select(
            "user_id", "attributes.*"
        )

    def _compare_profiles(self) -> DataFrame:
        joined = self._packed().join(
            self._snapshot.read().withColumnRenamed("profile", "before"),
            "user_id",
            "full",
        )
        return materialize(joined.filter("profile IS DISTINCT FROM before"))


def _fingerprints(
    logs: Sequence[EventLog], profiles: DataFrame | None
) -> dict[str, str]:
    """Collect one fingerprint for the profiles and one per ``'<log> <day>'``; the day count bounds the result size."""
    dfs = [
        log.fingerprints().select(
            F.concat_ws(" ", F.lit(log.table), "day"), "fingerprint"
        )
        for log in logs
    ]
    if profiles is not None:
        dfs.append(profiles.agg(F.lit(_PROFILES), fingerprint(*profiles.columns)))
    return {key: str(value) for key, value in reduce(DataFrame.union, dfs).collect()}
