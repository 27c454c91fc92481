"""Maintain each user's first-seen date as log rows are inserted, corrected or deleted.

An insert can only make a first-seen date earlier, so a lookup by user is enough. A correction can also invalidate
the stored date. Only then are the logs rescanned, for the affected users only and starting from that date.
"""

import uuid
from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.periods import day_of, is_on_dates
from metricloom.operators.joins import IdSet
from metricloom.runtime import materialize
from metricloom.sources.files import filter_by_period
from metricloom.sources.keyed_table import DELETED_COLUMN, KeyedTable
from metricloom.sources.logs import EventLog


def get_activity_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ``user_id``, ``day`` and ``received_at`` of every feed action and sent message."""
    time_columns = day_of("ts").alias("day"), "received_at"
    return feed.select("user_id", *time_columns).union(
        messages.select("sender_id", *time_columns)
    )


class FirstSeenTable:
    """The first-seen ``day`` per ``user_id``, based on the rows in ``logs`` received before ``watermark``."""

    def __init__(
        self, path: str, logs: Sequence[EventLog], watermark: datetime | None = None
    ):
        self._table = KeyedTable(
            logs[0].rows.sparkSession,
            path,
            "user_id bigint, day date",
            ["user_id"],
            indexed=True,
        )
        self._logs, self._known_until = logs, watermark

    def read(self) -> DataFrame:
        """Return all stored first-seen dates."""
        return self._table.read()

    def start_of(self, user_ids: IdSet) -> date | None:
        """Return the earliest first-seen date among ``user_ids``, or None if there is none."""
        return self._table.look_up(user_ids).agg(F.min("day")).first()[0]

    def history(self, user_ids: IdSet) -> DataFrame:
        """Return the ``user_id`` and ``day`` of these users' events, scanning from their earliest first-seen date."""
        if (start := self.start_of(user_ids)) is None:
            return self.read().limit(0)
        return user_ids.pick(self._known(*(log.between(start) for log in self._logs)))

    def moves(
        self, new_events: DataFrame, changed_days: Collection[date] = ()
    ) -> DataFrame:
        """Return each ``user_id`` whose first-seen ``day`` differs from the stored ``former_day``; either may be null.

        ``new_events`` holds the ``user_id`` and ``day`` of the new rows. Any row on ``changed_days`` may have changed.
        """
        events = new_events.select("user_id", "day")
        if changed_days:
            events = events.union(
                self._known(*(log.on_days(changed_days) for log in self._logs))
            )
        earliest = materialize(_first_seen_by_user(events))
        stored = self._table.look_up(IdSet(earliest, "user_id")).withColumnRenamed(
            "day", "former_day"
        )
        updates = earliest.join(stored, "user_id", "left").filter(
            "former_day IS NULL OR day < former_day"
        )
        return materialize(
            updates.unionByName(self._postponed(earliest, changed_days))
            if changed_days
            else updates
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert the result of ``moves``, deleting users who have no remaining events."""
        self._table.upsert(
            f"run-{uuid.uuid4().hex}",
            updates.withColumn(DELETED_COLUMN, F.isnull("day")),
        )

    def _postponed(
        self, earliest: DataFrame, changed_days: Collection[date]
    ) -> DataFrame:
        """Return updates for users who no longer have any events on or before their stored first-seen date."""
        candidates = (
            self.read()
            .filter(is_on_dates("day", changed_days))
            .withColumnRenamed("day", "former_day")
        )
        invalidated = materialize(
            candidates.join(earliest, "user_id", "left").filter(
                "day IS NULL OR day > former_day"
            )
        )
        if invalidated.isEmpty():
            return invalidated
        return invalidated.drop("day").join(
            _first_seen_by_user(self.history(IdSet(invalidated, "user_id"))),
            "user_id",
            "left",
        )

    def _known(self, *log_dfs: DataFrame) -> DataFrame:
        filtered_dfs = (
            filter_by_period(df, end=self._known_until, time="received_at")
            for df in log_dfs
        )
        return get_activity_events(*filtered_dfs).select("user_id", "day")


def _first_seen_by_user(events: DataFrame) -> DataFrame:
    return (
        events.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(F.min("day").alias("day"))
    )
