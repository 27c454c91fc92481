"""Path analysis of user sessions.

Each user's events are sorted within short time slots and grouped into chunks of bounded length. Only the first chunk
of each slot goes through the per-user sessionisation window, after which single-chunk sessions are complete. For other
sessions, the full path is built only if another session's path has the same length, which avoids collecting the very
long sessions of shared accounts.
"""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.numbers import zero_if_null, safe_divide, total
from metricloom.functions.periods import HOUR, MICROSECOND, bucket_number
from metricloom.operators.acquisition import filter_in_app_events
from metricloom.operators.joins import spread_join
from metricloom.runtime import repartition_by_row_count, materialize

SEPARATOR = ">"

_SLOT_KEYS = ["user_id", "slot"]
_SESSION_KEYS = ["user_id", "session_no"]
# Limits row size, and so the data a high-volume account shuffles to one task per slot. Does not affect the result.
_EVENTS_PER_PIECE = 32


def build_step_events(
    feed: DataFrame, messages: DataFrame, app_events: DataFrame
) -> DataFrame:
    """Union the in-app events of known users, with their ``step`` and the sort keys ``ts``, ``log``, ``event_id``."""
    sources = {
        "app_events": (
            filter_in_app_events(app_events),
            "user_id",
            "'app:' || event_type",
        ),
        "feed_actions": (feed, "user_id", "'feed:' || action"),
        "messages": (messages, "sender_id", "'message'"),
    }
    event_dfs = (
        df.selectExpr(
            f"{user_col} AS user_id",
            "ts",
            f"'{name}' AS log",
            "event_id",
            f"{step_expr} AS step",
        )
        for name, (df, user_col, step_expr) in sources.items()
    )
    return reduce(DataFrame.union, event_dfs).dropna(subset="user_id")


def build_session_steps(
    events: DataFrame, gap: timedelta, size: int | None = None
) -> DataFrame:
    """Sessionise ``build_step_events`` output into ``(previous, step)`` pairs, collapsing consecutive duplicate steps.

    A session is a run of a user's events at most ``gap`` apart. Its ``steps`` are returned in chunks, ordered by
    ``slot`` and ``place``; ``whole`` flags chunks known to hold an entire session. Pass the number of events as
    ``size`` to avoid counting them.
    """
    size = events.count() if size is None else size
    slot = bucket_number("ts", datetime.min, min(max(gap, MICROSECOND), HOUR))
    slotted_events = events.dropna(subset=["user_id", "ts"]).withColumn("slot", slot)
    chunks = materialize(
        _split_slots_into_chunks(
            repartition_by_row_count(slotted_events, size, *_SLOT_KEYS)
        )
    )

    user_window = Window.partitionBy("user_id").orderBy("ts")
    continues_session = F.col("ts") - F.lag(F.col("ts") + F.col("duration")).over(
        user_window
    ) <= F.lit(gap)
    last_step = F.when(F.col("crowded"), F.col("last_step")).otherwise(
        F.element_at("steps", -1)
    )
    first_chunks = repartition_by_row_count(
        chunks.filter("place = 1").drop("slot"), size, "user_id"
    ).withColumn("slot", slot)
    first_chunks = first_chunks.withColumn(
        "carried", F.when(continues_session, F.lag(last_step).over(user_window))
    )
    starts_session = F.isnull("carried")
    is_single_chunk = (
        starts_session
        & F.isnull(F.lead("carried").over(user_window))
        & ~F.col("crowded")
    )
    first_chunks = first_chunks.withColumns(
        {
            "session_no": F.count_if(starts_session).over(user_window),
            "whole": is_single_chunk,
        }
    )
    first_chunks = materialize(first_chunks.drop("ts", "duration", "last_step"))

    oversized_slots = first_chunks.filter("crowded").drop("place", "previous", "steps")
    overflow_chunks = chunks.filter("place > 1").select(
        *_SLOT_KEYS, "place", "previous", "steps"
    )
    overflow_chunks = repartition_by_row_count(overflow_chunks, size, *_SLOT_KEYS).join(
        repartition_by_row_count(oversized_slots, size, *_SLOT_KEYS), _SLOT_KEYS
    )
    steps = F.filter(
        F.transform("steps", _pair_with_previous_step),
        lambda pair: ~pair.step.eqNullSafe(pair.previous),
    )
    return first_chunks.unionByName(overflow_chunks).select(
        *_SESSION_KEYS, "slot", "place", "whole", steps.alias("steps")
    )


def rank_sequences(events: DataFrame, gap: timedelta) -> DataFrame:
    """Count ``sessions`` and ``users`` per ``step_sequence``, and add its share of all sessions and its rank.

    ``kind`` is ``path`` (a full path shared by at least two sessions), ``transition`` (two consecutive steps) or
    ``exit`` (a session's last step). Sequences are ranked by session count within each kind, and ties share a rank.
    """
    num_events = events.count()
    chunks = materialize(
        _build_chunk_paths(build_session_steps(events, gap, num_events))
    )
    single_chunk_sessions = chunks.filter("whole")
    partial_chunks = materialize(chunks.filter("NOT whole AND has_steps"))
    last_exit = F.max(F.struct("slot", "place", "exit")).exit.alias("exit")
    multi_chunk_sessions = materialize(
        partial_chunks.groupBy(*_SESSION_KEYS).agg(
            last_exit, F.sum("path_length").alias("path_length")
        )
    )
    sessions = multi_chunk_sessions.union(
        single_chunk_sessions.select(*multi_chunk_sessions.columns)
    )

    shared_lengths = materialize(
        sessions.groupBy("path_length").count().filter("count > 1")
    )
    candidate_keys = spread_join(
        multi_chunk_sessions, shared_lengths, ["path_length"], "left_semi", bounded=True
    ).select(*_SESSION_KEYS)
    candidate_chunks = repartition_by_row_count(
        spread_join(
            partial_chunks, candidate_keys, _SESSION_KEYS, "left_semi", bounded=True
        ),
        num_events,
        *_SESSION_KEYS,
    )
    full_path = F.array_join(
        F.sort_array(F.collect_list(F.struct("slot", "place", "path"))).path, SEPARATOR
    )
    transition_cols = [*_SESSION_KEYS, F.explode("transitions")]
    sequences_by_kind = {
        "path": candidate_chunks.groupBy(*_SESSION_KEYS)
        .agg(full_path)
        .union(single_chunk_sessions.select(*_SESSION_KEYS, "path")),
        "transition": partial_chunks.select(transition_cols)
        .distinct()
        .union(single_chunk_sessions.select(transition_cols)),
        "exit": sessions.select(*_SESSION_KEYS, "exit"),
    }
    sequence_dfs = (
        df.toDF(*_SESSION_KEYS, "step_sequence").withColumn("kind", F.lit(kind))
        for kind, df in sequences_by_kind.items()
    )
    sequence_keys = ["kind", "step_sequence"]
    counts = repartition_by_row_count(
        reduce(DataFrame.union, sequence_dfs), num_events, *sequence_keys, "user_id"
    ).groupBy(*sequence_keys)
    counts = counts.agg(
        F.count("*").alias("sessions"), F.count_distinct("user_id").alias("users")
    )
    counts = materialize(counts.filter("kind != 'path' OR sessions > 1"))

    # Counts that sum to n have fewer than sqrt(2 * n) distinct values, so this window stays small.
    higher_counts_window = (
        Window.partitionBy("kind")
        .orderBy(F.desc("sessions"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (1 + zero_if_null(F.sum("count").over(higher_counts_window))).alias(
        "sequence_rank"
    )
    ranks = counts.groupBy("kind", "sessions").count().select("kind", "sessions", rank)
    (total_sessions,) = counts.filter("kind = 'exit'").agg(total("sessions")).first()
    share = safe_divide("sessions", F.lit(total_sessions)).alias("share")
    return spread_join(counts, ranks, ["kind", "sessions"]).select(
        *counts.columns, share, "sequence_rank"
    )


def _split_slots_into_chunks(events: DataFrame) -> DataFrame:
    """Split each slot into chunks of ``steps``, each with its starting ``ts``, ``place`` and ``previous`` step.

    Each chunk also has its slot's ``duration`` (first to last event) and, if the slot exceeds the chunk size
    (``crowded``), its ``last_step``. Duplicate events sort next to each other and collapse like any repeated step.
    """
    slot_window = Window.partitionBy(*_SLOT_KEYS).orderBy(
        "ts", "log", "event_id", "step"
    )
    full_slot_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_oversized = F.count("*").over(full_slot_window) > _EVENTS_PER_PIECE
    slot_cols = {
        "duration": F.last("ts").over(full_slot_window)
        - F.first("ts").over(full_slot_window),
        "crowded": is_oversized,
        "last_step": F.when(is_oversized, F.last("step").over(full_slot_window)),
    }
    event_cols = {
        "place": F.row_number().over(slot_window),
        "previous": F.lag("step").over(slot_window),
    }
    step_changes = events.withColumns(event_cols | slot_cols).filter(
        "step IS DISTINCT FROM previous"
    )
    chunks = step_changes.groupBy(
        *_SLOT_KEYS,
        F.ceil(F.col("place") / _EVENTS_PER_PIECE).alias("piece"),
        *slot_cols,
    ).agg(
        F.min("ts").alias("ts"),
        F.min("place").alias("place"),
        F.min_by("previous", "place").alias("previous"),
        F.sort_array(F.collect_list(F.struct("place", "step"))).step.alias("steps"),
    )
    return chunks.drop("piece")


def _pair_with_previous_step(step: Column, index: Column) -> Column:
    """Pair a step with the previous step in its chunk, falling back to the slot and then the session."""
    previous = F.coalesce(
        F.get("steps", index - 1), F.when(index == 0, F.col("previous")), "carried"
    )
    return F.struct(previous.alias("previous"), step.alias("step"))


def _build_chunk_paths(chunks: DataFrame) -> DataFrame:
    """Add each chunk's ``path``, distinct ``transitions`` and ``exit``. A chunk that only repeats a step is empty."""
    steps = F.col("steps.step")
    transitions = F.transform(
        "steps", lambda pair: F.concat(pair.previous, F.lit(SEPARATOR), pair.step)
    )
    path_cols = {
        "has_steps": F.size(steps) > 0,
        "path": F.when(F.exists(steps, F.isnotnull), F.array_join(steps, SEPARATOR)),
        "transitions": F.array_distinct(F.array_compact(transitions)),
        "exit": F.try_element_at(steps, F.lit(-1)),
    }
    return (
        chunks.withColumns(path_cols)
        .drop("steps")
        .withColumn("path_length", F.length("path") + len(SEPARATOR))
    )
