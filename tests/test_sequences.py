"""Tests for dialogues, session paths and sequential testing, using hand-checkable cases and simulation."""

from datetime import date, timedelta

import pytest

from metricloom.operators import paths
from metricloom.operators.dialogues import daily_reply_metrics
from metricloom.operators.paths import rank_sequences
from metricloom.operators.sequential import (
    daily_cumulative_moments,
    lift_bounds,
    planned_arms,
)
from metricloom.runtime import create_literal_df, materialize
from tests.building import at, create_raw_df
from tests.comparing import assert_same_rows
from tests.measuring import measure_execution

MINUTE = timedelta(minutes=1)
STEP_EVENT_SCHEMA = (
    "user_id int, ts timestamp_ntz, log string, event_id int, step string"
)


def test_dialogue_turns_span_hour_and_day_boundaries(spark):
    messages = [
        (1, "05-01 10:00", 1, 2),
        (2, "05-01 23:59", 1, 2),
        (4, "05-02 00:01", 1, 2),
        (3, "05-02 00:01", 2, 1),
        (5, "05-03 09:00", 1, 2),
        (6, "05-04 09:00", 1, 1),
        (7, "05-04 09:00", 2, None),
    ]
    rows = [
        (event_id, at(time), *user_ids, at(time))
        for event_id, time, *user_ids in messages
    ]
    expected = [
        (date(2024, 5, 1), 1, 1, 1, 1, 1.0, 120.0, 120.0),
        (date(2024, 5, 2), 1, 0, 1, 1, 1.0, 0.0, 0.0),
        (date(2024, 5, 3), 1, 0, 1, 0, 0.0, None, None),
    ]
    assert_same_rows(
        daily_reply_metrics(create_raw_df(spark, "messages", rows * 2)).collect(),
        expected,
    )


@pytest.mark.parametrize(
    ("gap", "expected"),
    [
        (0 * MINUTE, {"path a": 6, "path b": 2, "exit a": 6, "exit b": 2}),
        (
            30 * MINUTE,
            {"path a>b": 2, "path a": 2, "transition a>b": 2, "exit a": 2, "exit b": 2},
        ),
        (
            120 * MINUTE,
            {"path a>b>a": 2, "transition a>b": 2, "transition b>a": 2, "exit a": 2},
        ),
    ],
)
def test_consecutive_duplicate_steps_collapse_only_within_session(spark, gap, expected):
    steps = {25: "a", 55: "a", 85: "b", 116: "a"}
    rows = [
        (user, at("05-01") + offset * MINUTE, "feed", offset, step)
        for user in (1, 2)
        for offset, step in steps.items()
    ]
    events = create_literal_df(
        spark,
        rows,
        "user_id int, ts timestamp_ntz, log string, event_id int, step string",
    )
    actual = rank_sequences(events, gap).collect()
    assert {
        f"{row.kind} {row.step_sequence}": row.sessions for row in actual
    } == expected


def test_sessions_with_reordered_transitions_have_distinct_paths(spark):
    user_paths = {1: "abaca", 2: "acaba"}
    rows = [
        (user, at("05-01"), "feed", *step)
        for user, path in user_paths.items()
        for step in enumerate(path)
    ]
    events = create_literal_df(
        spark,
        rows,
        "user_id int, ts timestamp_ntz, log string, event_id int, step string",
    )
    assert rank_sequences(events, MINUTE).where("kind = 'path'").collect() == []


def test_short_sessions_need_only_one_event_level_shuffle(
    spark, no_broadcast, tmp_path
):
    rows = [
        (user, at("05-01"), "feed", *step)
        for user in range(100)
        for step in enumerate("ab" * 10)
    ]
    events = create_literal_df(spark, rows, STEP_EVENT_SCHEMA)
    stats = measure_execution(
        spark, lambda: rank_sequences(events, 30 * MINUTE).collect(), tmp_path
    )
    assert stats.shuffled_rows < 1.5 * len(rows)


@pytest.mark.parametrize("events_per_piece", [1, 3, 32])
def test_path_is_independent_of_time_bucket_and_chunk_boundaries(
    spark, monkeypatch, events_per_piece
):
    monkeypatch.setattr(paths, "_EVENTS_PER_PIECE", events_per_piece)
    user_gaps = enumerate([0, 1, 7, 30])
    steps = list(enumerate("aabbbbabcc"))
    rows = [
        (user, at("05-01") + n * gap * MINUTE, "feed", n, step)
        for user, gap in user_gaps
        for n, step in steps
    ]
    actual = rank_sequences(
        create_literal_df(spark, rows + rows[::3], STEP_EVENT_SCHEMA), 30 * MINUTE
    ).collect()
    sequences = [
        ("path", "a>b>a>b>c"),
        ("exit", "c"),
        *(("transition", pair) for pair in ("a>b", "b>a", "b>c")),
    ]
    assert_same_rows(actual, [(*sequence, 4, 4, 1.0, 1) for sequence in sequences])


def test_event_burst_in_one_time_bucket_is_split_into_bounded_chunks(spark):
    events = create_literal_df(
        spark,
        [(1, at("05-01"), "feed", *step) for step in enumerate("ab" * 500)],
        STEP_EVENT_SCHEMA,
    )
    lengths = [
        len(chunk.steps)
        for chunk in paths.build_session_steps(events, MINUTE).collect()
    ]
    assert (sum(lengths), max(lengths)) == (1000, 32)


def test_ignores_null_user_or_timestamp_and_keeps_edge_case_steps(spark):
    user_paths = {
        1: ["a", None, "b"],
        2: ["a>b"],
        3: ["a", "b", None],
        4: [""],
        5: [""],
        None: ["a", "b"],
    }
    rows = [
        (user, at("05-01"), "feed", *step)
        for user, path in user_paths.items()
        for step in enumerate(path)
    ]
    events = create_literal_df(
        spark, [*rows, *rows, (1, None, "feed", 9, "c")], STEP_EVENT_SCHEMA
    )
    expected = [
        ("path", "a>b", 3, 3, 0.6, 1),
        ("path", "", 2, 2, 0.4, 2),
        ("transition", "a>b", 1, 1, 0.2, 1),
        ("exit", "", 2, 2, 0.4, 1),
        *(("exit", step, 1, 1, 0.2, 2) for step in ("b", "a>b", None)),
    ]
    assert_same_rows(rank_sequences(events, MINUTE).collect(), expected)
    assert rank_sequences(events.limit(0), MINUTE).collect() == []


def test_sequential_testing_controls_error_rate_and_detects_true_effect(spark):
    # Synthetic experiments where one arm matches the control and another has twice the revenue.
    users = spark.range(300 * 900).selectExpr(
        "string(id DIV 900) AS experiment",
        "element_at(array('control', 'equal', 'twice'), int(id % 3) + 1) AS arm",
        "id AS user_id",
        "TIMESTAMP_NTZ '2024-06-01' + id DIV 3 % 30 * INTERVAL 1 DAY AS assigned_ts",
    )
    amount_expr = "pmod(xxhash64(user_id), 100) * if(arm = 'twice', 2, 1) AS amount"
    facts = users.selectExpr(
        "'revenue' AS metric",
        "user_id AS id",
        "user_id",
        "assigned_ts AS ts",
        amount_expr,
    )
    plan = planned_arms(users.selectExpr("experiment", "arm", "1 AS weight").distinct())
    moments = materialize(
        daily_cumulative_moments(
            plan, materialize(users), facts, ["revenue"], date(2024, 6, 30)
        )
    )
    bounds = lift_bounds(moments, tuned_for=100).toPandas()
    true_lift = (bounds.arm == "twice").astype(float)
    outside_bounds = (bounds.lift_low > true_lift) | (bounds.lift_high < true_lift)
    flags = bounds.assign(missed=outside_bounds, stopped=bounds.stop_day.notna())
    rates = (
        flags.groupby(["arm", "experiment"])[["missed", "stopped"]]
        .any()
        .groupby("arm")
        .mean()
    )
    assert (
        0 < rates.stopped["equal"] <= 0.05
        and rates.stopped["twice"] == 1
        and (rates.missed <= 0.05).all()
    )
