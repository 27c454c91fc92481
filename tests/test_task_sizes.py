"""Check that larger inputs increase the task count rather than the task size, without affecting results."""

import pytest
from pyspark.sql import DataFrame

from metricloom import runtime
from metricloom.functions.periods import HOUR
from metricloom.operators.activity import build_activity_log, slice_metrics, user_days
from metricloom.operators.outcomes import feed_outcomes
from metricloom.operators.paths import rank_sequences, build_step_events
from metricloom.operators.series import ALL_USERS_LABEL, slice_counts
from tests.building import at, create_raw_df
from tests.measuring import measure_execution

EVENT_COUNT = 40_000
ROWS_PER_TASK = 2_000
START = at("05-01")


@pytest.fixture
def collect_in_small_tasks(spark, no_broadcast, monkeypatch, tmp_path):
    """Return a function that builds and collects a DataFrame, failing if any task far exceeds ``ROWS_PER_TASK``."""
    monkeypatch.setattr(runtime, "_ROWS_PER_TASK", ROWS_PER_TASK)

    def collect(build_df) -> list[tuple]:
        rows = []
        stats = measure_execution(
            spark, lambda: rows.extend(build_df().collect()), tmp_path
        )
        assert stats.most_rows_in_a_task < 3 * ROWS_PER_TASK
        return sorted(map(tuple, rows))

    return collect


def generate_sparse_id_feed(spark, users: int) -> DataFrame:
    """Generate alternating views and likes for each user within one hour.

    IDs are spaced so that no two share a 64-bit bitmap word, and 10% of the rows are duplicated.
    """
    ts_expr = f"TIMESTAMP_NTZ '{START}' + id * INTERVAL 50 MILLISECONDS AS ts"
    action_expr = f"IF(id DIV {users} % 2 = 0, 'view', 'like') AS action"
    ids_df = spark.range(EVENT_COUNT).union(spark.range(EVENT_COUNT // 10))
    return ids_df.selectExpr(
        "id * 64 AS event_id",
        ts_expr,
        f"id % {users} * 64 AS user_id",
        "user_id AS post_id",
        action_expr,
    )


def profiles(spark, users: int) -> DataFrame:
    return spark.range(users).selectExpr(
        "id * 64 AS user_id", "IF(id % 2 = 0, 'Android', 'iOS') AS os"
    )


def test_hourly_slice_counts_have_bounded_task_size(spark, collect_in_small_tasks):
    log = build_activity_log(generate_sparse_id_feed(spark, 400))
    users = profiles(spark, 400)
    rows = collect_in_small_tasks(
        lambda: slice_counts(
            log, users, ["users", "views"], ["os", ALL_USERS_LABEL], HOUR
        )
    )
    assert rows[:2] == [
        (START, ALL_USERS_LABEL, ALL_USERS_LABEL, "users", 400),
        (START, ALL_USERS_LABEL, ALL_USERS_LABEL, "views", EVENT_COUNT // 2),
    ]
    counts = [("users", 200), ("views", EVENT_COUNT // 4)]
    assert rows[2:] == [
        (START, "os", os, *count) for os in ("Android", "iOS") for count in counts
    ]


def test_feed_outcomes_have_bounded_task_size(spark, collect_in_small_tasks):
    assignment_exprs = (
        "'aa' AS experiment",
        "user_id",
        "'a1' AS arm",
        f"TIMESTAMP_NTZ '{START}' AS assigned_ts",
    )
    units = runtime.materialize(profiles(spark, 100).selectExpr(*assignment_exprs))
    rows = collect_in_small_tasks(
        lambda: feed_outcomes(units, generate_sparse_id_feed(spark, 100))
    )
    assert rows == [
        ("aa", 64 * user, "a1", EVENT_COUNT // 200, EVENT_COUNT // 200, 1.0)
        for user in range(100)
    ]


def test_daily_slice_metrics_have_bounded_task_size(spark, collect_in_small_tasks):
    log = build_activity_log(generate_sparse_id_feed(spark, 400))
    users = profiles(spark, 400)
    rows = collect_in_small_tasks(lambda: slice_metrics(log, users, dimensions=["os"]))
    assert rows == [
        (START.date(), "os", os, 200, EVENT_COUNT // 4, EVENT_COUNT // 4, 1.0, 200)
        for os in ("Android", "iOS")
    ]


def test_session_paths_have_bounded_task_size(spark, collect_in_small_tasks):
    events = build_step_events(
        generate_sparse_id_feed(spark, 400),
        create_raw_df(spark, "messages"),
        create_raw_df(spark, "app_events"),
    )
    rows = collect_in_small_tasks(lambda: rank_sequences(events, HOUR / 2))
    assert rows == [
        ("exit", "feed:like", 400, 400, 1.0, 1),
        (
            "path",
            ">".join(["feed:view", "feed:like"] * (EVENT_COUNT // 800)),
            400,
            400,
            1.0,
            1,
        ),
        ("transition", "feed:like>feed:view", 400, 400, 1.0, 1),
        ("transition", "feed:view>feed:like", 400, 400, 1.0, 1),
    ]


def test_user_days_have_bounded_task_size_with_skewed_user(
    spark, collect_in_small_tasks
):
    messages = create_raw_df(spark, "messages", [(1, START, 0, 64, START)] * 2)
    rows = collect_in_small_tasks(
        lambda: user_days(generate_sparse_id_feed(spark, 1), messages)
    )
    assert rows == [
        (0, START.date(), EVENT_COUNT // 2, EVENT_COUNT // 2, 1, 0),
        (64, START.date(), 0, 0, 0, 1),
    ]
