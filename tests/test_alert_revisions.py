"""Tests that incremental alert runs produce the same tables as a full recompute on the latest inputs."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from metricloom.functions.periods import DAY, HOUR
from metricloom.jobs.alerts import raise_alerts, raise_slice_alerts
from metricloom.operators.anomalies import SeasonalBand, SigmaBand
from metricloom.sources.files import read_table
from tests.building import action, at, create_raw_df
from tests.comparing import assert_same_rows

START, BURST = at("05-01"), at("05-14 07:00")


def generate_traffic(seed: int) -> list[tuple]:
    """Generate three weeks of synthetic view events for six users, with a single burst from user 1."""
    rng = random.Random(seed)
    baseline_events = [
        action(event_id, START + rng.random() * 21 * DAY, rng.randint(1, 6))
        for event_id in range(600)
    ]
    return baseline_events + [
        action(event_id, BURST, 1) for event_id in range(600, 660)
    ]


def get_burst_slices(alerts: list) -> set[str]:
    burst_alerts = (row for row in alerts if row.run_start <= BURST < row.run_end)
    return {
        row.dimension_value
        for row in burst_alerts
        if (row.metric, row.direction) == ("views", "up")
    }


def list_output_files(output_dir: str) -> set[Path]:
    return {
        *Path(output_dir).glob("*_series/*/*.parquet"),
        *Path(output_dir).glob("*alerts/*/*.parquet"),
    }


@pytest.mark.parametrize(
    ("step", "detector"),
    [
        (6 * HOUR, SeasonalBand(min_change=3)),
        pytest.param(16 * HOUR, SigmaBand(4), id="across midnight"),
    ],
)
def test_slice_alerts_reflect_profile_inserts_updates_and_deletes(
    spark, tmp_path, output, step: timedelta, detector
):
    def run_job(
        output_dir: str, rows: list[tuple], os_by_user: dict[int, str], as_of: str
    ) -> tuple[list, list]:
        log_dfs = create_raw_df(spark, "feed_actions", rows), create_raw_df(
            spark, "messages"
        )
        profiles = [
            (user_id, None, None, os_name, None, None, START)
            for user_id, os_name in os_by_user.items()
        ]
        users_df = create_raw_df(spark, "app_users", profiles)
        alert_args = (step, ["os"], detector)
        alerts_df = raise_slice_alerts(
            *log_dfs,
            users_df,
            START,
            at(as_of),
            output_dir,
            f"{output_dir}/outbox",
            *alert_args,
        )
        return (
            alerts_df.collect(),
            spark.read.parquet(f"{output_dir}/slice_series")
            .filter("value > 0")
            .collect(),
        )

    rows = generate_traffic(0)
    initial_alerts, _ = run_job(
        output, rows, {2: "iOS", 3: "Android", 4: "Android"}, "05-18"
    )
    assert "unknown" in get_burst_slices(initial_alerts)

    rows += [action(event_id, at("05-16 01:00"), 2) for event_id in range(700, 740)]
    latest_inputs = rows, {1: "iOS", 2: "Android", 4: "Android"}, "05-21 13:00"
    incremental = run_job(output, *latest_inputs)
    recomputed = run_job(str(tmp_path / "alone"), *latest_inputs)
    for actual, expected in zip(incremental, recomputed, strict=True):
        assert_same_rows(actual, expected)
    assert "iOS" in get_burst_slices(incremental[0])

    files_before = list_output_files(output)
    run_job(output, rows, latest_inputs[1] | {99: "idle signup"}, latest_inputs[2])
    assert list_output_files(output) == files_before


def test_slices_deduplicate_events_and_map_missing_user_profile_or_label_to_unknown(
    spark, no_broadcast, output
):
    rows = [
        action(event_id, START, user_id)
        for event_id, user_id in enumerate([1, 2, 3, 99, None])
    ]
    rows += [
        action(0, START, 1, post_id=None),
        action(5, START, 1, kind=None),
        action(None, START, 1),
    ]
    log_dfs = create_raw_df(spark, "feed_actions", rows * 2), create_raw_df(
        spark, "messages", [(0, START, 1, None, START)] * 2
    )
    profiles = [
        (user_id, None, None, os_name, None, None, START)
        for user_id, os_name in {1: "iOS", 2: "", 3: None}.items()
    ]
    users_df = create_raw_df(spark, "app_users", profiles)
    alerts_df = raise_slice_alerts(
        *log_dfs,
        users_df,
        START,
        START + HOUR,
        output,
        f"{output}/outbox",
        HOUR,
        ["os"],
    )
    grouped_series = spark.read.parquet(f"{output}/slice_series").groupBy(
        "dimension_value"
    )
    actual = (
        grouped_series.pivot("metric", ["feed_users", "views", "likes", "messages"])
        .sum("value")
        .collect()
    )
    assert_same_rows(
        actual,
        [
            ("all", 4, 5, 0, 1),
            ("iOS", 1, 1, 0, 1),
            ("", 1, 1, 0, 0),
            ("unknown", 2, 3, 0, 0),
        ],
    )
    assert alerts_df.collect() == []


def test_alerts_reflect_deleted_rows_and_recompute_only_from_affected_week(
    spark, tmp_path, output
):
    def run_job(output_dir: str, rows: list[tuple], as_of: str = "05-22") -> list:
        log_dfs = create_raw_df(spark, "feed_actions", rows), create_raw_df(
            spark, "messages"
        )
        return raise_alerts(
            *log_dfs, START, at(as_of), output_dir, f"{output_dir}/outbox"
        ).collect()

    rows = generate_traffic(1)
    assert any(row.max_deviation > 50 for row in run_job(output, rows))
    files_before = list_output_files(output)
    recomputed = run_job(str(tmp_path / "alone"), rows[:600])
    assert_same_rows(run_job(output, rows[:600]), recomputed)
    unchanged_partitions = {
        file.parent.name
        for file in files_before & list_output_files(output)
        if "series" in str(file.parents[1])
    }
    assert unchanged_partitions == {"week=2024-04-29", "week=2024-05-06"}
    earlier_alerts = run_job(output, rows[:600], "05-10")
    assert {row[:2] for row in earlier_alerts} == {
        row[:2] for row in recomputed if row.run_start < at("05-10")
    }
