"""Tests for cohorts, funnels and attribution, using cases small enough to verify by hand."""

import random
from datetime import date

import pytest

from metricloom.functions.periods import HOUR
from metricloom.operators import funnels
from metricloom.operators.attribution import attribute_conversions
from metricloom.operators.audience import compute_growth_accounting
from metricloom.operators.cohorts import cohort_matrix, retention_by_age
from metricloom.operators.funnels import funnel_conversion, funnel_progress
from metricloom.runtime import create_literal_df
from tests.building import at
from tests.comparing import assert_same_rows
from tests.measuring import measure_execution


@pytest.fixture
def visits(spark):
    rows = [
        ("ann", "01-31"),
        ("ann", "02-01"),
        ("bo", "01-05"),
        ("bo", "03-05"),
        ("cy", "02-10"),
        (None, "01-01"),
    ]
    return create_literal_df(
        spark,
        [(user_id, at(day)) for user_id, day in rows],
        "user_id string, ts timestamp_ntz",
    )


def test_cohort_matrix_distinguishes_inactive_from_future_months(visits):
    matrix = cohort_matrix(
        retention_by_age(visits, "month", date(2024, 3, 31)), "retention", 2
    )
    assert_same_rows(
        matrix.collect(),
        [(date(2024, 1, 1), 2, 1.0, 0.5, 0.5), (date(2024, 2, 1), 1, 1.0, 0.0, None)],
    )


@pytest.mark.parametrize(
    ("grain", "ages"), [("day", {0: 3, 1: 1, 60: 1}), ("week", {0: 3, 9: 1})]
)
def test_retention_supports_daily_and_weekly_grain(visits, grain, ages):
    active_by_age = (
        retention_by_age(visits, grain, date(2024, 3, 31))
        .filter("active > 0")
        .groupBy("age")
        .sum("active")
    )
    assert dict(active_by_age.collect()) == ages


def test_monthly_growth_accounting(visits):
    expected = [
        (date(2024, 1, 1), 2, 2, 0, 0, 0),
        (date(2024, 2, 1), 2, 1, 1, 0, 1),
        (date(2024, 3, 1), 1, 0, 0, 1, 2),
    ]
    assert_same_rows(compute_growth_accounting(visits, "month").collect(), expected)


def test_funnel_enforces_step_order_and_conversion_window(spark):
    journeys = {
        "just in time": {"a": 0, "b": 1, "c": 10},
        "out of order": {"b": 0, "a": 1, "c": 2},
        "at the same time": {"a": 0, "b": 0},
        "too slow": {"a": 0, "b": 5, "c": 11},
    }
    rows = [
        (user_id, step, at("05-01") + hours * HOUR)
        for user_id, offsets in journeys.items()
        for step, hours in offsets.items()
    ]
    events = create_literal_df(
        spark, rows, "user_id string, event_type string, ts timestamp_ntz"
    )
    steps = {f"{step}_ts": step for step in "abc"}
    funnel = funnel_conversion(funnel_progress(events, steps, 10 * HOUR), steps)
    assert_same_rows(
        funnel.collect(),
        [(1, "a", 4, None, 1.0), (2, "b", 2, 0.5, 0.5), (3, "c", 1, 0.5, 0.25)],
    )


@pytest.mark.parametrize("within", [None, 150 * HOUR])
@pytest.mark.usefixtures("no_broadcast")
def test_funnel_is_independent_of_skewed_user_partitioning(spark, monkeypatch, within):
    monkeypatch.setattr(funnels, "_PROBE_FRACTION", 1.0)
    monkeypatch.setattr(funnels, "_RANGES_PER_TASK", 10)
    rng = random.Random(0)
    steps = {f"step_{i}": event_type for i, event_type in enumerate("abcad")}
    user_ids = [*rng.choices(range(30), k=1500), *rng.choices(range(30, 60), k=150)]
    rows = [
        (user_id, rng.choice("abbbcccd"), at("05-01") + rng.randrange(300) * HOUR)
        for user_id in user_ids
    ]

    def compute_expected_progress(user_id: int) -> tuple:
        step_times = []
        for event_type in steps.values():
            candidate_times = [
                ts
                for *key, ts in rows
                if key == [user_id, event_type]
                and (not step_times or ts > step_times[-1])
            ]
            if not candidate_times or (
                within and step_times and min(candidate_times) > step_times[0] + within
            ):
                break
            step_times.append(min(candidate_times))
        return user_id, *step_times, *[None] * (len(steps) - len(step_times))

    events = create_literal_df(
        spark, rows, "user_id int, event_type string, ts timestamp_ntz"
    )
    assert_same_rows(
        funnel_progress(events, steps, within).collect(),
        [row for row in map(compute_expected_progress, set(user_ids)) if row[1]],
    )


@pytest.mark.usefixtures("no_broadcast")
def test_funnel_splits_skewed_user_and_limits_shuffled_rows(spark, tmp_path):
    events = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id % 200) AS user_id",
        "string(id DIV 7 % 3) AS event_type",
        "TIMESTAMP_NTZ '2024-05-01' + id * INTERVAL 1 SECOND AS ts",
    )
    range_counts = (
        events.filter("user_id = 0")
        .groupBy(funnels._time_ranges_for_skewed_users(events))
        .count()
    )
    assert range_counts.agg({"count": "max"}).first()[0] < 4000
    steps = {f"step_{event_type}": event_type for event_type in "012"}
    assert (
        measure_execution(
            spark, funnel_progress(events, steps).collect, tmp_path
        ).shuffled_rows
        < 1200
    )


@pytest.mark.parametrize("ranges", ["4", "50"])
def test_attribution_is_independent_of_time_range_partitioning(spark, settings, ranges):
    settings({"spark.sql.shuffle.partitions": ranges})
    clicks = [
        (1, at("01-01"), 9, "old"),
        (1, at("05-01 10:20"), 1, "tied"),
        (1, at("05-01 10:20"), 2, "last"),
    ]
    touches = create_literal_df(
        spark, clicks, "user_id int, ts timestamp_ntz, event_id int, channel string"
    )
    expected = [
        (1, at("05-01 10:10"), "old", "old", at("01-01")),
        (1, at("05-01 10:20"), "old", "last", at("05-01 10:20")),
        (1, at("06-01"), "old", "last", at("05-01 10:20")),
        (2, at("06-01"), "unknown", "unknown", None),
        (None, at("06-01"), "unknown", "unknown", None),
    ]
    conversions = create_literal_df(
        spark, [row[:2] for row in expected], "user_id int, ts timestamp_ntz"
    )
    assert_same_rows(attribute_conversions(conversions, touches).collect(), expected)
