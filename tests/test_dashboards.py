"""Tests for incremental dashboard refreshes: partition rewrites and failure recovery."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metricloom.jobs.dashboards import refresh_daily_page, refresh_dashboard
from metricloom.sources.keyed_table import KeyedTable
from metricloom.sources.tables import DatePartitionedTable
from tests.building import action, at, create_raw_df
from tests.comparing import assert_same_rows


def tables(spark, rows: list[tuple], os: str = "iOS") -> tuple:
    users = create_raw_df(
        spark, "app_users", [(1, "female", 30, os, None, "north", at("01-01"))]
    )
    return (
        create_raw_df(spark, "feed_actions", rows),
        create_raw_df(spark, "messages"),
        users,
    )


def profiles(spark, **users: tuple):
    """Build a user profile DataFrame from ``user_<id>=(age, os)`` keyword arguments."""
    rows = [
        (int(name.removeprefix("user_")), None, *attrs, None, None, at("01-01"))
        for name, attrs in users.items()
    ]
    return create_raw_df(spark, "app_users", rows)


def list_table_files(output: str, table: str) -> set[Path]:
    return set(Path(output, table).glob("*/*.parquet"))


def get_partition_periods(files: set[Path]) -> set[str]:
    return {file.parent.name[-5:] for file in files}


def test_refresh_recomputes_only_weeks_with_new_rows_unless_existing_data_changed(
    spark, output
):
    def refresh_view_counts(rows: list[tuple], os: str = "iOS") -> set[tuple]:
        page = refresh_dashboard(*tables(spark, rows, os), output, ["os"])
        return {
            (row.week.day, row.os, row.views)
            for row in page.filter("total_level = 0").collect()
        }

    rows = [
        action(1, at("05-06")),
        action(2, at("05-13")),
        action(3, at("05-12"), received_at=at("05-20")),
    ]
    refresh_view_counts(rows[:2])
    files_before = list_table_files(output, "dashboard")
    assert refresh_view_counts(rows) == {(6, "iOS", 2), (13, "iOS", 1)}
    assert get_partition_periods(
        files_before & list_table_files(output, "dashboard")
    ) == {"05-13"}
    assert refresh_view_counts(rows, "Android") == {
        (6, "Android", 2),
        (13, "Android", 1),
    }
    assert refresh_view_counts(rows[1:2], "Android") == {(13, "Android", 1)}


def collect_weekly_cells(
    spark, rows: list[tuple], users, output: str, dimension: str = "os"
) -> set[tuple]:
    page = refresh_dashboard(*tables(spark, rows)[:2], users, output, [dimension])
    return {
        (row.week.day, row[dimension], row.views, row.likes)
        for row in page.filter("total_level = 0").collect()
    }


def test_corrected_row_rewrites_only_its_week(spark, output):
    users = profiles(spark, user_1=(30, "iOS"))
    rows = [action(1, at("05-06")), action(2, at("05-13"))]
    collect_weekly_cells(spark, rows, users, output)
    files_before = list_table_files(output, "dashboard")
    corrected_rows = [action(1, at("05-06"), kind="like"), rows[1]]
    assert collect_weekly_cells(spark, corrected_rows, users, output) == {
        (6, "iOS", 0, 1),
        (13, "iOS", 1, 0),
    }
    assert get_partition_periods(
        files_before & list_table_files(output, "dashboard")
    ) == {"05-13"}
    moved_rows = [action(1, at("05-20"), None, received_at=at("05-06")), rows[1]]
    assert collect_weekly_cells(spark, moved_rows, users, output) == {
        (20, "unknown", 1, 0),
        (13, "iOS", 1, 0),
    }
    assert collect_weekly_cells(spark, rows[1:], users, output, "age_band") == {
        (13, "25-34", 1, 0)
    }


def test_profile_change_rewrites_only_weeks_when_user_was_active(spark, output):
    rows = [action(1, at("05-06"), 1), action(2, at("05-13"), 2)]
    known_users = {"user_1": (30, "iOS")}
    collect_weekly_cells(spark, rows, profiles(spark, **known_users), output)
    dashboard_files = list_table_files(output, "dashboard")
    user_week_files = list_table_files(output, "user_weeks")

    collect_weekly_cells(
        spark, rows, profiles(spark, user_1=(31, "iOS"), user_9=(20, "Android")), output
    )
    assert list_table_files(output, "dashboard") == dashboard_files
    updated_users = profiles(spark, **known_users, user_2=(20, "Android"))
    assert collect_weekly_cells(spark, rows, updated_users, output) == {
        (6, "iOS", 1, 0),
        (13, "Android", 1, 0),
    }
    assert get_partition_periods(
        dashboard_files & list_table_files(output, "dashboard")
    ) == {"05-06"}
    assert collect_weekly_cells(spark, rows, profiles(spark), output) == {
        (6, "unknown", 1, 0),
        (13, "unknown", 1, 0),
    }
    assert list_table_files(output, "user_weeks") == user_week_files


def test_rerun_with_original_inputs_reverts_failed_refresh(spark, output, monkeypatch):
    rows = [action(1, at("05-06"))]
    users = profiles(spark, user_1=(30, "iOS"))
    expected = collect_weekly_cells(spark, rows, users, output)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        collect_weekly_cells(
            spark,
            [*rows, action(2, at("05-13"))],
            profiles(spark, user_1=(30, "Android")),
            output,
        )
    assert collect_weekly_cells(spark, rows, users, output) == expected


def test_daily_page_reflects_late_arriving_profiles(spark, tmp_path, output):
    *logs, _ = tables(
        spark,
        [
            action(1, at("05-03"), 1),
            action(2, at("05-05"), 2),
            action(3, at("05-20"), 2),
        ],
    )
    refresh_daily_page(*logs, profiles(spark, user_2=(40, None)), output)
    files_before = list_table_files(output, "daily_page")
    users = profiles(spark, user_1=(40, None), user_2=(41, None))
    replayed = refresh_daily_page(*logs, users, output, until=date(2024, 5, 4))
    assert_same_rows(
        replayed.collect(),
        refresh_daily_page(*logs, users, str(tmp_path / "fresh")).collect(),
    )
    assert get_partition_periods(
        files_before & list_table_files(output, "daily_page")
    ) == {"05-20"}


def test_late_arriving_row_rewrites_only_affected_days(spark, output):
    def collect_audience(page) -> dict:
        return {
            row.day.day: row[2:6] for row in page.filter("age_band = 'all'").collect()
        }

    rows = [
        action(1, at("05-03"), 2),
        action(2, at("05-04"), 2),
        action(3, at("05-15"), 2),
        action(4, at("05-20"), 1),
    ]
    feed, *other_inputs = tables(
        spark, [*rows, action(5, at("05-01"), 1, received_at=at("06-02"))]
    )
    cutoff = date(2024, 6, 1)
    initial = {3: (1, 1, 0, 1), 4: (1, 0, 1, 1), 15: (1, 0, 0, 1), 20: (1, 1, 0, 2)}
    assert (
        collect_audience(refresh_daily_page(feed, *other_inputs, output, until=cutoff))
        == initial
    )
    files_before = list_table_files(output, "daily_page")

    failing_col = F.when(F.col("event_id") != 5, "view").otherwise(
        F.raise_error("lost")
    )
    failing_feed = feed.repartition(2).withColumn("action", failing_col)
    with pytest.raises(Exception, match="lost"):
        refresh_daily_page(failing_feed, *other_inputs, output, since=cutoff)
    assert list_table_files(output, "daily_page") == files_before

    corrected = {
        1: (1, 1, 0, 1),
        3: (1, 1, 0, 2),
        4: (1, 0, 1, 2),
        15: initial[15],
        20: (1, 0, 0, 2),
    }
    assert (
        collect_audience(refresh_daily_page(feed, *other_inputs, output, since=cutoff))
        == corrected
    )
    files_after = list_table_files(output, "daily_page")
    assert get_partition_periods(files_before & files_after) == {"05-15"}
    refresh_daily_page(feed, *other_inputs, output, until=cutoff)
    assert list_table_files(output, "daily_page") == files_after


def collect_revised_audience(spark, visits: list[tuple], output: str) -> dict:
    """Revise the daily page and return its audience metrics by day.

    Each ``(day in May, user)`` visit becomes one view event received in June.
    """
    rows = [
        action(
            day * 100 + (user or 0), at(f"05-{day:02}"), user, received_at=at("06-01")
        )
        for day, user in visits
    ]
    page = refresh_daily_page(*tables(spark, rows), output, revise=True)
    return {row.day.day: row[2:6] for row in page.filter("age_band = 'all'").collect()}


def reference_audience(visits: list[tuple]) -> dict:
    def get_active_users(first_day: int, last_day: int) -> set[int]:
        return {user for day, user in visits if first_day <= day <= last_day and user}

    def compute_metrics(day: int) -> tuple:
        active = get_active_users(day, day)
        groups = (
            active,
            active - get_active_users(1, day - 1),
            active & get_active_users(day - 1, day - 1),
            get_active_users(day - 6, day),
        )
        return tuple(map(len, groups))

    return {day: compute_metrics(day) for day, _ in visits}


def test_deleting_first_visit_marks_user_as_new_on_next_visit(spark, output):
    visits = [(1, 1), (2, 2), (12, 2), (20, 1), (28, 3)]
    collect_revised_audience(spark, visits, output)
    files_before = list_table_files(output, "daily_page")
    assert collect_revised_audience(spark, visits[1:], output) == reference_audience(
        visits[1:]
    )
    files_after = list_table_files(output, "daily_page")
    assert get_partition_periods(files_before & files_after) == {"05-12", "05-28"}
    collect_revised_audience(spark, visits[1:], output)
    assert list_table_files(output, "daily_page") == files_after
    assert collect_revised_audience(spark, [], output) == {}


def test_revised_page_matches_brute_force_after_random_corrections(spark, output):
    rng, visits = random.Random(0), []
    for _ in range(3):
        new_visits = [
            (rng.randint(1, 31), rng.choice([None, *range(1, 10)])) for _ in range(12)
        ]
        visits = [*rng.sample(visits, len(visits) // 2), *new_visits]
        assert collect_revised_audience(spark, visits, output) == reference_audience(
            visits
        )


def test_rerun_with_original_inputs_reverts_revision_that_failed_after_first_seen_update(
    spark, output, monkeypatch
):
    visits = [(1, 1), (20, 1), (25, 2)]
    collect_revised_audience(spark, visits, output)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DatePartitionedTable, "replace_days", lambda *_: 1 / 0)
        collect_revised_audience(spark, [(10, 2), (10, 3), *visits[1:]], output)
    assert collect_revised_audience(spark, visits, output) == reference_audience(visits)
