"""Tests for the event log file index: file skipping and change detection."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from metricloom.cli import main
from metricloom.jobs.dashboards import refresh_dashboard
from metricloom.jobs.increments import restate_feed_days, update_user_activity
from metricloom.jobs.reports import send_app_report
from tests.building import action, at, write_rows

FILES = {
    "early": [action(1, at("05-01")), action(2, at("12-31"), received_at=at("05-01"))],
    "late": [
        action(3, at("06-30 09:00")),
        action(4, at("06-29"), received_at=at("06-30 11:00")),
    ],
    "no rows": [],
}


@pytest.fixture
def feed(tmp_path) -> Path:
    feed_dir = tmp_path / "data 100%" / "feed_actions.parquet"
    for name, rows in FILES.items():
        write_rows(feed_dir / f"{name}.parquet", "feed_actions", rows)
    return feed_dir


def corrupt_file(path: Path) -> None:
    """Corrupt a file while preserving its size and timestamps, so any query that opens it fails."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def command(job_name: str, feed_dir: Path, output: str, **options: str) -> None:
    """Run a CLI job on the feed's parent directory, creating the other input tables as empty if missing."""
    for table in ("messages", "app_users"):
        if not (path := feed_dir.with_name(f"{table}.parquet")).exists():
            write_rows(path, table, [])
    options |= {"data": str(feed_dir.parent), "output": output}
    main(
        [
            job_name,
            *(
                f"--{option.replace('_', '-')}={value}"
                for option, value in options.items()
            ),
        ]
    )


def test_audience_sketches_load_from_indexed_log(spark, sample_dir, output):
    date_args = "--first-day=2024-06-29", "--last-day=2024-06-30"
    main(
        [
            "load-audience-sketches",
            f"--data={sample_dir}",
            *date_args,
            f"--output={output}",
        ]
    )
    assert {
        row.day.day
        for row in spark.read.parquet(f"{output}/audience_sketches").collect()
    } == {29, 30}


def test_daily_page_refresh_reads_rewritten_file_and_skips_unchanged_files(
    spark, feed, output
):
    command("refresh-daily-page", feed, output, since="2024-05-01", until="2024-07-01")
    corrupt_file(feed / "early.parquet")
    write_rows(
        feed / "late.parquet",
        "feed_actions",
        [action(3, at("06-30 09:00"), kind="like")],
    )
    command("refresh-daily-page", feed, output, since="2024-07-01", until="2024-07-02")
    daily_page = spark.read.parquet(f"{output}/daily_page").filter("age_band = 'all'")
    assert {row.day.day: (row.views, row.likes) for row in daily_page.collect()} == {
        1: (1, 0),
        30: (0, 1),
        31: (1, 0),
    }
