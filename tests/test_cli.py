"""Tests for the command-line interface."""

import pytest

from metricloom.cli import main
from metricloom.sources.outbox import read_outbox


def test_job_receives_typed_options(spark, awkward_dir, output):
    main(
        [
            "feed-report",
            "--data",
            awkward_dir,
            "--as-of",
            "2024-07-01",
            "--output",
            output,
            "--outbox",
            f"{output}/outbox",
        ]
    )
    (message,) = read_outbox(spark, f"{output}/outbox").collect()
    assert message.body.startswith("Daily feed report for 2024-06-30\n")
    assert spark.read.parquet(f"{output}/feed_chart").count() == 8


def test_query_writes_result_to_parquet(spark, awkward_dir, output):
    main(
        [
            "query",
            "--name",
            "order_value_histogram",
            "--data",
            awkward_dir,
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(f"{output}/order_value_histogram").count() == 27


@pytest.mark.usefixtures("spark")
def test_unknown_query_lists_available_queries(awkward_dir):
    with pytest.raises(SystemExit, match="daily_feed_report"):
        main(["query", "--name", "nothing", "--data", awkward_dir])


def test_missing_required_option_is_reported(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "load-slices",
                "--data",
                "tables",
                "--first-day",
                "2024-05-01",
                "--output",
                "out",
            ]
        )
    assert "--last-day" in capsys.readouterr().err
