"""Command-line interface for scheduled and ad hoc runs: ``python -m metricloom --help``.

Each command is a function in this module. Its parameters after the Spark session become the command's options.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from metricloom.jobs import (
    alerts,
    dashboards,
    experiments,
    increments,
    marts,
    orders,
    prices,
    reports,
    warehouse,
)
from metricloom.jobs.churn import score_churn_risk
from metricloom.jobs.log_store import EVENT_LOGS, TARGET_FILE_BYTES, StoredLog
from metricloom.jobs.product_study import analyze_product
from metricloom.jobs.purchase_study import learn_buyer_clusters, analyze_purchases
from metricloom.operators.anomalies import SeasonalBand
from metricloom.plans.catalog import discover_queries
from metricloom.runtime import build_session
from metricloom.sources.files import read_table, read_tables, table_path
from metricloom.sources.logs import EventLog, open_logs
from metricloom.sources.tables import publish
from metricloom.sources.versions import find_expired_dirs
from metricloom.sources.warehouse import Warehouse
from metricloom.streaming.alerts import LiveAlerts
from metricloom.streaming.buckets import LiveMetrics, send_heartbeat
from metricloom.streaming.ingest import FeedIngest, LiveSlices
from metricloom.streaming.user_state import ExperimentMonitor, LiveFunnel

_COMMANDS: list[Callable] = []
_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_argument_parser().parse_args(argv))
    command = options.pop("command")
    command(
        SparkSession.getActiveSession()
        or build_session(f"metricloom {command.__name__}"),
        **options,
    )


def _build_argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "metricloom",
        description="Product analytics on Spark. Dates and times are ISO and UTC.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_PARSERS[parameter.annotation],
                required=parameter.default is parameter.empty,
                default=parameter.default,
            )
    return parser


def _command(run: Callable) -> Callable:
    _COMMANDS.append(run)
    return run


def _create_warehouse(spark: SparkSession, url: str, properties_file: str) -> Warehouse:
    return Warehouse(
        spark,
        url,
        json.loads(Path(properties_file).read_text()) if properties_file else {},
    )


def _logs(spark: SparkSession, data: str, index: str) -> list[EventLog]:
    return open_logs(spark, data, index, "feed_actions", "messages")


@_command
def query(spark: SparkSession, name: str, data: str, output: str = "") -> None:
    """Run a standard query and show its first rows, or write the result to the output directory under its name."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"unknown query {name!r}; choose from {', '.join(queries)}")
    result = queries[name](spark, data)
    if output:
        publish(result, output, name)
    else:
        result.show(truncate=False)


@_command
def feed_report(
    spark: SparkSession, data: str, as_of: date, output: str, outbox: str
) -> None:
    """Send the feed report for the day before as-of and write its chart data."""
    reports.send_feed_report(
        *open_logs(spark, data, output, "feed_actions"), as_of, output, outbox
    )


@_command
def app_report(
    spark: SparkSession, data: str, as_of: date, output: str, outbox: str
) -> None:
    """Send and store the combined feed and messenger report for the day before as-of."""
    reports.send_app_report(*_logs(spark, data, output), as_of, output, outbox)


@_command
def backfill_reports(
    spark: SparkSession,
    data: str,
    first_day: date,
    last_day: date,
    outbox: str,
    run: int,
    index: str = "",
) -> None:
    """Backfill missing daily summary reports for a date range, using the index directory, if given, to prune files."""
    reports.backfill_reports(
        *_logs(spark, data, index), first_day, last_day, outbox, run
    )


@_command
def raise_alerts(
    spark: SparkSession,
    data: str,
    start: date,
    as_of: datetime,
    output: str,
    outbox: str,
) -> None:
    """Detect anomalies in the key hourly metrics up to as-of and send one alert per incident."""
    alerts.raise_alerts(*_logs(spark, data, output), start, as_of, output, outbox)


@_command
def raise_slice_alerts(
    spark: SparkSession,
    data: str,
    start: date,
    as_of: datetime,
    output: str,
    outbox: str,
    minutes: int = 15,
    dimensions: str = "gender,os,region",
    min_share: float = 0.5,
    min_change: float = 15,
) -> None:
    """Detect anomalies in every user slice up to as-of and send one alert per incident."""
    tables = *_logs(spark, data, output), read_table(spark, data, "app_users")
    settings = (
        timedelta(minutes=minutes),
        dimensions.split(","),
        SeasonalBand(width=min_share, min_change=min_change),
    )
    alerts.raise_slice_alerts(*tables, start, as_of, output, outbox, *settings)


@_command
def load_sessions(
    spark: SparkSession, data: str, output: str, gap_minutes: int = 30
) -> None:
    """Sessionize the event logs and publish the time spent per day."""
    logs = read_tables(spark, data, "feed_actions", "messages", "app_events")
    marts.load_sessions(*logs, output, timedelta(minutes=gap_minutes))


@_command
def load_session_paths(
    spark: SparkSession, data: str, output: str, gap_minutes: int = 30
) -> None:
    """Rank session paths, transitions and exits."""
    logs = read_tables(spark, data, "feed_actions", "messages", "app_events")
    marts.load_session_paths(*logs, output, timedelta(minutes=gap_minutes))


@_command
def load_replies(spark: SparkSession, data: str, output: str) -> None:
    """Publish daily messenger metrics: conversations, reply rate and response times."""
    marts.load_replies(read_table(spark, data, "messages"), output)


@_command
def score_churn(spark: SparkSession, data: str, as_of: date, output: str) -> None:
    """Train a churn model and score the users who were active before as-of."""
    score_churn_risk(
        *_logs(spark, data, output), read_table(spark, data, "app_users"), as_of, output
    )


@_command
def append_logs(spark: SparkSession, delivery: str, data: str) -> None:
    """Append the event logs in a delivery directory to the date-partitioned logs in the data directory."""
    for name in EVENT_LOGS:
        StoredLog(spark, table_path(data, name), name).append(
            read_table(spark, delivery, name)
        )


@_command
def compact_logs(
    spark: SparkSession, data: str, run: int, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact and deduplicate the daily event log partitions that were appended to."""
    for name in EVENT_LOGS:
        StoredLog(spark, table_path(data, name), name).compact(run, file_bytes)


@_command
def load_slices(
    spark: SparkSession, data: str, first_day: date, last_day: date, output: str
) -> None:
    """Load daily feed metrics by gender, age and OS for a date range."""
    (feed,) = open_logs(spark, data, output, "feed_actions")
    marts.load_slices(
        feed, read_table(spark, data, "app_users"), first_day, last_day, output
    )


@_command
def load_user_days(
    spark: SparkSession, data: str, first_day: date, last_day: date, output: str
) -> None:
    """Load each user's daily activity for a date range."""
    marts.load_user_days(*_logs(spark, data, output), output, first_day, last_day)


@_command
def load_audience_sketches(
    spark: SparkSession, data: str, first_day: date, last_day: date, output: str
) -> None:
    """Store mergeable sketches of the daily audience for a date range."""
    (events,) = open_logs(spark, data, output, "app_events")
    marts.load_audience_sketches(
        events, read_table(spark, data, "app_users"), first_day, last_day, output
    )


@_command
def refresh_dashboard(spark: SparkSession, data: str, output: str) -> None:
    """Publish the weekly key metrics for every combination of gender, OS and region."""
    dashboards.refresh_dashboard(
        *_logs(spark, data, output), read_table(spark, data, "app_users"), output
    )


@_command
def refresh_daily_page(
    spark: SparkSession, data: str, since: datetime, until: datetime, output: str
) -> None:
    """Update daily audience and engagement by age band with rows received in a time range and any corrected rows."""
    tables = *_logs(spark, data, output), read_table(spark, data, "app_users")
    dashboards.refresh_daily_page(*tables, output, since, until, revise=True)


@_command
def audit_logs(spark: SparkSession, data: str, output: str) -> None:
    """Count duplicates, missing users, late-arriving rows and clock-skewed timestamps in the event logs."""
    marts.audit_logs(
        *read_tables(spark, data, "feed_actions", "messages", "app_events"), output
    )


@_command
def list_expired(spark: SparkSession, output: str) -> None:
    """List the directories that no table in the output directory references anymore, so they can be cleaned up."""
    for expired_dir in find_expired_dirs(spark, output):
        print(expired_dir)


@_command
def restate_feed_days(
    spark: SparkSession, data: str, until: datetime, output: str
) -> None:
    """Restate the daily feed metrics affected by rows that arrived since the last load."""
    increments.restate_feed_days(
        *open_logs(spark, data, output, "feed_actions"), output, until
    )


@_command
def update_user_activity(
    spark: SparkSession, data: str, until: datetime, output: str
) -> None:
    """Merge the rows that arrived since the last load into each user's totals."""
    increments.update_user_activity(
        *open_logs(spark, data, output, "feed_actions"), output, until
    )


@_command
def extract_users(
    spark: SparkSession, url: str, as_of: date, output: str, properties_file: str = ""
) -> None:
    """Extract user profiles from a JDBC warehouse to files; connection properties come from a JSON file."""
    warehouse.extract_users(
        _create_warehouse(spark, url, properties_file), as_of, output
    )


@_command
def load_warehouse(
    spark: SparkSession,
    data: str,
    url: str,
    first_day: date,
    last_day: date,
    properties_file: str = "",
    index: str = "",
) -> None:
    """Load daily feed metrics per OS into a JDBC warehouse; connection properties come from a JSON file."""
    (feed,) = open_logs(spark, data, index, "feed_actions")
    users = read_table(spark, data, "app_users")
    target = _create_warehouse(spark, url, properties_file)
    warehouse.load_feed_by_os(
        feed, users, target, first_day=first_day, last_day=last_day
    )


@_command
def ingest_orders(spark: SparkSession, files: str, output: str) -> None:
    """Ingest orders from CSV files, quarantining invalid ones."""
    orders.ingest_order_files(spark, files, output)


@_command
def merge_order_changes(spark: SparkSession, data: str, output: str) -> None:
    """Merge pending change exports into the orders table."""
    orders.merge_changes(
        *read_tables(spark, data, "purchases", "purchase_changes"), output
    )


@_command
def validate_splitters(
    spark: SparkSession, data: str, end: date, output: str, replicates: int = 200
) -> None:
    """Validate each traffic splitter with repeated A/A tests."""
    experiments.validate_splitters(
        *read_tables(spark, data, "assignments", "feed_actions"),
        end,
        output,
        replicates,
    )


@_command
def judge_price_experiment(
    spark: SparkSession, data: str, experiment: str, end: date, output: str
) -> None:
    """Evaluate an experiment that changes the premium price."""
    *tables, arms = read_tables(
        spark, data, "assignments", "payments", "experiment_arms"
    )
    weights = dict(
        arms.filter(arms.experiment == experiment).select("arm", "weight").collect()
    )
    experiments.evaluate_price_experiment(
        *tables, experiment, end, output, weights=weights
    )


@_command
def judge_all_experiments(
    spark: SparkSession, data: str, end: date, output: str
) -> None:
    """Evaluate every arm of every planned experiment on revenue and likes."""
    tables = read_tables(
        spark, data, "experiment_arms", "assignments", "payments", "feed_actions"
    )
    experiments.evaluate_all_experiments(*tables, end, output)


@_command
def watch_experiments(
    spark: SparkSession, data: str, end: date, output: str, error_rate: float = 0.05
) -> None:
    """Write daily sequential confidence bounds on each arm's lift to support early stopping."""
    tables = read_tables(
        spark, data, "experiment_arms", "assignments", "payments", "feed_actions"
    )
    experiments.monitor_experiments(*tables, end, output, error_rate)


@_command
def model_conversion(
    spark: SparkSession, data: str, experiment: str, end: date, output: str
) -> None:
    """Fit a model of conversion to premium for a price experiment."""
    tables = read_tables(spark, data, "assignments", "payments", "app_users")
    experiments.fit_conversion_model(*tables, experiment, end, output)


@_command
def purchase_study(spark: SparkSession, files: str, as_of: date, output: str) -> None:
    """Write sales metrics, buyer cohorts and RFM segments from CSV files of orders."""
    analyze_purchases(spark, files, as_of, output)


@_command
def cluster_buyers(
    spark: SparkSession, data: str, as_of: date, output: str, clusters: int = 5
) -> None:
    """Cluster buyers by recency, frequency and monetary value."""
    learn_buyer_clusters(read_table(spark, data, "purchases"), as_of, output, clusters)


@_command
def product_study(spark: SparkSession, data: str, output: str) -> None:
    """Write MAU, installs, cohorts, the funnel and the channel ranking."""
    analyze_product(spark, data, output)


@_command
def price_study(spark: SparkSession, data: str, output: str) -> None:
    """Rank the features that affect a car's price."""
    prices.analyze_prices(spark, data, output)


@_command
def price_listings(spark: SparkSession, data: str, new_from: date, output: str) -> None:
    """Predict a fair price for each car listed on or after a given date."""
    prices.predict_new_listing_prices(read_table(spark, data, "cars"), new_from, output)


@_command
def stream_feed(spark: SparkSession, inbox: str, output: str) -> None:
    """Continuously ingest feed actions into a cleaned, date-partitioned table."""
    FeedIngest(spark, output).start(inbox).run_forever()


@_command
def stream_slices(spark: SparkSession, inbox: str, data: str, output: str) -> None:
    """Continuously update the daily feed metrics by gender and OS."""
    LiveSlices(spark, output, read_table(spark, data, "app_users")).start(
        inbox
    ).run_forever()


@_command
def stream_metrics(spark: SparkSession, inbox: str, output: str) -> None:
    """Continuously append feed metrics as each 15-minute window closes."""
    LiveMetrics(spark, output).start(inbox).run_forever()


@_command
def stream_alerts(
    spark: SparkSession, inbox: str, first_hour: datetime, output: str, outbox: str
) -> None:
    """Continuously detect anomalies in the feed metrics as each hourly window closes."""
    LiveAlerts(spark, output, outbox, first_hour).start(inbox).run_forever()


@_command
def heartbeat(spark: SparkSession, delivered_until: datetime, output: str) -> None:
    """Notify an output directory's metric and alert streams that all rows received before a time are delivered."""
    send_heartbeat(spark, output, delivered_until)


@_command
def stream_funnel(spark: SparkSession, inbox: str, output: str) -> None:
    """Continuously update each user's progress through the install-to-purchase funnel."""
    LiveFunnel(spark, output).start(inbox).run_forever()


@_command
def stream_experiments(
    spark: SparkSession, assignment_inbox: str, payment_inbox: str, output: str
) -> None:
    """Continuously update the users, payers and revenue of every experiment arm."""
    ExperimentMonitor(spark, output).start(
        assignment_inbox, payment_inbox
    ).run_forever()
