"""ETL jobs that prepare, validate and publish the dashboard tables."""

from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from metricloom.functions.periods import WEEK
from metricloom.jobs.dashboards import refresh_daily_page, refresh_dashboard
from metricloom.jobs.increments import restate_feed_days, update_user_activity
from metricloom.jobs.log_store import EVENT_LOGS, StoredLog
from metricloom.jobs.marts import audit_logs, load_slices, load_user_days
from metricloom.operators.cleaning import parse_payloads
from metricloom.operators.users import enrich_users
from metricloom.plans.dates import FEED_START, LAST_DAY, LAST_MONTH
from metricloom.runtime import new_workspace_path, run_concurrently
from metricloom.sources.files import (
    filter_by_period,
    read_table,
    read_tables,
    table_path,
)


def daily_slice_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily feed metrics by gender, age and OS for two overlapping date ranges and return the table."""
    feed, users = read_tables(spark, data_dir, "feed_actions", "app_users")
    output = new_workspace_path(spark, "slices")
    load_slices(feed, users, FEED_START, date(2024, 6, 10), output)
    return load_slices(feed, users, LAST_MONTH, LAST_DAY, output).read()


def daily_age_dashboard(
    spark: SparkSession, data_dir: str, first_load: date = date(2024, 6, 15)
) -> DataFrame:
    """Load the daily dashboard page by age band as of ``first_load``, then refresh it twice with later arrivals."""
    tables = read_tables(spark, data_dir, "feed_actions", "messages", "app_users")
    output = new_workspace_path(spark, "daily-page")
    refresh_daily_page(*tables, output, until=first_load)
    refresh_daily_page(*tables, output, since=first_load)
    return refresh_daily_page(*tables, output, since=first_load)


def user_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, likes and messages per user and day into the base table for slices and dashboards."""
    feed, messages = read_tables(spark, data_dir, "feed_actions", "messages")
    return load_user_days(feed, messages, new_workspace_path(spark, "user-days")).read()


def late_rows_restatement(
    spark: SparkSession, data_dir: str, first_load: date = date(2024, 6, 15)
) -> DataFrame:
    """Load daily feed metrics as of ``first_load``, then restate them to include late-arriving rows."""
    feed = read_table(spark, data_dir, "feed_actions")
    output = new_workspace_path(spark, "restatement")
    restate_feed_days(feed, output, until=first_load)
    return restate_feed_days(feed, output).read()


def user_activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's first and last feed action and totals in three incremental batches, replaying one."""
    feed = read_table(spark, data_dir, "feed_actions")
    output = new_workspace_path(spark, "user-activity")
    for until in (LAST_MONTH, date(2024, 6, 20), date(2024, 6, 20)):
        update_user_activity(feed, output, until)
    return update_user_activity(feed, output)


def enrich_feed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every ingested feed action with the user's gender, age, age band and OS."""
    feed, users = read_tables(spark, data_dir, "feed_actions", "app_users")
    columns = ["event_id", "ts", "user_id", "post_id", "action"]
    attributes = ["gender", "age", "age_band", "os"]
    return enrich_users(feed.select(*columns), users, attributes).select(
        *columns, *attributes
    )


def parse_event_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each tracker event's JSON payload into typed fields, flagging missing and malformed payloads."""
    return parse_payloads(read_table(spark, data_dir, "app_events"))


def event_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the three event logs for duplicates, missing users, late arrivals and clock skew, per arrival day."""
    logs = read_tables(spark, data_dir, "feed_actions", "messages", "app_events")
    return audit_logs(*logs, new_workspace_path(spark, "log-audit"))


def event_log_compaction(
    spark: SparkSession, data_dir: str, first_load: date = date(2024, 6, 15)
) -> DataFrame:
    """Load and compact the three event logs, and return a summary of their daily partitions.

    Each log is appended in two batches before ``first_load`` and two after.
    """
    output = new_workspace_path(spark, "event-logs")
    batch_bounds_by_run = (
        [None, first_load - WEEK, first_load],
        [first_load, first_load + WEEK, None],
        [],
    )

    def load_and_compact(name: str) -> DataFrame:
        events = read_table(spark, data_dir, name)
        log = StoredLog(spark, table_path(output, name), name)
        for run, batch_bounds in enumerate(batch_bounds_by_run, 1):
            for since, until in pairwise(batch_bounds):
                log.append(filter_by_period(events, since, until, "received_at"))
            log.compact(run)
        return log.describe()

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(load_and_compact, name) for name in EVENT_LOGS)
        ),
    )
