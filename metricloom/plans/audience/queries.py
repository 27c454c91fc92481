"""Audience size, retention and churn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.periods import DAY, in_time_range
from metricloom.functions.text import unknown_if_null
from metricloom.jobs.churn import score_churn_risk
from metricloom.jobs.marts import (
    load_audience_sketches,
    load_session_paths,
    load_sessions,
)
from metricloom.operators.acquisition import filter_in_app_events
from metricloom.operators.activity import build_activity_log
from metricloom.operators.audience import (
    compute_growth_accounting,
    count_active_users,
    estimate_audience,
    count_service_overlap,
    trailing_audience,
)
from metricloom.operators.cohorts import retention_by_age
from metricloom.operators.users import select_segment
from metricloom.plans.dates import (
    AS_OF,
    FEED_START,
    LAST_DAY,
    LAST_MONTH,
    TRACKER_START,
)
from metricloom.runtime import new_workspace_path
from metricloom.sources.files import filter_by_period, read_table, read_tables


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of the app's daily, weekly and monthly active users."""
    return count_active_users(
        filter_in_app_events(read_table(spark, data_dir, "app_events"))
    )


def rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FEED_START,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute trailing 1-, 7- and 30-day active users of the feed or messenger, and stickiness, for each day."""
    logs = read_tables(spark, data_dir, "feed_actions", "messages")
    log = build_activity_log(
        *(filter_by_period(df, first_day - 29 * DAY, last_day + DAY) for df in logs)
    )
    return trailing_audience(log, first_day, last_day, spans=(7, 30))


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    first_day: date = TRACKER_START,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Estimate daily, 7-day and 30-day active users per OS by merging small persisted daily sketches."""
    events, users = read_tables(spark, data_dir, "app_events", "app_users")
    sketches = load_audience_sketches(
        events,
        users,
        first_day - 29 * DAY,
        last_day,
        new_workspace_path(spark, "audience"),
    )
    return estimate_audience(sketches.read(), ["os"], spans=(7, 30)).filter(
        F.col("day") >= first_day
    )


def service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users of only the feed, only the messenger or both, per day and per week."""
    return count_service_overlap(
        build_activity_log(*read_tables(spark, data_dir, "feed_actions", "messages"))
    )


def audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly growth accounting: new, retained, reactivated and churned users."""
    return compute_growth_accounting(
        build_activity_log(*read_tables(spark, data_dir, "feed_actions", "messages")),
        "week",
    )


def feed_retention_by_channel(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FEED_START,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute daily feed retention curves for new users by signup date and acquisition channel."""
    users, feed = read_tables(spark, data_dir, "app_users", "feed_actions")
    new_users = users.filter(in_time_range("created_at", first_day, last_day + DAY))
    anchors = new_users.select(
        "user_id",
        F.col("created_at").alias("ts"),
        unknown_if_null("channel").alias("channel"),
    )
    curves = retention_by_age(
        filter_by_period(feed, first_day, last_day + DAY),
        "day",
        last_day,
        anchors,
        ["channel"],
    )
    return curves.withColumnsRenamed({"cohort": "cohort_day", "age": "age_days"})


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's feed, messenger and tracker events, splitting on gaps of more than 30 minutes."""
    logs = read_tables(spark, data_dir, "feed_actions", "messages", "app_events")
    return load_sessions(*logs, new_workspace_path(spark, "sessions"))


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most common sequences of screens and actions in a session, with their next steps and exit points."""
    logs = read_tables(spark, data_dir, "feed_actions", "messages", "app_events")
    return load_session_paths(*logs, new_workspace_path(spark, "session-paths"))


def churn_risk_scores(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 6, 17)
) -> DataFrame:
    """Return each recently active user's predicted churn risk and actual outcome for the two weeks from ``as_of``."""
    tables = read_tables(spark, data_dir, "feed_actions", "messages", "app_users")
    return score_churn_risk(*tables, as_of, new_workspace_path(spark, "churn"))


def select_user_segment(
    spark: SparkSession,
    data_dir: str,
    lapsed_since: date = LAST_MONTH,
    as_of: date = AS_OF,
) -> DataFrame:
    """Select users aged 18 to 54 who last paid for premium before ``lapsed_since`` but still use the feed."""
    users, payments, feed = read_tables(
        spark, data_dir, "app_users", "payments", "feed_actions"
    )
    charges = payments.filter(
        (F.col("product") == "premium")
        & (F.col("amount_cents") > 0)
        & in_time_range("ts", end=as_of)
    )
    subscribers = users.join(
        charges.groupBy("user_id").agg(F.max("ts").alias("last_premium_ts")), "user_id"
    )
    lapsed = select_segment(
        subscribers,
        where=F.col("age").between(18, 54)
        & in_time_range("last_premium_ts", end=lapsed_since),
        did=[filter_by_period(feed, lapsed_since, as_of)],
    )
    return lapsed.select(
        "user_id", "age", unknown_if_null("region").alias("region"), "last_premium_ts"
    )
