"""Install counts, install conversion, and revenue and cost per acquisition channel."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.numbers import zero_if_null, safe_divide, total
from metricloom.functions.periods import (
    DAY,
    WEEK,
    Grain,
    day_of,
    in_time_range,
    timestamp_literal,
    period_start,
)
from metricloom.functions.text import folded, unknown_if_null
from metricloom.operators.cohorts import revenue_by_age
from metricloom.operators.counting import count_distinct_ids
from metricloom.operators.funnels import filter_user_events
from metricloom.operators.grids import complete
from metricloom.operators.ranking import with_dense_rank
from metricloom.operators.users import join_facts_since_anchor
from metricloom.runtime import materialize

# Install-to-purchase funnel: maps each step's timestamp column to its event type.
INSTALL_FUNNEL = {
    "install_ts": "install",
    "view_ts": "view_item",
    "cart_ts": "add_to_cart",
    "purchase_ts": "purchase",
}


def normalized_channel() -> Column:
    """Return the ``channel`` column trimmed and case-normalized, or ``'unknown'`` if it is null or empty."""
    return unknown_if_null(folded("channel")).alias("channel")


def filter_in_app_events(events: DataFrame) -> DataFrame:
    """Return the in-app tracker events, excluding ad clicks because they happen outside the app."""
    return events.filter(F.col("event_type") != "ad_click")


def first_installs(events: DataFrame) -> DataFrame:
    """Return the ``install_ts`` and ``channel`` of each user's earliest install, breaking ties by lowest event id."""
    earliest_installs = (
        filter_user_events(events, "install")
        .groupBy("user_id")
        .agg(F.min(F.struct("ts", "event_id", "channel")).alias("first"))
    )
    return earliest_installs.select("user_id", "first.*").select(
        "user_id", F.col("ts").alias("install_ts"), normalized_channel()
    )


def count_installs(events: DataFrame, grain: Grain = "month") -> DataFrame:
    """Count first installs, reinstalls, anonymous installs and the cumulative installed base per period."""
    installs = events.filter(F.col("event_type") == "install").withColumn(
        grain, period_start("ts", grain)
    )
    has_user_id = F.col("user_id").isNotNull()
    install_count = F.col("installs")
    is_first_period = has_user_id & (
        F.col(grain) == F.min(grain).over(Window.partitionBy("user_id"))
    )
    return (
        count_distinct_ids(installs, {"installs": "event_id"}, ["user_id", grain])
        .withColumn("first", is_first_period.cast("int"))
        .groupBy(grain)
        .agg(
            F.sum("first").alias("first_installs"),
            total(F.when(has_user_id, install_count - F.col("first"))).alias(
                "reinstalls"
            ),
            total(F.when(~has_user_id, install_count)).alias("anonymous_installs"),
        )
        .withColumn(
            "installed_base", F.sum("first_installs").over(Window.orderBy(grain))
        )
    )


def cohort_conversion(
    events: DataFrame,
    as_of: date,
    anchor: str = "install",
    target: str = "purchase",
    within: timedelta = WEEK,
) -> DataFrame:
    """Compute the conversion rate to ``target`` per ``cohort_day``, the day of a user's earliest ``anchor`` event.

    The conversion window has length ``within`` and is inclusive at both ends. A cohort is ``fully_observed``
    once the window has elapsed for all of its users by ``as_of``.
    """
    observed_events = events.filter(in_time_range("ts", end=as_of))
    anchors = (
        filter_user_events(observed_events, anchor)
        .groupBy("user_id")
        .agg(F.min("ts").alias("anchor_ts"))
    )
    anchors = anchors.withColumn("cohort_day", day_of("anchor_ts"))
    conversion_counts = (
        join_facts_since_anchor(
            filter_user_events(observed_events, target).select("user_id", "ts"),
            anchors,
            "anchor_ts",
        )
        .filter(F.col("ts") <= F.col("anchor_ts") + F.lit(within))
        .groupBy("cohort_day")
        .agg(F.count_distinct("user_id").alias("converted"))
    )
    cohorts = complete(
        anchors.groupBy("cohort_day").agg(F.count("*").alias("users")),
        conversion_counts,
        ["converted"],
    )
    return cohorts.withColumns(
        {
            "conversion": safe_divide("converted", "users"),
            "fully_observed": F.col("cohort_day").cast("timestamp_ntz")
            + F.lit(DAY + within)
            <= timestamp_literal(as_of),
        }
    )


def rank_channels(
    events: DataFrame, costs: DataFrame | None = None, rank_by: str = "conversion"
) -> DataFrame:
    """Return acquired users, post-install purchase metrics and ``channel_rank`` for each channel.

    If ``costs`` is given, also return total cost, cost per user and ROI. Ties share a rank, and
    the rank is null when the ``rank_by`` metric is null.
    """
    installs = first_installs(events)
    channel_revenue = _purchases_since_install(events, installs).groupBy("channel")
    channel_revenue = channel_revenue.agg(
        F.count_distinct("user_id").alias("buyers"),
        F.sum("amount_cents").alias("revenue_cents"),
    )
    channels = (
        installs.groupBy("channel")
        .agg(F.count("*").alias("users"))
        .join(channel_revenue, "channel", "left")
    )
    metrics = {
        "conversion": safe_divide("buyers", "users"),
        "revenue_per_user": safe_divide("revenue_cents", "users"),
    }
    if costs is not None:
        channels = channels.join(
            _sum_channel_costs(costs).withColumnRenamed("cost_cents", "_cost"),
            "channel",
            "full",
        )
        cost = F.col("_cost")
        metrics |= {
            "cost_cents": cost,
            "cost_per_user": safe_divide(cost, "users"),
            "roi": safe_divide(F.col("revenue_cents") - cost, cost),
        }
    channels = channels.withColumns(
        {name: zero_if_null(name) for name in ("users", "buyers", "revenue_cents")}
    )
    return with_dense_rank(
        materialize(channels.withColumns(metrics).drop("_cost")),
        rank_by,
        "channel_rank",
    )


def payback_by_age(
    events: DataFrame, costs: DataFrame, last_day: date, grain: Grain = "month"
) -> DataFrame:
    """Return cumulative revenue and whether it covers the cohort's cost, per channel, ``cohort`` and ``age``."""
    installs = first_installs(events)
    purchases = _purchases_since_install(events, installs).select(
        "user_id", "ts", "amount_cents"
    )
    revenue = revenue_by_age(
        purchases,
        grain,
        last_day,
        installs.withColumnRenamed("install_ts", "ts"),
        ["channel"],
    )
    cohort_costs = _sum_channel_costs(
        costs.withColumn("cohort", period_start("cost_date", grain)), ["cohort"]
    )
    return revenue.join(cohort_costs, ["channel", "cohort"], "left").select(
        "channel",
        "cohort",
        "age",
        F.col("cohort_size").alias("users"),
        "cost_cents",
        "cumulative_cents",
        (F.col("cumulative_cents") >= F.col("cost_cents")).alias("paid_back"),
    )


def _purchases_since_install(events: DataFrame, installs: DataFrame) -> DataFrame:
    purchases = filter_user_events(events, "purchase").select(
        "event_id", "user_id", "ts", "amount_cents"
    )
    return (
        join_facts_since_anchor(purchases, installs, "install_ts")
        .drop("install_ts")
        .distinct()
    )


def _sum_channel_costs(costs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    deduplicated_costs = costs.select(
        "cost_id", normalized_channel(), *by, "cost_cents"
    ).distinct()
    return deduplicated_costs.groupBy("channel", *by).agg(
        F.sum("cost_cents").alias("cost_cents")
    )
