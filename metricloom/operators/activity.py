"""Core feed and messenger metric definitions, shared by reports, dashboards and alerts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions import ColumnOrName
from metricloom.functions.numbers import safe_divide
from metricloom.functions.periods import (
    GRAINS,
    Grain,
    day_of,
    period_start,
    period_starts,
)
from metricloom.operators.counting import RollUp, count_distinct_ids
from metricloom.operators.grids import dimension_structs
from metricloom.operators.ranking import top_items
from metricloom.operators.users import enrich_users

# Metric name -> (id column, SQL predicate). Each metric counts the distinct ids in the matching log rows.
COUNT_METRICS = {
    "users": ("user_id", "true"),
    "feed_users": ("user_id", "service = 'feed'"),
    "viewers": ("user_id", "action = 'view'"),
    "senders": ("user_id", "service = 'messenger'"),
    "receivers": ("receiver_id", "true"),
    "posts": ("post_id", "true"),
    "actions": ("event_id", "service = 'feed'"),
    "views": ("event_id", "action = 'view'"),
    "likes": ("event_id", "action = 'like'"),
    "messages": ("event_id", "service = 'messenger'"),
}
RATIO_METRICS = {
    "ctr": ("likes", "views"),
    "messages_per_sender": ("messages", "senders"),
}
FEED_METRICS = ("users", "views", "likes", "ctr", "posts")
CUBE_COUNTS = ("actions", "views", "likes", "messages")


def build_activity_log(
    feed: DataFrame | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """Union feed actions and messages into one activity log, attributing each message to its sender."""
    service_logs = []
    if feed is not None:
        null_receiver_id = (
            F.lit(None).cast(feed.schema["user_id"].dataType).alias("receiver_id")
        )
        service = F.lit("feed").alias("service")
        service_logs.append(
            feed.select(
                service,
                "event_id",
                "ts",
                "user_id",
                "action",
                "post_id",
                null_receiver_id,
            )
        )
    if messages is not None:
        service_logs.append(
            messages.select(
                F.lit("messenger").alias("service"),
                "event_id",
                "ts",
                F.col("sender_id").alias("user_id"),
                F.lit(None).cast("string").alias("action"),
                F.lit(None)
                .cast("bigint" if feed is None else feed.schema["post_id"].dataType)
                .alias("post_id"),
                "receiver_id",
            )
        )
    if not service_logs:
        raise ValueError("an activity log needs feed actions, messages or both")
    return reduce(DataFrame.unionByName, service_logs)


def aggregate_counts(
    log: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str],
    roll_up: RollUp | None = None,
    scattered_rows: int = 0,
) -> DataFrame:
    """Aggregate the distinct counts required by ``metrics`` per group. Duplicate rows are counted once.

    For high-cardinality groupings, set ``scattered_rows`` to the approximate row count of the log;
    see ``count_distinct_ids``.
    """
    id_columns = count_id_columns(metrics)
    ids_per_row = len({COUNT_METRICS[name][0] for name in id_columns})
    return count_distinct_ids(
        log, id_columns, by, roll_up, scattered_rows * ids_per_row
    )


def count_id_columns(metrics: Sequence[str]) -> dict[str, Column]:
    """Map each count required by ``metrics`` to its id expression, which is null for rows that do not match."""
    unknown_metrics = [
        name
        for name in metrics
        if name not in COUNT_METRICS and name not in RATIO_METRICS
    ]
    if unknown_metrics:
        raise ValueError(
            f"unknown metrics {unknown_metrics}; choose from {[*COUNT_METRICS, *RATIO_METRICS]}"
        )
    required_counts = {
        count_name: COUNT_METRICS[count_name]
        for name in metrics
        for count_name in RATIO_METRICS.get(name, (name,))
    }
    return {
        name: F.when(F.expr(condition), F.col(column))
        for name, (column, condition) in required_counts.items()
    }


def with_ratios(counts: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Select the grouping columns and ``metrics`` from the output of ``aggregate_counts``, computing any ratios."""
    group_columns = [name for name in counts.columns if name not in COUNT_METRICS]
    return counts.select(
        *group_columns,
        *(
            (
                safe_divide(*RATIO_METRICS[name]).alias(name)
                if name in RATIO_METRICS
                else name
            )
            for name in metrics
        ),
    )


def compute_metrics(
    log: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str],
    roll_up: RollUp | None = None,
    scattered_rows: int = 0,
) -> DataFrame:
    """Compute ``metrics`` for each group present in the activity log."""
    return with_ratios(
        aggregate_counts(log, metrics, by, roll_up, scattered_rows), metrics
    )


def daily_metrics(
    log: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics per ``day`` and group. Days are based on event time (``ts``), even for late-arriving rows."""
    return compute_metrics(log.withColumn("day", day_of("ts")), metrics, ["day", *by])


def period_metrics(
    log: DataFrame, metrics: Sequence[str], grains: Sequence[Grain] = GRAINS
) -> DataFrame:
    """Compute metrics per ``grain`` and ``period_start``, rolling daily bitmaps up to weeks and months."""
    period_rollup = RollUp(
        period_starts("day", grains), additive=_count_names_for_ids("event_id")
    )
    return compute_metrics(
        log.withColumn("day", day_of("ts")), metrics, ["day"], period_rollup
    )


def build_slice_rollup(period: str, dimensions: Mapping[str, ColumnOrName]) -> RollUp:
    """Build a rollup to ``period``, ``dimension`` and ``dimension_value``, treating each profile dimension separately.

    ``dimensions`` maps each output dimension name to its source column. Each user has one profile
    and therefore belongs to one group, so user counts are additive just like event counts.
    """
    slices = dimension_structs(dimensions, keep=[period])
    return RollUp(slices, additive=_count_names_for_ids("event_id", "user_id"))


def slice_metrics(
    log: DataFrame,
    users: DataFrame,
    metrics: Sequence[str] = FEED_METRICS,
    dimensions: Sequence[str] = ("gender", "age", "os"),
) -> DataFrame:
    """Compute daily metrics broken down by each profile dimension separately. Ages are bucketed into bands."""
    dimension_columns = {
        name: "age_band" if name == "age" else name for name in dimensions
    }
    enriched_log = enrich_users(
        log, users, list(dimension_columns.values())
    ).withColumn("day", day_of("ts"))
    return compute_metrics(
        enriched_log,
        metrics,
        ["day", *dimension_columns.values()],
        build_slice_rollup("day", dimension_columns),
        log.count(),
    )


def aggregate_user_periods(log: DataFrame, grain: Grain = "week") -> DataFrame:
    """Aggregate ``CUBE_COUNTS`` per user and active period. Anonymous rows are grouped under a null ``user_id``."""
    log_with_period = log.withColumn(grain, period_start("ts", grain))
    return aggregate_counts(
        log_with_period, CUBE_COUNTS, [grain, "user_id"], scattered_rows=log.count()
    )


def build_kpi_cube(
    activity: DataFrame,
    users: DataFrame,
    dimensions: Sequence[str],
    grain: Grain = "week",
) -> DataFrame:
    """Build a KPI cube over profile ``dimensions``, with all subtotals, from the output of ``aggregate_user_periods``.

    A rolled-up dimension is labeled ``'all'`` and sets its bit in ``total_level``, with the last dimension as
    the least significant bit. Each user has one profile and therefore belongs to one cell, so even distinct
    counts are additive and the cube can be built from pre-aggregated cells instead of the raw log.
    """
    metrics = ("users", "feed_users", "senders", "views", "likes", "ctr", "messages")
    has_user_id = F.col("user_id").isNotNull()
    base_counts = (
        enrich_users(activity, users, dimensions, skewed=False)
        .groupBy(grain, *dimensions)
        .agg(
            F.count("user_id").alias("users"),
            F.count_if(has_user_id & (F.col("actions") > 0)).alias("feed_users"),
            F.count_if(has_user_id & (F.col("messages") > 0)).alias("senders"),
            *(F.sum(name).alias(name) for name in ("views", "likes", "messages")),
        )
    )
    bitmasks = {
        name: 1 << position for position, name in enumerate(reversed(dimensions))
    }
    grouping_id = F.col("total_level")
    dimension_labels = [
        F.when(grouping_id.bitwiseAND(bitmasks[name]) == 0, F.col(name))
        .otherwise("all")
        .alias(name)
        for name in dimensions
    ]
    cube = (
        base_counts.withColumn(
            "total_level", F.explode(F.lit(list(range(1 << len(dimensions)))))
        )
        .groupBy(grain, grouping_id, *dimension_labels)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in base_counts.columns
                if name in COUNT_METRICS
            )
        )
    )
    return with_ratios(cube, metrics).withColumnRenamed("users", "active_users")


def user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return activity counts for each user and day on which they used the feed, or sent or received a message."""
    action = F.col("action")
    feed_events = feed.select(
        "event_id",
        "ts",
        "user_id",
        F.when(action.isin("view", "like"), action).alias("role"),
    )
    participants = messages.select(
        "event_id",
        "ts",
        F.col("sender_id").alias("sender"),
        F.col("receiver_id").alias("receiver"),
    )
    message_events = participants.unpivot(
        ["event_id", "ts"], ["sender", "receiver"], "role", "user_id"
    )
    user_events = (
        feed_events.unionByName(message_events)
        .filter(F.col("user_id").isNotNull())
        .withColumn("day", day_of("ts"))
    )
    role_by_metric = {
        "views": "view",
        "likes": "like",
        "messages_sent": "sender",
        "messages_received": "receiver",
    }
    id_columns = {
        name: F.when(F.col("role") == role, F.col("event_id"))
        for name, role in role_by_metric.items()
    }
    return count_distinct_ids(
        user_events,
        id_columns,
        ["user_id", "day"],
        scattered_ids=feed.count() + 2 * messages.count(),
    )


def most_viewed_posts(feed: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` posts by views for each day, with likes, reach and share of the day's views."""
    log = build_activity_log(feed.filter(F.col("post_id").isNotNull())).withColumn(
        "day", day_of("ts")
    )
    post_metrics = compute_metrics(
        log,
        ("views", "likes", "viewers"),
        ["day", "post_id"],
        scattered_rows=feed.count(),
    )
    return top_items(
        post_metrics.filter(F.col("views") > 0), "post_id", "views", k, ["day"]
    ).select(
        "day",
        F.col("rank").alias("post_rank"),
        "post_id",
        "views",
        "likes",
        F.col("viewers").alias("reach"),
        F.col("share").alias("view_share"),
    )


def _count_names_for_ids(*id_columns: str) -> list[str]:
    return [name for name, (column, _) in COUNT_METRICS.items() if column in id_columns]
