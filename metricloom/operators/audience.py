"""Audience metrics: active users, trailing-window audiences, service overlap and growth accounting.

Logs are deduplicated to one row per user and period before being partitioned by user. This bounds
each user's partition by the number of periods and avoids skew from high-volume users.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.numbers import safe_divide, total
from metricloom.functions.periods import (
    DAY,
    GRAINS,
    Grain,
    day_of,
    in_time_range,
    period_start,
    periods_between,
)
from metricloom.operators.activity import daily_metrics, period_metrics
from metricloom.operators.grids import complete
from metricloom.operators.users import enrich_users
from metricloom.runtime import materialize

# 2**14 registers take at most 16 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def count_active_users(
    events: DataFrame, grains: Sequence[Grain] = GRAINS
) -> DataFrame:
    """Compute exact DAU, WAU and MAU as distinct ``users`` per ``grain`` and ``period_start``."""
    return period_metrics(
        events.filter(F.col("user_id").isNotNull()), ["users"], grains
    )


def trailing_audience(
    events: DataFrame, first_day: date, last_day: date, spans: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute ``dau``, exact distinct users per trailing window, and stickiness (DAU / window users) for each day.

    Each active day starts an interval that ends at the user's next active day, so no user is counted twice.
    Counting intervals by start day and length gives at most ``days * max(spans)`` rows, and only that
    aggregate is exploded across the windows.
    """
    max_span = max(spans)
    events_in_range = events.filter(
        in_time_range("ts", first_day - timedelta(days=max_span - 1), last_day + DAY)
    )
    next_active_day = F.lead("period").over(
        Window.partitionBy("user_id").orderBy("period")
    )
    interval_days = F.least(F.datediff(next_active_day, "period"), F.lit(max_span))
    interval_counts = (
        _distinct_user_periods(events_in_range, "day")
        .select("period", interval_days.alias("days"))
        .groupBy("period", "days")
        .count()
    )

    span_by_column = {"dau": 1} | {f"users_{span}d": span for span in spans}
    audience = (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add("period", "age").alias("day"))
        .agg(
            *(
                total(F.when(F.col("age") < span, F.col("count"))).alias(name)
                for name, span in span_by_column.items()
            )
        )
    )
    offsets = events.sparkSession.range(
        0, (last_day - first_day).days + 1, numPartitions=1
    )
    date_spine = offsets.select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day")
    )
    stickiness = {
        f"stickiness_{span}d": safe_divide("dau", f"users_{span}d") for span in spans
    }
    return complete(date_spine, audience, list(span_by_column)).withColumns(stickiness)


def daily_audience(
    log: DataFrame, first_days: DataFrame, users: DataFrame, attribute: str
) -> DataFrame:
    """Compute daily audience and engagement per profile ``attribute`` value with activity, plus an ``'all'`` total.

    Among ``active_users``, ``new_users`` have that ``day`` in ``first_days`` and ``retained_users`` were active
    the previous day. ``users_7d`` also covers the previous six days, which ``log`` must include.
    """

    def count_by_day_and_attribute(df: DataFrame, *extra_keys: Column) -> DataFrame:
        return (
            enrich_users(df, users, [attribute], skewed=False)
            .groupBy("day", attribute, *extra_keys)
            .count()
        )

    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    active_days = _distinct_user_periods(log, "day").withColumnRenamed("period", "day")
    active_days = active_days.withColumn("away", F.datediff(next_active_day, "day"))
    # Each active day starts an interval that ends at the user's next active day, capped at 7 days.
    interval_counts = materialize(
        count_by_day_and_attribute(active_days, F.least("away", F.lit(7)).alias("days"))
    )
    metric_dfs = (
        daily_metrics(
            enrich_users(log, users, [attribute]),
            ("views", "likes", "messages"),
            [attribute],
        ),
        count_by_day_and_attribute(first_days).withColumnRenamed("count", "new_users"),
        interval_counts.selectExpr("day", attribute, "count AS active_users"),
        interval_counts.filter("days = 1").selectExpr(
            "day + 1 AS day", attribute, "count AS retained_users"
        ),
        interval_counts.selectExpr(
            "explode(sequence(day, day + days - 1)) AS day",
            attribute,
            "count AS users_7d",
        ),
    )
    audience_columns = ("active_users", "new_users", "retained_users", "users_7d")
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .withColumn(attribute, F.explode(F.array(attribute, F.lit("all"))))
        .groupBy("day", attribute)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*audience_columns, "views", "likes", "messages")
            )
        )
        .fillna(0, audience_columns)
        .dropna(subset="views")
        .select(
            "day",
            attribute,
            *audience_columns,
            "views",
            "likes",
            safe_divide("likes", "views").alias("ctr"),
            "messages",
        )
    )


def count_service_overlap(
    log: DataFrame, grains: Sequence[Grain] = ("day", "week")
) -> DataFrame:
    """Count the users of only the feed, only the messenger, both services and either service per period."""
    counts = period_metrics(
        log.filter(F.col("user_id").isNotNull()),
        ("users", "feed_users", "senders"),
        grains,
    )
    total_users = F.col("users")
    feed_users = F.col("feed_users")
    messenger_users = F.col("senders")
    return counts.select(
        "grain",
        "period_start",
        (total_users - messenger_users).alias("feed_only"),
        (total_users - feed_users).alias("messenger_only"),
        (feed_users + messenger_users - total_users).alias("both_services"),
        total_users.alias("either_service"),
    )


def compute_growth_accounting(events: DataFrame, grain: Grain = "week") -> DataFrame:
    """Split each period's ``active`` users into new, retained and returned, and count churned users as ``gone``.

    Churn is relative to the previous period. An inactive period that directly follows an active one
    also gets a row, unless it falls after the last activity in the log.
    """
    previous_period = F.lag("period").over(
        Window.partitionBy("user_id").orderBy("period")
    )
    gap = F.col("gap")
    period_counts = (
        _distinct_user_periods(events, grain)
        .select("period", previous_period.alias("previous"))
        .select("period", periods_between("previous", "period", grain).alias("gap"))
        .groupBy("period")
        .agg(
            F.count("*").alias("active"),
            F.count_if(gap.isNull()).alias("new_users"),
            F.count_if(gap == 1).alias("retained"),
            F.count_if(gap > 1).alias("returned"),
        )
    )
    next_period = (F.col("period") + F.expr(f"INTERVAL 1 {grain}")).cast("date")
    is_current_period = F.col(grain) == F.col("period")
    growth = (
        period_counts.withColumn(grain, F.explode(F.array("period", next_period)))
        .groupBy(grain)
        .agg(
            *(
                total(F.when(is_current_period, F.col(name))).alias(name)
                for name in period_counts.columns[1:]
            ),
            F.sum(
                F.when(is_current_period, -F.col("retained")).otherwise(F.col("active"))
            ).alias("gone"),
        )
    )
    return (
        growth.withColumn("_next", F.lead(grain).over(Window.orderBy(grain)))
        .dropna(subset="_next")
        .drop("_next")
    )


def build_daily_sketches(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the active users per ``day`` and group."""
    user_events = events.filter(F.col("user_id").isNotNull())
    return user_events.groupBy(day_of("ts").alias("day"), *by).agg(
        F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sketch")
    )


def estimate_audience(
    sketches: DataFrame, by: Sequence[str] = (), spans: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate ``dau`` and distinct users per trailing window using only the output of ``build_daily_sketches``."""
    age = F.col("age")
    span_by_column = {"dau": 1} | {f"users_{span}d": span for span in sorted(spans)}
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < span, F.col("sketch"))))
        for span in span_by_column.values()
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("day"), *by)
        # Keep estimates monotonic: a longer window contains the shorter ones, so its estimate must not be lower.
        .agg(
            *(
                F.array_max(F.array(*estimates[: index + 1])).alias(name)
                for index, name in enumerate(span_by_column)
            )
        )
        .filter(F.col("dau") > 0)
    )


def _distinct_user_periods(events: DataFrame, grain: Grain) -> DataFrame:
    return (
        events.filter(F.col("user_id").isNotNull())
        .select("user_id", period_start("ts", grain).alias("period"))
        .distinct()
    )
