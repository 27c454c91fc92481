"""Daily, weekly or monthly cohort analysis for any table with ``user_id`` and ``ts`` columns.

A user's cohort is the period of their first event, or of their row in ``anchors`` if given. ``anchors`` has
one ``user_id`` and ``ts`` per member (for example, installs), plus any ``by`` columns that segment the cohorts.
Each cohort has one row for every ``age``, in whole periods, that it reaches by ``last_day``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.numbers import safe_divide, total
from metricloom.functions.periods import Grain, period_start, periods_between
from metricloom.operators.grids import fill_gaps


def retention_by_age(
    events: DataFrame,
    grain: Grain,
    last_day: date,
    anchors: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return cohort size, users ``active`` in that exact period, and retention rate per ``cohort`` and ``age``."""
    return _select_retention(
        _build_cohort_cells(
            _aggregate_user_activity(events, F.lit(0), grain, anchors, by),
            grain,
            last_day,
            by,
        ),
        by,
    )


def retention_from_histories(
    users: DataFrame, periods_col: str, grain: Grain, last_day: date
) -> DataFrame:
    """Compute ``retention_by_age`` from one row per user, with an array of distinct active periods in ``periods_col``.

    The cohort is derived from each row, which avoids a shuffle by user.
    """
    activity = users.select(
        F.array_min(periods_col).alias("cohort"), F.explode(periods_col).alias("period")
    )
    activity = activity.withColumns(
        {"joins": F.col("period") == F.col("cohort"), "amount": F.lit(0)}
    )
    return _select_retention(_build_cohort_cells(activity, grain, last_day, ()), ())


def revenue_by_age(
    orders: DataFrame,
    grain: Grain,
    last_day: date,
    anchors: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum ``amount_cents`` per ``cohort`` and ``age``, with cumulative revenue in total and per user."""
    cumulative_window = Window.partitionBy("cohort", *by).orderBy("age")
    return (
        _build_cohort_cells(
            _aggregate_user_activity(orders, F.col("amount_cents"), grain, anchors, by),
            grain,
            last_day,
            by,
        )
        .select(
            "cohort", *by, "age", "cohort_size", F.col("amount").alias("revenue_cents")
        )
        .withColumn("cumulative_cents", F.sum("revenue_cents").over(cumulative_window))
        .withColumn(
            "cumulative_per_user", safe_divide("cumulative_cents", "cohort_size")
        )
    )


def cohort_matrix(
    cohorts: DataFrame,
    value_col: str,
    max_age: int,
    prefix: str = "age",
    by: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one row per cohort and one ``<prefix>_<age>`` column per age for a heat map. Future ages are null."""
    age_cols = (
        F.max(F.when(F.col("age") == age, F.col(value_col))).alias(f"{prefix}_{age}")
        for age in range(max_age + 1)
    )
    return cohorts.groupBy("cohort", *by, "cohort_size").agg(*age_cols)


def _select_retention(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    retention = safe_divide("active", "cohort_size").alias("retention")
    return cells.select("cohort", *by, "age", "cohort_size", "active", retention)


def _aggregate_user_activity(
    events: DataFrame,
    amount: Column,
    grain: Grain,
    anchors: DataFrame | None,
    by: Sequence[str],
) -> DataFrame:
    """Aggregate events by user and period before assigning cohorts, so rows per user are bounded by the period count."""
    period = period_start("ts", grain)
    user_events = events.filter(F.col("user_id").isNotNull())
    if anchors is None:
        activity = user_events.groupBy("user_id", *by, period.alias("period")).agg(
            F.sum(amount).alias("amount")
        )
        activity = activity.withColumn(
            "cohort", F.min("period").over(Window.partitionBy("user_id", *by))
        )
        activity = activity.withColumn("joins", F.col("period") == F.col("cohort"))
    else:
        members = anchors.filter(F.col("user_id").isNotNull()).select(
            "user_id", *by, period.alias("cohort")
        )
        activity = user_events.groupBy("user_id", period.alias("period")).agg(
            F.sum(amount).alias("amount")
        )
        activity = activity.join(members, "user_id")
        activity = activity.unionByName(
            members.withColumn("joins", F.lit(True)), allowMissingColumns=True
        )
    return activity


def _build_cohort_cells(
    activity: DataFrame, grain: Grain, last_day: date, by: Sequence[str]
) -> DataFrame:
    cohort_keys = ["cohort", *by]
    age = periods_between("cohort", F.coalesce("period", "cohort"), grain)
    last_age = periods_between("cohort", F.lit(last_day), grain)
    cells = (
        activity.groupBy(*cohort_keys, age.alias("age"))
        .agg(
            F.count_if("joins").alias("joined"),
            F.count("period").alias("active"),
            total("amount").alias("amount"),
        )
        .filter(F.col("age").between(0, last_age))
    )
    first_age = F.lit(0).cast("bigint")
    age_step = F.lit(1).cast("bigint")
    filled_df = fill_gaps(cells, cohort_keys, "age", first_age, last_age, age_step)
    return filled_df.withColumn(
        "cohort_size", F.sum("joined").over(Window.partitionBy(*cohort_keys))
    )
