"""Post-assignment outcome metrics and significance tests for experiments.

``units`` is the output of ``first_assignments``: one row per experiment and user. Only facts at or
after a unit's ``assigned_ts`` are counted, and units without any are kept and zero-filled.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.numbers import safe_divide, total
from metricloom.functions.periods import DAY, DateOrDatetime, day_of, in_time_range
from metricloom.operators.counting import count_distinct_ids
from metricloom.operators.grids import complete, dimension_structs, fill_gaps
from metricloom.operators.joins import spread_join
from metricloom.operators.significance import (
    ALPHA,
    adjust_p_values,
    t_test,
    with_proportion_test,
)
from metricloom.operators.splits import SAMPLE_RATIO_ALPHA
from metricloom.operators.users import join_facts_since_anchor
from metricloom.runtime import create_literal_df
from metricloom.sources.files import filter_by_period
from metricloom.sources.schemas import DATE_PARTITION_COLUMNS

_UNIT_KEYS = ["experiment", "user_id"]


def feed_outcomes(
    units: DataFrame, feed: DataFrame, end: DateOrDatetime | None = None
) -> DataFrame:
    """Compute ``views``, ``likes`` and ``ctr`` before ``end`` for units with at least one view or like."""
    actions = _select_views_and_likes(units, feed, end, "event_id")
    id_exprs = {
        "views": F.when(~F.col("liked"), F.col("event_id")),
        "likes": F.when(F.col("liked"), F.col("event_id")),
    }
    counts = count_distinct_ids(
        _actions_since_assignment(actions, units),
        id_exprs,
        [*_UNIT_KEYS, "arm"],
        scattered_ids=actions.count(),
    )
    return counts.withColumn("ctr", safe_divide("likes", "views"))


def with_feed_outcomes(
    units: DataFrame, feed: DataFrame, end: DateOrDatetime | None = None
) -> DataFrame:
    """Add ``feed_outcomes`` to all units."""
    return complete(
        units, feed_outcomes(units, feed, end).drop("arm"), ["views", "likes"]
    )


def with_revenue(
    units: DataFrame, payments: DataFrame, end: DateOrDatetime | None = None
) -> DataFrame:
    """Add ``revenue_cents`` before ``end``, net of refunds, and whether the user ``paid`` a positive amount."""
    revenue = _payments_since_assignment(units, payments, end).groupBy(*_UNIT_KEYS)
    revenue = revenue.agg(
        F.sum("amount_cents").alias("revenue_cents"),
        (F.max("amount_cents") > 0).alias("paid"),
    )
    return complete(units, revenue, ["revenue_cents"]).fillna({"paid": False})


def with_event_counts(units: DataFrame, events: DataFrame) -> DataFrame:
    """Add each user's distinct event counts before (``events_before``) and since (``events_since``) assignment."""
    user_events = events.filter(F.col("user_id").isNotNull()).select(
        "user_id", "ts", "event_id"
    )
    is_post_assignment = F.col("ts") >= F.col("assigned_ts")
    event_id = F.col("event_id")
    id_exprs = {
        "events_before": F.when(~is_post_assignment, event_id),
        "events_since": F.when(is_post_assignment, event_id),
    }
    unit_events = spread_join(user_events, units, ["user_id"], bounded=True)
    return complete(
        units,
        count_distinct_ids(
            unit_events, id_exprs, _UNIT_KEYS, scattered_ids=user_events.count()
        ),
        list(id_exprs),
    )


def revenue_metrics(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate the output of ``with_revenue`` into users, payers, revenue, conversion, ARPU and ARPPU."""
    totals = outcomes.groupBy(*group_cols).agg(
        F.count("*").alias("users"),
        F.count_if("paid").alias("payers"),
        F.sum("revenue_cents").alias("revenue_cents"),
    )
    return with_revenue_ratios(totals)


def with_revenue_ratios(totals: DataFrame) -> DataFrame:
    """Add ``conversion``, ``arpu`` and ``arppu`` to totals of ``users``, ``payers`` and ``revenue_cents``."""
    return totals.withColumns(
        {
            "conversion": safe_divide("payers", "users"),
            "arpu": safe_divide("revenue_cents", "users"),
            "arppu": safe_divide("revenue_cents", "payers"),
        }
    )


def compare_conversion_rates(
    outcomes: DataFrame, arm_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compare payer conversion rates for each ``(control_arm, test_arm)`` pair of one experiment."""
    arm_metrics = revenue_metrics(outcomes, ["arm"])
    comparisons = create_literal_df(
        outcomes.sparkSession, arm_pairs, "control_arm string, test_arm string"
    )
    pair_metrics = comparisons.withColumn(
        "arm", F.explode(F.array("control_arm", "test_arm"))
    ).join(arm_metrics, "arm", "left")
    counts = pair_metrics.groupBy("control_arm", "test_arm").agg(
        *(
            total(F.when(F.col("arm") == F.col(f"{group}_arm"), F.col(metric))).alias(
                f"{metric}_{group}"
            )
            for metric in ("users", "payers")
            for group in ("control", "test")
        )
    )
    return with_proportion_test(
        counts, ("payers_control", "users_control"), ("payers_test", "users_test")
    )


def segment_effects(
    outcomes: DataFrame, in_test: Column, value_col: str, dimensions: Mapping[str, str]
) -> DataFrame:
    """Estimate the effect on ``value_col`` in each ``segment`` of each dimension, corrected for multiple testing.

    ``dimensions`` maps each reported dimension name to the column of ``outcomes`` that holds the segment.
    """
    segments = F.inline(dimension_structs(dimensions))
    segment_outcomes = outcomes.filter(in_test.isNotNull()).select(
        value_col, in_test.alias("in_test"), segments
    )
    tests = t_test(
        segment_outcomes, F.col("in_test"), value_col, ["dimension", "dimension_value"]
    )
    effects = tests.withColumnRenamed("dimension_value", "segment").withColumn(
        "lift", safe_divide("diff", "mean_control")
    )
    return adjust_p_values(effects)


def post_effects(
    units: DataFrame,
    feed: DataFrame,
    in_test: Column,
    end: DateOrDatetime,
    min_viewers: int = 5,
) -> DataFrame:
    """Test, for each post, whether one experiment changed the share of viewers who liked it.

    The multiple-testing correction covers posts with at least ``min_viewers`` in both control and test
    and a pooled like rate strictly between 0 and 1.
    """
    compared_units = units.filter(in_test.isNotNull())
    actions = _select_views_and_likes(
        compared_units, feed.filter(F.col("post_id").isNotNull()), end, "post_id"
    )
    viewers = (
        _actions_since_assignment(actions, compared_units)
        .groupBy("post_id", "user_id", in_test.alias("in_test"))
        .agg(
            F.bool_or(~F.col("liked")).alias("viewed"),
            F.bool_or("liked").alias("liked"),
        )
        .filter("viewed")
    )
    is_test, liked = F.col("in_test"), F.col("liked")
    post_counts = viewers.groupBy("post_id").agg(
        F.count_if(~is_test).alias("viewers_control"),
        F.count_if(~is_test & liked).alias("likers_control"),
        F.count_if(is_test).alias("viewers_test"),
        F.count_if(is_test & liked).alias("likers_test"),
    )
    eligible_posts = post_counts.filter(
        F.least("viewers_control", "viewers_test") >= min_viewers
    )
    tests = with_proportion_test(
        eligible_posts,
        ("likers_control", "viewers_control"),
        ("likers_test", "viewers_test"),
    )
    return adjust_p_values(
        tests.filter(F.col("z").isNotNull()).select(*post_counts.columns, "p_value")
    )


def daily_cumulative_metrics(
    units: DataFrame, payments: DataFrame, last_day: date
) -> DataFrame:
    """Compute cumulative users, payers and revenue per arm and day, from the experiment's start to ``last_day``."""
    arm_keys = ["experiment", "arm"]
    day = F.col("day")
    amount = F.col("amount_cents")
    user_days = _payments_since_assignment(units, payments, last_day + DAY).groupBy(
        *arm_keys, "user_id", day_of("ts").alias("day")
    )
    user_days = user_days.agg(
        F.sum(amount).alias("revenue_cents"), (F.max(amount) > 0).alias("paid")
    )
    first_paid_day = F.min(F.when(F.col("paid"), day)).over(
        Window.partitionBy(*_UNIT_KEYS)
    )
    payment_deltas = user_days.select(
        *arm_keys,
        day,
        (day == first_paid_day).cast("int").alias("payers"),
        "revenue_cents",
    )
    # Users assigned after the last day are not counted, but are kept so that their arm still appears in the output.
    assigned_day = day_of("assigned_ts")
    user_deltas = units.select(
        *arm_keys,
        F.least(assigned_day, F.lit(last_day)).alias("day"),
        (assigned_day <= last_day).cast("int").alias("users"),
    )

    metric_cols = ("users", "payers", "revenue_cents")
    daily_deltas = (
        user_deltas.unionByName(payment_deltas, allowMissingColumns=True)
        .groupBy(*arm_keys, day)
        .agg(*(total(name).alias(name) for name in metric_cols))
        .withColumn(
            "first_day",
            F.min(F.when(F.col("users") > 0, day)).over(
                Window.partitionBy("experiment")
            ),
        )
        .dropna(subset="first_day")
    )
    cumulative_window = Window.partitionBy(*arm_keys).orderBy(day)
    return (
        fill_gaps(
            daily_deltas,
            [*arm_keys, "first_day"],
            "day",
            F.col("first_day"),
            F.lit(last_day),
            F.expr("INTERVAL 1 DAY"),
        )
        .select(
            *arm_keys,
            day,
            *(F.sum(name).over(cumulative_window).alias(name) for name in metric_cols),
        )
        .withColumn("arpu", safe_divide("revenue_cents", "users"))
    )


def renewal_curves(
    units: DataFrame, payments: DataFrame, end: date, cycle_days: int = 30
) -> DataFrame:
    """Compute the ``subscribers`` due, the number ``charged`` and the renewal rate per arm and billing ``cycle``.

    Cycle 0 is a user's first charge since assignment, and each charge belongs to the cycle with the
    nearest due date. A later cycle counts for a user only if it is complete before ``end``, so
    recent subscribers are not counted as churned.
    """
    charges = _payments_since_assignment(
        units, payments.filter(F.col("amount_cents") > 0), end
    )
    subscribers = charges.groupBy(*_UNIT_KEYS, "arm").agg(
        F.collect_set(day_of("ts")).alias("days")
    )

    def to_billing_cycle(day: Column) -> Column:
        return F.floor(F.datediff(day, "first_day") / cycle_days + 0.5)

    observed_cycles = F.sequence(
        F.lit(0), F.greatest(to_billing_cycle(F.lit(end)) - 1, F.lit(0))
    )
    return (
        subscribers.withColumn("first_day", F.array_min("days"))
        .withColumn("paid_cycles", F.transform("days", to_billing_cycle))
        .withColumn("cycle", F.explode(observed_cycles))
        .groupBy("experiment", "arm", "cycle")
        .agg(
            F.count("*").alias("subscribers"),
            F.count_if(F.array_contains("paid_cycles", F.col("cycle"))).alias(
                "charged"
            ),
        )
        .withColumn("renewal_rate", safe_divide("charged", "subscribers"))
    )


def trial_conversion(
    units: DataFrame, payments: DataFrame, end: DateOrDatetime, product: str = "premium"
) -> DataFrame:
    """Compute trial-to-paid conversion to ``product`` per arm, with ``users``, ``trials`` and ``converted`` counts."""
    is_trial = F.col("product") == "trial"
    ts = F.col("ts")
    is_charge = (F.col("product") == product) & (F.col("amount_cents") > 0)
    trials_and_charges = payments.filter(
        in_time_range(ts, end=end) & (is_trial | is_charge)
    )
    histories = join_facts_since_anchor(
        trials_and_charges.select("user_id", "ts", "product"), units, "assigned_ts"
    ).groupBy(*_UNIT_KEYS)
    histories = histories.agg(
        F.min(F.when(is_trial, ts)).alias("tried"),
        F.max(F.when(~is_trial, ts)).alias("charged"),
    )
    arm_counts = (
        complete(units, histories)
        .groupBy("experiment", "arm")
        .agg(
            F.count("*").alias("users"),
            F.count("tried").alias("trials"),
            F.count_if(F.col("charged") >= F.col("tried")).alias("converted"),
        )
    )
    return arm_counts.withColumn("conversion", safe_divide("converted", "trials"))


def evaluate_experiment(
    outcomes: DataFrame,
    value_col: str,
    control_arms: Sequence[str],
    test_arm: str,
    sample_ratio_p: float | None,
) -> DataFrame:
    """Run Welch's t-test of the test arm against each ``control_arm`` and add a ``verdict``.

    The verdict is ``invalid`` if there is a sample ratio mismatch. Otherwise a significant increase in
    ``value_col`` is a ``success``, a significant decrease a ``failure``, and anything else ``inconclusive``.
    """
    in_test = F.col("arm") == test_arm
    comparison_arms = F.when(in_test, F.lit(list(control_arms))).otherwise(
        F.array("arm")
    )
    tests = t_test(
        outcomes.withColumn("control_arm", F.explode(comparison_arms)),
        in_test,
        value_col,
        ["control_arm"],
    )
    controls = create_literal_df(
        outcomes.sparkSession, zip(control_arms), "control_arm string"
    )
    return (
        complete(controls, tests, ["n_control", "n_test"])
        .withColumn("srm_p", F.lit(sample_ratio_p).cast("double"))
        .withColumn("verdict", verdict_from_p_value("p_value"))
    )


def verdict_from_p_value(p_value_col: str) -> Column:
    """Derive a test's verdict from ``p_value_col``, ``diff`` and the sample ratio mismatch p-value ``srm_p``."""
    return (
        F.when(F.col("srm_p") < SAMPLE_RATIO_ALPHA, "invalid")
        .when(
            F.col(p_value_col) < ALPHA,
            F.when(F.col("diff") > 0, "success").otherwise("failure"),
        )
        .otherwise("inconclusive")
    )


def _select_views_and_likes(
    units: DataFrame, feed: DataFrame, end: DateOrDatetime | None, id_col: str
) -> DataFrame:
    action = F.col("action")
    # The earliest assignment is only useful for partition pruning, so skip it unless the feed is partitioned by date.
    start = (
        units.agg(F.min("assigned_ts")).first()[0]
        if DATE_PARTITION_COLUMNS["ts"] in feed.columns
        else None
    )
    actions = filter_by_period(feed, start, end).filter(action.isin("view", "like"))
    return actions.select("user_id", "ts", id_col, (action == "like").alias("liked"))


def _actions_since_assignment(actions: DataFrame, units: DataFrame) -> DataFrame:
    return join_facts_since_anchor(
        actions, units.select(*_UNIT_KEYS, "arm", "assigned_ts"), "assigned_ts"
    )


def _payments_since_assignment(
    units: DataFrame, payments: DataFrame, end: DateOrDatetime | None
) -> DataFrame:
    period_payments = payments.filter(in_time_range("ts", end=end)).select(
        "payment_id", "user_id", "ts", "amount_cents"
    )
    return (
        join_facts_since_anchor(
            period_payments,
            units.select(*_UNIT_KEYS, "arm", "assigned_ts"),
            "assigned_ts",
        )
        .drop("assigned_ts")
        .distinct()
    )
