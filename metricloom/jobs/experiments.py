"""Jobs that validate traffic splitting with A/A tests, and evaluate and monitor experiments."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.periods import DAY, DateOrDatetime
from metricloom.operators.newton import fit_logistic
from metricloom.operators.outcomes import (
    feed_outcomes,
    evaluate_experiment,
    with_feed_outcomes,
    with_revenue,
)
from metricloom.operators.profiling import histogram
from metricloom.operators.resampling import (
    check_false_positive_rate,
    run_subsample_tests,
)
from metricloom.operators.scorecards import scorecard
from metricloom.operators.sequential import (
    daily_cumulative_moments,
    lift_bounds,
    planned_arms,
)
from metricloom.operators.significance import ALPHA, in_test_flag
from metricloom.operators.splits import check_sample_ratio, first_assignments
from metricloom.runtime import create_literal_df, materialize
from metricloom.sources.schemas import validate_table_schema, get_table_schema
from metricloom.sources.tables import publish

_P_VALUE_BINS = 20


def validate_splitters(
    assignments: DataFrame,
    feed: DataFrame,
    end: DateOrDatetime,
    output: str,
    replicates: int = 200,
    arms: Sequence[str] = ("a1", "a2"),
) -> DataFrame:
    """Run A/A tests on per-user CTR to check for a biased split in each experiment with the two given ``arms``.

    Writes ``aa_replicates``, ``aa_p_value_histogram`` (uniform for an unbiased split) and ``aa_verdicts``.
    """
    first_arm, second_arm = arms
    units = first_assignments(validate_table_schema(assignments, "assignments")).filter(
        F.col("arm").isin(*arms)
    )
    viewers = materialize(
        feed_outcomes(units, validate_table_schema(feed, "feed_actions"), end).filter(
            F.col("views") > 0
        )
    )
    tests = run_subsample_tests(
        viewers,
        in_test_flag([first_arm], [second_arm]),
        "ctr",
        ["experiment"],
        replicates,
    )
    tests = publish(tests, output, "aa_replicates")

    bins = histogram(tests, "p_value", 0, 1, _P_VALUE_BINS, ["experiment"])
    publish(
        bins.filter(F.col("bin").between(1, _P_VALUE_BINS)),
        output,
        "aa_p_value_histogram",
    )
    sample_sizes = viewers.groupBy("experiment").agg(F.count("*").alias("units"))
    return publish(
        sample_sizes.join(
            check_false_positive_rate(tests, ["experiment"]), "experiment"
        ),
        output,
        "aa_verdicts",
    )


def evaluate_price_experiment(
    assignments: DataFrame,
    payments: DataFrame,
    experiment: str,
    end: DateOrDatetime,
    output: str,
    product: str = "premium",
    test_arm: str = "test",
    control_arms: Sequence[str] = ("control_1", "control_2"),
    weights: Mapping[str, int] | None = None,
) -> DataFrame:
    """Evaluate a price change by comparing revenue per user from ``product`` against each control arm.

    ``weights`` gives the planned traffic allocation per arm and defaults to an equal split.
    Writes ``user_revenue``, ``arm_sizes`` (with the sample ratio mismatch check) and ``verdicts``.
    """
    outcomes = publish(
        _product_outcomes(assignments, payments, experiment, product, end),
        output,
        "user_revenue",
    )

    plan_rows = (
        (experiment, *arm_weight)
        for arm_weight in (
            weights or dict.fromkeys((*control_arms, test_arm), 1)
        ).items()
    )
    plan = create_literal_df(
        assignments.sparkSession, plan_rows, get_table_schema("experiment_arms")
    )
    sample_ratio_p = (
        publish(check_sample_ratio(outcomes, plan), output, "arm_sizes").first().p_value
    )

    verdicts = evaluate_experiment(
        outcomes, "revenue_cents", control_arms, test_arm, sample_ratio_p
    )
    verdicts = verdicts.withColumnsRenamed(
        {"mean_control": "arpu_control", "mean_test": "arpu_test"}
    )
    return publish(verdicts.drop("diff", "df"), output, "verdicts")


def evaluate_all_experiments(
    arms: DataFrame,
    assignments: DataFrame,
    payments: DataFrame,
    feed: DataFrame,
    end: DateOrDatetime,
    output: str,
) -> DataFrame:
    """Evaluate every planned arm on revenue and likes per user.

    Writes ``planned_arm_sizes``, which checks arm sizes against their weights, then the verdicts to ``scorecard``.
    """
    arms = validate_table_schema(arms, "experiment_arms")
    assignments = validate_table_schema(assignments, "assignments")
    payments = validate_table_schema(payments, "payments")
    feed = validate_table_schema(feed, "feed_actions")
    units = materialize(first_assignments(assignments))
    arm_sizes = publish(check_sample_ratio(units, arms), output, "planned_arm_sizes")
    likes = with_feed_outcomes(units, feed.filter(F.col("action") == "like"), end).drop(
        "arm", "assigned_ts"
    )
    outcomes = with_revenue(units, payments, end).withColumnRenamed(
        "revenue_cents", "revenue"
    )
    verdicts = scorecard(
        outcomes.join(likes, ["experiment", "user_id"]), arm_sizes, ["revenue", "likes"]
    )
    return publish(verdicts, output, "scorecard")


def monitor_experiments(
    arms: DataFrame,
    assignments: DataFrame,
    payments: DataFrame,
    feed: DataFrame,
    end: date,
    output: str,
    alpha: float = ALPHA,
) -> DataFrame:
    """Write ``lift_bounds``: sequential bounds on each planned arm's revenue and likes lift, per day before ``end``.

    Each row uses only data up to its own day, so only late-arriving data can change it. An arm can be stopped on its
    ``stop_day``: for an arm with no true effect, the probability of ever getting one is at most ``alpha``.
    """
    plan = planned_arms(validate_table_schema(arms, "experiment_arms"))
    units = first_assignments(validate_table_schema(assignments, "assignments"))
    units = materialize(units.join(plan, ["experiment", "arm"], "left_semi"))
    revenue = validate_table_schema(payments, "payments").selectExpr(
        "'revenue'", "payment_id", "user_id", "ts", "amount_cents"
    )
    likes = validate_table_schema(feed, "feed_actions").filter("action = 'like'")
    facts = revenue.union(likes.selectExpr("'likes'", "event_id", "user_id", "ts", "1"))
    facts = facts.toDF("metric", "id", "user_id", "ts", "amount")
    moments = materialize(
        daily_cumulative_moments(plan, units, facts, ["revenue", "likes"], end - DAY)
    )
    return publish(lift_bounds(moments, alpha), output, "lift_bounds")


def fit_conversion_model(
    assignments: DataFrame,
    payments: DataFrame,
    users: DataFrame,
    experiment: str,
    end: DateOrDatetime,
    output: str,
    product: str = "premium",
    test_arm: str = "test",
) -> DataFrame:
    """Fit a logistic regression of buying ``product`` on arm, gender, OS, age and the arm-by-age interaction.

    Users with an incomplete profile are excluded. Writes ``conversion_model``, which also reports whether
    the fit ``converged``.
    """
    in_test = (F.col("arm") == test_arm).cast("int")
    features = {
        "test": in_test,
        "male": (F.col("gender") == "male").cast("int"),
        "ios": (F.col("os") == "iOS").cast("int"),
        "age": F.col("age"),
        "test_age": in_test * F.col("age"),
    }
    profiles = validate_table_schema(users, "app_users").dropna(
        subset=["gender", "os", "age"]
    )
    outcomes = _product_outcomes(assignments, payments, experiment, product, end).join(
        profiles, "user_id"
    )
    return publish(
        fit_logistic(outcomes.withColumns(features), "paid", list(features)),
        output,
        "conversion_model",
    )


def _product_outcomes(
    assignments: DataFrame,
    payments: DataFrame,
    experiment: str,
    product: str,
    end: DateOrDatetime,
) -> DataFrame:
    units = first_assignments(
        validate_table_schema(assignments, "assignments"), experiment
    )
    return with_revenue(
        units,
        validate_table_schema(payments, "payments").filter(F.col("product") == product),
        end,
    )
