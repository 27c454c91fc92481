"""Traffic splitting: arm assignment and randomization checks on logged assignments."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from metricloom.functions.distributions import chi_square_p_value
from metricloom.functions.hashing import split_hash
from metricloom.functions.numbers import zero_if_null, safe_divide
from metricloom.operators.significance import ALPHA, independence_test
from metricloom.runtime import repartition_for_parallelism, get_parallelism

SAMPLE_RATIO_ALPHA = 0.001

_MAX_INLINED_EXPERIMENTS = 1000


def assign_arms(users: DataFrame, arms: DataFrame) -> DataFrame:
    """Assign each user a deterministic ``bucket`` and ``arm`` in every planned experiment.

    The bucket is the hash of ``'<experiment>:<user_id>'`` modulo the experiment's total weight. Each arm
    with a positive weight gets that many consecutive buckets, ordered by arm name. A user's arm
    therefore depends only on their id and the plan.
    """
    arm_window = Window.partitionBy("experiment").orderBy("arm")
    plan = (
        arms.filter(F.col("weight") > 0)
        .withColumn("end", F.sum("weight").over(arm_window))
        .groupBy("experiment")
        .agg(
            F.max("end").alias("buckets"),
            F.collect_list(F.struct("arm", "weight", "end")).alias("arms"),
        )
    )
    bucket = F.col("bucket")
    return (
        _cross_join_experiments(
            repartition_for_parallelism(users.select("user_id"), "user_id"), plan
        )
        .withColumn("bucket", F.pmod(split_hash("experiment", "user_id"), "buckets"))
        .select("experiment", "user_id", bucket, F.inline("arms"))
        .filter((bucket < F.col("end")) & (bucket >= F.col("end") - F.col("weight")))
        .select("experiment", "user_id", "bucket", "arm")
    )


def first_assignments(
    assignments: DataFrame, experiment: str | None = None
) -> DataFrame:
    """Return the earliest assignment per user and experiment, breaking ties by the smallest arm."""
    if experiment is not None:
        assignments = assignments.filter(F.col("experiment") == experiment)
    return (
        assignments.filter(
            F.col("user_id").isNotNull() & F.col("experiment").isNotNull()
        )
        .groupBy("experiment", "user_id")
        .agg(F.min(F.struct("assigned_ts", "arm")).alias("first"))
        .select("experiment", "user_id", "first.arm", "first.assigned_ts")
    )


def check_sample_ratio(units: DataFrame, arms: DataFrame) -> DataFrame:
    """Test each experiment for sample ratio mismatch, returning one row per planned arm, including empty arms.

    Users in arms outside the plan are counted as ``unplanned_users`` and excluded from the test. The
    test result is null for experiments with a single arm or no users.
    """
    window = Window.partitionBy("experiment")
    users = F.col("users")
    expected = F.col("expected")
    is_planned = F.col("weight").isNotNull()
    arm_sizes = (
        units.groupBy("experiment", "arm")
        .count()
        .join(arms.filter(F.col("weight") > 0), ["experiment", "arm"], "full")
        .withColumn("users", zero_if_null("count"))
        .withColumn(
            "unplanned_users",
            zero_if_null(F.sum(F.when(~is_planned, users)).over(window)),
        )
        .filter(is_planned)
        .withColumn(
            "expected",
            F.sum(users).over(window)
            * safe_divide("weight", F.sum("weight").over(window)),
        )
        .withColumn("degrees", F.count("*").over(window) - 1)
    )
    statistic = F.sum(safe_divide(F.pow(users - expected, 2), expected)).over(window)
    return (
        arm_sizes.withColumn("chi_square", F.when(F.col("degrees") > 0, statistic))
        .withColumn("p_value", chi_square_p_value("chi_square", "degrees"))
        .withColumn("passed", F.col("p_value") >= SAMPLE_RATIO_ALPHA)
        .select(
            "experiment",
            "arm",
            "users",
            "expected",
            "unplanned_users",
            "chi_square",
            "p_value",
            "passed",
        )
    )


def check_balance(units: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Test covariate balance across arms for each experiment and ``attribute`` column of ``units``."""
    levels = units.unpivot(
        ["experiment", "arm"], list(attributes), "attribute", "level"
    )
    tests = independence_test(levels, "arm", "level", ["experiment", "attribute"])
    return tests.withColumnRenamed("n", "users").withColumn(
        "balanced", F.col("p_value") >= ALPHA
    )


def check_independence(units: DataFrame) -> DataFrame:
    """Test whether arm assignments are independent for each pair of experiments that share users.

    Users are pre-aggregated by their combination of arms, which has one entry per experiment, so only
    the distinct combinations are exploded into pairs of experiments.
    """
    combinations = (
        units.groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("experiment", "arm"))).alias("arms"))
        .groupBy("arms")
        .count()
    )
    remaining_arms = F.slice("arms", F.col("position") + 2, F.size("arms"))
    pairs = (
        combinations.select(
            "arms", "count", F.posexplode("arms").alias("position", "a")
        )
        .select("count", "a", F.explode(remaining_arms).alias("b"))
        .selectExpr(
            "count",
            "a.experiment AS experiment_a",
            "b.experiment AS experiment_b",
            "a.arm AS arm_a",
            "b.arm AS arm_b",
        )
    )
    tests = independence_test(
        pairs, "arm_a", "arm_b", ["experiment_a", "experiment_b"], weight="count"
    )
    return tests.withColumnRenamed("n", "shared_users")


def _cross_join_experiments(users: DataFrame, plan: DataFrame) -> DataFrame:
    """Cross join users with experiments, inlining a small plan as a literal and using a salted join otherwise."""
    experiments = plan.take(_MAX_INLINED_EXPERIMENTS + 1)
    if len(experiments) <= _MAX_INLINED_EXPERIMENTS:
        plan_json = json.dumps(
            [experiment.asDict(recursive=True) for experiment in experiments]
        )
        return users.select(
            "*", F.inline(F.from_json(F.lit(plan_json), ArrayType(plan.schema)))
        )
    num_blocks = get_parallelism(users.sparkSession)
    users = users.withColumn("_block", F.pmod(F.hash("user_id"), F.lit(num_blocks)))
    plan = plan.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    return users.join(plan, "_block").drop("_block")
