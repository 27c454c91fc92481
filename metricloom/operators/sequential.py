"""Sequential testing: always-valid confidence intervals for an arm's lift.

Peeking at a fixed-horizon test inflates its false positive rate. A mixture sequential probability ratio test (mSPRT)
keeps the probability of ever rejecting the true lift below alpha (Robbins 1970; Johari et al. 2017). The lifts
that it does not reject form a confidence interval, derived as in Fieller's theorem.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.numbers import safe_divide, total
from metricloom.functions.periods import DAY, day_of, in_time_range
from metricloom.operators.grids import complete
from metricloom.operators.significance import ALPHA
from metricloom.operators.users import join_facts_since_anchor

_ARM_KEYS = ["experiment", "arm"]
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def planned_arms(arms: DataFrame) -> DataFrame:
    """Return the arms with a positive weight, flagging the first by name in each experiment as ``control``."""
    control_arm = F.min("arm").over(Window.partitionBy("experiment"))
    return arms.filter("weight > 0").select(
        *_ARM_KEYS, (F.col("arm") == control_arm).alias("control")
    )


def daily_cumulative_moments(
    plan: DataFrame,
    units: DataFrame,
    facts: DataFrame,
    metrics: list[str],
    last_day: date,
) -> DataFrame:
    """Compute cumulative user count ``n``, mean and variance per planned arm, metric and day since experiment start.

    ``facts`` has a ``metric``, a deduplication key ``id``, a ``user_id``, a ``ts`` and an integer ``amount``. A
    user's value is the sum of their amounts from assignment to the end of the day. Each active day contributes a
    delta to that sum and to its square, which avoids generating user rows for inactive days.
    """
    user_facts = join_facts_since_anchor(
        facts.filter(in_time_range("ts", end=last_day + DAY)), units, "assigned_ts"
    )
    user_facts = user_facts.select(
        *_ARM_KEYS, "user_id", "metric", day_of("ts").alias("day"), "id", "amount"
    ).distinct()
    daily_sums = user_facts.groupBy(*_ARM_KEYS, "user_id", "metric", "day").agg(
        F.sum(F.col("amount").cast(_EXACT_DECIMAL_TYPE)).alias("sum")
    )
    running_sum = F.sum("sum").over(
        Window.partitionBy(*_ARM_KEYS, "user_id", "metric").orderBy("day")
    )
    delta = F.col("sum")
    daily_deltas = daily_sums.withColumn(
        "squares", delta * (2 * running_sum - delta)
    ).groupBy(*_ARM_KEYS, "metric", "day")
    daily_deltas = daily_deltas.agg(
        *(total(name).alias(name) for name in ("sum", "squares"))
    )
    daily_assignments = units.groupBy(
        *_ARM_KEYS, day_of("assigned_ts").alias("day")
    ).agg(F.count("*").alias("n"))

    start_days = (
        daily_assignments.groupBy("experiment")
        .agg(F.min("day").alias("day"))
        .filter(F.col("day") <= last_day)
    )
    grid = plan.join(start_days, "experiment").withColumn(
        "day", F.explode(F.sequence("day", F.lit(last_day)))
    )
    grid = complete(grid, daily_assignments, ["n"]).withColumn(
        "metric", F.explode(F.lit(metrics))
    )
    cumulative_window = Window.partitionBy(*_ARM_KEYS, "metric").orderBy("day")
    sums = complete(grid, daily_deltas, ["sum", "squares"])
    sums = sums.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("n", "sum", "squares")}
    )
    # Exact integer arithmetic gives constant values a variance of exactly 0. Fall back to doubles only on overflow.
    variance_numerator = F.coalesce(
        F.expr("double(try_multiply(n, squares) - try_multiply(sum, sum))"),
        F.expr("greatest(n * double(squares) - pow(sum, 2), 0)"),
    )
    variance = safe_divide(variance_numerator, F.expr("double(n) * (n - 1)")).alias(
        "variance"
    )
    return sums.select(
        *_ARM_KEYS,
        "control",
        "metric",
        "day",
        "n",
        safe_divide("sum", "n").alias("mean"),
        variance,
    )


def lift_bounds(
    moments: DataFrame, alpha: float = ALPHA, tuned_for: int = 1000
) -> DataFrame:
    """Compute each arm's ``lift`` over control, its confidence bounds, and the first day zero lift was rejected.

    ``moments`` is the output of ``daily_cumulative_moments``. The bounds are null while either group has fewer than
    two users, both have zero variance, or the control mean is indistinguishable from 0. ``tuned_for`` is the prior's
    effective sample size in users: a larger value gives wider bounds early and narrower bounds later.
    """
    if not 0 < alpha < 1:
        raise ValueError("the error rate must lie between 0 and 1")
    join_keys = ["experiment", "metric", "day"]
    controls = moments.filter("control").selectExpr(
        *join_keys, "n AS n_control", "mean AS c", "variance AS control_variance"
    )
    comparisons = (
        moments.filter("NOT control")
        .withColumnsRenamed({"n": "n_arm", "mean": "a"})
        .join(controls, join_keys)
    )
    arm_mean = F.col("a")
    control_mean = F.col("c")
    n = F.col("n_arm") + F.col("n_control")
    variance = F.greatest("variance", "control_variance")
    boundary = variance * (1 + tuned_for / n) * F.ln((1 + n / tuned_for) / alpha**2)
    comparisons = comparisons.withColumn(
        "reach", F.when((F.least("n_arm", "n_control") > 1) & (variance > 0), boundary)
    )

    arm_margin_sq = safe_divide("reach", "n_arm")
    control_margin_sq = safe_divide("reach", "n_control")
    denominator = F.when(
        control_mean * control_mean > control_margin_sq,
        control_mean * control_mean - control_margin_sq,
    )
    sqrt_discriminant = F.sqrt(
        arm_mean * arm_mean * control_margin_sq + denominator * arm_margin_sq
    )
    rejects_zero = (arm_mean - control_mean) * (
        arm_mean - control_mean
    ) > arm_margin_sq + control_margin_sq
    cumulative_window = Window.partitionBy(*_ARM_KEYS, "metric").orderBy("day")

    def compute_bound(sign: int) -> Column:
        return (arm_mean * control_mean + sign * sqrt_discriminant) / denominator - 1

    return comparisons.select(
        *_ARM_KEYS,
        "metric",
        "day",
        "n_control",
        "n_arm",
        (safe_divide(arm_mean, control_mean) - 1).alias("lift"),
        compute_bound(-1).alias("lift_low"),
        compute_bound(1).alias("lift_high"),
        F.min(F.when(rejects_zero, F.col("day")))
        .over(cumulative_window)
        .alias("stop_day"),
    )
