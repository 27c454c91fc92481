"""Scorecards that evaluate all planned experiments at once, with any number of arms and any arm weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.numbers import sample_variance
from metricloom.operators.outcomes import verdict_from_p_value
from metricloom.operators.series import to_long
from metricloom.operators.significance import with_t_test


def scorecard(
    outcomes: DataFrame, arm_sizes: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Test each arm against its experiment's ``control_arm`` (the first arm by name) on each of ``metrics``.

    ``outcomes`` has one row per experiment and user, and ``arm_sizes`` is its ``check_sample_ratio`` result. Each
    experiment's tests form one family, so each ``verdict`` is based on the Holm-adjusted ``p_holm``.
    """
    keys = ["experiment", "arm", "metric"]
    moments = to_long(outcomes.select("experiment", "arm", *metrics), metrics).groupBy(
        *keys
    )
    moments = moments.agg(
        F.avg("value").alias("mean_test"),
        sample_variance("value").alias("variance_test"),
    )
    planned_arms = arm_sizes.selectExpr(
        "experiment",
        "arm",
        "users AS n_test",
        "expected AS expected_n",
        "p_value AS srm_p",
    )
    arm_stats = planned_arms.withColumn("metric", F.explode(F.lit(list(metrics)))).join(
        moments, keys, "left"
    )

    arm_window = Window.partitionBy("experiment", "metric").orderBy("arm")
    control_cols = {
        f"{stat}_control": F.first(f"{stat}_test").over(arm_window)
        for stat in ("n", "mean", "variance")
    }
    comparisons = arm_stats.withColumns(
        {"control_arm": F.first("arm").over(arm_window), **control_cols}
    ).filter("arm != control_arm")
    tests = with_t_test(
        comparisons.withColumn("diff", F.col("mean_test") - F.col("mean_control"))
    )

    family_window = Window.partitionBy("experiment")
    p_value = F.col("p_value")
    scaled = tests.withColumn(
        "p_holm", p_value * F.count(p_value).over(family_window.orderBy(p_value.desc()))
    )
    p_holm = F.when(
        p_value.isNotNull(),
        F.least(F.max("p_holm").over(family_window.orderBy(p_value)), F.lit(1.0)),
    )
    return scaled.withColumn("p_holm", p_holm).select(
        *keys,
        "control_arm",
        "n_control",
        F.col("n_test").alias("n_arm"),
        "expected_n",
        "diff",
        "p_value",
        "p_holm",
        "srm_p",
        verdict_from_p_value("p_holm").alias("verdict"),
    )
