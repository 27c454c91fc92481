"""Hypothesis tests. They are two-sided, and differences are test minus control.

Two-sample tests take a boolean ``in_test``: true for the test group, false for the control group and
null for units excluded from the comparison. Undefined statistics are returned as null.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.distributions import (
    chi_square_p_value,
    f_p_value,
    normal_p_value,
    t_p_value,
)
from metricloom.functions.numbers import (
    zero_if_null,
    safe_divide,
    sample_variance,
    total,
)
from metricloom.operators.joins import spread_join
from metricloom.operators.ranking import make_monotonic, compute_value_ranks
from metricloom.runtime import materialize

ALPHA = 0.05
# Normal quantiles for a two-sided 95% interval and for 80% power.
Z_95 = 1.959964
Z_POWER = 0.841621

_ROUNDING_TOLERANCE = 1e-14


class _SampleStats(NamedTuple):
    n: Column
    mean: Column
    variance: Column


def in_test_flag(
    control_arms: Collection[str], test_arms: Collection[str], arm_col: str = "arm"
) -> Column:
    """Build the ``in_test`` column: true for ``test_arms``, false for ``control_arms`` and null otherwise."""
    return F.when(F.col(arm_col).isin(*test_arms), True).when(
        F.col(arm_col).isin(*control_arms), False
    )


def compare_means(
    units: DataFrame, in_test: Column, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_*``, ``mean_*`` and ``variance_*`` for control and test, and the ``diff`` in means, per ``by`` key."""

    def compute_stats(in_group: Column) -> _SampleStats:
        group_value = F.when(in_group, F.col(value_col))
        return _SampleStats(
            F.count(group_value), F.avg(group_value), sample_variance(group_value)
        )

    return _compare_groups(units, in_test, compute_stats, by)


def compare_ratios(
    units: DataFrame,
    in_test: Column,
    numerator_col: str,
    denominator_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Like ``compare_means``, but for a ratio of two sums, such as total likes over total views.

    A user's views are not independent trials, so the variance of the ratio is estimated from
    per-user totals with the delta method (Deng, Knoblich and Lu 2018).
    """

    def compute_stats(in_group: Column) -> _SampleStats:
        numerator = F.when(in_group, F.col(numerator_col))
        denominator = F.when(in_group, F.col(denominator_col))
        ratio = safe_divide(F.sum(numerator), F.sum(denominator))
        return _SampleStats(
            F.count(numerator),
            ratio,
            safe_divide(
                _residual_variance(numerator, ratio, denominator),
                F.pow(F.avg(denominator), 2),
            ),
        )

    return _compare_groups(
        units.dropna(subset=[numerator_col, denominator_col]),
        in_test,
        compute_stats,
        by,
    )


def compare_cuped_means(
    units: DataFrame,
    in_test: Column,
    value_col: str,
    covariate_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Like ``compare_means``, but adjusted for the pre-experiment covariate in ``covariate_col``.

    The treatment cannot affect the covariate, so the adjustment reduces variance without changing
    the effect being estimated (CUPED; Deng, Xu, Kohavi and Walker 2013).
    """
    slope = zero_if_null(
        safe_divide(
            F.covar_samp(value_col, covariate_col), sample_variance(covariate_col)
        )
    )

    def compute_stats(in_group: Column) -> _SampleStats:
        group_value = F.when(in_group, F.col(value_col))
        group_covariate = F.when(in_group, F.col(covariate_col))
        adjusted_mean = F.avg(group_value) - slope * (
            F.avg(group_covariate) - F.avg(covariate_col)
        )
        return _SampleStats(
            F.count(group_value),
            adjusted_mean,
            _residual_variance(group_value, slope, group_covariate),
        )

    return _compare_groups(
        units.filter(in_test.isNotNull()).dropna(subset=[value_col, covariate_col]),
        in_test,
        compute_stats,
        by,
    )


def with_t_test(means: DataFrame, pooled: Column | bool = False) -> DataFrame:
    """Add ``t_stat``, ``df`` and ``p_value`` to ``compare_means`` output: Student's t-test if ``pooled``, else Welch's.

    The results are null if either group has fewer than two units or both have zero variance.
    """
    n0, n1 = F.col("n_control"), F.col("n_test")
    variance0 = F.col("variance_control")
    variance1 = F.col("variance_test")
    se_sq0 = safe_divide(variance0, n0)
    se_sq1 = safe_divide(variance1, n1)
    welch_dof = safe_divide(
        F.pow(se_sq0 + se_sq1, 2),
        safe_divide(se_sq0 * se_sq0, n0 - 1) + safe_divide(se_sq1 * se_sq1, n1 - 1),
    )
    pooled_variance = safe_divide(
        (n0 - 1) * variance0 + (n1 - 1) * variance1, n0 + n1 - 2
    )

    pooled = F.lit(pooled)
    diff_variance = F.when(
        pooled, safe_divide(pooled_variance, n0) + safe_divide(pooled_variance, n1)
    ).otherwise(se_sq0 + se_sq1)
    dof = F.when(pooled, n0 + n1 - 2).otherwise(welch_dof)
    return (
        means.withColumn("t_stat", safe_divide("diff", F.sqrt(diff_variance)))
        .withColumn("df", F.when(variance0 + variance1 > 0, dof))
        .withColumn("p_value", t_p_value("t_stat", "df"))
        .drop("variance_control", "variance_test")
    )


def t_test(
    units: DataFrame,
    in_test: Column,
    value_col: str,
    by: Sequence[str] = (),
    pooled: bool = False,
) -> DataFrame:
    """Run a two-sample t-test on ``value_col`` per ``by`` key (Welch 1947, or Student's if ``pooled``)."""
    return with_t_test(compare_means(units, in_test, value_col, by), pooled)


def with_power_analysis(means: DataFrame, lift: float) -> DataFrame:
    """Add a power analysis at 5% significance and 80% power to ``compare_means`` output.

    Adds the minimum detectable effect at the current sample sizes, both absolute (``detectable_diff``) and relative
    to the control mean (``detectable_lift``), and the ``users_per_side`` required to detect a relative ``lift``.
    """
    variance0 = F.col("variance_control")
    variance1 = F.col("variance_test")
    baseline = F.abs("mean_control")
    mde = (Z_95 + Z_POWER) * F.sqrt(
        safe_divide(variance0, "n_control") + safe_divide(variance1, "n_test")
    )
    required_n = F.ceil(
        safe_divide(
            (Z_95 + Z_POWER) ** 2 * (variance0 + variance1), F.pow(lift * baseline, 2)
        )
    )
    power_cols = {
        "detectable_diff": mde,
        "detectable_lift": safe_divide(mde, baseline),
        "users_per_side": required_n,
    }
    return means.withColumns(power_cols).drop("variance_control", "variance_test")


def with_proportion_test(
    counts: DataFrame, control_cols: tuple[str, str], test_cols: tuple[str, str]
) -> DataFrame:
    """Run a two-proportion z-test on each row, given each group's ``(successes, trials)`` column names.

    Adds both rates, their ``diff``, the pooled ``z`` with its ``p_value``, and the unpooled 95% Wald
    interval ``ci_low`` to ``ci_high``.
    """
    (successes0, n0), (successes1, n1) = (
        map(F.col, cols) for cols in (control_cols, test_cols)
    )
    rate0 = safe_divide(successes0, n0)
    rate1 = safe_divide(successes1, n1)
    pooled_rate = safe_divide(successes0 + successes1, n0 + n1)

    def standard_error(p0: Column, p1: Column) -> Column:
        return F.nullif(
            F.sqrt(safe_divide(p0 * (1 - p0), n0) + safe_divide(p1 * (1 - p1), n1)),
            F.lit(0.0),
        )

    diff = rate1 - rate0
    margin = Z_95 * standard_error(rate0, rate1)
    return (
        counts.withColumns({"rate_control": rate0, "rate_test": rate1, "diff": diff})
        .withColumn("z", diff / standard_error(pooled_rate, pooled_rate))
        .withColumns(
            {
                "p_value": normal_p_value("z"),
                "ci_low": diff - margin,
                "ci_high": diff + margin,
            }
        )
    )


def mann_whitney(
    units: DataFrame, in_test: Column, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run the Mann-Whitney U test (1947) on exact ranks, with tie and continuity corrections.

    ``u_stat`` counts the pairs in which the test unit has the larger value, plus half the tied pairs.
    """
    ranks = compute_value_ranks(
        units.filter(in_test.isNotNull()), value_col, by, control=~in_test
    )
    tie_count = F.col("rows").cast("double")
    control_count = F.col("control")
    sums = ranks.groupBy(*by).agg(
        total(control_count).alias("n_control"),
        total(F.col("rows") - control_count).alias("n_test"),
        total(
            (tie_count - control_count) * (F.col("control_below") + control_count / 2)
        ).alias("u_stat"),
        # Equivalent to (n**3 - sum(tie_count**3)) / 3, but avoids catastrophic cancellation.
        F.sum(
            tie_count * F.col("rows_below") * (F.col("rows_below") + tie_count)
        ).alias("spread"),
    )
    n = (F.col("n_control") + F.col("n_test")).cast("double")
    num_pairs = F.col("n_control").cast("double") * F.col("n_test")
    centered_u = F.col("u_stat") - num_pairs / 2
    corrected_u = F.when(
        F.abs(centered_u) > 0.5, centered_u - F.signum(centered_u) / 2
    ).otherwise(0.0)
    z = safe_divide(
        corrected_u, F.sqrt(safe_divide(num_pairs * F.col("spread"), 4 * n * (n - 1)))
    )
    return (
        sums.withColumn("z", z)
        .withColumn("p_value", normal_p_value("z"))
        .drop("spread")
    )


def independence_test(
    observations: DataFrame,
    arm_col: str,
    level_col: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Run Pearson's chi-square test of independence, returning ``n``, ``chi_square``, ``df`` and ``p_value``.

    Both columns must be non-null. ``arm_col`` should have low cardinality; ``level_col`` has no limit. Empty cells
    need not be materialized, because the statistic equals ``n * (sum(cell**2 / (row * column)) - 1)``.
    """
    cells = observations.groupBy(*by, arm_col, level_col).agg(
        (F.sum(weight) if weight else F.count("*")).alias("cell")
    )
    level_window = Window.partitionBy(*by, level_col)
    arm_totals = (
        cells.withColumns(
            {
                "in_level": F.sum("cell").over(level_window),
                "first_arm": F.min(arm_col).over(level_window),
            }
        )
        .groupBy(*by, arm_col)
        .agg(
            F.sum("cell").alias("in_arm"),
            F.sum(F.pow("cell", 2) / F.col("in_level")).alias("weighted"),
            F.count_if(F.col(arm_col) == F.col("first_arm")).alias("levels"),
        )
    )
    dof = (F.count("*") - 1) * (F.sum("levels") - 1)
    phi_squared = F.sum(F.col("weighted") / F.col("in_arm")) - 1
    statistic = F.when(
        phi_squared > _ROUNDING_TOLERANCE, F.sum("in_arm") * phi_squared
    ).otherwise(0.0)
    return (
        arm_totals.groupBy(*by)
        .agg(
            total("in_arm").alias("n"),
            F.when(dof > 0, statistic).alias("chi_square"),
            zero_if_null(dof).alias("df"),
        )
        .withColumn("p_value", chi_square_p_value("chi_square", "df"))
    )


def one_way_anova(
    observations: DataFrame, level_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Test whether the mean of ``value_col`` differs between levels, and report the proportion of variance explained.

    Grouping sets compute the per-level and overall aggregates together, so the data is scanned once
    regardless of the number of levels.
    """
    non_null_df = observations.dropna(subset=[level_col, value_col])
    group_stats = non_null_df.groupingSets(
        [[*by, level_col], list(by)], *by, level_col
    ).agg(
        F.count("*").alias("n"),
        zero_if_null((F.count("*") - 1) * sample_variance(value_col)).alias("squares"),
    )
    is_level = F.col(level_col).isNotNull()
    sums = group_stats.groupBy(*by).agg(
        total(F.when(is_level, F.col("n"))).alias("n"),
        F.count(level_col).alias("levels"),
        F.sum(F.when(is_level, F.col("squares"))).alias("within"),
        F.sum(F.when(~is_level, F.col("squares"))).alias("overall"),
    )
    between_dof = F.col("levels") - 1
    residual_dof = F.col("n") - F.col("levels")
    ss_between = F.when(
        between_dof > 0, F.greatest(F.col("overall") - F.col("within"), F.lit(0.0))
    ).otherwise(0.0)
    return sums.withColumn(
        "f_stat",
        safe_divide(
            safe_divide(ss_between, between_dof), safe_divide("within", residual_dof)
        ),
    ).select(
        *by,
        "n",
        "levels",
        "f_stat",
        f_p_value("f_stat", between_dof, residual_dof).alias("p_value"),
        safe_divide(ss_between, "overall").alias("eta_squared"),
    )


def adjust_p_values(tests: DataFrame) -> DataFrame:
    """Apply multiple testing corrections to a family of any size. Tests with a null ``p_value`` are not counted.

    Adds ``p_holm`` (Holm 1979), which controls the family-wise error rate, and ``p_bh``
    (Benjamini and Hochberg 1995), which controls the false discovery rate.
    """
    tests = materialize(tests)
    p_value = F.col("p_value")
    num_smaller = F.col("rows_below")
    num_tests = F.col("rows_total")
    scaled = compute_value_ranks(tests, "p_value").withColumns(
        {
            "p_holm": F.least(p_value * (num_tests - num_smaller), F.lit(1.0)),
            "p_bh": p_value * (num_tests / (num_smaller + F.col("rows"))),
        }
    )
    adjusted = make_monotonic(
        scaled, "p_value", raised="p_holm", lowered="p_bh"
    ).select("p_value", "p_holm", "p_bh")
    return spread_join(tests, adjusted, ["p_value"], "left").select(
        *tests.columns, "p_holm", "p_bh"
    )


def _compare_groups(
    units: DataFrame,
    in_test: Column,
    compute_stats: Callable[[Column], _SampleStats],
    by: Sequence[str],
) -> DataFrame:
    group_stats = {
        "control": compute_stats(~F.col("_in_test")),
        "test": compute_stats(F.col("_in_test")),
    }
    aggs = (
        getattr(group_stats[group], name).alias(f"{name}_{group}")
        for name in _SampleStats._fields
        for group in group_stats
    )
    comparisons = units.withColumn("_in_test", in_test).groupBy(*by).agg(*aggs)
    return comparisons.withColumn("diff", F.col("mean_test") - F.col("mean_control"))


def _residual_variance(value: Column, slope: Column, covariate: Column) -> Column:
    """Build an aggregate for the sample variance of ``value - slope * covariate``; ``slope`` is itself an aggregate."""
    variance_sum = sample_variance(value) + slope * slope * sample_variance(covariate)
    variance = variance_sum - 2 * slope * F.covar_samp(value, covariate)
    return F.when(
        (variance_sum == 0) | (variance <= _ROUNDING_TOLERANCE * variance_sum), 0.0
    ).otherwise(variance)
