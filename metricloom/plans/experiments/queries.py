"""Traffic splitting, A/A testing and experiment analysis queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.jobs.experiments import (
    evaluate_all_experiments,
    evaluate_price_experiment,
    fit_conversion_model,
    validate_splitters,
    monitor_experiments,
)
from metricloom.operators.activity import build_activity_log, compute_metrics
from metricloom.operators.grids import complete
from metricloom.operators.outcomes import (
    compare_conversion_rates,
    daily_cumulative_metrics,
    feed_outcomes,
    post_effects,
    renewal_curves,
    revenue_metrics,
    segment_effects,
    trial_conversion,
    with_event_counts,
    with_feed_outcomes,
    with_revenue,
)
from metricloom.operators.resampling import bootstrap_difference, run_aa_tests
from metricloom.operators.series import to_long
from metricloom.operators.significance import (
    compare_cuped_means,
    compare_means,
    compare_ratios,
    mann_whitney,
    in_test_flag,
    with_power_analysis,
    with_t_test,
)
from metricloom.operators.splits import (
    assign_arms,
    check_balance,
    check_independence,
    check_sample_ratio,
    first_assignments,
)
from metricloom.operators.users import enrich_users
from metricloom.plans.dates import AS_OF, LAST_DAY
from metricloom.runtime import materialize, new_workspace_path
from metricloom.sources.files import filter_by_period, read_table, read_tables

PRICE_EXPERIMENT = "premium_price"
FEED_EXPERIMENT = "feed_ranker"


def assign_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each user to an arm of every planned experiment, in proportion to arm weights."""
    return assign_arms(*read_tables(spark, data_dir, "app_users", "experiment_arms"))


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each experiment for sample ratio mismatch (SRM), including arms with no users."""
    assignments, arms = read_tables(spark, data_dir, "assignments", "experiment_arms")
    return check_sample_ratio(first_assignments(assignments), arms)


def arm_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each experiment's arms for covariate balance on gender, OS, region and acquisition channel."""
    assignments, users = read_tables(spark, data_dir, "assignments", "app_users")
    attributes = ("gender", "os", "region", "channel")
    return check_balance(
        enrich_users(first_assignments(assignments), users, attributes, skewed=False),
        attributes,
    )


def experiment_independence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether arm assignments are independent across experiments that share users."""
    return check_independence(
        first_assignments(read_table(spark, data_dir, "assignments"))
    )


def aa_split_validation(
    spark: SparkSession, data_dir: str, end: date = AS_OF, replicates: int = 200
) -> DataFrame:
    """Validate each splitter by running repeated A/A tests on subsamples of its two assigned groups."""
    assignments, feed = read_tables(spark, data_dir, "assignments", "feed_actions")
    return validate_splitters(
        assignments, feed, end, new_workspace_path(spark, "aa-tests"), replicates
    )


def aa_resplit_replicates(
    spark: SparkSession, data_dir: str, replicates: int = 200
) -> DataFrame:
    """Check hash and test calibration by repeatedly re-splitting feed viewers and running an A/A test on CTR."""
    feed = read_table(spark, data_dir, "feed_actions").filter(
        F.col("user_id").isNotNull()
    )
    viewers = compute_metrics(
        build_activity_log(feed), ["ctr"], ["user_id"], scattered_rows=feed.count()
    ).dropna(subset="ctr")
    return run_aa_tests(viewers, "ctr", replicates).select(
        "replicate",
        *(
            F.col(f"{stat}_{arm}").alias(f"{stat}_{arm_index}")
            for stat in ("n", "mean")
            for arm_index, arm in enumerate(("control", "test"))
        ),
        "t_stat",
        "df",
        "p_value",
        "significant",
    )


def experiment_unit_metrics(
    spark: SparkSession, data_dir: str, end: date = AS_OF
) -> DataFrame:
    """Compute post-assignment metrics per experiment and user, including inactive users."""
    assignments, feed, payments = read_tables(
        spark, data_dir, "assignments", "feed_actions", "payments"
    )
    units = materialize(first_assignments(assignments))
    arm_counts = assignments.groupBy("experiment", "user_id").agg(
        F.count_distinct("arm").alias("arms_seen")
    )
    revenue = with_revenue(units, payments, end).drop("arm", "assigned_ts")
    return complete(
        complete(with_feed_outcomes(units, feed, end), arm_counts), revenue
    ).select(
        *units.columns, "arms_seen", "views", "likes", "ctr", "revenue_cents", "paid"
    )


def ctr_t_test(spark: SparkSession, data_dir: str, end: date = AS_OF) -> DataFrame:
    """Compare mean per-user CTR between the feed experiment's arms using Welch's and Student's t-tests."""
    means = compare_means(
        _load_feed_viewer_outcomes(spark, data_dir, end),
        in_test_flag(["control"], ["test"]),
        "ctr",
    )
    means_by_method = means.select(
        F.explode(F.lit(["welch", "student"])).alias("method"), "*"
    )
    return with_t_test(means_by_method, pooled=F.col("method") == "student")


def ctr_mann_whitney(
    spark: SparkSession, data_dir: str, end: date = AS_OF
) -> DataFrame:
    """Compare per-user CTR between the feed experiment's arms using a Mann-Whitney U test with exact ranks."""
    return mann_whitney(
        _load_feed_viewer_outcomes(spark, data_dir, end),
        in_test_flag(["control"], ["test"]),
        "ctr",
    )


def ctr_ratio_test(spark: SparkSession, data_dir: str, end: date = AS_OF) -> DataFrame:
    """Test the feed experiment's overall CTR (total likes / total views), treating users as independent units."""
    assignments, feed = read_tables(spark, data_dir, "assignments", "feed_actions")
    units = with_feed_outcomes(
        first_assignments(assignments, FEED_EXPERIMENT), feed, end
    )
    return with_t_test(
        compare_ratios(units, in_test_flag(["control"], ["test"]), "likes", "views")
    )


def likes_adjusted_test(
    spark: SparkSession, data_dir: str, end: date = AS_OF
) -> DataFrame:
    """Compare likes per user in the feed experiment, using CUPED on pre-assignment likes to reduce variance."""
    assignments, feed = read_tables(spark, data_dir, "assignments", "feed_actions")
    likes = filter_by_period(feed, end=end).filter(F.col("action") == "like")
    units = with_event_counts(first_assignments(assignments, FEED_EXPERIMENT), likes)
    return with_t_test(
        compare_cuped_means(
            units, in_test_flag(["control"], ["test"]), "events_since", "events_before"
        )
    )


def post_effects_adjusted(
    spark: SparkSession, data_dir: str, end: date = AS_OF
) -> DataFrame:
    """Test the feed experiment's effect on each post's like rate, with multiple testing correction."""
    assignments, feed = read_tables(spark, data_dir, "assignments", "feed_actions")
    return post_effects(
        first_assignments(assignments, FEED_EXPERIMENT),
        feed,
        in_test_flag(["control"], ["test"]),
        end,
    )


def premium_price_experiment(
    spark: SparkSession, data_dir: str, end: date = AS_OF
) -> DataFrame:
    """Evaluate the premium price experiment end to end from assignments and payments, and return a verdict."""
    assignments, payments = read_tables(spark, data_dir, "assignments", "payments")
    return evaluate_price_experiment(
        assignments,
        payments,
        PRICE_EXPERIMENT,
        end,
        new_workspace_path(spark, "price-experiment"),
    )


def experiment_scorecard(
    spark: SparkSession, data_dir: str, end: date = AS_OF
) -> DataFrame:
    """Check sample ratios, then return a verdict on revenue and likes for each arm of every planned experiment."""
    tables = read_tables(
        spark, data_dir, "experiment_arms", "assignments", "payments", "feed_actions"
    )
    return evaluate_all_experiments(
        *tables, end, new_workspace_path(spark, "scorecard")
    )


def sequential_experiment_bounds(
    spark: SparkSession, data_dir: str, end: date = AS_OF
) -> DataFrame:
    """Compute daily confidence bounds on each arm's lift in revenue and likes, valid under early stopping."""
    tables = read_tables(
        spark, data_dir, "experiment_arms", "assignments", "payments", "feed_actions"
    )
    return monitor_experiments(*tables, end, new_workspace_path(spark, "lift-bounds"))


def trial_to_premium_conversion(
    spark: SparkSession, data_dir: str, end: date = AS_OF
) -> DataFrame:
    """Compute the conversion rate from free trial to paid premium for each arm of the price experiment."""
    assignments, payments = read_tables(spark, data_dir, "assignments", "payments")
    return trial_conversion(
        first_assignments(assignments, PRICE_EXPERIMENT), payments, end
    ).drop("experiment")


def subscription_metrics(
    spark: SparkSession, data_dir: str, end: date = AS_OF
) -> DataFrame:
    """Compute conversion, revenue, ARPU and ARPPU per price experiment arm, for premium and for all products."""
    assignments, payments = read_tables(spark, data_dir, "assignments", "payments")
    units = materialize(first_assignments(assignments, PRICE_EXPERIMENT))
    premium_revenue = with_revenue(
        units, _filter_premium_payments(payments), end
    ).withColumn("scope", F.lit("premium"))
    total_revenue = with_revenue(units, payments, end).withColumn("scope", F.lit("all"))
    return revenue_metrics(premium_revenue.unionByName(total_revenue), ["arm", "scope"])


def premium_conversion_test(
    spark: SparkSession, data_dir: str, end: date = AS_OF
) -> DataFrame:
    """Test whether the new price changed premium conversion, and whether the two control arms differ."""
    arm_pairs = [
        ("control_1", "test"),
        ("control_2", "test"),
        ("control_1", "control_2"),
    ]
    column_mapping = {
        "control_arm": "base_arm",
        "test_arm": "other_arm",
        "users_control": "n_base",
        "users_test": "n_other",
        "rate_control": "rate_base",
        "rate_test": "rate_other",
    }
    results = compare_conversion_rates(
        _load_premium_outcomes(spark, data_dir, end), arm_pairs
    )
    return results.select(
        *column_mapping, "diff", "z", "p_value", "ci_low", "ci_high"
    ).withColumnsRenamed(column_mapping)


def premium_revenue_bootstrap(
    spark: SparkSession, data_dir: str, end: date = AS_OF, replicates: int = 1000
) -> DataFrame:
    """Compute bootstrap confidence intervals for the new price's effect on premium ARPU and ARPPU."""
    metrics = {"arpu": ("revenue_cents", F.lit(1)), "arppu": ("revenue_cents", "paid")}
    return bootstrap_difference(
        _load_premium_outcomes(spark, data_dir, end),
        in_test_flag(["control_1"], ["test"]),
        metrics,
        replicates,
    )


def premium_segment_effects(
    spark: SparkSession, data_dir: str, end: date = AS_OF
) -> DataFrame:
    """Estimate the new price's effect on premium revenue by gender, age band, OS and region, with Holm correction."""
    dimensions = {"gender": "gender", "age": "age_band", "os": "os", "region": "region"}
    users = read_table(spark, data_dir, "app_users")
    outcomes = enrich_users(
        _load_premium_outcomes(spark, data_dir, end),
        users,
        [*dimensions.values()],
        skewed=False,
    )
    effects = segment_effects(
        outcomes,
        in_test_flag(["control_1", "control_2"], ["test"]),
        "revenue_cents",
        dimensions,
    )
    return effects.select(
        "dimension",
        "segment",
        "n_control",
        "n_test",
        "diff",
        "lift",
        "p_value",
        "p_holm",
    )


def experiment_daily_progress(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Compute daily cumulative users, payers and premium revenue for each arm of the price experiment."""
    assignments, payments = read_tables(spark, data_dir, "assignments", "payments")
    units = first_assignments(assignments, PRICE_EXPERIMENT)
    return daily_cumulative_metrics(
        units, _filter_premium_payments(payments), last_day
    ).drop("experiment")


def premium_conversion_model(
    spark: SparkSession, data_dir: str, end: date = AS_OF
) -> DataFrame:
    """Fit a logistic regression for premium conversion, with an interaction between the new price and age."""
    tables = read_tables(spark, data_dir, "assignments", "payments", "app_users")
    return fit_conversion_model(
        *tables, PRICE_EXPERIMENT, end, new_workspace_path(spark, "conversion-model")
    ).drop("converged")


def premium_test_sensitivity(
    spark: SparkSession, data_dir: str, end: date = AS_OF, lift: float = 0.05
) -> DataFrame:
    """Compute the price test's minimum detectable effect on ARPU and conversion, and the sample size for ``lift``."""
    outcomes = _load_premium_outcomes(spark, data_dir, end).select(
        "arm",
        F.col("revenue_cents").alias("arpu"),
        F.col("paid").cast("bigint").alias("conversion"),
    )
    means = compare_means(
        to_long(outcomes, ["arpu", "conversion"]),
        in_test_flag(["control_1", "control_2"], ["test"]),
        "value",
        ["metric"],
    )
    return with_power_analysis(means, lift).drop("mean_test", "diff")


def premium_renewal_curves(
    spark: SparkSession, data_dir: str, end: date = AS_OF
) -> DataFrame:
    """Compute subscriber retention by billing cycle for each arm of the price experiment."""
    assignments, payments = read_tables(spark, data_dir, "assignments", "payments")
    return renewal_curves(
        first_assignments(assignments, PRICE_EXPERIMENT),
        _filter_premium_payments(payments),
        end,
    ).drop("experiment")


def _filter_premium_payments(payments: DataFrame) -> DataFrame:
    return payments.filter(F.col("product") == "premium")


def _load_premium_outcomes(spark: SparkSession, data_dir: str, end: date) -> DataFrame:
    assignments, payments = read_tables(spark, data_dir, "assignments", "payments")
    return with_revenue(
        first_assignments(assignments, PRICE_EXPERIMENT),
        _filter_premium_payments(payments),
        end,
    )


def _load_feed_viewer_outcomes(
    spark: SparkSession, data_dir: str, end: date
) -> DataFrame:
    assignments, feed = read_tables(spark, data_dir, "assignments", "feed_actions")
    return feed_outcomes(
        first_assignments(assignments, FEED_EXPERIMENT), feed, end
    ).filter(F.col("views") > 0)
