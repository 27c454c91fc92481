"""Tests for arm assignment, hypothesis testing and resampling using known values, brute force and injected effects."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricloom.operators import splits
from metricloom.operators.resampling import (
    bootstrap_difference,
    check_false_positive_rate,
    run_aa_tests,
    run_subsample_tests,
)
from metricloom.operators.significance import (
    adjust_p_values,
    independence_test,
    mann_whitney,
    t_test,
    with_proportion_test,
)
from metricloom.plans.experiments.queries import premium_revenue_bootstrap
from metricloom.runtime import create_literal_df
from tests.building import create_raw_df
from tests.comparing import assert_same_rows, run_reference_sql


@pytest.fixture
def two_samples(spark):
    rows = [(False, value) for value in (1, 2, 3, 4, 5)] + [
        (True, value) for value in (2, 4, 6, 8, 10)
    ]
    return create_literal_df(
        spark, [*rows, (None, 99), (True, None)], "in_test boolean, value int"
    )


@pytest.mark.parametrize(
    ("pooled", "expected"),
    [(False, (1.897367, 5.882353, 0.107531)), (True, (1.897367, 8, 0.094350))],
)
def test_t_test_matches_reference_values(two_samples, pooled, expected):
    result = t_test(two_samples, F.col("in_test"), "value", pooled=pooled).first()
    assert (result.t_stat, result.df, result.p_value) == pytest.approx(
        expected, abs=1e-6
    )


def test_t_test_is_null_for_zero_variance_or_single_observation(spark):
    rows = [
        ("constant", in_test, 0.1 + in_test)
        for in_test in (False, True)
        for _ in range(3)
    ]
    rows += [("single", False, 1.0), ("single", True, 2.0), ("single", True, 3.0)]
    results = t_test(
        create_literal_df(spark, rows, "case string, in_test boolean, value double"),
        F.col("in_test"),
        "value",
        ["case"],
    )
    assert {(row.t_stat, row.df, row.p_value) for row in results.collect()} == {
        (None, None, None)
    }


def test_mann_whitney_matches_reference_values(two_samples):
    result = mann_whitney(two_samples, F.col("in_test"), "value").first()
    assert tuple(result) == pytest.approx((5, 5, 20, 1.471196, 0.141238), abs=1e-6)


def test_proportion_and_independence_tests_agree_on_2x2_table(spark):
    counts = create_literal_df(
        spark, [(20, 100, 30, 100)], "a int, n int, b int, m int"
    )
    z_result = with_proportion_test(counts, ("a", "n"), ("b", "m")).first()
    contingency_table = create_literal_df(
        spark,
        [(0, 0, 80), (0, 1, 20), (1, 0, 70), (1, 1, 30)],
        "arm int, paid int, users int",
    )
    chi_square_result = independence_test(
        contingency_table, "arm", "paid", weight="users"
    ).first()
    assert (z_result.z, chi_square_result.chi_square) == pytest.approx(
        (1.632993, 2.666667), abs=1e-6
    )
    assert (z_result.p_value, chi_square_result.p_value) == pytest.approx(
        (0.102470, 0.102470), abs=1e-6
    )


def test_adjusted_p_values_match_brute_force(spark):
    rng = random.Random(3)
    p_values = sorted(
        [0.0] * 5 + [1.0] * 100 + [0.0004] * 3 + [rng.random() ** 6 for _ in range(200)]
    )
    n_tests = len(p_values)
    holm = np.minimum(
        np.maximum.accumulate([p * (n_tests - i) for i, p in enumerate(p_values)]), 1
    )
    benjamini_hochberg = np.minimum.accumulate(
        [p * n_tests / (i + 1) for i, p in enumerate(p_values)][::-1]
    )[::-1]
    df = create_literal_df(
        spark, enumerate([*p_values, None]), "test int, p_value double"
    )
    assert_same_rows(
        adjust_p_values(df).collect(),
        [
            *zip(range(n_tests), p_values, holm, benjamini_hochberg),
            (n_tests, None, None, None),
        ],
    )


def test_arm_assignment_is_same_with_and_without_inlining(spark, monkeypatch):
    users = spark.range(4000).withColumnRenamed("id", "user_id")
    arms = create_raw_df(
        spark,
        "experiment_arms",
        [("x", "a", 3), ("x", "b", 1), ("x", "off", 0), ("y", "a", 1)],
    )
    inlined = splits.assign_arms(users, arms).collect()
    assert sum(row.arm == "b" for row in inlined) == pytest.approx(1000, rel=0.1)
    monkeypatch.setattr(splits, "_MAX_INLINED_EXPERIMENTS", 1)
    assert_same_rows(splits.assign_arms(users, arms).collect(), inlined)


@pytest.fixture
def noisy_units(spark):
    noise = np.random.default_rng(4).normal(size=3000).tolist()
    return create_literal_df(spark, enumerate(noise), "user_id bigint, value double")


def test_aa_tests_are_calibrated_and_independent_of_partitioning(noisy_units):
    results = run_aa_tests(noisy_units, "value", 100)
    assert check_false_positive_rate(results).first().splitter_ok
    assert_same_rows(
        run_aa_tests(noisy_units.repartition(7), "value", 100).collect(),
        results.collect(),
    )


@pytest.mark.parametrize(("bias", "fair"), [(0.0, True), (0.3, False)])
def test_subsample_tests_detect_biased_split(noisy_units, bias, fair):
    in_test = F.col("user_id") % 2 == 1
    units = noisy_units.withColumns(
        {"splitter": F.lit("s"), "value": F.col("value") + bias * in_test.cast("int")}
    )
    assert (
        check_false_positive_rate(
            run_subsample_tests(units, in_test, "value", ["splitter"], 100)
        )
        .first()
        .splitter_ok
        is fair
    )


def test_bootstrap_is_independent_of_partitioning(noisy_units):
    def compute_interval(units):
        return bootstrap_difference(
            units, F.col("user_id") < 1000, {"mean": ("value", F.lit(1))}, 200
        ).collect()

    assert_same_rows(
        compute_interval(noisy_units.repartition(7)), compute_interval(noisy_units)
    )


def test_bootstrap_intervals_match_per_user_poisson_bootstrap(spark, data_dir):
    actual = {
        row.metric: row for row in premium_revenue_bootstrap(spark, data_dir).collect()
    }
    users = run_reference_sql(data_dir, "$premium_users")
    if users.empty:
        assert [tuple(row)[1:] for row in actual.values()] == [(None, None, None)] * 2
        return

    rng = np.random.default_rng(5)
    estimates = {}
    for arm in ("control_1", "test"):
        arm_users = users[users.arm == arm]
        weights = np.vstack(
            [np.ones(len(arm_users)), rng.poisson(1, (20_000, len(arm_users)))]
        )
        sizes = np.array(
            [weights.sum(axis=1), weights @ arm_users.paid.to_numpy(float)]
        )
        estimates[arm] = (
            weights
            @ arm_users.revenue.to_numpy(float)
            / np.where(sizes > 0, sizes, np.nan)
        )
    for metric, (observed, *resampled) in zip(
        ("arpu", "arppu"), estimates["test"] - estimates["control_1"]
    ):
        bounds = np.nanpercentile(resampled, [0.5, 5.5, 94.5, 99.5])
        assert actual[metric].diff == pytest.approx(observed)
        assert bounds[0] <= actual[metric].ci_low <= bounds[1]
        assert bounds[2] <= actual[metric].ci_high <= bounds[3]
