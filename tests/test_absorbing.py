"""Tests for models with multiple high-cardinality fixed effects against least squares on the full design matrix."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from metricloom.operators import joins, moments, sparse_systems
from metricloom.operators.regression import (
    absorbed_effects,
    coefficient_table,
    rank_features,
)
from metricloom.operators.sparse_systems import SparseMatrix
from metricloom.runtime import create_literal_df
from tests.test_price_models import (
    build_design_matrix,
    partial_f_test,
    fit_least_squares,
)


@pytest.fixture(autouse=True)
def few_terms(monkeypatch):
    monkeypatch.setattr(moments, "MAX_TERM_LEVELS", 4)


def generate_cars(**labels: np.ndarray) -> pd.DataFrame:
    """Generate synthetic cars with the given categorical features, where each level has its own price effect."""
    rng = np.random.default_rng(0)
    num_rows = len(next(iter(labels.values())))
    cars = pd.DataFrame(
        {
            "power": rng.normal(100, 20, num_rows),
            "fuel": rng.choice(["diesel", "gas", "petrol"], num_rows),
        }
    )
    effects = sum(
        rng.normal(0, 50, levels.max() + 1)[levels] for levels in labels.values()
    )
    cars["price"] = (
        3 * cars.power
        + 10 * (cars.fuel == "gas")
        + effects
        + rng.normal(0, 5, num_rows)
    )
    return cars.assign(**{name: levels.astype(str) for name, levels in labels.items()})


def compute_car_moments(spark, cars: pd.DataFrame) -> moments.Moments:
    numeric_cols = list(cars.select_dtypes("number"))
    return moments.compute_moments(
        spark.createDataFrame(cars), numeric_cols, list(cars.columns.drop(numeric_cols))
    )


def test_coefficients_standard_errors_and_f_tests_with_two_way_fixed_effects(spark):
    rng = np.random.default_rng(1)
    cars = generate_cars(
        brand=rng.integers(30, size=400), body=rng.integers(20, size=400)
    )
    features = ["power", "fuel", "brand", "body"]
    car_moments = compute_car_moments(spark, cars)
    coefficients, rss, rank = fit_least_squares(cars, features)
    std_errors = np.sqrt(
        rss
        / (len(cars) - rank)
        * (np.linalg.pinv(build_design_matrix(cars, features)) ** 2).sum(axis=1)
    )
    estimates = (
        coefficient_table(spark, car_moments, "price", features)
        .toPandas()
        .set_index("term")
        .loc[coefficients.index]
    )
    np.testing.assert_allclose(
        estimates[["coefficient", "std_error"]].T, [coefficients, std_errors], rtol=1e-7
    )

    for row in rank_features(spark, car_moments, "price", features).collect():
        dof, _, f_stat, _ = partial_f_test(cars, features, row.feature)
        assert (row.df, row.f_stat) == (dof, pytest.approx(f_stat, rel=1e-8))
    effects = (
        absorbed_effects(car_moments, "price", features)
        .toPandas()
        .set_index(["feature", "level"])
        .effect
    )
    assert [
        effects[name][cars[name]].mean() for name in ("brand", "body")
    ] == pytest.approx([0, 0], abs=1e-6)


def generate_category_layouts() -> dict[str, dict[str, np.ndarray]]:
    rng = np.random.default_rng(2)
    row_ids = np.arange(240)
    a, b, c = rng.integers(40, size=(3, 240))
    return {
        "nested": {"brand": a // 4, "model": a},
        "islands": {
            "brand": rng.integers(150, size=240),
            "model": rng.integers(150, size=240),
        },
        "one long chain": {"brand": row_ids // 4, "model": (row_ids + 2) // 4},
        "three that are linked": {"brand": a, "model": b, "dealer": c},
        "age, period and cohort": {
            "built": a % 9,
            "sold": b % 9,
            "age": b % 9 - a % 9 + 9,
        },
        "three with loose ends": {
            "brand": a // 4,
            "model": a,
            "dealer": np.where(row_ids < 30, 50 + row_ids // 2, c),
        },
    }


@pytest.mark.parametrize("shape", generate_category_layouts())
def test_rank_and_residual_sum_of_squares_match_dense_least_squares(spark, shape):
    labels = generate_category_layouts()[shape]
    cars = generate_cars(**labels).assign(
        of_levels=sum(levels**2 for levels in labels.values())
    )
    features = list(cars.columns.drop("price"))
    _, rss, rank = fit_least_squares(cars, features)
    fit = compute_car_moments(spark, cars).fit("price", features)
    assert (fit.rank, fit.residual_squares) == (rank, pytest.approx(rss, rel=1e-7))
    collinear = {term.name for term in fit.collinear}
    assert collinear == {
        "of_levels",
        *(labels if rank < build_design_matrix(cars, features).shape[1] - 1 else ()),
    }


@pytest.mark.parametrize("shape", ["one long chain", "three that are linked"])
def test_standard_errors_match_dense_least_squares(spark, shape):
    cars = generate_cars(**generate_category_layouts()[shape])
    features = list(cars.columns.drop("price"))
    coefficients, rss, rank = fit_least_squares(cars, features)
    std_errors = np.sqrt(
        rss
        / (len(cars) - rank)
        * (np.linalg.pinv(build_design_matrix(cars, features)) ** 2).sum(axis=1)
    )
    estimates = (
        coefficient_table(spark, compute_car_moments(spark, cars), "price", features)
        .toPandas()
        .set_index("term")
    )
    assert sorted(estimates.index) == sorted(coefficients.index)
    np.testing.assert_allclose(
        estimates.std_error[coefficients.index], std_errors, rtol=1e-7
    )


def test_standard_errors_avoid_per_level_solves_for_highest_cardinality_feature(
    spark, monkeypatch
):
    num_models = 20_000
    num_dealers = 150
    system_counts = []
    original_solve = SparseMatrix.solve
    model_ids = np.arange(4 * num_models) % num_models
    dealer_ids = np.random.default_rng(4).integers(num_dealers, size=4 * num_models)
    car_moments = compute_car_moments(
        spark, generate_cars(model=model_ids, dealer=dealer_ids)
    )
    features = ["model", "dealer"]
    fit = car_moments.fit("price", features)

    def solve_spy(matrix, rhs_df, *args, **kwargs):
        system_counts.append(rhs_df.select("system").distinct().count())
        return original_solve(matrix, rhs_df, *args, **kwargs)

    monkeypatch.setattr(SparseMatrix, "solve", solve_spy)
    std_errors = (
        coefficient_table(spark, car_moments, "price", features)
        .toPandas()
        .set_index("term")
        .std_error
    )
    assert (
        system_counts == [num_dealers]
        and len(std_errors) == num_models + num_dealers - 1
    )

    # Invert the Gram matrix using the Schur complement of the diagonal block for the model feature.
    crosstab = (
        np.bincount(
            model_ids * num_dealers + dealer_ids, minlength=num_models * num_dealers
        ).reshape(num_models, num_dealers)[:, 1:]
        * 1.0
    )
    schur_inverse = np.linalg.inv(
        np.diag(crosstab.sum(axis=0)) - crosstab.T @ crosstab / 4
    )
    contrasts = (crosstab[1:] - crosstab[0]) / 4
    variances = np.r_[
        2 / 4 + (contrasts @ schur_inverse * contrasts).sum(axis=1),
        np.diag(schur_inverse),
    ]
    terms = [
        f"{name}={level}"
        for name, num_levels in zip(features, (num_models, num_dealers))
        for level in range(1, num_levels)
    ]
    np.testing.assert_allclose(
        std_errors[terms] ** 2,
        fit.residual_squares / fit.residual_degrees * variances,
        rtol=1e-7,
    )


def test_two_high_cardinality_features_are_not_collected_to_driver(spark, monkeypatch):
    monkeypatch.setattr(sparse_systems, "MAX_ENTRIES_PER_TASK", 0)
    num_levels = 20_000
    dataframe_cls = type(spark.range(0))
    collect_sizes = []
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: collect_sizes.append(len(rows := original_collect(df))) or rows,
    )
    cars_df = spark.range(15 * num_levels).selectExpr(
        f"string(id % {num_levels}) AS brand",
        f"string(if(id < {num_levels}, id, pmod(xxhash64(id), {num_levels}))) AS body",
        "pmod(xxhash64(id, 1), 100) + int(brand) % 7 AS power",
        "3 * power + sqrt(int(brand)) + int(body) % 90 + pmod(xxhash64(id, 2), 3) AS price",
    )
    fit = moments.compute_moments(cars_df, ["power", "price"], ["brand", "body"]).fit(
        "price", ["power", "brand", "body"]
    )
    assert (fit.rank, fit.slopes[0]) == (2 * num_levels, pytest.approx(3, abs=1e-3))
    assert fit.residual_squares / fit.residual_degrees == pytest.approx(2 / 3, rel=0.01)
    assert max(collect_sizes) <= joins._MAX_HOT_KEYS + 1


def test_join_based_and_in_task_solvers_return_minimum_norm_solutions(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    factors = rng.normal(size=(6, 3))
    factors /= np.linalg.norm(factors, axis=1, keepdims=True)
    dense = factors @ factors.T
    rhs = np.c_[
        dense @ rng.normal(size=6), np.zeros(6), np.linalg.eigh(dense)[1][:, -1]
    ]

    def to_coordinate_df(values: np.ndarray, schema: str):
        return create_literal_df(
            spark,
            [(*index, float(value)) for index, value in np.ndenumerate(values)],
            schema,
        )

    for max_entries in (0, 100):
        monkeypatch.setattr(sparse_systems, "MAX_ENTRIES_PER_TASK", max_entries)
        matrix = SparseMatrix(
            to_coordinate_df(dense, "row bigint, column bigint, weight double")
        )
        solution_df = matrix.solve(
            to_coordinate_df(rhs.T, "system bigint, row bigint, value double"), 1e-10
        )
        actual = [
            x
            for (x,) in solution_df.orderBy("row", "system")
            .select(F.col("x"))
            .collect()
        ]
        np.testing.assert_allclose(
            actual, (np.linalg.pinv(dense, 1e-9) @ rhs).ravel(), atol=1e-8
        )
