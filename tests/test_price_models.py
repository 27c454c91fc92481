"""Tests for regression queries against a dense least-squares reference and on degenerate inputs."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from metricloom.jobs.prices import (
    encode_cars,
    fit_price_model,
    predict_new_listing_prices,
    analyze_prices,
)
from metricloom.operators import moments, newton
from metricloom.operators.newton import fit_huber, fit_logistic
from metricloom.operators.pricing import (
    CATEGORICAL_FEATURES,
    LISTED_CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
)
from metricloom.operators.regression import (
    as_ml_vector,
    coefficient_table,
    encode_features,
    fit_per_group,
    predict,
    rank_features,
    variance_inflation_factors,
)
from metricloom.plans.experiments.queries import premium_conversion_model
from metricloom.plans.pricing import queries
from metricloom.runtime import create_literal_df
from metricloom.sources.files import read_table
from tests.building import write_tables
from tests.comparing import assert_same_rows, run_reference_sql


@pytest.fixture(params=["sample", "awkward"])
def cars_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def load_complete_cars(data_dir: str, *required_columns: str) -> pd.DataFrame:
    cleaning_exprs = "nullif(lower(trim(brand, ' ')), '') AS brand, CASE WHEN isfinite(price) THEN price END AS price"
    return run_reference_sql(
        data_dir, f"SELECT * REPLACE ({cleaning_exprs}) FROM cars"
    ).dropna(subset=list(required_columns))


def build_design_matrix(cars: pd.DataFrame, features) -> pd.DataFrame:
    predictors = cars[list(features)].assign(intercept=1)
    return pd.get_dummies(predictors, prefix_sep="=", drop_first=True).astype(float)


def fit_least_squares(
    cars: pd.DataFrame, features, target: str = "price"
) -> tuple[pd.Series, float, int]:
    """Fit OLS and return the coefficients by term, the residual sum of squares and the design matrix rank."""
    matrix = build_design_matrix(cars, features)
    y = cars[target].to_numpy(float)
    norms = np.linalg.norm(matrix, axis=0)
    scaled_coefficients, _, rank, _ = np.linalg.lstsq(matrix / norms, y, rcond=1e-10)
    coefficients = pd.Series(scaled_coefficients / norms, matrix.columns)
    return coefficients, float(((y - matrix @ coefficients) ** 2).sum()), int(rank)


def total_sum_of_squares(values: pd.Series) -> float:
    return float(((values - values.mean()) ** 2).sum())


def f_survival_function(f_stat: float, df1: int, df2: int) -> float:
    """Compute the upper-tail probability of the F distribution by numerically integrating its density."""
    log_offsets = np.arange(-70, 70, 0.05)
    points = f_stat + np.exp(log_offsets)
    log_scale = (
        math.lgamma((df1 + df2) / 2)
        - math.lgamma(df1 / 2)
        - math.lgamma(df2 / 2)
        + df1 / 2 * math.log(df1 / df2)
    )
    log_density = (
        log_scale
        + (df1 / 2 - 1) * np.log(points)
        - (df1 + df2) / 2 * np.log1p(df1 / df2 * points)
    )
    tail_probability = 0.05 * np.exp(log_offsets + log_density).sum()
    return float(tail_probability) if tail_probability >= 1e-12 else 0.0


def partial_f_test(
    cars: pd.DataFrame, features, dropped_feature: str
) -> tuple[int, float, float, float]:
    """Return the rank reduction, RSS increase, partial F statistic and p-value for dropping one feature."""
    _, full_rss, full_rank = fit_least_squares(cars, features)
    _, reduced_rss, reduced_rank = fit_least_squares(
        cars, [name for name in features if name != dropped_feature]
    )
    f_stat = (
        (reduced_rss - full_rss)
        / (full_rank - reduced_rank)
        / (full_rss / (len(cars) - full_rank))
    )
    return (
        full_rank - reduced_rank,
        reduced_rss - full_rss,
        f_stat,
        f_survival_function(f_stat, full_rank - reduced_rank, len(cars) - full_rank),
    )


def test_simple_linear_regression_matches_known_values(spark):
    points = create_literal_df(
        spark, zip((1, 2, 3, 4, 5), (2, 4, 5, 4, 5)), "x int, y int"
    )
    stats = moments.compute_moments(points, ["x", "y"])
    fit, (intercept, slope) = (
        stats.fit("y", ["x"]),
        coefficient_table(spark, stats, "y", ["x"]).collect(),
    )
    actual = (
        intercept.coefficient,
        intercept.std_error,
        slope.coefficient,
        slope.std_error,
        slope.p_value,
        fit.r2,
    )
    assert actual == pytest.approx(
        (2.2, 0.938083, 0.6, 0.282843, 0.124027, 0.6), abs=1e-6
    )


def test_fit_is_numerically_stable_with_large_offset(spark):
    points = spark.range(1000).select(
        (F.col("id") + 1e12).alias("x"), (3 * F.col("id") + F.col("id") % 2).alias("y")
    )
    assert moments.compute_moments(points, ["x", "y"]).fit(
        "y", ["x"]
    ).slopes == pytest.approx([3], abs=1e-5)


def test_ols_coefficients_and_standard_errors(spark, cars_dir):
    features = (*NUMERIC_FEATURES, *LISTED_CATEGORICAL_FEATURES)
    cars = load_complete_cars(cars_dir, "price", *features)
    coefficients, rss, rank = fit_least_squares(cars, features)
    residual_dof = len(cars) - rank
    std_errors = np.sqrt(
        rss
        / residual_dof
        * (np.linalg.pinv(build_design_matrix(cars, features)) ** 2).sum(axis=1)
    )
    expected = [
        (
            term,
            len(cars),
            estimate,
            std_error,
            estimate / std_error,
            f_survival_function((estimate / std_error) ** 2, 1, residual_dof),
        )
        for (term, estimate), std_error in zip(coefficients.items(), std_errors)
    ]
    assert_same_rows(queries.price_ols_fit(spark, cars_dir).collect(), expected, 1e-6)


def test_analyze_prices_ranks_features_and_reconciles_row_counts(
    spark, cars_dir, output
):
    features = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    cars = load_complete_cars(cars_dir, "price", *features)
    tss = total_sum_of_squares(cars.price)
    rss = fit_least_squares(cars, features)[1]
    f_tests = sorted(
        ((name, *partial_f_test(cars, features, name)) for name in features),
        key=lambda result: -result[2],
    )
    expected = [
        (
            name,
            len(cars),
            dof,
            1 - rss / tss,
            rss_increase / tss,
            f_stat,
            p_value,
            p_value < 0.05,
            rank,
        )
        for rank, (name, dof, rss_increase, f_stat, p_value) in enumerate(f_tests, 1)
    ]
    assert_same_rows(analyze_prices(spark, cars_dir, output).collect(), expected, 1e-6)

    excluded_count = (
        spark.read.parquet(f"{output}/cars_left_out").agg(F.sum("cars")).first()[0]
    )
    assert excluded_count + len(cars) == read_table(spark, cars_dir, "cars").count()
    saved_coefficients = spark.read.parquet(f"{output}/price_coefficients")
    scored = predict(
        spark.createDataFrame(cars[["price", *features]]),
        saved_coefficients,
        CATEGORICAL_FEATURES,
    )
    rss_df = scored.agg(F.sum((F.col("price") - F.col("predicted")) ** 2))
    assert rss_df.first()[0] == pytest.approx(rss)


def test_backward_elimination(spark, cars_dir):
    remaining = [*NUMERIC_FEATURES, *LISTED_CATEGORICAL_FEATURES]
    expected = []
    cars = load_complete_cars(cars_dir, "price", *remaining)
    while (
        max(
            (
                p_values := {
                    name: partial_f_test(cars, remaining, name)[3] for name in remaining
                }
            ).values()
        )
        >= 0.05
    ):
        least_significant = max(p_values, key=p_values.get)
        remaining.remove(least_significant)
        expected.append(
            (least_significant, False, len(expected) + 1, p_values[least_significant])
        )
    expected += [(name, True, None, p_value) for name, p_value in p_values.items()]
    assert_same_rows(
        queries.price_backward_elimination(spark, cars_dir).collect(), expected, 1e-6
    )


def test_train_and_holdout_metrics(spark, cars_dir):
    cars = load_complete_cars(cars_dir, "price", *NUMERIC_FEATURES)
    is_train = cars.listed_on < "2024-06-01"
    coefficients, _, _ = fit_least_squares(cars[is_train], NUMERIC_FEATURES)
    expected = []
    for split, split_cars in (("train", cars[is_train]), ("holdout", cars[~is_train])):
        residuals = (
            split_cars.price
            - build_design_matrix(split_cars, NUMERIC_FEATURES) @ coefficients
        )
        n = len(split_cars)
        r2 = 1 - (residuals**2).sum() / total_sum_of_squares(split_cars.price)
        expected.append(
            (
                split,
                n,
                (residuals**2).mean() ** 0.5,
                residuals.abs().mean(),
                r2,
                1 - (1 - r2) * (n - 1) / (n - 8),
            )
        )
    assert_same_rows(queries.price_ols_evaluate(spark, cars_dir).collect(), expected)


def test_residuals_by_prediction_decile(spark, cars_dir):
    features = (*NUMERIC_FEATURES, *LISTED_CATEGORICAL_FEATURES)
    cars = load_complete_cars(cars_dir, "price", *features)
    predictions = (
        build_design_matrix(cars, features) @ fit_least_squares(cars, features)[0]
    )
    deciles = 1 + 10 * (predictions.rank(method="min").astype(int) - 1) // len(cars)
    expected = [
        (
            decile,
            len(residuals),
            predictions[residuals.index].mean(),
            residuals.mean(),
            residuals.std(),
        )
        for decile, residuals in (cars.price - predictions).groupby(deciles)
    ]
    assert_same_rows(
        queries.price_residual_bands(spark, cars_dir).collect(), expected, 1e-6
    )


def test_variance_inflation_factors(spark, cars_dir):
    cars = load_complete_cars(cars_dir, *NUMERIC_FEATURES)
    unexplained_fractions = {
        name: fit_least_squares(cars, set(NUMERIC_FEATURES) - {name}, name)[1]
        / total_sum_of_squares(cars[name])
        for name in NUMERIC_FEATURES
    }
    expected = [
        (name, len(cars), 1 - fraction, 1 / fraction)
        for name, fraction in unexplained_fractions.items()
    ]
    assert_same_rows(
        queries.car_variance_inflation(spark, cars_dir).collect(), expected
    )


def test_models_by_brand(spark, cars_dir):
    features = ["horsepower", "age_years", "mileage_km"]
    expected = []
    for brand, cars in (
        load_complete_cars(cars_dir, "price", *features)
        .fillna({"brand": "unknown"})
        .groupby("brand")
    ):
        fit_stats = [None] * 5
        if len(cars) >= 10:
            coefficients, rss, _ = fit_least_squares(cars, features)
            fit_stats = [
                *coefficients[["intercept", *features]],
                1 - rss / total_sum_of_squares(cars.price),
            ]
        expected.append((brand, len(cars), *fit_stats))
    assert_same_rows(
        queries.price_models_by_brand(spark, cars_dir).collect(), expected, 1e-6
    )


def test_fit_per_group_returns_nulls_for_rank_deficient_groups(spark):
    rows = [("collinear", i, 2 * i + 1, i * i) for i in range(12)] + [
        ("constant", i, 5, i * i) for i in range(12)
    ]
    rows += [("exact", i, i * i, 1 + 2 * i + 3 * i * i) for i in range(12)]
    fits = fit_per_group(
        create_literal_df(spark, rows, "group string, a int, b int, y int"),
        ["group"],
        "y",
        ["a", "b"],
    )
    assert_same_rows(
        fits.collect(),
        [
            ("collinear", 12, *[None] * 4),
            ("constant", 12, *[None] * 4),
            ("exact", 12, 1.0, 2.0, 3.0, 1.0),
        ],
    )


def test_robust_fit_minimizes_huber_loss(spark, cars_dir):
    features = ["horsepower", "engine_cc", "weight_kg", "age_years", "mileage_km"]
    cars = load_complete_cars(cars_dir, "price", *features)
    matrix = build_design_matrix(cars, features)
    prices = cars.price.to_numpy()
    reference_coefficients = fit_least_squares(cars, features)[0].to_numpy()
    threshold = 2 * np.median(np.abs(prices - matrix @ reference_coefficients))
    for _ in range(200):
        sqrt_weights = np.sqrt(
            threshold
            / np.maximum(
                np.abs(prices - matrix.to_numpy() @ reference_coefficients), threshold
            )
        )
        reference_coefficients = np.linalg.lstsq(
            matrix.to_numpy() * sqrt_weights[:, None], prices * sqrt_weights
        )[0]

    def huber_loss(coefficients) -> float:
        abs_residuals = np.abs(prices - matrix @ coefficients)
        return np.where(
            abs_residuals <= threshold,
            abs_residuals**2 / 2,
            threshold * (abs_residuals - threshold / 2),
        ).sum()

    actual = queries.robust_price_fit(spark, cars_dir).toPandas().set_index("term")
    assert (set(actual.n), list(actual.threshold)) == (
        {len(cars)},
        pytest.approx([threshold] * 6),
    )
    assert huber_loss(actual.coefficient[matrix.columns]) <= huber_loss(
        reference_coefficients
    ) * (1 + 1e-9)


def test_huber_fit_is_empty_for_perfectly_linear_data(spark):
    assert fit_huber(
        spark.range(20).select("id", (F.col("id") * 0.1).alias("y")), "y", ["id"]
    ).isEmpty()


def test_conversion_model_maximizes_likelihood(spark, sample_dir):
    users = run_reference_sql(
        sample_dir,
        "SELECT paid, 1 AS intercept, arm = 'test' AS test, gender = 'male' AS male, os = 'iOS' AS ios, age, "
        "test::INT * age AS test_age FROM ($premium_users) JOIN app_users USING (user_id)",
    ).dropna()
    actual = premium_conversion_model(spark, sample_dir).toPandas()
    matrix = users[actual.term].to_numpy(float)
    probabilities = 1 / (1 + np.exp(-matrix @ actual.coefficient.to_numpy()))
    fisher_information = matrix.T @ (
        matrix * (probabilities * (1 - probabilities))[:, None]
    )
    assert set(actual.n) == {len(users)}
    assert matrix.T @ (users.paid.to_numpy(float) - probabilities) == pytest.approx(
        np.zeros(6), abs=1e-7
    )
    assert list(actual.std_error) == pytest.approx(
        np.sqrt(np.diag(np.linalg.inv(fisher_information))), rel=1e-7
    )


@pytest.mark.parametrize(
    ("outcome", "second_feature", "converged"),
    [
        pytest.param("id % 3 = 0", "id % 2", True, id="overlapping"),
        pytest.param("id > 30 OR id = 28", "id % 2", True, id="barely overlapping"),
        pytest.param(
            "id > 30 OR id = 29",
            "id % 2 + id % 5",
            False,
            id="separated by both features together",
        ),
        pytest.param("id > 30", "id % 2", False, id="separated"),
        pytest.param(
            "id % 3 = 0 OR id % 2 = 1", "id % 2", False, id="separated in one group"
        ),
        pytest.param("id % 3 = 0", "2 * id", False, id="collinear"),
        pytest.param("false", "id % 2", False, id="one outcome"),
    ],
)
def test_logistic_fit_converges_only_with_finite_mle(
    spark, outcome, second_feature, converged
):
    df = spark.range(60).selectExpr(
        "id", f"{second_feature} AS other", f"{outcome} AS outcome"
    )
    fit = fit_logistic(df, "outcome", ["id", "other"]).collect()
    assert {(row.n, row.converged, row.coefficient is not None) for row in fit} == {
        (60, converged, converged)
    }


def test_collinear_features_are_reported_and_yield_no_coefficients(
    spark, awkward_dir, output
):
    cars = read_table(spark, awkward_dir, "cars").withColumn(
        "engine_cc", 12 * F.col("horsepower") + F.col("doors")
    )
    assert fit_price_model(cars, output).isEmpty()
    assert spark.read.parquet(f"{output}/price_fit").first().collinear_terms == [
        "horsepower",
        "engine_cc",
        "doors",
    ]


def test_linearly_dependent_features_have_null_p_value_and_vif(spark):
    df = spark.range(50).selectExpr(
        "id AS a", "3 * id AS b", "7 AS constant", "id % 4 AS c", "id * id % 17 AS y"
    )
    features = ["a", "b", "constant", "c"]
    stats = moments.compute_moments(df, [*features, "y"])
    ranking = rank_features(spark, stats, "y", features).select(
        "feature", "df", F.isnull("p_value"), "rank"
    )
    assert_same_rows(
        ranking.collect(),
        [
            ("c", 1, False, 1),
            ("a", 0, True, 2),
            ("b", 0, True, 3),
            ("constant", 0, True, 4),
        ],
    )
    vif_rows = variance_inflation_factors(spark, stats, features).collect()
    assert [(row.r2 is None, row.vif is None) for row in vif_rows] == [
        (False, True),
        (False, True),
        (True, True),
        (False, False),
    ]


def test_high_cardinality_category_is_absorbed_as_fixed_effect(spark):
    levels = 2500
    df = spark.range(4 * levels).selectExpr(
        f"string(id % {levels}) AS label",
        "id % 7 AS x",
        f"id % {levels} AS of_label",
        "2 * x + pow(of_label, 0.5) AS y",
    )
    fit = moments.compute_moments(df, ["x", "of_label", "y"], ["label"]).fit(
        "y", ["x", "of_label", "label"]
    )
    assert (fit.rank, fit.slopes[0], [term.name for term in fit.collinear]) == (
        levels + 1,
        pytest.approx(2),
        ["of_label"],
    )


def write_synthetic_cars(data_dir, num_cars: int, brands: int, bodies: int) -> str:
    """Write a synthetic cars table with a multiplicative price effect for each brand and body type."""
    rng = np.random.default_rng(3)
    brand_effects = rng.normal(0, 0.3, brands)
    body_effects = rng.normal(0, 0.1, bodies)

    def make_car(car_id: int) -> tuple:
        brand = car_id % brands
        body = car_id // 3 % bodies
        numeric_values = rng.integers(100, 200, len(NUMERIC_FEATURES)).tolist()
        price = (
            100
            * numeric_values[0]
            * math.exp(brand_effects[brand] + body_effects[body] + rng.normal(0, 0.02))
        )
        categorical_values = (
            f"brand {brand}",
            f"body {body}",
            *(str(rng.integers(3)) for _ in range(2)),
        )
        return (
            car_id,
            date(2024, 5 if car_id < 0.8 * num_cars else 6, 1),
            *categorical_values,
            *numeric_values,
            price,
            None,
        )

    return write_tables(data_dir, {"cars": list(map(make_car, range(num_cars)))})


def test_price_prediction_captures_high_cardinality_brand_effects(spark, tmp_path):
    predictions = queries.car_price_prediction(
        spark, write_synthetic_cars(tmp_path, 8000, brands=800, bodies=5)
    ).toPandas()
    relative_errors = (predictions.predicted_price / predictions.price - 1).abs()
    assert relative_errors.mean() < 0.025 and relative_errors.max() < 0.12


def test_price_queries_support_high_cardinality_body_feature(spark, tmp_path):
    data_dir = write_synthetic_cars(tmp_path, 6300, brands=1, bodies=2100)
    features = (*NUMERIC_FEATURES, *LISTED_CATEGORICAL_FEATURES)
    cars = load_complete_cars(data_dir)
    matrix = build_design_matrix(cars, features)
    gram_inverse = np.linalg.inv(matrix.T @ matrix)
    coefficients = gram_inverse @ (matrix.T @ cars.price)
    rss = ((cars.price - matrix @ coefficients) ** 2).sum()
    std_errors = np.sqrt(rss / (len(cars) - len(gram_inverse)) * np.diag(gram_inverse))

    actual = (
        queries.price_ols_fit(spark, data_dir)
        .toPandas()
        .set_index("term")
        .loc[matrix.columns]
    )
    np.testing.assert_allclose(
        actual[["coefficient", "std_error"]].T,
        [coefficients, std_errors],
        rtol=1e-6,
        atol=1e-4,
    )
    body_stats = (
        queries.car_price_study(spark, data_dir).where("feature = 'body'").first()
    )
    assert (body_stats.df, body_stats.r2_full) == (
        2099,
        pytest.approx(1 - rss / total_sum_of_squares(cars.price)),
    )
    assert (
        queries.price_backward_elimination(spark, data_dir)
        .where("feature = 'body'")
        .first()
        .kept
    )
    top_decile = (
        queries.price_residual_bands(spark, data_dir).where("band = 10").first()
    )
    assert top_decile.mean_predicted == pytest.approx(
        (matrix @ coefficients).nlargest(630).mean()
    )
    encoded = (
        queries.encode_car_features(spark, data_dir)
        .where("car_id = 4321")
        .first()
        .features
    )
    assert (
        encoded
        == matrix.drop(columns="intercept")[cars.car_id == 4321].iloc[0].tolist()
    )


def test_huber_fit_raises_when_convergence_stalls(spark, monkeypatch):
    monkeypatch.setattr(newton, "_HUBER_TOLERANCE", -1)
    monkeypatch.setattr(newton, "_IDLE_PASSES", 2)
    with pytest.raises(ArithmeticError):
        fit_huber(
            spark.range(30).selectExpr("id", "id + id * id % 7 AS y"), "y", ["id"]
        )


def test_feature_layout_lists_vector_positions_and_reference_levels(
    spark, awkward_dir, output
):
    vector_size = (
        encode_cars(read_table(spark, awkward_dir, "cars"), output)
        .first()
        .features.size
    )
    layout = (
        spark.read.parquet(f"{output}/feature_layout")
        .orderBy("position", "term")
        .collect()
    )
    assert [row.term for row in layout if row.omitted] == [
        "body=Van",
        "drive=awd",
        "fuel=",
    ]
    assert [row.term for row in layout[-vector_size:]] == [
        *NUMERIC_FEATURES,
        "body=coupé",
        "body=van",
        "fuel=diesel",
        "drive=fwd",
    ]


@pytest.mark.parametrize("levels", [10, 50_000])
def test_sparse_row_size_is_independent_of_cardinality(spark, levels):
    df = spark.range(levels).selectExpr(
        "id", "lpad(id, 6, '0') AS label", "string(id % 2) AS parity"
    )
    encoded, _ = encode_features(df, ["id"], ["label", "parity"])
    assert encoded.agg(F.max(F.size("features.values"))).first()[0] == 3
    vectors = dict(
        encoded.where("id IN (0, 7)").select("id", as_ml_vector("features")).collect()
    )
    assert vectors == {
        0: SparseVector(levels + 1, {0: 0}),
        7: SparseVector(levels + 1, {0: 7, 7: 1, levels: 1}),
    }


def test_prediction_mae_is_less_than_half_of_median_baseline(spark, sample_dir):
    cars = load_complete_cars(sample_dir)
    predictions = queries.car_price_prediction(spark, sample_dir).toPandas()
    train_median = cars[cars.listed_on < "2024-06-01"].price.median()
    assert (
        len(predictions) == (cars.listed_on >= "2024-06-01").sum()
        and np.isfinite(predictions.predicted_price).all()
    )
    assert (predictions.price - predictions.predicted_price).abs().mean() < 0.5 * (
        predictions.price - train_median
    ).abs().mean()


def test_prediction_avoids_target_leakage_and_handles_unseen_categories(
    spark, awkward_dir, output
):
    cars = read_table(spark, awkward_dir, "cars")
    cutoff_date = date(2024, 6, 1)
    overrides = {"car_id": F.col("car_id") + 10**6, "price": F.lit(5.0)}
    repriced_cars = cars.where(F.col("listed_on") >= cutoff_date).withColumns(overrides)
    unseen_brand_cars = repriced_cars.withColumns(
        {**overrides, "brand": F.lit("unseen"), "doors": F.lit(2**31 - 1)}
    )
    predictions = dict(
        predict_new_listing_prices(
            cars.union(repriced_cars).union(unseen_brand_cars), cutoff_date, output
        )
        .drop("price")
        .collect()
    )
    assert all(map(math.isfinite, predictions.values()))
    assert all(
        predictions[row.car_id] == predictions[row.car_id - 10**6]
        for row in repriced_cars.collect()
    )
    assert spark.read.parquet(f"{output}/prediction_errors").first().mae > 0


def test_predictions_are_null_without_training_data(spark, awkward_dir, output):
    predictions = predict_new_listing_prices(
        read_table(spark, awkward_dir, "cars"), date(2000, 1, 1), output
    )
    assert {row.predicted_price for row in predictions.collect()} == {None}


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.car_price_study, 0),
        (queries.car_variance_inflation, 7),
        (queries.price_backward_elimination, 0),
        (queries.price_models_by_brand, 0),
        (queries.price_ols_evaluate, 0),
        (queries.price_ols_fit, 0),
        (queries.price_residual_bands, 0),
        (queries.robust_price_fit, 0),
        (premium_conversion_model, 6),
    ],
)
def test_model_queries_handle_empty_tables(spark, empty_dir, query, rows):
    assert len(query(spark, empty_dir).collect()) == rows
