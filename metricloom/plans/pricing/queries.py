"""Car price analysis and modeling queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from metricloom.jobs.prices import (
    encode_cars,
    evaluate_price_model,
    fit_price_model,
    predict_new_listing_prices,
    analyze_prices,
)
from metricloom.operators.grids import complete
from metricloom.operators.moments import compute_moments
from metricloom.operators.newton import fit_huber
from metricloom.operators.pricing import (
    CATEGORICAL_FEATURES,
    LISTED_CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    PRICE,
    with_normalized_brand,
)
from metricloom.operators.profiling import correlation_matrix, profile_columns
from metricloom.operators.regression import (
    as_dense_array,
    coefficient_table,
    filter_complete_cases,
    eliminate_backward,
    fit_per_group,
    predict,
    residuals_by_band,
    variance_inflation_factors,
)
from metricloom.operators.significance import one_way_anova
from metricloom.operators.spelling import repair_spellings
from metricloom.plans.dates import LAST_MONTH
from metricloom.runtime import create_literal_df, materialize, new_workspace_path
from metricloom.sources.files import read_table


def car_price_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price analysis end to end on the raw car data and rank the features that affect price."""
    return analyze_prices(spark, data_dir, new_workspace_path(spark, "price-study"))


def profile_car_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feature and price columns: missing values, distinct counts and numeric distributions."""
    return profile_columns(
        read_table(spark, data_dir, "cars"),
        [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, PRICE],
    )


def brand_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each car's free-text brand and map rare misspellings to a common spelling."""
    brands = read_table(spark, data_dir, "cars").select("car_id", "brand")
    return repair_spellings(brands, "brand").withColumnRenamed(
        "clean_spelling", "clean_brand"
    )


def car_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric features and price."""
    return correlation_matrix(
        read_table(spark, data_dir, "cars"), [*NUMERIC_FEATURES, PRICE]
    )


def car_category_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of price for each of brand, body, fuel and drive."""
    priced_cars = filter_complete_cases(
        with_normalized_brand(read_table(spark, data_dir, "cars")), [PRICE]
    )
    effects = one_way_anova(
        priced_cars.unpivot([PRICE], list(CATEGORICAL_FEATURES), "feature", "level"),
        "level",
        PRICE,
        ["feature"],
    )
    return complete(
        create_literal_df(spark, zip(CATEGORICAL_FEATURES), "feature string"),
        effects,
        ["n", "levels"],
    )


def car_variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variance inflation factors (VIF) to detect multicollinearity among the numeric features."""
    cars = filter_complete_cases(read_table(spark, data_dir, "cars"), NUMERIC_FEATURES)
    return variance_inflation_factors(
        spark, compute_moments(cars, NUMERIC_FEATURES), NUMERIC_FEATURES
    )


def encode_car_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense design matrix for price models, with indicator variables for body, fuel and drive."""
    encoded = encode_cars(
        read_table(spark, data_dir, "cars"), new_workspace_path(spark, "car-features")
    )
    return encoded.withColumn("features", as_dense_array("features"))


def sparse_car_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix as sparse ``indices`` and ``values``, which scales to high-cardinality features."""
    encoded = encode_cars(
        read_table(spark, data_dir, "cars"), new_workspace_path(spark, "car-features")
    )
    return encoded.select("car_id", PRICE, "features.*")


def price_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OLS price coefficients with standard errors and significance, or no rows if these are undefined."""
    coefficients = fit_price_model(
        read_table(spark, data_dir, "cars"), new_workspace_path(spark, "price-model")
    )
    return coefficients.dropna(subset="std_error").drop("feature", "level")


def price_ols_evaluate(
    spark: SparkSession, data_dir: str, holdout_from: date = LAST_MONTH
) -> DataFrame:
    """Compute the linear price model's error metrics on the training set and a holdout set of later listings."""
    return evaluate_price_model(
        read_table(spark, data_dir, "cars"),
        holdout_from,
        new_workspace_path(spark, "price-model"),
    )


def price_residual_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the linear price model's residuals by predicted price decile, for diagnostic plots."""
    cars = filter_complete_cases(
        read_table(spark, data_dir, "cars"),
        [*NUMERIC_FEATURES, PRICE],
        LISTED_CATEGORICAL_FEATURES,
    )
    moments = compute_moments(
        cars, [*NUMERIC_FEATURES, PRICE], LISTED_CATEGORICAL_FEATURES
    )
    coefficients = coefficient_table(
        spark,
        moments,
        PRICE,
        (*NUMERIC_FEATURES, *LISTED_CATEGORICAL_FEATURES),
        every_error=False,
    )
    return residuals_by_band(
        predict(cars, materialize(coefficients), LISTED_CATEGORICAL_FEATURES), PRICE
    )


def price_models_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one price model per brand to compare the effects of horsepower, age and mileage."""
    slope_names = {
        "horsepower": "per_horsepower",
        "age_years": "per_year",
        "mileage_km": "per_km",
    }
    cars = with_normalized_brand(read_table(spark, data_dir, "cars")).fillna(
        {"brand": "unknown"}
    )
    models = fit_per_group(
        filter_complete_cases(cars, [*slope_names, PRICE]),
        ["brand"],
        PRICE,
        list(slope_names),
    )
    return models.withColumnsRenamed(slope_names)


def price_backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select price model features by backward elimination, dropping the least significant one at each step."""
    cars = filter_complete_cases(
        read_table(spark, data_dir, "cars"),
        [*NUMERIC_FEATURES, PRICE],
        LISTED_CATEGORICAL_FEATURES,
    )
    moments = compute_moments(
        cars, [*NUMERIC_FEATURES, PRICE], LISTED_CATEGORICAL_FEATURES
    )
    return eliminate_backward(
        spark, moments, PRICE, [*NUMERIC_FEATURES, *LISTED_CATEGORICAL_FEATURES]
    )


def robust_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression for price, which is robust to outliers such as placeholder and inflated prices."""
    features = ["horsepower", "engine_cc", "weight_kg", "age_years", "mileage_km"]
    return fit_huber(
        filter_complete_cases(read_table(spark, data_dir, "cars"), [*features, PRICE]),
        PRICE,
        features,
    )


def car_price_prediction(
    spark: SparkSession, data_dir: str, new_from: date = LAST_MONTH
) -> DataFrame:
    """Train on earlier listings and predict a price for every new listing, including those with missing features."""
    return predict_new_listing_prices(
        read_table(spark, data_dir, "cars"),
        new_from,
        new_workspace_path(spark, "fair-prices"),
    )
