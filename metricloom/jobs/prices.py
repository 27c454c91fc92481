"""Car pricing jobs: analyze price drivers, and fit, save and apply price models."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.numbers import finite_or_null
from metricloom.operators.cleaning import first_matching_reason
from metricloom.operators.moments import compute_moments
from metricloom.operators.pricing import (
    CATEGORICAL_FEATURES,
    LISTED_CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    PRICE,
    PriceModel,
    with_normalized_brand,
)
from metricloom.operators.regression import (
    LinearModel,
    coefficient_table,
    filter_complete_cases,
    encode_features,
    summarize_fit,
    prediction_errors,
    rank_features,
)
from metricloom.operators.significance import ALPHA
from metricloom.sources.files import read_table
from metricloom.sources.schemas import validate_table_schema
from metricloom.sources.tables import publish, publish_tables

_log = logging.getLogger(__name__)


def analyze_prices(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Rank the features of ``cars`` by the price variance each explains after controlling for the others.

    Writes ``cars_left_out`` (excluded rows counted by first matching reason), ``price_coefficients``, ``price_fit``
    and ``feature_ranking``.
    """
    cars = with_normalized_brand(read_table(spark, data_dir, "cars"))
    features = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    reason = first_matching_reason(
        no_price=finite_or_null(PRICE).isNull(),
        **{f"no_{name}": F.col(name).isNull() for name in features},
    )
    exclusion_counts = (
        cars.groupBy(reason.alias("reason")).agg(F.count("*").alias("cars")).dropna()
    )

    complete_cases = filter_complete_cases(
        cars, [*NUMERIC_FEATURES, PRICE], CATEGORICAL_FEATURES
    )
    moments = compute_moments(
        complete_cases, [*NUMERIC_FEATURES, PRICE], CATEGORICAL_FEATURES
    )
    ranking = rank_features(spark, moments, PRICE, features)
    ranking = ranking.withColumns(
        {"affects_price": F.col("p_value") < ALPHA, "driver_rank": F.col("rank")}
    )
    saved_ranking, *_ = publish_tables(
        output,
        feature_ranking=ranking.drop("rank"),
        price_coefficients=coefficient_table(
            spark, moments, PRICE, features, every_error=False
        ),
        price_fit=summarize_fit(spark, moments.fit(PRICE, features)),
        cars_left_out=exclusion_counts,
    )
    return saved_ranking


def encode_cars(cars: DataFrame, output: str) -> DataFrame:
    """Return the sparse design matrix of complete, priced cars. Writes the index-to-name map to ``feature_layout``."""
    complete_cases = filter_complete_cases(
        validate_table_schema(cars, "cars"),
        [*NUMERIC_FEATURES, PRICE],
        LISTED_CATEGORICAL_FEATURES,
    )
    encoded, layout = encode_features(
        complete_cases, NUMERIC_FEATURES, LISTED_CATEGORICAL_FEATURES
    )
    publish(layout, output, "feature_layout")
    return encoded.select("car_id", PRICE, "features")


def fit_price_model(
    cars: DataFrame,
    output: str,
    categories: Sequence[str] = LISTED_CATEGORICAL_FEATURES,
) -> DataFrame:
    """Fit the price by least squares, and save and return ``price_coefficients``.

    ``price_fit`` describes the fit. If terms are exactly collinear it names them, a warning is logged,
    and no coefficients are saved, because they would be arbitrary.
    """
    spark = cars.sparkSession
    complete_cases = filter_complete_cases(
        validate_table_schema(cars, "cars"), [*NUMERIC_FEATURES, PRICE], categories
    )
    moments = compute_moments(complete_cases, [*NUMERIC_FEATURES, PRICE], categories)
    features = (*NUMERIC_FEATURES, *categories)
    fit = moments.fit(PRICE, features)
    if fit.n and fit.collinear:
        _log.warning(
            "no unique price model; collinear terms: %s",
            ", ".join(term.name for term in fit.collinear),
        )
    coefficients = coefficient_table(spark, moments, PRICE, features).filter(
        F.lit(fit.unique)
    )
    saved_coefficients, _ = publish_tables(
        output, price_coefficients=coefficients, price_fit=summarize_fit(spark, fit)
    )
    return saved_coefficients


def evaluate_price_model(cars: DataFrame, holdout_from: date, output: str) -> DataFrame:
    """Fit and save a numeric-only model on cars listed before ``holdout_from``; return its errors per ``split``."""
    is_train = F.col("listed_on") < holdout_from
    model = LinearModel.from_table(
        fit_price_model(cars.filter(is_train), output, categories=())
    )
    scored = cars.withColumns(
        {
            "split": F.when(is_train, "train").otherwise("holdout"),
            "predicted": model.prediction(),
        }
    )
    return prediction_errors(
        scored, PRICE, "predicted", len(model.coefficients), ["split"]
    )


def predict_new_listing_prices(
    cars: DataFrame, new_from: date, output: str
) -> DataFrame:
    """Train on cars listed before ``new_from`` and predict prices for those listed on or after it.

    Saves the model (``price_model_ranges``, ``price_model_terms``) and scores the new listings with the saved
    copy. Writes the predictions to ``predicted_prices`` and their error metrics to ``prediction_errors``.
    """
    cars = validate_table_schema(cars, "cars")
    is_new = F.col("listed_on") >= new_from
    ranges, terms = PriceModel.train(cars.filter(~is_new)).to_tables(cars.sparkSession)
    model = PriceModel.from_tables(
        *publish_tables(output, price_model_ranges=ranges, price_model_terms=terms)
    )
    predictions = publish(
        model.score(cars.filter(is_new)).select("car_id", PRICE, "predicted_price"),
        output,
        "predicted_prices",
    )
    publish(
        prediction_errors(
            predictions, PRICE, "predicted_price", model.coefficients.count()
        ),
        output,
        "prediction_errors",
    )
    return predictions
