"""Car listing features and a regression model that estimates a fair price for any car."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.text import folded
from metricloom.operators.moments import LeastSquaresFit, compute_moments
from metricloom.operators.profiling import profile_columns
from metricloom.operators.regression import (
    LinearModel,
    absorbed_effects,
    filter_complete_cases,
    predict,
)
from metricloom.runtime import create_literal_df, materialize

PRICE = "price"
NUMERIC_FEATURES = (
    "horsepower",
    "engine_cc",
    "weight_kg",
    "length_mm",
    "doors",
    "age_years",
    "mileage_km",
)
# Sellers select these from a fixed list, whereas brand is free text.
LISTED_CATEGORICAL_FEATURES = ("body", "fuel", "drive")
CATEGORICAL_FEATURES = ("brand", *LISTED_CATEGORICAL_FEATURES)

# Log-transformed, so a 1% increase changes the price by a fixed percentage. Other numeric features act per unit.
_PROPORTIONAL_FEATURES = ("horsepower", "engine_cc", "weight_kg", "length_mm")
# Cap on a level's effect, in standard deviations of log price, so a single-car level cannot fit its own outlier price.
_MAX_EFFECT = 4
_FENCE_WIDTH = 8
_OUTLIER_STD_ERRORS = 2.5


class PlausibleRange(NamedTuple):
    """Valid bounds of a column. Values outside them are treated as placeholders or typos and imputed with ``typical``."""

    low: float
    typical: float
    high: float


def with_normalized_brand(cars: DataFrame) -> DataFrame:
    """Trim ``brand`` and normalize its case; an empty brand becomes null."""
    return cars.withColumn("brand", folded("brand"))


@dataclass(frozen=True)
class PriceModel:
    """A linear model of log price that handles missing and implausible values.

    The inverse hyperbolic sine replaces the logarithm because it is also defined for zero and negative values.
    """

    ranges: dict[str, PlausibleRange]
    coefficients: DataFrame

    @classmethod
    def train(cls, cars: DataFrame) -> "PriceModel":
        """Fit on all priced cars, then refit without the price outliers identified by the first fit."""
        priced_df = filter_complete_cases(cars, [PRICE])
        ranges = _compute_plausible_ranges(priced_df)
        inputs_df = _prepare_model_inputs(priced_df, ranges).select(
            *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, F.asinh(PRICE).alias(PRICE)
        )
        fit, coefficients = _fit_price_model(inputs_df)
        if fit.leaves_error:
            abs_residual = F.abs(F.col(PRICE) - F.col("predicted"))
            inliers_df = predict(inputs_df, coefficients, CATEGORICAL_FEATURES).filter(
                abs_residual <= _OUTLIER_STD_ERRORS * fit.rmse
            )
            refit, refit_coefficients = _fit_price_model(materialize(inliers_df))
            coefficients = refit_coefficients if refit.n else coefficients
        return cls(ranges, coefficients)

    @classmethod
    def from_tables(cls, ranges: DataFrame, coefficients: DataFrame) -> "PriceModel":
        rows = ranges.select("feature", *PlausibleRange._fields).collect()
        return cls(
            {feature: PlausibleRange(*limits) for feature, *limits in rows},
            coefficients,
        )

    def to_tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        rows = ((feature, *limits) for feature, limits in self.ranges.items())
        return (
            create_literal_df(
                spark, rows, "feature string, low double, typical double, high double"
            ),
            self.coefficients,
        )

    def score(self, cars: DataFrame) -> DataFrame:
        """Add ``predicted_price``, clipped to the plausible price range. It is null only for an untrained model."""
        low, _, high = self.ranges[PRICE]
        inputs_df = _prepare_model_inputs(
            cars.withColumn("_car", F.struct(*cars.columns)), self.ranges
        )
        estimate = F.sinh("_estimate")
        price = (
            F.when(estimate < low, low).when(estimate > high, high).otherwise(estimate)
        )
        scored_df = predict(
            inputs_df, self.coefficients, CATEGORICAL_FEATURES, "_estimate"
        )
        return scored_df.select("_car.*", price.alias("predicted_price"))


def _fit_price_model(inputs_df: DataFrame) -> tuple[LeastSquaresFit, DataFrame]:
    """Return the fit and its coefficient table, which includes every level of every categorical feature."""
    moments = compute_moments(
        inputs_df, [*NUMERIC_FEATURES, PRICE], CATEGORICAL_FEATURES
    )
    fit = moments.fit(PRICE, (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES))
    rows = (
        (*term, coefficient)
        for term, coefficient in LinearModel.of(fit).coefficients.items()
    )
    effect_cap = _MAX_EFFECT * math.sqrt(fit.total_squares / max(fit.n, 1))
    effect = F.greatest(F.least("effect", F.lit(effect_cap)), F.lit(-effect_cap))
    effects_df = absorbed_effects(
        moments, PRICE, (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    ).select("feature", "level", effect)
    coefficients = create_literal_df(
        inputs_df.sparkSession, rows, "feature string, level string, coefficient double"
    )
    return fit, coefficients.union(effects_df)


def _compute_plausible_ranges(cars: DataFrame) -> dict[str, PlausibleRange]:
    """Return each numeric column's observed range, clipped to wide Tukey fences unless its exact IQR is zero."""

    def compute_range(stats: Row) -> PlausibleRange:
        margin = _FENCE_WIDTH * (stats.q3 - stats.q1) or math.inf
        low = max(stats.q1 - margin, stats.min_value)
        high = min(stats.q3 + margin, stats.max_value)
        return PlausibleRange(low, stats.median, high)

    profile_df = profile_columns(cars, [*NUMERIC_FEATURES, PRICE]).fillna(0.0)
    return {stats.column_name: compute_range(stats) for stats in profile_df.collect()}


def _prepare_model_inputs(
    cars: DataFrame, ranges: dict[str, PlausibleRange]
) -> DataFrame:
    def prepare_feature(name: str) -> Column:
        low, typical, high = ranges[name]
        imputed = F.when(F.col(name).between(low, high), F.col(name)).otherwise(typical)
        return F.asinh(imputed) if name in _PROPORTIONAL_FEATURES else imputed

    return (
        with_normalized_brand(cars)
        .withColumns({name: prepare_feature(name) for name in NUMERIC_FEATURES})
        .fillna("", CATEGORICAL_FEATURES)
    )
