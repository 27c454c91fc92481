"""Forecast the expected range of hourly counts from their daily and weekly seasonality."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.numbers import zero_if_null, safe_divide
from metricloom.functions.periods import (
    WEEK,
    DateOrDatetime,
    in_time_range,
    timestamp_literal,
)

# Converts the median absolute deviation (MAD) to a standard deviation for normally distributed errors.
MAD_SCALE_FACTOR = 1.4826
# Standard deviation of the square root of a Poisson count, used as the noise floor.
SQRT_COUNT_STDDEV = 0.5

# Ratio of the variance of the sample median to that of the sample mean for normally distributed values.
_MEDIAN_VARIANCE_FACTOR = math.pi / 2
_TREND_DAMPING = 0.8
_WEEKLY_DECAY = 0.5


def forecast_bands(
    series: DataFrame,
    cutoff: DateOrDatetime,
    keys: Sequence[str] = ("metric",),
    width: float = 3.0,
) -> DataFrame:
    """Fit on the hours before ``cutoff`` and return a ``forecast``, bounds and ``is_anomaly`` for the remaining hours.

    Log counts are decomposed into a weekly level and effects for hour of day, weekday and their
    interaction using Tukey's median polish, so past bursts and outages do not distort the seasonality.
    The bounds are ``width`` robust standard deviations from the forecast on the square-root scale,
    where low- and high-traffic hours have similar variance.
    """
    is_training = in_time_range("bucket", end=cutoff)
    week = F.floor(
        (F.col("bucket") - timestamp_literal(cutoff)).cast("bigint")
        / WEEK.total_seconds()
    )
    # Repartition by series key once, so all the windows below share one shuffle.
    model_df = series.repartition(*keys).withColumns(
        {
            "_rest": F.when(is_training, F.log1p("value")),
            "_rhythm": F.lit(0.0),
            "_week": week,
        }
    )
    hour = F.hour("bucket")
    weekday = F.weekday("bucket")
    for season_cols in ([hour], [weekday], [hour, weekday]):
        model_df = _extract_seasonality(model_df, keys, season_cols)

    sqrt_forecast = F.sqrt("forecast")
    margin = F.col("_reach")
    median_abs_error = F.median(
        F.when(is_training, F.abs(F.sqrt("value") - sqrt_forecast))
    ).over(Window.partitionBy(*keys))
    return (
        _with_level(model_df, keys)
        .withColumn(
            "forecast",
            F.greatest(F.expm1(F.col("_level") + F.col("_rhythm")), F.lit(0.0)),
        )
        .withColumn(
            "_reach",
            width
            * F.greatest(MAD_SCALE_FACTOR * median_abs_error, F.lit(SQRT_COUNT_STDDEV)),
        )
        .filter(~is_training)
        .select(
            *series.columns,
            "forecast",
            F.pow(F.greatest(sqrt_forecast - margin, F.lit(0.0)), 2).alias(
                "lower_bound"
            ),
            F.pow(sqrt_forecast + margin, 2).alias("upper_bound"),
        )
        .withColumn(
            "is_anomaly",
            ~F.col("value").between(F.col("lower_bound"), F.col("upper_bound")),
        )
    )


def _extract_seasonality(
    model_df: DataFrame, keys: Sequence[str], season_cols: Sequence[Column]
) -> DataFrame:
    """Move each season's median, shrunk for noise, from the residual ``_rest`` to the seasonal component ``_rhythm``."""
    series_window = Window.partitionBy(*keys)
    season_window = Window.partitionBy(*keys, *season_cols)
    residual = F.col("_rest")
    median = F.col("_median")
    effect = F.col("_effect")
    robust_stddev = MAD_SCALE_FACTOR * F.median(F.abs(residual - median)).over(
        series_window
    )
    noise_variance = safe_divide(
        _MEDIAN_VARIANCE_FACTOR * F.pow(robust_stddev, 2), "_observed"
    )
    shrinkage_factor = F.greatest(
        1 - safe_divide(noise_variance, F.avg(median * median).over(series_window)),
        F.lit(0.0),
    )
    return (
        model_df.withColumns(
            {
                "_median": zero_if_null(F.median(residual).over(season_window)),
                "_observed": F.count(residual).over(season_window),
            }
        )
        .withColumn("_effect", shrinkage_factor * median)
        .withColumns({"_rest": residual - effect, "_rhythm": F.col("_rhythm") + effect})
    )


def _with_level(model_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_level``: the median residual for past weeks, or a recency-weighted level plus damped trend for later weeks."""
    series_window = Window.partitionBy(*keys)
    week = F.col("_week")
    level = F.col("_level")
    trend = F.col("_trend")
    recency_weight = F.when(level.isNotNull(), F.pow(F.lit(_WEEKLY_DECAY), -week))
    level_at_cutoff = zero_if_null(
        safe_divide(
            F.sum(recency_weight * (level - trend * week)).over(series_window),
            F.sum(recency_weight).over(series_window),
        )
    )
    return (
        model_df.withColumn(
            "_level", F.median("_rest").over(Window.partitionBy(*keys, week))
        )
        .withColumn(
            "_trend",
            _TREND_DAMPING
            * zero_if_null(F.regr_slope(level, week).over(series_window)),
        )
        .withColumn("_level", F.coalesce(level, level_at_cutoff + trend * week))
    )
