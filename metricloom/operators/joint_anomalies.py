"""Multivariate anomaly detection on the hourly metrics of user slices.

The covariance model is low-rank plus block-diagonal: all slices share app-wide variation, and the remaining
variation is correlated only within a slice. Each slice is fitted independently on data bounded by the time range,
so the model scales to any number of slices, and an anomaly in a small slice is not diluted by the others.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.distributions import chi_square_p_value, normal_p_value
from metricloom.functions.numbers import zero_if_null, safe_divide
from metricloom.operators.forecasting import MAD_SCALE_FACTOR, SQRT_COUNT_STDDEV
from metricloom.runtime import materialize

_INLIER_MAX_DEVIATIONS = 4.0
_MIN_SHRINKAGE = 0.02


def score_joint_anomalies(series: DataFrame, alpha: float = 1e-4) -> DataFrame:
    """Score each hour of gap-free counts ``(slice, metric, bucket, value)`` by its most anomalous slice.

    Each count is converted to a z-score against its seasonal baseline (hour of day, weekday or weekend). A
    slice's ``score`` is the squared Mahalanobis distance of its z-scores from their expectation given the other
    slices. ``is_anomaly`` is true if the chi-square ``p_value``, Bonferroni-corrected for the number of slices, is
    below ``alpha``. ``only_jointly`` flags anomalies where even the hour's largest z-score (``max_abs_z``) is not
    significant at that level. ``top_series`` names the slice and metric that contribute most to the score.
    """
    z_scores = materialize(_compute_z_scores(series))
    totals = z_scores.groupBy("metric", "bucket").agg(
        F.sum("z").alias("total"), F.count("*").alias("slices")
    )
    other_slices_mean = zero_if_null(
        safe_divide(F.col("total") - F.col("z"), F.col("slices") - 1)
    ).alias("elsewhere")
    slice_scores = _fit_slice_covariances(
        z_scores.join(totals, ["metric", "bucket"]).select(
            *z_scores.columns, other_slices_mean
        )
    )
    hourly_scores = slice_scores.groupBy("bucket").agg(
        F.max(F.struct("score", "top_series", "metrics")).alias("worst"),
        F.max("max_abs_z").alias("max_abs_z"),
        F.count("*").alias("slices"),
        F.sum("metrics").alias("series"),
    )
    p_value = F.least(
        chi_square_p_value("worst.score", "worst.metrics") * F.col("slices"), F.lit(1.0)
    )
    return (
        hourly_scores.withColumn("p_value", p_value)
        .withColumn("is_anomaly", F.col("p_value") < alpha)
        .withColumn(
            "only_jointly",
            F.col("is_anomaly")
            & (normal_p_value("max_abs_z") * F.col("series") >= alpha),
        )
        .select(
            "bucket",
            "worst.score",
            "max_abs_z",
            "worst.top_series",
            "p_value",
            "is_anomaly",
            "only_jointly",
        )
    )


def _compute_z_scores(series: DataFrame) -> DataFrame:
    """Compute z-scores of square-root counts around their seasonal median, excluding outliers from the scale."""
    series_window = Window.partitionBy("slice", "metric")
    seasonal_window = Window.partitionBy(
        "slice", "metric", F.hour("bucket"), F.weekday("bucket") >= 5
    )
    deviation = F.col("deviation")
    mad_stddev = F.greatest(
        MAD_SCALE_FACTOR * F.median(F.abs(deviation)).over(series_window),
        F.lit(SQRT_COUNT_STDDEV),
    )
    inlier_stddev = F.sqrt(
        F.avg(F.when(F.col("calm"), deviation * deviation)).over(series_window)
    )
    z = zero_if_null(
        safe_divide(deviation, F.greatest(inlier_stddev, F.lit(SQRT_COUNT_STDDEV)))
    )
    return (
        series.repartition("slice", "metric")
        .withColumn(
            "deviation",
            F.sqrt("value") - F.median(F.sqrt("value")).over(seasonal_window),
        )
        .withColumn("calm", F.abs(deviation) <= _INLIER_MAX_DEVIATIONS * mad_stddev)
        .select("slice", "metric", "bucket", z.alias("z"))
    )


def _fit_slice_covariances(z_scores: DataFrame) -> DataFrame:
    """Fit each slice's covariance on its inlier hours, then score every hour given the other slices' mean z-scores."""

    # Nested so that it is pickled by value and executors do not need the package installed.
    def score_slice(slice_pdf: pd.DataFrame) -> pd.DataFrame:
        hourly_pdf = slice_pdf.pivot(
            index="bucket", columns="metric", values=["z", "elsewhere"]
        )
        values = hourly_pdf.to_numpy()
        metrics = hourly_pdf["z"].columns
        num_metrics = len(metrics)
        num_columns = values.shape[1]
        inliers = values[(np.abs(values) <= _INLIER_MAX_DEVIATIONS).all(axis=1)]
        shrinkage = max(num_columns / (num_columns + len(inliers)), _MIN_SHRINKAGE)
        covariance = (1 - shrinkage) * inliers.T @ inliers / max(
            len(inliers), 1
        ) + shrinkage * np.eye(num_columns)
        # Use unit variance so that counts are never modelled as less variable than sampling noise.
        covariance[np.diag_indices(num_metrics)] = 1
        precision = np.linalg.inv(covariance)
        weighted_residuals = values @ precision[:, :num_metrics]
        contributions = (
            weighted_residuals
            * np.linalg.solve(
                precision[:num_metrics, :num_metrics], weighted_residuals.T
            ).T
        )
        return pd.DataFrame(
            {
                "bucket": hourly_pdf.index,
                "score": contributions.sum(axis=1),
                "top_series": f"{slice_pdf['slice'].iloc[0]} "
                + metrics[contributions.argmax(axis=1)],
                "max_abs_z": np.abs(values[:, :num_metrics]).max(axis=1),
                "metrics": num_metrics,
            }
        )

    schema = "bucket timestamp_ntz, score double, top_series string, max_abs_z double, metrics bigint"
    return z_scores.groupBy("slice").applyInPandas(score_slice, schema)
