"""Metric series, anomaly detection and alerts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.periods import HOUR, QUARTER_HOUR, WEEK
from metricloom.jobs.alerts import (
    MONITORED_COUNTS,
    MONITORED_METRICS,
    raise_alerts,
    raise_slice_alerts,
)
from metricloom.operators.activity import build_activity_log
from metricloom.operators.anomalies import (
    QuartileFence,
    SeasonalBand,
    SigmaBand,
    backtest,
    detect_anomalies,
    explain_anomalies,
)
from metricloom.operators.forecasting import forecast_bands
from metricloom.operators.incidents import evaluate_detectors
from metricloom.operators.joint_anomalies import score_joint_anomalies
from metricloom.operators.series import (
    SLICE_KEYS,
    build_series,
    fill_series_gaps,
    slice_counts,
)
from metricloom.operators.users import enrich_users
from metricloom.plans.dates import AS_OF, FEED_START, LAST_MONTH
from metricloom.runtime import new_workspace_path
from metricloom.sources.files import filter_by_period, read_table, read_tables

_BOUND_COLUMNS = ("lower_bound", "upper_bound", "is_anomaly")


def metric_series(
    spark: SparkSession, data_dir: str, start: date = FEED_START, end: date = AS_OF
) -> DataFrame:
    """Build gap-filled 15-minute series of the main metrics, so that outages appear as zeros."""
    return build_series(
        _read_activity_log(spark, data_dir, start, end),
        MONITORED_METRICS,
        QUARTER_HOUR,
        start,
        end,
    ).select("bucket", "metric", "value")


def anomaly_sigma(
    spark: SparkSession, data_dir: str, start: date = FEED_START, end: date = AS_OF
) -> DataFrame:
    """Flag hourly feed metrics per OS that fall outside the three-sigma band of the preceding day."""
    series = _build_hourly_feed_series(
        spark, data_dir, "os", ("users", "views", "likes", "ctr"), start, end
    )
    return detect_anomalies(series, SigmaBand(), ["os", "metric"]).select(
        *series.columns,
        F.col("expected").alias("baseline_mean"),
        F.col("standard_deviation").alias("baseline_sd"),
        "is_anomaly",
    )


def anomaly_iqr(
    spark: SparkSession, data_dir: str, start: date = FEED_START, end: date = AS_OF
) -> DataFrame:
    """Flag hourly feed metrics per region that fall outside the interquartile fences of the preceding day."""
    series = _build_hourly_feed_series(
        spark, data_dir, "region", ("users", "views", "likes"), start, end
    )
    return detect_anomalies(series, QuartileFence(), ["region", "metric"]).select(
        *series.columns, *_BOUND_COLUMNS
    )


def anomaly_seasonal(
    spark: SparkSession, data_dir: str, start: date = FEED_START, end: date = AS_OF
) -> DataFrame:
    """Flag hours that deviate from the same time of day in the previous week, to account for daily seasonality."""
    metrics = ("feed_users", "views", "likes", "messages", "senders")
    series = build_series(
        _read_activity_log(spark, data_dir, start, end), metrics, HOUR, start, end
    )
    return detect_anomalies(series, SeasonalBand()).select(
        *series.columns, "expected", *_BOUND_COLUMNS
    )


def anomaly_slice_breakdown(
    spark: SparkSession, data_dir: str, start: date = FEED_START, end: date = AS_OF
) -> DataFrame:
    """Break down each anomalous hour of feed views after the first week by gender, OS and region."""
    feed, users = read_tables(spark, data_dir, "feed_actions", "app_users")
    dimensions = ("gender", "os", "region")
    views = build_activity_log(
        filter_by_period(feed, start, end).filter(F.col("action") == "view")
    )
    return explain_anomalies(
        enrich_users(views, users, dimensions), "views", dimensions, start + WEEK, end
    )


def alert_threshold_backtest(
    spark: SparkSession, data_dir: str, start: date = FEED_START, end: date = AS_OF
) -> DataFrame:
    """Count the anomalies and alerts that each detector and threshold would have raised on historical data."""
    series = build_series(
        _read_activity_log(spark, data_dir, start, end),
        MONITORED_COUNTS,
        HOUR,
        start,
        end,
    )
    detectors = [
        (f"{name}_{width}", detector_cls(hours, width))
        for hours in (24, 168)
        for name, detector_cls, widths in (
            ("sigma", SigmaBand, (2, 3, 4)),
            ("iqr", QuartileFence, (1.5, 3)),
        )
        for width in widths
    ]
    return backtest(series, detectors).withColumnRenamed("points", "baseline_hours")


def alert_incident_review(
    spark: SparkSession, data_dir: str, start: date = FEED_START, end: date = AS_OF
) -> DataFrame:
    """Evaluate the precision, recall and delay of each detector on each hourly metric against on-call tickets."""
    series = build_series(
        _read_activity_log(spark, data_dir, start, end),
        MONITORED_COUNTS,
        HOUR,
        start,
        end,
    )
    detectors = {
        "sigma": SigmaBand(),
        "iqr": QuartileFence(),
        "seasonal": SeasonalBand(),
    }
    return evaluate_detectors(
        series, HOUR, detectors, read_table(spark, data_dir, "incidents")
    )


def metric_forecast_bands(
    spark: SparkSession, data_dir: str, start: date = FEED_START, end: date = AS_OF
) -> DataFrame:
    """Forecast hourly expected ranges for the last week from earlier weeks and compare them with the actual counts."""
    series = build_series(
        _read_activity_log(spark, data_dir, start, end),
        ("views", "likes", "messages"),
        HOUR,
        start,
        end,
    )
    return forecast_bands(series, end - WEEK)


def joint_anomaly_scores(
    spark: SparkSession, data_dir: str, start: date = FEED_START, end: date = AS_OF
) -> DataFrame:
    """Compute an hourly multivariate anomaly score over the metrics of all gender, OS and region slices."""
    log = _read_activity_log(spark, data_dir, start, end)
    users = read_table(spark, data_dir, "app_users")
    counts = slice_counts(
        log, users, MONITORED_COUNTS, ("gender", "os", "region"), HOUR
    )
    counts_by_slice = counts.withColumn("slice", F.concat_ws("=", *SLICE_KEYS)).drop(
        *SLICE_KEYS
    )
    return score_joint_anomalies(fill_series_gaps(counts_by_slice, HOUR, start, end))


def _read_activity_log(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    logs = read_tables(spark, data_dir, "feed_actions", "messages")
    return build_activity_log(*(filter_by_period(log, start, end) for log in logs))


def _build_hourly_feed_series(
    spark: SparkSession,
    data_dir: str,
    attribute: str,
    metrics: Sequence[str],
    start: date,
    end: date,
) -> DataFrame:
    feed, users = read_tables(spark, data_dir, "feed_actions", "app_users")
    log = enrich_users(
        build_activity_log(filter_by_period(feed, start, end)), users, [attribute]
    )
    return build_series(log, metrics, HOUR, start, end, [attribute])
