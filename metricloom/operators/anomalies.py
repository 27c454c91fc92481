"""Anomaly detection and alerting for gap-free metric time series.

A detector compares each bucket with a baseline of preceding buckets. The baseline excludes the current
bucket, a value exactly on a bound is not anomalous, and buckets are not scored until the baseline is full.
Window functions run over aggregated series, so partition size depends on the time range, not on event volume.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from metricloom.functions.numbers import safe_divide, total
from metricloom.functions.periods import (
    DAY,
    HOUR,
    MICROSECOND,
    DateOrDatetime,
    tumbling_window,
    in_time_range,
    format_minute,
)
from metricloom.operators.activity import aggregate_counts
from metricloom.operators.grids import dimension_structs
from metricloom.operators.reports import format_metric_value

# A value must cross a bound by more than this, so floating-point error in a flat series does not trigger alerts.
_BOUND_TOLERANCE = 1e-9


class Detector(Protocol):
    """Interface for rules that define the normal range of a bucket."""

    points: int

    def baseline(self, keys: Sequence[str]) -> Column:
        """Return the baseline computed from the previous ``points`` buckets, or null unless all have a value."""

    def limits(self, baseline: Column) -> dict[str, Column]:
        """Return the limit columns, including at least ``expected``, ``lower_bound`` and ``upper_bound``."""

    def reach(self, step: timedelta) -> timedelta:
        """Return the lookback period the baseline needs for buckets of length ``step``."""


@dataclass(frozen=True)
class SigmaBand:
    """Flag values over ``width`` sample standard deviations from the mean of the previous ``points`` buckets."""

    points: int = 24
    width: float = 3.0

    def baseline(self, keys: Sequence[str]) -> Column:
        window = _trailing_window(self.points, *keys)
        stats = F.struct(
            F.avg("value").over(window).alias("mean"),
            F.stddev_samp("value").over(window).alias("sd"),
        )
        return F.when(F.count("value").over(window) == self.points, stats)

    def limits(self, baseline: Column) -> dict[str, Column]:
        mean, stddev = baseline["mean"], baseline["sd"]
        return {
            "expected": mean,
            "standard_deviation": stddev,
            "lower_bound": mean - self.width * stddev,
            "upper_bound": mean + self.width * stddev,
        }

    def reach(self, step: timedelta) -> timedelta:
        return self.points * step


@dataclass(frozen=True)
class QuartileFence:
    """Flag values over ``width`` IQRs outside the quartiles of the previous ``points`` buckets (Tukey 1977)."""

    points: int = 24
    width: float = 1.5

    def baseline(self, keys: Sequence[str]) -> Column:
        return _sorted_values(_trailing_window(self.points, *keys), self.points)

    def limits(self, baseline: Column) -> dict[str, Column]:
        q1, median, q3 = (
            _quantile(baseline, self.points, probability)
            for probability in (0.25, 0.5, 0.75)
        )
        margin = self.width * (q3 - q1)
        return {
            "expected": median,
            "lower_bound": q1 - margin,
            "upper_bound": q3 + margin,
        }

    def reach(self, step: timedelta) -> timedelta:
        return self.points * step


@dataclass(frozen=True)
class SeasonalBand:
    """Flag values that deviate from the seasonal median by more than the fraction ``width``.

    The median is taken over the same time of day on the previous ``points`` days. An absolute
    difference of up to ``min_change`` is never flagged, which avoids false positives on small counts.
    """

    points: int = 7
    width: float = 0.5
    min_change: float = 0.0

    def baseline(self, keys: Sequence[str]) -> Column:
        return _sorted_values(
            _trailing_window(self.points, *keys, F.hour("bucket"), F.minute("bucket")),
            self.points,
        )

    def limits(self, baseline: Column) -> dict[str, Column]:
        median = _quantile(baseline, self.points, 0.5)
        margin = F.greatest(self.width * median, F.lit(self.min_change))
        return {
            "expected": median,
            "lower_bound": median - margin,
            "upper_bound": median + margin,
        }

    def reach(self, step: timedelta) -> timedelta:
        return (
            self.points
            * math.lcm(step // MICROSECOND, DAY // MICROSECOND)
            * MICROSECOND
        )


def detect_anomalies(
    series: DataFrame, detector: Detector, keys: Sequence[str] = ("metric",)
) -> DataFrame:
    """Add the detector's limits, ``is_anomaly`` and the anomaly's ``direction`` (``up`` or ``down``) to a series."""
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    is_scored = F.col("value").isNotNull() & lower.isNotNull()
    return (
        series.withColumn("_baseline", detector.baseline(keys))
        .withColumns(detector.limits(F.col("_baseline")))
        .withColumn("direction", _anomaly_direction(lower, upper))
        .withColumn("is_anomaly", F.when(is_scored, F.col("direction").isNotNull()))
        .drop("_baseline")
    )


def with_run_start(scored_series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``run_start``, the first bucket of each run of consecutive anomalies with the same ``direction``."""
    window = Window.partitionBy(*keys).orderBy("bucket")
    marked_series = scored_series.withColumn(
        "run_start", F.when(_is_run_start(window), F.col("bucket"))
    )
    return marked_series.withColumn("run_start", F.max("run_start").over(window))


def build_alerts(
    scored_series: DataFrame, step: timedelta, keys: Sequence[str] = ("metric",)
) -> DataFrame:
    """Build one alert per run of consecutive same-direction anomalies in the output of ``detect_anomalies``.

    An alert has ``run_start``, ``run_end`` (exclusive), the run's ``max_deviation`` from the expected
    value, and the ``value`` and limits of its first bucket.
    """
    return (
        with_run_start(scored_series, keys)
        .filter("is_anomaly")
        .groupBy(*keys, "run_start", "direction")
        .agg(
            (F.max("bucket") + F.lit(step)).alias("run_end"),
            F.max(F.abs(F.col("value") - F.col("expected"))).alias("max_deviation"),
            *(
                F.min_by(name, "bucket").alias(name)
                for name in ("value", "expected", "lower_bound", "upper_bound")
            ),
        )
    )


def format_alert_text() -> Column:
    """Format the message for a ``build_alerts`` row, using only its first bucket so it is stable as the run grows."""
    return F.format_string(
        "%s went %s at %s UTC: %s against a normal range of %s to %s",
        "metric",
        "direction",
        format_minute("run_start"),
        format_metric_value("value"),
        format_metric_value("lower_bound"),
        format_metric_value("upper_bound"),
    )


def backtest(
    series: DataFrame,
    detectors: Sequence[tuple[str, Detector]],
    keys: Sequence[str] = ("metric",),
) -> DataFrame:
    """Count ``scored`` buckets, ``anomalies`` and ``alerts`` per series, ``detector`` name and ``points``.

    Detectors of the same type that differ only in width share a baseline column.
    """

    def baseline_name(detector: Detector) -> str:
        return f"_{type(detector).__name__}_{detector.points}"

    def build_result_struct(name: str, detector: Detector) -> Column:
        limits = detector.limits(F.col(baseline_name(detector)))
        return F.struct(
            F.lit(detector.points).alias("points"),
            F.lit(name).alias("detector"),
            (F.col("value").isNotNull() & limits["lower_bound"].isNotNull()).alias(
                "scored"
            ),
            _anomaly_direction(limits["lower_bound"], limits["upper_bound"]).alias(
                "direction"
            ),
        )

    detector_by_baseline: Mapping[str, Detector] = {
        baseline_name(detector): detector for _, detector in detectors
    }
    group_keys = [*keys, "points", "detector"]
    return (
        series.withColumns(
            {
                name: detector.baseline(keys)
                for name, detector in detector_by_baseline.items()
            }
        )
        .select(
            *keys,
            "bucket",
            F.inline(
                F.array(
                    *(
                        build_result_struct(name, detector)
                        for name, detector in detectors
                    )
                )
            ),
        )
        .withColumn(
            "opens_run",
            _is_run_start(Window.partitionBy(*group_keys).orderBy("bucket")),
        )
        .groupBy(*group_keys)
        .agg(
            F.count_if("scored").alias("scored"),
            F.count("direction").alias("anomalies"),
            F.count_if("opens_run").alias("alerts"),
        )
    )


def explain_anomalies(
    log: DataFrame,
    metric: str,
    dimensions: Sequence[str],
    start: DateOrDatetime,
    end: DateOrDatetime,
    days: int = 7,
    tolerance: float = 0.5,
) -> DataFrame:
    """Break down each anomalous hour's deviation by the values of each dimension column of ``log``.

    ``metric`` must be a count that is additive across slices. An hour in ``[start, end)`` is anomalous if
    its total differs from the mean of the same hour on the previous ``days`` by more than the fraction
    ``tolerance``. A slice's ``contribution`` is its deviation divided by the total deviation.
    """
    log_in_range = log.filter(in_time_range("ts", start - days * DAY, end)).withColumn(
        "hour", tumbling_window("ts", HOUR).start
    )
    hourly_counts = aggregate_counts(
        log_in_range, [metric], ["hour", *dimensions]
    ).filter(F.col(metric) > 0)
    lag = F.col("lag")
    slices = (
        hourly_counts.select(
            "hour",
            metric,
            F.inline(dimension_structs({name: name for name in dimensions})),
        )
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(days))))
        .withColumn("bucket", F.col("hour") + lag * F.lit(DAY))
        .filter(in_time_range("bucket", start, end))
        .groupBy("bucket", "dimension", "dimension_value")
        .agg(
            total(F.when(lag == 0, F.col(metric))).alias(metric),
            total(F.when(lag > 0, F.col(metric))).alias("earlier"),
        )
    )
    # Scale deviations by ``days`` so they remain integers and compare exactly.
    deviation = days * F.col(metric) - F.col("earlier")
    dimension_window = Window.partitionBy("bucket", "dimension")
    return (
        slices.withColumns(
            {
                "whole_deviation": F.sum(deviation).over(dimension_window),
                "whole_earlier": F.sum("earlier").over(dimension_window),
            }
        )
        .filter(F.abs("whole_deviation") > tolerance * F.col("whole_earlier"))
        .select(
            "bucket",
            "dimension",
            "dimension_value",
            metric,
            (F.col("earlier") / days).alias("expected"),
            safe_divide(deviation, "whole_deviation").alias("contribution"),
        )
    )


def _trailing_window(points: int, *partition_keys: str | Column) -> WindowSpec:
    return (
        Window.partitionBy(*partition_keys).orderBy("bucket").rowsBetween(-points, -1)
    )


def _sorted_values(window: WindowSpec, points: int) -> Column:
    values = F.sort_array(F.collect_list(F.col("value").cast("double")).over(window))
    return F.when(F.count("value").over(window) == points, values)


def _quantile(sorted_values: Column, size: int, probability: float) -> Column:
    position = probability * (size - 1)
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    return low + (position - math.floor(position)) * (high - low)


def _anomaly_direction(lower: Column, upper: Column) -> Column:
    return F.when(F.col("value") - upper > _BOUND_TOLERANCE, "up").when(
        lower - F.col("value") > _BOUND_TOLERANCE, "down"
    )


def _is_run_start(window: WindowSpec) -> Column:
    direction = F.col("direction")
    return direction.isNotNull() & ~direction.eqNullSafe(F.lag(direction).over(window))
