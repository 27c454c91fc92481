"""Metric time series in long format: ``(keys..., metric, bucket, value)``."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.numbers import safe_divide
from metricloom.functions.periods import (
    DateOrDatetime,
    as_datetime,
    tumbling_window,
    floor_datetime,
    in_time_range,
    timestamp_literal,
)
from metricloom.operators.activity import (
    aggregate_counts,
    build_slice_rollup,
    with_ratios,
)
from metricloom.operators.grids import complete, fill_gaps
from metricloom.operators.users import enrich_users
from metricloom.runtime import get_parallelism

DAY_AND_WEEK_LAGS = {"day": 1, "week": 7}
SLICE_KEYS = ("dimension", "dimension_value")
# Both the name and the only value of the dimension that covers all users.
ALL_USERS_LABEL = "all"


def bucket_grid(
    spark: SparkSession, step: timedelta, start: DateOrDatetime, end: DateOrDatetime
) -> DataFrame:
    """Return one row per complete ``bucket`` in ``[start, end)``."""
    num_buckets = max((as_datetime(end) - as_datetime(start)) // step, 0)
    return spark.range(0, num_buckets, numPartitions=1).select(
        (timestamp_literal(start) + F.col("id") * F.lit(step)).alias("bucket")
    )


def bucket_metrics(
    events: DataFrame,
    metrics: Sequence[str],
    step: timedelta,
    start: DateOrDatetime,
    end: DateOrDatetime,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events into one row per group and complete bucket in ``[start, end)``, with a column per metric.

    Empty buckets get zero counts and null ratios so that outages stay visible. A partial
    final bucket is excluded because it would look like a drop.
    """
    end = _last_complete_bucket_end(step, start, end)
    bucketed = events.filter(in_time_range("ts", start, end)).withColumn(
        "bucket", tumbling_window("ts", step).start
    )
    counts = aggregate_counts(bucketed, metrics, [*by, "bucket"])
    if by:
        filled = fill_gaps(
            counts,
            by,
            "bucket",
            timestamp_literal(start),
            timestamp_literal(end - step),
            F.lit(step),
        )
    else:
        filled = complete(
            bucket_grid(events.sparkSession, step, start, end),
            counts,
            counts.columns[1:],
        )
    return with_ratios(filled, metrics)


def build_series(
    events: DataFrame,
    metrics: Sequence[str],
    step: timedelta,
    start: DateOrDatetime,
    end: DateOrDatetime,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``bucket_metrics`` in long format. ``value`` is a bigint unless one of the metrics is a ratio."""
    wide_df = bucket_metrics(events, metrics, step, start, end, by)
    return to_long(wide_df, metrics).select(*by, "metric", "bucket", "value")


def slice_counts(
    events: DataFrame,
    users: DataFrame,
    count_metrics: Sequence[str],
    dimensions: Sequence[str],
    step: timedelta,
) -> DataFrame:
    """Build count series for each user profile ``dimension`` and ``dimension_value``, omitting empty buckets."""
    attributes = [name for name in dimensions if name != ALL_USERS_LABEL]
    bucketed = enrich_users(events, users, attributes).withColumn(
        "bucket", tumbling_window("ts", step).start
    )
    slices = build_slice_rollup(
        "bucket",
        {name: F.lit(name) if name == ALL_USERS_LABEL else name for name in dimensions},
    )
    return to_long(
        aggregate_counts(
            bucketed, count_metrics, ["bucket", *attributes], slices, events.count()
        ),
        count_metrics,
    )


def fill_series_gaps(
    series: DataFrame, step: timedelta, start: DateOrDatetime, end: DateOrDatetime
) -> DataFrame:
    """Restrict each count series to the complete buckets in ``[start, end)`` and fill missing buckets with 0."""
    end = _last_complete_bucket_end(step, start, end)
    keys = [name for name in series.columns if name not in ("bucket", "value")]
    # Gap filling greatly expands sparse series, so Spark must not derive the partition count from the input size.
    filtered = series.filter(in_time_range("bucket", start, end)).repartition(
        get_parallelism(series.sparkSession), *keys
    )
    return fill_gaps(
        filtered,
        keys,
        "bucket",
        timestamp_literal(start),
        timestamp_literal(end - step),
        F.lit(step),
    )


def to_long(wide_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot the ``metrics`` columns into rows of ``metric`` and ``value``.

    Unlike ``DataFrame.unpivot``, this preserves partitioning, so a per-series window needs no extra shuffle.
    """
    metric_structs = F.array(
        *(
            F.struct(F.lit(name).alias("metric"), F.col(name).alias("value"))
            for name in metrics
        )
    )
    return wide_df.select(
        *(name for name in wide_df.columns if name not in metrics),
        F.inline(metric_structs),
    )


def compare_periods(
    daily_series: DataFrame,
    keys: Sequence[str],
    lags: Mapping[str, int] = DAY_AND_WEEK_LAGS,
) -> DataFrame:
    """Compare each ``value`` of a daily series with the value a fixed number of days earlier.

    For each named lag this adds ``<name>_before``, ``diff_<name>`` and the relative
    ``change_<name>``. They are null if the series has no row on that exact date.
    """
    date_window = Window.partitionBy(*keys).orderBy(F.unix_date("day"))

    def get_lagged_value(days: int) -> Column:
        return F.first("value").over(date_window.rangeBetween(-days, -days))

    return (
        daily_series.withColumns(
            {f"{name}_before": get_lagged_value(days) for name, days in lags.items()}
        )
        .withColumns(
            {f"diff_{name}": F.col("value") - F.col(f"{name}_before") for name in lags}
        )
        .withColumns(
            {
                f"change_{name}": safe_divide(f"diff_{name}", f"{name}_before")
                for name in lags
            }
        )
    )


def weekly_seasonality(
    series: DataFrame, keys: Sequence[str] = ("metric",)
) -> DataFrame:
    """Return the median (``typical``) and maximum (``peak``) of each series by ``weekday`` (Monday = 1) and ``hour``."""
    grouped = series.groupBy(
        *keys,
        (F.weekday("bucket") + 1).alias("weekday"),
        F.hour("bucket").alias("hour"),
    )
    return grouped.agg(F.median("value").alias("typical"), F.max("value").alias("peak"))


def _last_complete_bucket_end(
    step: timedelta, start: DateOrDatetime, end: DateOrDatetime
) -> datetime:
    if floor_datetime(start, step) != as_datetime(start):
        raise ValueError(f"{start} is not the start of a bucket of {step}")
    return floor_datetime(end, step)
