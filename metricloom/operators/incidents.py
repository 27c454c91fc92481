"""Evaluate anomaly detectors against manually reported outage and burst tickets."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.numbers import safe_divide
from metricloom.operators.anomalies import Detector, detect_anomalies, with_run_start
from metricloom.operators.grids import complete
from metricloom.runtime import materialize

_EVALUATION_KEYS = ["metric", "detector"]


def evaluate_detectors(
    series: DataFrame,
    step: timedelta,
    detectors: Mapping[str, Detector],
    tickets: DataFrame,
) -> DataFrame:
    """Return alert and incident counts, precision, recall and mean detection delay per ``metric`` and ``detector``.

    An outage matches an overlapping downward alert, and a burst matches an overlapping upward alert. Other
    tickets, and those outside the series, are ignored. The delay is measured from the incident's start to the
    end of its first flagged bucket, which is the earliest time an alert could have been sent.
    """
    series = materialize(series.withColumn("bucket_end", F.col("bucket") + F.lit(step)))
    detection_dfs = (
        detect_anomalies(series, detector).select(
            F.lit(name).alias("detector"), "metric", "bucket", "bucket_end", "direction"
        )
        for name, detector in detectors.items()
    )
    flagged_df = materialize(
        with_run_start(reduce(DataFrame.union, detection_dfs), _EVALUATION_KEYS).dropna(
            subset="direction"
        )
    )
    eval_ranges_df = series.groupBy("metric").agg(
        F.min("bucket").alias("bucket"), F.max("bucket_end").alias("bucket_end")
    )
    eval_ranges_df = eval_ranges_df.withColumn(
        "detector", F.explode(F.lit(list(detectors)))
    )

    direction = F.when(F.col("kind") == "outage", "down").when(
        F.col("kind") == "burst", "up"
    )
    incidents = tickets.withColumn("direction", direction).filter(
        "start_ts < end_ts AND direction IS NOT NULL"
    )
    incidents = incidents.distinct()
    overlap_condition = "start_ts < bucket_end AND bucket < end_ts"
    expected_df = eval_ranges_df.join(incidents, "metric").filter(overlap_condition)
    matched_df = flagged_df.join(incidents, ["metric", "direction"]).filter(
        overlap_condition
    )
    delay_minutes = (F.col("bucket_end") - F.col("start_ts")).cast(
        "decimal(20,6)"
    ).cast("double") / 60
    delays_df = matched_df.groupBy(*_EVALUATION_KEYS, "incident_id").agg(
        F.min(delay_minutes).alias("minutes")
    )

    stats_dfs = (
        flagged_df.groupBy(*_EVALUATION_KEYS).agg(
            F.count_if(F.col("bucket") == F.col("run_start")).alias("alerts")
        ),
        matched_df.groupBy(*_EVALUATION_KEYS).agg(
            F.count_distinct("run_start").alias("true_alerts")
        ),
        expected_df.groupBy(*_EVALUATION_KEYS).agg(F.count("*").alias("incidents")),
        delays_df.groupBy(*_EVALUATION_KEYS).agg(
            F.count("*").alias("detected"), F.avg("minutes").alias("mean_delay_minutes")
        ),
    )
    count_cols = ["alerts", "true_alerts", "incidents", "detected"]
    rate_cols = safe_divide("true_alerts", "alerts").alias("precision"), safe_divide(
        "detected", "incidents"
    ).alias("recall")
    summary_df = reduce(
        complete, stats_dfs, eval_ranges_df.select(*_EVALUATION_KEYS)
    ).fillna(0, count_cols)
    return summary_df.select(
        *_EVALUATION_KEYS, *count_cols, *rate_cols, "mean_delay_minutes"
    )
