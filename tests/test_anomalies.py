"""Tests for time series, anomaly detectors and forecasts, using synthetic series with injected anomalies."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricloom.functions.periods import HOUR, WEEK
from metricloom.operators.activity import build_activity_log
from metricloom.operators.anomalies import (
    QuartileFence,
    SeasonalBand,
    SigmaBand,
    build_alerts,
    detect_anomalies,
)
from metricloom.operators.forecasting import forecast_bands
from metricloom.operators.joint_anomalies import score_joint_anomalies
from metricloom.operators.series import build_series
from metricloom.plans.alerting.queries import (
    joint_anomaly_scores,
    metric_forecast_bands,
)
from metricloom.runtime import create_literal_df
from tests.building import action, at, create_raw_df, write_tables
from tests.comparing import assert_same_rows, run_reference_sql

START = at("05-01")


def create_hourly_series(spark, values, **extra_series):
    rows = [
        (metric, START + hour * HOUR, value)
        for metric, series in ({"m": values} | extra_series).items()
        for hour, value in enumerate(series)
    ]
    return create_literal_df(
        spark, rows, "metric string, bucket timestamp_ntz, value double"
    )


@pytest.mark.parametrize(
    ("detector", "value", "bounds", "is_anomaly"),
    [
        (SigmaBand(8), 15, (7.914314, 15.085686), False),
        (QuartileFence(8), 15, (8.5, 14.5), True),
        (QuartileFence(8), 14.5, (8.5, 14.5), False),
        (QuartileFence(8), None, (8.5, 14.5), None),
    ],
)
def test_bounds_use_only_preceding_points(spark, detector, value, bounds, is_anomaly):
    series_df = create_hourly_series(spark, [10, 12, 11, 13, 12, 11, 10, 13, value])
    *history, latest = detect_anomalies(series_df, detector).orderBy("bucket").collect()
    assert {row.is_anomaly for row in history} == {None}
    assert ((latest.lower_bound, latest.upper_bound), latest.is_anomaly) == (
        pytest.approx(bounds),
        is_anomaly,
    )


def test_constant_series_has_no_anomalies(spark):
    assert (
        detect_anomalies(create_hourly_series(spark, [0.1] * 60), SigmaBand())
        .where("is_anomaly")
        .isEmpty()
    )


def test_seasonal_band_flags_only_missing_daily_peak(spark):
    daily_pattern = [5] * 12 + [500] + [5] * 11
    anomalies_df = detect_anomalies(
        create_hourly_series(spark, daily_pattern * 8 + [5] * 24), SeasonalBand()
    ).where("is_anomaly")
    assert_same_rows(
        anomalies_df.select("bucket", "direction").collect(),
        [(at("05-09 12:00"), "down")],
    )


def test_anomaly_run_ends_when_direction_changes(spark):
    scored_df = detect_anomalies(
        create_hourly_series(spark, [10] * 24 + [20, 30, 0, 10, 0]), QuartileFence()
    )
    alerts_df = build_alerts(scored_df, HOUR).select(
        "run_start", "run_end", "direction", "value", "max_deviation"
    )
    expected = [
        (at("05-02 00:00"), at("05-02 02:00"), "up", 20.0, 20.0),
        (at("05-02 02:00"), at("05-02 03:00"), "down", 0.0, 10.0),
        (at("05-02 04:00"), at("05-02 05:00"), "down", 0.0, 10.0),
    ]
    assert_same_rows(alerts_df.collect(), expected)


def test_series_contains_only_complete_buckets(spark):
    activity_df = build_activity_log(
        create_raw_df(
            spark, "feed_actions", [action(1, START), action(2, at("05-01 02:10"))]
        )
    )
    series_df = build_series(
        activity_df, ["views"], HOUR, START, at("05-01 02:30")
    ).orderBy("bucket")
    assert [row.value for row in series_df.collect()] == [1, 0]
    with pytest.raises(ValueError, match="not the start of a bucket"):
        build_series(activity_df, ["views"], HOUR, at("05-01 00:30"), at("05-02"))
    with pytest.raises(ValueError, match="unknown metrics"):
        build_series(activity_df, ["clicks"], HOUR, START, at("05-02"))


def test_forecasts_cover_full_week_and_beat_seasonal_naive_baseline(
    spark, large_sample_dir
):
    actual = run_reference_sql(
        large_sample_dir, "SELECT * FROM ($hourly_series) WHERE metric <> 'ctr'"
    )
    naive_forecast = actual.assign(bucket=actual.bucket + WEEK).rename(
        columns={"value": "week_before"}
    )
    bands = (
        metric_forecast_bands(spark, large_sample_dir)
        .toPandas()
        .merge(actual)
        .merge(naive_forecast)
    )
    assert bands.groupby("metric").size().to_dict() == {
        "likes": 168,
        "messages": 168,
        "views": 168,
    }
    for _, week in bands.groupby("metric"):
        assert week.is_anomaly.mean() <= 0.1
        assert (week.upper_bound - week.lower_bound).mean() <= 2 * week.value.mean()
        assert (week.value - week.forecast).abs().median() <= (
            week.value - week.week_before
        ).abs().median()


def test_forecast_bands_are_ordered_on_all_datasets(spark, data_dir):
    bands = metric_forecast_bands(spark, data_dir).collect()
    assert len(bands) == 3 * 168
    for row in bands:
        assert 0 <= row.lower_bound <= row.forecast <= row.upper_bound
        assert row.is_anomaly is not (row.lower_bound <= row.value <= row.upper_bound)


def test_forecasts_ignore_holdout_week_and_past_outages(spark):
    weekly_pattern = [
        100 + 50 * (hour % 24 > 8) + 200 * (hour >= 120) for hour in range(168)
    ]
    history = weekly_pattern * 2 + [0] * 30 + weekly_pattern[30:] + weekly_pattern * 2
    series_df = create_hourly_series(
        spark, history + weekly_pattern, silent=history + [0] * 168
    )
    bands = (
        forecast_bands(series_df, START + 5 * WEEK)
        .toPandas()
        .pivot(index="bucket", columns="metric")
    )
    assert (
        list(bands.forecast.m)
        == list(bands.forecast.silent)
        == pytest.approx(weekly_pattern, rel=0.001)
    )
    assert (bands.is_anomaly.silent.all(), bands.is_anomaly.m.any()) == (True, False)


def test_divergence_of_correlated_series_is_only_a_joint_anomaly(spark):
    rng = np.random.default_rng(9)
    shared_signal = rng.normal(0, 5, 1500)
    views, likes = (100 + shared_signal + rng.normal(0, 0.5, 1500) for _ in range(2))
    views[700], likes[700] = 110, 90
    views[900], likes[900] = 110, 110
    series_df = create_hourly_series(
        spark, (views**2).tolist(), likes=(likes**2).tolist()
    )
    scores_df = score_joint_anomalies(series_df.withColumn("slice", F.lit("all")))
    anomalies_df = scores_df.where("is_anomaly").select("bucket", "only_jointly")
    assert_same_rows(anomalies_df.collect(), [(START + timedelta(hours=700), True)])


def test_joint_anomaly_in_smallest_region_is_detected_and_attributed(spark, tmp_path):
    # Region 0 has a single user, who normally likes half of what they view. Hour 200 combines a high view count
    # with a low like count, each within its normal range.
    rng = np.random.default_rng(4)
    users = [
        (user_id, "female", 30, "iOS", None, f"r{(user_id + 1) // 2}", START)
        for user_id in range(199)
    ]
    events = []
    for hour in range(336):
        views = int(rng.integers(20, 200))
        views, likes = (190, 12) if hour == 200 else (views, views // 2)
        other_user_ids = rng.integers(1, 199, size=rng.integers(100, 500)).tolist()
        other_likes = rng.integers(len(other_user_ids))
        events += [(hour, 0, "view")] * views + [(hour, 0, "like")] * likes
        events += [
            (hour, user_id, "like" if i < other_likes else "view")
            for i, user_id in enumerate(other_user_ids)
        ]
    feed_actions = [
        action(event_id, START + hour * HOUR, user_id, kind)
        for event_id, (hour, user_id, kind) in enumerate(events)
    ]
    data_dir = write_tables(
        tmp_path, {"app_users": users, "feed_actions": feed_actions}
    )
    (anomaly,) = (
        joint_anomaly_scores(spark, data_dir, START, START + 2 * WEEK)
        .where("is_anomaly")
        .collect()
    )
    assert (anomaly.bucket, anomaly.only_jointly) == (START + 200 * HOUR, True)
    assert anomaly.top_series.startswith("region=r0 ")


def test_joint_anomaly_rate_is_low_on_sample_data(spark, large_sample_dir, empty_dir):
    scores_df = joint_anomaly_scores(spark, large_sample_dir)
    num_hours, num_anomalies = scores_df.agg(
        F.count("score"), F.count_if("is_anomaly")
    ).first()
    assert num_hours == 61 * 24 and 0 < num_anomalies < 0.05 * num_hours
    assert joint_anomaly_scores(spark, empty_dir).isEmpty()
