"""Tests for churn scoring: features and labels against reference SQL, model accuracy and data leakage."""

from datetime import date

import numpy as np
import pytest

from metricloom.jobs.churn import score_churn_risk
from metricloom.plans.audience.queries import churn_risk_scores
from metricloom.sources.files import filter_by_period, read_tables
from tests.building import action, at, create_raw_df
from tests.comparing import assert_same_rows, run_reference_sql

AS_OF = date(2024, 6, 17)


def test_recently_active_users_get_features_and_risk_score(spark, data_dir):
    expected = run_reference_sql(
        data_dir,
        """SELECT user_id, count(DISTINCT day) FILTER (day < '2024-06-17') AS active_days,
            DATE '2024-06-17' - max(day) FILTER (day < '2024-06-17'), max(day) < '2024-06-17'
        FROM (SELECT user_id, ts::DATE AS day FROM feed_actions UNION SELECT sender_id, ts::DATE FROM messages)
        WHERE user_id IS NOT NULL AND day BETWEEN '2024-06-03' AND '2024-06-30'
        GROUP BY user_id HAVING active_days > 0""",
    )
    scores = churn_risk_scores(spark, data_dir).collect()
    assert_same_rows((row[:4] for row in scores), expected.itertuples(index=False))
    assert all(0 <= row.churn_risk <= 1 for row in scores)


@pytest.mark.parametrize(
    ("tables", "least_area"), [("sample_dir", 0.63), ("large_sample_dir", 0.72)]
)
def test_scores_meet_auc_and_brier_thresholds(
    spark, request, output, tables, least_area
):
    inputs = read_tables(
        spark, request.getfixturevalue(tables), "feed_actions", "messages", "app_users"
    )
    scores = score_churn_risk(*inputs, AS_OF, output).toPandas()
    churned, retained = (
        scores.churn_risk[scores.churned == label].to_numpy() for label in (True, False)
    )
    auc = (1 + np.sign(churned[:, None] - retained).mean()) / 2
    brier = ((scores.churn_risk - scores.churned) ** 2).mean()
    metrics = spark.read.parquet(f"{output}/churn_quality").first()
    assert (metrics.auc, metrics.brier) == pytest.approx((auc, brier))
    assert (
        auc >= least_area
        and brier <= (0.93 if len(scores) >= 5000 else 1) * metrics.brier_of_constant
    )


def test_future_activity_does_not_leak_into_scores(spark, awkward_dir, output):
    *logs, users = read_tables(
        spark, awkward_dir, "feed_actions", "messages", "app_users"
    )
    risks = [
        dict(
            score_churn_risk(*input_logs, users, AS_OF, output)
            .select("user_id", "churn_risk")
            .collect()
        )
        for input_logs in (
            logs,
            [filter_by_period(log, end=AS_OF).repartition(3) for log in logs],
        )
    ]
    assert risks[0] == risks[1] != {}


@pytest.mark.parametrize(
    ("earlier", "lowest", "highest"),
    [([], 0.5, 0.5), ([action(2, at("05-25"), 2)], 0.51, 0.99)],
)
def test_scoring_handles_empty_or_single_class_training_data(
    spark, output, earlier, lowest, highest
):
    feed = create_raw_df(spark, "feed_actions", [action(1, at("06-10")), *earlier])
    other_inputs = create_raw_df(spark, "messages"), create_raw_df(spark, "app_users")
    (row,) = score_churn_risk(feed, *other_inputs, AS_OF, output).collect()
    assert lowest <= row.churn_risk <= highest
