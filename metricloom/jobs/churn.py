"""Batch job that scores churn risk for every active user."""

from datetime import date

from pyspark.sql import DataFrame

from metricloom.functions.periods import DAY
from metricloom.operators.activity import build_activity_log, aggregate_user_periods
from metricloom.operators.churn import (
    WINDOW_DAYS,
    fit_churn_model,
    build_churn_examples,
    evaluate_predictions,
    with_churn_risk,
)
from metricloom.runtime import materialize
from metricloom.sources.logs import Log, activity_logs
from metricloom.sources.schemas import validate_table_schema
from metricloom.sources.tables import publish


def score_churn_risk(
    feed: Log, messages: Log, users: DataFrame, as_of: date, output: str
) -> DataFrame:
    """Predict the probability that each user active in the two weeks before ``as_of`` is inactive for the next two.

    The model is trained on examples with a cutoff two weeks earlier, so all labels are known by ``as_of``. The job
    writes ``churn_model``, uses the saved model to produce ``churn_scores``, and evaluates the scores against later
    activity in ``churn_quality``. That table and the ``churned`` column are only meaningful once the logs extend
    two weeks past ``as_of``.
    """
    users = validate_table_schema(users, "app_users")
    window = WINDOW_DAYS * DAY
    activity = build_activity_log(
        *(
            log.between(as_of - 3 * window, as_of + window)
            for log in activity_logs(feed, messages)
        )
    )
    user_days = materialize(
        aggregate_user_periods(activity.dropna(subset="user_id"), "day")
    )
    model = publish(
        fit_churn_model(build_churn_examples(user_days, users, as_of - window)),
        output,
        "churn_model",
    )
    predictions = with_churn_risk(build_churn_examples(user_days, users, as_of), model)
    predictions = predictions.select(
        "user_id", "active_days", "recency_days", "churned", "churn_risk"
    )
    scores = publish(predictions, output, "churn_scores")
    publish(
        evaluate_predictions(scores, "churn_risk", "churned"), output, "churn_quality"
    )
    return scores
