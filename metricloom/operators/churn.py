"""Churn prediction: activity features, model training, scoring and evaluation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.numbers import safe_divide, total
from metricloom.operators.newton import fit_ridge_logistic
from metricloom.operators.ranking import compute_value_ranks
from metricloom.operators.regression import LinearModel
from metricloom.operators.users import enrich_users
from metricloom.runtime import materialize

# Length of both the activity window and the churn label window. Features look back twice as far.
WINDOW_DAYS = 14

_FEATURES = {
    "recency": "recency_days / 7",
    "log_recency": "ln(recency_days)",
    "frequency": "active_days / 7",
    "log_frequency": "ln(active_days)",
    "log_earlier_days": "log1p(earlier_days)",
    "log_actions": "log1p(actions)",
    "log_likes": "log1p(likes)",
    "log_messages": "log1p(messages)",
    "log_tenure": "log1p(greatest(tenure_days, 0))",
    "newcomer": f"double(coalesce(tenure_days <= {WINDOW_DAYS}, false))",
    "no_profile": "double(tenure_days IS NULL)",
}
# Floating-point sums depend on summation order, so round the coefficients to keep scores deterministic.
_COEFFICIENT_DIGITS = 6


def build_churn_examples(
    user_days: DataFrame, users: DataFrame, as_of: date
) -> DataFrame:
    """Build activity features and the ``churned`` label for users active in the ``WINDOW_DAYS`` before ``as_of``.

    ``user_days`` is the output of ``aggregate_user_periods`` at daily grain. Only ``churned`` depends on
    activity on or after ``as_of``.
    """
    days_ago = F.datediff(F.lit(as_of), "day").cast("bigint")
    is_recent = days_ago.between(1, WINDOW_DAYS)
    user_activity = (
        user_days.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.count_if(is_recent).alias("active_days"),
            F.min(F.when(is_recent, days_ago)).alias("recency_days"),
            (F.count_if(days_ago.between(1 - WINDOW_DAYS, 0)) == 0).alias("churned"),
            F.count_if(days_ago.between(WINDOW_DAYS + 1, 2 * WINDOW_DAYS)).alias(
                "earlier_days"
            ),
            *(
                total(F.when(is_recent, F.col(name))).alias(name)
                for name in ("actions", "likes", "messages")
            ),
        )
    )
    enriched_activity = enrich_users(
        user_activity.filter("active_days > 0"), users, ["created_at"], skewed=False
    )
    return enriched_activity.withColumn(
        "tenure_days", F.datediff(F.lit(as_of), F.col("created_at").cast("date"))
    )


def fit_churn_model(examples: DataFrame) -> DataFrame:
    """Fit a ridge logistic regression on the output of ``build_churn_examples``.

    Return the log-odds ``coefficient`` of each ``feature``. All coefficients are 0 if there are no examples.
    """
    training_data = examples.select(
        "churned",
        *(F.expr(expression).alias(name) for name, expression in _FEATURES.items()),
    )
    model = fit_ridge_logistic(materialize(training_data), "churned", list(_FEATURES))
    return model.withColumn("coefficient", F.round("coefficient", _COEFFICIENT_DIGITS))


def with_churn_risk(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``churn_risk`` predicted by a stored model to the output of ``build_churn_examples``."""
    risk = 1 / (1 + F.exp(-LinearModel.from_table(model).prediction()))
    features = examples.withColumns(
        {name: F.expr(expression) for name, expression in _FEATURES.items()}
    )
    return features.select(*examples.columns, risk.alias("churn_risk"))


def evaluate_predictions(
    predictions: DataFrame, score_column: str, label_column: str
) -> DataFrame:
    """Return one row of evaluation metrics for predicted probabilities against a boolean label.

    ``auc`` is the exact area under the ROC curve, with ties counted as half. ``brier`` is the mean squared error,
    and ``brier_of_constant`` is the Brier score of a baseline that always predicts the positive ``rate``.
    """

    def count_negatives(suffix: str = "") -> Column:
        return (F.col(f"rows{suffix}") - F.col(f"hits{suffix}")).cast("double")

    positives = F.col("hits")
    probability = F.col(score_column)
    concordant_pairs = F.sum(
        positives * (count_negatives("_below") + count_negatives() / 2)
    )
    metrics = compute_value_ranks(
        predictions, score_column, hits=F.col(label_column)
    ).agg(
        total("rows").alias("n"),
        safe_divide(F.sum(positives), F.sum("rows")).alias("rate"),
        safe_divide(
            concordant_pairs, F.sum(positives) * F.sum(count_negatives())
        ).alias("auc"),
        safe_divide(
            F.sum(
                positives * (1 - probability) ** 2 + count_negatives() * probability**2
            ),
            F.sum("rows"),
        ).alias("brier"),
    )
    return metrics.withColumn("brier_of_constant", F.expr("rate * (1 - rate)"))
