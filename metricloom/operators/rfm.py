"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.numbers import safe_divide
from metricloom.functions.periods import day_of, in_time_range
from metricloom.operators.clustering import ClusteringResult, k_means
from metricloom.operators.ranking import with_quantile_scores
from metricloom.runtime import materialize

RFM_COLUMNS = ("recency_days", "frequency", "monetary_cents")

# Segment names with SQL conditions on the r, f and m scores. The first matching rule determines the segment.
SEGMENT_RULES = (
    ("champion", "r >= 4 AND f >= 4 AND m >= 4"),
    ("loyal", "r >= 3 AND f >= 3"),
    ("recent", "r >= 4"),
    ("at_risk", "r <= 2 AND (f >= 3 OR m >= 4)"),
    ("lost", "r <= 2"),
    ("regular", "true"),
)

SegmentRules = Sequence[tuple[str, str]]


def compute_rfm_values(
    orders: DataFrame, as_of: date, *extra_aggs: Column
) -> DataFrame:
    """Compute days since the last order, order count and total spend per user from orders before ``as_of``.

    ``extra_aggs`` are computed over the same orders without an additional shuffle.
    """
    return (
        orders.filter(in_time_range("ts", end=as_of))
        .groupBy("user_id")
        .agg(*_rfm_aggregates_as_of(as_of), *extra_aggs)
    )


def segment_buyers(
    orders: DataFrame, as_of: date, bins: int = 5, rules: SegmentRules = SEGMENT_RULES
) -> DataFrame:
    """Return each buyer's RFM values, exact quantile scores (higher is better), ``rfm_code`` and ``segment``."""
    return with_segments(materialize(compute_rfm_values(orders, as_of)), bins, rules)


def with_segments(
    buyers: DataFrame, bins: int = 5, rules: SegmentRules = SEGMENT_RULES
) -> DataFrame:
    """Add RFM scores, ``rfm_code`` and ``segment`` to the materialized output of ``compute_rfm_values``."""
    scored = with_quantile_scores(buyers, dict(zip("rfm", RFM_COLUMNS)), bins)
    return scored.withColumn("r", bins + 1 - F.col("r")).select(
        *buyers.columns,
        *(F.col(score).alias(f"{score}_score") for score in "rfm"),
        F.concat_ws("", *"rfm").alias("rfm_code"),
        _assign_segment(rules).alias("segment"),
    )


def segment_migration(
    orders: DataFrame,
    from_date: date,
    to_date: date,
    bins: int = 5,
    rules: SegmentRules = SEGMENT_RULES,
) -> DataFrame:
    """Count ``users`` per segment transition between two dates. New buyers have a ``from_segment`` of ``'none'``.

    Both dates are scored in a single row per user to avoid joining the two segmentations.
    """
    dates = {"from_": from_date, "to_": to_date}
    rfm_values = orders.filter(in_time_range("ts", end=to_date)).groupBy("user_id")
    rfm_values = rfm_values.agg(
        *(
            column
            for prefix, as_of in dates.items()
            for column in _rfm_aggregates_as_of(as_of, prefix)
        )
    )
    score_cols = {
        prefix + score: prefix + value_col
        for prefix in dates
        for score, value_col in zip("rfm", RFM_COLUMNS)
    }
    users = with_quantile_scores(
        materialize(rfm_values.drop("user_id")), score_cols, bins
    )
    for prefix in dates:
        users = users.withColumns(
            {
                "r": bins + 1 - F.col(f"{prefix}r"),
                "f": F.col(f"{prefix}f"),
                "m": F.col(f"{prefix}m"),
            }
        )
        users = users.withColumn(
            f"{prefix}segment",
            F.when(F.col("r").isNull(), "none").otherwise(_assign_segment(rules)),
        )
    transitions = users.groupBy("from_segment", "to_segment").agg(
        F.count("*").alias("users")
    )
    return transitions.withColumn(
        "share",
        safe_divide("users", F.sum("users").over(Window.partitionBy("from_segment"))),
    )


def cluster_buyers(orders: DataFrame, as_of: date, k: int = 5) -> ClusteringResult:
    """Run k-means on the buyers' RFM values, log-transformed because they are heavy-tailed."""
    log_features = {
        f"log_{name}": F.log1p(F.greatest(F.col(name), F.lit(0)))
        for name in RFM_COLUMNS
    }
    return k_means(compute_rfm_values(orders, as_of), log_features, k)


def _rfm_aggregates_as_of(as_of: date, prefix: str = "") -> list[Column]:
    """Build the three RFM aggregate expressions. They are null for users with no orders before ``as_of``."""
    before_cutoff = in_time_range("ts", end=as_of)
    aggs = (
        F.datediff(
            F.lit(as_of), day_of(F.max(F.when(before_cutoff, F.col("ts"))))
        ).cast("bigint"),
        F.sum(F.when(before_cutoff, 1)),
        F.sum(F.when(before_cutoff, F.coalesce("amount_cents", F.lit(0)))),
    )
    return [agg.alias(prefix + name) for name, agg in zip(RFM_COLUMNS, aggs)]


def _assign_segment(rules: SegmentRules) -> Column:
    return F.coalesce(*(F.when(F.expr(condition), name) for name, condition in rules))
