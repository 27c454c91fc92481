"""Reply rates and response times for messenger dialogues.

Messages are sorted within hourly buckets, and only the first and last of each bucket are compared across
buckets. Even a skewed dialogue with a third of all messages is therefore never sorted in a single task.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.numbers import safe_divide
from metricloom.functions.periods import HOUR, bucket_number, day_of
from metricloom.operators.grids import complete
from metricloom.operators.ranking import exact_quantile, compute_value_ranks
from metricloom.runtime import materialize

_DIALOGUE_KEYS = ("user_a", "user_b")
_WAIT_QUANTILES = {"median_wait_seconds": 0.5, "p90_wait_seconds": 0.9}


def find_dialogue_boundaries(messages: DataFrame) -> DataFrame:
    """Return the boundary messages of each dialogue, keyed by ``user_a`` and ``user_b``.

    A dialogue is all messages between two different users, deduplicated and ordered by ``ts`` and ``event_id``.
    A boundary is its first message (``opens``), its first of the day (``opens_day``), or the last consecutive
    message from one sender (``ends_turn``). A turn has ``wait_seconds`` only if the other user replied.
    """
    user_pair = F.least("sender_id", "receiver_id").alias("user_a"), F.greatest(
        "sender_id", "receiver_id"
    ).alias("user_b")
    deduped_df = (
        messages.filter("sender_id != receiver_id")
        .select(*user_pair, "ts", "event_id", "sender_id")
        .distinct()
    )

    def with_lag_and_lead(df: DataFrame, *partition_cols) -> DataFrame:
        window = Window.partitionBy(*_DIALOGUE_KEYS, *partition_cols).orderBy(
            "ts", "event_id"
        )
        window_exprs = {
            "previous_ts": F.lag("ts"),
            "next_ts": F.lead("ts"),
            "next_sender": F.lead("sender_id"),
        }
        existing_cols = {
            name: F.col(name) if name in df.columns else F.lit(None)
            for name in window_exprs
        }
        return df.withColumns(
            {
                name: F.coalesce(existing_cols[name], expr.over(window))
                for name, expr in window_exprs.items()
            }
        )

    is_bucket_edge = F.isnull("previous_ts") | F.isnull("next_ts")
    ends_turn = ~F.col("sender_id").eqNullSafe(F.col("next_sender"))
    candidates_df = materialize(
        with_lag_and_lead(deduped_df, bucket_number("ts", datetime.min, HOUR)).filter(
            is_bucket_edge | ends_turn
        )
    )
    flagged_df = (
        candidates_df.filter(~is_bucket_edge)
        .union(with_lag_and_lead(candidates_df.filter(is_bucket_edge)))
        .select(
            *deduped_df.columns,
            F.isnull("previous_ts").alias("opens"),
            (~day_of("previous_ts").eqNullSafe(day_of("ts"))).alias("opens_day"),
            ends_turn.alias("ends_turn"),
            F.when(
                ends_turn, F.expr("double(CAST(next_ts - ts AS decimal(20, 6)))")
            ).alias("wait_seconds"),
        )
    )
    return flagged_df.filter("opens_day OR ends_turn")


def daily_reply_metrics(messages: DataFrame) -> DataFrame:
    """Return active and new dialogues, ended and answered turns, reply rate and exact wait quantiles per ``day``."""
    boundaries_df = materialize(
        find_dialogue_boundaries(messages)
        .withColumn("day", day_of("ts"))
        .drop(*_DIALOGUE_KEYS, *messages.columns)
    )
    counts_df = boundaries_df.groupBy("day").agg(
        F.count_if("opens_day").alias("dialogues"),
        F.count_if("opens").alias("new_dialogues"),
        F.count_if("ends_turn").alias("turns"),
        F.count("wait_seconds").alias("answered"),
    )
    quantiles = (
        exact_quantile("wait_seconds", probability).alias(name)
        for name, probability in _WAIT_QUANTILES.items()
    )
    wait_quantiles_df = (
        compute_value_ranks(boundaries_df, "wait_seconds", ["day"])
        .groupBy("day")
        .agg(*quantiles)
    )
    return complete(
        counts_df.withColumn("reply_rate", safe_divide("answered", "turns")),
        wait_quantiles_df,
    )
