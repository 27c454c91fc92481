"""Data quality checks to run on raw data before relying on metrics derived from it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.numbers import zero_if_null, total
from metricloom.functions.periods import HOUR, day_of
from metricloom.operators.cleaning import first_matching_reason
from metricloom.operators.counting import bitmap_bit_mask, bitmap_word_index


def audit_log(
    events: DataFrame, user_col: str = "user_id", late_threshold: timedelta = 2 * HOUR
) -> DataFrame:
    """Count rows, distinct events, duplicates, and null-user, late and future-dated events per ``arrival_day``."""
    delay = F.col("delay")
    partial_counts_df = (
        events.withColumn("delay", F.col("received_at") - F.col("ts"))
        .groupBy(
            day_of("received_at").alias("arrival_day"),
            F.col(user_col).isNull().alias("no_user"),
            (delay > F.lit(late_threshold)).alias("late"),
            (delay < F.lit(timedelta(0))).alias("clock_ahead"),
            bitmap_word_index("event_id"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.bit_count(F.bit_or(bitmap_bit_mask("event_id"))).alias("events"),
            F.max(delay).alias("delay"),
        )
    )
    return partial_counts_df.groupBy("arrival_day").agg(
        F.sum("rows").alias("raw_rows"),
        F.sum("events").alias("events"),
        (F.sum("rows") - F.sum("events")).alias("repeats"),
        *(
            total(F.when(F.col(flag), F.col("events"))).alias(flag)
            for flag in ("no_user", "late", "clock_ahead")
        ),
        F.floor(F.max(delay).cast("decimal(20,6)"))
        .cast("bigint")
        .alias("max_delay_seconds"),
    )


def reconcile_orders(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return orders that do not reconcile with their order lines, with the first failed check as ``problem``."""
    order_totals_df = orders.select(
        "order_id",
        F.col("amount_cents").alias("order_cents"),
        F.lit(True).alias("placed"),
    )
    line_totals_df = order_lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.count("amount_cents").alias("priced_lines"),
        F.sum("amount_cents").alias("line_cents"),
    )
    problem = first_matching_reason(
        no_order=F.col("placed").isNull(),
        no_lines=F.col("line_count").isNull(),
        missing_amount=F.col("order_cents").isNull()
        | (F.col("priced_lines") < F.col("line_count")),
        total_differs=F.col("order_cents") != F.col("line_cents"),
    )
    return (
        order_totals_df.join(line_totals_df, "order_id", "full")
        .select(
            "order_id",
            problem.alias("problem"),
            "order_cents",
            zero_if_null("line_count").alias("line_count"),
            "line_cents",
        )
        .dropna(subset="problem")
    )
