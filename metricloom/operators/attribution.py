"""First-touch and last-touch attribution of conversions, implemented as an as-of join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.periods import to_zoned_timestamp
from metricloom.functions.text import unknown_if_null
from metricloom.operators.joins import spread_join
from metricloom.operators.ranking import with_value_range
from metricloom.runtime import materialize

_USER_RANGE_KEYS = ["user_id", "value_range"]


def attribute_conversions(conversions: DataFrame, touches: DataFrame) -> DataFrame:
    """Add the user's first and last touch at or before each conversion, with no lookback limit.

    Touches have ``user_id``, ``ts``, ``event_id`` and ``channel`` and are ordered by time, then id.
    The new columns are ``first_channel``, ``last_channel`` and ``last_touch_ts``; without a touch the
    channels are ``'unknown'``.

    Joining conversions to touches would be quadratic for a high-volume user, and a window partitioned by
    user would sort that user's entire history in one task. To avoid this skew, rows are range-partitioned
    by time into ranges of equal volume, which also splits traffic spikes. Each (user, range) partition is
    processed independently, and a one-row summary per partition carries earlier touches forward.
    """
    timeline = with_value_range(
        materialize(_aggregate_by_timestamp(conversions, touches)), "seconds"
    )

    prior_ranges_window = (
        Window.partitionBy("user_id")
        .orderBy("value_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_summaries = timeline.groupBy(*_USER_RANGE_KEYS).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    prior_touches = range_summaries.select(
        *_USER_RANGE_KEYS,
        F.min("first").over(prior_ranges_window).alias("past_first"),
        F.max("last").over(prior_ranges_window).alias("past_last")
    )

    running_window = Window.partitionBy(*_USER_RANGE_KEYS).orderBy("ts")
    first_touch = F.coalesce("past_first", F.min("first").over(running_window))
    last_touch = F.coalesce(F.max("last").over(running_window), "past_last")
    conversion_touches = (
        timeline.join(prior_touches, _USER_RANGE_KEYS)
        .withColumns({"first": first_touch, "last": last_touch})
        .filter("converts")
        .selectExpr(
            "user_id",
            "ts",
            "first.channel AS first_channel",
            "last.channel AS last_channel",
            "last.ts AS last_touch_ts",
        )
    )
    channel_columns = (
        unknown_if_null(name).alias(name) for name in ("first_channel", "last_channel")
    )
    attributed = spread_join(conversions, conversion_touches, ["user_id", "ts"], "left")
    return attributed.select(*conversions.columns, *channel_columns, "last_touch_ts")


def _aggregate_by_timestamp(conversions: DataFrame, touches: DataFrame) -> DataFrame:
    """Return one row per user and timestamp with its ``first`` and ``last`` touch and a ``converts`` flag."""
    touch = F.col("touch")
    touch_structs = touches.select(
        "user_id", "ts", F.struct("ts", "event_id", "channel").alias("touch")
    )
    return (
        touch_structs.unionByName(
            conversions.select("user_id", "ts"), allowMissingColumns=True
        )
        .filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("user_id", "ts")
        .agg(
            F.min(touch).alias("first"),
            F.max(touch).alias("last"),
            F.bool_or(touch.isNull()).alias("converts"),
        )
        .withColumn("seconds", to_zoned_timestamp("ts").cast("double"))
    )
