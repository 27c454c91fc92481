"""Ordered funnel analysis on an event log with ``user_id``, ``ts`` and ``event_type`` columns.

The log is shuffled once to collect each user's timestamps per event type, and the steps are matched against those
arrays. Skewed users are first split into time ranges. Whichever step a user has reached at the start of a range,
their path through it uses only a few events, so the rest are pruned before the ranges are merged.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.numbers import bucket_index, safe_divide
from metricloom.functions.periods import MICROSECOND, bucket_number
from metricloom.operators.joins import fits_broadcast
from metricloom.operators.ranking import QUARTILES, exact_quantile, compute_value_ranks
from metricloom.runtime import materialize, get_parallelism

_PROBE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_RANGES_PER_TASK = 4


def filter_user_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types that have a non-null ``user_id``."""
    return events.filter(
        F.col("event_type").isin(*event_types) & F.col("user_id").isNotNull()
    )


def funnel_progress(
    events: DataFrame, steps: Mapping[str, str], within: timedelta | None = None
) -> DataFrame:
    """Return each step's timestamp per user who entered the funnel. Users enter once, at their earliest first step.

    ``steps`` maps each output column to an event type. A step matches the earliest such event strictly after the
    previous step and at most ``within`` after the first. Once a step is missed, all later steps are null.
    """
    step_names = list(steps)
    step_events = filter_user_events(events, *steps.values()).select(
        "user_id", "event_type", "ts"
    )
    ts_by_step = (
        F.when(F.col("event_type") == event_type, F.col("ts"))
        for event_type in steps.values()
    )
    ts_aggs = [
        F.collect_set(ts).alias(name)
        for ts, name in zip(ts_by_step, step_names, strict=True)
    ]
    if (time_range := _time_ranges_for_skewed_users(step_events)) is None:
        users_df = step_events.groupBy("user_id").agg(*ts_aggs)
    else:
        ranges_df = _prune_step_times(
            step_events.groupBy("user_id", time_range.alias("_range")).agg(*ts_aggs),
            step_names,
        )
        users_df = ranges_df.groupBy("user_id").agg(
            *(F.flatten(F.collect_list(name)).alias(name) for name in step_names)
        )

    progress = users_df.filter(F.size(step_names[0]) > 0).select(
        "user_id", _earliest_funnel_path(step_names).alias("_way")
    )
    step_times = [F.col("_way")[index] for index in range(len(step_names))]
    if within is not None:
        # Step timestamps increase, so once a step falls outside the conversion window, all later steps do too.
        step_times = [
            F.when(ts - step_times[0] <= F.lit(within), ts) for ts in step_times
        ]
    step_cols = (
        ts.alias(name) for ts, name in zip(step_times, step_names, strict=True)
    )
    return progress.select("user_id", *step_cols)


def _earliest_funnel_path(steps: Sequence[str]) -> Column:
    """Select from each step's timestamp array the earliest value that is strictly after the previous step's, if any."""
    step_cols_sql = ", ".join(f"`{name}`" for name in steps)
    return F.expr(
        f"""aggregate(slice(array({step_cols_sql}), 2, {len(steps)}), array(array_min(`{steps[0]}`)), (way, times) ->
            concat(way, array(array_min(filter(times, moment -> moment > element_at(way, -1))))))"""
    )


def _prune_step_times(ranges_df: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Keep only the timestamps on the earliest path through each time range, for every possible starting step."""
    paths = {
        f"_from_{start}": _earliest_funnel_path(steps[start:])
        for start in range(len(steps))
    }
    pruned_cols = (
        F.array_compact(
            F.array(
                *(F.col(f"_from_{start}")[index - start] for start in range(index + 1))
            )
        ).alias(name)
        for index, name in enumerate(steps)
    )
    return ranges_df.withColumns(paths).select("user_id", *pruned_cols)


def _time_ranges_for_skewed_users(events: DataFrame) -> Column | None:
    """Return the time range index for skewed users' events and 0 for others, or None if no user needs splitting.

    A sample identifies users with at least one range's share of the events and splits their timeline into ranges
    of equal volume. Sampling affects only load balancing, never the result.
    """
    if fits_broadcast(events):
        return None
    user_hash = F.xxhash64("user_id")
    ts_micros = bucket_number("ts", datetime.min, MICROSECOND)
    sample_df = materialize(
        events.select(user_hash.alias("user"), ts_micros.alias("moment")).sample(
            _PROBE_FRACTION, seed=0
        )
    )
    num_ranges = _RANGES_PER_TASK * get_parallelism(events.sparkSession)
    skewed_df = (
        sample_df.groupBy("user")
        .count()
        .filter(
            F.col("count") >= max(sample_df.count() / num_ranges, _MIN_SAMPLED_ROWS)
        )
    )
    if not (skewed_hashes := [row.user for row in skewed_df.collect()]):
        return None
    quantiles = F.percentile_approx(
        "moment", [index / num_ranges for index in range(1, num_ranges)], 4 * num_ranges
    )
    (boundaries,) = (
        sample_df.filter(F.col("user").isin(skewed_hashes)).agg(quantiles).first()
    )
    return F.when(
        user_hash.isin(skewed_hashes), bucket_index(ts_micros, sorted(set(boundaries)))
    ).otherwise(0)


def funnel_conversion(
    progress: DataFrame, steps: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``users`` count and conversion rates from the previous and first steps, per group and ``step``."""
    user_counts = [F.col(name) for name in steps]
    step_structs = (
        F.struct(
            F.lit(index + 1).alias("step"),
            F.lit(event_type).alias("step_name"),
            user_counts[index].alias("users"),
            safe_divide(
                user_counts[index], user_counts[index - 1] if index else F.lit(None)
            ).alias("from_previous"),
            safe_divide(user_counts[index], user_counts[0]).alias("from_start"),
        )
        for index, event_type in enumerate(steps.values())
    )
    counts_df = progress.groupBy(*by).agg(
        *(F.count(name).alias(name) for name in steps)
    )
    return counts_df.select(*by, F.inline(F.array(*step_structs)))


def step_durations(progress: DataFrame, steps: Mapping[str, str]) -> DataFrame:
    """Return ``users`` and exact quartiles of seconds since the previous step, for each reached ``step`` after the first."""
    duration_structs = (
        F.struct(
            F.lit(step_number).alias("step"),
            F.lit(steps[current]).alias("step_name"),
            (F.col(current) - F.col(previous))
            .cast("decimal(20,6)")
            .cast("double")
            .alias("seconds"),
        )
        for step_number, (previous, current) in enumerate(pairwise(steps), start=2)
    )
    ranks_df = compute_value_ranks(
        progress.select(F.inline(F.array(*duration_structs))),
        "seconds",
        ["step", "step_name"],
    )
    quartiles = (
        exact_quantile("seconds", probability).alias(f"{name}_seconds")
        for name, probability in QUARTILES.items()
    )
    return ranks_df.groupBy("step", "step_name").agg(
        F.sum("rows").alias("users"), *quartiles
    )
