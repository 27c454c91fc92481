"""Incrementally refresh the weekly and daily dashboard tables, rewriting only periods affected by changed inputs.

A table's periods are replaced in a single commit, and the refresh is marked complete only after that commit. If a
refresh fails, readers still see the previous data and the next run reprocesses the same changes.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.functions.periods import (
    MICROSECOND,
    DateOrDatetime,
    dates_at_offsets,
    is_on_dates,
    monday_of,
)
from metricloom.jobs.first_days import FirstSeenTable, get_activity_events
from metricloom.operators.activity import (
    CUBE_COUNTS,
    build_activity_log,
    build_kpi_cube,
    aggregate_user_periods,
)
from metricloom.operators.audience import daily_audience
from metricloom.operators.users import select_profiles
from metricloom.sources.changes import InputChanges
from metricloom.sources.files import filter_by_period
from metricloom.sources.logs import EventLog, Log, activity_logs
from metricloom.sources.schemas import validate_table_schema
from metricloom.sources.tables import DatePartitionedTable, collect_distinct_dates

_USER_WEEK_SCHEMA = ", ".join(
    ["week date", *(f"{name} bigint" for name in ("user_id", *CUBE_COUNTS))]
)
_DAILY_PAGE_SCHEMA = (
    "day date, age_band string, active_users bigint, new_users bigint, retained_users bigint, users_7d bigint, "
    "views bigint, likes bigint, ctr double, messages bigint"
)


def refresh_dashboard(
    feed: Log,
    messages: Log,
    users: DataFrame,
    output: str,
    dimensions: Sequence[str] = ("gender", "os", "region"),
) -> DataFrame:
    """Refresh ``dashboard`` with weekly KPIs over the full logs for every combination of ``dimensions``.

    The per-user aggregates in ``user_weeks`` are recomputed only for weeks with inserted, deleted or updated rows.
    The dashboard is rebuilt from them for those weeks and for any week in which a user with a changed profile was
    active. A profile change therefore never triggers a log scan, and rewrites nothing if the user has no activity.
    """
    spark = users.sparkSession
    logs = activity_logs(feed, messages)
    profiles = select_profiles(validate_table_schema(users, "app_users"), dimensions)
    changes = InputChanges(
        spark, f"{output}/dashboard", logs, profiles, list(dimensions)
    )
    user_weeks = DatePartitionedTable(
        spark,
        f"{output}/user_weeks",
        StructType.fromDDL(_USER_WEEK_SCHEMA),
        "week",
        keep=0,
    )
    schema = build_kpi_cube(user_weeks.read([]), profiles, dimensions).schema
    dashboard = DatePartitionedTable(
        spark, f"{output}/dashboard", schema, "week", summary=True
    )

    changed_weeks = set(map(monday_of, changes.days))
    affected_weeks = changed_weeks.union(
        collect_distinct_dates(changes.users.pick(user_weeks.read()), "week")
        if changes.users
        else ()
    )
    with changes.rewriting(affected_weeks):
        if changed_weeks:
            log_dfs = (
                (
                    log.rows
                    if changes.everything
                    else log.on_days(dates_at_offsets(changed_weeks, range(7)))
                )
                for log in logs
            )
            user_weeks.replace_days(
                aggregate_user_periods(build_activity_log(*log_dfs), "week"),
                changed_weeks,
            )
        if affected_weeks:
            dashboard.replace_days(
                build_kpi_cube(user_weeks.read(affected_weeks), profiles, dimensions),
                affected_weeks,
            )
    return dashboard.read()


def refresh_daily_page(
    feed: Log,
    messages: Log,
    users: DataFrame,
    output: str,
    since: DateOrDatetime | None = None,
    until: DateOrDatetime | None = None,
    revise: bool = False,
) -> DataFrame:
    """Refresh ``daily_page`` (``daily_audience`` by age band) with the rows received from ``since`` to ``until``.

    Load windows must be contiguous and are safe to rerun. A new row affects its own day, the next six days, and
    its user's previous first-seen date, which ``first_days`` stores for all users. When a user's age band changes,
    their earlier activity is reassigned too, by scanning the logs from their first-seen date.

    With ``revise``, corrections, deletions and late deliveries in earlier windows are also applied. They are detected
    by per-day fingerprints, which are precomputed for an ``IndexedLog`` and require a scan for any other log.
    """
    spark = users.sparkSession
    logs = activity_logs(feed, messages)
    profiles = select_profiles(validate_table_schema(users, "app_users"), ["age_band"])
    changes = InputChanges(
        spark,
        f"{output}/daily_page",
        logs if revise else [],
        profiles,
        profiles.columns,
    )
    table = DatePartitionedTable(
        spark,
        f"{output}/daily_page",
        StructType.fromDDL(_DAILY_PAGE_SCHEMA),
        summary=True,
    )

    watermark = (
        datetime.fromisoformat(changes.progress) if changes.progress else datetime.min
    )
    new_events = get_activity_events(
        *(log.between(since, until, "received_at") for log in logs)
    )
    max_received_at, event_days = new_events.agg(
        F.max("received_at"), F.collect_set("day")
    ).first()
    if event_days and max_received_at >= watermark:
        watermark = max_received_at + MICROSECOND
    else:
        new_events, event_days = new_events.limit(0), []

    first_seen = FirstSeenTable(f"{output}/first_days", logs, watermark)
    affected_days = (
        dates_at_offsets(changes.altered_days.union(event_days), range(7))
        | changes.days
    )
    first_seen_updates = (
        first_seen.moves(new_events, changes.days) if affected_days else None
    )
    if first_seen_updates is not None:
        affected_days.update(
            collect_distinct_dates(
                first_seen_updates.select(
                    F.explode(F.array("day", "former_day")).alias("day")
                ).dropna()
            )
        )
    if changes.users:
        affected_days |= dates_at_offsets(
            collect_distinct_dates(first_seen.history(changes.users)), range(7)
        )

    with changes.rewriting(affected_days, watermark.isoformat()):
        if first_seen_updates is not None:
            first_seen.apply(first_seen_updates)
        if affected_days:
            table.replace_days(
                _build_daily_page(
                    logs, watermark, first_seen.read(), profiles, affected_days
                ),
                affected_days,
            )
    return table.read()


def _build_daily_page(
    logs: Sequence[EventLog],
    watermark: datetime,
    first_seen: DataFrame,
    profiles: DataFrame,
    days: set[date],
) -> DataFrame:
    lookback_dfs = (log.on_days(dates_at_offsets(days, range(-6, 1))) for log in logs)
    activity = build_activity_log(
        *(
            filter_by_period(df, end=watermark, time="received_at")
            for df in lookback_dfs
        )
    )
    is_target_day = is_on_dates("day", days)
    return daily_audience(
        activity, first_seen.filter(is_target_day), profiles, "age_band"
    ).filter(is_target_day)
