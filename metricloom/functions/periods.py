"""Calendar periods and time buckets.

Timestamps are ``timestamp_ntz`` values interpreted as UTC, so nothing here depends on the session time
zone. Time ranges are half-open and weeks start on Monday.
"""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from typing import Literal, get_args

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricloom.functions import ColumnOrName, as_column

Grain = Literal["day", "week", "month"]
DateOrDatetime = date | datetime

GRAINS: tuple[Grain, ...] = get_args(Grain)
MICROSECOND = timedelta(microseconds=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1)


def as_datetime(moment: DateOrDatetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime; a date maps to midnight."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time.min)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def floor_datetime(moment: DateOrDatetime, step: timedelta) -> datetime:
    """Round ``moment`` down to the start of its bucket of length ``step``."""
    moment = as_datetime(moment)
    return moment - (moment - _EPOCH) % step


def timestamp_literal(moment: DateOrDatetime) -> Column:
    """Convert ``moment`` to a ``timestamp_ntz`` literal."""
    return F.lit(as_datetime(moment).isoformat(sep=" ")).cast("timestamp_ntz")


def monday_of(day: date) -> date:
    """Return the Monday of the week containing ``day``."""
    return day - day.weekday() * DAY


def dates_in_range(start: DateOrDatetime, end: DateOrDatetime) -> set[date]:
    """Return the dates that overlap ``[start, end)``."""
    start, end = as_datetime(start), as_datetime(end)
    ordinals = (
        range(start.toordinal(), (end - MICROSECOND).toordinal() + 1)
        if start < end
        else ()
    )
    return set(map(date.fromordinal, ordinals))


def dates_at_offsets(days: Iterable[date], offsets: range) -> set[date]:
    """Shift ``days`` by each offset, dropping out-of-range results, since bad clocks can produce extreme dates."""
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def is_on_dates(column: str, days: Iterable[date]) -> Column:
    """Check whether a date or timestamp falls on one of ``days``; any year is supported, to tolerate bad clocks."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return (
        F.expr(f"CAST(`{column}` AS DATE) IN ({date_literals})")
        if date_literals
        else F.lit(False)
    )


def in_time_range(
    ts: ColumnOrName,
    start: DateOrDatetime | None = None,
    end: DateOrDatetime | None = None,
) -> Column:
    """Check whether ``ts`` is in ``[start, end)``, comparing the raw column to allow predicate pushdown."""
    condition = F.lit(True)
    if start is not None:
        condition &= as_column(ts) >= timestamp_literal(start)
    if end is not None:
        condition &= as_column(ts) < timestamp_literal(end)
    return condition


def day_of(ts: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(ts).cast("date")


def period_start(ts: ColumnOrName, grain: Grain) -> Column:
    """Truncate a timestamp or date to the first date of its day, week or month."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return day_of(ts) if grain == "day" else F.trunc(day_of(ts), grain)


def periods_between(earlier: ColumnOrName, later: ColumnOrName, grain: Grain) -> Column:
    """Count the period boundaries between two timestamps; for example, 31 January to 1 February is one month."""
    earlier = period_start(earlier, grain)
    later = period_start(later, grain)
    if grain == "month":
        periods = (
            12 * (F.year(later) - F.year(earlier)) + F.month(later) - F.month(earlier)
        )
    else:
        periods = F.datediff(later, earlier) / (7 if grain == "week" else 1)
    return periods.cast("bigint")


def period_starts(day: ColumnOrName, grains: Sequence[Grain]) -> Column:
    """Return an array of ``(grain, period_start)`` structs for ``day``, one per grain."""
    return F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"),
                period_start(day, grain).alias("period_start"),
            )
            for grain in grains
        )
    )


def tumbling_window(ts: ColumnOrName, step: timedelta) -> Column:
    """Return the tumbling window of length ``step`` that contains ``ts``."""
    return F.window(ts, format_interval(step))


def bucket_number(ts: ColumnOrName, start: DateOrDatetime, step: timedelta) -> Column:
    """Count the complete ``step`` intervals between ``start`` and a later timestamp."""
    return F.call_function("div", as_column(ts) - timestamp_literal(start), F.lit(step))


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"


def to_zoned_timestamp(ts: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the zoned timestamp watermarks require, regardless of session time zone."""
    return F.timestamp_seconds(
        (as_column(ts) - timestamp_literal(_EPOCH)).cast("decimal(20,6)")
    )


def to_utc_timestamp_ntz(ts: ColumnOrName) -> Column:
    """Convert a zoned timestamp to a UTC ``timestamp_ntz``; the inverse of ``to_zoned_timestamp``."""
    return timestamp_literal(_EPOCH) + F.unix_micros(ts) * F.lit(MICROSECOND)


def format_minute(ts: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD hh:mm`` for use in messages."""
    return F.substring_index(as_column(ts).cast("string"), ":", 2)
