"""Tests for column expressions against known values."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from metricloom.functions.distributions import (
    chi_square_p_value,
    f_p_value,
    normal_p_value,
    t_p_value,
)
from metricloom.functions.hashing import split_hash
from metricloom.functions.numbers import (
    age_band,
    finite_or_null,
    safe_divide,
    sample_variance,
)
from metricloom.functions.periods import (
    QUARTER_HOUR,
    as_datetime,
    floor_datetime,
    timestamp_literal,
    period_start,
    periods_between,
    to_utc_timestamp_ntz,
    to_zoned_timestamp,
)
from metricloom.functions.text import folded, parse_cents, parse_timestamp
from tests.building import at


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: list(spark.range(1).select(*expressions).first())


def test_critical_values_have_five_percent_p_value(evaluate):
    actual = evaluate(
        normal_p_value(F.lit(-1.959964)),
        t_p_value(F.lit(2.228139), F.lit(10)),
        chi_square_p_value(F.lit(7.814728), F.lit(3)),
        f_p_value(F.lit(3.098391), F.lit(3), F.lit(20)),
    )
    assert actual == pytest.approx([0.05] * 4, abs=1e-7)


def test_t_p_value_handles_zero_large_and_null_statistics(evaluate):
    assert evaluate(*(t_p_value(F.lit(t), F.lit(5000)) for t in (0.0, 9.0, None))) == [
        1.0,
        0.0,
        None,
    ]


def test_t_distribution_converges_to_normal_for_large_degrees_of_freedom(evaluate):
    assert evaluate(t_p_value(F.lit(1.959964), F.lit(5e9))) == pytest.approx(
        [0.05], abs=1e-6
    )


def test_split_hash_uses_md5_prefix(evaluate):
    assert evaluate(split_hash(F.lit("price"), F.lit(42))) == [1378537456]


def test_age_band_lower_bounds_are_inclusive(evaluate):
    ages = (-1, 17, 18, 24, 25, 54, 55, 124, None)
    bands = ["<18", "<18", "18-24", "18-24", "25-34", "45-54", "55+", "55+", None]
    assert evaluate(*(age_band(F.lit(age)) for age in ages)) == bands


def test_division_by_zero_and_non_finite_values_become_null(evaluate):
    expressions = (
        safe_divide(F.lit(1), F.lit(0)),
        *(finite_or_null(F.lit(float(text))) for text in ("nan", "inf", "-inf")),
    )
    assert evaluate(*expressions) == [None] * 4


def test_constant_column_has_exactly_zero_variance_across_partitions(spark):
    constant_df = spark.range(0, 1000, numPartitions=7).select(
        F.lit(0.1).alias("value")
    )
    assert constant_df.agg(sample_variance("value")).first()[0] == 0.0


def test_parse_cents_returns_exact_amount_or_null(evaluate):
    cases = {
        " 81.97 ": 8197,
        "-0.5": -50,
        "999999999999.99": 99999999999999,
        "12,50": None,
        "1e3": None,
        "5\n": None,
    }
    assert evaluate(*(parse_cents(F.lit(text)) for text in cases)) == list(
        cases.values()
    )


def test_parse_timestamp_requires_valid_date_and_format(evaluate):
    cases = {
        "2024-03-10 02:30:00": at("03-10 02:30"),
        "2023-02-29 00:00:00": None,
        "2024-03-10T02:30:00": None,
    }
    assert evaluate(*(parse_timestamp(F.lit(text)) for text in cases)) == list(
        cases.values()
    )


def test_case_folding_trims_only_spaces(evaluate):
    assert evaluate(*(folded(F.lit(text)) for text in (" ЖАР ", "\tA", "  "))) == [
        "жар",
        "\ta",
        None,
    ]


def test_periods_align_to_calendar_boundaries(evaluate):
    sunday = timestamp_literal(at("06-30 23:59"))
    monday = timestamp_literal(at("07-01"))
    assert evaluate(period_start(sunday, "week")) == [date(2024, 6, 24)]
    assert evaluate(
        *(periods_between(sunday, monday, grain) for grain in ("day", "week", "month"))
    ) == [1, 1, 1]


def test_unknown_grain_raises_value_error():
    with pytest.raises(ValueError, match="fortnight"):
        period_start("ts", "fortnight")


def test_timestamp_round_trips_through_session_timezone_dst_gap(evaluate):
    dst_gap_ts = at("03-10 02:30:00.000001")
    micros, round_tripped = evaluate(
        F.unix_micros(to_zoned_timestamp(timestamp_literal(dst_gap_ts))),
        to_utc_timestamp_ntz(to_zoned_timestamp(timestamp_literal(dst_gap_ts))),
    )
    assert (micros, round_tripped) == (
        int(at("03-10 02:30").replace(tzinfo=UTC).timestamp()) * 10**6 + 1,
        dst_gap_ts,
    )


def test_datetimes_are_normalized_to_utc():
    assert as_datetime(
        datetime(2024, 7, 1, 3, tzinfo=timezone(timedelta(hours=3)))
    ) == as_datetime(date(2024, 7, 1))
    assert floor_datetime(at("07-01 10:44:59"), QUARTER_HOUR) == at("07-01 10:30")
