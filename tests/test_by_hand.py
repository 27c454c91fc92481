"""End-to-end query tests on small inputs with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from metricloom.functions.periods import DAY, HOUR, MICROSECOND
from metricloom.jobs.marts import load_sessions
from metricloom.jobs.product_study import analyze_product
from metricloom.operators import baskets
from metricloom.operators.cleaning import parse_payloads
from metricloom.plans.catalog import discover_queries
from tests.building import action, at, create_raw_df, write_tables
from tests.comparing import assert_same_rows

MAY_1, MINUTE = at("05-01"), timedelta(minutes=1)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a catalog query on the given tables and collects the selected columns."""

    def run_query(name: str, columns: str, **tables: list[tuple]) -> list:
        return (
            discover_queries()[name](spark, write_tables(tmp_path, tables))
            .select(*columns.split())
            .collect()
        )

    return run_query


def make_assignment_rows(experiment: str, *arms: str) -> list[tuple]:
    return [(user, experiment, arm, MAY_1) for user, arm in enumerate(arms)]


def actions(*groups: tuple) -> list[tuple]:
    """Build feed action rows from ``(timestamp, action type, counts indexed by user ID)`` tuples."""
    events = [
        (ts, user, kind)
        for ts, kind, counts in groups
        for user, count in enumerate(counts)
        for _ in range(count)
    ]
    return [action(event_id, *event) for event_id, event in enumerate(events)]


def make_payment_rows(*records: tuple) -> list[tuple]:
    """Build payment rows from ``(user, days after 1 May, product, cents)`` tuples."""
    return [
        (payment_id, user, MAY_1 + days * DAY, *rest)
        for payment_id, (user, days, *rest) in enumerate(records)
    ]


def make_tracker_rows(*events: tuple) -> list[tuple]:
    """Build tracker event rows from ``(user, seconds after 1 May, event type)`` tuples."""
    timestamps = (MAY_1 + timedelta(seconds=seconds) for _, seconds, _ in events)
    return [
        (i, ts, user, kind, "ads", 100, None, ts)
        for i, (ts, (user, _, kind)) in enumerate(zip(timestamps, events))
    ]


def test_overall_ctr_includes_likes_from_users_without_views(answer):
    actual = answer(
        "ctr_ratio_test",
        "n_control n_test mean_control mean_test t_stat",
        assignments=make_assignment_rows(
            "feed_ranker", "control", "control", "test", "test"
        ),
        feed_actions=actions(
            (MAY_1, "view", [4, 0, 2, 2]), (MAY_1, "like", [1, 1, 2, 2])
        ),
    )
    # The control residuals (likes - CTR * views) are -1 and 1, so the ratio's variance is 2 / 2**2 / 2.
    assert_same_rows(actual, [(2, 2, 0.5, 1.0, 1.0)])


def test_covariate_adjustment_removes_pre_experiment_imbalance(answer):
    actual = answer(
        "likes_adjusted_test",
        "mean_control mean_test diff",
        assignments=make_assignment_rows(
            "feed_ranker", "control", "control", "test", "test"
        ),
        feed_actions=actions(
            (MAY_1 - DAY, "like", [0, 2, 2, 4]), (MAY_1, "like", [1, 2, 4, 5])
        ),
    )
    # The regression slope is 1, and the arms' pre-experiment means are 1 below and 1 above the overall mean.
    assert_same_rows(actual, [(2.5, 3.5, 1.0)])


def test_minimum_detectable_effect_and_sample_size_use_arm_variances(answer):
    actual = answer(
        "premium_test_sensitivity",
        "metric detectable_diff users_per_side",
        assignments=make_assignment_rows(
            "premium_price", "control_1", "control_2", "test", "test"
        ),
        payments=make_payment_rows((0, 0, "premium", 6), (2, 0, "premium", 8)),
    )
    # The variances are 18 and 32 for revenue and 1/2 for conversion; the two normal quantiles sum to 2.801585.
    assert_same_rows(
        actual,
        [("arpu", 2.801585 * 5, 17442), ("conversion", 2.801585 * 0.5**0.5, 12559)],
    )


def test_renewals_count_only_completed_billing_cycles(answer):
    charges = make_payment_rows(
        (0, 0, "premium", 5),
        (0, 31, "premium", 5),
        (1, 2, "premium", 5),
        (2, 50, "premium", 5),
    )
    tables = {
        "assignments": make_assignment_rows("premium_price", *["test"] * 3),
        "payments": charges,
    }
    actual = answer(
        "premium_renewal_curves", "cycle subscribers charged renewal_rate", **tables
    )
    assert_same_rows(actual, [(0, 3, 3, 1.0), (1, 2, 1, 0.5)])


def test_trial_conversion_requires_charge_at_or_after_trial_start(answer):
    trials = [
        (0, 1, "trial", 0),
        (1, 1, "trial", 0),
        (2, 1, "trial", 0),
        (3, -1, "trial", 0),
    ]
    charges = [
        (0, 1, "premium", 5),
        (1, 0, "premium", 5),
        (2, 2, "premium", -5),
        (3, 2, "premium", 5),
    ]
    tables = {
        "assignments": make_assignment_rows("premium_price", *["test"] * 4, "idle"),
        "payments": make_payment_rows(*trials, *charges),
    }
    actual = answer("trial_to_premium_conversion", "*", **tables)
    assert_same_rows(actual, [("test", 4, 3, 1, 1 / 3), ("idle", 1, 0, 0, None)])


def test_scorecard_applies_holm_correction_across_arms_and_metrics(answer):
    actual = answer(
        "experiment_scorecard",
        "arm metric expected_n diff p_value p_holm verdict",
        experiment_arms=[("e", "a", 2), ("e", "b", 1), ("e", "c", 1)],
        assignments=make_assignment_rows("e", *"aaaabbcc", "unplanned"),
        payments=make_payment_rows(
            (4, 0, "coins", 99), (5, 0, "coins", 101), (6, 0, "coins", 2)
        ),
    )
    # Against a zero-variance control, t is 100 and 1 with one degree of freedom, so p = 2 / pi * atan(1 / t).
    revenue_rows = [
        ("b", "revenue", 2.0, 100.0, 0.00636599, 0.01273197, "success"),
        ("c", "revenue", 2.0, 1.0, 0.5, 0.5, "inconclusive"),
    ]
    assert_same_rows(
        actual,
        revenue_rows
        + [(arm, "likes", 2.0, 0.0, None, None, "inconclusive") for arm in "bc"],
        1e-5,
    )


def test_step_duration_quartiles_are_interpolated(answer):
    events = [(user, 0, "view_item") for user in range(3)] + [
        (0, 10, "add_to_cart"),
        (1, 30, "add_to_cart"),
    ]
    events += [
        (user, *step) for user in range(3) for step in ((-6, "open"), (-5, "search"))
    ] + [(1, 90, "purchase")]
    actual = answer(
        "funnel_step_durations",
        "step_name users q1_seconds q3_seconds",
        app_events=make_tracker_rows(*events),
    )
    later_steps = [("add_to_cart", 2, 15.0, 25.0), ("purchase", 1, 60.0, 60.0)]
    assert_same_rows(
        actual, [("search", 3, 1.0, 1.0), ("view_item", 3, 5.0, 5.0), *later_steps]
    )


def test_heatmap_computes_median_and_peak_over_all_weeks(answer):
    # 1 May is the first of nine Wednesdays, four of which have no views at 09:00.
    views = actions(
        *((MAY_1 + 7 * week * DAY + 9 * HOUR, "view", [week + 2]) for week in range(5))
    )
    actual = answer(
        "activity_heatmap", "metric weekday hour typical peak", feed_actions=views
    )
    assert [row for row in actual if row.metric == "views" and row.peak] == [
        ("views", 3, 9, 2.0, 6)
    ]


def test_incident_review_counts_each_alert_and_incident_once_per_detector(answer):
    noon = at("05-20 12:00")
    evening = at("05-25 18:00")
    intervals = [
        ("burst", noon + 20 * MINUTE, noon + HOUR),
        ("burst", noon - HOUR, noon + MINUTE),
    ]
    intervals += [
        ("burst", evening - HOUR, evening),
        ("outage", evening, evening + HOUR),
        ("burst", noon, noon),
    ]
    actual = answer(
        "alert_incident_review",
        "*",
        feed_actions=actions((noon, "view", [9]), (evening, "view", [9])),
        incidents=[
            (incident_id, "views", *interval)
            for incident_id, interval in enumerate(intervals)
        ]
        * 2,
    )
    assert {row[2:] for row in actual if row.metric == "views"} == {
        (2, 1, 4, 2, 0.5, 0.5, (40 + 120) / 2)
    }


def test_large_baskets_are_counted_without_generating_all_pairs(answer, monkeypatch):
    monkeypatch.setattr(baskets, "_TILE", 1)
    order_baskets = [range(3000), range(2000), [1, 2, 2, 2500], [1], [7]]
    actual = answer(
        "products_bought_together",
        "*",
        purchases=[(order, None, MAY_1, "delivered", None, None) for order in range(6)],
        purchase_items=[
            (order, product, None, 1, 1)
            for order, basket in enumerate(order_baskets)
            for product in basket
        ],
    )
    assert_same_rows(
        actual, [(1, 2, 3, 4, 3, 0.6, 0.75, 1.25), (2, 1, 3, 3, 4, 0.6, 1.0, 1.25)]
    )


def test_session_spans_logs_and_midnight_until_inactivity_timeout(spark, output):
    start = MAY_1 - 10 * MINUTE
    next_start = start + HOUR + MICROSECOND
    feed = create_raw_df(
        spark,
        "feed_actions",
        [action(1, start), action(1, start), action(2, next_start, kind="like")],
    )
    messages = create_raw_df(
        spark, "messages", [(1, start + 30 * MINUTE, 1, 2, next_start)]
    )
    events = create_raw_df(
        spark,
        "app_events",
        make_tracker_rows((1, 2000, "ad_click"), (None, 0, "open"), (2, 0, "purchase")),
    )
    expected = [
        (1, 1, start, start + 30 * MINUTE, 2, 1, 0, 1, 0),
        (1, 2, next_start, next_start, 1, 0, 1, 0, 0),
    ]
    expected += [(2, 1, MAY_1, MAY_1, 1, 0, 0, 0, 1)]
    assert_same_rows(load_sessions(feed, messages, events, output).collect(), expected)
    daily_rows = spark.read.parquet(f"{output}/time_spent").collect()
    assert_same_rows(
        daily_rows,
        [(date(2024, 4, 30), 1, 1, 1800.0, 1800.0), (date(2024, 5, 1), 2, 2, 0.0, 0.0)],
    )


def test_analyze_product_writes_all_output_tables(spark, tmp_path, output):
    steps = [
        (1, second, kind)
        for second, kind in enumerate(
            ["install", "view_item", "add_to_cart", "purchase"]
        )
    ]
    events = make_tracker_rows(
        *steps, (2, 0, "install"), (2, 32 * 86_400, "open"), (3, 0, "open")
    )
    analyze_product(spark, write_tables(tmp_path, {"app_events": events}), output)
    expected = {
        "monthly_audience": ("mau installs", [(3, 2), (1, 0)]),
        "install_cohorts": ("retention", [(1.0,), (0.5,)]),
        "install_funnel": ("step users", [(1, 2), (2, 1), (3, 1), (4, 1)]),
        "channel_ranking": ("channel installs conversion", [("ads", 2, 0.5)]),
    }
    for table, (columns, rows) in expected.items():
        assert_same_rows(
            spark.read.parquet(f"{output}/{table}").select(*columns.split()).collect(),
            rows,
        )


def test_load_time_is_parsed_from_top_level_field_only(spark):
    # These payloads deliberately exercise JSON parsing edge cases.
    expected = {
        '{"load_ms":0,"prev":{"load_ms":-1}}': ("ok", 0, False),
        '{"prev":{"load_ms":-0},"load_ms":"0"}': ("ok", 0, False),
        '{"load_ms":-0}': ("ok", None, True),
        '{"load_ms":%s}' % ("7" * 1200): ("ok", None, True),
        '{"other":0.%s,"load_ms":5}' % ("7" * 1200): ("ok", 5, False),
        '{"load_ms":0%s}' % ("7" * 1200): ("malformed", None, False),
        '{"app_version":"\\"%s","load_ms":0}' % ("7" * 1200): ("ok", 0, False),
    }
    rows = [
        (event_id, MAY_1, 1, "open", None, None, props, MAY_1)
        for event_id, props in enumerate(expected)
    ]
    actual = sorted(parse_payloads(create_raw_df(spark, "app_events", rows)).collect())
    assert [(row.props_state, row.load_ms, row.bad_load_ms) for row in actual] == list(
        expected.values()
    )
    assert actual[-1].app_version == '"' + "7" * 1200
