"""Tests for batch job outputs and notifications, including reruns, late-arriving data and failure recovery."""

from datetime import date
from itertools import product
from math import log
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metricloom.functions.periods import HOUR
from metricloom.jobs.alerts import raise_alerts, raise_slice_alerts
from metricloom.jobs.experiments import evaluate_price_experiment, validate_splitters
from metricloom.jobs.increments import restate_feed_days
from metricloom.jobs.marts import load_slices
from metricloom.jobs.orders import clean_changes, ingest_order_files, merge_changes
from metricloom.jobs.purchase_study import learn_buyer_clusters, analyze_purchases
from metricloom.jobs.reports import send_app_report
from metricloom.sources.files import read_table, read_tables, write_csv
from metricloom.sources.keyed_table import KeyedTable
from metricloom.sources.outbox import read_outbox
from metricloom.sources.schemas import SchemaError
from tests.building import action, at, create_raw_df
from tests.comparing import assert_same_rows

MAY_1 = date(2024, 5, 1)
MAY_2 = date(2024, 5, 2)
JULY_1 = date(2024, 7, 1)
JULY_2 = date(2024, 7, 2)
ORDER_HEADER = "order_id,user_id,ts,status,amount_cents,note\n"


def test_app_report_posts_one_message_per_service(spark, output):
    timestamps = [
        "06-23",
        "06-29",
        "06-29",
        "06-30",
        "06-30 23:59:59",
        "06-30",
        "07-01",
    ]
    feed = create_raw_df(
        spark,
        "feed_actions",
        [action(event_id, at(ts)) for event_id, ts in enumerate(timestamps)],
    )
    for _ in range(2):
        send_app_report(
            feed, create_raw_df(spark, "messages"), JULY_1, output, f"{output}/outbox"
        )
    posted = read_outbox(spark, f"{output}/outbox").orderBy("kind").collect()
    assert [row.kind for row in posted] == [
        "app_changes",
        "feed_changes",
        "messenger_changes",
    ]
    assert posted[1].body.splitlines() == [
        "Daily feed report for 2024-06-30",
        "users: 1 (+0.0% on the day, +0.0% on the week)",
        "views: 3 (+50.0% on the day, +200.0% on the week)",
        "likes: 0 (n/a on the day, n/a on the week)",
        "ctr: 0 (n/a on the day, n/a on the week)",
        "posts: 1 (+0.0% on the day, +0.0% on the week)",
    ]


def test_job_rejects_invalid_schema_before_writing(spark, output):
    with pytest.raises(SchemaError, match="app_users: os is missing"):
        load_slices(
            create_raw_df(spark, "feed_actions"),
            create_raw_df(spark, "app_users").drop("os"),
            MAY_1,
            MAY_2,
            output,
        )
    assert not Path(output).exists()


def test_reload_clears_partition_with_no_source_rows(spark, output):
    feed = create_raw_df(
        spark, "feed_actions", [action(1, at("05-01")), action(2, at("05-02"))]
    )
    users = create_raw_df(spark, "app_users")
    load_slices(feed, users, MAY_1, MAY_2, output)
    slices = load_slices(
        feed.filter("event_id = 1"), users, MAY_2, MAY_2, output
    ).read()
    assert [row.day for row in slices.collect()] == [MAY_1] * 3


def test_alerts_are_extended_and_retracted_but_posted_once(spark, output):
    start = at("05-01")

    def make_views(hour: int, count: int, received_at=None) -> list[tuple]:
        return [
            action(1000 * hour + i, start + hour * HOUR, received_at=received_at)
            for i in range(count)
        ]

    def run_view_alerts(rows: list[tuple], hours: int) -> list[tuple]:
        feed = create_raw_df(spark, "feed_actions", rows)
        messages = create_raw_df(spark, "messages")
        alerts = raise_alerts(
            feed, messages, start, start + hours * HOUR, output, f"{output}/outbox"
        )
        incidents = alerts.filter("metric = 'views'").collect()
        return sorted(
            (
                (row.run_start - start) // HOUR,
                (row.run_end - start) // HOUR,
                row.direction,
            )
            for row in incidents
        )

    rows_with_gap = [
        row for hour in range(30) if hour != 25 for row in make_views(hour, 5)
    ] + make_views(30, 20)
    assert run_view_alerts(rows_with_gap, 31) == [(25, 26, "down"), (30, 31, "up")]
    all_rows = (
        rows_with_gap
        + make_views(25, 5, received_at=start + 31.5 * HOUR)
        + make_views(31, 100)
    )
    assert run_view_alerts(all_rows, 32) == [(30, 32, "up")]
    assert (
        read_outbox(spark, f"{output}/outbox", "metric string")
        .filter("metric = 'views'")
        .count()
        == 2
    )


@pytest.mark.parametrize("sliced", [False, True])
def test_incident_is_posted_once_when_late_data_shifts_its_start(spark, output, sliced):
    start = at("05-01")
    outbox = f"{output}/outbox"
    messages = create_raw_df(spark, "messages")
    users = create_raw_df(
        spark, "app_users", [(1, None, None, "iOS", None, None, start)]
    )

    def run_view_alerts(rows: list[tuple], as_of: str) -> list[tuple]:
        logs = create_raw_df(spark, "feed_actions", rows), messages
        if sliced:
            alerts = raise_slice_alerts(
                *logs, users, start, at(as_of), output, outbox, HOUR, ["os"]
            )
        else:
            alerts = raise_alerts(*logs, start, at(as_of), output, outbox)
        return (
            alerts.filter("metric = 'views'")
            .select("run_start", "run_end")
            .distinct()
            .collect()
        )

    spike_rows = [action(event_id, at("05-09 07:00")) for event_id in range(100)]
    assert run_view_alerts(spike_rows, "05-09 08:00") == [
        (at("05-09 07:00"), at("05-09 08:00"))
    ]
    late_rows = [
        action(event_id, at("05-09 06:00"), received_at=at("05-09 08:30"))
        for event_id in range(100, 120)
    ]
    assert run_view_alerts(spike_rows + late_rows, "05-09 09:00") == [
        (at("05-09 06:00"), at("05-09 08:00"))
    ]
    # With slicing, the incident is posted once for the whole app and once for its only slice.
    assert (
        read_outbox(spark, outbox, "metric string").filter("metric = 'views'").count()
        == 1 + sliced
    )

    series = spark.read.parquet(f"{output}/{'slice' if sliced else 'alert'}_series")
    series = series.filter("metric = 'views' AND value > 0")
    assert set(
        series.select("value", F.col("value") > F.col("upper_bound")).collect()
    ) == {(20, True), (100, True)}


def test_restatement_rewrites_only_affected_partitions(spark, output):
    rows = [
        action(1, at("05-01")),
        action(2, at("05-02")),
        action(3, at("05-02"), received_at=at("05-09")),
    ]
    feed = create_raw_df(spark, "feed_actions", rows)

    def restate_and_list_files(until) -> set[Path]:
        restate_feed_days(feed, output, until)
        return set(Path(output).glob("feed_days/*/*.parquet"))

    first = restate_and_list_files(at("05-03"))
    second = restate_and_list_files(at("05-10"))
    rerun = restate_and_list_files(at("05-10"))
    assert ({file.parent.name for file in first & second}, rerun) == (
        {"day=2024-05-01"},
        second,
    )


def test_empty_initial_load_counts_as_first_load(spark, output):
    feed = create_raw_df(spark, "feed_actions", [action(1, at("05-02"))])
    restate_feed_days(feed, output, MAY_1)
    day_stats = restate_feed_days(feed, output).read().first()
    assert (day_stats.events, day_stats.first_load_events, day_stats.writes) == (
        1,
        0,
        1,
    )


@pytest.fixture
def changes(spark):
    ts_and_status = ("2024-07-01 10:00:00", "shipped")
    rows = [
        (5, JULY_1, "delete", 1, None, None, None, None),
        (6, JULY_1, "upsert", None, 7, *ts_and_status, "1"),
        (7, JULY_1, "upsert", 2, 7, *ts_and_status, "12,50"),
        (4, JULY_2, "upsert", 1, 7, *ts_and_status, "1"),
        (8, JULY_2, "upsert", 3, 7, *ts_and_status, "2.5"),
    ]
    return create_raw_df(spark, "purchase_changes", rows + rows)


def test_merge_changes_resumes_after_failure(spark, changes, output, monkeypatch):
    orders = create_raw_df(
        spark,
        "purchases",
        [(order_id, 7, at("05-01"), "processing", 100, None) for order_id in (1, 2)],
    )
    original_upsert = KeyedTable.upsert

    def fail_on_second_export(self, label, df):
        if label.endswith(str(JULY_2)):
            raise ConnectionError
        original_upsert(self, label, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "upsert", fail_on_second_export)
        merge_changes(orders, changes, output)
    for _ in range(2):
        merged = merge_changes(orders, changes, output).select(
            "order_id", "amount_cents", "last_change_id"
        )
        assert_same_rows(merged.collect(), [(2, 100, None), (3, 250, 8)])
    quarantine = spark.read.parquet(f"{output}/change_quarantine").select(
        "change_id", "reject_reason"
    )
    assert_same_rows(quarantine.collect(), [(6, "no_order_id"), (7, "bad_amount")])


def test_changes_without_order_id_are_quarantined(changes, output):
    assert [
        row.change_id for row in clean_changes(changes, output).rejected.collect()
    ] == [6]


def test_csv_round_trip_preserves_edge_case_strings(spark, awkward_dir, output):
    orders = read_table(spark, awkward_dir, "purchases")
    write_csv(orders, f"{output}/files")
    accepted, rejected = ingest_order_files(spark, f"{output}/files", output)
    assert_same_rows(
        accepted.union(rejected.select(*orders.columns)).collect(),
        orders.replace("", None).collect(),
    )
    assert {row.reject_reason for row in rejected.collect()} == {
        "no_user",
        "no_status",
        "no_amount",
        "negative_amount",
    }


def test_csv_round_trip_preserves_nul_next_to_quotes_and_newlines(spark, output):
    notes = ["".join(chars) for chars in product('x\0"\n,\\', repeat=4)]
    rows = [
        (order_id, 7, at("05-01"), "shipped", 5, note)
        for order_id, note in enumerate(notes)
    ]
    orders = create_raw_df(spark, "purchases", rows)
    write_csv(orders, f"{output}/files")
    accepted, _ = ingest_order_files(spark, f"{output}/files", output)
    assert dict(accepted.select("order_id", "note").collect()) == dict(enumerate(notes))


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path, output):
    # The second and third records are deliberately corrupt.
    records = [
        "1,7,2024-05-01 10:00:00,shipped,5,",
        "2,seven,2024-05-01 10:00:00,shipped,5,",
        "3,7",
    ]
    (tmp_path / "orders.csv").write_text(ORDER_HEADER + "\n".join(records))
    accepted, rejected = ingest_order_files(spark, str(tmp_path / "orders.csv"), output)
    assert [row.order_id for row in accepted.collect()] == [1]
    assert {(row.reject_reason, row.unparsed_record) for row in rejected.collect()} == {
        ("unreadable", record) for record in records[1:]
    }


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path, output):
    (tmp_path / "orders.csv").write_text(
        "user_id,order_id,ts,status,amount_cents,note\n7,1,2024-05-01 10:00:00,shipped,5,"
    )
    with pytest.raises(Exception, match="header does not conform"):
        ingest_order_files(spark, str(tmp_path / "orders.csv"), output)
    assert not Path(output).exists()


def test_analyze_purchases_writes_all_output_tables(spark, tmp_path, output):
    orders = [
        (7, "01-31", 100),
        (7, "02-01", 50),
        (8, "02-10", 10),
        ("", "02-11", 1),
        (7, "07-01", 999),
    ]
    records = (
        f"{order_id},{user_id},2024-{day} 00:00:00,delivered,{cents},"
        for order_id, (user_id, day, cents) in enumerate(orders)
    )
    (tmp_path / "orders.csv").write_text(ORDER_HEADER + "\n".join(records))
    overview = analyze_purchases(spark, str(tmp_path / "orders.csv"), JULY_1, output)
    assert_same_rows(
        overview.collect(),
        [
            (date(2024, 1, 1), "loyal", 1, 2, 150, 0, 1),
            (date(2024, 2, 1), "recent", 1, 1, 10, 1, 0),
        ],
    )
    expected_counts = {
        "orders_set_aside": 1,
        "purchase_summary": 2,
        "cohort_retention": 6 + 5,
        "rfm_segments": 2,
    }
    assert {
        table: spark.read.parquet(f"{output}/{table}").count()
        for table in expected_counts
    } == expected_counts


def test_aa_replicates_are_stored_and_counted_in_histogram(spark, sample_dir, output):
    verdicts = validate_splitters(
        *read_tables(spark, sample_dir, "assignments", "feed_actions"),
        JULY_1,
        output,
        replicates=30,
    )
    histogram_totals = (
        spark.read.parquet(f"{output}/aa_p_value_histogram")
        .groupBy("experiment")
        .sum("count")
    )
    assert_same_rows(
        histogram_totals.collect(), verdicts.select("experiment", "tested").collect()
    )
    assert (
        spark.read.parquet(f"{output}/aa_replicates").count() == 30 * verdicts.count()
    )


@pytest.mark.parametrize(
    ("test_users", "price", "verdict"),
    [(40, 500, "success"), (40, 10, "failure"), (120, 500, "invalid")],
)
def test_price_experiment_verdict_uses_revenue_unless_sample_ratio_mismatch(
    spark, output, test_users, price, verdict
):
    arms = ["control_1"] * 40 + ["control_2"] * 40 + ["test"] * test_users
    assignments = create_raw_df(
        spark,
        "assignments",
        [(user_id, "price", arm, at("05-01")) for user_id, arm in enumerate(arms)],
    )
    payment_rows = [
        (user_id, user_id, at("05-01"), "premium", price if arm == "test" else 100)
        for user_id, arm in enumerate(arms)
    ]
    verdicts = evaluate_price_experiment(
        assignments,
        create_raw_df(spark, "payments", payment_rows[::2]),
        "price",
        JULY_1,
        output,
    )
    assert [row.verdict for row in verdicts.collect()] == [verdict] * 2


def test_sample_ratio_check_uses_planned_arm_weights(spark, output):
    arms = ["control"] * 180 + ["test"] * 20
    assignments = create_raw_df(
        spark,
        "assignments",
        [(user_id, "price", arm, at("05-01")) for user_id, arm in enumerate(arms)],
    )
    payments = create_raw_df(
        spark,
        "payments",
        [
            (user_id, user_id, at("05-01"), "premium", 100)
            for user_id in range(170, 195)
        ],
    )
    options = {"control_arms": ["control"], "weights": {"control": 9, "test": 1}}
    verdicts = evaluate_price_experiment(
        assignments, payments, "price", JULY_1, output, **options
    )
    assert verdicts.first().verdict == "success"
    arm_sizes = spark.read.parquet(f"{output}/arm_sizes").select(
        "arm", "users", "expected"
    )
    assert_same_rows(arm_sizes.collect(), [("control", 180, 180.0), ("test", 20, 20.0)])
    revenue = (
        spark.read.parquet(f"{output}/user_revenue").groupBy("arm").sum("revenue_cents")
    )
    assert dict(revenue.collect()) == {"control": 1000, "test": 1500}


def test_stored_centroids_match_clusters(spark, output):
    amounts = [99, 99, 99, 9999]
    rows = [
        (i, i, at("06-01"), "delivered", cents, None) for i, cents in enumerate(amounts)
    ]
    orders = create_raw_df(spark, "purchases", rows)
    learn_buyer_clusters(orders, JULY_1, output)
    centroids = spark.read.parquet(f"{output}/cluster_centres").drop("cluster_id")
    assert_same_rows(
        centroids.collect(),
        [(3, log(31), log(2), log(100)), (1, log(31), log(2), log(10_000))],
        1e-6,
    )
