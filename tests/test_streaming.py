"""Tests for streaming jobs with late data, duplicates, restarts and replayed batches."""

from datetime import date
from itertools import count

import pytest

from metricloom.functions.periods import DAY, HOUR, MICROSECOND
from metricloom.runtime import create_literal_df
from metricloom.sources.keyed_table import KeyedTable
from metricloom.streaming.alerts import LiveAlerts
from metricloom.streaming.buckets import LiveMetrics, send_heartbeat
from metricloom.streaming.ingest import FeedIngest, LiveSlices
from metricloom.streaming.user_state import ExperimentMonitor, LiveFunnel
from tests.building import action, at, create_raw_df, write_rows
from tests.comparing import assert_same_rows
from tests.measuring import measure_execution


class Inbox:
    """A streaming source directory that receives files for one raw table."""

    def __init__(self, tmp_path, table: str):
        self.folder = tmp_path / table
        self.table = table
        self.numbers = count()
        self.folder.mkdir()
        self.path = str(self.folder)

    def deliver(self, *rows: tuple) -> None:
        write_rows(self.folder / f"{next(self.numbers)}.parquet", self.table, rows)


@pytest.fixture
def feed(tmp_path) -> Inbox:
    return Inbox(tmp_path, "feed_actions")


def run_once(job, *inboxes: Inbox) -> None:
    """Start a job, process all available input, and stop it."""
    with job.start(*(inbox.path for inbox in inboxes)) as running_job:
        running_job.catch_up()


def test_ingest_writes_each_event_exactly_once(spark, feed, output):
    now = at("05-10")
    rows = [
        action(1, now, user_id=None),
        action(2, now - 7 * DAY, received_at=now),
        action(3, now - 7 * DAY - MICROSECOND, received_at=now),
        action(4, now + MICROSECOND, received_at=now),
    ]
    job = FeedIngest(spark, output)
    for batch in (rows[::2] * 2, rows):
        feed.deliver(*batch)
        run_once(job, feed)
    job.apply(create_raw_df(spark, "feed_actions", rows), batch_id=1)

    assert dict(job.events.read().select("event_id", "day").collect()) == {
        1: date(2024, 5, 10),
        2: date(2024, 5, 3),
    }
    assert job.events.read().count() == 2
    assert_same_rows(
        job.quarantine.read().select("event_id", "reject_reason").collect(),
        [(3, "too_old"), (4, "clock_ahead")],
    )


def test_late_rows_update_earlier_slices(spark, feed, output):
    job = LiveSlices(
        spark,
        output,
        create_raw_df(
            spark, "app_users", [(1, "female", 30, "iOS", None, None, at("01-01"))]
        ),
    )
    first_batch = [action(1, at("05-01")), action(2, at("05-02"), user_id=None)]
    late_event = action(3, at("05-01"), kind="like")
    for batch in (first_batch, [first_batch[0], late_event]):
        feed.deliver(*batch)
        run_once(job, feed)
    job.apply(
        create_raw_df(spark, "feed_actions", [first_batch[0], late_event]), batch_id=1
    )

    expected = [
        (date(2024, 5, 1), "female", "iOS", 1, 1, 1, 1.0),
        (date(2024, 5, 2), "unknown", "unknown", 0, 1, 0, 0.0),
    ]
    assert_same_rows(job.slices.read().collect(), expected)


def test_bucket_is_emitted_once_when_it_closes(spark, feed, output):
    job = LiveMetrics(spark, output)
    bucket_max_ts = at("03-10 02:15") - MICROSECOND
    now = bucket_max_ts + 2 * HOUR
    future_event = action(3, at("12-01"), received_at=now)
    feed.deliver(action(1, at("03-10 02:00")), action(2, now), future_event)
    run_once(job, feed)
    assert job.read().isEmpty()

    boundary_event = action(4, bucket_max_ts, user_id=2, kind="like", received_at=now)
    too_late_event = action(5, bucket_max_ts - MICROSECOND, received_at=now)
    feed.deliver(
        action(2, now), boundary_event, too_late_event, action(6, at("03-10 05:00"))
    )
    run_once(job, feed)
    closed_buckets = [(at("03-10 02:00"), 2, 1, 1, 1.0)]
    assert_same_rows(job.read().collect(), closed_buckets)

    send_heartbeat(spark, output, at("03-11"))
    run_once(job, feed)
    assert_same_rows(
        job.read().collect(),
        closed_buckets
        + [(at(f"03-10 {hour}"), 1, 1, 0, 0.0) for hour in ("04:00", "05:00")],
    )
    assert dict(job.read_set_aside().select("event_id", "reject_reason").collect()) == {
        3: "clock_ahead",
        5: "too_old",
    }


def test_ongoing_outage_alerts_only_once(spark, feed, output):
    start = at("05-01")
    job = LiveAlerts(spark, output, f"{output}/outbox", start)
    feed.deliver(*(action(hour, start + hour * HOUR) for hour in range(26)))
    expected_alerts = [
        (metric, start + 26 * HOUR, "down", 0, 1.0, 1.0)
        for metric in ("users", "views")
    ]
    for heartbeat_hour in (29.5, 31.5):
        send_heartbeat(spark, output, start + heartbeat_hour * HOUR)
        run_once(job, feed)
        assert_same_rows(job.read().drop("body").collect(), expected_alerts)

    job.apply(
        create_literal_df(
            spark, [(start + 28 * HOUR, 0, 0, 0)], job.read_history().schema
        ),
        batch_id=3,
    )
    assert (job.read().count(), job.read_history().count()) == (2, 29)


def test_late_arriving_earlier_install_updates_funnel(spark, tmp_path, output):
    def make_event(event_type: str, time: str) -> tuple:
        return (
            int(time.replace("-", "")),
            at(time),
            1,
            event_type,
            None,
            None,
            None,
            at(time),
        )

    events = Inbox(tmp_path, "app_events")
    job = LiveFunnel(spark, output)
    events.deliver(
        make_event("view_item", "05-02"),
        make_event("install", "05-03"),
        make_event("view_item", "05-05"),
        make_event("add_to_cart", "05-06"),
    )
    run_once(job, events)
    assert_same_rows(
        job.progress.read().collect(),
        [(1, at("05-03"), at("05-05"), at("05-06"), None, 3)],
    )

    late_events = [
        make_event("install", "05-01"),
        make_event("add_to_cart", "05-04"),
        make_event("purchase", "05-20"),
    ]
    events.deliver(*late_events)
    run_once(job, events)
    job.apply(create_raw_df(spark, "app_events", late_events), batch_id=1)
    assert_same_rows(
        job.progress.read().collect(),
        [(1, at("05-01"), at("05-02"), at("05-04"), None, 3)],
    )


def test_monitor_handles_payments_before_assignments_and_arm_changes(
    spark, tmp_path, output
):
    assignments = Inbox(tmp_path, "assignments")
    payments = Inbox(tmp_path, "payments")
    job = ExperimentMonitor(spark, output)
    payment_rows = [(1, 7, at("05-02"), "premium", 100), (2, 7, at("05-04"), None, -30)]
    payments.deliver(*payment_rows)
    run_once(job, assignments, payments)
    assert job.read().isEmpty()

    assignments.deliver((7, "price", "test", at("05-03")))
    run_once(job, assignments, payments)
    assert_same_rows(job.read().collect(), [("price", "test", 1, 0, -30, -30.0)])

    assignments.deliver(
        (7, "price", "control", at("05-01")), (8, "price", "control", at("05-01"))
    )
    payments.deliver(*payment_rows)
    run_once(job, assignments, payments)
    assert_same_rows(job.read().collect(), [("price", "control", 2, 1, 70, 35.0)])


def create_job_and_batch(spark, job_cls: type, output: str, user_ids: range) -> tuple:
    """Return a streaming job and a batch with one row per input table for each of ``user_ids``."""
    now = at("05-01")
    if job_cls is LiveFunnel:
        installs = [(i, now, i, "install", None, None, None, now) for i in user_ids]
        return job_cls(spark, output), create_raw_df(spark, "app_events", installs)
    if job_cls is ExperimentMonitor:
        assignments = create_raw_df(
            spark, "assignments", [(i, "price", "test", now) for i in user_ids]
        )
        payments = create_raw_df(
            spark, "payments", [(i, i, now, None, 5) for i in user_ids]
        ).drop("product")
        return job_cls(spark, output), assignments.unionByName(
            payments, allowMissingColumns=True
        )
    job = (
        job_cls(spark, output, create_raw_df(spark, "app_users"))
        if job_cls is LiveSlices
        else job_cls(spark, output)
    )
    return job, create_raw_df(
        spark, "feed_actions", [action(i, now, i) for i in user_ids]
    )


@pytest.mark.parametrize(
    "kind", [FeedIngest, LiveSlices, LiveFunnel, ExperimentMonitor]
)
def test_small_batch_shuffles_few_rows_despite_large_history(
    spark, settings, tmp_path, output, kind
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    job, history = create_job_and_batch(spark, kind, output, range(0, 2_000_000, 100))
    job.apply(history, batch_id=0)
    _, batch = create_job_and_batch(spark, kind, output, range(0, 2_000_000, 199_950))
    assert (
        measure_execution(
            spark, lambda: job.apply(batch, batch_id=1), tmp_path
        ).shuffled_rows
        < 500
    )


@pytest.mark.parametrize("kind", [LiveFunnel, ExperimentMonitor])
def test_sparse_update_read_cost_is_stable_with_10x_history(
    spark, settings, tmp_path, kind
):
    # Count exactly the requested bytes: vectored reads hide them, and local file system read-ahead inflates them.
    settings({"parquet.hadoop.vectored.io.enabled": "false"})
    settings({"fs.file.impl.disable.cache": "true", "io.file.buffer.size": "512"})

    def make_batch(user_ids: range, payment_id_offset: int):
        ts_expr = (
            "TIMESTAMP_NTZ '2024-05-01' + pmod(xxhash64(id), 86400) * INTERVAL 1 SECOND"
        )
        df = spark.range(user_ids.start, user_ids.stop, user_ids.step).selectExpr(
            "id AS user_id", f"{ts_expr} AS ts"
        )
        if kind is LiveFunnel:
            return df.selectExpr("*", "'install' AS event_type")
        payments = df.selectExpr(
            "*", f"user_id + {payment_id_offset} AS payment_id", "5L AS amount_cents"
        )
        assignments = df.selectExpr(
            "user_id", "'price' AS experiment", "'test' AS arm", "ts AS assigned_ts"
        )
        return assignments.unionByName(payments, allowMissingColumns=True)

    def measure_update(num_users: int):
        job = kind(spark, str(tmp_path / str(num_users)))
        job.apply(make_batch(range(num_users), 0), batch_id=0)
        return measure_execution(
            spark,
            lambda: job.apply(
                make_batch(range(7, num_users, num_users // 12), num_users), batch_id=1
            ),
            tmp_path,
        )

    small = measure_update(40_000)
    large = measure_update(400_000)
    assert (
        large.rows_read < 1.2 * small.rows_read
        and large.bytes_read < 1.5 * small.bytes_read
    ), (small[:4], large[:4])


@pytest.mark.parametrize(
    ("kind", "last_table"),
    [
        (LiveSlices, "live_slice_ids"),
        (ExperimentMonitor, "unit_revenue"),
        (ExperimentMonitor, "counted_payments"),
    ],
)
def test_retry_after_failure_between_table_writes_does_not_double_count(
    spark, output, monkeypatch, kind, last_table
):
    (job, batch), original_upsert = (
        create_job_and_batch(spark, kind, output, range(3)),
        KeyedTable.upsert,
    )

    def fail_on_last_table(self, label, rows):
        if self.path.endswith(last_table):
            raise ConnectionError
        original_upsert(self, label, rows)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "upsert", fail_on_last_table)
        job.apply(batch, batch_id=0)
    job.apply(batch, batch_id=0)
    assert [
        row.users
        for row in (job.slices if kind is LiveSlices else job).read().collect()
    ] == [3]
    if kind is ExperimentMonitor:
        job.apply(batch, batch_id=1)
        assert job.read().first().revenue_cents == 15
