"""Streaming per-user funnel progress and experiment revenue, both subject to revision by late data.

A late-arriving install or assignment with an earlier timestamp changes how past rows are attributed, so those rows
must be retained. A very active user's history would not fit in one state entry, so indexed tables are used instead.
Each batch reads only the files that contain its users, and loads a user's history only if it can change their result.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.numbers import add_up
from metricloom.functions.periods import HOUR
from metricloom.operators.acquisition import INSTALL_FUNNEL
from metricloom.operators.funnels import filter_user_events, funnel_progress
from metricloom.operators.joins import IdSet, spread_join
from metricloom.operators.outcomes import with_revenue, with_revenue_ratios
from metricloom.operators.splits import first_assignments
from metricloom.runtime import materialize
from metricloom.sources.files import read_table_stream
from metricloom.sources.keyed_table import KeyedTable
from metricloom.sources.tables import publish, read_committed_table
from metricloom.streaming.running import RunningJob, start_foreach_batch

_STEP_SCHEMA = "user_id bigint, event_type string, ts timestamp_ntz"
_PAYMENT_SCHEMA = (
    "user_id bigint, payment_id bigint, ts timestamp_ntz, amount_cents bigint"
)
_UNIT_SCHEMA = "user_id bigint, experiment string, arm string, assigned_ts timestamp_ntz, revenue_cents bigint, paid boolean"
_ARM_SCHEMA = (
    "experiment string, arm string, users bigint, payers bigint, revenue_cents bigint"
)


@dataclass(frozen=True)
class LiveFunnel:
    """Maintains ``funnel_progress``: each user's progress from first install to purchase in the ``within`` window."""

    spark: SparkSession
    output: str
    within: timedelta = 72 * HOUR

    @property
    def progress(self) -> KeyedTable:
        timestamp_fields = ", ".join(f"{name} timestamp_ntz" for name in INSTALL_FUNNEL)
        schema = f"user_id bigint, {timestamp_fields}, steps_reached int"
        return KeyedTable(
            self.spark,
            f"{self.output}/funnel_progress",
            schema,
            ["user_id"],
            indexed=True,
        )

    def start(self, input_dir: str, files_per_batch: int | None = None) -> RunningJob:
        event_stream = read_table_stream(
            self.spark, input_dir, "app_events", files_per_batch
        )
        return start_foreach_batch(event_stream, self.output, "live_funnel", self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        key_columns = ["user_id", "event_type", "ts"]
        batch_label = f"batch-{batch_id}"
        history_table = KeyedTable(
            self.spark,
            f"{self.output}/funnel_steps",
            _STEP_SCHEMA,
            key_columns,
            indexed=True,
        )
        steps_df = filter_user_events(batch_df, *INSTALL_FUNNEL.values()).select(
            *key_columns
        )
        installs_df = self.progress.look_up(IdSet(steps_df, "user_id")).select(
            "user_id", "install_ts"
        )
        # The first install can only move earlier, so events after its conversion window are safe to drop.
        is_in_window = F.col("ts") <= F.coalesce("install_ts", "ts") + F.lit(
            self.within
        )
        steps_df = materialize(
            spread_join(steps_df, installs_df, ["user_id"], "left")
            .filter(is_in_window)
            .distinct()
        )
        history_table.upsert(batch_label, steps_df)

        has_install = F.col("install_ts").isNotNull() | (
            F.col("event_type") == INSTALL_FUNNEL["install_ts"]
        )
        progress_df = funnel_progress(
            history_table.look_up(IdSet(steps_df.filter(has_install), "user_id")),
            INSTALL_FUNNEL,
            self.within,
        )
        steps_reached = add_up(
            F.col(name).isNotNull().cast("int") for name in INSTALL_FUNNEL
        )
        self.progress.upsert(
            batch_label, progress_df.withColumn("steps_reached", steps_reached)
        )


@dataclass(frozen=True)
class ExperimentMonitor:
    """Maintains ``arm_totals``: users, payers and revenue per experiment arm.

    Both streams are unioned into one query, so the tables have a single writer. ``unit_revenue`` stores each
    user's arm and revenue per experiment. Payments with unseen ids are added incrementally, and a user's payment
    history is read only when their assignment is new or has changed.
    """

    spark: SparkSession
    output: str

    @property
    def units(self) -> KeyedTable:
        return self._indexed("unit_revenue", _UNIT_SCHEMA, "user_id", "experiment")

    def start(
        self,
        assignments_dir: str,
        payments_dir: str,
        files_per_batch: int | None = None,
    ) -> RunningJob:
        assignment_stream = read_table_stream(
            self.spark, assignments_dir, "assignments", files_per_batch
        )
        payment_stream = read_table_stream(
            self.spark, payments_dir, "payments", files_per_batch
        ).drop("product")
        combined_stream = assignment_stream.unionByName(
            payment_stream, allowMissingColumns=True
        )
        return start_foreach_batch(
            combined_stream, self.output, "experiment_monitor", self.apply
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        payments_table = self._indexed(
            "user_payments", _PAYMENT_SCHEMA, "user_id", "payment_id"
        )
        seen_ids_table = self._indexed(
            "counted_payments", "payment_id bigint", "payment_id"
        )
        arm_sums_table = KeyedTable(
            self.spark, f"{self.output}/arm_sums", _ARM_SCHEMA, ["experiment", "arm"]
        )
        batch_label = f"batch-{batch_id}"
        payments_df = batch_df.select(*payments_table.columns).dropna()
        new_payments_df = payments_df.distinct().join(
            seen_ids_table.look_up(IdSet(payments_df, "payment_id")),
            "payment_id",
            "left_anti",
        )
        new_payments_df = materialize(new_payments_df)
        existing_df = materialize(self.units.look_up(IdSet(batch_df, "user_id")))

        assignments_df = first_assignments(
            batch_df.unionByName(existing_df, allowMissingColumns=True)
        )
        units_df = materialize(
            assignments_df.join(existing_df, assignments_df.columns, "left")
        )
        changed_df = units_df.filter(F.isnull("paid")).select(*assignments_df.columns)
        unchanged_df = units_df.dropna(subset="paid")
        backfilled_df = with_revenue(
            changed_df,
            materialize(payments_table.look_up(IdSet(changed_df, "user_id"))),
        )
        updated_df = (
            with_revenue(units_df.select(*assignments_df.columns), new_payments_df)
            .unionByName(unchanged_df)
            .unionByName(backfilled_df)
        )
        aggregations = F.sum("revenue_cents").alias("revenue_cents"), F.bool_or(
            "paid"
        ).alias("paid")
        updated_df = materialize(
            updated_df.groupBy(*assignments_df.columns).agg(*aggregations)
        )

        # Write each table before the tables it was derived from, so a retry computes the same changes.
        arm_sums_table.add(
            batch_label,
            _compute_arm_deltas(updated_df, 1).unionByName(
                _compute_arm_deltas(existing_df, -1)
            ),
        )
        for table, df in (
            (self.units, updated_df),
            (payments_table, new_payments_df),
            (seen_ids_table, new_payments_df),
        ):
            table.upsert(batch_label, df)
        publish(
            with_revenue_ratios(arm_sums_table.read().filter("users > 0")),
            self.output,
            "arm_totals",
        )

    def read(self) -> DataFrame:
        """Return the arm totals as of the last completed batch."""
        return read_committed_table(
            self.spark, f"{self.output}/arm_totals", f"{_ARM_SCHEMA}, arpu double"
        )

    def _indexed(self, name: str, schema: str, *key_columns: str) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.output}/{name}", schema, key_columns, indexed=True
        )


def _compute_arm_deltas(units_df: DataFrame, sign: int) -> DataFrame:
    """Return each unit's contribution to its arm's totals. A negative ``sign`` retracts the contribution."""
    metrics = {
        "users": F.lit(1),
        "payers": F.col("paid"),
        "revenue_cents": F.col("revenue_cents"),
    }
    deltas = (
        (sign * value.cast("bigint")).alias(name) for name, value in metrics.items()
    )
    return units_df.select("experiment", "arm", *deltas)
