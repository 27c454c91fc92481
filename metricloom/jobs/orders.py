"""Jobs that ingest web shop order exports and merge change records into the current orders table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.periods import is_on_dates
from metricloom.operators.cleaning import (
    CHANGE_FIELDS,
    clean_records,
    first_matching_reason,
    latest_per_key,
    with_parsed_fields,
)
from metricloom.runtime import materialize
from metricloom.sources.files import CORRUPT_RECORD_COLUMN, read_csv
from metricloom.sources.keyed_table import DELETED_COLUMN, KeyedTable
from metricloom.sources.schemas import validate_table_schema, get_table_schema
from metricloom.sources.tables import (
    DatePartitionedTable,
    collect_distinct_dates,
    publish_tables,
)

_CURRENT_ORDER_SCHEMA = "order_id bigint, user_id bigint, ts timestamp_ntz, status string, amount_cents bigint, last_change_id bigint"


class IngestResult(NamedTuple):
    """The two tables written by a load. Rejected records include a ``reject_reason``."""

    accepted: DataFrame
    rejected: DataFrame


def read_order_files(
    spark: SparkSession, path: str, **reject_rules: Column
) -> DataFrame:
    """Parse order CSV files, setting ``reject_reason`` to ``unreadable`` or the first match in ``reject_rules``.

    Spark parses only the columns a query uses and would miss malformed values in the others, so materialize
    the result before selecting from it.
    """
    is_unreadable = (
        F.col(CORRUPT_RECORD_COLUMN).isNotNull()
        | F.col("order_id").isNull()
        | F.col("ts").isNull()
    )
    orders = read_csv(spark, path, get_table_schema("purchases"))
    return orders.withColumn(
        "reject_reason", first_matching_reason(unreadable=is_unreadable, **reject_rules)
    )


def ingest_order_files(spark: SparkSession, path: str, output: str) -> IngestResult:
    """Load order CSV files, writing valid records to ``orders`` and the rest to ``order_quarantine``."""
    amount = F.col("amount_cents")
    is_rejected = F.col("reject_reason").isNotNull()
    reject_rules = {
        "no_user": F.col("user_id").isNull(),
        "no_status": F.col("status").isNull(),
        "no_amount": amount.isNull(),
        "negative_amount": amount < 0,
    }
    records = materialize(read_order_files(spark, path, **reject_rules))
    accepted = records.filter(~is_rejected).drop(CORRUPT_RECORD_COLUMN, "reject_reason")
    return IngestResult(
        *publish_tables(
            output, orders=accepted, order_quarantine=records.filter(is_rejected)
        )
    )


def clean_changes(changes: DataFrame, output: str) -> IngestResult:
    """Write each order's latest parsed change to ``latest_changes``; null order IDs go to ``orphan_changes``."""
    changes = validate_table_schema(changes, "purchase_changes")
    orphans = (
        changes.filter(F.col("order_id").isNull())
        .distinct()
        .withColumn("reject_reason", F.lit("no_order_id"))
    )
    records = changes.select(
        "order_id",
        "change_id",
        "op",
        "user_id",
        "ts_text",
        "status_text",
        "amount_text",
    )
    latest = clean_records(records, CHANGE_FIELDS, ["order_id"], ["change_id"])
    return IngestResult(
        *publish_tables(output, latest_changes=latest, orphan_changes=orphans)
    )


def merge_changes(orders: DataFrame, changes: DataFrame, output: str) -> DataFrame:
    """Seed ``current_orders`` from ``orders``, then merge each change export that has not been applied yet.

    For each order, the valid change with the highest ID across all exports wins. Deletes are kept as tombstones
    so that an older change cannot restore the order. Invalid changes go to ``change_quarantine``.
    Each export is applied atomically, so an interrupted run resumes from the export it was processing.
    """
    spark = orders.sparkSession
    orders, changes = validate_table_schema(orders, "purchases"), validate_table_schema(
        changes, "purchase_changes"
    )
    table = KeyedTable(
        spark,
        f"{output}/current_orders",
        _CURRENT_ORDER_SCHEMA,
        ["order_id"],
        version="last_change_id",
    )
    table.seed(orders.withColumn("last_change_id", F.lit(None).cast("bigint")))

    applied = set(table.applied())
    pending = {
        day: label
        for day in collect_distinct_dates(changes, "export_date")
        if (label := f"export-{day}") not in applied
    }
    validated = _validate_changes(changes.filter(is_on_dates("export_date", pending)))

    invalid = (
        validated.dropna(subset="reject_reason")
        .select(*changes.columns, "reject_reason")
        .distinct()
    )
    DatePartitionedTable(
        spark, f"{output}/change_quarantine", invalid.schema, "export_date"
    ).replace_days(invalid)

    valid = validated.filter(F.col("reject_reason").isNull()).withColumn(
        DELETED_COLUMN, F.col("op") == "delete"
    )
    updates = valid.withColumnRenamed("change_id", "last_change_id")
    for day, label in pending.items():
        batch = updates.filter(F.col("export_date") == day).select(
            *table.columns, DELETED_COLUMN
        )
        table.upsert(label, latest_per_key(batch, ["order_id"], ["last_change_id"]))
    return table.read()


def _validate_changes(changes: DataFrame) -> DataFrame:
    is_upsert = F.col("op") == "upsert"
    reason = first_matching_reason(
        no_order_id=F.col("order_id").isNull(),
        unknown_op=F.col("op").isNull() | ~F.col("op").isin("upsert", "delete"),
        bad_ts=is_upsert & F.col("ts").isNull(),
        bad_amount=is_upsert & F.col("amount_cents").isNull(),
    )
    return with_parsed_fields(changes, CHANGE_FIELDS).withColumn(
        "reject_reason", reason
    )
