"""An append-only outbox table of messages that a notifier delivers to a chat or pager.

Every message has a ``message_id``, a ``kind``, the date it refers to (``period``) and a ``body``. Jobs may store
extra columns. The table is partitioned by period, with a few files per partition, and supports one writer at a time.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.runtime import materialize
from metricloom.sources.tables import DatePartitionedTable, collect_distinct_dates

MESSAGE_SCHEMA = "message_id string, kind string, period date, body string"
MAX_FILES_PER_PERIOD = 4


def get_outbox_table(
    spark: SparkSession, outbox_path: str, extra_columns: str | None = None
) -> DatePartitionedTable:
    """Return the outbox table. ``extra_columns`` declares job-specific columns as DDL, e.g. ``'users bigint'``."""
    return _table(
        spark,
        outbox_path,
        StructType.fromDDL(", ".join(filter(None, [MESSAGE_SCHEMA, extra_columns]))),
    )


def read_outbox(
    spark: SparkSession, outbox_path: str, extra_columns: str | None = None
) -> DataFrame:
    """Read all rows of the table returned by ``get_outbox_table``."""
    return get_outbox_table(spark, outbox_path, extra_columns).read()


def post_messages(
    messages: DataFrame,
    outbox_path: str,
    key_columns: Sequence[str] = ("kind", "period"),
    periods: Collection[date] | None = None,
) -> None:
    """Atomically append messages that are not yet in the outbox. Existing messages are never overwritten.

    ``key_columns`` must uniquely identify each input message and determine its non-null ``period``. The message ID
    depends only on these columns, so reruns are idempotent even if other values have changed. Only the partitions
    for the messages' ``periods`` are read; passing them in avoids a scan to collect them.
    """
    spark = messages.sparkSession
    key_values = F.array(*(F.col(name).cast("string") for name in key_columns))
    messages = messages.select(
        F.sha2(F.to_json(key_values), 256).alias("message_id"), "*"
    )
    if periods is None:
        messages = materialize(messages)
        periods = collect_distinct_dates(messages, "period")
    if not periods:
        return
    table = _table(spark, outbox_path, messages.schema)
    table.append(
        messages.join(
            table.read(periods).select("message_id"), "message_id", "left_anti"
        )
    )

    periods_to_compact = [
        period
        for period, sizes in table.file_sizes(periods).items()
        if len(sizes) > MAX_FILES_PER_PERIOD
    ]
    if periods_to_compact:
        merged_schema_df = table.versions.read(
            None, set(map(table.part, periods_to_compact))
        )
        _table(spark, outbox_path, merged_schema_df.schema).replace_days(
            merged_schema_df
        )


def _table(
    spark: SparkSession, outbox_path: str, schema: StructType
) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, outbox_path, schema, "period", summary=True, keep=0
    )
