"""Helpers for building small test inputs."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from metricloom.runtime import create_literal_df
from metricloom.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    """Parse ``MM-DD`` or ``MM-DD hh:mm`` as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def action(
    event_id: int, ts: datetime, user_id=1, kind="view", post_id=1, received_at=None
) -> tuple:
    """Build a ``feed_actions`` row. ``received_at`` defaults to the event time."""
    return event_id, ts, user_id, post_id, kind, received_at or ts


def create_raw_df(
    spark: SparkSession, table_name: str, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a DataFrame with the declared schema of a raw table."""
    return create_literal_df(spark, rows, TABLE_SCHEMAS[table_name])


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write one Parquet file of a raw table atomically, so a running stream never reads a partial file."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, TABLE_SCHEMAS[table_name].split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        temp_path,
        row_group_size=200,
    )
    temp_path.rename(path)


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write every raw table to ``data_dir``. Tables missing from ``rows_by_table`` are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)
