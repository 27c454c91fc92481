"""Batch and streaming I/O for raw tables in Parquet and CSV files."""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from metricloom.functions.periods import (
    MICROSECOND,
    DateOrDatetime,
    as_datetime,
    day_of,
    in_time_range,
    timestamp_literal,
    is_on_dates,
)
from metricloom.sources.schemas import (
    DATE_PARTITION_COLUMNS,
    validate_table_schema,
    get_table_schema,
)

CORRUPT_RECORD_COLUMN = "unparsed_record"

_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
_LOSSLESS_CASTS = {
    ("int", "bigint"),
    ("float", "double"),
    ("timestamp", "timestamp_ntz"),
}

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, schema_file: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or directory) and validate it against the declared schema.

    Columns stored with a narrower type are widened, and timezone-aware timestamps are read as UTC. The stored schema
    is inferred from ``schema_file`` if given, otherwise from a file chosen by Spark.
    """
    path = table_path(data_dir, table)
    df = spark.read.parquet(
        path,
        pathGlobFilter=schema_file
        and _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", schema_file),
    )
    declared_fields = {field.name: field for field in get_table_schema(table)}

    def widen_field(stored: StructField) -> StructField:
        expected = declared_fields.get(stored.name, stored)
        return (
            expected
            if (stored.dataType.simpleString(), expected.dataType.simpleString())
            in _LOSSLESS_CASTS
            else stored
        )

    schema = StructType(list(map(widen_field, df.schema)))
    if schema_file or schema != df.schema:
        df = spark.read.schema(schema).parquet(path)
    return validate_table_schema(df, table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables with ``read_table``, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def filter_by_period(
    df: DataFrame,
    start: DateOrDatetime | None = None,
    end: DateOrDatetime | None = None,
    time: str = "ts",
) -> DataFrame:
    """Filter a raw table to rows whose ``time`` column is in ``[start, end)``.

    Spark does not skip Parquet row groups on ``timestamp_ntz`` predicates. If the table is partitioned by
    that column's date, the filter is also applied to the partition column to enable partition pruning.
    """
    df = df.filter(in_time_range(time, start, end))
    partition_col = DATE_PARTITION_COLUMNS.get(time)
    if partition_col in df.columns and start is not None:
        df = df.filter(F.col(partition_col) >= day_of(timestamp_literal(start)))
    if partition_col in df.columns and end is not None:
        df = df.filter(
            F.col(partition_col)
            <= day_of(timestamp_literal(as_datetime(end) - MICROSECOND))
        )
    return df


def filter_by_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter a raw table to rows whose ``ts`` falls on one of ``days``, using the partition column if present."""
    partition_col = DATE_PARTITION_COLUMNS["ts"]
    return df.filter(
        is_on_dates(partition_col if partition_col in df.columns else "ts", days)
    )


def read_table_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories using the table's declared schema."""
    reader = spark.readStream.schema(get_table_schema(table)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, failing if a header does not match ``schema``.

    The raw text of malformed records is kept in the extra column ``unparsed_record``. Multiline values
    are supported, so files are not splittable (one task per file): deliver large exports as many files.
    """
    return (
        spark.read.schema(
            StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())])
        )
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        )
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Values round-trip through ``read_csv``, but empty strings become null."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)
