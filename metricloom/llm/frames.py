"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.runtime import new_workspace_path, get_parallelism
from metricloom.sources.folders import get_fs_and_path

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BUCKETS_PER_TASK = 8


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once and write it to a table in the shared workspace, so it survives executor loss.

    Unlike a checkpoint, the table supports column pruning and provides size statistics for join planning.
    """
    return write_and_reload(df, new_workspace_path(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` that writes to a new scratch directory, which is deleted on exit."""
    scratch_dir = new_workspace_path(spark, "scratch")
    table_ids = count()
    try:
        yield lambda df: write_and_reload(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        file_system, scratch_path = get_fs_and_path(spark, scratch_dir)
        file_system.delete(scratch_path, True)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Shuffle files are freed immediately, not by garbage collection."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], limit: int = 1
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``rank``. Spark also applies the limit before the shuffle."""
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("rank") <= limit)


def repartition_by_group(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Repartition and sort by ``key``, keeping each group contiguous so a function can batch many small groups."""
    return df.repartition(get_parallelism(df.sparkSession), key).sortWithinPartitions(
        key, *order_by
    )


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct that holds an operator's input columns, adding or replacing ``columns``."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def text_or_empty(text: str | Column = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def hash_uniform(*seeds: str | Column) -> Column:
    """Return a deterministic pseudorandom number in ``[0, 1)`` by hashing ``seeds``."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    key: str,
    by: Sequence[str] = (),
    priority: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over the preceding rows of each group.

    Rows are ordered by ascending ``priority``, which should have low cardinality, then by the hash of
    the unique ``key``. Each group is split into buckets that are summed separately, so no task receives
    a whole group, only one total per bucket. ``df`` is scanned twice.
    """
    num_buckets = _BUCKETS_PER_TASK * get_parallelism(df.sparkSession)
    bucket = F.struct(
        (F.lit(0) if priority is None else priority).alias("priority"),
        F.floor(hash_uniform(key) * num_buckets),
    )
    bucketed_df = df.withColumns({"_lot": bucket, "_weight": weight})
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def exclusive_sum(window: Window) -> Column:
        return F.sum("_weight").over(window) - F.col("_weight")

    totals_df = bucketed_df.groupBy(*by, "_lot").agg(F.sum("_weight").alias("_weight"))
    offsets_df = totals_df.select(
        *by,
        "_lot",
        exclusive_sum(running_window.partitionBy(*by).orderBy("_lot")).alias("_offset"),
    )
    local_sums_df = bucketed_df.withColumn(
        output_col,
        exclusive_sum(
            running_window.partitionBy(*by, "_lot").orderBy(hash_uniform(key), key)
        ),
    )
    result_df = local_sums_df.join(offsets_df, [*by, "_lot"]).withColumn(
        output_col, F.col(output_col) + F.col("_offset")
    )
    return result_df.drop("_lot", "_weight", "_offset")
