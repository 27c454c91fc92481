"""Spark session setup and shared helpers for checkpointing, concurrency and partitioning."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# This many narrow rows use a few tens of megabytes in a sort or a hash table.
_ROWS_PER_TASK = 400_000
# Above this partition count, Spark sorts each task's shuffle output in memory instead of streaming it to disk.
_STREAMING_PARTITIONS = 200

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use a shuffled hash join when the lookup table's partitions are small, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streams and backfills rerun the same plans, which have more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Listing a few months of daily partitions is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # The JVM's built-in lowercasing is sufficient and avoids the slow load of ICU case mappings in every JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "metricloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. The library also works with externally created sessions."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out; it then gets a temporary
    folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="metricloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so stages with few tasks do not idle the cluster; return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition to full parallelism ahead of compute-intensive work.

    Spark sizes partitions by bytes, so a narrow table would get only a few tasks even if each row is
    about to be hashed hundreds of times. ``key`` must not be skewed.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), F.xxhash64(key))


def estimate_partition_count(size: int) -> int:
    """Estimate the number of partitions needed to process ``size`` narrow rows in memory."""
    return math.ceil(size / _ROWS_PER_TASK)


def repartition_by_row_count(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the estimated row count ``size``.

    Spark sizes partitions by compressed bytes, but log rows use many times more memory when sorted or hashed. A
    downstream join, window or aggregation on the same keys needs no extra shuffle, unless a key is a literal.
    Input that fits in one partition is returned unchanged. The count is capped at ``max(200, get_parallelism(spark))``.
    """
    num_partitions = min(
        estimate_partition_count(size),
        max(_STREAMING_PARTITIONS, get_parallelism(rows.sparkSession)),
    )
    if num_partitions <= 1:
        return rows
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python values, embedded in the query plan so it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
