"""Helpers for collecting execution metrics from the Spark event log."""

import json
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class ExecutionMetrics(NamedTuple):
    """Shuffle rows written, maximum shuffle rows read by a task, input rows and bytes, and planned file scans."""

    shuffled_rows: int
    most_rows_in_a_task: int
    rows_read: int
    bytes_read: int
    scans: list[dict]


def measure_execution(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> ExecutionMetrics:
    """Run ``action`` with event logging to ``log_dir`` and return its execution metrics."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = f"work-{uuid.uuid4().hex}"
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()

    events = list(map(json.loads, (log_dir / log_name).read_text().splitlines()))
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    plans = (
        event["sparkPlanInfo"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    )
    return ExecutionMetrics(
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        max(
            (
                task["Shuffle Read Metrics"]["Total Records Read"]
                for task in task_metrics
            ),
            default=0,
        ),
        *(
            sum(task["Input Metrics"][metric] for task in task_metrics)
            for metric in ("Records Read", "Bytes Read")
        ),
        [scan for plan in plans for scan in _iter_scan_nodes(plan)],
    )


def _iter_scan_nodes(node: dict) -> Iterator[dict]:
    if "Location" in node["metadata"]:
        yield node["metadata"]
    for child in node["children"]:
        yield from _iter_scan_nodes(child)
