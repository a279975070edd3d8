"""Collect per-task row counts and peak memory usage from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """Metrics for a completed Spark task."""

    rows_read: int
    rows_from_shuffle: int
    rows_written: int
    peak_bytes: int


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[Task]:
    """Run ``action`` and return the metrics of each task it triggered."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks", jvm.scala.Option.empty(), log_uri, conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "tasks").read_bytes().splitlines())
    return [
        Task(
            metrics["Input Metrics"]["Records Read"],
            metrics["Shuffle Read Metrics"]["Total Records Read"],
            metrics["Output Metrics"]["Records Written"],
            # Only the on-heap metric includes a writer's fallback sort at its open-file limit.
            max(
                metrics["Peak Execution Memory"],
                metrics["Peak On Heap Execution Memory"],
            ),
        )
        for event in events
        if (metrics := event.get("Task Metrics"))
    ]
