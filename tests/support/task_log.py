"""Capture Spark task metrics from an event log while a block of code runs."""

import json
from collections import defaultdict
from contextlib import contextmanager
from dataclasses import dataclass, field


@dataclass
class TaskLog:
    """Total rows scanned from files, plus shuffle-read and output row counts per task."""

    rows_scanned: int = 0
    rows_by_stage: dict = field(default_factory=lambda: defaultdict(list))
    rows_written: list = field(default_factory=list)

    def largest_share(self, min_rows):
        """Return the largest fraction of a stage's shuffle rows read by a single task.

        Stages with fewer than ``min_rows`` rows are ignored.
        """
        large_stages = [
            counts for counts in self.rows_by_stage.values() if sum(counts) >= min_rows
        ]
        return max(max(counts) / sum(counts) for counts in large_stages)


@contextmanager
def logged_tasks(spark, folder):
    """Yield a ``TaskLog`` that is populated on exit. ``folder`` must not already exist."""
    folder.mkdir()
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log = TaskLog()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield log
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "tasks").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            log.rows_scanned += metrics["Input Metrics"]["Records Read"]
            shuffle_rows_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            log.rows_by_stage[event["Stage ID"]].append(shuffle_rows_read)
            log.rows_written.append(metrics["Output Metrics"]["Records Written"])
