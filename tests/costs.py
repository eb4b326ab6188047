"""Collect Spark shuffle and sort metrics for a block of code from a temporary event log."""

import json
import re
import tempfile
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path


@dataclass
class Cost:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_rows_to_a_task: int = 0
    sorted_to_write: bool = False


@contextmanager
def measured(spark):
    """Yield a `Cost` whose metrics are populated when the block exits."""
    cost = Cost()
    context = spark._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", attempt_id, log_uri, conf, context.hadoopConfiguration()
        )
        listener.start()
        context.listenerBus().waitUntilEmpty(60_000)
        context.addSparkListener(listener)
        try:
            yield cost
            context.listenerBus().waitUntilEmpty(60_000)
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        event_log = Path(log_dir, "events").read_text(encoding="utf-8")

    task_metrics = [
        json.loads(event).get("Task Metrics") for event in event_log.splitlines()
    ]
    write_metrics = [
        metrics["Shuffle Write Metrics"] for metrics in task_metrics if metrics
    ]
    read_metrics = [
        metrics["Shuffle Read Metrics"] for metrics in task_metrics if metrics
    ]
    cost.shuffled_rows = sum(
        metrics["Shuffle Records Written"] for metrics in write_metrics
    )
    cost.shuffled_bytes = sum(
        metrics["Shuffle Bytes Written"] for metrics in write_metrics
    )
    cost.most_rows_to_a_task = max(
        metrics["Total Records Read"] for metrics in read_metrics
    )
    cost.sorted_to_write = bool(re.search(r"Sort \[(part_of|delivery)#", event_log))
