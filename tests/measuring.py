"""Task-level input and shuffle metrics for a workload, read from Spark's event log."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Simulate cluster-scale data by disabling automatic broadcast joins and partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_METRIC_EVENT_PATTERN = re.compile(rb'{"Event":"SparkListener(TaskEnd|StageCompleted)"')


def measure_shuffle_rows_per_task(
    spark: SparkSession, workload: Callable[[], object]
) -> list[list[int]]:
    """Run the workload and any DataFrame it returns. Return the shuffle rows read per task, grouped by stage."""
    counts_by_stage: dict[int, list[int]] = {}
    for task in _capture_listener_events(spark, workload)["SparkListenerTaskEnd"]:
        records_read = task["Task Metrics"]["Shuffle Read Metrics"][
            "Total Records Read"
        ]
        counts_by_stage.setdefault(task["Stage ID"], []).append(records_read)
    return list(counts_by_stage.values())


def measure_shuffle_bytes(spark: SparkSession, workload: Callable[[], object]) -> int:
    """Run the workload and return the total shuffle bytes written."""
    tasks = _capture_listener_events(spark, workload)["SparkListenerTaskEnd"]
    return sum(
        task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in tasks
    )


def measure_text_lines_read(spark: SparkSession, workload: Callable[[], object]) -> int:
    """Run the workload and return the total number of lines read by CSV and text scans."""
    events = _capture_listener_events(spark, workload)
    stages = (event["Stage Info"] for event in events["SparkListenerStageCompleted"])
    scan_stage_ids = {
        stage["Stage ID"]
        for stage in stages
        if re.search("Scan (csv|text)", str(stage["RDD Info"]))
    }
    tasks = (
        task
        for task in events["SparkListenerTaskEnd"]
        if task["Stage ID"] in scan_stage_ids
    )
    return sum(task["Task Metrics"]["Input Metrics"]["Records Read"] for task in tasks)


def _capture_listener_events(
    spark: SparkSession, workload: Callable[[], object]
) -> dict[str, list[dict]]:
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    if isinstance(result := workload(), DataFrame):
        result.write.format("noop").mode("overwrite").save()
    listener_bus.waitUntilEmpty()
    events = defaultdict(list)
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for event in (
            json.loads(line) for line in log_file if _METRIC_EVENT_PATTERN.match(line)
        ):
            events[event["Event"]].append(event)
    return events
