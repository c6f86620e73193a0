"""Measure the shuffle and memory cost of Spark jobs using Spark's task metrics."""

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class ExecutionMetrics(NamedTuple):
    shuffled_rows: int
    task_memory: int


def measure_execution(
    spark: SparkSession, action: Callable[[], object]
) -> ExecutionMetrics:
    """Run and measure ``action``. ``task_memory`` is the highest peak execution memory of any task."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # In a long session Spark evicts skipped stages immediately. They ran no tasks, so ignore them.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = list(map(status_store.lastStageAttempt, retained_stage_ids))
    task_lists = [
        status_store.taskList(stage.stageId(), stage.attemptId(), 1000)
        for stage in stages
    ]
    task_metrics = [
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    ]
    return ExecutionMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        max(
            metrics.get().peakExecutionMemory()
            for metrics in task_metrics
            if metrics.isDefined()
        ),
    )
