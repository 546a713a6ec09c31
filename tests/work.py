"""Collect Spark execution metrics for a call, including any jobs it triggers eagerly."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class ExecutionMetrics(NamedTuple):
    jobs: int
    rows_read: int
    rows_shuffled: int


def measure_execution(
    spark: SparkSession, action: Callable[[], object]
) -> ExecutionMetrics:
    job_ids, stages = _capture_jobs_and_stages(spark, action)
    rows_read = sum(stage.inputRecords() for stage in stages)
    rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    return ExecutionMetrics(len(job_ids), rows_read, rows_shuffled)


def max_task_output_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the maximum output row count of any task in a stage that built a hash table or sorted."""
    _, stages = _capture_jobs_and_stages(spark, action)
    status_store = spark.sparkContext._jsc.sc().statusStore()
    max_rows = 0
    # Hash tables and sorts allocate at least one memory page, unlike probing a small broadcast table.
    page_size = spark.sparkContext._jsc.sc().env().memoryManager().pageSizeBytes()
    for stage in stages:
        if stage.peakExecutionMemory() >= page_size:
            tasks = status_store.taskList(
                stage.stageId(), stage.attemptId(), stage.numTasks()
            )
            for index in range(tasks.size()):
                metrics = tasks.apply(index).taskMetrics().get()
                max_rows = max(
                    max_rows,
                    metrics.shuffleWriteMetrics().recordsWritten()
                    + metrics.outputMetrics().recordsWritten(),
                )
    return max_rows


def _capture_jobs_and_stages(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[list[int], list]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group_id)
    stages = list(
        map(
            status_store.lastStageAttempt,
            {
                stage_id
                for job_id in job_ids
                for stage_id in tracker.getJobInfo(job_id).stageIds
            },
        )
    )
    return job_ids, stages
