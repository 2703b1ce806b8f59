"""Helpers for reading Spark stage and task metrics in performance tests."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_JOB_GROUP_PROPERTY = "spark.jobGroup.id"


@contextmanager
def job_group(spark: SparkSession) -> Iterator[str]:
    """Assign jobs in the ``with`` block to a unique job group and yield its ID."""
    spark.sparkContext.setLocalProperty(
        _JOB_GROUP_PROPERTY, group_id := uuid.uuid4().hex
    )
    try:
        yield group_id
    finally:
        spark.sparkContext.setLocalProperty(_JOB_GROUP_PROPERTY, None)


def get_stage_metrics(spark: SparkSession, group_id: str) -> list:
    """Return the stage metrics for a job group. A streaming query's group ID is its ``runId``."""
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def max_task_shuffle_rows(spark: SparkSession, group_id: str) -> int:
    """Return the maximum number of shuffle records read by a single task in a job group."""
    status_store = spark._jsc.sc().statusStore()
    task_lists = [
        status_store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
        for stage in get_stage_metrics(spark, group_id)
    ]
    tasks = [
        task_list.apply(i) for task_list in task_lists for i in range(task_list.size())
    ]
    return max(
        task.taskMetrics().get().shuffleReadMetrics().recordsRead() for task in tasks
    )
