"""Measure the number of rows read and shuffled by the Spark jobs in a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def workload(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield metrics that are populated when the block exits. The session must not be used concurrently."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = WorkloadMetrics()

    def get_job_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    initial_job_ids = get_job_ids()
    yield metrics
    for stage_id in {
        stage_id
        for job_id in get_job_ids() - initial_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage = (
            jvm_context.statusStore().lastStageAttempt(stage_id)
            if tracker.getStageInfo(stage_id)
            else None
        )
        metrics.rows_read += stage.inputRecords() if stage else 0
        metrics.rows_shuffled += stage.shuffleWriteRecords() if stage else 0
