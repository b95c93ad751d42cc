"""Collect input and shuffle metrics from Spark jobs."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable

from pyspark.sql import SparkSession


def collect_job_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run ``action`` and sum ``rows_read``, ``rows_shuffled`` and ``bytes_shuffled`` over its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    totals = Counter()
    for stage in map(
        jvm_sc.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        totals.update(
            rows_read=stage.inputRecords(),
            rows_shuffled=stage.shuffleWriteRecords(),
            bytes_shuffled=stage.shuffleWriteBytes(),
        )
    return totals
