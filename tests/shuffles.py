"""Helpers for measuring shuffle volume."""

import uuid
from contextlib import contextmanager
from types import SimpleNamespace

import numpy as np

from tests.samples import make_clustered_vectors, make_records_df

_AUTO_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def shuffled(spark):
    """Measure the block's shuffle write ``bytes`` and ``rows``. Auto-broadcast is disabled to mimic large tables."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    spark.conf.set(_AUTO_BROADCAST_THRESHOLD_KEY, -1)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.unset(_AUTO_BROADCAST_THRESHOLD_KEY)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)


def make_high_dim_vectors(spark, count, dim=256):
    """Return clustered vectors wide enough to dominate row size, as a matrix and a checkpointed DataFrame."""
    matrix = (
        make_clustered_vectors(count, 8)
        @ np.random.default_rng(0).normal(size=(8, dim))
    ).astype(np.float32)
    return matrix, make_records_df(spark, matrix.tolist()).checkpoint()
