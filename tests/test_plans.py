import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.samples import column, rows
from vecspark.plans.bounded import collect_if_small, sum_over_batches, training_sample
from vecspark.plans.ranking import add_row_numbers
from vecspark.plans.scratch import scratch
from vecspark.plans.shared import (
    new_temp_path,
    checkpoint_with_metrics,
    get_checkpoint_root,
)


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(0, 400_000, 1, 5).selectExpr(
        "id * 7919 % 400000 AS value", "sha2(string(id), 256) AS padding"
    )
    numbered_df, row_count = add_row_numbers(df, ["value"], "number", after=1 << 40)
    assert numbered_df.rdd.getNumPartitions() > 1 and row_count == 400_000
    assert (
        numbered_df.filter(col("number") != col("value") + (1 << 40) + 1).count() == 0
    )


def test_collect_if_small_respects_row_limit(spark):
    assert collect_if_small(spark.range(5), 5).num_rows == 5
    assert collect_if_small(spark.range(6), 5) is None


def test_training_sample_is_independent_of_partitioning(spark):
    samples = [
        training_sample(
            spark.range(0, 5000, 1, num_partitions), ["id"], 5000, 100, seed=3
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0].num_rows == 100 and samples[0].equals(samples[1])


def test_arrays_are_summed_over_all_partitions(spark):
    def summarize(batch):
        return np.array([batch.num_rows, 0, batch["id"].to_numpy().sum()])

    assert sum_over_batches(spark.range(0, 100, 1, 6), summarize, (3,)).tolist() == [
        100,
        0,
        4950,
    ]


def test_checkpoint_reports_row_count_size_and_metrics(spark):
    checkpointed = checkpoint_with_metrics(
        spark.range(10).selectExpr("repeat('x', 1000) AS text", "id"), last=F.max("id")
    )
    assert (checkpointed.rows, checkpointed.metrics) == (
        10,
        {"last": 9},
    ) and 10_000 < checkpointed.bytes < 11_000
    assert column(checkpointed.frame, "id") == list(range(10))


def test_temp_path_is_under_checkpoint_dir(spark):
    assert new_temp_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_restores_config_after_last_overlapping_exit_and_is_picklable(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first_context = scratch(spark)
    second_context = scratch(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "true" and cloudpickle.dumps(scratch)
    assert spark.conf.get(config_key) == "false"
