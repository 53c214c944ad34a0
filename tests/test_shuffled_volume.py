"""Tests that jobs do not replicate large inputs for each pair, cell, tree or level."""

import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col

from tests.brute_force import Points, recall
from tests.samples import (
    make_clustered_vectors,
    collect_hit_lists,
    make_queries_df,
    make_records_df,
    rows,
)
from vecspark.indexes import box_tree, node_blocks
from vecspark.indexes.cells import CellIndex
from vecspark.indexes.graph import NeighbourGraph
from vecspark.operators.scope import Scope
from vecspark.operators.space import Space
from vecspark.plans import shared

SPACE, SIZE = Space(8), 3000
VECTORS = make_clustered_vectors(SIZE, 8)
POINTS = Points(enumerate(VECTORS.tolist()), 8)


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is filled on exit with the shuffle write row count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    row_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    row_counts += [
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


@pytest.fixture(scope="module")
def records(spark):
    return make_records_df(spark, VECTORS.tolist()).checkpoint()


def test_nn_descent_does_not_shuffle_pairs_and_is_independent_of_block_size(
    spark, records, tmp_path, monkeypatch
):
    with shuffled_rows(spark) as row_counts:
        graph = NeighbourGraph.build(records, SPACE, str(tmp_path / "few"))
    assert 0 < sum(row_counts) < SIZE
    edges = rows(graph.edges(), "record_id", "neighbour_id", "rank", "score")
    assert recall(edges, POINTS, POINTS, 10, exclude_self=True) >= 0.99
    monkeypatch.setattr(node_blocks, "BLOCK_NODES", 250)
    small_block_graph = NeighbourGraph.build(records, SPACE, str(tmp_path / "many"))
    assert rows(small_block_graph.edges()) == rows(graph.edges())


def test_query_with_selective_filter_is_not_replicated_per_cell(
    spark, records, tmp_path, monkeypatch
):
    index = CellIndex.build(
        records.withColumn("part", col("record_id") % 50),
        SPACE,
        str(tmp_path),
        cells=100,
    )
    queries_df = make_queries_df(spark, VECTORS[:2000].tolist()).withColumn(
        "part", col("query_id") % 50
    )
    monkeypatch.setattr(shared, "BROADCAST_BYTES", 10_000)
    checkpointed_dfs = []
    original_checkpoint = type(queries_df).checkpoint
    monkeypatch.setattr(
        type(queries_df),
        "checkpoint",
        lambda df: checkpointed_dfs.append(original_checkpoint(df))
        or checkpointed_dfs[-1],
    )
    hit_lists = collect_hit_lists(
        index.search_pruned(queries_df, 5, Scope(same=("part",)))
    )
    assert (
        max(df.count() for df in checkpointed_dfs if "query_vector" in df.columns)
        == len(hit_lists)
        == 2000
    )
    for query_id in range(0, 2000, 41):
        nearest = POINTS.nearest(
            VECTORS[query_id].astype(float),
            5,
            lambda record_id: (record_id - query_id) % 50 == 0,
        )
        assert hit_lists[query_id] == [hit for hit, _ in nearest]


def test_box_tree_does_not_materialize_points_per_level(records, tmp_path, monkeypatch):
    single_task_tree = box_tree.BoxTree.build(records, SPACE, str(tmp_path / "one"))
    written_columns = []
    original_shared_table = box_tree.shared_table
    monkeypatch.setattr(box_tree, "TASK_POINTS", 400)
    monkeypatch.setattr(
        box_tree,
        "shared_table",
        lambda df: written_columns.extend(df.columns) or original_shared_table(df),
    )
    distributed_tree = box_tree.BoxTree.build(records, SPACE, str(tmp_path / "levels"))
    assert "point" not in written_columns and rows(distributed_tree.nodes()) == rows(
        single_task_tree.nodes()
    )
    assert rows(distributed_tree.records()) == rows(single_task_tree.records())
