"""Tests that large query batches do not repeatedly shuffle records or search hits."""

import pytest
from pyspark.sql.functions import col

from tests.brute_force import Points
from tests.samples import (
    make_clustered_vectors,
    collect_hit_lists,
    make_queries_df,
    make_records_df,
    rows,
)
from tests.shuffles import make_high_dim_vectors, shuffled
from vecspark.indexes.cells import CellIndex
from vecspark.operators.bucket_search import Search
from vecspark.operators.lookups import lookup_records
from vecspark.operators.scope import Scope
from vecspark.operators.space import Space
from vecspark.plans import buckets, shared, skew
from vecspark.plans.ranking import top_n_per_group

SPACE = Space(256)


@pytest.mark.parametrize("tile_rows, effort", [(16_384, 0.5), (500, 1.0)])
def test_records_are_shuffled_once_across_search_passes(
    spark, tmp_path, monkeypatch, tile_rows, effort
):
    matrix, records_df = make_high_dim_vectors(spark, 6000)
    index = CellIndex.build(
        records_df.withColumn("part", col("record_id") % 3),
        SPACE,
        str(tmp_path),
        cells=200,
    )
    queries_df = make_queries_df(spark, (matrix[:150] + 0.01).tolist()).withColumn(
        "part", col("query_id") % 3
    )

    def collect_hits():
        return rows(index.search_pruned(queries_df, 25, Scope(same=("part",)), effort))

    broadcast_hits = collect_hits()
    monkeypatch.setattr(shared, "BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(buckets, "TILE_ROWS", tile_rows)
    with shuffled(spark) as shuffle_metrics:
        assert collect_hits() == broadcast_hits and len(broadcast_hits) == 150 * 25
    assert shuffle_metrics.bytes / matrix.nbytes < 1.6


@pytest.mark.parametrize("first_label, label_bytes", [(0, 2), (1 << 40, 8)])
def test_cell_lists_fit_broadcast_limit_based_on_label_width(
    spark, tmp_path, monkeypatch, first_label, label_bytes
):
    vectors = make_clustered_vectors(1000, 8)
    records_df = make_records_df(spark, vectors.tolist()).withColumn(
        "part", col("record_id") % 200
    )
    pivots_df = make_records_df(
        spark, vectors[:120].tolist(), range(first_label, first_label + 120)
    )
    index = CellIndex.over_pivots(records_df, Space(8), str(tmp_path), pivots_df)
    queries_df = make_queries_df(spark, vectors[:100].tolist()).withColumn(
        "part", col("query_id")
    )
    monkeypatch.setattr(shared, "BROADCAST_BYTES", 100 * (100 + 120 * label_bytes))
    monkeypatch.setattr(
        Search, "in_bundles", lambda *_: pytest.fail("The records were shuffled")
    )
    hit_lists = collect_hit_lists(index.search_pruned(queries_df, 5, Scope(("part",))))
    reference = Points(enumerate(vectors.tolist()), 8)
    for query_id in range(100):
        nearest = reference.nearest(
            vectors[query_id].astype(float),
            5,
            lambda record_id: record_id % 200 == query_id,
        )
        assert hit_lists[query_id] == [hit for hit, _ in nearest]


def test_repeated_lookups_shuffle_only_matching_records(spark, monkeypatch):
    matrix, records_df = make_high_dim_vectors(spark, 3000)
    lookup_keys_df = spark.range(2000).selectExpr(
        "id AS step", "nullif(id % 100, 0) AS record_id"
    )
    monkeypatch.setattr(shared, "BROADCAST_BYTES", 10_000)
    with shuffled(spark) as shuffle_metrics:
        actual = lookup_records(lookup_keys_df, records_df, ["record_id"]).collect()
    assert shuffle_metrics.bytes / matrix.nbytes < 0.2
    expected = [
        (step % 100, step, matrix[step % 100].tolist())
        for step in range(2000)
        if step % 100
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_ranking_without_limit_shuffles_hits_once(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 1000)
    hits_df = spark.range(20_000).selectExpr("id % 7 AS query_id", "id AS record_id")
    with shuffled(spark) as shuffle_metrics:
        ranked = (
            top_n_per_group(hits_df, ["query_id"], ["record_id"], 1 << 62)
            .select("record_id", "rank")
            .collect()
        )
    assert shuffle_metrics.rows < 1.5 * 20_000
    assert sorted(map(tuple, ranked)) == [
        (record_id, record_id // 7 + 1) for record_id in range(20_000)
    ]
