"""Test index recall and scan cost at a scale where indexes must skip most records."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import Points, recall
from tests.samples import (
    make_clustered_vectors,
    collect_hit_tuples,
    make_queries_df,
    make_records_df,
)
from vecspark.indexes.cells import CellIndex
from vecspark.indexes.codecs import PrincipalAxes
from vecspark.indexes.codes import CodeIndex, CompressedIndex
from vecspark.operators import kmeans
from vecspark.operators.bucket_search import Search
from vecspark.operators.nearest import approximate_nearest
from vecspark.operators.space import Space
from vecspark.plans.buckets import explode_bucket_key

SPACE, SIZE = Space(8), 30_000
VECTORS = make_clustered_vectors(SIZE, 8)
QUERY_VECTORS = make_clustered_vectors(40, 8, seed=1)


@pytest.fixture(scope="module")
def records(spark):
    return make_records_df(spark, VECTORS.tolist()).checkpoint()


@pytest.fixture(scope="module")
def queries(spark):
    return make_queries_df(spark, QUERY_VECTORS)


@pytest.fixture(scope="module")
def recall_of():
    points = [
        Points(enumerate(matrix.tolist()), 8) for matrix in (QUERY_VECTORS, VECTORS)
    ]
    return lambda results: recall(collect_hit_tuples(results), *points, 10)


@pytest.fixture
def compared(monkeypatch):
    """Return a list that collects the number of query-record candidate pairs in each subsequent bucket search."""
    pair_counts = []
    original_in_buckets = Search.in_buckets

    def spy_in_buckets(search, visits, records, key, *args, **kwargs):
        pair_counts.append(
            visits.join(
                explode_bucket_key(records, [key]), [*search.scope.same, key]
            ).count()
        )
        return original_in_buckets(search, visits, records, key, *args, **kwargs)

    monkeypatch.setattr(Search, "in_buckets", spy_in_buckets)
    return pair_counts


def share(pair_counts):
    return sum(pair_counts) / len(QUERY_VECTORS) / SIZE


@pytest.mark.parametrize("kind", [CellIndex, CompressedIndex])
def test_cell_probing_reaches_high_recall_scanning_at_most_ten_percent(
    records, queries, recall_of, compared, tmp_path, kind
):
    index = kind.build(records, SPACE, str(tmp_path))
    assert (
        recall_of(index.search(queries, 10, probe_cells=3)) >= 0.95
        and 0 < share(compared) <= 0.1
    )
    assert recall_of(index.search(queries, 10, probe_cells=1)) < 0.95


def test_approximate_join_compares_at_most_ten_percent_of_pairs(
    records, queries, recall_of, compared
):
    assert (
        recall_of(approximate_nearest(queries, records, SPACE, 10, probe_cells=3))
        >= 0.95
    )
    assert 0 < share(compared) <= 0.1


def test_small_shortlist_needs_enough_principal_axes_for_high_recall(
    records, queries, recall_of, tmp_path
):
    indexes = (
        CodeIndex.build(
            records, SPACE, str(tmp_path), PrincipalAxes.train(records, SPACE, n)
        )
        for n in (2, 6)
    )
    low_dim_recall, high_dim_recall = (
        recall_of(index.search(queries, 10, records, shortlist=30)) for index in indexes
    )
    assert low_dim_recall < 0.9 <= high_dim_recall


def test_distributed_kmeans_matches_local_kmeans(spark, monkeypatch):
    points = VECTORS[:2000].astype(float)
    local_centroids = kmeans.fit_kmeans_on_sample(points, 30, 0.05)
    monkeypatch.setattr(kmeans, "MAX_LOCAL_COMPARISONS", 0)
    assert np.allclose(
        kmeans.fit_kmeans_on_sample(points, 30, 0.05, spark), local_centroids
    ) and not np.allclose(local_centroids, points[:30])


def test_kmeans_raises_when_centroids_do_not_converge(records):
    with pytest.raises(RuntimeError, match="did not settle"):
        kmeans.train_centroids(records, SIZE, SPACE, 50, tolerance=1e-9, max_passes=2)
