import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.brute_force import Points
from tests.samples import (
    make_clustered_vectors,
    column,
    collect_hit_lists,
    make_queries_df,
    make_records_df,
)
from vecspark.functions.matrices import find_nearest_centres, to_list_array
from vecspark.operators.best_hits import TopKAccumulator
from vecspark.operators.bucket_search import Search
from vecspark.operators.cells import Cells
from vecspark.operators.nearest import approximate_nearest, nearest
from vecspark.operators.region_join import RegionJoin
from vecspark.operators.scope import Bound, Scope
from vecspark.operators.space import DISTANCE_METRICS, Space

EDGE_CASE_NUMBERS = st.sampled_from(
    [0, 1, -1, 3, 1e-30, 1e30, 1e7, 1e7 + 1, 1 + 2**-23]
) | st.floats(-4, 4, width=32)


def edge_case_matrices(max_rows):
    shapes = st.tuples(st.integers(1, max_rows), st.just(3))
    return arrays(np.float64, shapes, elements=EDGE_CASE_NUMBERS).map(
        lambda matrix: matrix.astype(np.float32)
    )


def brute_force_neighbours(
    queries, records, k, cosine=False, is_allowed=lambda query_id, record_id: True
):
    query_points, record_points = (
        Points(enumerate(matrix.tolist()), matrix.shape[1], cosine)
        for matrix in (queries, records)
    )
    neighbours_by_query = {
        query_id: [
            neighbour_id
            for neighbour_id, _ in record_points.nearest(
                point, k, lambda record_id: is_allowed(query_id, record_id)
            )
        ]
        for query_id, point in zip(query_points.ids, query_points.matrix)
    }
    return {query_id: ids for query_id, ids in neighbours_by_query.items() if ids}


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    edge_case_matrices(20),
    edge_case_matrices(120),
    st.sampled_from(DISTANCE_METRICS),
    st.integers(1, 4),
)
def test_top_k_accumulator_matches_brute_force(query_vectors, vectors, metric, k):
    space = Space(3, metric)
    query_vectors = query_vectors[
        ~np.isnan(space.points(to_list_array(query_vectors))[:, 0])
    ]
    num_queries = len(query_vectors)
    columns = {
        "query_vector": to_list_array(query_vectors),
        "k": np.full(num_queries, k),
        "bound": np.full(num_queries, np.inf),
    }
    accumulator = TopKAccumulator(
        pa.table({"query_id": np.arange(num_queries), **columns}), space, Scope(), ()
    )
    ids = np.arange(len(vectors))[::-1]
    for batch_indices in np.array_split(np.arange(len(vectors)), min(2, len(vectors))):
        records = pa.table(
            {
                "record_id": ids[batch_indices],
                "vector": to_list_array(vectors[batch_indices]),
            }
        )
        assert (
            list(
                accumulator.update(
                    records, [(np.arange(num_queries), np.arange(len(batch_indices)))]
                )
            )
            == []
        )
    actual = [
        (hit["query_id"], hit["cost"], hit["record_id"])
        for batch in accumulator.flush()
        for hit in batch.to_pylist()
    ]
    points = space.points(to_list_array(vectors))
    expected = [
        (query_id, *hit)
        for query_id, point in enumerate(accumulator.points)
        for hit in sorted(
            zip(space.costs(np.tile(point, (len(points), 1)), points), ids)
        )[:k]
    ]
    assert actual == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(edge_case_matrices(12), edge_case_matrices(40), edge_case_matrices(1))
def test_cell_pruning_keeps_cells_with_records_within_search_radius(
    centroids, points, query
):
    centroids, points, queries = (
        m.astype(float) for m in (centroids, points, np.tile(query, (len(points), 1)))
    )
    assigned_cells, distances = (
        values.ravel() for values in find_nearest_centres(points, centroids)
    )
    radii = np.zeros(len(centroids))
    np.maximum.at(radii, assigned_cells, distances)
    cells = Cells(centroids, np.arange(len(centroids)), radii=radii)
    assert cells.within_reach(queries, np.linalg.norm(points - queries, axis=1))[
        np.arange(len(points)), assigned_cells
    ].all()


@pytest.fixture
def scoped(spark):
    """Return test data with one equality filter and two range filters of varying selectivity, plus a reference predicate."""
    rng = np.random.default_rng(0)
    queries = make_clustered_vectors(120, 6, seed=1)
    records = make_clustered_vectors(1500, 6)
    kinds = ["big"] * 6 + [None, "small"]
    words = [None, "", "a", "ab", "b", "\u00e9", "\U0001f331", "\uffee"]
    record_kinds, record_words = (
        rng.choice(values, 1500).tolist() for values in (kinds, words)
    )
    prices = [
        rng.choice([None, math.nan, value], p=[0.05, 0.05, 0.9])
        for value in rng.uniform(0, 100, 1500)
    ]
    query_kinds, min_words = (
        rng.choice(values, 120).tolist() for values in (kinds, words)
    )
    low = rng.integers(0, 100, 120).tolist()
    high = [start + rng.choice([-1, 0.3, 3, 100]) for start in low]

    def is_allowed(query_id, record_id):
        in_word_range = min_words[query_id] is None or (
            record_words[record_id] is not None
            and record_words[record_id] >= min_words[query_id]
        )
        in_price_range = (
            prices[record_id] is not None
            and low[query_id] < prices[record_id] <= high[query_id]
        )
        return (
            record_kinds[record_id] == query_kinds[query_id]
            and in_word_range
            and in_price_range
        )

    bounds = (
        Bound("price", "gt", "low"),
        Bound("price", "lte", "high"),
        Bound("word", "gte", "first", optional=True),
    )
    dfs = (
        make_queries_df(
            spark, queries, kind=query_kinds, low=low, high=high, first=min_words
        ),
        make_records_df(
            spark, records, kind=record_kinds, price=prices, word=record_words
        ),
    )
    return (queries, records), dfs, Scope(("kind",), bounds), is_allowed


def test_region_join_caps_duplicates_and_prunes_most_cells(spark):
    vectors = make_clustered_vectors(30_000, 8)
    vectors[::3] = vectors[1]
    join = RegionJoin.divide(Search(Space(8)), make_records_df(spark, vectors), k=3)
    assert join.records.count() == 20_000 + 2
    cells = join.regions.cells[0]
    points = vectors[:300].astype(float)
    search_radii = find_nearest_centres(
        points, np.unique(vectors, axis=0).astype(float), 3
    )[1][:, -1]
    assert (
        cells.within_reach(points, search_radii) @ cells.sizes
    ).mean() < 0.15 * cells.sizes.sum()


def test_approximate_search_always_returns_k_hits_and_is_exact_when_probing_all_cells(
    spark,
):
    queries = make_clustered_vectors(40, 6, seed=1)
    records = make_clustered_vectors(600, 6)
    dfs = make_queries_df(spark, queries), make_records_df(spark, records)
    assert {
        len(ids)
        for ids in collect_hit_lists(
            approximate_nearest(*dfs, Space(6), 300, probe_cells=1)
        ).values()
    } == {300}
    assert collect_hit_lists(
        approximate_nearest(*dfs, Space(6), 5, probe_cells=600)
    ) == brute_force_neighbours(queries, records, 5)
