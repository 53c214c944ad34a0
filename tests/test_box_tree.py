import numpy as np
import pytest

from tests.brute_force import Points
from tests.samples import (
    make_clustered_vectors,
    collect_hit_lists,
    make_queries_df,
    make_records_df,
    rows,
)
from vecspark.indexes.box_tree import BoxTree
from vecspark.indexes.filtering import FilterPlan
from vecspark.operators.scope import Bound, Scope
from vecspark.operators.space import Space
from vecspark.sources.snapshots import WriteId


def brute_force_neighbours(queries, points, k):
    return {
        key: [hit for hit, _ in points.nearest(point, k)]
        for key, point in zip(queries.ids, queries.matrix)
    }


@pytest.mark.parametrize("measure", ["euclidean", "cosine"])
def test_low_dim_exact_search_reads_at_most_two_percent_of_records(
    spark, tmp_path, measure
):
    vectors = make_clustered_vectors(20_000, 3).tolist()
    query_vectors = make_clustered_vectors(30, 3, seed=1).tolist()
    read_counts = []
    tree = BoxTree.build(
        make_records_df(spark, vectors), Space(3, measure), str(tmp_path)
    )
    point_sets = (
        Points(enumerate(vector_set), 3, measure == "cosine")
        for vector_set in (query_vectors, vectors)
    )
    assert collect_hit_lists(
        tree.search(make_queries_df(spark, query_vectors), 10, read_counts.append)
    ) == brute_force_neighbours(*point_sets, 10)
    assert sum(read_counts) <= 0.02 * len(vectors) * len(query_vectors)


def test_search_with_string_ids_and_k_above_record_count(spark, tmp_path):
    tree = BoxTree.build(
        make_records_df(spark, [[3.0], [1.0], [1.0]], ["a", "c", "b"]),
        Space(1),
        str(tmp_path),
        1,
    )
    assert collect_hit_lists(tree.search(make_queries_df(spark, [[0.0]]), 5)) == {
        0: ["b", "c", "a"]
    }


def assert_tree_invariants(tree, points, leaf_size):
    """Assert that each point is in one leaf, bounding boxes are tight, and no child has over 2/3 of its parent's points."""
    assignments = rows(tree.records(), "record_id", "leaf")
    members = {}
    assert [key for key, _ in assignments] == points.ids and tree.snapshot.properties[
        "records"
    ] == len(assignments)
    for key, leaf in assignments:
        for shift in range(leaf.bit_length()):
            members.setdefault(leaf >> shift, []).append(points.place[key])
    nodes = rows(tree.nodes())
    assert [node for node, *_ in nodes] == sorted(members)
    for node, size, low, high, split_position in nodes:
        node_points = points.matrix[members[node]]
        child_sizes = [len(members.get(2 * node + side, [])) for side in (0, 1)]
        assert (size, low, high) == (
            len(node_points),
            node_points.min(axis=0).tolist(),
            node_points.max(axis=0).tolist(),
        )
        if split_position:
            assert (
                size == sum(child_sizes) > leaf_size
                and 3 * max(child_sizes) <= 2 * size
            )
        else:
            assert size <= leaf_size and not any(child_sizes)


def test_single_insert_writes_one_record_and_its_ancestor_pages(spark, tmp_path):
    vectors = make_clustered_vectors(30_001, 3).tolist()
    write_id = WriteId("feed", 1)
    tree = BoxTree.build(make_records_df(spark, vectors[:-1]), Space(3), str(tmp_path))
    for _ in range(2):
        tree = tree.update(
            make_records_df(spark, vectors[-1:], [30_000]), write_id=write_id
        )
    rows_written = {
        name: tree.snapshot.read(name, tree.snapshot.parts(name)[1:]).count()
        for name in ("records", "pages")
    }
    assert rows_written == {"records": 1, "pages": 2}
    assert_tree_invariants(tree, Points(enumerate(vectors), 3), 40)


def test_insert_after_deleting_all_records(spark, tmp_path):
    vectors = make_clustered_vectors(30, 2).tolist()
    queries_df = make_queries_df(spark, [[0.0, 0.0]])
    tree = BoxTree.build(
        make_records_df(spark, vectors), Space(2), str(tmp_path), 4
    ).update(deleted_ids=spark.range(30))
    assert (
        tree.is_empty() and rows(tree.nodes()) == rows(tree.search(queries_df, 3)) == []
    )
    assert_tree_invariants(
        tree.update(make_records_df(spark, vectors[:9])).compact(),
        Points(enumerate(vectors[:9]), 2),
        4,
    )


def test_filtered_search_is_exact_without_full_scan_for_distant_matches(
    spark, tmp_path
):
    vectors = make_clustered_vectors(20_000, 3)
    query_vectors = make_clustered_vectors(30, 3, seed=1).tolist()
    read_counts = []
    x_ranks = vectors[:, 0].argsort().argsort().tolist()
    min_ranks = [20_000, 19_997, 19_000, *range(0, 13_500, 500)]
    tree = BoxTree.build(
        make_records_df(spark, vectors.tolist(), high=x_ranks), Space(3), str(tmp_path)
    )
    scope = Scope(bounds=(Bound("high", "gte", "floor"),))
    plan = FilterPlan(exact_below=0)
    hit_lists = collect_hit_lists(
        tree.search(
            make_queries_df(spark, query_vectors, floor=min_ranks),
            10,
            read_counts.append,
            scope,
            plan,
        )
    )
    points = Points(enumerate(vectors.tolist()), 3)
    for query_id, min_rank in enumerate(min_ranks):
        expected = points.nearest(
            np.array(query_vectors[query_id]),
            10,
            lambda record_id: x_ranks[record_id] >= min_rank,
        )
        assert hit_lists.get(query_id, []) == [record_id for record_id, _ in expected]
    assert plan.exact == plan.fallbacks == 0 and sum(read_counts) <= 0.5 * len(
        vectors
    ) * len(query_vectors)
