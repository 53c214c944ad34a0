import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import Points, recall
from tests.samples import (
    make_clustered_vectors,
    column,
    collect_hit_lists,
    get_physical_plan,
    make_queries_df,
    make_records_df,
    rows,
)
from vecspark.indexes.cells import CellIndex, train_cells
from vecspark.indexes.codecs import ByteCodec, PrincipalAxes, ProductCodec, SignCodec
from vecspark.indexes.codes import CodeIndex
from vecspark.indexes.graph import NeighbourGraph
from vecspark.operators.nearest import nearest
from vecspark.operators.space import Space

SPACE = Space(8)
VECTORS = make_clustered_vectors(1200, 8)
QUERY_VECTORS = make_clustered_vectors(30, 8, seed=1)


@pytest.fixture(scope="module")
def records(spark):
    return make_records_df(spark, VECTORS)


@pytest.fixture(scope="module")
def queries(spark):
    return make_queries_df(spark, QUERY_VECTORS)


def compute_edge_recall(graph, vectors, degree):
    points = Points(vectors.items(), len(next(iter(vectors.values()))))
    edges = graph.edges().select("record_id", "neighbour_id", "rank", "score").collect()
    return recall(edges, points, points, degree, exclude_self=True)


class TestCells:
    def test_probing_prunes_partitions_and_probing_all_cells_is_exact(
        self, records, queries, tmp_path
    ):
        index = CellIndex.build(records, SPACE, str(tmp_path), cells=12)
        single_probe_df = index.search(
            queries.limit(1), 3, probe_cells=1, carry=["cell"]
        )
        (cell,) = set(column(single_probe_df, "cell"))
        partition_filters = next(
            line
            for line in get_physical_plan(single_probe_df).splitlines()
            if "PartitionFilters" in line
        )
        assert f"(cell = {cell})]" in partition_filters
        assert collect_hit_lists(
            index.search(queries, 5, probe_cells=12)
        ) == collect_hit_lists(nearest(queries, records, SPACE, 5))

    def test_updates_and_compaction_match_full_rebuild(self, spark, records, tmp_path):
        pivots = records.filter("record_id < 6")
        invalid_df = make_records_df(spark, [None, [1.0]], [-1, -2])
        initial_df = records.filter("record_id < 800").union(invalid_df)
        initial_index = CellIndex.over_pivots(
            initial_df, SPACE, str(tmp_path / "a"), pivots
        )
        deleted_ids = spark.range(-1, 300).union(spark.range(900, 910))
        updated_index = initial_index.update(deleted_ids=deleted_ids).update(
            added=records.filter("record_id >= 800")
        )
        rebuilt_index = CellIndex.over_pivots(
            records.filter("record_id >= 300"), SPACE, str(tmp_path / "b"), pivots
        )
        assert set(initial_index.records().inputFiles()) <= set(
            updated_index.records().inputFiles()
        )
        assert initial_index.records().count() == 800
        for index in (updated_index, updated_index.compact()):
            assert rows(index.records()) == rows(rebuilt_index.records())
            assert rows(index.cell_table()) == rows(rebuilt_index.cell_table())
            assert column(index.unindexed(), "record_id") == [-2]

    def test_rare_vectors_missing_from_sample_still_get_centroids(self, spark):
        vector_expr = "array(float(if(id < 7, id, 0)), 1F) AS vector"
        cells = train_cells(
            spark.range(60_000).selectExpr("id AS record_id", vector_expr),
            Space(2),
            count=16,
        )
        assert sorted(cells.centres[:, 0]) == list(range(7))

    def test_centroids_depend_on_seed_but_not_partitioning(self, records):
        baseline, repartitioned, reseeded = (
            train_cells(df, SPACE, 9, seed=seed).centres
            for df, seed in ((records, 1), (records.repartition(3), 1), (records, 2))
        )
        assert np.allclose(baseline, repartitioned, rtol=1e-12) and not np.allclose(
            baseline, reseeded
        )


class TestGraph:

    def test_neighbour_lists_are_refilled_when_all_neighbours_are_deleted(
        self, spark, tmp_path
    ):
        vectors = dict(enumerate([VECTORS[0].tolist()] * 40 + VECTORS[:200].tolist()))
        graph = NeighbourGraph.build(
            make_records_df(spark, vectors.values()), SPACE, str(tmp_path), degree=5
        )
        graph = graph.remove(spark.range(20))
        assert (
            compute_edge_recall(
                graph,
                {record_id: vectors[record_id] for record_id in range(20, 240)},
                5,
            )
            > 0.95
        )
        assert (
            compute_edge_recall(
                graph.remove(spark.range(237)),
                {record_id: vectors[record_id] for record_id in range(237, 240)},
                5,
            )
            == 1
        )

    @pytest.mark.parametrize("kept", [1100, 700, 120])
    def test_repair_preserves_recall_regardless_of_deleted_fraction(
        self, spark, records, tmp_path, kept
    ):
        repaired_graph = NeighbourGraph.build(records, SPACE, str(tmp_path)).remove(
            spark.range(kept, len(VECTORS))
        )
        assert (
            compute_edge_recall(
                repaired_graph, dict(enumerate(VECTORS[:kept].tolist())), 10
            )
            >= 0.9
        )

    def test_graph_is_independent_of_partitioning(self, records, tmp_path):
        graphs = [
            NeighbourGraph.build(df, SPACE, str(tmp_path))
            for df in (records, records.repartition(3))
        ]
        assert rows(graphs[0].edges()) == rows(graphs[1].edges())

    def test_records_can_be_added_to_empty_graph(self, spark, records, tmp_path):
        graph = NeighbourGraph.build(records.limit(0), SPACE, str(tmp_path), degree=5)
        graph = graph.add(records.filter("record_id < 2")).add(
            records.filter("record_id BETWEEN 2 AND 99")
        )
        assert (
            compute_edge_recall(graph, dict(enumerate(VECTORS[:100].tolist())), 5)
            > 0.95
        )


@pytest.mark.parametrize(
    "train",
    [
        lambda records: ProductCodec.train(records, SPACE, slices=2),
        lambda records: ByteCodec.train(records, SPACE),
        lambda records: PrincipalAxes.train(records, SPACE, dimensions=3),
        lambda records: SignCodec(8),
    ],
    ids=["product", "bytes", "axes", "signs"],
)
def test_reloaded_codec_reproduces_codes_and_full_shortlist_is_exact(
    spark, records, queries, tmp_path, train
):
    CodeIndex.build(records, SPACE, str(tmp_path), train(records))
    index = CodeIndex.open(spark, str(tmp_path))
    assert index.codes().columns == ["record_id", "code"]
    assert (
        column(index.codes(), "code", "record_id")
        == index.codec.encode(VECTORS.astype(float)).to_pylist()
    )
    rescored_df = index.search(queries, 3, records, shortlist=1200)
    assert collect_hit_lists(rescored_df) == collect_hit_lists(
        nearest(queries, records, SPACE, 3)
    )


def test_clipped_byte_codec_is_robust_to_outliers(spark, queries, tmp_path):
    records = make_records_df(spark, [*VECTORS, [1e20] * 8])
    index = CodeIndex.build(
        records, SPACE, str(tmp_path), ByteCodec.train(records, SPACE, clip=0.002)
    )
    assert collect_hit_lists(
        index.search(queries, 3, records, shortlist=20)
    ) == collect_hit_lists(nearest(queries, records, SPACE, 3))
