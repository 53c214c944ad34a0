"""Test that graphs are built, repaired and searched without repeatedly shuffling their vectors."""

from tests.samples import rows
from tests.shuffles import make_high_dim_vectors, shuffled
from vecspark.indexes.graph import NeighbourGraph
from vecspark.operators.space import Space
from vecspark.plans import shared

SPACE, SIZE = Space(256), 3000


def test_repair_finds_affected_neighbour_lists_without_shuffling_their_vectors(
    spark, tmp_path, monkeypatch
):
    matrix, records = make_high_dim_vectors(spark, SIZE)
    graphs = [
        NeighbourGraph.build(records, SPACE, str(tmp_path / name))
        for name in ("broadcast", "joined")
    ]
    expected = rows(graphs[0].remove(spark.range(0, SIZE, 20)).edges())
    monkeypatch.setattr(shared, "BROADCAST_BYTES", 8 * SIZE // 20)
    with shuffled(spark) as shuffle_metrics:
        repaired_graph = graphs[1].remove(spark.range(0, SIZE, 20))
    assert shuffle_metrics.bytes / matrix.nbytes < 4.6
    assert rows(repaired_graph.edges()) == expected


def test_nn_descent_shuffles_each_vector_to_its_block_once(spark, tmp_path):
    matrix, records = make_high_dim_vectors(spark, 2000)
    with shuffled(spark) as shuffle_metrics:
        graph = NeighbourGraph.build(records, SPACE, str(tmp_path))
    assert shuffle_metrics.bytes / matrix.nbytes < 1.7
    assert graph.edges().count() == 10 * 2000
