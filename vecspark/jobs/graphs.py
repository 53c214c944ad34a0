"""Jobs that build, update and search nearest-neighbour graphs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit, size

from vecspark.indexes.graph import NeighbourGraph
from vecspark.indexes.graph_index import GraphIndex
from vecspark.jobs.tables import (
    PASSAGE_EMBEDDING,
    PERSON,
    PERSON_EMBEDDING,
    Tables,
    write_report,
)
from vecspark.operators.nearest import nearest
from vecspark.operators.results import agreement
from vecspark.operators.writes import get_deleted_ids
from vecspark.plans.shared import checkpoint, run_concurrently, new_temp_path, union_all


def build_neighbour_graph(spark: SparkSession, sf_dir: str, seed: int = 0) -> DataFrame:
    """Build and store an approximate k-NN graph of persons (k=10), and return its edges."""
    return _get_person_edges(_build_person_graph(Tables(spark, sf_dir), seed))


def update_neighbour_graph(
    spark: SparkSession, sf_dir: str, seed: int = 0
) -> DataFrame:
    """Remove deleted persons from the stored graph, repair the affected neighbour lists, and return the edges."""
    tables = Tables(spark, sf_dir)
    return _get_person_edges(
        _build_person_graph(tables, seed).remove(
            get_deleted_ids(tables.read("delete_requests"), PERSON.name)
        )
    )


def extend_neighbour_graph(
    spark: SparkSession, sf_dir: str, seed: int = 0
) -> DataFrame:
    """Insert new persons into the stored graph with incoming and outgoing edges, and return all edges."""
    tables = Tables(spark, sf_dir)
    return _get_person_edges(
        _build_person_graph(tables, seed).add(tables.inserted(PERSON_EMBEDDING))
    )


def graph_search(
    spark: SparkSession, sf_dir: str, degree: int = 16, beam: int = 32
) -> DataFrame:
    """Return the 10 most similar passages for each probe, using beam search over a stored graph index."""
    tables = Tables(spark, sf_dir)
    embedding = PASSAGE_EMBEDDING
    path = new_temp_path(spark, "graph")
    GraphIndex.build(tables.records(embedding), embedding.space, path, degree)
    hits = GraphIndex.open(spark, path).search(tables.probes(embedding), 10, beam)
    return hits.selectExpr(
        "query_id AS probe_id", "record_id AS passage_id", "rank", "score AS similarity"
    )


def prune_neighbour_graph(
    spark: SparkSession,
    sf_dir: str,
    degree: int = 16,
    max_edges: int = 30,
    beam: int = 32,
    folder: str | None = None,
) -> DataFrame:
    """Return the edges and per-probe hits of a pruned passage graph, before and after deleting old editions.

    Writes the graph to ``folder``, along with a report of mean degree, recall and comparisons per search by stage.
    """
    tables = Tables(spark, sf_dir)
    embedding = PASSAGE_EMBEDDING
    folder = folder or new_temp_path(spark, "graph")
    records = tables.records(embedding, "edition")
    probes = tables.probes(embedding)
    path = f"{folder}/graph"
    stages = {"unthinned": GraphIndex.build(records, embedding.space, path, degree)}
    # Reserve one edge: a record may link to a duplicate in addition to its node's edges.
    stages["built"] = stages["unthinned"].prune(max_edges - 1)
    stages["built"].update(
        deleted_ids=records.filter("edition < 2022").select("record_id")
    ).compact()
    stages["rewired"] = GraphIndex.open(spark, path)

    def evaluate_stage(stage: str, graph: GraphIndex) -> tuple[DataFrame, dict]:
        comparison_counts = []
        hits = checkpoint(
            graph.search(probes, 10, beam, on_pass=comparison_counts.append)
        )
        recalls = agreement(
            hits, nearest(probes, graph.records(), embedding.space, 10), embedding.space
        )
        num_searches, recall = recalls.agg(count("*"), avg("recall")).first()
        (mean_degree,) = graph.nodes().agg(avg(size("neighbours"))).first()
        comparisons = (
            sum(comparison_counts) / max(1, num_searches)
            + graph.snapshot.unmarked("entries").count()
        )
        pairs = {
            "edge": graph.edges(),
            "hit": hits.select("query_id", "record_id", "score"),
        }
        columns = "stage", "kind", "source_id", "passage_id", "similarity"
        result = union_all(
            df.select(lit(stage), lit(kind), "*").toDF(*columns)
            for kind, df in pairs.items()
        )
        return result, {
            "stage": stage,
            "mean_degree": mean_degree,
            "recall": recall,
            "comparisons": comparisons,
        }

    results, report = zip(
        *run_concurrently(
            spark, [partial(evaluate_stage, *stage) for stage in stages.items()]
        )
    )
    write_report(spark, folder, list(report))
    return union_all(results[1:])


def _build_person_graph(tables: Tables, seed: int) -> NeighbourGraph:
    path = new_temp_path(tables.spark, "graph")
    return NeighbourGraph.build(
        tables.records(PERSON_EMBEDDING), PERSON_EMBEDDING.space, path, seed=seed
    )


def _get_person_edges(graph: NeighbourGraph) -> DataFrame:
    return graph.edges().selectExpr(
        "record_id AS person_id", "neighbour_id", "rank", "score AS distance"
    )
