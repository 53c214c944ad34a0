"""Jobs that partition a vector field into cells and search a subset of them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vecspark.indexes.cells import CellIndex, build_pivot_cells, with_cell_sizes
from vecspark.indexes.tuning import recall_by_effort
from vecspark.jobs.tables import (
    PASSAGE_EMBEDDING,
    PERSON,
    PERSON_EMBEDDING,
    PERSON_OTHER_EMBEDDING,
    PROBE_FILTERS,
    VectorSearchField,
    Tables,
)
from vecspark.operators.nearest import approximate_nearest, as_records
from vecspark.operators.writes import get_deleted_ids, insert_records
from vecspark.plans.shared import run_concurrently, new_temp_path, union_all


def assign_to_pivot_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index persons by the supplied pivots and return each person's cell, with its size and radius."""
    index = _build_pivot_index(Tables(spark, sf_dir))
    records = union_all([with_cell_sizes(index), index.unindexed()])
    return records.selectExpr(
        "record_id AS person_id", "cell", "distance", "cell_size", "cell_radius"
    )


def pivot_cell_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each probe's ten nearest persons within the cells of its four nearest pivots."""
    tables = Tables(spark, sf_dir)
    hits = _build_pivot_index(tables).search(
        tables.probes(PERSON_EMBEDDING), 10, probe_cells=4, fill=False, carry=["cell"]
    )
    return hits.selectExpr(
        "query_id AS probe_id",
        "rank",
        "record_id AS person_id",
        "cell",
        "score AS distance",
    )


def update_cell_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply deletes and inserts to the pivot index and return its records. Only new persons are assigned to cells."""
    tables = Tables(spark, sf_dir)
    store = tables.store(PERSON)
    is_new = col("record_id") >= store.next_id(PERSON.name)
    insert = partial(insert_records, store, PERSON, tables.read("new_persons"))
    index, _ = run_concurrently(spark, [partial(_build_pivot_index, tables), insert])
    new_records = as_records(
        store.records(PERSON.name), "person_id", "embedding"
    ).filter(is_new)
    updated_index = index.update(
        new_records, get_deleted_ids(tables.read("delete_requests"), PERSON.name)
    )
    return updated_index.records().select(
        col("record_id").alias("person_id"),
        "cell",
        "distance",
        is_new.alias("inserted"),
    )


def recall_by_probed_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure recall and the fraction of persons scanned when probing 1 to 32 pivot cells."""
    tables = Tables(spark, sf_dir)
    searched = PERSON_EMBEDDING
    cells = build_pivot_cells(tables.pivots(), searched.space)
    cell_counts = 1, 2, 4, 8, 16, 32
    return recall_by_effort(
        tables.probes(searched),
        tables.records(searched),
        searched.space,
        cells,
        10,
        cell_counts,
    )


def train_cells(
    spark: SparkSession, sf_dir: str, cells: int = 64, seed: int = 0
) -> DataFrame:
    """Train k-means on person embeddings, store the centroids and cell assignments, and return per-cell statistics."""
    records = Tables(spark, sf_dir).records(PERSON_EMBEDDING)
    path = new_temp_path(spark, "cells")
    index = CellIndex.build(
        records, PERSON_EMBEDDING.space, path, cells, tolerance=0.008, seed=seed
    )
    errors = (
        index.records()
        .groupBy("cell")
        .agg(F.sum(col("distance") ** 2).alias("squared_error"))
    )
    cell_stats = index.cell_table().join(errors, "cell")
    return cell_stats.selectExpr(
        "int(cell) AS cell", "centre", "size AS members", "radius", "squared_error"
    )


def pruned_exact_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each probe's exact ten nearest persons, pruning k-means cells that cannot contain a result."""
    tables = Tables(spark, sf_dir)
    hits = _get_learned_index(tables, PERSON_EMBEDDING).search_pruned(
        tables.probes(PERSON_EMBEDDING), 10
    )
    return hits.toDF("probe_id", "rank", "person_id", "distance")


def cell_index_search(
    spark: SparkSession, sf_dir: str, probe_cells: int = 5
) -> DataFrame:
    """Find each probe's ten most similar passages within its nearest k-means cells."""
    tables = Tables(spark, sf_dir)
    hits = _get_learned_index(tables, PASSAGE_EMBEDDING).search(
        tables.probes(PASSAGE_EMBEDDING), 10, probe_cells
    )
    return hits.selectExpr(
        "query_id AS probe_id", "record_id AS passage_id", "rank", "score AS similarity"
    )


def approx_filtered_search(
    spark: SparkSession, sf_dir: str, effort: float = 0.5
) -> DataFrame:
    """Find each probe's ten most similar persons per filter (broad on age, selective on city), using one index."""
    tables = Tables(spark, sf_dir)
    searched = PERSON_OTHER_EMBEDDING
    index = _get_learned_index(tables, searched, "age", "city")
    probes = tables.probes(searched, "min_age", "city")
    results = run_concurrently(
        spark,
        [
            partial(index.search_pruned, probes, 10, scope, effort)
            for scope in PROBE_FILTERS.values()
        ],
    )
    hits = union_all(
        result.withColumn("filter_on", lit(name))
        for name, result in zip(PROBE_FILTERS, results)
    )
    return hits.selectExpr(
        "query_id AS probe_id",
        "filter_on",
        "record_id AS person_id",
        "rank",
        "score AS similarity",
    )


def approx_nearest_join(
    spark: SparkSession, sf_dir: str, probe_cells: int = 5
) -> DataFrame:
    """Find each new person's ten most similar stored persons within the nearest cells."""
    tables = Tables(spark, sf_dir)
    searched = PERSON_OTHER_EMBEDDING
    hits = approximate_nearest(
        tables.incoming(searched),
        tables.records(searched),
        searched.space,
        10,
        probe_cells,
    )
    return hits.selectExpr(
        "query_id AS insert_no", "record_id AS person_id", "rank", "score AS similarity"
    )


def _build_pivot_index(tables: Tables) -> CellIndex:
    path = new_temp_path(tables.spark, "cells")
    return CellIndex.over_pivots(
        tables.records(PERSON_EMBEDDING), PERSON_EMBEDDING.space, path, tables.pivots()
    )


def _get_learned_index(
    tables: Tables, searched: VectorSearchField, *filter_columns: str
) -> CellIndex:
    path = new_temp_path(tables.spark, "cells")
    CellIndex.build(tables.records(searched, *filter_columns), searched.space, path)
    return CellIndex.open(tables.spark, path)
