"""Jobs that build, update and search a bounding-box tree."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, lit, sort_array

from vecspark.indexes.box_tree import BoxTree
from vecspark.jobs.tables import (
    PERSON,
    PERSON_EMBEDDING,
    PROBE_FILTERS,
    Tables,
    write_report,
)
from vecspark.operators.writes import get_deleted_ids
from vecspark.plans.shared import run_concurrently, new_temp_path, union_all

_DISTANCE_SLACK = 1e-9


def build_box_tree(
    spark: SparkSession, sf_dir: str, leaf_size: int = 40, folder: str | None = None
) -> DataFrame:
    """Build a median-split tree over the persons and return each node with the number of probes that cannot prune it.

    Each probe's ten nearest neighbors and a report of the fraction of records scanned are written to ``folder``.
    """
    tables = Tables(spark, sf_dir)
    search_field = PERSON_EMBEDDING
    folder = folder or new_temp_path(spark, "tree")
    BoxTree.build(
        tables.records(search_field), search_field.space, f"{folder}/tree", leaf_size
    )
    tree = BoxTree.open(spark, f"{folder}/tree")
    probes = tables.probes(search_field)
    scan_counts = []
    tree.search(probes, 10, on_read=scan_counts.append).write.parquet(
        f"{folder}/nearest"
    )
    hits = spark.read.parquet(f"{folder}/nearest")
    radii = hits.groupBy("query_id").agg(
        (F.max("score") + _DISTANCE_SLACK).alias("radius")
    )
    total_pairs = radii.count() * tree.snapshot.properties["records"]
    write_report(
        spark, folder, [{"share_read": sum(scan_counts) / max(1, total_pairs)}]
    )

    probe_counts = (
        tree.nodes_within(probes.join(radii, "query_id"))
        .groupBy("node")
        .agg(count("*").alias("needed_by"))
    )
    leaves = (
        tree.records()
        .groupBy("leaf")
        .agg(sort_array(collect_list("record_id")))
        .toDF("node", "person_ids")
    )
    return (
        tree.nodes()
        .join(leaves, "node", "left")
        .join(probe_counts, "node", "left")
        .fillna(0, ["needed_by"])
    )


def update_box_tree(spark: SparkSession, sf_dir: str, leaf_size: int = 40) -> DataFrame:
    """Apply deletes and inserts to a stored tree, then find each probe's exact ten nearest neighbors."""
    tables = Tables(spark, sf_dir)
    search_field = PERSON_EMBEDDING
    tree_path = new_temp_path(spark, "tree")
    build_tree = partial(
        BoxTree.build,
        tables.records(search_field),
        search_field.space,
        tree_path,
        leaf_size,
    )
    tree, new_records = run_concurrently(
        spark, [build_tree, partial(tables.inserted, search_field)]
    )
    tree.update(
        new_records, get_deleted_ids(tables.read("delete_requests"), PERSON.name)
    )
    hits = BoxTree.open(spark, tree_path).search(tables.probes(search_field), 10)
    return hits.toDF("probe_id", "rank", "person_id", "distance")


def filtered_box_search(
    spark: SparkSession, sf_dir: str, leaf_size: int = 40
) -> DataFrame:
    """Search one tree for each probe's exact ten nearest neighbors, once filtered by age and once by city."""
    tables = Tables(spark, sf_dir)
    search_field = PERSON_EMBEDDING
    tree = BoxTree.build(
        tables.records(search_field, "age", "city"),
        search_field.space,
        new_temp_path(spark, "tree"),
        leaf_size,
    )
    probes = tables.probes(search_field, "min_age", "city")
    results = run_concurrently(
        spark,
        [
            partial(tree.search, probes, 10, scope=scope)
            for scope in PROBE_FILTERS.values()
        ],
    )
    hits = union_all(
        result.withColumn("filter_on", lit(name))
        for name, result in zip(PROBE_FILTERS, results)
    )
    return hits.toDF("probe_id", "rank", "person_id", "distance", "filter_on")
