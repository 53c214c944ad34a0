"""Exact nearest-neighbour search jobs: single queries, query batches and joins between large tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vecspark.functions.predicates import Filter
from vecspark.indexes.flat import FlatIndex
from vecspark.jobs.tables import (
    LABELLED,
    PASSAGE,
    PASSAGE_EMBEDDING,
    PERSON,
    PERSON_EMBEDDING,
    PERSON_OTHER_EMBEDDING,
    VectorSearchField,
    Tables,
)
from vecspark.operators.lookups import fetch
from vecspark.operators.nearest import (
    as_queries,
    as_records,
    nearest,
    rerank,
    search_collection,
)
from vecspark.operators.results import SavedSearches
from vecspark.operators.scans import filter_records, most_similar, with_distances
from vecspark.operators.scope import Bound, Scope
from vecspark.operators.space import Space
from vecspark.operators.writes import get_deleted_ids
from vecspark.plans.shared import new_temp_path, union_all
from vecspark.schema import names


def distances_to_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each person's distance to the first valid probe under all four measures."""
    tables = Tables(spark, sf_dir)
    searched = PERSON_OTHER_EMBEDDING
    distances = _run_for_first_probe(
        tables,
        searched,
        partial(with_distances, tables.read("persons"), searched.field),
    )
    return distances.select(
        "person_id", "euclidean", "squared_euclidean", "cosine", "angular"
    )


def nearest_euclidean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten persons nearest to the first valid probe."""
    tables = Tables(spark, sf_dir)
    scalar_columns = names(PERSON.scalars)
    search = partial(
        most_similar,
        tables.read("persons"),
        PERSON,
        "embedding",
        limit=10,
        columns=scalar_columns,
    )
    hits = _run_for_first_probe(tables, PERSON_EMBEDDING, search)
    return hits.selectExpr("rank", "person_id", *scalar_columns, "score AS distance")


def nearest_cosine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten passages most similar to the first valid probe, and include their vectors."""
    tables = Tables(spark, sf_dir)
    search = partial(
        most_similar, tables.read("passages"), PASSAGE, "embedding", limit=10
    )
    hits = _run_for_first_probe(tables, PASSAGE_EMBEDDING, search)
    return hits.selectExpr("rank", *PASSAGE.columns, "score AS similarity")


def nearest_filtered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five embeddings with ``label >= 2`` that are nearest to the table's first valid embedding."""
    embeddings = Tables(spark, sf_dir).read("embeddings")
    candidates = filter_records(
        embeddings, LABELLED, Filter(LABELLED.name, "label", "gte", 2)
    )
    search = partial(
        most_similar, candidates, LABELLED, "embedding", limit=5, columns=["label"]
    )
    hits = _run_for_first_query(
        as_queries(embeddings, "vec_id", "embedding"),
        Space.of(LABELLED.only_vector()),
        search,
    )
    return hits.selectExpr("rank", "vec_id", "label", "score AS distance")


def rank_all_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all persons by cosine similarity to the first valid probe."""
    tables = Tables(spark, sf_dir)
    search = partial(
        most_similar,
        tables.read("persons"),
        PERSON,
        "other_embedding",
        limit=None,
        columns=[],
    )
    ranked = _run_for_first_probe(tables, PERSON_OTHER_EMBEDDING, search)
    return ranked.selectExpr("person_id", "rank", "score AS similarity")


def batch_nearest_euclidean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each probe's ten nearest persons."""
    tables = Tables(spark, sf_dir)
    hits = search_collection(
        tables.probes(PERSON_EMBEDDING), tables.read("persons"), PERSON, "embedding", 10
    )
    return hits.toDF("probe_id", "rank", "person_id", "distance")


def batch_nearest_cosine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each probe's 100 most similar passages."""
    tables = Tables(spark, sf_dir)
    hits = search_collection(
        tables.probes(PASSAGE_EMBEDDING),
        tables.read("passages"),
        PASSAGE,
        "embedding",
        100,
    )
    return hits.toDF("probe_id", "rank", "passage_id", "similarity")


def batch_nearest_filtered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each probe's ten most similar persons, filtered by the probe's city and minimum age."""
    tables = Tables(spark, sf_dir)
    scope = Scope(same=("city",), bounds=(Bound("age", "gte", "min_age"),))
    probes = tables.probes(PERSON_OTHER_EMBEDDING, *scope.query_columns)
    hits = search_collection(
        probes, tables.read("persons"), PERSON, "other_embedding", 10, scope
    )
    return hits.toDF("probe_id", "rank", "person_id", "similarity")


def nearest_by_declared_metric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each probe's top three persons for every vector field, using the field's declared metric."""
    tables = Tables(spark, sf_dir)
    probes = tables.read("probes")
    persons = tables.read("persons")
    hits = union_all(
        search_collection(
            as_queries(probes, "probe_id", field.name), persons, PERSON, field.name, 3
        ).withColumns({"field": lit(field.name), "metric": lit(field.metric)})
        for field in PERSON.vectors
    )
    return hits.selectExpr(
        "query_id AS probe_id",
        "field",
        "rank",
        "metric",
        "record_id AS person_id",
        "score",
    )


def nearest_on_unit_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the persons' cosine field normalized to unit length, and find each probe's ten nearest unit vectors."""
    tables = Tables(spark, sf_dir)
    searched = PERSON_OTHER_EMBEDDING
    angular_space = Space(searched.field.dim, "angular")
    index = FlatIndex.build(
        tables.records(searched), angular_space, new_temp_path(spark, "unit-vectors")
    )
    hits = index.search(tables.probes(searched), 10, carry=["vector"])
    return hits.toDF("probe_id", "rank", "person_id", "distance", "unit_vector")


def self_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each passage's three most similar passages, including self-matches."""
    passages = Tables(spark, sf_dir).records(PASSAGE_EMBEDDING)
    hits = nearest(
        as_queries(passages, "record_id", "vector"),
        passages,
        PASSAGE_EMBEDDING.space,
        3,
    )
    return hits.toDF("passage_id", "rank", "neighbour_id", "similarity")


def most_similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each embedding's top five matches, including itself. The data has no cluster structure to exploit."""
    records = as_records(
        Tables(spark, sf_dir).read("embeddings"), "vec_id", "embedding"
    )
    hits = nearest(
        as_queries(records, "record_id", "vector"),
        records,
        Space(LABELLED.only_vector().dim, "cosine"),
        5,
    )
    return hits.toDF("vec_id", "rank", "neighbour_id", "similarity")


def nearest_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each new person's three nearest stored persons."""
    tables = Tables(spark, sf_dir)
    searched = PERSON_EMBEDDING
    hits = nearest(
        tables.incoming(searched), tables.records(searched), searched.space, 3
    )
    return hits.toDF("insert_no", "rank", "person_id", "distance")


def nearest_within_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each person's three nearest neighbours in the same city, excluding self-matches."""
    persons = Tables(spark, sf_dir).records(PERSON_EMBEDDING, "city")
    queries = as_queries(persons, "record_id", "vector", "city")
    hits = nearest(
        queries,
        persons,
        PERSON_EMBEDDING.space,
        3,
        Scope(same=("city",)),
        exclude_self=True,
    )
    return hits.toDF("person_id", "rank", "neighbour_id", "distance")


def similar_to_fetched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten most similar passages for each passage in ``id_lookups``, excluding self-matches."""
    tables = Tables(spark, sf_dir)
    passages = tables.records(PASSAGE_EMBEDDING, "topic")
    requested_ids = (
        tables.read("id_lookups")
        .filter(col("collection") == PASSAGE.name)
        .select("record_id")
    )
    queries = as_queries(
        fetch(passages, "record_id", requested_ids), "record_id", "vector"
    )
    hits = nearest(
        queries,
        passages,
        PASSAGE_EMBEDDING.space,
        10,
        carry=["topic"],
        exclude_self=True,
    )
    columns = "query_id", "rank", "record_id", "topic", "score"
    return hits.select(*columns).toDF(
        "passage_id", "rank", "neighbour_id", "topic", "similarity"
    )


def rerank_by_second_vector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shortlist each probe's 100 nearest persons by one vector field, then rerank by the other and keep the top ten."""
    tables = Tables(spark, sf_dir)
    primary = PERSON_EMBEDDING
    secondary = PERSON_OTHER_EMBEDDING
    probes = tables.probes(primary, secondary.probe_column).filter(
        secondary.space.usable(secondary.probe_column)
    )
    shortlist = nearest(probes, tables.records(primary), primary.space, 100)
    renames = {"rank": "shortlist_rank", "score": "distance"}
    rerank_inputs = tables.probes(secondary), tables.records(secondary)
    hits = rerank(
        shortlist.withColumnsRenamed(renames),
        *rerank_inputs,
        secondary.space,
        10,
        carry=list(renames.values()),
    )
    return hits.selectExpr(
        "query_id AS probe_id",
        "rank",
        "record_id AS person_id",
        "shortlist_rank",
        "distance",
        "score AS similarity",
    )


def refresh_saved_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save each probe's ten nearest persons, backfill the results after deletes, and return the old and new ranks."""
    tables = Tables(spark, sf_dir)
    searched = PERSON_EMBEDDING
    persons = tables.records(searched)
    searches = SavedSearches(
        new_temp_path(spark, "results"), tables.probes(searched), searched.space, 10
    )
    searches.add(persons)
    old_hits = searches.lists().toDF("probe_id", "old_rank", "person_id", "distance")
    searches.remove(
        get_deleted_ids(tables.read("delete_requests"), PERSON.name), persons
    )
    new_hits = searches.lists().toDF("probe_id", "new_rank", "person_id", "distance")
    aggregations = [
        F.min(column).alias(column) for column in ("old_rank", "new_rank", "distance")
    ]
    return (
        union_all([old_hits, new_hits])
        .groupBy("probe_id", "person_id")
        .agg(*aggregations)
    )


def _run_for_first_probe(
    tables: Tables,
    searched: VectorSearchField,
    search: Callable[[list[float]], DataFrame],
) -> DataFrame:
    return _run_for_first_query(tables.probes(searched), searched.space, search)


def _run_for_first_query(
    queries: DataFrame, space: Space, search: Callable[[list[float]], DataFrame]
) -> DataFrame:
    """Run ``search`` on the valid query vector with the lowest id. If none exists, return its schema with no rows."""
    first_query = (
        queries.filter(space.usable("query_vector")).orderBy("query_id").first()
    )
    return (
        search(first_query.query_vector)
        if first_query
        else search([1.0] * space.dim).limit(0)
    )
