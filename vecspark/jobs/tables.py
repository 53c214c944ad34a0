"""Input tables for the jobs: three collections, their request logs, and service dumps."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from vecspark.operators.nearest import as_queries, as_records
from vecspark.operators.scope import Bound, Scope
from vecspark.operators.space import Space
from vecspark.operators.writes import insert_records
from vecspark.plans.shared import run_concurrently, new_temp_path
from vecspark.schema import CollectionSchema, Field, vector_field
from vecspark.sources import files
from vecspark.sources.exports import NAMED_VECTORS_TYPE, PROPERTIES_TYPE
from vecspark.sources.store import Store
from vecspark.streaming.logs import replay_log_by_event_time, replay_log

_log = logging.getLogger(__name__)

PERSON = CollectionSchema(
    "Person",
    (
        Field("name", "str"),
        Field("age", "int"),
        Field("city", "str"),
        Field("rating", "float"),
        vector_field("embedding", 16, "euclidean"),
        vector_field("other_embedding", 48, "cosine"),
    ),
    id_column="person_id",
)
PRODUCT = CollectionSchema(
    "Product", (Field("name", "str"), Field("price", "float")), id_column="product_id"
)
PASSAGE = CollectionSchema(
    "Passage",
    (
        Field("topic", "str"),
        Field("edition", "int"),
        Field("body", "str"),
        vector_field("embedding", 128, "cosine"),
    ),
    id_column="passage_id",
)
LABELLED = CollectionSchema(
    "Labelled",
    (vector_field("embedding", 64, "euclidean"), Field("label", "int")),
    "vec_id",
)

# Source table for each collection's records.
COLLECTION_TABLES = {PERSON: "persons", PRODUCT: "products", PASSAGE: "passages"}

_POINT_SCHEMA = f"collection string, point_id string, vectors {NAMED_VECTORS_TYPE}, vector_values array<float>, payload string"
_FILTER_TYPE = "struct<collection: string, field: string, op: string, text_value: string, number_value: double>"

SCHEMAS = {
    **{table: declaration.schema for declaration, table in COLLECTION_TABLES.items()},
    "new_persons": """insert_no long, sent_at timestamp, name string, age long, city string, rating double,
        embedding array<float>, other_embedding array<float>""",
    "person_writes": """call_no long, sent_at timestamp, op string, record_id long, held_call_no long, name string,
        age long, city string, rating double, embedding array<float>, other_embedding array<float>""",
    "typed_objects": f"""dump_no long, collection string, object_id string, properties {PROPERTIES_TYPE},
        vectors {NAMED_VECTORS_TYPE}""",
    "record_lines": "line_no long, collection string, json_text string",
    "service_points": f"dump_no long, {_POINT_SCHEMA}",
    "point_writes": f"write_no long, sent_at timestamp, op string, {_POINT_SCHEMA}",
    "delete_requests": """delete_no long, sent_at timestamp, collection string, record_id long,
        held_collection string, held_id long""",
    "id_lookups": "lookup_no long, collection string, record_id long",
    "search_requests": f"""search_no long, sent_at timestamp, collection string, filters array<{_FILTER_TYPE}>,
        vector_field string, query_vector array<float>, max_rows int, with_vectors boolean""",
    "probes": """probe_id long, city string, min_age long, embedding array<float>, other_embedding array<float>,
        passage_embedding array<float>""",
    "cell_pivots": "pivot_id long, embedding array<float>",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


@dataclass(frozen=True)
class VectorSearchField:
    """A collection's vector field and the ``probes`` column that holds its query vectors."""

    declaration: CollectionSchema
    name: str
    probe_column: str

    @property
    def field(self) -> Field:
        return self.declaration.vector(self.name)

    @property
    def space(self) -> Space:
        return Space.of(self.field)


PERSON_EMBEDDING = VectorSearchField(PERSON, "embedding", "embedding")
PERSON_OTHER_EMBEDDING = VectorSearchField(PERSON, "other_embedding", "other_embedding")
PASSAGE_EMBEDDING = VectorSearchField(PASSAGE, "embedding", "passage_embedding")

# Per-probe filters for Person searches: a broad age filter and a selective city filter.
PROBE_FILTERS = {
    "age": Scope(bounds=(Bound("age", "gte", "min_age"),)),
    "city": Scope(same=("city",)),
}


@dataclass(frozen=True)
class Tables:
    """Reader for a folder of input tables, each a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(
        self, table: str, batches: int = 3, cut_into: str | None = None
    ) -> DataFrame:
        return replay_log(
            self.spark, self.path(table), SCHEMAS[table], batches, cut_into
        )

    def stream_in_time(self, table: str, batches: int, cut_into: str) -> DataFrame:
        return replay_log_by_event_time(
            self.spark, self.path(table), SCHEMAS[table], batches, cut_into
        )

    def collections(self) -> dict[CollectionSchema, DataFrame]:
        return {
            declaration: self.read(table)
            for declaration, table in COLLECTION_TABLES.items()
        }

    def store(self, *declarations: CollectionSchema, path: str | None = None) -> Store:
        """Open the store at ``path`` or create one. Missing collections reference their source tables without copying."""
        store = Store(self.spark, path) if path else create_empty_store(self.spark)
        txn = store.change()
        if missing := [
            declaration
            for declaration in declarations
            if declaration not in txn.declarations()
        ]:
            run_concurrently(
                self.spark,
                [
                    partial(txn.adopt, d, self.path(COLLECTION_TABLES[d]))
                    for d in missing
                ],
            )
            txn.commit()
        return store

    def records(
        self, search_field: VectorSearchField, *extra_columns: str | Column
    ) -> DataFrame:
        """Read a collection in the record schema that the search operators expect."""
        declaration = search_field.declaration
        return as_records(
            self.read(COLLECTION_TABLES[declaration]),
            declaration.id_column,
            search_field.name,
            *extra_columns,
        )

    def probes(
        self, search_field: VectorSearchField, *extra_columns: str | Column
    ) -> DataFrame:
        """Read the probes for a vector field in the query schema that the search operators expect."""
        return as_queries(
            self.read("probes"), "probe_id", search_field.probe_column, *extra_columns
        )

    def incoming(self, search_field: VectorSearchField) -> DataFrame:
        """Return the new persons as search queries, deduplicated by ``insert_no``."""
        return as_queries(
            self.read("new_persons"), "insert_no", search_field.name
        ).dropDuplicates(["query_id"])

    def inserted(self, search_field: VectorSearchField) -> DataFrame:
        """Return the new persons as search records, with the IDs assigned by appending them to the existing persons."""
        store = self.store(PERSON)
        insert_records(store, PERSON, self.read("new_persons"))
        new_records = store.records(PERSON.name, with_insert_no=True).filter(
            "insert_no IS NOT NULL"
        )
        return as_records(new_records, PERSON.id_column, search_field.name)

    def pivots(self) -> DataFrame:
        return as_records(self.read("cell_pivots"), "pivot_id", "embedding")


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, new_temp_path(spark, "store"))


def write_report(spark: SparkSession, folder: str, metrics: list[dict]) -> None:
    """Log a job's metrics and write them to ``report.json`` in ``folder``."""
    _log.info("Report in %s: %s", folder, metrics)
    files.write_json_atomic(spark, f"{folder}/report.json", {"lines": metrics})
