"""Jobs that transfer records between the store and vector services, and that merge and search service points."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vecspark.jobs.tables import (
    COLLECTION_TABLES,
    PASSAGE,
    PERSON,
    PERSON_EMBEDDING,
    PRODUCT,
    Tables,
    create_empty_store,
)
from vecspark.operators.lookups import union_collections
from vecspark.operators.mixed_writes import apply_writes
from vecspark.operators.scope import Bound, Scope
from vecspark.plans.shared import run_concurrently, new_temp_path, union_all
from vecspark.schema import CollectionSchema
from vecspark.sources.exports import (
    ExportResult,
    compare_with_export,
    export_named_vectors,
    export_objects,
    export_single_vectors,
)
from vecspark.sources.imports import (
    POINT_IDS_TABLE,
    ServiceCollection,
    import_points,
    migrate_points,
)
from vecspark.sources.objects import (
    REJECTED_OBJECTS_TABLE,
    decode_objects,
    import_objects,
)
from vecspark.sources.point_queries import search_points
from vecspark.sources.points import PointMirror
from vecspark.sources.replication import Replica
from vecspark.sources.store import Store

_log = logging.getLogger(__name__)

_PERSON_POINTS = ServiceCollection(PERSON)
_PRODUCT_POINTS = ServiceCollection(PRODUCT)
_PASSAGE_INDEX = ServiceCollection(PASSAGE, single_vector=True)


def export_named_vector_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export persons to JSON Lines as points with named vectors, and read them back with their source IDs."""
    export = export_named_vectors(
        Tables(spark, sf_dir).read("persons"), PERSON, new_temp_path(spark, "export")
    )
    return _read_exported_points(export).selectExpr(
        "record_id AS person_id", "point_id", "vectors", "payload"
    )


def export_typed_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all collections as objects with text and number properties, and read them back."""
    folder = new_temp_path(spark, "export")
    collections = Tables(spark, sf_dir).collections()
    exports = run_concurrently(
        spark,
        [
            partial(export_objects, df, schema, folder)
            for schema, df in collections.items()
        ],
    )
    objects = union_all(map(_read_exported_points, exports))
    return objects.selectExpr(
        "name AS collection",
        "record_id",
        "point_id AS object_id",
        "properties",
        "vectors",
    )


def verify_typed_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all collections through a typed object export and report which records are unchanged."""
    folder = new_temp_path(spark, "export")

    def verify(schema: CollectionSchema, records: DataFrame) -> DataFrame:
        export = export_objects(records, schema, folder)
        imported = decode_objects(export.rows, schema)
        report = compare_with_export(records, schema, export, imported)
        return report.select(lit(schema.name).alias("collection"), "*")

    collections = Tables(spark, sf_dir).collections()
    return union_all(
        run_concurrently(
            spark, [partial(verify, *collection) for collection in collections.items()]
        )
    )


def export_single_vector_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export collections with exactly one vector field to JSON Lines. Other collections are skipped with a warning."""
    folder = new_temp_path(spark, "export")
    exports = []
    for schema, records in Tables(spark, sf_dir).collections().items():
        try:
            schema.only_vector()
        except ValueError as exc:
            _log.warning("Not exported: %s", exc)
        else:
            exports.append(export_single_vectors(records, schema, folder))
    points = union_all(map(_read_exported_points, exports))
    return points.selectExpr(
        "name AS index_name", "record_id", "point_id", "vector_values", "payload"
    )


def replicate_changes_to_service(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Export persons as points, apply the write log, export the net changes, and return both runs' service calls."""
    tables = Tables(spark, sf_dir)
    folder = folder or new_temp_path(spark, "replica")
    replica = Replica(
        tables.store(PERSON, path=f"{folder}/store"), PERSON.name, f"{folder}/service"
    )
    replica.export_changes()
    apply_writes(replica.store, PERSON.name, tables.read("person_writes"))
    replica.export_changes()
    return replica.calls()


def import_named_vector_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import Person points from the dump as typed records keyed by UUID."""
    return _read_imported_records(Tables(spark, sf_dir), _PERSON_POINTS)


def import_single_vector_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import passage index rows from the dump as typed records keyed by UUID."""
    return _read_imported_records(Tables(spark, sf_dir), _PASSAGE_INDEX)


def import_typed_objects(
    spark: SparkSession, sf_dir: str, store_path: str | None = None
) -> DataFrame:
    """Import a dump's objects as typed records keyed by UUID, and return each with its status or rejection reason."""
    store = Store(spark, store_path or new_temp_path(spark, "store"))
    import_objects(
        store, list(COLLECTION_TABLES), Tables(spark, sf_dir).read("typed_objects")
    )
    imported = union_collections(store.collections()).withColumnRenamed(
        "record_id", "object_id"
    )
    rejected = store.side_table(REJECTED_OBJECTS_TABLE).selectExpr(
        "collection", "object_id", "reason AS status"
    )
    return union_all([rejected, imported.withColumn("status", lit("imported"))])


def migrate_service_to_store(
    spark: SparkSession, sf_dir: str, store_path: str | None = None
) -> DataFrame:
    """Migrate the dump's three collections to a store and return each record with its point ID and new record ID."""
    store = Store(spark, store_path or new_temp_path(spark, "store"))
    sources = _PERSON_POINTS, _PRODUCT_POINTS, _PASSAGE_INDEX
    migrate_points(store, sources, Tables(spark, sf_dir).read("service_points"))
    records = union_collections(store.collections()).join(
        store.side_table(POINT_IDS_TABLE), ["collection", "record_id"]
    )
    return records.selectExpr(
        "collection", "point_id", "record_id", "coalesce(name, topic) AS label"
    )


def merge_point_writes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the write log's upserts and deletes to the dump and return the resulting points."""
    tables = Tables(spark, sf_dir)
    mirror = PointMirror(spark, new_temp_path(spark, "points"))
    mirror.start_from(tables.read("service_points"))
    mirror.merge(tables.read("point_writes"))
    return mirror.points()


def search_service_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each probe's 10 nearest Person points by squared distance, among those with payload ``age >= min_age``."""
    tables = Tables(spark, sf_dir)
    scope = Scope(bounds=(Bound("age", "gte", "min_age"),))
    probes = tables.probes(PERSON_EMBEDDING, "min_age")
    hits = search_points(
        probes, tables.read("service_points"), _PERSON_POINTS, "embedding", 10, scope
    )
    return hits.toDF("probe_id", "rank", "point_id", "squared_distance", "payload")


def _read_exported_points(export: ExportResult) -> DataFrame:
    return export.rows.join(export.ids, "point_id").withColumn("name", lit(export.name))


def _read_imported_records(tables: Tables, source: ServiceCollection) -> DataFrame:
    store = create_empty_store(tables.spark)
    import_points(store, source, tables.read("service_points"))
    return store.records(source.declaration.name)
