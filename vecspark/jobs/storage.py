"""Jobs that create, populate, update, save and reload stored collections."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    inline,
    input_file_name,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)

from vecspark.functions.predicates import Filter
from vecspark.jobs.tables import (
    PASSAGE,
    PERSON,
    PERSON_EMBEDDING,
    PRODUCT,
    Tables,
    create_empty_store,
    write_report,
)
from vecspark.operators.lookups import union_collections
from vecspark.operators.mixed_writes import apply_writes, split_into_batches
from vecspark.operators.nearest import search_collection
from vecspark.operators.scans import filter_records
from vecspark.operators.writes import (
    apply_deletes,
    delete_matching,
    compute_delete_outcomes,
    get_deleted_ids,
    insert_records,
)
from vecspark.plans.shared import run_concurrently, new_temp_path, union_all
from vecspark.schema import CollectionSchema, names
from vecspark.sources.expiry import expire_versions
from vecspark.sources.json_records import (
    LINE_OUTCOMES_TABLE,
    ingest_files,
    ingest_lines,
)
from vecspark.sources.store import TARGET_FILE_BYTES, Store, records_table

_SECOND_SESSION_START = "2024-03-16 00:00:00Z"

# Exclusive cutoff timestamps for each version's delete requests. The final version applies the remainder.
_VERSION_ENDS = "2024-03-11 00:00:00Z", "2024-03-21 00:00:00Z"


def register_collections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register, populate and re-register the three collections, then describe each field of the reopened store."""
    collections = Tables(spark, sf_dir).collections()
    store = create_empty_store(spark)
    store.register(*collections)
    txn = store.change()
    run_concurrently(
        spark,
        [
            partial(txn.upsert, declaration.name, df)
            for declaration, df in collections.items()
        ],
    )
    txn.commit()
    store.register(*collections)
    reopened = Store(spark, store.path).collections()
    return union_all(
        _describe_collection(declaration, records)
        for declaration, records in reopened.items()
    )


def insert_then_search(
    spark: SparkSession, sf_dir: str, store_path: str | None = None
) -> DataFrame:
    """Insert the new persons into an empty collection, then find each probe's nearest person in Orvendale."""
    tables = Tables(spark, sf_dir)
    store = Store(spark, store_path or new_temp_path(spark, "store"))
    store.register(PERSON)
    insert_records(store, PERSON, tables.read("new_persons"))
    declaration = store.declaration("Person")
    candidates = filter_records(
        store.records("Person"),
        declaration,
        Filter("Person", "city", "eq", "Orvendale"),
    )
    hits = search_collection(
        tables.probes(PERSON_EMBEDDING),
        candidates,
        declaration,
        "embedding",
        1,
        carry=["name"],
    )
    return hits.selectExpr(
        "query_id AS probe_id", "record_id AS person_id", "name", "score AS distance"
    )


def ingest_json_records(
    spark: SparkSession,
    sf_dir: str,
    lines_folder: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Insert the JSON lines that match their collection's schema and return each line's status and assigned ID.

    Lines are read from ``<lines_folder>/<collection>/`` if a folder is given, otherwise from ``record_lines``.
    """
    tables = Tables(spark, sf_dir)
    store = tables.store(PERSON, PRODUCT, PASSAGE, path=store_path)
    if lines_folder:
        ingest_files(store, lines_folder)
    else:
        ingest_lines(store, tables.read("record_lines"))
    return store.side_table(LINE_OUTCOMES_TABLE)


def append_with_sequential_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the new persons with sequential IDs and return the full collection."""
    tables = Tables(spark, sf_dir)
    store = tables.store(PERSON)
    insert_records(store, PERSON, tables.read("new_persons"))
    return store.records("Person", with_insert_no=True).select(
        "person_id", "insert_no", *names(PERSON.fields)
    )


def insert_with_uuids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert the new persons with generated UUIDs, creating the collection on insert."""
    store = create_empty_store(spark)
    insert_records(
        store,
        replace(PERSON, id_column="record_id", ids="uuid"),
        Tables(spark, sf_dir).read("new_persons"),
    )
    return store.records("Person", with_insert_no=True).select(
        "insert_no", "record_id", *names(PERSON.fields)
    )


def save_and_load_database(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save all collections, load them into a new store, and return every record with its collection's next ID."""
    reloaded_store = _save_and_reload(
        Tables(spark, sf_dir).store(PERSON, PRODUCT, PASSAGE),
        new_temp_path(spark, "save"),
    )
    collections = reloaded_store.collections()
    next_ids = [
        when(col("collection") == d.name, reloaded_store.next_id(d.name))
        for d in collections
    ]
    records = union_collections(
        {
            declaration: collections[declaration]
            for declaration in (PERSON, PRODUCT, PASSAGE)
        }
    )
    return records.withColumn("next_id", coalesce(*next_ids).cast("long"))


def resume_inserts_after_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert across two sessions, restoring the second from the first's saved state, and return the assigned IDs."""
    tables = Tables(spark, sf_dir)
    save_path = new_temp_path(spark, "save")
    requests = tables.read("new_persons")
    in_first_session = col("sent_at") < lit(_SECOND_SESSION_START).cast("timestamp")
    first_session = tables.store(PERSON)
    insert_records(first_session, PERSON, requests.filter(in_first_session))

    second_session = _save_and_reload(first_session, save_path)
    second_session_start_id = second_session.next_id("Person")
    insert_records(
        second_session,
        second_session.declaration("Person"),
        requests.filter(~in_first_session),
    )

    records = _save_and_reload(second_session, save_path).records(
        "Person", with_insert_no=True
    )
    session_no = (
        when(col("person_id") < second_session_start_id, 1)
        .otherwise(2)
        .alias("session_no")
    )
    return records.filter("insert_no IS NOT NULL").select(
        "insert_no", session_no, "person_id", "name"
    )


def delete_records(
    spark: SparkSession, sf_dir: str, fail_if_absent: bool = False
) -> DataFrame:
    """Apply the delete requests to all collections and return the remaining records."""
    tables = Tables(spark, sf_dir)
    store = tables.store(PERSON, PRODUCT, PASSAGE)
    apply_deletes(store, tables.read("delete_requests"), fail_if_absent)
    return union_collections(store.collections()).selectExpr(
        "collection", "record_id", "coalesce(name, topic) AS label"
    )


def check_delete_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the delete requests and report whether each would delete a record, match nothing or be rejected."""
    tables = Tables(spark, sf_dir)
    return compute_delete_outcomes(tables.read("delete_requests"), tables.collections())


def delete_filtered_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete passages with an edition before 2015 and return the remaining passages."""
    store = Tables(spark, sf_dir).store(PASSAGE)
    delete_matching(store, "Passage", Filter("Passage", "edition", "lt", 2015))
    return store.records("Passage")


def collection_lifecycle(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the persons, apply deletes and inserts, save, reload, and find each probe's ten nearest neighbors.

    Rerunning with the same ``folder`` after an interruption applies only the outstanding writes.
    """
    tables = Tables(spark, sf_dir)
    folder = folder or new_temp_path(spark, "lifecycle")
    store = tables.store(PERSON, path=f"{folder}/store")
    apply_deletes(store, tables.read("delete_requests"))
    insert_records(store, PERSON, tables.read("new_persons"))

    records = _save_and_reload(store, f"{folder}/save").records(
        "Person", with_insert_no=True
    )
    probes = tables.probes(PERSON_EMBEDDING)
    hits = search_collection(
        probes,
        records,
        PERSON,
        "embedding",
        10,
        carry=["insert_no"],
        keep_unusable=False,
    )
    hits = hits.withColumn("insert_no", col("insert_no").isNotNull())
    return hits.toDF("probe_id", "rank", "person_id", "distance", "inserted")


def compact_collection(
    spark: SparkSession,
    sf_dir: str,
    batches: int = 10,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Apply the Person write log in batches, compact into evenly sized files, and return each record with its file."""
    tables = Tables(spark, sf_dir)
    store = tables.store(PERSON)
    for batch in split_into_batches(tables.read("person_writes"), batches):
        apply_writes(store, PERSON.name, batch)
    txn = store.change()
    txn.compact(PERSON.name, target_file_bytes)
    txn.commit()
    next_id = lit(store.next_id(PERSON.name)).cast("long")
    data_file = substring_index(input_file_name(), "/", -1)
    return store.records(PERSON.name).withColumns(
        {"next_id": next_id, "data_file": data_file}
    )


def search_after_erasing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply positional deletes, then find each probe's ten nearest neighbors among the remaining persons."""
    tables = Tables(spark, sf_dir)
    store = tables.store(PERSON)
    _apply_positional_deletes(store, tables.read("delete_requests"))
    hits = search_collection(
        tables.probes(PERSON_EMBEDDING),
        store.records(PERSON.name),
        PERSON,
        "embedding",
        10,
    )
    return hits.toDF("probe_id", "rank", "person_id", "distance")


def expire_old_versions(
    spark: SparkSession, sf_dir: str, keep: int = 2, folder: str | None = None
) -> DataFrame:
    """Commit the deletes as three versions, expire all but the last ``keep``, and return the records still on disk.

    Each record lists the retained versions in which it is visible. The store and a report of the reclaimed storage
    are written to ``folder``.
    """
    tables = Tables(spark, sf_dir)
    folder = folder or new_temp_path(spark, "expiry")
    collections = tables.collections()
    store = Store(spark, f"{folder}/store")
    txn = store.change()
    for declaration in collections:
        txn.register(declaration, exists_ok=False)
    run_concurrently(
        spark,
        [
            partial(txn.upsert, declaration.name, df)
            for declaration, df in collections.items()
        ],
    )
    txn.commit()
    period = sum(
        (col("sent_at") >= lit(cutoff).cast("timestamp")).cast("int")
        for cutoff in _VERSION_ENDS
    )
    for period_index in range(len(_VERSION_ENDS) + 1):
        _apply_positional_deletes(
            store, tables.read("delete_requests").filter(period == period_index)
        )
    expiry = expire_versions(store, keep)
    metrics = [
        freed._asdict() | {"purged_records": expiry.purged.get(freed.collection, 0)}
        for freed in expiry.freed
    ]
    write_report(spark, folder, metrics)

    def read_data_files(declaration: CollectionSchema) -> DataFrame:
        reader = spark.read.schema(declaration.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(f"{store.path}/{records_table(declaration.name)}")

    join_keys = ["collection", "record_id"]
    visible_records = union_all(
        union_collections(store.at(n).collections()).select(
            *join_keys, lit(n).alias("n")
        )
        for n in expiry.kept
    )
    versions = visible_records.groupBy(*join_keys).agg(
        sort_array(collect_list("n")).alias("versions")
    )
    next_ids = create_map(
        *[lit(item) for d in collections for item in (d.name, store.next_id(d.name))]
    )
    records_on_disk = union_collections(
        {declaration: read_data_files(declaration) for declaration in collections}
    )
    return records_on_disk.join(versions, join_keys, "left").withColumn(
        "next_id", next_ids[col("collection")].cast("long")
    )


def _apply_positional_deletes(store: Store, calls: DataFrame) -> None:
    txn = store.change()
    collection_names = [declaration.name for declaration in txn.declarations()]
    run_concurrently(
        store.spark,
        [
            partial(txn.erase, name, get_deleted_ids(calls, name))
            for name in collection_names
        ],
    )
    txn.commit()


def _save_and_reload(store: Store, path: str) -> Store:
    store.save(path)
    reloaded_store = create_empty_store(store.spark)
    reloaded_store.load(path)
    return reloaded_store


def _describe_collection(
    declaration: CollectionSchema, records: DataFrame
) -> DataFrame:
    field_structs = [
        struct(*map(lit, (field.name, field_no, field.kind, field.dim, field.metric)))
        for field_no, field in enumerate(declaration.fields, 1)
    ]
    field_array = array(*field_structs).cast(
        "array<struct<field:string,field_no:int,kind:string,dim:int,metric:string>>"
    )
    count_df = records.agg(count("*").alias("records"))
    return count_df.select(
        lit(declaration.name).alias("collection"), inline(field_array), "records"
    )
