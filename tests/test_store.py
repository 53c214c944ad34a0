import re
import shutil
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, input_file_name, lit
from tests.samples import (
    ITEM,
    NOTE,
    column,
    make_delete_calls,
    make_item_inserts,
    get_physical_plan,
    rows,
)
from vecspark.functions.predicates import Filter
from vecspark.indexes.cells import CellIndex
from vecspark.jobs import storage
from vecspark.jobs.tables import SCHEMAS
from vecspark.operators import writes
from vecspark.operators.requests import answer
from vecspark.operators.scans import filter_records
from vecspark.schema import CollectionSchema, Field, vector_field
from vecspark.sources import snapshots
from vecspark.sources.answers import answer_from_store
from vecspark.sources.exports import export_named_vectors, export_objects
from vecspark.sources.json_records import parse_objects
from vecspark.sources.objects import decode_objects, object_rejection_reason
from vecspark.sources.snapshots import Draft, Snapshot, WriteId
from vecspark.sources.store import Store

PLACE_VECTOR = [1.0, 2.0]


class SimulatedFailure(Exception):
    pass


def stop(*_, **__):
    raise SimulatedFailure


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with an empty Note collection and items 1 to 3, where 2 and 3 have identical values."""
    seeded_store = Store(spark, str(tmp_path / "store"))
    seeded_store.register(NOTE)
    writes.insert_records(
        seeded_store,
        ITEM,
        make_item_inserts(
            spark,
            (30, "b", 2, PLACE_VECTOR),
            (10, "a", 1, None),
            (20, "b", 2, PLACE_VECTOR),
        ),
    )
    return seeded_store


def get_item_ids(store):
    return column(store.records("Item"), "item_id")


def test_register_collection(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(LookupError, match="Collection Item is not registered"):
        store.records("Item")
    store.register(ITEM)
    store.register(ITEM)
    reopened = Store(spark, str(tmp_path))
    assert (
        reopened.declarations(),
        reopened.snapshot.version,
        reopened.next_id("Item"),
    ) == ([ITEM], 1, 1)
    assert (
        reopened.records("Item").schema == ITEM.schema
        and reopened.records("Item").count() == 0
    )
    with pytest.raises(ValueError, match="exists already"):
        store.register(ITEM, exists_ok=False)
    with pytest.raises(ValueError, match="different declaration"):
        store.register(replace(ITEM, fields=NOTE.fields))


def test_rejected_and_duplicate_inserts_do_not_consume_ids(spark, store):
    inserts_df = make_item_inserts(
        spark,
        (2, "c", 1, PLACE_VECTOR),
        (1, "short", 1, [1.0]),
        (2, "c", 1, PLACE_VECTOR),
    )
    for _ in range(2):
        writes.insert_records(store, ITEM, inserts_df, WriteId("second log"))
    assert rows(store.records("Item"), "item_id", "label") == [
        (1, "a"),
        (2, "b"),
        (3, "b"),
        (4, "c"),
    ]
    rejected_df = store.side_table(writes.rejected_inserts_table(ITEM))
    assert rows(rejected_df, "label", "reason") == [
        ("short", "place: Expected vector of length 2, got 1")
    ]


@pytest.mark.parametrize("ids", ["sequential", "uuid"])
def test_returned_ids_match_stored_ids(spark, tmp_path, ids):
    store = Store(spark, str(tmp_path))
    inserts_df = make_item_inserts(
        spark, *[(insert_no, "same", 1, PLACE_VECTOR) for insert_no in range(9)]
    )
    returned_ids = rows(
        writes.insert_records(store, replace(ITEM, ids=ids), inserts_df)
    )
    assert returned_ids == rows(
        store.records("Item", with_insert_no=True), "insert_no", "item_id"
    )
    assert len(set(get_item_ids(store))) == 9


def test_commit_is_atomic_and_reads_are_snapshot_isolated(spark, store):
    pre_commit_df = store.records("Item")
    change = store.change()
    change.insert(
        "Item", make_item_inserts(spark, (1, "c", 1, PLACE_VECTOR)), "insert_no"
    )
    change.delete("Item", spark.range(2))
    assert get_item_ids(store) == [1, 2, 3] and store.next_id("Item") == 4
    change.commit()
    assert get_item_ids(store) == [2, 3, 4] and column(pre_commit_df, "item_id") == [
        1,
        2,
        3,
    ]


def test_second_concurrent_commit_fails(store):
    first, second = store.change(), store.change()
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


def test_latest_snapshot_has_highest_version(spark, tmp_path):
    for version in range(12):
        latest = Snapshot.latest(spark, str(tmp_path))
        assert latest.version == version
        latest.draft().publish()


@pytest.mark.parametrize("delete", [writes.apply_deletes, writes.mark_deletes])
def test_deletes_do_not_affect_identical_records_or_later_inserts(spark, store, delete):
    calls = [(1, "Item", 3, None, None), (2, None, None, "Item", 4)]
    calls += [(3, "Item", 1, "Item", 1), (4, "item", 1, None, None)]
    delete(store, make_delete_calls(spark, *calls))
    writes.insert_records(
        store, ITEM, make_item_inserts(spark, (1, "c", 1, PLACE_VECTOR))
    )
    assert get_item_ids(store) == [1, 2, 4]
    rejected = rows(
        store.side_table(writes.REJECTED_DELETES_TABLE), "delete_no", "reason"
    )
    assert rejected == [(3, "bad_arguments"), (4, "unknown_collection")]
    change = store.change()
    change.compact("Item")
    change.commit()
    assert (
        get_item_ids(store) == [1, 2, 4]
        and len(store.records("Item").inputFiles()) == 1
    )


def test_fail_if_absent_aborts_entire_delete_batch(spark, store):
    version = store.snapshot.version
    deletes_df = make_delete_calls(
        spark, (1, "Item", 1, None, None), (2, "Note", 1, None, None)
    )
    with pytest.raises(LookupError, match="id 1 in collection Note"):
        writes.apply_deletes(store, deletes_df, fail_if_absent=True)
    assert store.snapshot.version == version and get_item_ids(store) == [1, 2, 3]


def test_delete_by_ids_accepts_list_or_dataframe(store):
    with pytest.raises(LookupError, match="id 9 in collection Item"):
        writes.delete_by_ids(store, "Item", [2, 9], fail_if_absent=True)
    assert writes.delete_by_ids(store, "Item", [2, 2, 9]) == 1
    assert (
        writes.delete_by_ids(
            store,
            "Item",
            store.records("Item").filter("label = 'a'"),
            fail_if_absent=True,
        )
        == 1
    )
    assert get_item_ids(store) == [3]


def test_delete_by_filter_is_idempotent(store):
    size_filter = Filter("Item", "size", "gt", 1)
    assert [writes.delete_matching(store, "Item", size_filter) for _ in range(2)] == [
        2,
        0,
    ]
    assert get_item_ids(store) == [1] and store.next_id("Item") == 4


def test_upsert_replaces_by_id_and_advances_id_counter(spark, store):
    change = store.change()
    change.upsert(
        "Item",
        spark.createDataFrame([(2, "new", 0, None), (50, "far", 0, None)], ITEM.schema),
    )
    change.commit()
    assert rows(store.records("Item"), "item_id", "label") == [
        (1, "a"),
        (2, "new"),
        (3, "b"),
        (50, "far"),
    ]
    assert store.next_id("Item") == 51


def test_load_replaces_all_collections_and_restores_id_counters(spark, store, tmp_path):
    writes.mark_deletes(store, make_delete_calls(spark, (1, "Item", 3, None, None)))
    store.save(str(tmp_path / "save"))
    target_store = Store(spark, str(tmp_path / "other"))
    target_store.register(replace(NOTE, name="Gone"))
    target_store.load(str(tmp_path / "save"))
    assert (
        target_store.declarations() == [NOTE, ITEM]
        and get_item_ids(target_store) == [1, 2]
        and target_store.next_id("Item") == 4
    )
    assert all("/save/" in path for path in target_store.records("Item").inputFiles())
    with pytest.raises(FileNotFoundError):
        target_store.load(str(tmp_path / "nothing"))


def test_save_is_incremental_and_self_contained(spark, store, tmp_path):
    saved_store = Store(spark, str(tmp_path / "a save"))
    store.save(saved_store.path)
    initial_files = set(saved_store.records("Item").inputFiles())
    store.load(saved_store.path)
    writes.insert_records(
        store, ITEM, make_item_inserts(spark, (1, "c", 1, PLACE_VECTOR))
    )
    store.save(saved_store.path)
    assert initial_files < set(saved_store.records("Item").inputFiles())
    copied_store = Store(
        spark, str(shutil.copytree(saved_store.path, tmp_path / "elsewhere"))
    )
    assert get_item_ids(copied_store) == [1, 2, 3, 4]
    assert all(
        "/elsewhere/" in path for path in copied_store.records("Item").inputFiles()
    )


def test_failed_save_leaves_previous_save_loadable(spark, store, tmp_path, monkeypatch):
    store.save(str(tmp_path / "save"))
    writes.delete_matching(store, "Item")
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Draft, "publish", stop)
        store.save(str(tmp_path / "save"))
    store.load(str(tmp_path / "save"))
    assert get_item_ids(store) == [1, 2, 3]


def test_restarted_lifecycle_job_applies_writes_exactly_once(
    spark, data_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Store, "save", stop)
        storage.collection_lifecycle(spark, data_dir, str(tmp_path))
    restarted_df = storage.collection_lifecycle(spark, data_dir, str(tmp_path))
    assert Store(spark, str(tmp_path / "store")).snapshot.version == 3
    assert rows(restarted_df) == rows(storage.collection_lifecycle(spark, data_dir))


def test_uuid_collection_serves_valid_requests_and_quarantines_invalid_ones(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "store"))
    inserts_df = make_item_inserts(
        spark, *[(size, "a", size, [float(size), 0.0]) for size in range(20)]
    )
    writes.insert_records(store, replace(ITEM, ids="uuid"), inserts_df)
    requests = [
        (1, None, "Item", None, None, None, 5, False),
        (
            2,
            None,
            "Item",
            [("Item", "size", "gt", None, 6.5)],
            "place",
            [0.0, 0.0],
            1,
            True,
        ),
        (3, None, "Item", None, "place", [0.0], 1, True),
    ]
    results_df = answer_from_store(
        store.path,
        spark.createDataFrame(requests, SCHEMAS["search_requests"]),
        str(tmp_path),
    )
    assert (
        column(results_df.filter("search_no = 1"), "record_id", "rank")
        == get_item_ids(store)[:5]
    )
    assert rows(results_df.filter("search_no > 1"), "score", "place") == [
        (7.0, [7.0, 0.0])
    ]
    assert rows(
        Snapshot.latest(spark, str(tmp_path)).read("rejected"), "search_no", "reason"
    ) == [(3, "wrong_length")]


def test_rerun_applies_only_new_inserts(spark, data_dir, tmp_path):
    inserts = pq.read_table(f"{data_dir}/new_persons.parquet").sort_by("insert_no")
    store_path = str(tmp_path / "store")
    pq.write_table(inserts.slice(0, 100), tmp_path / "new_persons.parquet")
    shutil.copy(f"{data_dir}/probes.parquet", tmp_path)
    for input_dir in (str(tmp_path), f"{tmp_path}/"):
        storage.insert_then_search(spark, input_dir, store_path)
    assert Store(spark, store_path).snapshot.version == 2
    for path in (store_path, str(tmp_path / "at once")):
        storage.insert_then_search(spark, data_dir, path)
    incremental_df, full_load_df = (
        Store(spark, str(tmp_path / name)).records("Person", True)
        for name in ("store", "at once")
    )
    assert rows(incremental_df, "insert_no", "person_id") == rows(
        full_load_df, "insert_no", "person_id"
    )


def test_replayed_writes_do_not_undo_later_writes(spark, store):
    deletes_df = make_delete_calls(
        spark, (1, "Item", 1, None, None), (2, "Item", 4, None, None)
    )
    writes.apply_deletes(store, deletes_df)
    writes.insert_records(
        store, ITEM, make_item_inserts(spark, (10, "a", 1, None), (40, "d", 1, None))
    )
    writes.apply_deletes(store, deletes_df)
    assert get_item_ids(store) == [2, 3, 4]
    writes.insert_records(
        store, ITEM, make_item_inserts(spark, (10, "a", 1, None)), log="another source"
    )
    assert get_item_ids(store) == [2, 3, 4, 5]


def test_deletes_and_upserts_defer_compaction_until_most_records_are_tombstoned(
    spark, store
):
    writes.insert_records(
        store,
        ITEM,
        make_item_inserts(spark, *[(100 + i, "x", 1, PLACE_VECTOR) for i in range(7)]),
    )
    initial_files = set(store.records("Item").inputFiles())
    writes.delete_by_ids(store, "Item", [1])
    change = store.change()
    change.upsert(
        "Item",
        spark.createDataFrame([(1, "back", 0, None), (2, "new", 0, None)], ITEM.schema),
    )
    change.commit()
    assert initial_files < set(store.records("Item").inputFiles())
    assert rows(store.records("Item").filter("item_id < 4"), "item_id", "label") == [
        (1, "back"),
        (2, "new"),
        (3, "b"),
    ]
    writes.delete_matching(store, "Item", Filter("Item", "label", "eq", "x"))
    assert (
        get_item_ids(store) == [1, 2, 3]
        and len(store.records("Item").inputFiles()) == 1
    )


def test_compaction_balances_files_and_preserves_records_and_id_counter(spark, store):
    inserts_df = spark.range(100, 3100).selectExpr(
        "id insert_no", "sha(string(id)) label", "id size", "array(1F, 2F) place"
    )
    writes.insert_records(store, ITEM, inserts_df)
    writes.delete_by_ids(store, "Item", spark.range(2000, 3004).toDF("item_id"))
    rows_before = rows(store.records("Item"))
    store.change().compact("Item")
    assert rows(store.records("Item")) == rows_before
    change = store.change()
    change.compact("Item", target_file_bytes=20_000)
    change.commit()
    assert (
        rows(store.records("Item")) == rows_before
        and store.next_id("Item") == 3004
        and store.declaration("Item") == ITEM
    )
    rows_per_file = column(
        store.records("Item").groupBy(input_file_name()).count(), "count"
    )
    assert len(rows_per_file) == len(store.records("Item").inputFiles()) > 3 and max(
        rows_per_file
    ) < 1.5 * min(rows_per_file)


def test_appended_parts_are_compacted_automatically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "MERGED_AT_ONCE", 3)
    pending = Snapshot.latest(spark, str(tmp_path)).draft()
    for i in range(11):
        pending.append(
            "numbers",
            spark.range(i, i + 1, 1, 1).withColumn("odd", col("id") % 2),
            "odd",
        )
    assert len(pending.parts("numbers")) == 3 and rows(pending.read("numbers")) == [
        (n, n % 2) for n in range(11)
    ]


def test_dates_decimals_and_double_vectors_round_trip_through_save_and_export(
    spark, tmp_path
):
    scalar_fields = (
        Field("day", "date"),
        Field("at", "timestamp"),
        Field("cost", "decimal(9,2)"),
    )
    event_schema = CollectionSchema(
        "Event", (*scalar_fields, vector_field("place", 2, "euclidean", double=True))
    )
    event_time = datetime(2024, 3, 1, 23, 59, 59, 999_999, tzinfo=UTC)
    events = [
        (1, date(2024, 3, 1), event_time, Decimal("0.30"), [10.7, 16777217.0]),
        (2, None, None, None, None),
    ]
    events_df = spark.createDataFrame(events, event_schema.schema)
    store = Store(spark, str(tmp_path / "store"))
    change = store.change()
    change.register(event_schema)
    change.upsert("Event", events_df)
    change.commit()
    store.save(str(tmp_path / "save"))
    saved_store = Store(spark, str(tmp_path / "save"))
    assert saved_store.declarations() == [event_schema] and rows(
        saved_store.records("Event")
    ) == rows(events_df)

    filters = [
        Filter("Event", field.name, "gte", value)
        for field, value in zip(scalar_fields, events[0][1:])
    ]
    assert column(
        filter_records(saved_store.records("Event"), event_schema, *filters),
        "record_id",
    ) == [1]
    with pytest.raises(ValueError, match="cannot be compared"):
        filter_records(
            events_df,
            event_schema,
            Filter("Event", "at", "lt", event_time.replace(tzinfo=None)),
        )
    day_filter = "Event", "day", "eq", "2024-03-01", None
    filter_lists = [
        [day_filter, ("Event", "at", op, event_time.isoformat(), None)]
        for op in ("gte", "gt")
    ]
    requests = [
        (search_no, None, "Event", request_filters, None, None, 5, False)
        for search_no, request_filters in enumerate(filter_lists)
    ]
    results_df = answer_from_store(
        saved_store.path,
        spark.createDataFrame(requests, SCHEMAS["search_requests"]),
        str(tmp_path),
    )
    assert rows(results_df, "search_no", "record_id") == [(0, 1)]

    objects_df = export_objects(
        events_df, event_schema, str(tmp_path / "objects")
    ).rows.filter(object_rejection_reason(event_schema).isNull())
    assert rows(decode_objects(objects_df, event_schema).drop("point_id")) == rows(
        events_df.drop("record_id")
    )
    points_df = parse_objects(
        export_named_vectors(events_df, event_schema, str(tmp_path / "points")).rows,
        "payload",
        scalar_fields,
    )
    assert rows(points_df.filter("_fault IS NULL"), "day", "at", "cost") == rows(
        events_df, "day", "at", "cost"
    )


def test_double_vectors_are_not_silently_downcast(spark, store):
    with pytest.raises(ValueError, match="single precision"):
        writes.insert_records(
            store,
            ITEM,
            make_item_inserts(spark, (1, "a", 1, None)).withColumn(
                "place", lit([0.1, 0.2])
            ),
        )


def test_json_files_are_ingested_exactly_once(spark, data_dir, tmp_path):
    def ingest():
        status_df = storage.ingest_json_records(
            spark, data_dir, str(tmp_path / "lines"), str(tmp_path / "store")
        )
        return rows(status_df, "line_no", "collection", "status")

    products_jsonl = '{"name": "a", "price": 1}\n{"name": 1, "price": 1}'
    for name, text in [("Product/m.jsonl", products_jsonl), ("Toy/a.jsonl", "{}")]:
        (tmp_path / "lines" / name).parent.mkdir(parents=True)
        (tmp_path / "lines" / name).write_text(text)
    initial_statuses = [
        (1, "Product", "inserted"),
        (2, "Product", "wrong_type"),
        (3, "Toy", "unknown_collection"),
    ]
    assert ingest() == ingest() == initial_statuses
    (tmp_path / "lines/Product/a.jsonl").write_text('{"price": null, "name": "b"}')
    assert ingest() == [*initial_statuses, (4, "Product", "inserted")]
    stored_df = Store(spark, str(tmp_path / "store")).records(
        "Product", with_insert_no=True
    )
    assert rows(stored_df.filter("insert_no IS NOT NULL"), "name", "price") == [
        ("a", 1.0),
        ("b", None),
    ]


def test_request_limits_apply_before_shuffle_and_string_filters_are_pushed_down(
    spark, store
):
    label_filters = [("Item", "label", "eq", "b", None)]
    requests = [
        (1, None, "Item", None, None, None, None, False),
        (2, None, "Item", label_filters, "place", PLACE_VECTOR, 1, False),
    ]
    hits_df = answer(
        spark.createDataFrame(requests, SCHEMAS["search_requests"]),
        {ITEM: store.records("Item")},
    )
    assert re.search(
        r"Arguments: \[query_id\].*row_number\(\), 1, Partial",
        get_physical_plan(hits_df),
    )
    assert re.search(r"PushedFilters: .*EqualTo\(label,b\)", get_physical_plan(hits_df))
    assert rows(hits_df, "search_no", "record_id") == [(1, 1), (1, 2), (1, 3), (2, 2)]
