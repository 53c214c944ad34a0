"""Tests for incremental reruns and for recovery after a job is interrupted."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import ITEM, rows
from vecspark.jobs.tables import PRODUCT, SCHEMAS
from vecspark.sources.objects import REJECTED_OBJECTS_TABLE, import_objects
from vecspark.sources.replication import Replica
from vecspark.sources.snapshots import Draft
from vecspark.sources.store import Store
from vecspark.streaming.logs import read_log_stream
from vecspark.streaming.runner import StreamConfig
from vecspark.streaming.serving import LiveSearchService


def write_items(store, vectors_by_id, deleted=()):
    change = store.change()
    change.register(ITEM)
    items = [(item_id, "item", 1, vector) for item_id, vector in vectors_by_id.items()]
    change.upsert("Item", store.spark.createDataFrame(items, ITEM.schema))
    if deleted:
        change.delete(
            "Item",
            store.spark.createDataFrame([(item_id,) for item_id in deleted], "id long"),
        )
    change.commit()


def test_latest_object_version_supersedes_earlier_record_or_rejection(spark, tmp_path):
    def make_objects_df(*entries):
        name = ("name", "text", "thing", None)
        price = ("price", "number", None, 1.0)
        properties = {
            "good": [name, price],
            "dear": [name, (*price[:3], 9.0)],
            "short": [name],
        }
        properties["mistyped"] = [name, ("price", *name[1:])]
        data = [
            (seq_no, "Product", object_id, properties[variant], None)
            for seq_no, object_id, variant in entries
        ]
        return spark.createDataFrame(data, SCHEMAS["typed_objects"])

    initial = [
        (1, "a", "good"),
        (2, "b", "short"),
        (3, "c", "short"),
        (4, "d", "good"),
        (5, "e", "short"),
    ]
    updates = [
        (6, "a", "short"),
        (7, "b", "good"),
        (8, "c", "mistyped"),
        (9, "d", "dear"),
    ]
    store = Store(spark, str(tmp_path))
    for entries in (initial, initial + updates, [(0, "a", "good"), (-1, "b", "short")]):
        import_objects(store, [PRODUCT], make_objects_df(*entries))
    assert rows(store.records("Product"), "object_id", "price") == [
        ("b", 1.0),
        ("d", 9.0),
    ]
    rejections = [("a", "wrong_fields"), ("c", "wrong_type"), ("e", "wrong_fields")]
    assert (
        rows(store.side_table(REJECTED_OBJECTS_TABLE), "object_id", "reason")
        == rejections
    )
    assert store.snapshot.version == 2


def test_replica_exports_net_changes_with_stable_point_ids(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path / "store"))
    origin = [0.0, 0.0]
    nan_vector = [float("nan"), 0.0]
    replica = Replica(store, "Item", str(tmp_path / "service"))
    write_items(store, dict.fromkeys(range(1, 21), origin) | {4: nan_vector})
    assert (replica.export_changes(), replica.export_changes()) == (1, None)
    write_items(
        store,
        {1: [1.0, 1.0], 2: nan_vector, 4: origin, 30: origin, 31: origin},
        deleted=[3, 30],
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Draft, "publish", None)
        replica.export_changes()
    assert replica.calls().count() == 19 and replica.export_changes() == 2
    write_items(store, {31: origin}, deleted=range(5, 21))
    assert (
        store.removed_since("Item", store.revision("Item").number - 1) is None
        and replica.export_changes() == 3
    )

    second_run = [
        (2, 1, "upsert"),
        (2, 2, "delete"),
        (2, 3, "delete"),
        (2, 4, "upsert"),
        (2, 31, "upsert"),
    ]
    third_run = [
        *((3, item_id, "delete") for item_id in range(5, 21)),
        (3, 31, "upsert"),
    ]
    assert (
        rows(replica.calls().filter("run > 1"), "run", "item_id", "action")
        == second_run + third_run
    )
    id_pairs = set(rows(replica.calls(), "item_id", "point_id"))
    assert (
        len(id_pairs)
        == len(dict(id_pairs))
        == len({point_id for _, point_id in id_pairs})
        == 21
    )
    assert rows(replica.rejected(), "item_id") == [(2,), (4,)]


def test_live_searches_wait_for_earlier_writes_and_recover_after_failure(
    spark, tmp_path, monkeypatch
):
    schemas = {
        "writes": "call_no long, sent_at timestamp, op string, record_id long, held_call_no long, label string, "
        "size long, place array<float>",
        "requests": SCHEMAS["search_requests"],
    }
    days = {day: datetime(2024, 3, day) for day in range(1, 10)}

    def append_to_log(log, *calls):
        spark.createDataFrame(list(calls), schemas[log]).coalesce(1).write.parquet(
            str(tmp_path / log), mode="append"
        )

    def make_request(search_no, sent_day, max_rows=5):
        return (
            search_no,
            days[sent_day],
            "Item",
            None,
            "place",
            [0.0, 0.0],
            max_rows,
            False,
        )

    def run_service():
        streams = [
            read_log_stream(spark, str(tmp_path / log), schema, 1)
            for log, schema in schemas.items()
        ]
        service.start(
            *streams, StreamConfig(str(tmp_path / "progress"))
        ).awaitTermination()

    service = LiveSearchService(
        Store(spark, str(tmp_path / "store")), "Item", str(tmp_path / "answers")
    )
    write_items(service.store, {1: [3.0, 0.0], 2: [4.0, 0.0]})
    append_to_log("writes", (10, days[2], "insert", None, None, "new", 1, [1.0, 0.0]))
    append_to_log(
        "requests",
        make_request(1, sent_day=1),
        make_request(2, sent_day=4),
        make_request(3, sent_day=9),
        make_request(4, sent_day=1, max_rows=0),
    )
    run_service()
    assert rows(service.answers(), "search_no", "as_of", "record_id") == [
        (1, days[2], record_id) for record_id in (1, 2, 3)
    ]

    append_to_log(
        "writes",
        (11, days[5], "delete", None, 10, None, None, None),
        (12, days[5], "insert", *[None] * 4, [2.0, 0.0]),
    )
    append_to_log("requests", make_request(1, sent_day=1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveSearchService, "_answer", None)
        run_service()
    run_service()
    service.finish()
    deferred_hits = [
        (search_no, days[as_of], record_id)
        for search_no, as_of in ((2, 5), (3, 9))
        for record_id in (1, 2, 4)
    ]
    assert (
        rows(service.answers(), "search_no", "as_of", "record_id")
        == [(1, days[2], record_id) for record_id in (1, 2, 3)] + deferred_hits
    )
    assert rows(service.rejected(), "search_no", "reason") == [(4, "bad_limit")]
