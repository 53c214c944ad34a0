import json
import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.samples import ITEM, NOTE, column, rows
from vecspark.jobs.tables import SCHEMAS
from vecspark.schema import names
from vecspark.sources import exports
from vecspark.sources.imports import (
    POINT_IDS_TABLE,
    REJECTED_POINTS_TABLE,
    ServiceCollection,
    import_points,
    migrate_points,
)
from vecspark.sources.points import PointMirror
from vecspark.sources.store import Store


@pytest.fixture
def items(spark):
    records = [
        (1, 'a"\n', 2**60 + 1, [0.1, -0.0]),
        (2, None, None, None),
        (3, "", 0, [math.nan, 1.0]),
        (4, "", 0, []),
    ]
    return spark.createDataFrame(records, ITEM.schema)


def make_dump_df(spark, *points):
    """Build a dump of the single-vector item index from (dump_no, point_id, payload) tuples."""
    data = [
        (dump_no, "item", point_id, None, [1.0, 2.0], payload)
        for dump_no, point_id, payload in points
    ]
    return spark.createDataFrame(data, SCHEMAS["service_points"])


def payload(label):
    return json.dumps({"label": label, "size": 1})


def make_writes_df(spark, *writes):
    data = [
        (write_no, None, op, "item", point_id, None, None, payload_text)
        for write_no, op, point_id, payload_text in writes
    ]
    return spark.createDataFrame(data, SCHEMAS["point_writes"])


@pytest.mark.parametrize(
    "export, single_vector, exported",
    [
        (exports.export_named_vectors, False, 2),
        (exports.export_single_vectors, True, 1),
    ],
)
def test_records_round_trip_through_export_and_import(
    spark, items, tmp_path, export, single_vector, exported
):
    result = export(items, ITEM, str(tmp_path / "export"))
    assert column(result.ids, "record_id") + column(result.rejected, "item_id") == [
        1,
        2,
        3,
        4,
    ]
    assert all(path.endswith(".json") for path in result.rows.inputFiles())
    store = Store(spark, str(tmp_path / "store"))
    dump_df = result.rows.withColumns(
        {"collection": lit(result.name), "dump_no": lit(1)}
    )
    import_points(store, ServiceCollection(ITEM, single_vector), dump_df)
    imported_df = store.records("Item").join(result.ids, "point_id")
    assert rows(imported_df, "record_id", *names(ITEM.fields)) == rows(items)[:exported]


def test_definitions_are_written_once(items, tmp_path):
    assert exports.export_single_vectors(items, ITEM, str(tmp_path)).definition == {
        "name": "item",
        "dimension": 2,
        "metric": "euclidean",
    }
    initial_definition = exports.export_objects(items, ITEM, str(tmp_path)).definition
    assert initial_definition == {
        "name": "Item",
        "properties": [
            {"name": "label", "data_type": "text"},
            {"name": "size", "data_type": "number"},
        ],
        "vectors": [{"name": "place", "size": 2, "metric": "squared_euclidean"}],
    }
    assert (
        exports.export_objects(
            items, replace(ITEM, fields=ITEM.fields[1:]), str(tmp_path)
        ).definition
        == initial_definition
    )


def test_single_vector_services_reject_collections_without_vectors(spark, tmp_path):
    with pytest.raises(ValueError, match="0 vector fields"):
        exports.export_single_vectors(
            spark.createDataFrame([], NOTE.schema), NOTE, str(tmp_path)
        )
    with pytest.raises(ValueError, match="0 vector fields"):
        ServiceCollection(NOTE, single_vector=True)
    assert list(tmp_path.iterdir()) == []


def test_migration_is_idempotent_and_validates_latest_row_per_point(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    sources = [ServiceCollection(ITEM, single_vector=True)]
    dump_df = make_dump_df(
        spark,
        (1, "x", payload("old")),
        (2, "z", payload("z")),
        (3, "y", payload("y")),
        (4, "x", "[]"),
    )
    for _ in range(2):
        migrate_points(store, sources, dump_df)
    assert rows(store.side_table(POINT_IDS_TABLE)) == [
        ("Item", "y", 2),
        ("Item", "z", 1),
    ]
    assert rows(store.records("Item")) == [
        (1, "z", 1, [1.0, 2.0]),
        (2, "y", 1, [1.0, 2.0]),
    ]
    assert rows(store.side_table(REJECTED_POINTS_TABLE), "dump_no", "reason") == [
        (4, "malformed")
    ]


@pytest.mark.parametrize("rewrite", [True, False])
def test_late_writes_do_not_override_newer_upserts_or_deletes(spark, tmp_path, rewrite):
    mirror = PointMirror(spark, str(tmp_path))
    mirror.start_from(make_dump_df(spark, (1, "kept", "dumped"), (2, "gone", "dumped")))
    on_time_writes = (
        (5, "delete", "gone", None),
        (6, "upsert", "new", "newer"),
        (7, "touch", "kept", ""),
    )
    mirror.merge(make_writes_df(spark, *on_time_writes), rewrite)
    mirror.merge(
        make_writes_df(
            spark, (3, "upsert", "gone", "late"), (4, "upsert", "new", "older")
        ),
        rewrite,
    )
    assert rows(mirror.points(), "point_id", "payload", "write_no") == [
        ("kept", "dumped", None),
        ("new", "newer", 6),
    ]
    assert column(mirror.rejected(), "write_no") == [7]


def test_first_upsert_creates_collection(spark, tmp_path):
    mirror = PointMirror(spark, str(tmp_path))
    mirror.merge(make_writes_df(spark, (1, "delete", "unknown", None)))
    assert rows(mirror.collections()) == []
    mirror.merge(make_writes_df(spark, (2, "upsert", "first", "")))
    assert rows(mirror.collections()) == [("item", 1)]


def test_failed_merge_preserves_previous_version(spark, tmp_path):
    mirror = PointMirror(spark, str(tmp_path))
    mirror.start_from(make_dump_df(spark, (1, "kept", "dumped")))
    failing_df = make_writes_df(spark, (1, "upsert", "kept", "")).withColumn(
        "payload", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        mirror.merge(failing_df)
    assert rows(mirror.points(), "payload") == [("dumped",)]
