"""Test positional deletes and the expiry of versions that still contain the deleted records."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.samples import (
    make_clustered_vectors,
    column,
    collect_hit_lists,
    get_physical_plan,
    make_queries_df,
    make_records_df,
    rows,
)
from vecspark.operators.nearest import nearest
from vecspark.operators.space import Space
from vecspark.plans import shared
from vecspark.schema import CollectionSchema, vector_field
from vecspark.sources import expiry, files, positions, snapshots
from vecspark.sources.expiry import expire_versions
from vecspark.sources.snapshots import ExpiredVersionError
from vecspark.sources.store import Store

POINT = CollectionSchema("Point", (vector_field("vector", 4, "euclidean"),))
VECTORS = make_clustered_vectors(1000, 4)


def points(spark, record_ids, shift=0, parts=1):
    df = make_records_df(spark, VECTORS[list(record_ids)] + shift, record_ids)
    return df.repartitionById(parts, expr(f"int(record_id * {parts} div 1000)"))


def write(store, method, *args):
    change = store.change()
    change.register(POINT)
    getattr(change, method)("Point", *args)
    change.commit()


def ids(store_view):
    return column(store_view.records("Point"), "record_id")


def read_ids_by_file(folder):
    parquet_files = (folder / "collections/Point/records").rglob("*.parquet")
    return {
        file: pq.ParquetFile(file).read()["record_id"].to_pylist()
        for file in parquet_files
    }


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "my store"


@pytest.fixture
def store(spark, folder):
    """Return a store with 1,000 points in four files."""
    write(
        store := Store(spark, str(folder)),
        "upsert",
        points(spark, range(1000), parts=4),
    )
    return store


def test_search_after_deletes_does_not_shuffle_vectors_with_broadcast_disabled(
    spark, store, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(shared, "BROADCAST_BYTES", 0)
        write(store, "delete", spark.range(0, 900, 3))
        write(store, "upsert", points(spark, [3, 64, 998], shift=1))
        records = store.records("Point")
    assert not any(
        operator in get_physical_plan(records) for operator in ("Exchange", "Join")
    )
    unchanged_ids = [
        record_id
        for record_id in range(1000)
        if (record_id % 3 or record_id >= 900) and record_id not in (64, 998)
    ]
    expected_df = points(spark, unchanged_ids).union(
        points(spark, [3, 64, 998], shift=1)
    )
    queries = make_queries_df(spark, VECTORS[:9])
    assert rows(records) == rows(expected_df) == rows(store.records("Point"))
    assert collect_hit_lists(
        nearest(queries, records, Space(4), 5)
    ) == collect_hit_lists(nearest(queries, expected_df, Space(4), 5))


def test_delete_bitmaps_survive_merge_save_and_directory_copy(
    spark, store, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MERGED_AT_ONCE", 2)
    write(store, "upsert", points(spark, [1, 2]))
    write(store, "erase", spark.range(2, 990))
    write(store, "upsert", points(spark, [3]))
    write(store, "delete", spark.range(991, 999))
    store.save(str(tmp_path / "save"))
    (loaded_store := Store(spark, str(tmp_path / "loaded"))).load(
        str(tmp_path / "save")
    )
    copied_store = Store(spark, str(shutil.copytree(folder, tmp_path / "copy")))
    assert ids(store) == ids(loaded_store) == ids(copied_store) == [0, 1, 3, 990, 999]
    write(loaded_store, "erase", spark.range(1))
    loaded_store.save(str(tmp_path / "save"))
    store.load(str(tmp_path / "save"))
    assert ids(store) == [1, 3, 990, 999]


def test_expiry_rewrites_only_files_with_records_absent_from_all_retained_versions(
    spark, store, folder, tmp_path
):
    store.save(str(tmp_path / "save"))
    write(store, "erase", spark.range(10))
    write(store, "delete", spark.range(240, 260))
    files_before = read_ids_by_file(folder)
    visible_ids = [ids(store.at(version)) for version in (2, 3)]
    result = expire_versions(store, keep=2)
    files_after = read_ids_by_file(folder)
    assert len(files_before.keys() & files_after.keys()) == 3 and sorted(
        sum(files_after.values(), [])
    ) == list(range(10, 1000))
    assert [ids(store.at(version)) for version in result.kept] == visible_ids and len(
        visible_ids[1]
    ) == 970
    assert result.purged == {"Point": 10} and [freed[:3] for freed in result.freed] == [
        ("Point", 1, 250)
    ]
    with pytest.raises(ExpiredVersionError, match="Version 1 "):
        store.at(1)

    rerun_result = expire_versions(store, keep=5)
    assert (rerun_result.kept, rerun_result.freed, read_ids_by_file(folder)) == (
        result.kept,
        [],
        files_after,
    )
    write(store, "upsert", points(spark, [5, 500]))
    assert expire_versions(store, keep=1).purged == {"Point": 21}
    assert (
        sorted(sum(read_ids_by_file(folder).values(), []))
        == ids(store)
        == [5, *visible_ids[1]]
        and store.next_id("Point") == 1000
    )
    store.load(str(tmp_path / "save"))
    expire_versions(store, keep=1)
    assert len(ids(store)) == 1000 and not read_ids_by_file(folder)


@pytest.mark.parametrize(
    "module, step", [(expiry, "publish_expiry"), (files, "remove_own")]
)
def test_interrupted_expiry_preserves_data_and_can_be_retried(
    spark, store, folder, monkeypatch, module, step
):
    write(store, "erase", spark.range(100, 400))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(module, step, None)
        expire_versions(store, keep=1)
    assert len(ids(store)) == 700
    expire_versions(store, keep=1)
    assert (
        sorted(sum(read_ids_by_file(folder).values(), []))
        == ids(store)
        == [*range(100), *range(400, 1000)]
    )


def test_expiry_preserves_adopted_uncommitted_and_previous_run_files(
    spark, folder, tmp_path, monkeypatch
):
    points(spark, range(1000), parts=2).write.parquet(str(tmp_path / "table"))
    change = (store := Store(spark, str(folder))).change()
    change.adopt(POINT, str(tmp_path / "table"))
    change.upsert("Point", points(spark, [7]))
    change.commit()
    (previous_run_file,) = read_ids_by_file(folder)
    monkeypatch.setattr(files, "_own_folders", set())
    write(store, "erase", spark.range(20))
    store.change().upsert("Point", points(spark, [999]))
    assert expire_versions(store, keep=1).leftovers == [f"file:{previous_run_file}"]
    assert previous_run_file.exists() and [999] in read_ids_by_file(folder).values()
    assert pq.read_table(tmp_path / "table").num_rows == 1000 and ids(store) == list(
        range(20, 1000)
    )
    assert (
        len(
            set(
                column(
                    store.snapshot.read("collections/Point/records", located=True),
                    positions.FILE,
                )
            )
        )
        == 2
    )
