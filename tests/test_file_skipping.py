"""Test file skipping with per-file id summaries: no matching file is skipped, and few other files are read."""

import pytest
from pyspark.sql.functions import col, lit, md5

from tests.samples import (
    ITEM,
    make_clustered_vectors,
    column,
    collect_hit_lists,
    make_item_inserts,
    make_queries_df,
    make_records_df,
    rows,
)
from vecspark.indexes.codecs import ByteCodec
from vecspark.indexes.codes import CodeIndex
from vecspark.operators.mixed_writes import apply_writes
from vecspark.operators.space import Space
from vecspark.operators.writes import insert_records
from vecspark.schema import CollectionSchema, Field, vector_field
from vecspark.sources import skipping, snapshots
from vecspark.sources.ledger import IdempotencyLedger
from vecspark.sources.store import Store


@pytest.fixture
def eagerly(monkeypatch):
    monkeypatch.setattr(skipping, "UNSUMMARIZED_BYTES", 0)


def stored(path, declaration, records):
    change = (store := Store(records.sparkSession, str(path))).change()
    change.register(declaration)
    change.upsert(declaration.name, records)
    change.commit()
    return store


@pytest.mark.parametrize("ids", ["sequential", "uuid"])
def test_fetch_skips_files_without_requested_ids(spark, tmp_path, eagerly, ids):
    key = (md5(col("id").cast("string")) if ids == "uuid" else 3 * col("id")).alias(
        "key"
    )
    records = spark.range(0, 100_000, 1, 200).select(key, col("id").alias("number"))
    store = stored(
        tmp_path / "a b%20",
        CollectionSchema("Row", (Field("number", "int"),), "key", ids),
        records,
    )
    numbers = [*range(7, 20_000, 250), *range(200_000, 200_020)]
    fetched_df = store.fetch(
        "Row",
        spark.createDataFrame([(n,) for n in [*numbers, 7, None]], "id long").select(
            key
        ),
    )
    assert (
        column(fetched_df, "number") == numbers[:80]
        and 40 <= len(fetched_df.inputFiles()) <= 42
    )


def test_fetch_is_correct_after_files_are_added_merged_and_saved(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MERGED_AT_ONCE", 2)
    store = Store(spark, str(tmp_path / "store"))
    ids_df = spark.range(9).selectExpr("int(id)")
    for number in range(1, 5):
        insert_records(
            store, ITEM, make_item_inserts(spark, (number, "item", number, None))
        )
        if number == 2:
            change = store.change()
            change.summarize("Item")
            change.delete("Item", spark.range(2))
            change.commit()
    assert column(store.fetch("Item", ids_df), "item_id") == [2, 3, 4]
    store.save(str(tmp_path / "save"))
    store.load(str(tmp_path / "save"))
    assert column(store.fetch("Item", ids_df), "item_id") == [2, 3, 4]


def test_batch_skips_unrelated_ledger_files(spark, tmp_path, eagerly):
    def make_calls_df(*calls):
        schema = "call_no long, op string, held_call_no long"
        null_column_types = {
            "record_id": "long",
            "label": "string",
            "size": "long",
            "place": "array<float>",
        }
        df = spark.createDataFrame(list(calls), schema)
        return df.withColumns(
            {
                name: lit(None).cast(data_type)
                for name, data_type in null_column_types.items()
            }
        )

    store = Store(spark, str(tmp_path))
    store.register(ITEM)
    apply_writes(
        store,
        "Item",
        make_calls_df((1, "insert", None), (2, "insert", None), (9, "delete", 5)),
    )
    apply_writes(
        store,
        "Item",
        make_calls_df(
            (2, "insert", None),
            (5, "insert", None),
            (6, "insert", None),
            (7, "delete", 1),
        ),
    )
    assert column(store.records("Item", with_insert_no=True), "insert_no") == [2, 6]
    ledger = IdempotencyLedger(store.change(), "writes/Item", "call_no")
    unseen_df = ledger.unseen(make_calls_df((6, "insert", None), (8, "insert", None)))
    assert column(unseen_df, "call_no") == [8] and len(
        unseen_df.inputFiles()
    ) == 1 < len(ledger.entries().inputFiles())


def test_rescoring_reads_only_files_with_shortlisted_records(spark, tmp_path, eagerly):
    vectors = make_clustered_vectors(2000, 8)
    space = Space(8)
    input_files = []
    records = make_records_df(spark, vectors).repartitionByRange(40, "record_id")
    store = stored(
        tmp_path / "store",
        CollectionSchema("Point", (vector_field("vector", 8, "euclidean"),)),
        records,
    )
    index = CodeIndex.build(
        records.coalesce(1),
        space,
        str(tmp_path / "codes"),
        ByteCodec.train(records, space),
    )

    def fetch_records(ids_df):
        input_files.extend((fetched_df := store.fetch("Point", ids_df)).inputFiles())
        return fetched_df

    assert collect_hit_lists(
        index.search(make_queries_df(spark, vectors[:2]), 1, fetch_records, shortlist=5)
    ) == {0: [0], 1: [1]}
    assert len(input_files) <= 10
