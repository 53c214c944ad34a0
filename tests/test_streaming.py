"""Streaming recovery tests: each consumer fails after publishing a batch but before checkpointing, so the restart replays it."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import (
    ITEM,
    column,
    make_delete_calls,
    collect_hit_lists,
    make_item_inserts,
    make_queries_df,
    make_records_df,
    rows,
)
from vecspark.indexes.cells import CellIndex
from vecspark.jobs.tables import SCHEMAS
from vecspark.operators.results import SavedSearches
from vecspark.operators.space import Space
from vecspark.operators.writes import (
    REJECTED_DELETES_TABLE,
    insert_records,
    rejected_inserts_table,
)
from vecspark.sources.points import PointMirror
from vecspark.sources.snapshots import Draft, Snapshot
from vecspark.sources.store import Store
from vecspark.streaming import consumers
from vecspark.streaming.logs import read_log_stream, replay_log
from vecspark.streaming.runner import StreamConfig, for_each_batch


@pytest.fixture
def run_with_restart(spark, tmp_path, monkeypatch):
    def run(
        start_consumer, first_batch_df, second_batch_df, before_restart=lambda: None
    ):
        log_path = str(tmp_path / "log")
        config = StreamConfig(str(tmp_path / "progress"))
        original_publish = Draft.publish

        def publish_then_fail(*args):
            original_publish(*args)
            raise RuntimeError("stopped before the progress was saved")

        first_batch_df.coalesce(1).write.parquet(log_path)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            patch.setattr(Draft, "publish", publish_then_fail)
            start_consumer(
                read_log_stream(spark, log_path, first_batch_df.schema, 1), config
            ).awaitTermination()
        before_restart()
        second_batch_df.coalesce(1).write.parquet(log_path, mode="append")
        start_consumer(
            read_log_stream(spark, log_path, first_batch_df.schema, 1), config
        ).awaitTermination()

    return run


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = Store(spark, str(tmp_path / "store"))
    insert_records(
        seeded_store,
        ITEM,
        make_item_inserts(
            spark, *[(size, "old", size, [float(size), 0.0]) for size in (1, 2, 3)]
        ),
    )
    return seeded_store


def test_inserts_are_idempotent_on_replay(spark, store, run_with_restart):
    first_batch = (5, "a", 0, None), (6, "short", 0, [1.0])
    run_with_restart(
        lambda stream_df, config: consumers.consume_inserts(
            stream_df, store, ITEM, config
        ),
        make_item_inserts(spark, *first_batch),
        make_item_inserts(spark, *first_batch, (4, "late", 0, None)),
    )
    assert rows(store.records("Item").filter("item_id > 3"), "item_id", "label") == [
        (4, "a"),
        (5, "late"),
    ]
    assert column(store.side_table(rejected_inserts_table(ITEM)), "label") == ["short"]


def test_deletes_are_idempotent_on_replay(spark, store, run_with_restart):
    def assert_first_batch_visible():
        assert column(store.records("Item"), "item_id") == [2, 3]

    run_with_restart(
        lambda stream_df, config: consumers.consume_deletes(stream_df, store, config),
        make_delete_calls(
            spark, (1, "Item", 1, None, None), (2, "Item", None, None, None)
        ),
        make_delete_calls(spark, (3, None, None, "Item", 3)),
        assert_first_batch_visible,
    )
    assert column(store.records("Item"), "item_id") == [2]
    assert column(store.side_table(REJECTED_DELETES_TABLE), "delete_no") == [2]


def test_point_writes_are_idempotent_on_replay(spark, tmp_path, run_with_restart):
    def make_writes_df(*calls):
        data = [
            (write_no, None, op, "item", point_id, None, None, None)
            for write_no, op, point_id in calls
        ]
        return spark.createDataFrame(data, SCHEMAS["point_writes"])

    mirror = PointMirror(spark, str(tmp_path / "points"))
    run_with_restart(
        lambda stream_df, config: consumers.consume_point_writes(
            stream_df, mirror, config
        ),
        make_writes_df((5, "delete", "a"), (6, "upsert", "b")),
        make_writes_df((1, "upsert", "a"), (2, "upsert", "b"), (3, "upsert", "c")),
    )
    assert (
        rows(mirror.points(), "point_id", "write_no") == [("b", 6), ("c", 3)]
        and mirror.snapshot.version == 2
    )


def test_search_requests_are_idempotent_on_replay(
    spark, store, tmp_path, run_with_restart
):
    def make_requests_df(*calls):
        data = [
            (search_no, None, "Item", None, "place", [x, 0.0], limit, False)
            for search_no, x, limit in calls
        ]
        return spark.createDataFrame(data, SCHEMAS["search_requests"])

    results_path = str(tmp_path / "results")
    run_with_restart(
        lambda stream_df, config: consumers.consume_search_requests(
            stream_df, store, "Item", results_path, config
        ),
        make_requests_df((1, 0.0, 1), (2, 0.0, None)),
        make_requests_df((1, 0.0, 1), (2, 0.0, None), (3, 9.0, 2)),
    )
    snapshot = Snapshot.latest(spark, results_path)
    assert rows(snapshot.read("results")) == [
        (1, 1, 1, 1.0),
        (3, 1, 3, 6.0),
        (3, 2, 2, 7.0),
    ]
    assert rows(snapshot.read("rejected"), "search_no", "reason") == [(2, "no_limit")]


def test_saved_search_updates_are_idempotent_on_replay(
    spark, tmp_path, run_with_restart
):
    searches = SavedSearches(
        str(tmp_path / "lists"), make_queries_df(spark, [[1, 0]]), Space(2, "cosine"), 2
    )

    def assert_first_batch_visible():
        assert collect_hit_lists(searches.lists()) == {0: [5, 6]}

    run_with_restart(
        lambda stream_df, config: consumers.consume_into_saved_searches(
            stream_df, searches, config
        ),
        make_records_df(spark, [[1, 1], [0, 1]], [5, 6]),
        make_records_df(spark, [[1, 1], [2, 2], [2, 2], [-1, 0]], [5, 4, 4, 3]),
        assert_first_batch_visible,
    )
    assert collect_hit_lists(searches.lists()) == {0: [4, 5]}


def test_cell_index_updates_are_idempotent_on_replay(spark, tmp_path, run_with_restart):
    index_path = str(tmp_path / "index")
    CellIndex.over_pivots(
        make_records_df(spark, []),
        Space(1),
        index_path,
        make_records_df(spark, [[0], [10]], [7, 8]),
    )
    run_with_restart(
        lambda stream_df, config: consumers.consume_into_cell_index(
            stream_df, index_path, config
        ),
        make_records_df(spark, [[3], None], [1, 2]),
        make_records_df(spark, [[3], [1], [9]], [1, 3, 4]),
    )
    index = CellIndex.open(spark, index_path)
    assert rows(index.cell_table(), "cell", "size", "radius") == [
        (7, 2, 3.0),
        (8, 1, 1.0),
    ]
    assert column(index.records(), "record_id") == [1, 3, 4] and column(
        index.unindexed(), "record_id"
    ) == [2]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_log_emits_all_rows_across_micro_batches(spark, tmp_path, files):
    spark.range(0, 60, 1, files).write.parquet(str(tmp_path / "log"))
    stream_df = replay_log(spark, str(tmp_path / "log"), "id long", batches=3)
    batches = []
    config = StreamConfig(str(tmp_path / "progress"))
    for_each_batch(
        stream_df,
        config,
        lambda batch_df, write_id: batches.append(column(batch_df, "id")),
    ).awaitTermination()
    assert len(batches) == 3 and sorted(sum(batches, [])) == list(range(60))
