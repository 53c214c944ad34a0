"""Test the pipeline on a synthetic corpus with injected quality issues. The offensive words are made up."""

from collections import Counter
from contextlib import nullcontext
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    split_on_whitespace,
)
from vecspark.llm.token_shards import TokenShards

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 60 + doc_id), "abc"[doc_id % 3])
    for doc_id in range(240)
]
TOXIC_ROWS = [
    (doc_id, f"{generate_text(doc_id, 90)} grolb snarvel", "a")
    for doc_id in range(300, 360)
]
DUPLICATE_ROWS = [
    (400, CLEAN_ROWS[200][1], "b"),
    (401, replace_words(CLEAN_ROWS[201][1], 50), "b"),
]
CONTAMINATED_ROWS = [(500, f"{generate_text(500, 200)} {BENCHMARK_ITEM}", "c")]
SHORT_EDGE_CASE_ROWS = [
    (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if len(text or "") < 1000
]


def write_tables(spark, base_dir, rows):
    labels = [
        (row[0], 1, int(row in TOXIC_ROWS))
        for row in rows[::2]
        if row in TOXIC_ROWS or row in CLEAN_ROWS
    ]
    documents(spark, rows, ["toxic", "kept", "size", "copies"]).write.parquet(
        f"{base_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{base_dir}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)] if rows else [], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{base_dir}/benchmark.parquet")
    return str(base_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    base_dir = write_tables(
        spark,
        tmp_path,
        CLEAN_ROWS
        + TOXIC_ROWS
        + DUPLICATE_ROWS
        + CONTAMINATED_ROWS
        + SHORT_EDGE_CASE_ROWS,
    )
    inputs = []

    def record_inputs(stage):
        return lambda session, docs_df, *args: inputs.append(
            docs_df.collect()
        ) or stage(session, docs_df, *args)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    output_rows = corpus_pipeline.run(spark, base_dir, f"{base_dir}/shards").collect()

    id_counts = [Counter(row.doc_id for row in rows) for rows in inputs]
    assert id_counts[0] - id_counts[1] == Counter(doc_id for doc_id, *_ in TOXIC_ROWS)
    assert id_counts[1] - id_counts[2] == Counter([400, 401, 904, 908, None])
    assert id_counts[2] - id_counts[3] == Counter([500])
    assert (
        set(inputs[4]) < set(inputs[3]) < set(inputs[0])
        and max(Counter(inputs[4]).values()) == 3
    )
    assert all(
        rows[0].asDict().keys() == inputs[0][0].asDict().keys() for rows in inputs
    )
    word_counts = [
        sum(
            len(split_on_whitespace(row.text))
            for row in inputs[4]
            if row.source == source
        )
        for source in "abc"
    ]
    assert [count / word_counts[2] for count in word_counts] == pytest.approx(
        [5, 2, 1], rel=0.02
    )
    assert Counter(row.doc_id for row in output_rows) == id_counts[4]
    assert sum(TokenShards.open(spark, f"{base_dir}/shards").shard_tokens) == sum(
        row.n_tokens for row in output_rows
    )


def test_stages_do_not_truncate_long_texts_and_handle_duplicate_rows_consistently(
    spark, tmp_path
):
    base_dir = write_tables(spark, tmp_path, CLEAN_ROWS + TOXIC_ROWS)
    stages = dict(corpus_pipeline.STAGES)
    duplicated_rows = [
        (doc_id, f"{LONG_TEXT} {suffix}")
        for doc_id, suffix in [
            (1, ""),
            (1, "tied"),
            (2, "grolb snarvel"),
            (3, BENCHMARK_ITEM),
        ]
    ] * 2
    docs_df = documents(spark, duplicated_rows)

    def run_stage(stage_name):
        return Counter(
            (row.doc_id, row.text)
            for row in stages[stage_name](spark, docs_df, base_dir).collect()
        )

    assert run_stage("toxicity") == Counter(
        row for row in duplicated_rows if row[0] != 2
    )
    assert run_stage("decontamination") == Counter(
        row for row in duplicated_rows if row[0] != 3
    )
    assert [doc_id for doc_id, _ in run_stage("near_dedup").elements()] == [1]
    assert run_stage("mixing") == Counter(duplicated_rows)
    output_rows = stages["token_shards"](spark, docs_df, base_dir).collect()
    assert sorted(row.copy for row in output_rows if row.doc_id == 1) == [0, 1, 2, 3]
    assert len(output_rows) == 8 and all(row.n_tokens > 30_000 for row in output_rows)


@pytest.mark.parametrize("failing", [None, 2, 4])
def test_intermediate_tables_are_deleted_after_use_or_stage_failure(
    spark, tmp_path, monkeypatch, failing
):
    base_dir = write_tables(spark, tmp_path, CLEAN_ROWS)
    input_paths = []
    existing_inputs = []

    def stub_stage(session, docs_df, *args):
        input_paths.append(Path(unquote(urlparse(docs_df.inputFiles()[0]).path)))
        existing_inputs.append(
            [i for i, path in enumerate(input_paths) if path.exists()]
        )
        if len(input_paths) - 1 == failing:
            raise OSError("made up for the test")
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, stub_stage) for name, _ in corpus_pipeline.STAGES],
    )
    with nullcontext() if failing is None else pytest.raises(OSError, match="made up"):
        corpus_pipeline.run(spark, base_dir)
    assert (
        existing_inputs == [[0], [0, 1], [0, 2], [0, 3], [0, 4]][: (failing or 4) + 1]
    )
    assert [path for path in input_paths if path.exists()] == input_paths[:1]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
