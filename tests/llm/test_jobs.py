"""Run each job on the test tables and compare it with its reference SQL or a brute-force implementation."""

import hashlib
import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm import (
    test_language_model,
    test_licenses,
    test_repeated_spans,
    test_tokens,
)
from tests.llm.corpus import capture_plans, split_on_whitespace
from vecspark.llm import jobs, jobs_sql

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@pytest.fixture(scope="module")
def small_dir(data_dir):
    return os.path.join(os.path.dirname(data_dir), "sf0.001")


@pytest.fixture
def natively(spark, monkeypatch):
    """Return a job runner that asserts no physical plan contains a Python UDF or a Cartesian product."""

    def run(job, folder):
        plans = capture_plans(monkeypatch, type(spark.range(0)))
        result = job(spark, folder).checkpoint()
        assert plans and not [
            plan
            for plan in plans
            if re.search("EvalPython|InArrow|InPandas|Cartesian", plan)
        ]
        return result

    return run


def read_texts_by_id(folder):
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_sorted_rows(df, *columns):
    return sorted(tuple(row) for row in df.select("doc_id", *columns).collect())


@pytest.mark.parametrize(
    "name", ["exact_copies", "benchmark_contamination", "near_copies"]
)
def test_job_matches_reference_sql(spark, natively, data_dir, name):
    job = getattr(jobs, name)
    result = job(spark, data_dir) if name == "near_copies" else natively(job, data_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            result.toArrow(),
            pa.table(connection.sql(getattr(jobs_sql, name.upper())).arrow()),
        )


def test_source_mix(natively, data_dir):
    mixed_df = natively(jobs.source_mix, data_dir)
    texts = read_texts_by_id(data_dir)
    assert collect_sorted_rows(mixed_df, "size") == [
        (doc_id, len(split_on_whitespace(text))) for doc_id, text in texts.items()
    ]
    source_totals = (
        mixed_df.groupBy("source", "source_size", "target").sum("taken").collect()
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        sum(row.source_size for row in source_totals)
    )
    assert [row[-1] for row in source_totals] == pytest.approx(
        [row.target for row in source_totals], rel=0.01
    )


def test_token_counts(spark, data_dir):
    counts = {
        doc_id: len(test_tokens.library(jobs.COUNTING_TOKENIZER)(text))
        for doc_id, text in read_texts_by_id(data_dir).items()
    }
    expected = [
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 4096)
        for doc_id, text in read_texts_by_id(data_dir).items()
    ]
    assert (
        collect_sorted_rows(
            jobs.token_counts(spark, data_dir), "n_bytes", "n_tokens", "over_limit"
        )
        == expected
    )


def test_token_shards(spark, small_dir):
    expected, offset = [], 0
    for doc_id, text in read_texts_by_id(small_dir).items():
        ids = np.array([*test_tokens.library(jobs.SHARD_TOKENIZER)(text), 1], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_rows(
            jobs.token_shards(spark, small_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_language_model_scores(spark, small_dir):
    texts = read_texts_by_id(small_dir)
    scored = jobs.language_model_scores(spark, small_dir).collect()
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference_model = test_language_model.ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    test_language_model.assert_scores_match(
        scored, list(texts.items()), reference_model
    )
    assert {row.doc_id for row in scored if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scored} == {reference_model.words.total()}
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


def test_repeated_passages(spark, small_dir):
    texts = read_texts_by_id(small_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(b"".join(kept_parts)).hexdigest(),
        )
        for (doc_id, text), (spans, kept_parts) in zip(
            texts.items(), test_repeated_spans.brute_force_spans(texts.values(), 400)
        )
    ]
    result = jobs.repeated_passages(spark, small_dir)
    assert (
        collect_sorted_rows(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
    fractions = zip(
        texts, test_repeated_spans.compute_repeated_fractions(texts.values(), 50, 200)
    )
    assert collect_sorted_rows(result, "repeated", "repeated_share") == [
        (doc_id, fraction > 0, fraction) for doc_id, fraction in fractions
    ]


def test_toxicity_scores(spark, data_dir, tmp_path):
    folder = os.path.join(os.path.dirname(data_dir), "sf0.1")
    labels = pq.read_table(f"{folder}/labels.parquet")
    pq.write_table(labels.slice(800), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    predictions = dict(
        collect_sorted_rows(jobs.toxicity_scores(spark, str(tmp_path)), "toxic")
    )
    confusion_matrix = Counter(
        (row["toxic"], predictions[row["doc_id"]])
        for row in labels.slice(0, 800).to_pylist()
    )
    assert (
        confusion_matrix[1, True] > 6 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 99 * confusion_matrix[0, True]
    )


def test_license_labels(natively, data_dir):
    result = natively(jobs.license_labels, data_dir)
    expected = []
    for doc_id, text in read_texts_by_id(data_dir).items():
        normalized = f" {' '.join(test_licenses.tokenize_words(text))} "
        matches = [
            match
            for phrase in BASE_PHRASES
            for match in re.finditer(f" ({phrase})(?= )", normalized)
        ]
        word_offsets = [normalized.count(" ", 0, match.start()) for match in matches]
        labels = ",".join(sorted({BASE_PHRASES[match[1]] for match in matches}))
        first = min(word_offsets, default=None)
        last = max(word_offsets, default=None)
        expected.append(
            (doc_id, len(normalized.split()), len(matches), first, last, labels)
        )
    assert (
        collect_sorted_rows(
            result, "n_words", "n_base", "first_word", "last_word", "base_labels"
        )
        == expected
    )
    for row in result.where("n_base > 0").collect():
        assert (
            set(row.base_labels.split(",")) <= set(row.labels.split(","))
            and 0 < row.score <= 1
        )
