import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, documents, generate_text
from vecspark.llm import jobs, jobs_sql, phrase_counts
from vecspark.llm.collocations import mine_collocations, rank_collocations
from vecspark.llm.phrase_counts import find_frequent_phrases
from vecspark.plans.scratch import scratch

SEEDED_PHRASES = [
    "New York",
    "new york CITY hall",
    "ä\tb \U0001f331 ￿",
    "la la la la la",
    "ad hoc",
    "a\x00 b\xa0c",
]


def make_corpus():
    rng = random.Random(3)
    rows = [(*row, "en") for row in EDGE_CASE_ROWS]
    for doc_id in range(120):
        parts = [
            (
                rng.choice(SEEDED_PHRASES)
                if rng.random() < 0.3
                else generate_text(rng.random(), 6, 40)
            )
            for _ in range(12)
        ]
        text = "".join(
            part + rng.choice([" ", "  ", *".,;:!?\n\x0b\x0c\r"]) for part in parts
        )
        rows.append(
            (doc_id, text, rng.choice(["en", "de", "und", None, "", "x y!\né"]))
        )
    return rows + [(500, "only here at all. " * 5, "fr")]


def table(spark, rows):
    return documents(spark, rows, clashing=["phrase", "bucket", "rank"]).withColumn(
        "lang", col("source")
    )


def count_all_ngrams(rows, max_words=4):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    return counts


def brute_force_collocations(counts, min_count, top_k):
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and " " in key[1]
    }
    scored = []
    for (lang, phrase), freq in candidates.items():
        superphrases = [
            text
            for text_lang, text in candidates
            if text_lang == lang and text != phrase and f" {phrase} " in f" {text} "
        ]
        words = phrase.split(" ")
        splits = [
            (counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])])
            for k in range(1, len(words))
        ]
        left, right = min(splits, key=lambda split: 2_000_000 * freq // sum(split))
        if all(100 * counts[lang, text] < 80 * freq for text in superphrases):
            scored.append(
                (
                    lang,
                    -(2_000_000 * freq // (left + right)),
                    -freq,
                    phrase,
                    left,
                    right,
                )
            )
    ranks, result = Counter(), []
    for lang, score, freq, phrase, left, right in sorted(scored):
        ranks[lang] += 1
        result.append(
            (lang, ranks[lang], phrase, -freq, left, right, counts[lang, ""], -score)
        )
    return [row for row in result if row[1] <= top_k]


@pytest.mark.parametrize(
    "share, slots, passes", [(1e-9, 1 << 20, 4), (1.0, 1 << 20, 1), (0.5, 40, None)]
)
def test_counts_are_exact_for_any_sample_fraction_and_filter_size(
    spark, monkeypatch, share, slots, passes
):
    monkeypatch.setattr(phrase_counts, "MAX_FILTER_SLOTS", slots)
    expected = sorted(
        (*key, count)
        for key, count in count_all_ngrams(make_corpus()).items()
        if count >= 5
    )
    with scratch(spark) as scratch_space:
        counts, failures = find_frequent_phrases(
            scratch_space, table(spark, make_corpus()), 5, 4, share, seed=0
        )
        assert sorted(map(tuple, counts.collect())) == expected
    assert all(failures[:-1]) and failures[-1] == 0 and passes in (None, len(failures))


def test_ranking_handles_int64_overflow_and_tied_splits(spark):
    big = 1 << 62
    counts = {
        "": 2 * big - 1,
        "a": big,
        "b": big + 7,
        "c": big + 3,
        "a b": big,
        "b c": big // 3,
        "a b c": big // 4,
    }
    counts |= {"x": big, "y": big, "z": big + 9, "x y": 50, "y z": 51, "x y z": 40}
    counts = {("en", phrase): count for phrase, count in counts.items()}
    counts_df = spark.createDataFrame(
        [(*key, freq) for key, freq in counts.items()],
        "lang string, phrase string, count long",
    )
    with scratch(spark) as scratch_space:
        ranked = sorted(
            map(
                tuple,
                rank_collocations(
                    scratch_space, counts_df.checkpoint(), 2000, 80
                ).collect(),
            )
        )
    assert ranked == brute_force_collocations(counts, 30, 2000) and "x y" not in [
        row[2] for row in ranked
    ]


def test_empty_input_and_invalid_arguments(spark):
    assert mine_collocations(table(spark, [])).isEmpty()
    assert mine_collocations(
        table(spark, [(1, None, None), (2, "", "en"), (3, " .. ", "en")]), min_count=1
    ).isEmpty()
    with pytest.raises(ValueError, match="sample share"):
        mine_collocations(table(spark, []), sample_share=0)


def test_job_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(jobs_sql.COLLOCATIONS).arrow())
    assert expected.num_rows > 100
    assert_same_rows(jobs.collocations(spark, data_dir).toArrow(), expected)
