import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    build_expected_dedup_rows,
    collect_result_rows,
)
from vecspark.llm import exact_dedup
from vecspark.llm.exact_dedup import mark_exact_duplicates
from vecspark.plans import groups

COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return build_expected_dedup_rows(ids_by_text.values())


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, LONG_TEXT.replace(" ", "\n ")),
        (2, LONG_TEXT[:-1] + "?"),
        (3, " "),
        (4, "One "),
    ]
    marked_df = mark_exact_duplicates(
        documents(spark, rows, ["KEPT", "keep_id"]), block_bytes=1 << 15
    )
    assert collect_result_rows(marked_df, *COLUMNS) == brute_force_dedup(rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_xxhash64 = xxhash64
    monkeypatch.setattr(groups, "MIN_SPLIT_ROWS", 3)
    monkeypatch.setattr(
        exact_dedup.F, "xxhash64", lambda *columns: original_xxhash64(*columns) % 2
    )
    rows = [(doc_id, f"text {doc_id % 13}") for doc_id in range(40)]
    assert collect_result_rows(
        mark_exact_duplicates(documents(spark, rows), block_bytes=4), *COLUMNS
    ) == brute_force_dedup(rows)


def test_empty_table_and_invalid_block_size(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one byte"):
        mark_exact_duplicates(documents(spark, []), block_bytes=0)
