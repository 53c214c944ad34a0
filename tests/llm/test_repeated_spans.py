import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from vecspark.llm import anchors
from vecspark.llm.batches import to_byte_buffer
from vecspark.llm.repeated_spans import flag_repeated_passages, mark_repeated_spans
from vecspark.llm.suffix_sort import suffix_ranks

FRAGMENTS = [b"a" * 9, b"ab" * 7, b"a", b"\x00", b"\xff", b"\x80c"]
REPETITIVE_BYTES = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map(b"".join)


def brute_force_spans(texts, window_size):
    """Yield the repeated spans and the remaining non-repeated byte segments of each text."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [
            hash(data[start : start + window_size])
            for start in range(len(data) - window_size + 1)
        ]
        for data in encoded
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    for data, hashes in zip(encoded, window_hashes):
        mask = bytearray(len(data))
        for start in (
            start for start, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            mask[start : start + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield spans, [data[slice(*match.span())] for match in re.finditer(b"\0+", mask)]


def compute_repeated_fractions(texts, word_threshold, window_size):
    for text, (spans, _) in zip(texts, brute_force_spans(texts, window_size)):
        passages = [text.encode()[start:end] for start, end in spans]
        yield sum(
            len(passage)
            for passage in passages
            if len(passage.split()) > word_threshold
        ) / len((text or " ").encode())


@settings(max_examples=200, deadline=None, derandomize=True)
@given(REPETITIVE_BYTES, st.sampled_from([1, 7, 8, 16, 17, 40]), st.integers(1, 3))
def test_suffix_ranks_match_naive_sort(data, depth, bucket_count):
    starts = np.arange(max(0, len(data) - depth + 1))
    suffixes = [(start % bucket_count, data[start : start + depth]) for start in starts]
    ranks = suffix_ranks(
        np.frombuffer(data, np.uint8), starts, starts % bucket_count, depth
    )
    assert ranks.tolist() == [
        bisect_left(sorted(suffixes), suffix) for suffix in suffixes
    ]


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.lists(REPETITIVE_BYTES, max_size=5), st.sampled_from([1, 5, 12]))
def test_segments_cover_each_window_once_and_equal_windows_share_key(
    texts, anchor_bytes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "_STRIP_WINDOWS", 50)
        patch.setattr(anchors, "MAX_SEGMENT_WINDOWS", 9)
        chunks = list(
            anchors.AnchorSelector(12, anchor_bytes).segments(
                *to_byte_buffer(pa.array(texts, pa.binary()))
            )
        )
    positions, key_by_window = [], {}
    for text_idx, start, num_windows, key, is_periodic in (
        segment for chunk in chunks for segment in zip(*chunk)
    ):
        windows = [
            texts[text_idx][offset : offset + 12]
            for offset in range(start, start + num_windows)
        ]
        positions += [
            (text_idx, offset) for offset in range(start, start + num_windows)
        ]
        assert all(key_by_window.setdefault(window, key) == key for window in windows)
        assert is_periodic or len(set(windows)) == len(windows)
    assert positions == [
        (text_idx, offset)
        for text_idx, data in enumerate(texts)
        for offset in range(len(data) - 11)
    ]


def test_passages_are_flagged_by_word_count_and_contain_all_longer_repeats(spark):
    shared_passages = [
        generate_text("nine", 9),
        generate_text("eleven", 11),
        generate_text("forty", 40),
        "é" * 70,
        "ab " * 30,
    ]
    texts = [
        f"{generate_text(doc_id, 8)}{doc_id}{shared_passages[doc_id // 2]}{doc_id}{generate_text(-doc_id, 8)}"
        for doc_id in range(10)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    flagged_df = flag_repeated_passages(
        documents(spark, rows, ["repeats", "repeated", "cuts"]), 10, floor_bytes=30
    )
    marked_df = mark_repeated_spans(flagged_df, 80, within="repeats")
    actual = [
        (row.doc_id, row.repeated, row.repeated_share, tuple(row.spans))
        for row in marked_df.collect()
    ]
    doc_ids, texts = zip(*rows)
    expected = zip(
        doc_ids, compute_repeated_fractions(texts, 10, 30), brute_force_spans(texts, 80)
    )
    assert Counter(actual) == Counter(
        (doc_id, fraction > 0, fraction, spans)
        for doc_id, fraction, (spans, _) in expected
    )
    assert {
        doc_id for doc_id, repeated, *_ in actual if repeated and doc_id in range(10)
    } == {2, 3, 4, 5, 8, 9}


def test_empty_table(spark):
    assert mark_repeated_spans(documents(spark, [])).collect() == []
    assert (
        mark_repeated_spans(
            flag_repeated_passages(documents(spark, [])), within="repeats"
        ).collect()
        == []
    )
