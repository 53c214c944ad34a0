import hashlib
import random
import sys
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_result_rows
from tests.samples import get_physical_plan
from vecspark.llm import byte_bpe, jobs
from vecspark.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    EncodingMonoid,
    decode_ids,
    encode_texts,
    newer_characters,
    read_ranks,
)
from vecspark.llm.tokenizer import tokenizer_path

VOCABULARIES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@cache
def library(name):
    ranks = read_ranks(tokenizer_path(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def ours(name):
    return BytePairCodec(
        read_ranks(tokenizer_path(name)), unassigned=newer_characters()
    )


def reference_bpe_encode(ranks, data):
    parts = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], idx)
        for idx, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, idx = min(pairs)
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return tuple(ranks[part] for part in parts)


byte_strings = st.text("abc", max_size=40).map(str.encode)
merge_lists = st.lists(
    st.text("abc", min_size=2, max_size=4).map(str.encode),
    unique=True,
    min_size=5,
    max_size=40,
)


@given(merge_lists, byte_strings, byte_strings, byte_strings)
@settings(max_examples=300, deadline=None)
def test_join_is_associative_and_matches_reference_bpe_for_any_ranks(
    merges, first, second, third
):
    ranks = SINGLE_BYTES | {token: 256 + idx for idx, token in enumerate(merges)}
    monoid = EncodingMonoid(ranks)
    a, b, c = map(monoid.reduce, (first, second, third))
    expected = reference_bpe_encode(ranks, first + second + third)
    assert (
        monoid.join(monoid.join(a, b), c)
        == monoid.join(a, monoid.join(b, c))
        == expected
    )


def test_appending_one_byte_can_change_every_token():
    data = bytes(range(101))
    ranks = SINGLE_BYTES | {
        data[start : start + 2]: 1000 - start for start in range(100)
    }
    monoid = EncodingMonoid(ranks)
    before = monoid.reduce(data[:-1])
    after = monoid.join(before, monoid.reduce(data[-1:]))
    assert after == reference_bpe_encode(ranks, data) and not set(before) & set(after)


@pytest.mark.parametrize("name", VOCABULARIES)
@given(
    st.lists(st.text() | st.text("ab 's\n\t\x1c\x85\xa0é1.", max_size=60), max_size=5)
)
@settings(deadline=None)
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    ids = ours(name).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library(name).encode_ordinary(text) for text in texts]
    assert ours(name).decode(ids).to_pylist() == [text.encode() for text in texts]


def test_long_pretokens_and_characters_across_unicode_versions_match_tiktoken(
    monkeypatch,
):
    monkeypatch.setattr(byte_bpe, "MEMO_ENTRIES", 5000)
    rng, name = random.Random(0), VOCABULARIES[0]
    characters = [
        chr(codepoint)
        for codepoint in range(0, sys.maxunicode, 61)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [
        "a" * 50_001,
        " " * 9_999 + "x",
        "=-" * 7_000,
        "".join(rng.choices("etaoin", k=30_000)),
    ]
    texts += ["'s".join(characters), "'s".join(newer_characters()[::7])]
    assert ours(name).encode(pa.array(texts)).to_pylist() == [
        library(name).encode_ordinary(text) for text in texts
    ]


def test_in_vocabulary_pretoken_needs_no_merges():
    codec = BytePairCodec(SINGLE_BYTES | {b"abc": 256}, r"(\w)+|\W")
    assert codec.encode(pa.array(["abc abcd"])).to_pylist() == [
        [256, 32, 97, 98, 99, 100]
    ]
    with pytest.raises(ValueError, match="every byte"):
        EncodingMonoid({b"a": 0})


def test_edge_case_rows(spark):
    ranks_path = tokenizer_path(VOCABULARIES[0])
    encode = library(VOCABULARIES[0]).encode_ordinary
    docs = documents(spark, EDGE_CASE_ROWS, clashing=["ids", "decoded"])
    result = decode_ids(encode_texts(docs, ranks_path), ranks_path)
    string_df = result.withColumns(
        {"ids": col("ids").cast("string"), "decoded": col("decoded").cast("string")}
    )
    expected = [
        (doc_id, str(encode(text or "")), text or "") for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(
        collect_result_rows(string_df, "doc_id", "ids", "decoded").elements(), key=str
    ) == sorted(expected, key=str)
    assert decode_ids(encode_texts(docs.limit(0), ranks_path), ranks_path).isEmpty()
    invalid_utf8_df = spark.sql("SELECT string(X'61FF') AS text")
    assert encode_texts(invalid_utf8_df, ranks_path).first().ids == encode("a�")


def test_invalid_id_lists_decode_to_null(spark):
    id_lists = [[64, 65], [], None, [64, None], [50_256], [-1], [1 << 40], [66]]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<long>"
    ).coalesce(1)
    decoded = [
        row.decoded
        for row in decode_ids(encoded_df, tokenizer_path(VOCABULARIES[0])).collect()
    ]
    assert decoded == [b"ab", b"", None, None, None, None, None, b"c"]


def test_job_matches_tiktoken_and_encodes_once_without_shuffle(spark, data_dir):
    expected = []
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = library(jobs.BYTE_PAIR_RANKS).encode_ordinary(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    result = jobs.byte_pair_round_trip(spark, data_dir)
    assert get_physical_plan(result).count(
        "Arguments: [encode("
    ) == 1 and "Exchange" not in get_physical_plan(result)
    assert sorted(map(tuple, result.collect())) == sorted(expected)
