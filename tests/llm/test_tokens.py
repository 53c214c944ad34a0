import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_result_rows,
)
from vecspark.llm import tokenizer
from vecspark.llm.perfect_hash import PerfectHash
from vecspark.llm.token_counts import (
    count_tokens,
    count_tokens_fast,
    find_single_token_strings,
)
from vecspark.llm.token_shards import TokenShards, write_token_shards
from vecspark.llm.tokenizer import CachedTokenizer, load_tokenizer, tokenizer_path

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0 　▁́Σİﬁ中\U0001f331\x00'.,1a", "  ", " "]
FRAGMENTS += [
    "the",
    " the",
    "The",
    "'s",
    "<s>",
    "<0x0A>",
    "<|endoftext|>",
    "</w>",
    ");\r",
    " " * 20,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14).map(
        "".join
    ),
    max_size=8,
)


@cache
def library(name):
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    model = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: model.encode(text, add_special_tokens=False).ids


@cache
def prepared(name):
    encoder = load_tokenizer(tokenizer_path(name))
    return encoder, find_single_token_strings(encoder)


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
@settings(max_examples=300, deadline=None, derandomize=True)
@given(TEXTS)
def test_pretokenized_ids_and_counts_match_full_text_encoding(name, texts):
    (encoder, single_token_strings), text_array = prepared(name), pa.array(
        texts, pa.string()
    )
    expected = [library(name)(text) for text in texts]
    ids, offsets = encoder.encode(text_array)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert count_tokens_fast(
        encoder, single_token_strings, text_array
    ).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
def test_fast_count_skips_bpe_for_known_single_token_strings(name, monkeypatch):
    encoder = load_tokenizer(tokenizer_path(name))
    encoded_pretokens = []
    original_encode = encoder.model.encode
    monkeypatch.setattr(
        encoder.model,
        "encode",
        lambda pretokens: encoded_pretokens.extend(pretokens)
        or original_encode(pretokens),
    )
    count_tokens_fast(
        encoder, prepared(name)[1], pa.array(["the house of zqxvj and zqxvj"])
    )
    assert encoded_pretokens == [" zqxvj"]


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
@pytest.mark.parametrize("stretch", [1, 2, 7])
def test_split_points_are_independent_of_scan_chunk_size(name, stretch, monkeypatch):
    monkeypatch.setattr(tokenizer, "_CUT_BYTES", stretch)
    rng = random.Random(stretch)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(100)]
    assert encode_to_lists(prepared(name)[0], texts) == [
        library(name)(text) for text in texts
    ]


def test_plain_words_are_batched_into_lines_for_encoding(monkeypatch):
    encoder = load_tokenizer(tokenizer_path(WORDS))
    model_inputs = []
    original_encode = encoder.model.encode
    monkeypatch.setattr(
        encoder.model,
        "encode",
        lambda pretokens: model_inputs.extend(pretokens) or original_encode(pretokens),
    )
    rng = random.Random(0)
    text = "".join(
        rng.choice(" \n") + "".join(rng.choices("abcDEäß中", k=8)) for _ in range(1000)
    )
    assert (
        encode_to_lists(encoder, [text]) == [library(WORDS)(text)]
        and len(model_inputs) == 5
    )


def test_word_that_normalizes_to_multiple_words_is_encoded_separately():
    texts = [" one İİx two", " two İİx", " one"]
    assert encode_to_lists(load_tokenizer(tokenizer_path(WORDS)), texts) == [
        library(WORDS)(text) for text in texts
    ]


def test_single_token_strings_exclude_vocabulary_unreachable_by_merges():
    model = tokenizers.Tokenizer(
        tokenizers.models.BPE({"a": 0, "b": 1, "ab": 2, "ba": 3}, [("a", "b")])
    )
    encoder = CachedTokenizer("made_up.json", model.to_str().encode())
    assert {
        text.strip() for text in find_single_token_strings(encoder).to_pylist()
    } == {"a", "b", "ab"}
    assert (
        encoder.model.cut_before == b""
        and encoder.encode(pa.array(["a b"]))[0].tolist() == model.encode("a b").ids
    )


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_BYTES", 500)
    encoder = load_tokenizer(tokenizer_path(PIECES))
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert encoder.encode(pa.array([text]))[0].tolist() == library(PIECES)(text)


def test_count_tokens_handles_edge_cases_and_empty_table(spark):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS, ["n_tokens"]), tokenizer_path(PIECES)
    )
    expected = Counter(
        (doc_id, len(library(PIECES)(text or ""))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_result_rows(counts_df, "doc_id", "n_tokens") == expected
    assert count_tokens(documents(spark, []), tokenizer_path(PIECES)).collect() == []


@pytest.mark.parametrize("size", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal(size):
    keys = [
        np.array(
            random.Random(size).sample(range(-(1 << 61), 1 << 61), size), np.int64
        ),
        np.arange(size) % 3,
    ]
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * len(perfect_hash.bits) < 4 * size + 500


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="must differ"):
        PerfectHash.build([np.array([1, 2, 1])])


class TestShards:
    ROWS = [
        *EDGE_CASE_ROWS,
        *[(3 * i, generate_text(i, i)) for i in range(80)],
        *[(10, "hot")] * 60,
    ]

    @pytest.fixture(scope="class")
    @classmethod
    def shards(cls, spark, tmp_path_factory):
        output_dir = str(tmp_path_factory.mktemp("tokens") / "a folder")
        write_token_shards(
            documents(spark, cls.ROWS, ["shard", "copy"]),
            output_dir,
            tokenizer_path(WORDS),
            end_id=1,
        )
        return TokenShards.open(spark, output_dir)

    def test_round_trip_in_id_order(self, spark, shards):
        stored_rows = sorted(shards.read(spark).collect(), key=lambda row: row.start)
        expected = Counter(
            (doc_id, *library(WORDS)(text or ""), 1) for doc_id, text in self.ROWS
        )
        assert Counter((row.doc_id, *row.ids) for row in stored_rows) == expected
        assert [row.doc_id for row in stored_rows] == sorted(
            (doc_id for doc_id, _ in self.ROWS), key=lambda k: (k is None, k)
        )
        assert [row.start for row in stored_rows] == [
            0,
            *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
        ]
        payload_paths = sorted(
            Path(shards.folder.removeprefix("file:"), "payload").iterdir()
        )
        raw_tokens = np.concatenate(
            [np.fromfile(path, "<u2") for path in payload_paths]
        )
        assert len(payload_paths) > 1 and raw_tokens.tolist() == [
            token for row in stored_rows for token in row.ids
        ]
        copies_by_id = defaultdict(list)
        read_ids = shards.reader()
        for row in stored_rows:
            copies_by_id[row.doc_id].append(row.copy)
            assert read_ids(row.doc_id, row.copy).tolist() == row.ids
        assert all(
            copy_numbers == list(range(len(copy_numbers)))
            for copy_numbers in copies_by_id.values()
        )

    def test_fingerprints_reject_unknown_keys(self, spark, shards):
        read_ids = shards.reader()
        assert (
            all(read_ids(doc_id) is None for doc_id in range(1000, 1500))
            and read_ids(3, copy=1) is None
        )
        fetched_rows = shards.fetch(
            spark.range(-3, 8).toDF("doc_id"), packed=True
        ).collect()
        assert {row.doc_id: row.ids for row in fetched_rows} == {
            k: read_ids(k).astype("<u4").tobytes() for k in (0, 3, 6)
        }

    def test_raises_if_output_directory_exists(self, spark, shards):
        with pytest.raises(FileExistsError):
            write_token_shards(
                documents(spark, []), shards.folder, tokenizer_path(WORDS), end_id=1
            )

    def test_empty_table(self, spark, tmp_path):
        shards = write_token_shards(
            documents(spark, []),
            str(tmp_path / "none"),
            tokenizer_path(PIECES),
            end_id=2,
        )
        assert shards.read(spark).collect() == [] and shards.reader()(0) is None
