"""Wrappers that apply pretrained tokenizers to pre-tokens rather than to whole texts.

A pre-token is a substring whose encoding does not depend on context, so a text's token ids are the concatenated ids
of its pre-tokens. Safe split points are derived from the tokenizer file. If no split is provably safe, each text is
treated as a single pre-token, which is slower but produces the same ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from vecspark.llm.batches import (
    BATCH_BYTES,
    to_byte_buffer,
    from_byte_buffer,
    limit_batch_bytes,
    lengths_to_offsets,
    release_unused_memory,
    iter_text_slices,
)

# Per-worker limits: the bytes of text encoded at a time, and the size of the pre-token cache.
ENCODE_BYTES = BATCH_BYTES * 5 // 4
CACHE_BYTES = 64 << 20

_LIBRARY_CALL_BYTES = 64 << 10

# Scan for split points in chunks of this many bytes, so that the working arrays stay in the CPU cache.
_CUT_BYTES = 64 << 10

# The library's per-text overhead exceeds the cost of encoding a word, so plain words are batched this many to a line.
_WORDS_PER_LINE = 200
_PLAIN_WORD = r"^[ \t\n\r]\pL+$"

# The meta symbol that SentencePiece uses for a space.
_SPACE_MARK = "\u2581"

# Patterns for which a pipeline step never merges whitespace or sentence punctuation with the preceding letter.
_LOCAL_PATTERNS = {
    "Replace": r"\s+",
    "Split": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SentencePieceModel:
    """A SentencePiece model. A pre-token is a run of spaces plus the text up to the next space."""

    cut_after_letter = b""
    ends_word = None

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self._model.get_piece_size()
        self._pieces = self._model.id_to_piece(list(range(self.size)))
        probe = " a  \ufb01\tA\u0301\n"
        only_escapes_spaces = self._model.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        has_multiword_pieces = any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in self._pieces
        )
        self.cut_before = (
            b" " if only_escapes_spaces and not has_multiword_pieces else b""
        )
        # SentencePiece prepends a space to each text. Adding it gives the first pre-token the same form as the rest.
        self.prefix = self.cut_before.decode()

    def vocabulary_strings(self) -> list[str]:
        return [
            piece.replace(_SPACE_MARK, " ")
            for piece in self._pieces
            if piece.startswith(_SPACE_MARK)
        ]

    def encode(self, pretokens: list[str]) -> list[list[int]]:
        encoded = self._model.encode(
            [text[len(self.prefix) :] for text in pretokens], num_threads=1
        )
        if not self.prefix:
            return encoded
        space_ids = self._model.encode("a ")[len(self._model.encode("a")) :]
        return [ids or space_ids for ids in encoded]


class HuggingFaceModel:
    """A Hugging Face tokenizers model. A pre-token starts at a run of whitespace, or at punctuation after a word."""

    prefix = ""

    def __init__(self, content: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Parse and discard the JSON before loading the model to avoid holding two copies of the vocabulary in memory.
        self.cut_before = b" \t\n\r" if self._splits_words(json.loads(content)) else b""
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self.size = self._model.get_vocab_size()
        self._suffix = getattr(self._model.model, "end_of_word_suffix", None) or ""
        self.ends_word = self._word_ends()
        added_token_bytes = "".join(
            token.content for token in self._model.get_added_tokens_decoder().values()
        ).encode()
        self.cut_after_letter = bytes(
            punct
            for punct in b".,;:!?"
            if self.cut_before and punct not in added_token_bytes
        )

    @staticmethod
    def _splits_words(settings: dict) -> bool:
        def get_steps(stage: dict | None) -> list[dict]:
            return (
                []
                if stage is None
                else stage.get("normalizers", stage.get("pretokenizers", [stage]))
            )

        def is_split_safe(step: dict) -> bool:
            if step["type"] in ("Replace", "Split"):
                is_known_pattern = (
                    step["pattern"].get("Regex") == _LOCAL_PATTERNS[step["type"]]
                )
                preserves_boundaries = step.get("behavior", "Removed") in (
                    "Removed",
                    "Isolated",
                )
                return (
                    is_known_pattern
                    and preserves_boundaries
                    and step.get("content", " ") == " "
                )
            return step["type"] in ("NFC", "Lowercase", "ByteLevel") and not step.get(
                "add_prefix_space"
            )

        pipeline = get_steps(settings["normalizer"]) + get_steps(
            settings["pre_tokenizer"]
        )
        has_split_step = any(
            step["type"] == "Split" or step.get("use_regex") for step in pipeline
        )
        added_tokens = settings["added_tokens"]
        added_tokens_safe = all(
            not (t["lstrip"] or t["rstrip"]) and t["content"].split() == [t["content"]]
            for t in added_tokens
        )
        return (
            has_split_step
            and added_tokens_safe
            and all(map(is_split_safe, pipeline))
            and not settings["model"].get("dropout")
        )

    def _word_ends(self) -> np.ndarray | None:
        """Return a mask of end-of-word token ids, or None unless every word is guaranteed to end in one."""
        if not (self.cut_before and self._suffix):
            return None
        vocabulary = self._model.get_vocab()
        alphabet = set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        pretokenized = "".join(
            word for word, _ in self._model.pre_tokenizer.pre_tokenize_str("\u4e2d")
        )
        if not alphabet & set(pretokenized) or any(
            byte + self._suffix not in vocabulary for byte in alphabet
        ):
            return None
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(self._suffix)
            ]
        ] = True
        return is_word_end

    def vocabulary_strings(self) -> list[str]:
        decoder = tokenizers.decoders.ByteLevel()
        decoded = [
            decoder.decode([token.removesuffix(self._suffix)])
            for token in self._model.get_vocab()
        ]
        return [prefix + text for text in decoded for prefix in ("", " ")]

    def encode(self, pretokens: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                pretokens, add_special_tokens=False
            )
        ]


class CachedTokenizer:
    """A tokenizer that splits texts into pre-tokens and caches their ids, encoding each only once unless evicted."""

    def __init__(self, file_name: str, content: bytes) -> None:
        model_classes = {".model": SentencePieceModel, ".json": HuggingFaceModel}
        if Path(file_name).suffix not in model_classes:
            raise ValueError(f"Expected a .model or .json tokenizer, got {file_name}")
        self.model = model_classes[Path(file_name).suffix](content)
        release_unused_memory()
        self.id_type = np.dtype("<u2" if self.model.size <= 1 << 16 else "<u4")
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))
        self._is_cut = np.isin(
            np.arange(256), list(self.model.cut_before + self.model.cut_after_letter)
        )
        # Lookup table for two adjacent bytes: whether the second is punctuation that does not follow a letter.
        self._lacks_letter = np.zeros((256, 256), bool)
        for punct in self.model.cut_after_letter:
            self._lacks_letter[:, punct] = [
                not bytes([prev_byte]).isalpha() for prev_byte in range(256)
            ]
        # Lookup table for the last two bytes of a text: whether it may end in whitespace.
        self._ends_blank = np.zeros((256, 256), bool)
        for whitespace in [
            _SPACE_MARK,
            "\u180e",
            *filter(str.isspace, map(chr, range(0x3001))),
        ]:
            self._ends_blank[(slice(None), *whitespace.encode())[-2:]] = True

    def pretokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pre-tokens of all texts, and the per-text offsets into them."""
        if self.model.prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, self.model.prefix)
            texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        data, offsets = to_byte_buffer(texts)
        starts_by_chunk = [
            self._starts(data, offsets, chunk_start)
            for chunk_start in range(0, len(data), _CUT_BYTES)
        ]
        starts = np.concatenate([*starts_by_chunk, np.array([len(data)], np.int32)])
        return from_byte_buffer(
            data, starts, pa.string()
        ).dictionary_encode(), starts.searchsorted(offsets.astype(np.int32))

    def merge(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token, encoding only cache misses. ``pretokens`` must be distinct."""
        while self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES and len(
            self._known
        ):
            # Evict the newest entries, since frequent pre-tokens tend to be cached early.
            num_retained = len(self._known) * 3 // 4
            self._known, self._known_ids = (
                self._known[:num_retained],
                self._known_ids[:num_retained],
            )
        cache_indices = np.full(len(pretokens), -1)
        input_indices = pc.index_in(self._known, pretokens).fill_null(-1).to_numpy()
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = self._are_plain_words(pretokens.take(misses))
        words = pretokens.take(misses[is_word])
        non_words = pretokens.take(misses[~is_word])
        cache_indices[np.concatenate([misses[is_word], misses[~is_word]])] = len(
            self._known
        ) + np.arange(len(misses))
        encoded = [
            self._encoded_in_lines(words[chunk])
            for chunk in iter_text_slices(words, _LIBRARY_CALL_BYTES)
        ]
        encoded += [
            self._encoded(non_words[chunk])
            for chunk in iter_text_slices(non_words, _LIBRARY_CALL_BYTES)
        ]
        self._known = pa.concat_arrays([self._known, words, non_words])
        self._known_ids = pa.concat_arrays([self._known_ids, *encoded])
        return self._known_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets into them."""
        pretokens, text_offsets = self.pretokens(texts)
        ids = self.merge(pretokens.dictionary).take(pretokens.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )

    def _starts(
        self, data: np.ndarray, offsets: np.ndarray, chunk_start: int
    ) -> np.ndarray:
        """Return the pre-token start offsets in one chunk of ``data``: every safe split point and text start."""
        is_start = self._is_cut.take(data[chunk_start : chunk_start + _CUT_BYTES])
        splits = np.flatnonzero(is_start) + chunk_start
        prev_bytes = data[splits - 1]
        is_unsafe = (
            self._ends_blank[data.take(splits - 2, mode="clip"), prev_bytes]
            | self._lacks_letter[prev_bytes, data[splits]]
        )
        is_start[splits[is_unsafe] - chunk_start] = False
        is_start[
            offsets[
                slice(*offsets.searchsorted([chunk_start, chunk_start + len(is_start)]))
            ]
            - chunk_start
        ] = True
        return (np.flatnonzero(is_start) + chunk_start).astype(np.int32)

    def _are_plain_words(self, pretokens: pa.Array) -> np.ndarray:
        if self.model.ends_word is None:
            return np.zeros(len(pretokens), bool)
        return pc.match_substring_regex(pretokens, _PLAIN_WORD).to_numpy(False)

    def _encoded_in_lines(self, words: pa.Array) -> pa.ListArray:
        """Encode words batched into lines, then split the ids at end-of-word tokens.

        Every word has at least one such token, so matching counts prove that the split is correct.
        """
        data, offsets = to_byte_buffer(words)
        lines = from_byte_buffer(
            data, np.append(offsets[:-1:_WORDS_PER_LINE], len(data))
        )
        ids = self._encoded(lines).flatten()
        word_ends = np.flatnonzero(self.model.ends_word[ids.to_numpy()])
        if len(word_ends) != len(words):
            return self._encoded(words)
        return pa.ListArray.from_arrays(
            np.append(0, word_ends + 1).astype(np.int32), ids
        )

    def _encoded(self, pretokens: pa.Array) -> pa.ListArray:
        id_lists = self.model.encode(
            [
                raw.decode(errors="replace")
                for raw in pretokens.cast(pa.binary()).to_numpy(False)
            ]
        )
        offsets = lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(id_lists), self.id_type)
        )


def load_tokenizer(path: str) -> CachedTokenizer:
    return CachedTokenizer(path, Path(path).read_bytes())


def broadcast_tokenizer(
    spark: SparkSession, path: str
) -> Callable[[], CachedTokenizer]:
    """Broadcast a tokenizer file and return a getter that reuses one tokenizer, and its cache, per worker."""
    limit_batch_bytes(spark)
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_tokenizer() -> CachedTokenizer:
        state = broadcast.value
        if "encoder" not in state:
            state["encoder"] = CachedTokenizer(path, state["content"])
        return state["encoder"]

    return get_tokenizer
