"""Exact frequent phrase counting with Toivonen's algorithm (1996).

Mining a sample at a lowered support threshold yields *candidate* phrases. Their *negative border* consists of the
non-candidates whose prefix and suffix (one word shorter) are both candidates, including every non-candidate word. One
full pass counts both sets. Any frequent phrase not counted has a frequent subphrase in the border, called a *failure*.
Failures become candidates, and further passes count the new border phrases until a pass has no failures.

The border is never materialised, as it covers all pairs of candidate words; tasks detect its phrases while scanning.
Candidate membership is tested with bounded-size Bloom filters. A false positive only adds a candidate, so a saturated
filter increases the work per pass but never changes the result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    btrim,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    split,
    url_decode,
    url_encode,
)

from vecspark.llm.batches import (
    TokenizedTexts,
    to_byte_buffer,
    from_byte_buffer,
    hash_strings,
    limit_batch_bytes,
    splitmix64,
    lengths_to_offsets,
    run_offsets,
    iter_text_chunks,
)
from vecspark.llm.documents import text_or_empty
from vecspark.plans.bounded import hash_fraction
from vecspark.plans.groups import get_shuffle_partitions
from vecspark.plans.scratch import ScratchDir
from vecspark.plans.shared import CheckpointedFrame, union_all

_log = logging.getLogger(__name__)

# A Bloom filter has one 64-bit slot per three candidates, up to this limit (32 MB).
MAX_FILTER_SLOTS = 1 << 22

# Each task aggregates the phrase counts for about this many words of text.
_WORDS_PER_TASK = 1_000_000
_MAX_TASKS = 500_000

# Each text chunk packs its phrases into this many hash buckets, one row each, regardless of corpus size.
BUCKETS = 1 << 14

# Sample support threshold, as a fraction of the expected sample count of a phrase that occurs min_count times.
_LOWERING = 0.5

_BREAKS_AS_NEWLINES = np.frombuffer(
    bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9), np.uint8
)


class FrequentPhrases(NamedTuple):
    """Phrase ``counts`` (columns ``lang``, ``phrase``, ``count``) and the number of ``failures`` in each pass."""

    counts: DataFrame
    failures: list[int]


def find_frequent_phrases(
    space: ScratchDir,
    docs: DataFrame,
    min_count: int,
    max_words: int,
    sample_share: float,
    seed: int,
) -> FrequentPhrases:
    """Find all phrases of up to ``max_words`` words that occur at least ``min_count`` times, per language.

    The empty phrase is counted once per word, so its count is the language's total word count.
    """
    limit_batch_bytes(docs.sparkSession)
    # URL-encoding escapes spaces, newlines and the "!" marker, so the language can prefix a serialised phrase.
    lang = url_encode(coalesce(col("lang").cast("string"), lit("und")))
    columns = lang.alias("lang"), text_or_empty().alias("text")
    texts = docs.select(*columns)
    sample = docs.filter(hash_fraction(seed, "doc_id") < sample_share).select(*columns)
    # Maximum-length phrases are never extended, so they need not be mined as candidates.
    candidates = _run_counting_pass(
        space,
        sample,
        [],
        math.ceil(_LOWERING * sample_share * min_count),
        max_words - 1,
        words=0,
    )
    filters = [_broadcast_bloom_filter(candidates.frame, candidates.rows)]
    passes = [
        _run_counting_pass(
            space,
            texts,
            filters,
            min_count,
            max_words,
            candidates.metrics["words"] / sample_share,
        )
    ]
    while failures := passes[-1].metrics["failures"]:
        _log.info("Expanding %d frequent phrases of the negative border", failures)
        filters = [
            *filters,
            _broadcast_bloom_filter(passes[-1].frame.filter("in_border"), failures),
        ]
        # Later failures are among the phrases counted in this pass, so keep only the segments that contain those.
        texts = space.write(_select_candidate_segments(texts, filters, max_words))
        passes.append(
            _run_counting_pass(
                space,
                texts,
                filters,
                min_count,
                max_words,
                max_words * passes[-1].metrics["failing"],
            )
        )
    for broadcast in filters:
        broadcast.destroy()
    counts = union_all(result.frame for result in passes).select(
        url_decode("lang").alias("lang"), "phrase", "count"
    )
    return FrequentPhrases(counts, [result.metrics["failures"] for result in passes])


class _PhraseOccurrences(NamedTuple):
    """Occurrences of phrases of one length, as start positions and indices into the distinct phrases."""

    length: int
    starts: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray
    is_proposed: np.ndarray


class _SerializedPhrases(NamedTuple):
    """Distinct phrases, each serialised as its language, "!" if in the negative border, a space, and its words."""

    texts: pa.Array
    counts: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class _TextSegments:
    """A batch of texts split into segments at punctuation and line breaks, with each word's segment index."""

    texts: pa.Array
    langs: pa.DictionaryArray
    words: TokenizedTexts
    piece_of: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _TextSegments:
        data, offsets = to_byte_buffer(batch["text"])
        segments = pc.split_pattern(
            from_byte_buffer(_BREAKS_AS_NEWLINES[data], offsets), "\n"
        )
        langs = batch["lang"].dictionary_encode().take(pc.list_parent_indices(segments))
        words = TokenizedTexts.of(segments.flatten())
        return cls(
            segments.flatten(),
            langs,
            words,
            np.repeat(np.arange(len(langs)), words.per_text),
        )

    def to_count(
        self, filters: Sequence[np.ndarray], max_words: int
    ) -> Iterator[_PhraseOccurrences]:
        """Yield candidate and negative border occurrences by length, skipping those covered by ``filters[:-1]``.

        With no filters, every phrase is a candidate.
        """
        codes = self.words.codes
        word_hashes = hash_strings(self.words.distinct)
        starts = np.arange(len(codes))
        phrase_ids = self.langs.indices.to_numpy()[self.piece_of]
        hashes = hash_strings(self.langs.dictionary)
        was_counted = np.full(len(codes), len(filters) > 1)
        for length in range(1, max_words + 1):
            encoded = pa.array(
                phrase_ids.astype(np.int64) << 32 | codes[starts + length - 1]
            ).dictionary_encode()
            phrase_ids, (prefix_ids, last_words) = (
                encoded.indices.to_numpy(),
                np.divmod(encoded.dictionary, 1 << 32),
            )
            hashes = splitmix64(hashes[prefix_ids] ^ word_hashes[last_words])
            is_candidate = was_candidate = np.ones(len(hashes), bool)
            if filters and length < max_words:
                was_candidate = _matches_any_filter(filters[:-1], hashes)
                is_candidate = was_candidate | _matches_any_filter(filters[-1:], hashes)
            yield _PhraseOccurrences(
                length,
                starts[~was_counted],
                phrase_ids[~was_counted],
                hashes,
                is_candidate,
            )

            current_mask = is_candidate[phrase_ids]
            previous_mask = was_counted & was_candidate[phrase_ids]
            can_extend = (
                current_mask[:-1]
                & current_mask[1:]
                & (np.diff(starts + self.piece_of[starts]) == 1)
            )
            starts = starts[:-1][can_extend]
            phrase_ids = phrase_ids[:-1][can_extend]
            was_counted = (previous_mask[:-1] & previous_mask[1:])[can_extend]

    def lines(self, level: _PhraseOccurrences) -> _SerializedPhrases:
        counts = np.bincount(level.numbers)
        example_starts = np.zeros(len(level.hashes), np.int64)
        example_starts[level.numbers] = level.starts
        phrase_ids = np.flatnonzero(counts)
        starts = example_starts[phrase_ids]
        lang_names = self.langs.dictionary
        vocabulary = self.words.distinct.cast(pa.string())
        headers = pa.concat_arrays(
            [pc.binary_join_element_wise(lang_names, "!", ""), lang_names]
        )
        headers = headers.take(
            self.langs.indices.to_numpy()[self.piece_of[starts]]
            + len(lang_names) * level.is_proposed[phrase_ids]
        )
        words = [
            vocabulary.take(self.words.codes[starts + position])
            for position in range(level.length)
        ]
        return _SerializedPhrases(
            pc.binary_join_element_wise(headers, *words, " "),
            counts[phrase_ids],
            level.hashes[phrase_ids],
        )

    def empty_phrases(self) -> _SerializedPhrases:
        lang_names = self.langs.dictionary
        word_counts = np.bincount(
            self.langs.indices.to_numpy()[self.piece_of], minlength=len(lang_names)
        )
        return _SerializedPhrases(
            pc.binary_join_element_wise(lang_names, "", " "),
            word_counts,
            hash_strings(lang_names),
        )


def _packed(parts: Sequence[_SerializedPhrases]) -> pa.RecordBatch:
    """Pack phrases into one row per bucket, which is far cheaper to shuffle than one row per phrase."""
    texts, counts, hashes = zip(*parts)
    buckets = (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int16)
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order]).astype(np.int32)
    lines = pc.binary_join(
        pa.ListArray.from_arrays(offsets, pa.concat_arrays(texts).take(order)), "\n"
    )
    counts = pa.ListArray.from_arrays(
        offsets, np.concatenate(counts)[order].astype(np.int32)
    )
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]], "lines": lines, "counts": counts}
    )


def _run_counting_pass(
    space: ScratchDir,
    texts: DataFrame,
    filters: Sequence[Broadcast],
    min_count: int,
    max_words: int,
    words: float,
) -> CheckpointedFrame:
    """Count phrases in one pass over about ``words`` words, pre-aggregating per chunk to avoid skew from hot phrases."""
    num_partitions = max(
        get_shuffle_partitions(space.spark),
        min(_MAX_TASKS, math.ceil(words / _WORDS_PER_TASK)),
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in map(_TextSegments.of, iter_text_chunks(batches)):
            parts = list(
                map(
                    segments.lines,
                    segments.to_count(
                        [broadcast.value for broadcast in filters], max_words
                    ),
                )
            )
            yield _packed(
                parts if len(filters) > 1 else [*parts, segments.empty_phrases()]
            )

    def unpack_buckets(rows: DataFrame) -> DataFrame:
        lines = rows.select(
            "*", posexplode(split("lines", "\n")).alias("place", "line")
        )
        return lines.selectExpr("bucket", "line", "counts[place] AS count")

    packed = texts.mapInArrow(
        count_batches, "bucket short, lines string, counts array<int>"
    )
    total = F.sum("count")
    if num_partitions <= BUCKETS:
        totals = (
            unpack_buckets(packed.repartition(num_partitions, "bucket"))
            .groupBy("bucket", "line")
            .agg(total.alias("count"))
        )
    else:
        totals = (
            unpack_buckets(packed)
            .repartition(num_partitions, "line")
            .groupBy("line")
            .agg(total.alias("count"))
        )
    header, phrase = (split("line", " ", 2)[index] for index in range(2))
    parsed = (
        btrim(header, lit("!")).alias("lang"),
        header.endswith("!").alias("in_border"),
        phrase.alias("phrase"),
    )
    return space.table(
        totals.filter(col("count") >= min_count).select(*parsed, "count"),
        words=expr("coalesce(sum(if(phrase = '', count, 0)), 0)"),
        failures=count_if("in_border"),
        failing=expr("sum(if(in_border, count, 0))"),
    )


def _select_candidate_segments(
    texts: DataFrame, filters: Sequence[Broadcast], max_words: int
) -> DataFrame:
    def filter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in map(_TextSegments.of, iter_text_chunks(batches)):
            is_needed = np.zeros(len(segments.texts), bool)
            for level in segments.to_count(
                [broadcast.value for broadcast in filters], max_words
            ):
                is_needed[segments.piece_of[level.starts]] = True
            columns = [
                column.filter(is_needed).cast(pa.string())
                for column in (segments.langs, segments.texts)
            ]
            yield pa.record_batch(columns, ["lang", "text"])

    return texts.mapInArrow(filter_segments, "lang string, text string")


def _broadcast_bloom_filter(phrases: DataFrame, count: int) -> Broadcast:
    size = min(MAX_FILTER_SLOTS, count // 3 + 1)

    def compute_slot_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = TokenizedTexts.of(batch["phrase"])
            hashes = hash_strings(batch["lang"])
            word_hashes = hash_strings(words.distinct)[words.codes]
            starts = lengths_to_offsets(words.per_text)[:-1]
            for position in range(words.per_text.max(initial=0)):
                has_word = words.per_text > position
                hashes[has_word] = splitmix64(
                    hashes[has_word] ^ word_hashes[starts[has_word] + position]
                )
            slots, masks = _bloom_slots_and_masks(hashes, size)
            yield pa.record_batch({"slot": slots, "bits": masks.view(np.int64)})

    slot_masks = (
        phrases.mapInArrow(compute_slot_masks, "slot long, bits long")
        .groupBy("slot")
        .agg(bit_or("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[slot_masks.column(0).to_numpy()] = slot_masks.column(1).to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bloom_filter.view(np.uint64))


def _bloom_slots_and_masks(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's Bloom filter slot and a mask with up to four bits set."""
    bits = [
        np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        for shift in (0, 6, 12, 18)
    ]
    return ((hashes >> np.uint64(24)) % np.uint64(size)).view(np.int64), bits[0] | bits[
        1
    ] | bits[2] | bits[3]


def _matches_any_filter(
    filters: Sequence[np.ndarray], hashes: np.ndarray
) -> np.ndarray:
    matches = np.zeros(len(hashes), bool)
    for bloom_filter in filters:
        slots, masks = _bloom_slots_and_masks(hashes, len(bloom_filter))
        matches |= bloom_filter[slots] & masks == masks
    return matches
