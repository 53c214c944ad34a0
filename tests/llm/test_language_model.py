import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_on_whitespace,
)
from vecspark.llm import batches, hash_arrays, ngram_counts
from vecspark.llm.count_blocks import (
    MAX_DESTINATIONS,
    next_hop_partitions,
    pack_blocks,
    hop_strides,
    unpack_blocks,
)
from vecspark.llm.language_model import LanguageModel, estimate_discounts

BEGIN, END = 0, 1

TRAINING_ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (doc_id, generate_text(doc_id, 50, 40) + " a very common line")
        for doc_id in range(60)
    ],
]
HELD_OUT_ROWS = [
    (2000 + idx, generate_text(-idx, 30, 80) + " novel words a very")
    for idx in range(1, 9)
]


class ReferenceLanguageModel:
    """In-memory reference implementation of an n-gram model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(
            word for text in texts for word in [*split_on_whitespace(text), END]
        )
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for lower_order in range(order - 1, 0, -1):
            self.counts[lower_order] = Counter(
                ngram[1:] for ngram in self.counts[lower_order + 1]
            )
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for length, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            self.discounts[length] = estimate_discounts(
                [count_of_counts[n] for n in (1, 2, 3, 4)]
            )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def grams(self, text):
        tokens = [BEGIN] * (self.order - 1) + split_on_whitespace(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        total = self.totals[ngram[:-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.freed[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def scores(self, texts):
        smoothed_total = self.words.total() + 0.1 * (len(self.words) + 1)
        for ngrams in map(self.grams, texts):
            counts = [self.words[ngram[-1]] for ngram in ngrams]
            base_score = sum(
                math.log10((count + 0.1) / smoothed_total) for count in counts
            )
            yield len(ngrams), np.count_nonzero(counts), base_score, sum(
                math.log10(self.probability(ngram)) for ngram in ngrams
            )


def assert_scores_match(scored, rows, reference_model):
    actual = [
        (row.doc_id or 0, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in scored
    ]
    expected = [
        (doc_id or 0, *scores)
        for (doc_id, _), scores in zip(
            rows, reference_model.scores(text for _, text in rows)
        )
    ]
    assert np.allclose(sorted(actual), sorted(expected), rtol=1e-9, atol=0)


def test_only_unmapped_table_lookups_are_shuffled_and_texts_are_batched(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 500)
    monkeypatch.setattr(ngram_counts, "SHARDS_PER_CHUNK", 1)
    monkeypatch.setattr(ngram_counts, "SHARDS_PER_TURN", 1)
    model = LanguageModel.train(
        documents(spark, TRAINING_ROWS), str(tmp_path / "model")
    )
    shuffled_lookups = []
    original_answered = hash_arrays._answered

    def capture_lookups(messages, step, *args):
        shuffled_lookups.append([lookup.name for lookup in step])
        return original_answered(messages, step, *args)

    monkeypatch.setattr(hash_arrays, "_answered", capture_lookups)
    monkeypatch.setattr(hash_arrays, "MAX_MAPPED_BYTES", model.bytes - 1)
    monkeypatch.setattr(hash_arrays, "TURN_BYTES", max(model.order_bytes) // 3)
    scored = model.score(documents(spark, TRAINING_ROWS + HELD_OUT_ROWS)).collect()
    assert shuffled_lookups == [[f"{np.argmax(model.order_bytes) + 1}-grams"]] * 3
    assert_scores_match(
        scored,
        TRAINING_ROWS + HELD_OUT_ROWS,
        ReferenceLanguageModel([text for _, text in TRAINING_ROWS], 3),
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_other_ngram_orders_match_reference_model(spark, tmp_path, order):
    model = LanguageModel.train(
        documents(spark, TRAINING_ROWS[-30:]), str(tmp_path / "model"), order
    )
    scored = model.score(documents(spark, HELD_OUT_ROWS)).collect()
    assert_scores_match(
        scored,
        HELD_OUT_ROWS,
        ReferenceLanguageModel([text for _, text in TRAINING_ROWS[-30:]], order),
    )


def test_reference_probabilities_sum_to_one_in_any_context():
    model = ReferenceLanguageModel([text for _, text in TRAINING_ROWS[-60:]], 3)
    for context in [
        (BEGIN, BEGIN),
        (BEGIN, "w1"),
        ("w1", "w2"),
        ("a", "very"),
        ("novel", "w1"),
        ("w1", "novel"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


def test_estimate_discounts():
    assert estimate_discounts([100, 50, 30, 20]) == pytest.approx([0, 0.5, 1.1, 5 / 3])
    assert (
        estimate_discounts([5, 0, 0, 0])
        == estimate_discounts([0, 0, 0, 0])
        == [0, 0.5, 1, 1.5]
    )


def test_empty_tables(spark, tmp_path):
    model = LanguageModel.train(documents(spark, []), str(tmp_path / "model"))
    assert model.score(documents(spark, [])).collect() == []
    assert tuple(model.score(documents(spark, [(1, "two words")])).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )


def test_count_blocks_round_trip():
    rng = np.random.default_rng(0)
    columns = [
        rng.choice(rng.integers(bound, size=9), 2000)
        for bound in (1 << 40, 300, 1 << 30)
    ]
    counts = rng.integers(1, 500, 2000)
    shards = columns[1] % 3
    expected, actual = Counter(), Counter()
    for *row, count in zip(shards, *columns, counts):
        expected[tuple(row)] += count
    for shard, block in pack_blocks(columns, counts, shards, lead=1):
        unpacked, totals = unpack_blocks([block], 3)
        actual.update({(shard, *row): total for *row, total in zip(*unpacked, totals)})
    assert actual == expected


@pytest.mark.parametrize(
    "shards, hops", [(1, 1), (4096, 1), (4097, 2), (115_000, 2), (23_000_000, 3)]
)
def test_routing_reaches_target_shard_with_bounded_fan_out(shards, hops):
    targets = np.append(
        np.random.default_rng(0).integers(shards, size=300_000), shards - 1
    )
    sender = 12_345
    assert len(hop_strides(shards)) == hops
    for hop in range(hops):
        partitions = next_hop_partitions(targets, shards, hop, sender)
        assert len(set(partitions)) <= MAX_DESTINATIONS and partitions.max() < shards
        targets = targets[partitions == partitions[-1]]
        sender = partitions[-1]
    assert set(targets) == {sender}


def test_routing_balances_load_across_intermediate_partitions():
    partitions = [
        next_hop_partitions(np.arange(10_000), 10_000, 0, sender)
        for sender in range(200)
    ]
    assert np.bincount(np.concatenate(partitions)).tolist() == [200] * 10_000
