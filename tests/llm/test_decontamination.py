import re

import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    replace_words,
    generate_text,
    collect_result_rows,
)
from vecspark.llm import decontamination
from vecspark.llm.decontamination import (
    BinningScheme,
    find_benchmark_items,
    flag_contaminated,
)

BENCHMARK_ITEMS = [
    (size, " ".join(f"item{size}x{idx}" for idx in range(size)))
    for size in (14, 29, 54, 300)
]
EDGE_CASE_ITEMS = [
    (1, "Two words"),
    (2, None),
    (3, ""),
    (None, generate_text("nameless", 20)),
    BENCHMARK_ITEMS[0],
    (15, BENCHMARK_ITEMS[0][1]),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_containment(text, items):
    """Return (containment, item id) for each benchmark item with at least 80% of its shingles in the text."""
    doc_words = re.findall(r"[^\W_]+", (text or "").lower())
    matches = []
    for item_id, item_text in set(items):
        if item_words := re.findall(r"[^\W_]+", (item_text or "").lower()):
            item_shingles, doc_shingles = (
                set(zip(*(words[n:] for n in range(min(5, len(item_words))))))
                for words in (item_words, doc_words)
            )
            matches += [
                (len(item_shingles & doc_shingles) / len(item_shingles), item_id)
            ] * (5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles))
    return sorted(matches, key=lambda pair: (-pair[0], pair[1] is None, pair[1]))


def make_contaminated_docs():
    short, medium, long, longest = (text for _, text in BENCHMARK_ITEMS)
    scattered = " gap ".join(
        " ".join(short.split()[start : start + 5]) for start in range(8)
    )
    passages = [
        short,
        short.upper().replace(" ", ",\n"),
        scattered,
        f"{medium} {long}",
        "two WORDS",
        "two more words",
    ]
    passages += [
        replace_words(medium, 10),
        replace_words(medium, 0, 10),
        replace_words(long, 9, 30),
        replace_words(short, 7),
        longest[:1500],
    ]
    texts = [
        f"{generate_text(idx, 60)} {passage} {generate_text(-idx, 9)}"
        for idx, passage in enumerate(passages)
    ]
    return list(
        enumerate(
            [
                *texts,
                f"{LONG_TEXT} {short}",
                f"{longest} {LONG_TEXT}",
                generate_text("nameless", 30),
            ]
        )
    )


@pytest.mark.parametrize(
    "items", [BENCHMARK_ITEMS, BENCHMARK_ITEMS[-1:]], ids=["short items", "long item"]
)
def test_shorter_signatures_still_find_every_pair(spark, items):
    pairs = find_benchmark_items(
        documents(spark, make_contaminated_docs()), benchmark(spark, items)
    ).collect()
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in make_contaminated_docs()
        for score, item_id in brute_force_containment(text, items)
    ]
    assert sorted(map(tuple, pairs)) == sorted(expected) and expected


def test_signatures_scale_with_size_partition(spark):
    assert (
        BinningScheme.tuned(0.8, 1e-6, 8).extra_bits
        < 0
        < BinningScheme.tuned(0.8, 1e-6, 3).extra_bits
    )
    scheme = BinningScheme(0.8, 1e-6, extra_bits=-4)
    assert scheme.hits_needed(8) < scheme.hits_needed(10) < scheme.hits_needed(12)
    hash_sets = [
        expr(f"transform(sequence(1, {size}), n -> xxhash64(n))")
        for size in (1000, 8000)
    ]
    for hashes, num_bins in zip(hash_sets, (64, 512)):
        values, signature = (
            spark.range(1).select(hashes, scheme.signature(hashes)).first()
        )
        min_by_bin = {
            value * num_bins >> 64: value for value in sorted(values, reverse=True)
        }
        assert signature == sorted(min_by_bin.values())


@pytest.fixture
def candidates(monkeypatch):
    """Capture the candidate (doc_id, item_id) pairs of each search in the test."""
    captured = []
    original_candidate_pairs = decontamination._candidate_pairs

    def capture_candidate_pairs(*args):
        pairs = original_candidate_pairs(*args)
        captured.append(
            set(map(tuple, pairs.frame.select("row.doc_id", "item.item_id").collect()))
        )
        return pairs

    monkeypatch.setattr(decontamination, "_candidate_pairs", capture_candidate_pairs)
    return captured


def test_prefix_shared_by_all_items_generates_no_candidates(spark, candidates):
    prefix = "read the question and say which of the following is true"
    items = [
        (
            item_id,
            " ".join(
                [prefix, *(f"q{item_id}x{idx}" for idx in range(2 + item_id % 30))]
            ),
        )
        for item_id in range(300)
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {items[doc_id][1] if doc_id < 40 else prefix} {generate_text(-doc_id, 5)}",
        )
        for doc_id in range(600)
    ]
    pairs = find_benchmark_items(documents(spark, rows), benchmark(spark, items))
    assert (
        {row[:2] for row in pairs.collect()}
        == candidates[0]
        == {(doc_id, doc_id) for doc_id in range(40)}
    )


def test_short_item_does_not_affect_signatures_of_other_partitions(spark, candidates):
    """Each document contains four shingles of the long item, so an unsampled signature would make all candidates."""
    words = BENCHMARK_ITEMS[-1][1].split()
    docs = documents(
        spark,
        [
            (
                doc_id,
                " ".join([generate_text(doc_id, 120), *words[doc_id : doc_id + 8]]),
            )
            for doc_id in range(200)
        ],
    )
    for items in (
        BENCHMARK_ITEMS[-1:],
        [*BENCHMARK_ITEMS[-1:], (1, "one short item just here")],
    ):
        assert find_benchmark_items(docs, benchmark(spark, items)).isEmpty()
    assert candidates[0] == candidates[1] and 0 < len(candidates[0]) < 100


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    flagged_df = flag_contaminated(
        documents(spark, make_contaminated_docs()[:2]), benchmark(spark, [])
    )
    assert collect_result_rows(flagged_df, "contaminated") == {(False,): 2}
