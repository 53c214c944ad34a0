"""Test the prefix trie against a brute-force reference implementation. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tests.llm.corpus import PASSTHROUGH_COLUMNS, LONG_TEXT
from vecspark.llm import centroids, jobs
from vecspark.llm.prefix_trie import build_prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"

EDGE_CASE_TURNS = [
    (-5, None, None, None),
    (-5, 0, "user", ""),
    (2, 7, "", ""),
    (3, 0, "ab", "c"),
    (4, 0, "a", "bc"),
    (5, 0, "user", "tied b"),
    (5, 0, "user", "tied a"),
    (5, 0, "user", "tied a"),
    (6, 1, "user", "tied a"),
    (6, 2, "user", "tied a"),
    (9, 0, "user", LONG_TEXT),
    (10, 0, "user", LONG_TEXT),
    (1 << 62, 0, "user", LONG_TEXT + " more"),
    (None, 0, "user", "nobody's"),
]


def group_by_conversation(turns):
    normalized = [
        (conv_id, turn is not None, turn, role or "", text or "")
        for conv_id, turn, role, text in turns
    ]
    conversations = defaultdict(list)
    for conv_id, *_, role, text in sorted(
        turn for turn in normalized if turn[0] is not None
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def brute_force_trie(conversations):
    ids_by_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_node[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_node if node)
    leaf_counts = Counter()
    saved_words = Counter()
    for node, conv_ids in ids_by_node.items():
        word_count = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_words[node[:depth]] += (len(conv_ids) - 1) * word_count
    rows = []
    for node, conv_ids in ids_by_node.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        counts = len(conv_ids), child_counts[node], leaf_counts[node], saved_words[node]
        parent = ids_by_node[node[:-1]][0] if node else None
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent,
                *counts,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows)


def listed(df):
    return sorted(map(tuple, df.collect()))


def make_branching_turns():
    """Build turns for a heavily branching trie in which most conversations share their first turn.

    About a third of the conversations are exact duplicates, and two long ones diverge near the end.
    """
    rng, texts = random.Random(1), {}
    for conv_id in range(100, 160):
        texts[conv_id] = [
            "hello there",
            *rng.choices(["a", "b b", "c c c"], k=rng.randrange(5)),
        ][rng.random() < 0.2 :]
    texts |= dict.fromkeys(range(985, 1015), ["hello there", "a", "the same"])
    texts |= {
        conv_id: [f"step {step}" for step in range(50)] + [f"end {conv_id}"] * 9
        for conv_id in (20, 21)
    }
    return [
        (conv_id, turn, "user", text)
        for conv_id, conv_texts in texts.items()
        for turn, text in enumerate(conv_texts)
    ]


@given(st.lists(st.integers(0, 6), min_size=1, max_size=200))
@settings(deadline=None)
def test_subtree_sums_match_brute_force_on_random_forests(parent_offsets):
    parents = np.array(
        [
            max(-1, node - offset) if offset else -1
            for node, offset in enumerate(parent_offsets)
        ]
    )
    values = np.random.default_rng(0).integers(-9, 9, (len(parents), 2))
    weights = 1 + np.arange(len(parents)) % 5
    expected = values.copy()
    for node in np.flatnonzero(parents >= 0)[::-1]:
        weights[parents[node]] += weights[node]
        expected[parents[node]] += expected[node]
    assert (centroids.local_subtree_sums(parents, weights, values) == expected).all()


def test_path_graph_needs_logarithmic_number_of_splits(monkeypatch):
    calls = []
    original_tops = centroids._tops
    size = (1 << 14) - 1
    monkeypatch.setattr(
        centroids, "_tops", lambda parents: calls.append(0) or original_tops(parents)
    )
    sums = centroids.local_subtree_sums(
        np.arange(size) - 1, np.arange(size, 0, -1), np.ones((size, 1), int)
    )
    assert sums.ravel().tolist() == list(range(size, 0, -1)) and len(calls) == 2 * 14


def test_edge_case_and_branching_conversations_match_brute_force(spark):
    turns = EDGE_CASE_TURNS + make_branching_turns()
    turns_df = spark.createDataFrame(turns, SCHEMA)
    turns_df = turns_df.withColumns(
        {
            name: lit("ignored")
            for name in [*PASSTHROUGH_COLUMNS, "depth", "length", "parent"]
        }
    )
    trie = build_prefix_trie(
        turns_df, spark.createDataFrame([(-9,), (-9,), (2,), (11,), (None,)], "id long")
    )
    assert listed(jobs.summarize_trie_nodes(trie)) == brute_force_trie(
        group_by_conversation(turns) | {-9: [], 11: []}
    )


def test_empty_table_and_empty_conversations(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert listed(jobs.summarize_trie_nodes(build_prefix_trie(empty_df))) == []
    assert listed(
        jobs.summarize_trie_nodes(build_prefix_trie(empty_df, spark.range(2)))
    ) == brute_force_trie({0: [], 1: []})


def test_report_matches_brute_force(spark, data_dir):
    turns = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/conversations.parquet").to_pylist()
    ]
    assert listed(jobs.shared_prefixes(spark, data_dir)) == brute_force_trie(
        group_by_conversation(turns)
    )
