import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    build_expected_dedup_rows,
    generate_text,
    collect_result_rows,
    split_on_whitespace,
)
from vecspark.llm import set_links
from vecspark.llm.components import connected_components
from vecspark.llm.minhash import TensoredBanding, shingle_sets
from vecspark.llm.near_dedup import mark_near_duplicates
from vecspark.plans.scratch import scratch

COLUMNS = "doc_id", "component_id", "group_size", "kept"


def shingles(text):
    words = split_on_whitespace(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_dedup(rows, threshold_pct):
    sets = [shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if rows[a] == rows[b] or (
            overlap
            and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
        ):
            merged = groups[a] | groups[b]
            for i in merged:
                groups[i] = merged
    return build_expected_dedup_rows(
        [rows[i][0] for i in group] for group in set(map(frozenset, groups))
    )


def make_distinct_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def test_shared_passage_is_pruned_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.delattr(set_links, "_links_in_tiles")
    rows = [
        (
            doc_id,
            f"{generate_text('passage', 80)} {make_distinct_words(f'own{doc_id}_', 0, 20)}",
        )
        for doc_id in range(60)
    ]
    assert collect_result_rows(
        mark_near_duplicates(documents(spark, rows)), "kept"
    ) == {(True,): 60}


def test_empty_table(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(100, 112), 12)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(50, leaf) for leaf in range(40, 60)],
        (7, 7),
    ]
    with scratch(spark) as scratch_space:
        components = dict(
            connected_components(
                scratch_space, spark.createDataFrame(edges, "a long, b long")
            ).frame.collect()
        )
    assert components == dict.fromkeys(range(101, 112), 100) | dict.fromkeys(
        range(41, 60), 40
    )


def test_tensored_banding_needs_few_minhashes_and_matches_predicted_miss_rate():
    tuned = TensoredBanding.tuned(0.85, 1e-6)
    assert (
        tuned.miss_rate(0.85)
        <= 1e-6
        < TensoredBanding(tuned.halves - 1).miss_rate(0.85)
    )
    assert tuned.halves**2 < 3 * tuned.tables
    banding = TensoredBanding(halves=4)
    sizes = (104, 84)
    text_arrays = [
        pa.array([make_distinct_words(f"t{pair}_", 0, size) for pair in range(3000)])
        for size in sizes
    ]
    full_keys, subset_keys = (
        banding.half_keys(shingle_sets(texts, 5)) for texts in text_arrays
    )
    assert np.mean((full_keys == subset_keys).sum(axis=1) < 2) == pytest.approx(
        banding.miss_rate(0.8), abs=0.03
    )
