import math
import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_result_rows,
    split_on_whitespace,
)
from vecspark.llm.jobs import source_mix
from vecspark.llm.mixing import mix_sources, explode_copies, assign_cyclic_weights

SOURCE_SIZES = {"B": 12, "a": 300, "b": 200, "c": 30, "￮": 60, "\U0001f331": 60}
ROWS = [
    (1000 * (source_idx + 1) + doc_idx, generate_text(doc_idx, size), source)
    for source_idx, (source, count) in enumerate(SOURCE_SIZES.items())
    for doc_idx, size in enumerate(
        random.Random(source_idx).choices([3, 20, 50, 110, 400, 900], k=count)
    )
]
ROWS += [*EDGE_CASE_ROWS, (5, None, "only empty texts")]


def brute_force_targets(sizes, weights):
    capped = set()
    while True:
        scale = (sum(sizes.values()) - 3 * sum(sizes[s] for s in capped)) / sum(
            weights[s] for s in sizes.keys() - capped
        )
        over_cap = {
            source for source in sizes if weights[source] * scale > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(weights[source] * scale, 3 * sizes[source])
                for source in sizes
            }
        capped |= over_cap


def run_mix(docs_df, **kwargs):
    return mix_sources(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), **kwargs)


def group_by_source(mixed_df):
    groups = defaultdict(list)
    for row in mixed_df.collect():
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def mixed(spark):
    return run_mix(documents(spark, ROWS, ["size", "Target", "copies"])).checkpoint()


def test_targets_are_capped_and_excess_is_redistributed(mixed):
    groups = group_by_source(mixed)
    sizes = {
        source: sum(len(split_on_whitespace(row.text)) for row in rows)
        for source, rows in groups.items()
    }
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    targets = brute_force_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    assert (
        sum(map(len, groups.values())) == len(ROWS) and targets["B"] == 3 * sizes["B"]
    )
    for source, rows in groups.items():
        assert all(
            row.size == len(split_on_whitespace(row.text))
            and row.source_size == sizes[source]
            for row in rows
        )
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )


def test_rates_are_exponentially_tilted_and_meet_targets(mixed):
    for rows in group_by_source(mixed).values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-5
        )
        tilts = [
            math.log(row.rate) / row.size**0.25 for row in rows if 0 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_copies_are_rounded_rates_and_approximate_targets(mixed):
    for source, rows in group_by_source(mixed).items():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        assert all(
            row.taken == row.copies * row.size and (row.size or not row.copies)
            for row in rows
        )
        assert source is None or sum(row.taken for row in rows) == pytest.approx(
            rows[0].target, rel=0.002
        )
    expected = sum(
        (Counter({(row.doc_id, row.text): row.copies}) for row in mixed.collect()),
        Counter(),
    )
    assert collect_result_rows(explode_copies(mixed), "doc_id", "text") == expected


def test_explicit_weights_with_max_length_tilt(spark):
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("c", 1.0), ("b", None), ("absent", 9.0)], ["source", "weight"]
    )
    groups = group_by_source(
        mix_sources(documents(spark, ROWS), weights_df, budget=0.1, length_tilt=1.0)
    )
    total_size = sum(row.size for rows in groups.values() for row in rows)
    expected_sizes = {
        source: sum(row.rate * row.size for row in rows)
        for source, rows in groups.items()
    }
    assert expected_sizes == pytest.approx(
        dict.fromkeys(groups, 0) | {"a": total_size / 20, "c": total_size / 20},
        rel=1e-5,
    )


def test_empty_table(spark):
    assert run_mix(documents(spark, [])).collect() == []


def test_non_finite_weights_do_not_affect_other_sources(spark):
    weights = {"a": 3.0, "b": 1.0, "c": float("nan"), "d": float("inf")}
    rows = [
        (doc_id, "one two three", source) for doc_id, source in enumerate("abcd" * 10)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed_df = mix_sources(
        docs_df,
        spark.createDataFrame(list(weights.items()), "source string, weight double"),
    )
    assert dict(mixed_df.groupBy("source").sum("taken").collect()) == {
        "a": 90,
        "b": 30,
        "c": 0,
        "d": 0,
    }


def test_report_meets_reference_targets(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    sizes = {
        doc["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or ""))
        for doc in docs
    }
    source_by_id = {doc["doc_id"]: doc["source"] for doc in docs}
    totals = Counter()
    sampled_sizes = Counter()
    for doc_id, size in sizes.items():
        totals[source_by_id[doc_id]] += size
    weights = dict(
        zip(sorted(totals, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets = {}
    while weights:
        scale = (totals.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            name
            for name, weight in weights.items()
            if weight * scale > 3 * totals[name]
        ]
        targets |= {
            name: min(weights.pop(name) * scale, 3 * totals[name])
            for name in capped or list(weights)
        }

    report = source_mix(spark, data_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(sizes)
    for row in report:
        source = source_by_id[row.doc_id]
        assert (row["size"], row.source_size) == (sizes[row.doc_id], totals[source])
        assert row.target == pytest.approx(targets[source]) and row.taken in [
            n * row["size"] for n in range(4)
        ]
        sampled_sizes[source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.02)


def brute_force_rates(sizes, target):
    """Return the sampling rate for each document size in one source, solving for the tilt by bisection."""
    low, high = -50.0, 50.0
    for _ in range(80):
        tilt = (low + high) / 2
        rates = {
            size: math.exp(min(tilt * size**0.25, math.log(3))) if size else 0
            for size in sizes
        }
        low, high = (
            (tilt, high)
            if sum(rates[size] * size for size in sizes) < target
            else (low, tilt)
        )
    return rates


def test_report_rates_match_bisection(spark, data_dir):
    sizes = defaultdict(dict)
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        sizes[row["source"]][row["doc_id"]] = len(split_on_whitespace(row["text"]))
    totals = {source: sum(doc_sizes.values()) for source, doc_sizes in sizes.items()}
    sorted_sources = sorted(totals, key=lambda source: (source is None, source))
    targets = brute_force_targets(totals, dict(zip(sorted_sources, cycle((5, 2, 1)))))
    groups = group_by_source(source_mix(spark, data_dir))
    assert groups.keys() == sizes.keys()
    for source, rows in groups.items():
        rates = brute_force_rates(list(sizes[source].values()), targets[source])
        assert [row.rate for row in rows] == pytest.approx(
            [rates[row.size] for row in rows], rel=1e-3
        )
        assert all(
            abs(row.copies - row.rate) < 1 and row.taken == row.copies * row.size
            for row in rows
        )
