"""Test lookup tables, learned rotations and multi-index hashing against reference implementations."""

from dataclasses import replace

import numpy as np
import pytest

from tests.brute_force import Points, recall
from tests.samples import (
    make_clustered_vectors,
    collect_hit_lists,
    collect_hit_tuples,
    make_queries_df,
    make_records_df,
    rows,
)
from vecspark.functions.matrices import to_byte_matrix
from vecspark.indexes import hamming, rotation
from vecspark.indexes.codecs import Codec, ProductCodec
from vecspark.indexes.codes import CodeIndex, CompressedIndex
from vecspark.indexes.hamming import HammingIndex
from vecspark.operators.bucket_search import Search
from vecspark.operators.nearest import exact_hits, rerank
from vecspark.operators.scope import Scope
from vecspark.operators.space import Space
from vecspark.sources.snapshots import WriteId

SPACE = Space(16)
VECTORS = make_clustered_vectors(3000, 16)
QUERY_VECTORS = make_clustered_vectors(20, 16, seed=1)
VECTORS[100:160] = QUERY_VECTORS[0]


@pytest.fixture(scope="module")
def records(spark):
    return make_records_df(spark, VECTORS).coalesce(2).checkpoint()


@pytest.fixture(scope="module")
def plain(records):
    return ProductCodec.train(records, SPACE, slices=4)


def compute_reconstruction_error(codec):
    points = VECTORS.astype(float)
    return np.sum((codec.decode(codec.encode(points)) - points) ** 2)


def test_lookup_table_search_matches_decoded_search_without_decoding(
    spark, records, plain, tmp_path
):
    index = CodeIndex.build(records, SPACE, str(tmp_path), plain)
    queries = make_queries_df(spark, QUERY_VECTORS)
    decode_spec, lookup_spec = Codec.search(plain, Search(SPACE)), plain.search(
        Search(SPACE)
    )
    lookup_spec = replace(
        lookup_spec, space=replace(lookup_spec.space, decode=lambda codes: 1 / 0)
    )
    codes_df = index.snapshot.read("records")
    expected, actual = (
        rows(spec.ranked(exact_hits(spec, queries, codes_df, 50), 50))
        for spec in (decode_spec, lookup_spec)
    )
    assert actual == expected == rows(index.shortlist(queries, 50))

    reconstructed = plain.decode(plain.encode(VECTORS.astype(float)))
    rankings = [
        np.argsort(np.sum((reconstructed - query) ** 2, axis=1), kind="stable")
        for query in QUERY_VECTORS
    ]
    assert collect_hit_lists(index.estimate(queries, 7)) == {
        query_id: list(ranking[:7]) for query_id, ranking in enumerate(rankings)
    }


def test_reloaded_rotation_is_orthogonal_and_reduces_error(
    spark, records, plain, tmp_path
):
    CodeIndex.build(
        records,
        SPACE,
        str(tmp_path),
        rotation.train_rotated_codec(records, SPACE, plain),
    )
    index = CodeIndex.open(spark, str(tmp_path))
    assert np.allclose(
        index.codec.rotation @ index.codec.rotation.T, np.eye(16), rtol=0, atol=1e-12
    )
    assert compute_reconstruction_error(
        index.codec
    ) < 0.5 * compute_reconstruction_error(plain)
    stored_codes = index.codes().toArrow().sort_by("record_id")["code"]
    assert (
        to_byte_matrix(stored_codes, 4)
        == to_byte_matrix(index.codec.encode(VECTORS.astype(float)), 4)
    ).all()
    assert collect_hit_lists(
        index.search(make_queries_df(spark, VECTORS[:3]), 1, records, 10)
    ) == {0: [0], 1: [1], 2: [2]}


def test_each_iteration_updates_rotation_and_reduces_error(records, plain):
    fits = [rotation._compute_fit(records, SPACE, np.eye(16), plain.books)]
    for _ in range(2):
        fits.append(
            rotation._compute_fit(
                records, SPACE, *rotation._update_rotation_and_codebooks(fits[-1])
            )
        )
    reconstructed = plain.decode(plain.encode(VECTORS.astype(float)))
    u, _, vt = np.linalg.svd(reconstructed.T @ VECTORS)
    assert np.allclose(VECTORS @ fits[1].rotation.T, VECTORS @ (u @ vt).T, atol=1e-4)
    assert (
        fits[0].error == pytest.approx(compute_reconstruction_error(plain))
        and fits[0].error > fits[1].error > fits[2].error
    )


def make_sign_vectors():
    """Return clustered vectors, a third of them duplicates, plus outliers whose nearest codes differ in many bits."""
    vectors = np.vstack(
        [
            make_clustered_vectors(1500, 70),
            np.random.default_rng(0).normal(size=(3, 70)),
        ]
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    return vectors


def brute_force_hamming_search(queries, vectors, k, exclude_self=False):
    distances = ((queries[:, None] > 0) != (vectors > 0)).sum(axis=2)
    if exclude_self:
        np.fill_diagonal(distances, 1000)
    top_k = np.argsort(distances, axis=1, kind="stable")[
        :, : min(k, len(vectors) - exclude_self)
    ]
    return [
        (query_id, rank + 1, record_id, distances[query_id, record_id])
        for (query_id, rank), record_id in np.ndenumerate(top_k)
    ]


@pytest.mark.parametrize("low_bits", [12, 7])
def test_substring_tables_find_exact_neighbours_without_full_scan(
    spark, tmp_path, monkeypatch, low_bits
):
    monkeypatch.setattr(hamming, "LOW_BITS", low_bits)
    vectors = make_sign_vectors()
    comparison_counts = []
    index = HammingIndex.build(
        make_records_df(spark, [*vectors, None, [1.0]]),
        Space(70, "cosine"),
        str(tmp_path),
    )
    assert rows(
        index.neighbours(5, comparison_counts.append)
    ) == brute_force_hamming_search(vectors, vectors, 5, exclude_self=True)
    assert (
        3 <= len(comparison_counts)
        and sum(comparison_counts) < 0.4 * index.distinct_codes**2
    )


def test_radius_search_finds_all_matches_with_bounded_comparisons(spark, tmp_path):
    vectors = make_sign_vectors()
    query_vectors = vectors[[0, 1, 2, 4, -1]]
    index = HammingIndex.build(
        make_records_df(spark, vectors), Space(70, "cosine"), str(tmp_path)
    )
    distances = ((query_vectors[:, None] > 0) != (vectors > 0)).sum(axis=2)
    for radius, max_fraction in [(0, 0.1), (9, 0.7), (70, 1)]:
        expected = [
            (*pair, distance)
            for pair, distance in np.ndenumerate(distances)
            if distance <= radius
        ]
        comparison_counts = []
        assert (
            rows(
                index.within(
                    make_queries_df(spark, [*query_vectors, None]),
                    radius,
                    comparison_counts.append,
                )
            )
            == expected
        )
        assert (
            sum(comparison_counts)
            <= max_fraction * len(query_vectors) * index.distinct_codes
        )


def test_substring_table_update_matches_rebuild_and_writes_only_changed_codes(
    spark, tmp_path
):
    space = Space(70, "cosine")
    vectors = make_sign_vectors()[-150:]
    records = make_records_df(spark, vectors)
    queries = make_queries_df(spark, vectors[[0, 1, 2, -1]])
    index = HammingIndex.build(
        records.filter("record_id < 149"), space, str(tmp_path / "updated")
    )
    for _ in range(2):
        # The deleted records are the first duplicates of a frequent code, so its minimum record id changes.
        index = index.update(
            records.filter("record_id = 149"), spark.range(0, 30, 3), WriteId("feed")
        )
    rebuilt_index = HammingIndex.build(
        records.filter("record_id >= 30 OR record_id % 3 > 0"),
        space,
        str(tmp_path / "fresh"),
    )
    assert rows(index.search(queries, 5)) == rows(rebuilt_index.search(queries, 5))
    assert index.distinct_codes == rebuilt_index.distinct_codes
    assert set(
        rows(
            index.snapshot.read("tables", index.snapshot.parts("tables")[1:]),
            "record_id",
        )
    ) == {(30,), (149,)}

    empty_index = index.update(deleted_ids=spark.range(150))
    assert (
        empty_index.distinct_codes == 0
        and empty_index.snapshot.marks("records") is None
    )
    assert rows(
        empty_index.update(records).search(queries, 5)
    ) == brute_force_hamming_search(vectors[[0, 1, 2, -1]], vectors, 5)


def test_duplicates_do_not_displace_hits_from_shortlist(spark, tmp_path):
    vectors = np.repeat(make_clustered_vectors(1500, 16), 30, axis=0)
    kinds = [None if record_id % 2 else "even" for record_id in range(len(vectors))]
    records = make_records_df(spark, vectors, kind=kinds)
    queries = make_queries_df(spark, QUERY_VECTORS, kind=kinds[:20])
    index = CompressedIndex.build(records, SPACE, str(tmp_path), code_bytes=1, cells=2)
    points = [
        Points(enumerate(matrix.tolist()), 16) for matrix in (QUERY_VECTORS, vectors)
    ]
    assert (
        recall(
            collect_hit_tuples(
                rerank(index.shortlist(queries, 30), queries, records, SPACE, 3)
            ),
            *points,
            3
        )
        < 0.7
    )
    assert (
        recall(
            collect_hit_tuples(index.search(queries, 3, shortlist_per_hit=10)),
            *points,
            3
        )
        == 1
    )
    filtered_hits = collect_hit_tuples(
        index.search(queries, 3, Scope(same=("kind",)), shortlist_per_hit=10)
    )
    assert (
        recall(
            filtered_hits,
            *points,
            3,
            allowed=lambda query_id: np.arange(len(vectors)) % 2 == query_id % 2
        )
        == 1
    )
