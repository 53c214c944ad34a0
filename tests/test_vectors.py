import math

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from tests.samples import column, make_records_df
from vecspark.functions import vectors
from vecspark.functions.ids import fingerprint, generate_uuid

NAN, INF = math.nan, math.inf


def evaluate_on_vectors(spark, function, values):
    return column(
        make_records_df(spark, values).withColumn("out", function(col("vector"))),
        "out",
        "record_id",
    )


def test_norm_and_dimension_handle_edge_cases(spark):
    values = [[3, 4], [], [0, 0], None, [1, None], [1, NAN], [-INF, 1], [3e38, 3e38]]
    assert evaluate_on_vectors(spark, vectors.dimension, values) == [
        2,
        0,
        2,
        None,
        2,
        2,
        2,
        2,
    ]
    assert evaluate_on_vectors(spark, vectors.norm, values) == [
        5,
        0,
        0,
        None,
        None,
        None,
        None,
        pytest.approx(2**0.5 * 3e38),
    ]


def test_is_usable_never_returns_null(spark):
    values = [[1, 2], [0, -0.0], [1], None, [1, None], [1, NAN], [INF, 1]]
    assert (
        evaluate_on_vectors(spark, lambda v: vectors.is_usable(v, 2), values)
        == [True, True] + [False] * 5
    )
    assert (
        evaluate_on_vectors(
            spark, lambda v: vectors.is_usable(v, 2, nonzero=True), values
        )
        == [True] + [False] * 6
    )


def test_normalize_and_cosine_are_invariant_to_positive_scaling(spark):
    scaled_vectors = [[factor, 2 * factor, -4 * factor] for factor in (1, 3, 7, 1001)]
    unit_vectors = evaluate_on_vectors(spark, vectors.normalize, scaled_vectors)
    assert unit_vectors == [unit_vectors[0]] * 4 and unit_vectors[0] == pytest.approx(
        np.array([1, 2, -4]) / math.sqrt(21)
    )
    assert (
        len(
            set(
                evaluate_on_vectors(
                    spark, lambda v: vectors.cosine(v, [0.3, 0.1, 0.7]), scaled_vectors
                )
            )
        )
        == 1
    )
    assert (
        evaluate_on_vectors(spark, vectors.normalize, [[0, 0], [], None, [NAN, 1]])
        == [None] * 4
    )


@pytest.mark.parametrize("operand", [list, np.array, lit])
def test_distances_match_numpy(spark, operand):
    matrix = np.random.default_rng(0).normal(size=(20, 5)).astype(np.float32)
    query = [0.5, -1.0, 2.0, 0.0, 1.0]
    cosines = (
        matrix
        @ np.array(query)
        / np.linalg.norm(matrix.astype(float), axis=1)
        / np.linalg.norm(query)
    )
    distances = np.linalg.norm(matrix - np.array(query), axis=1)
    expected = {
        vectors.dot: matrix @ np.array(query),
        vectors.euclidean: distances,
        vectors.squared_euclidean: distances**2,
        vectors.cosine: cosines,
        vectors.angular: np.sqrt(2 - 2 * cosines),
    }
    actual = evaluate_on_vectors(
        spark,
        lambda v: array(*[metric(v, operand(query)) for metric in expected]),
        matrix,
    )
    assert np.allclose(np.transpose(actual), list(expected.values()), rtol=1e-12)


def test_cosine_with_a_zero_vector_is_null(spark):
    assert evaluate_on_vectors(
        spark, lambda v: vectors.cosine(v, [1, 0]), [[0, 0]]
    ) == [None]
    assert evaluate_on_vectors(
        spark, lambda v: vectors.cosine(v, [0, 0]), [[1, 0]]
    ) == [None]


def test_all_close_handles_tolerance_and_edge_cases(spark):
    values = [
        [1, INF],
        [1.000009, INF],
        [1.000011, INF],
        [1, 3e38],
        [1, -INF],
        [1, NAN],
        [1, None],
        [1],
        None,
    ]
    reference = array(lit(1.0), lit(INF))
    assert (
        evaluate_on_vectors(spark, lambda v: vectors.all_close(v, reference), values)
        == [True, True] + [False] * 7
    )


def test_uuids_are_deterministic_within_a_call_and_unique_across_calls(spark):
    ids_df = spark.range(50).withColumns(
        {"first": generate_uuid(col("id")), "second": generate_uuid(col("id"))}
    )
    assert column(ids_df, "first", "id") == column(ids_df.repartition(7), "first", "id")
    assert len({*column(ids_df, "first"), *column(ids_df, "second")}) == 100


def test_fingerprint_distinguishes_null_positions_but_not_signed_zeros(spark):
    pairs_df = spark.createDataFrame(
        [(1.0, None), (None, 1.0), (0.0, 2.0), (-0.0, 2.0)], "a double, b double"
    )
    assert pairs_df.select(fingerprint(col("a"), col("b"))).distinct().count() == 3
