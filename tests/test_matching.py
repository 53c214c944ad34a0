import math

import numpy as np
import pytest

from tests.samples import make_records_df, rows
from vecspark.operators.matching import count_equal
from vecspark.schema import Field, vector_field

VECTOR = vector_field("vector", 6, "euclidean")


def make_rows_df(spark, vectors, **columns):
    return make_records_df(spark, vectors, **columns).withColumnRenamed(
        "record_id", "row_id"
    )


def test_count_equal_handles_edge_case_vectors_and_scalars(spark):
    vectors = [
        None,
        [],
        [math.inf],
        [-math.inf],
        [3e38],
        [math.nan],
        [None],
        [0.0],
        [-0.0],
        [1.0],
        [1.0],
    ]
    records = make_rows_df(
        spark, vectors, weight=[None] * 7 + [0.0, -0.0, math.nan, math.inf]
    )
    counts = rows(
        count_equal(records, records, [Field("weight", "float"), VECTOR]),
        "row_id",
        "matches",
    )
    assert [matches for _, matches in counts] == [1, 1, 1, 1, 1, 0, 0, 2, 2, 0, 1]
