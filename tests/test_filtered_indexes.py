"""Test filters evaluated inside the forest, code and graph indexes, at a scale where they skip most records."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import Points
from tests.samples import make_clustered_vectors, make_queries_df, make_records_df, rows
from vecspark.indexes.filtering import Attempts, FilterPlan, search_in_scope
from vecspark.operators.nearest import nearest
from vecspark.operators.scope import Bound, Scope
from vecspark.operators.space import Space

SPACE = Space(8)
SIZE = 12_000
KINDS = ["codes", "forest", "graph"]
VECTORS = make_clustered_vectors(SIZE, 8)
QUERY_VECTORS = make_clustered_vectors(30, 8, seed=1)
POINTS = [Points(enumerate(matrix.tolist()), 8) for matrix in (QUERY_VECTORS, VECTORS)]

# Grades are independent of the vectors. Bands are deciles of the first vector component.
GRADES = np.arange(SIZE) % 100
BANDS = VECTORS[:, 0].argsort().argsort() * 10 // SIZE
BY_GRADE = Scope(bounds=(Bound("grade", "gte", "least"),))
BY_BAND = Scope(same=("band",))


@pytest.fixture(scope="module")
def records(spark):
    return make_records_df(
        spark, VECTORS.tolist(), grade=GRADES, band=BANDS
    ).checkpoint()


def test_incomplete_index_results_fall_back_to_exact_search_and_are_counted(
    spark, records
):
    queries = make_queries_df(spark, QUERY_VECTORS[:2], least=[0, 0])
    plan = FilterPlan()
    exact_df = nearest(queries, records, SPACE, 3, BY_GRADE).checkpoint()
    attempts = Attempts(lambda *_: exact_df.filter("rank = 1"), max_effort=4)
    assert rows(
        search_in_scope(queries, records, SPACE, 3, BY_GRADE, attempts, plan)
    ) == rows(exact_df)
    assert plan.searched == {1: 2, 4: 2} and plan.fallbacks == 2
