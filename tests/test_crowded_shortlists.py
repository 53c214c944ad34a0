"""Test code index shortlists on a collection where every vector has many duplicates."""

import numpy as np
import pytest

from tests.samples import (
    make_clustered_vectors,
    collect_hit_lists,
    make_queries_df,
    make_records_df,
)
from vecspark.indexes.cells import train_cells
from vecspark.indexes.codecs import ByteCodec
from vecspark.indexes.codes import CodeIndex, Residuals
from vecspark.operators.nearest import nearest
from vecspark.operators.space import Space

SPACE, COPIES, SHORTLIST = Space(8), 40, 40


@pytest.fixture(scope="module")
def records(spark):
    return make_records_df(
        spark, np.tile(make_clustered_vectors(120, 8), (COPIES, 1)).tolist()
    ).checkpoint()


@pytest.fixture(scope="module")
def queries(spark):
    return make_queries_df(spark, make_clustered_vectors(20, 8, seed=1))


@pytest.fixture(scope="module")
def exact(queries, records):
    return collect_hit_lists(nearest(queries, records, SPACE, 5))


def test_skip_copies_matches_exact_search_with_cells_and_fetched_vectors(
    records, queries, exact, tmp_path
):
    def fetch_records(ids_df):
        return records.join(ids_df, "record_id", "left_semi")

    cells = train_cells(records, SPACE, 4)
    codec = ByteCodec.train(records, Residuals.within(cells, SPACE))
    index = CodeIndex.build(records, SPACE, str(tmp_path), codec, cells)
    assert (
        collect_hit_lists(
            index.search(queries, 5, fetch_records, SHORTLIST, skip_copies=True)
        )
        == exact
    )
