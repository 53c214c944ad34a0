"""Tests that joining results back to documents avoids shuffling the text of unmatched documents."""

import pytest
from pyspark.sql.functions import lit

from tests.samples import get_physical_plan, rows
from vecspark.llm.documents import _split_by_possible_match, row_key
from vecspark.llm.mixing import mix_sources, assign_cyclic_weights
from vecspark.plans import shared
from vecspark.plans.shared import checkpoint_with_metrics


@pytest.fixture
def docs(spark):
    columns = (
        "nullif(id, 0) AS doc_id",
        "nullif(repeat('a ', id % 7), '') AS text",
        "string(id % 2) AS source",
    )
    return spark.range(20_000).selectExpr(*columns, "id AS _slot", "'old' AS flag")


def make_findings(docs):
    return checkpoint_with_metrics(
        docs.filter("_slot % 50 = 0").select(
            row_key().alias("row"), lit(True).alias("flag")
        )
    )


def test_prefilter_excludes_most_unmatched_documents_from_join(docs):
    candidate_df, unmatched_df = _split_by_possible_match(
        docs.withColumn("key", row_key()), "key", make_findings(docs)
    )
    assert 400 <= candidate_df.count() == 20_000 - unmatched_df.count() < 600


def test_mixing_does_not_shuffle_text_when_per_document_rows_exceed_broadcast_limit(
    docs, monkeypatch
):
    monkeypatch.setattr(shared, "BROADCAST_BYTES", 20_000)
    plan = get_physical_plan(mix_sources(docs, assign_cyclic_weights(docs, [2, 1])))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
