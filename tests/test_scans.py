import math

import numpy as np
import pytest

from tests.samples import ITEM, NOTE, column, get_physical_plan, rows
from vecspark.functions.predicates import Filter
from vecspark.jobs import exact_search, scans
from vecspark.operators.lookups import fetch, fetch_one
from vecspark.operators.scans import filter_records, get_earliest_records, most_similar
from vecspark.operators.validation import find_length_mismatches


@pytest.fixture(scope="module")
def items(spark):
    records = [
        (4, "b", 30, [1.0, 2.0]),
        (2, "a", 20, [3.0, 0.0]),
        (9, None, None, [1.0]),
        (7, "b", 30, [1.0, 2.0]),
    ]
    return spark.createDataFrame(records, ITEM.schema)


@pytest.mark.parametrize(
    "op, value, expected",
    [
        ("eq", 1, [1]),
        ("lt", 2, [1]),
        ("lte", 2, [1, 2]),
        ("gt", 1, [2, 5]),
        ("gte", 1, [1, 2, 5]),
        ("eq", None, [3]),
        ("gt", None, []),
        ("eq", math.nan, []),
        ("lt", math.nan, []),
    ],
)
def test_comparisons_with_null_nan_and_infinity(spark, op, value, expected):
    weights = [1.0, 2.0, None, math.nan, math.inf]
    notes_df = spark.createDataFrame(
        [(record_id, "", weight, True) for record_id, weight in enumerate(weights, 1)],
        NOTE.schema,
    )
    assert (
        column(
            filter_records(notes_df, NOTE, Filter("Note", "weight", op, value)),
            "record_id",
        )
        == expected
    )


@pytest.mark.parametrize(
    "bad, message",
    [
        (Filter("Note", "size", "eq", 1), "filter on Note cannot be applied to Item"),
        (Filter("Item", "height", "eq", 1), "no scalar field 'height'"),
        (Filter("Item", "place", "eq", 1), "no scalar field 'place'"),
        (Filter("Item", "size", "ne", 1), "Unknown comparison"),
        (Filter("Item", "size", "eq", "1"), "cannot be compared"),
    ],
)
def test_rejects_invalid_filters(items, bad, message):
    with pytest.raises(ValueError, match=message):
        filter_records(items, ITEM, bad)


def test_chained_filters_are_combined_with_and(items):
    large_df = filter_records(items, ITEM, Filter("Item", "size", "gte", 25))
    assert (
        filter_records(large_df, ITEM, Filter("Item", "label", "eq", "a")).count() == 0
    )
    assert (
        filter_records(large_df, ITEM, Filter("Item", "label", "eq", "b")).count() == 2
    )


@pytest.mark.parametrize(
    "limit, expected",
    [(0, []), (1, [4]), (10, [4, 7, 2, 9]), (5000, [4, 7, 2, 9]), (None, [4, 7, 2, 9])],
)
def test_breaks_ties_by_lowest_id_and_ranks_invalid_vectors_last(
    items, limit, expected
):
    assert (
        column(
            most_similar(items, ITEM, "place", np.array([1.8, 2.3]), limit),
            "item_id",
            "rank",
        )
        == expected
    )


def test_search_on_empty_input_returns_no_hits(items):
    empty_df = filter_records(items, ITEM, Filter("Item", "size", "lt", 0))
    assert most_similar(empty_df, ITEM, "place", [0, 0], 3).count() == 0


@pytest.mark.parametrize(
    "field, query, message",
    [
        ("place", [1, 2, 3], "Expected vector of length 2, got 3"),
        ("place", [1, math.nan], "finite"),
        ("size", [1, 2], "no vector field 'size'"),
    ],
)
def test_rejects_invalid_searches(items, field, query, message):
    with pytest.raises(ValueError, match=message):
        most_similar(items, ITEM, field, query, 1)


def test_earliest_records_are_ordered_by_id(items):
    assert rows(get_earliest_records(items, ITEM, 2), "rank", "item_id") == [
        (1, 2),
        (2, 4),
    ]


def test_length_mismatches_are_reported_or_raised(items):
    assert rows(find_length_mismatches(items, ITEM, "item_id")) == [
        (9, "place", 2, 1, "Expected vector of length 2, got 1")
    ]
    with pytest.raises(ValueError, match="Expected vector of length 2, got 1"):
        find_length_mismatches(items, ITEM, "item_id", fail=True)
    assert (
        find_length_mismatches(
            items.filter("item_id < 9"), ITEM, "item_id", fail=True
        ).count()
        == 0
    )


def test_fetch_by_id(items):
    assert column(fetch(items, "item_id", [7, 2, 7, 100]), "item_id") == [2, 7]
    assert fetch_one(items, "item_id", 2).label == "a"
    with pytest.raises(LookupError, match="id 100, found none"):
        fetch_one(items, "item_id", 100)
    with pytest.raises(LookupError, match="id 2, found several"):
        fetch_one(items.union(items), "item_id", 2)


def test_pushes_down_filters_and_prunes_unused_vector_columns(spark, data_dir):
    plan = get_physical_plan(scans.filter_conjunction(spark, data_dir))
    assert (
        "EqualTo(city,Orvendale)" in plan
        and "GreaterThan(rating,3.5)" in plan
        and "embedding" not in plan
    )
    assert "embedding:array" not in get_physical_plan(
        scans.scan_without_vectors(spark, data_dir)
    )


def test_single_query_plan_has_no_shuffle_or_python_udf(spark, data_dir):
    plan = get_physical_plan(exact_search.nearest_filtered(spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "GreaterThanOrEqual(label,2)" in plan
    assert "Exchange" not in plan and "Arrow" not in plan
