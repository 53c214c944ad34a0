from dataclasses import asdict

import pytest

from tests.samples import ITEM, NOTE
from vecspark.jobs.tables import PERSON
from vecspark.schema import CollectionSchema, Field, names, vector_field


def test_schema_separates_scalar_and_vector_fields():
    assert names(PERSON.scalars) == ["name", "age", "city", "rating"]
    assert [(f.name, f.dim, f.metric) for f in PERSON.vectors] == [
        ("embedding", 16, "euclidean"),
        ("other_embedding", 48, "cosine"),
    ]


@pytest.mark.parametrize(
    "declare, message",
    [
        (lambda: vector_field("v", 3, "manhattan"), "metric 'manhattan'"),
        (lambda: vector_field("v", 0, "cosine"), "dimension of at least 1"),
        (lambda: Field("when", "interval"), "kind 'interval'"),
        (lambda: Field("age", "int", dim=3), "not a vector"),
        (lambda: CollectionSchema("../up", ()), "not a valid name"),
        (
            lambda: CollectionSchema("Twice", (Field("a", "int"), Field("A", "str"))),
            "column twice",
        ),
        (lambda: CollectionSchema("Odd", (), ids="random"), "ids 'random'"),
    ],
)
def test_rejects_invalid_schema_definitions(declare, message):
    with pytest.raises(ValueError, match=message):
        declare()


@pytest.mark.parametrize("declaration, count", [(NOTE, 0), (PERSON, 2)])
def test_only_vector_error_reports_vector_field_count(declaration, count):
    with pytest.raises(
        ValueError, match=f"{declaration.name} has {count} vector fields"
    ):
        declaration.only_vector()


def test_schema_round_trips_through_dict():
    assert CollectionSchema.from_dict(asdict(PERSON)) == PERSON


@pytest.mark.parametrize(
    "declaration", [ITEM, NOTE, CollectionSchema("Keyed", ITEM.fields, "key", "uuid")]
)
def test_schema_round_trips_through_parquet(spark, tmp_path, declaration):
    spark.createDataFrame([], declaration.schema).write.parquet(
        str(tmp_path / "records")
    )
    stored_schema = spark.read.parquet(str(tmp_path / "records")).schema
    assert CollectionSchema.from_schema(declaration.name, stored_schema) == declaration
