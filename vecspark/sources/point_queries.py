"""Query the points in a vector service dump without importing them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from vecspark.functions.json_objects import (
    has_type,
    parse_object_keys,
    parse_object_values,
    cast_to_field_type,
)
from vecspark.functions.predicates import all_of
from vecspark.functions.vectors import is_finite, normalize
from vecspark.operators.matching import count_equal
from vecspark.operators.nearest import nearest
from vecspark.operators.scope import Scope
from vecspark.operators.space import Space
from vecspark.plans.shared import checkpoint, run_concurrently
from vecspark.schema import Field, names
from vecspark.sources.imports import ServiceCollection


def search_points(
    queries: DataFrame,
    dump: DataFrame,
    source: ServiceCollection,
    field_name: str,
    k: int,
    scope: Scope = Scope(),
) -> DataFrame:
    """Return each query's top-k points with their ``payload``. As in a service, Euclidean fields use squared distance.

    The scope filters on the payload. A point is excluded unless its payload is a JSON object in which each of the
    scope's keys is null or has its declared type (text or number). Other keys are ignored.
    """
    field = source.declaration.vector(field_name)
    points = source.latest_points(dump).select(
        col("point_id").alias("record_id"),
        source.vector(field_name).alias("vector"),
        "payload",
    )
    filter_fields = [source.declaration.scalar(name) for name in scope.record_columns]
    filter_fields = [
        Field(scalar.name, "float") if scalar.kind == "int" else scalar
        for scalar in filter_fields
    ]
    if filter_fields:
        values = col("_values")
        is_valid = parse_object_keys(col("payload")).isNotNull() & all_of(
            has_type(values[f.name], f) for f in filter_fields
        )
        # Explode to zero or one row instead of filtering: predicate pushdown would cause the JSON to be parsed again.
        typed_values = when(
            is_valid,
            array(
                struct(
                    *[
                        cast_to_field_type(values[f.name], f).alias(f.name)
                        for f in filter_fields
                    ]
                )
            ),
        )
        points = points.withColumn(
            "_values", parse_object_values(col("payload"), filter_fields)
        ).select("*", inline(typed_values))
    space = Space(
        field.dim, "squared_euclidean" if field.metric == "euclidean" else field.metric
    )
    return nearest(queries, points, space, k, scope, carry=["payload"])


def reconcile(
    records: DataFrame, dump: DataFrame, source: ServiceCollection
) -> DataFrame:
    """For each record (``side`` store) and point (``side`` service), count the ``equal_rows`` on the other side.

    ``row_id`` is the record's id or the point's ``dump_no``; ids are excluded from the comparison. A service stores
    only finite vectors and normalizes those of cosine fields to unit length.
    """
    declaration = source.declaration
    spark = records.sparkSession
    fields = names(declaration.fields)
    cosine_fields = [f.name for f in declaration.vectors if f.metric == "cosine"]
    store_df = records.select(
        col(declaration.id_column).alias("row_id"),
        lit(True).alias("_readable"),
        *fields,
    )
    store_df = store_df.withColumns(
        {name: coalesce(normalize(col(name)), name) for name in cosine_fields}
    )
    service_df = source.decode(dump).selectExpr(
        "_source.dump_no AS row_id", "_fault IS NULL AS _readable", *fields
    )
    store_df, service_df = run_concurrently(
        spark, [partial(checkpoint, store_df), partial(checkpoint, service_df)]
    )

    all_finite = all_of(
        col(name).isNull() | is_finite(col(name)) for name in names(declaration.vectors)
    )
    count_matches = partial(
        count_equal, fields=declaration.fields, eligible=col("_readable") & all_finite
    )
    store_counts, service_counts = run_concurrently(
        spark,
        [
            partial(count_matches, store_df, service_df, tolerance_of_rows=True),
            partial(count_matches, service_df, store_df),
        ],
    )
    columns = "row_id", "matches AS equal_rows"
    return store_counts.selectExpr("'store' AS side", *columns).union(
        service_counts.selectExpr("'service'", *columns)
    )
