"""Single-collection queries: filter, optionally rank by one query vector, then limit."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit, sqrt, when

from vecspark.functions import vectors
from vecspark.functions.predicates import Filter, all_of
from vecspark.operators.space import Space
from vecspark.operators.validation import validate_query_vector
from vecspark.plans.ranking import top_n_rows
from vecspark.schema import CollectionSchema, Field, names

QueryVector = Sequence[float] | np.ndarray


def filter_records(
    records: DataFrame, declaration: CollectionSchema, *filters: Filter
) -> DataFrame:
    """Return the records that match all filters. Chained calls combine their filters with AND."""
    return records.filter(
        all_of(condition.predicate(declaration) for condition in filters)
    )


def nullify_vectors(records: DataFrame, declaration: CollectionSchema) -> DataFrame:
    """Set every vector field to null so that those columns are pruned from the scan."""
    return records.withColumns(
        {field.name: lit(None).cast(field.data_type) for field in declaration.vectors}
    )


def select_scalar_fields(
    records: DataFrame, declaration: CollectionSchema
) -> DataFrame:
    """Return the records without their vector columns."""
    return records.drop(*names(declaration.vectors))


def get_earliest_records(
    records: DataFrame, declaration: CollectionSchema, limit: int
) -> DataFrame:
    """Return the ``limit`` records with the lowest ids, with their ``rank``.

    The cutoff id is computed from the id column alone, so the scan of the other columns can skip files beyond it.
    """
    record_id = col(declaration.id_column)
    (cutoff_id,) = (
        top_n_rows(records.select(record_id), [record_id], limit)
        .agg(F.max(record_id))
        .first()
    )
    return top_n_rows(records.filter(record_id <= lit(cutoff_id)), [record_id], limit)


def most_similar(
    records: DataFrame,
    declaration: CollectionSchema,
    field_name: str,
    query: QueryVector,
    limit: int | None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the top records by the field's metric, with ``rank`` and ``score``; all records if ``limit`` is None.

    Records without a usable vector get a null score and sort last; ties are broken by ascending id. Pass
    ``columns`` to prune the other columns before the sort.
    """
    field = declaration.vector(field_name)
    output_columns = (
        records.columns
        if columns is None
        else dict.fromkeys([declaration.id_column, *columns])
    )
    scored = records.select(*output_columns, _score(field, query).alias("score"))
    score_order = (
        desc_nulls_last("score")
        if field.metric == "cosine"
        else asc_nulls_last("score")
    )
    return top_n_rows(scored, [score_order, declaration.id_column], limit)


def with_distances(records: DataFrame, field: Field, query: QueryVector) -> DataFrame:
    """Add ``euclidean``, ``squared_euclidean``, ``cosine`` and ``angular`` columns comparing the field to ``query``."""
    query = validate_query_vector(field, query)
    vector = when(vectors.is_usable(col(field.name), field.dim), col(field.name))
    scored = records.withColumns(
        {
            "squared_euclidean": vectors.squared_euclidean(vector, query),
            "cosine": vectors.cosine(vector, query),
        }
    )
    return scored.withColumns(
        {
            "euclidean": sqrt("squared_euclidean"),
            "angular": vectors.angular_from_cosine(col("cosine")),
        }
    )


def _score(field: Field, query: QueryVector) -> Column:
    metric_fn = vectors.cosine if field.metric == "cosine" else vectors.euclidean
    return when(
        Space.of(field).usable(field.name),
        metric_fn(col(field.name), validate_query_vector(field, query)),
    )
