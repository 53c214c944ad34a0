"""Validation of vectors against the collection schema."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from vecspark.functions.predicates import first_matching_reason
from vecspark.functions.vectors import dimension, is_finite
from vecspark.schema import CollectionSchema, Field, names

# Error template for length mismatches. Takes the expected length, then the actual length.
_LENGTH_MESSAGE = "Expected vector of length %d, got %d"


def length_rejection_reason(declaration: CollectionSchema) -> Column:
    """Return the reason an insert is rejected, or null if valid. Null vectors and non-finite elements are allowed."""
    return first_matching_reason(
        *[
            (
                _has_wrong_length(field),
                concat(lit(f"{field.name}: "), _length_message(field)),
            )
            for field in declaration.vectors
        ]
    )


def export_rejection_reason(
    declaration: CollectionSchema, allow_null: bool = True
) -> Column:
    """Return the reason an external service would reject a record, or null. Services accept only finite values."""
    checks = []
    for name in names(declaration.vectors):
        is_null = col(name).isNull()
        checks.append(
            (
                ~is_null & ~is_finite(col(name)),
                f"{name}: Vector has null or non-finite elements",
            )
        )
        if not allow_null:
            checks.append((is_null, f"{name}: Vector is missing"))
    return coalesce(
        length_rejection_reason(declaration), first_matching_reason(*checks)
    )


def find_length_mismatches(
    records: DataFrame, declaration: CollectionSchema, key: str, fail: bool = False
) -> DataFrame:
    """Return one row (``key``, field, expected, actual, message) per vector whose length differs from the schema.

    If ``fail`` is set, raise a ValueError for the first mismatch found instead.
    """
    mismatches = [
        when(
            _has_wrong_length(field),
            struct(
                lit(field.name),
                lit(field.dim),
                dimension(col(field.name)),
                _length_message(field),
            ),
        )
        for field in declaration.vectors
    ]
    mismatch_array = array(*mismatches).cast(
        "array<struct<field:string,expected:int,actual:int,message:string>>"
    )
    report = records.select(key, inline(array_compact(mismatch_array)))
    if fail:
        for row in report.take(1):
            raise ValueError(f"{row.message} in field {row.field} of {key} {row[key]}")
    return report


def validate_query_vector(
    field: Field, query: Sequence[float] | np.ndarray
) -> np.ndarray:
    """Return the query as a float64 array, raising a ValueError if it is not valid for searching the field."""
    vector = np.asarray(query, dtype=np.float64)
    if vector.shape != (field.dim,):
        raise ValueError(_LENGTH_MESSAGE % (field.dim, len(np.atleast_1d(vector))))
    if not np.isfinite(vector).all():
        raise ValueError("A query vector must hold only finite numbers")
    if field.metric == "cosine" and not vector.any():
        raise ValueError("An all-zero query vector has no cosine similarity")
    return vector


def _has_wrong_length(field: Field) -> Column:
    return dimension(col(field.name)) != field.dim


def _length_message(field: Field) -> Column:
    return format_string(_LENGTH_MESSAGE, lit(field.dim), dimension(col(field.name)))
