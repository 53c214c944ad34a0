"""Strict parsing, validation and serialization of records as JSON objects."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    map_keys,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from vecspark.functions.predicates import all_of, first_matching_reason
from vecspark.functions.vectors import INFINITY
from vecspark.schema import Field

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Patterns for the variant type names accepted by numeric fields and by each other field kind. VOID is the JSON null.
_NUMBER_TYPE_PATTERN = r"VOID|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"
_JSON_TYPE_PATTERNS = {
    "bool": "VOID|BOOLEAN",
    **dict.fromkeys(["str", "date", "timestamp"], "VOID|STRING"),
    **dict.fromkeys(
        ["vector", "double_vector"], f"VOID|ARRAY<({_NUMBER_TYPE_PATTERN})>"
    ),
}

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


def parse_object_keys(json_col: Column) -> Column:
    """Return the object's keys, or null unless the string is exactly one strictly valid JSON object.

    Spark's parser stops after the first value, so it would accept trailing text. To detect that, the input is
    parsed as the first of two array elements; the second is a random sentinel that the input cannot forge.
    """
    sentinel = f"k{secrets.token_hex(8)}"
    wrapped = concat(lit(f'{{"{sentinel}":['), json_col, lit(f',{{"{sentinel}":1}}]}}'))
    schema = f"{sentinel} array<map<string,string>>, broken string"
    parsed = from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"}
    )

    def extract_keys(document: Column) -> Column:
        items = document[sentinel]
        is_well_formed = (
            document["broken"].isNull()
            & (size(items) == 2)
            & get(items, 1)[sentinel].isNotNull()
        )
        return when(is_well_formed, map_keys(get(items, 0)))

    return transform(array(parsed), extract_keys)[0]


def parse_object_values(json_col: Column, fields: Sequence[Field]) -> Column:
    """Parse a JSON object into a struct with one variant per field. Duplicate keys resolve to the last value."""
    return from_json(
        json_col,
        ", ".join(f"`{field.name}` variant" for field in fields),
        _STRICT_JSON_OPTIONS,
    )


def has_type(value: Column, field: Field) -> Column:
    """Check that a variant is null or matches the field's type. 41.0 is a valid integer; "41" and true are not."""
    matches_type = schema_of_variant(value).rlike(
        f"^({_JSON_TYPE_PATTERNS.get(field.kind, _NUMBER_TYPE_PATTERN)})$"
    )
    if field.is_exact_number:
        matches_type &= cast_to_field_type(value, field) == value.try_cast("double")
    if field.is_time:
        matches_type &= cast_to_field_type(value, field).isNotNull()
    return coalesce(is_variant_null(value) | matches_type, lit(False))


def cast_to_field_type(value: Column, field: Field) -> Column:
    """Cast a variant to the field's type. The result is only meaningful where ``has_type`` is true."""
    return value.try_cast(field.data_type)


def get_validation_error(
    keys: Column, values: Column, fields: Sequence[Field]
) -> Column:
    """Return malformed, wrong_fields or wrong_type if the object does not match ``fields`` exactly, else null."""
    expected_keys = lit(sorted(field.name for field in fields))
    return first_matching_reason(
        (keys.isNull(), "malformed"),
        (sort_array(array_distinct(keys)) != expected_keys, "wrong_fields"),
        (
            ~all_of(has_type(values[field.name], field) for field in fields),
            "wrong_type",
        ),
    )


def to_json_object(fields: Sequence[Field]) -> Column:
    """Serialize the given scalar fields as a strict JSON object. NaN and infinities become null."""

    def to_json_safe_column(field: Field) -> Column:
        column = col(field.name)
        return (
            when(F.abs(column) < INFINITY, column).alias(field.name)
            if field.kind == "float"
            else column
        )

    return to_json(
        struct(*map(to_json_safe_column, fields)),
        {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT},
    )
