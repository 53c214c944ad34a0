"""Translate request filters into a ``Scope``: equality filters become a join key, range filters become bounds.

A filter is a struct (collection, field, op, text_value, number_value). Strings, dates and timestamps are compared with
``text_value`` and all other types with ``number_value``; ``eq`` with both values null means IS NULL.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from vecspark.functions.ids import fingerprint
from vecspark.functions.predicates import all_of
from vecspark.operators.scope import RANGE_OPS, Bound, Scope
from vecspark.plans.bounded import collect_if_small
from vecspark.plans.buckets import build_in_filter
from vecspark.schema import CollectionSchema, Field

# The sorted field names of a request's equality filters and of its range filters.
FilterShape = tuple[Sequence[str], Sequence[str]]

# Limits both the number of strings in an IN filter pushed down to the scan and the byte length of each.
_MAX_IN_LIST_STRINGS = 2000

_EQUALITY_FIELDS_SQL = (
    "sort_array(array_distinct(filter(filters, f -> f.op = 'eq').field))"
)
_RANGE_FIELDS_SQL = (
    "sort_array(array_distinct(filter(filters, f -> f.op != 'eq').field))"
)


def filter_shape() -> Column:
    """Return each request's ``FilterShape``. Its cardinality is bounded by the schema, not the request count."""
    return expr(f"struct({_EQUALITY_FIELDS_SQL}, {_RANGE_FIELDS_SQL})")


@dataclass(frozen=True)
class RequestFilters:
    """Builds join keys and bounds for one collection's valid, non-null filter lists with the given ``shapes``.

    With ``split_by_bounds``, the key also encodes which fields have range filters, and records retain only those.
    This makes more records identical, which speeds up count-only queries.
    """

    declaration: CollectionSchema
    shapes: Sequence[FilterShape]
    split_by_bounds: bool = False

    @property
    def scope(self) -> Scope:
        return Scope(
            ("_key",),
            tuple(
                _make_bound(field, op) for field in self._bounded for op in RANGE_OPS
            ),
        )

    def queries(self, requests: DataFrame, *columns: str | Column) -> DataFrame:
        """Return the satisfiable requests with their join key and the tightest value of each bound."""
        equality_operands = [
            expr(_operands_sql(field, "eq")) for field in self.declaration.scalars
        ]
        join_key = _key(
            [(size(values) > 0, get(values, 0)) for values in equality_operands],
            expr(_RANGE_FIELDS_SQL) if self.split_by_bounds else array(),
        )
        range_operands = [
            _tightest_operand(field, op) for field in self._bounded for op in RANGE_OPS
        ]
        satisfiable = requests.filter(
            all_of(map(_is_satisfiable, self.declaration.scalars))
        )
        return satisfiable.select(
            col("search_no").alias("query_id"), join_key, *range_operands, *columns
        )

    def asked_for(self, requests: DataFrame) -> Column:
        """Build a pushdown filter that keeps every match. It prunes only if every request has a string equality."""
        string_fields = [
            field for field in self.declaration.scalars if field.kind == "str"
        ]
        pushdown_fields = {
            next(
                (field for field in string_fields if field.name in equality_fields),
                None,
            )
            for equality_fields, _ in self.shapes
        }
        if None in pushdown_fields:
            return lit(True)
        predicates = []
        for field in pushdown_fields:
            values = requests.select(
                explode(expr(_operands_sql(field, "eq"))).alias("text")
            ).distinct()
            within_limit = coalesce(
                octet_length("text") <= _MAX_IN_LIST_STRINGS, lit(True)
            )
            collected = collect_if_small(
                values.select(when(within_limit, col("text")), within_limit),
                _MAX_IN_LIST_STRINGS,
            )
            predicates.append(
                build_in_filter(field.name, collected[0])
                if collected is not None and all(collected[1].to_pylist())
                else lit(True)
            )
        return reduce(operator.or_, predicates)

    def records(self, records: DataFrame, *columns: str | Column) -> DataFrame:
        """Replicate each record once per join key shape in use, with its key and range-filtered fields."""
        key_shapes = {
            (
                tuple(equality_fields),
                tuple(range_fields) if self.split_by_bounds else (),
            )
            for equality_fields, range_fields in self.shapes
        }
        return records.select(
            *columns,
            inline(array(*[self._keyed_copy(*shape) for shape in sorted(key_shapes)])),
        )

    @property
    def _bounded(self) -> list[Field]:
        range_field_names = {
            name for _, range_fields in self.shapes for name in range_fields
        }
        return [
            field
            for field in self.declaration.scalars
            if field.name in range_field_names
        ]

    def _keyed_copy(
        self, equality_fields: Sequence[str], range_fields: Sequence[str]
    ) -> Column:
        def value_or_null(include: bool, field: Field) -> Column:
            return expr(_comparable(f"`{field.name}`" if include else "NULL", field))

        terms = [
            (
                lit(f.name in equality_fields),
                value_or_null(f.name in equality_fields, f),
            )
            for f in self.declaration.scalars
        ]
        range_values = [
            value_or_null(f.name in range_fields or not self.split_by_bounds, f).alias(
                _field_alias(f)
            )
            for f in self._bounded
        ]
        return struct(_key(terms, lit(list(range_fields))), *range_values)


def _field_alias(field: Field) -> str:
    """Return an alias for the field that cannot collide with internal search columns."""
    return f"_field_{field.name}"


def _make_bound(field: Field, op: str) -> Bound:
    return Bound(_field_alias(field), op, f"_{op}_{field.name}", optional=True)


def _key(terms: Iterable[tuple[Column, Column]], range_fields: Column) -> Column:
    """Hash each scalar field's (has equality filter, value) pair and the range field names into a compact join key."""
    return fingerprint(range_fields, *[part for term in terms for part in term]).alias(
        "_key"
    )


def _comparable(value_sql: str, field: Field) -> str:
    """Return SQL that casts a field or filter value to the string or double used in comparisons."""
    if field.is_time:
        value_sql = f"{'unix_date' if field.kind == 'date' else 'unix_micros'}(try_cast({value_sql} AS {field.kind}))"
    return f"{'string' if field.kind == 'str' else 'double'}({value_sql})"


def _operand_sql(field: Field) -> str:
    """Return SQL for the operand of the filter bound to the lambda variable ``f``."""
    return _comparable(
        "f.text_value" if field.travels_as_text else "f.number_value", field
    )


def _operands_sql(field: Field, op: str) -> str:
    """Return SQL for the array of operands in a request's ``op`` filters on the field."""
    return f"transform(filter(filters, f -> f.field = '{field.name}' AND f.op = '{op}'), f -> {_operand_sql(field)})"


def _tightest_operand(field: Field, op: str) -> Column:
    bound = _make_bound(field, op)
    return expr(
        f"{'array_max' if bound.is_lower else 'array_min'}({_operands_sql(field, op)}) AS {bound.operand}"
    )


def _is_satisfiable(field: Field) -> Column:
    """Check that every filter on the field has a valid operand or tests for null, and that no equalities conflict."""
    operand = _operand_sql(field)
    equality_operands = _operands_sql(field, "eq")
    has_value = f"{operand} IS NOT NULL" + (
        "" if field.kind == "str" else f" AND NOT isnan({operand})"
    )
    is_null_check = "f.op = 'eq' AND f.text_value IS NULL AND f.number_value IS NULL"
    return expr(
        f"forall(filters, f -> f.field != '{field.name}' OR ({has_value}) OR ({is_null_check}))"
        f" AND forall({equality_operands}, value -> value <=> get({equality_operands}, 0))"
    )
