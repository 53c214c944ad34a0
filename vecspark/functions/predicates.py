"""Comparisons on scalar fields, as predicates that Spark pushes down to the scan."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, lit, when

from vecspark.schema import CollectionSchema

COMPARISONS = {
    "eq": operator.eq,
    "lt": operator.lt,
    "lte": operator.le,
    "gt": operator.gt,
    "gte": operator.ge,
}


@dataclass(frozen=True)
class Filter:
    """A single field comparison, such as ``Filter("Person", "age", "gte", 25)``.

    ``eq`` with ``None`` matches null values. Otherwise, null or NaN on either side never matches.
    Strings are compared by code point. Timestamp fields require a timezone-aware ``datetime``.
    """

    collection: str
    field: str
    op: str
    value: str | int | float | bool | Decimal | date | datetime | None

    def predicate(self, declaration: CollectionSchema) -> Column:
        """Build the filter's boolean column. Raise ``ValueError`` if it is invalid for the collection schema."""
        if self.collection != declaration.name:
            raise ValueError(
                f"A filter on {self.collection} cannot be applied to {declaration.name}"
            )
        if self.op not in COMPARISONS:
            raise ValueError(
                f"Unknown comparison {self.op!r}; expected one of {list(COMPARISONS)}"
            )
        field = declaration.scalar(self.field)
        column = col(field.name)
        if self.value is None:
            return column.isNull() if self.op == "eq" else lit(False)
        if _get_comparison_type(self.value) != (
            field.kind if field.travels_as_text else "number"
        ):
            raise ValueError(
                f"Field {field.name} of kind {field.kind} cannot be compared with {self.value!r}"
            )
        if not field.travels_as_text and math.isnan(self.value):
            return lit(False)
        condition = COMPARISONS[self.op](column, lit(self.value))
        # Spark treats NaN as greater than every number, so exclude it explicitly.
        return condition & ~isnan(column) if field.kind == "float" else condition


def _get_comparison_type(value: object) -> str | None:
    if isinstance(value, datetime):
        return "timestamp" if value.tzinfo else None
    if isinstance(value, date):
        return "date"
    return "str" if isinstance(value, str) else "number"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def first_matching_reason(*checks: tuple[Column, str | Column]) -> Column:
    """Return the reason from the first ``(condition, reason)`` pair whose condition is true, or null."""
    return coalesce(
        *[when(condition, reason) for condition, reason in checks],
        lit(None).cast("string"),
    )
