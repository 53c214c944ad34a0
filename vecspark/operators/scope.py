"""Search filters parameterized by per-query column values."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, isnull, lit
from pyspark.sql.types import DoubleType, FloatType, StructField

from vecspark.functions.matrices import to_contiguous_array
from vecspark.functions.predicates import COMPARISONS, all_of

RANGE_OPS = ("lt", "lte", "gt", "gte")

_FLOAT_TYPES = (FloatType, DoubleType)


@dataclass(frozen=True)
class Bound:
    """A range predicate that compares the record's ``field`` to the query's ``operand`` column using ``op``.

    Null and NaN never match, except that a null operand disables an ``optional`` bound.
    """

    field: str
    op: str
    operand: str
    optional: bool = False

    def __post_init__(self) -> None:
        if self.op not in RANGE_OPS:
            raise ValueError(f"Unknown bound {self.op!r}; expected one of {RANGE_OPS}")

    @property
    def is_lower(self) -> bool:
        return self.op in ("gt", "gte")


class EncodedRange(NamedTuple):
    """A field encoded as order-preserving integers. A record matches a query if ``low <= value <= high``."""

    values: np.ndarray
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class Scope:
    """Per-query record filters: null-safe equality on the ``same`` columns and the range predicates in ``bounds``.

    Equality columns are shuffle keys, so a query is only compared to records in its own group.
    Range predicates are evaluated inside tasks.
    """

    same: tuple[str, ...] = ()
    bounds: tuple[Bound, ...] = ()

    @property
    def bounded_fields(self) -> list[str]:
        return list(dict.fromkeys(bound.field for bound in self.bounds))

    @property
    def record_columns(self) -> list[str]:
        return list(dict.fromkeys([*self.same, *self.bounded_fields]))

    @property
    def query_columns(self) -> list[str]:
        return list(
            dict.fromkeys([*self.same, *(bound.operand for bound in self.bounds)])
        )

    def bounds_on(self, field: str) -> list[Bound]:
        return [bound for bound in self.bounds if bound.field == field]

    def align(
        self, queries: DataFrame, records: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Cast compared columns to a common type and drop queries that cannot match any record."""
        for field in self.record_columns:
            operands = [bound.operand for bound in self.bounds_on(field)]
            operands += [field] if field in self.same else []
            common_type = records.schema[field].dataType
            if any(
                queries.schema[operand].dataType != common_type for operand in operands
            ):
                common_type = (
                    queries.select(coalesce(*operands, lit(None).cast(common_type)))
                    .schema[0]
                    .dataType
                )
                queries = queries.withColumns(
                    {operand: col(operand).cast(common_type) for operand in operands}
                )
                records = records.withColumn(field, col(field).cast(common_type))
            if isinstance(common_type, _FLOAT_TYPES):
                for operand in operands:
                    queries = queries.filter(~isnan(operand))
                if field in self.same:
                    zero_normalized = col(field) + lit(0).cast(common_type)
                    queries, records = (
                        df.withColumn(field, zero_normalized)
                        for df in (queries, records)
                    )
        for bound in self.bounds:
            if not bound.optional:
                queries = queries.filter(col(bound.operand).isNotNull())
        return queries, records

    def admits(self, record_field: StructField) -> Column:
        """Return a predicate that is true where the record struct passes the filters of an aligned query."""
        record = col(record_field.name)
        predicates = [record[name].eqNullSafe(col(name)) for name in self.same]
        for bound in self.bounds:
            in_range = COMPARISONS[bound.op](record[bound.field], col(bound.operand))
            if isinstance(record_field.dataType[bound.field].dataType, _FLOAT_TYPES):
                in_range &= ~isnan(record[bound.field])
            predicates.append(isnull(bound.operand) | in_range)
        return all_of(predicates)

    def ranges(self, queries: pa.Table, records: pa.Table) -> list[EncodedRange]:
        """Rank-encode each field and its bounds. Missing values map to 0, which only unbounded queries match."""
        return [self._range(field, queries, records) for field in self.bounded_fields]

    def _range(self, field: str, queries: pa.Table, records: pa.Table) -> EncodedRange:
        bounds = self.bounds_on(field)
        values = pa.concat_arrays(
            [
                to_contiguous_array(records[field]),
                *(to_contiguous_array(queries[bound.operand]) for bound in bounds),
            ]
        )
        ranks = pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int32)
        ranks[values.is_null(nan_is_null=True).to_numpy(zero_copy_only=False)] = 0
        low = np.zeros(queries.num_rows, np.int32)
        high = np.full(queries.num_rows, len(values), np.int32)
        for bound, operand_ranks in zip(
            bounds, ranks[records.num_rows :].reshape(len(bounds), -1)
        ):
            has_operand = operand_ranks > 0
            strict_offset = int(bound.op in ("lt", "gt"))
            if bound.is_lower:
                low[has_operand] = np.maximum(
                    low[has_operand], operand_ranks[has_operand] + strict_offset
                )
            else:
                low[has_operand] = np.maximum(low[has_operand], 1)
                high[has_operand] = np.minimum(
                    high[has_operand], operand_ranks[has_operand] - strict_offset
                )
        return EncodedRange(ranks[: records.num_rows], low, high)


def compute_range_mask(
    ranges: list[EncodedRange], query_rows: np.ndarray, record_rows: np.ndarray
) -> np.ndarray:
    """Return a query-by-record boolean mask that is true where the record satisfies all of the query's bounds."""
    mask = np.ones((len(query_rows), len(record_rows)), bool)
    for values, low, high in ranges:
        bounded = np.flatnonzero(low[query_rows])
        if len(bounded):
            rows = query_rows[bounded]
            record_values = values[record_rows]
            mask[bounded] &= (low[rows, None] <= record_values) & (
                record_values <= high[rows, None]
            )
    return mask
