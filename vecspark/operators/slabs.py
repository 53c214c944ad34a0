"""Quantile binning of scalar fields, which maps a range predicate to a contiguous range of join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    lit,
    struct,
    when,
)

from vecspark.functions.matrices import to_contiguous_array
from vecspark.operators.scope import Scope
from vecspark.plans.bounded import training_sample

_MAX_BINS = 16_384
_SAMPLES_PER_BIN = 16


@dataclass(frozen=True)
class RangeBins:
    """Bin edges that split each bounded field of a scope into approximately equal-frequency bins.

    The edges are estimated from a sample. They affect load balancing only, never the results.
    """

    scope: Scope
    cuts: dict[str, np.ndarray]

    @classmethod
    def sampled(
        cls,
        records: DataFrame,
        key_columns: Sequence[str],
        num_rows: int,
        scope: Scope,
        num_bins: int,
    ) -> RangeBins:
        sample_size = _SAMPLES_PER_BIN * min(num_bins, _MAX_BINS)
        projected = records.select(
            *dict.fromkeys([*key_columns, *scope.bounded_fields])
        )
        sample = training_sample(projected, key_columns, num_rows, sample_size, seed=0)
        values_by_field = {
            field: _comparable(to_contiguous_array(sample[field]))[1]
            for field in scope.bounded_fields
        }
        return cls(
            scope,
            {
                field: np.sort(values)[::_SAMPLES_PER_BIN]
                for field, values in values_by_field.items()
            },
        )

    def number(self, field: str, column: str, side: str = "right") -> Column:
        """Return each value's bin index using the bin edges of ``field``, or null if the value is missing.

        With ``side="left"``, a value that equals an edge falls in the bin below that edge.
        """
        edges = self.cuts[field]

        @arrow_udf("long")
        def find_bin_index(values: pa.Array) -> pa.Array:
            is_valid, valid_values = _comparable(values)
            bin_indices = np.zeros(len(values), np.int64)
            bin_indices[is_valid] = np.searchsorted(edges, valid_values, side)
            return pa.array(bin_indices, mask=~is_valid)

        return find_bin_index(column)

    def record_keys(self) -> Column:
        """Return a record's bin key for each bounded field. Each field has its own disjoint key range."""
        return array(
            *[self._first_key(field) + self.number(field, field) for field in self.cuts]
        )

    def narrowest_run(self) -> Column:
        """Return the ``length`` and ``first`` key of the narrowest bin range that covers all of a query's matches.

        The length is less than 1 if nothing can match. The struct is null for an unbounded query.
        """
        bin_ranges = []
        for field, edges in self.cuts.items():
            lower_bins = [lit(0)]
            upper_bins = [lit(len(edges))]
            for bound in self.scope.bounds_on(field):
                bin_index = self.number(
                    field,
                    bound.operand,
                    "left" if bound.op in ("gte", "lt") else "right",
                )
                (lower_bins if bound.is_lower else upper_bins).append(bin_index)
            first = array_max(array(*lower_bins))
            last = array_min(array(*upper_bins))
            bin_range = struct(
                (last - first + 1).alias("length"),
                (self._first_key(field) + first).alias("first"),
            )
            bin_ranges.append(
                when(
                    coalesce(
                        *[bound.operand for bound in self.scope.bounds_on(field)]
                    ).isNotNull(),
                    bin_range,
                )
            )
        return array_min(array(*bin_ranges))

    def _first_key(self, field: str) -> Column:
        return lit(list(self.cuts).index(field) * (_MAX_BINS + 1)).cast("long")


def _comparable(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that are neither null nor NaN, along with those values."""
    is_valid = ~values.is_null(nan_is_null=True).to_numpy(zero_copy_only=False)
    return is_valid, values.filter(is_valid).to_numpy(zero_copy_only=False)
