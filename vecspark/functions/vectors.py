"""Vector arithmetic as built-in column expressions, always in double precision.

The second operand of a distance function is either a column or a constant vector given as a list or NumPy array.
Operands are assumed to be valid and of equal length; check them with ``is_usable``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    array_size,
    arrays_overlap,
    coalesce,
    forall,
    from_json,
    greatest,
    isnan,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

# Two numbers a and b are close if abs(a - b) <= ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * abs(b).
ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5

INFINITY = float("inf")

Operand = Column | Sequence[float] | np.ndarray


def literal_array(
    values: Sequence | np.ndarray, element_type: str = "double"
) -> Column:
    """Build an array column of finite constants from a single literal, regardless of length."""
    return from_json(
        lit(json.dumps(np.asarray(values).tolist())), f"array<{element_type}>"
    )


def is_finite(vector: Column) -> Column:
    """Check that the vector is not null and has no null, NaN or infinite elements. Never returns null."""
    return _contains_none_of(vector, "NaN", "Infinity", "-Infinity")


def has_no_null_or_nan(vector: Column) -> Column:
    """Like ``is_finite``, but infinite elements are allowed."""
    return _contains_none_of(vector, "NaN")


def is_usable(vector: Column, dim: int, nonzero: bool = False) -> Column:
    """Check that the vector has exactly ``dim`` finite elements, not all zero if ``nonzero`` is set. Never returns null."""
    is_valid = (size(vector) == dim) & is_finite(vector)
    return is_valid & (vector != _zero_vector(dim)) if nonzero else is_valid


def dimension(vector: Column) -> Column:
    """Return the number of elements, or null for a null vector."""
    return array_size(vector)


def dot(left: Column, right: Operand) -> Column:
    return _sum(
        zip_with(_to_double_array(left), _to_double_array(right), lambda a, b: a * b)
    )


def norm(vector: Column) -> Column:
    """Return the L2 norm, or null if any element is null or not finite."""
    return when(is_finite(vector), sqrt(_sum_of_squares(_to_double_array(vector))))


def scale_by_max_abs(vector: Column) -> Column:
    """Divide the vector by its maximum absolute value. Positive multiples give bitwise-identical results."""
    return _divide(vector, greatest(array_max(vector), -array_min(vector)))


def normalize(vector: Column) -> Column:
    """Return the L2-normalized vector, or null if it is all zero or not finite."""
    unit_vector = _evaluate_once(
        scale_by_max_abs(vector),
        lambda scaled: _divide(scaled, sqrt(_sum_of_squares(scaled))),
    )
    return when(is_finite(vector) & (vector != _zero_vector(size(vector))), unit_vector)


def squared_euclidean(left: Column, right: Operand) -> Column:
    return _sum_of_squares(
        zip_with(_to_double_array(left), _to_double_array(right), lambda a, b: a - b)
    )


def euclidean(left: Column, right: Operand) -> Column:
    return sqrt(squared_euclidean(left, right))


def cosine(left: Column, right: Operand) -> Column:
    """Return the cosine similarity in [-1, 1], or null if either vector is all zero. Positive multiples score identically."""
    if isinstance(right, Column):
        right_unit = normalize(right)
    else:
        right_norm = np.linalg.norm(np.asarray(right, dtype=float))
        right_unit = (
            literal_array(np.asarray(right) / right_norm) if right_norm else lit(None)
        )

    def clip(value: Column) -> Column:
        return when(value > 1, 1.0).when(value < -1, -1.0).otherwise(value)

    return _evaluate_once(
        _evaluate_once(
            scale_by_max_abs(left),
            lambda a: try_divide(dot(a, right_unit), sqrt(_sum_of_squares(a))),
        ),
        clip,
    )


def angular_from_cosine(similarity: Column) -> Column:
    """Convert cosine similarity to the Euclidean distance between the corresponding unit vectors."""
    return sqrt(2 - 2 * similarity)


def angular(left: Column, right: Operand) -> Column:
    return angular_from_cosine(cosine(left, right))


def all_close(left: Column, right: Operand) -> Column:
    """Check that the vectors are element-wise equal within a tolerance relative to ``right``. Never returns null.

    An infinity matches only itself; NaN and null elements never match.
    """

    def is_close(a: Column, b: Column) -> Column:
        within_tolerance = F.abs(
            a - b
        ) <= ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(b)
        return ~isnan(b) & ((a == b) | (within_tolerance & (F.abs(b) < INFINITY)))

    return coalesce(
        forall(
            zip_with(_to_double_array(left), _to_double_array(right), is_close),
            lambda x: x,
        ),
        lit(False),
    )


def _contains_none_of(vector: Column, *values: str) -> Column:
    # arrays_overlap returns null if there is no overlap and the vector contains a null; coalesce maps that to false.
    return coalesce(
        ~arrays_overlap(vector, lit(list(values)).cast("array<float>")), lit(False)
    )


def _zero_vector(dim: int | Column) -> Column:
    return array_repeat(lit(0).cast("float"), dim)


def _to_double_array(vector: Operand) -> Column:
    return (
        vector.cast("array<double>")
        if isinstance(vector, Column)
        else literal_array(vector)
    )


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _sum_of_squares(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x * x)


def _divide(vector: Column, divisor: Column) -> Column:
    return _evaluate_once(
        divisor.cast("double"),
        lambda denominator: when(
            denominator != 0, transform(vector, lambda x: x / denominator)
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``. If inlined, Spark would re-evaluate it for every element."""
    return transform(array(value), lambda x: func(x))[0]
