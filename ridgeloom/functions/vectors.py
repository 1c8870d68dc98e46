"""Column expressions for numbers and numeric arrays."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def all_columns_finite(columns: Sequence[Column | str]) -> Column:
    """Check that every column holds a finite number."""
    return reduce(operator.and_, map(is_finite, columns))


def all_finite(values: Column | str) -> Column:
    """Check that an array is non-empty and contains only finite, non-null elements. Never returns null.

    `array_contains` returns null if it finds a null element and no match. Unlike `forall`, it supports codegen.
    """
    in_range = (F.array_min(values) > -math.inf) & (F.array_max(values) < math.inf)
    return F.coalesce(~F.array_contains(values, math.nan) & in_range, F.lit(False))


def dot(left: str, right: str, width: int) -> Column:
    """Compute the dot product of two array columns in double precision, unrolled so that it supports codegen."""
    return F.expr(
        " + ".join(f"double(`{left}`[{i}]) * `{right}`[{i}]" for i in range(width))
    )


def affine(values: Column | str, coefficients: Sequence[float]) -> Column:
    """Return the intercept `coefficients[0]` plus the dot product of an array with the remaining coefficients."""
    intercept, *weights = map(float, coefficients)
    return sum(
        (F.get(values, i) * weight for i, weight in enumerate(weights)),
        F.lit(intercept),
    )


def with_bias(values: Column | str) -> Column:
    """Prepend a bias term of 1 to the array. Its coefficient is the intercept."""
    return F.concat(F.array(F.lit(1.0)), values)


def l1_distance(left: Column | str, right: Column | str) -> Column:
    """Return the sum of absolute differences between two arrays of equal length."""
    abs_diffs = F.zip_with(left, right, lambda a, b: F.abs(a.cast("double") - b))
    return F.aggregate(abs_diffs, F.lit(0.0), lambda acc, diff: acc + diff)
