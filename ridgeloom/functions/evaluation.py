"""Wrappers that control how, and how often, Spark evaluates an expression without changing its value."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a one-row generator, so Spark doesn't inline it at every use in downstream filters."""
    return F.explode(F.array(value))


def with_value(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return `expression(value)`, evaluating `value` once and only for rows that reach this expression."""
    return F.transform(F.array(value), expression)[0]


def without_codegen(expression: Column) -> Column:
    """Exclude a very large expression from code generation to avoid the JVM method size limit."""
    return with_value(F.lit(0), lambda _: expression)
