"""Strict number parsing. A plain cast also accepts padded integers, 'inf' and suffixes such as '1d'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridgeloom.functions.vectors import is_finite

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as `data_type`. Return null for invalid input or on overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing surrounding spaces. Return null for invalid input."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(value), value)
