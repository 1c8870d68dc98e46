"""Comma-separated flight lines. Quotes mean nothing, and fields after the 17th are ignored."""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeloom.functions.evaluation import evaluate_once, with_value
from ridgeloom.functions.parsing import parse_decimal, parse_integer
from ridgeloom.sources.text import ParsedLines


class FieldType(NamedTuple):
    """A field's column type, the pattern of its everyday spelling, and the full rule for valid text."""

    data_type: str
    usual_pattern: str
    is_valid: Callable[[Column], Column] | None = None


def _day_field_type(last: int, usual_pattern: str) -> FieldType:
    return FieldType(
        "int",
        usual_pattern,
        lambda text: parse_integer(text).between(1, last).eqNullSafe(True),
    )


_FAST_PATH_DECIMAL_PATTERN = r"-?\d+(?:\.\d*)?"

TEXT = FieldType("string", "[^,]*")
INTEGER = FieldType(
    "int", r"\d{1,9}", lambda text: parse_integer(text, "int").isNotNull()
)
DECIMAL = FieldType(
    "double", _FAST_PATH_DECIMAL_PATTERN, lambda text: parse_decimal(text).isNotNull()
)
DECIMAL_OR_NAN = FieldType(
    "double",
    _FAST_PATH_DECIMAL_PATTERN,
    lambda text: parse_decimal(text).isNotNull() | (text == "NaN"),
)

# The fields of a line, in order.
FIELDS = {
    "dom": _day_field_type(31, r"(?:[12]\d|3[01]|[1-9])"),
    "dow": _day_field_type(7, "[1-7]"),
    "carrier": TEXT,
    "tail_num": TEXT,
    "flight_num": INTEGER,
    "origin_id": TEXT,
    "origin": TEXT,
    "dest_id": TEXT,
    "dest": TEXT,
    "sched_dep": DECIMAL,
    "dep_time": DECIMAL_OR_NAN,
    "dep_delay": DECIMAL_OR_NAN,
    "sched_arr": DECIMAL,
    "arr_time": DECIMAL_OR_NAN,
    "arr_delay": DECIMAL_OR_NAN,
    "sched_elapsed": DECIMAL,
    "distance": INTEGER,
}

_TYPED_FIELDS = ", ".join(f"{name} {field.data_type}" for name, field in FIELDS.items())
PARSED_SCHEMA = (
    f"line_id bigint, {_TYPED_FIELDS}, line string, field_count int, reason string"
)

# One match clears nearly every line. In a line below this length, no run of digits overflows a double.
_FAST_PATH_LINE_PATTERN = (
    r"\A" + ",".join(field.usual_pattern for field in FIELDS.values()) + r"(?:,|\z)"
)
_FAST_PATH_MAX_LENGTH = 300


def _fields() -> Column:
    return F.split(F.coalesce("line", F.lit("")), ",", len(FIELDS) + 1)


def _first_invalid_field(fields: Column) -> Column:
    fault = F.when(F.size(fields) < len(FIELDS), "short")
    for position, (name, field) in enumerate(FIELDS.items()):
        if field.is_valid:
            fault = fault.when(~field.is_valid(F.get(fields, position)), name)
    return fault


@cache
def _rejection_reason() -> Column:
    """Null for a valid line. Only unusual lines are split and checked field by field."""
    is_usual = (F.octet_length("line") < _FAST_PATH_MAX_LENGTH) & F.col("line").rlike(
        _FAST_PATH_LINE_PATTERN
    )
    return F.when(is_usual, None).otherwise(with_value(_fields(), _first_invalid_field))


def parse_flights(lines: DataFrame) -> ParsedLines:
    """Type the valid lines and set the others aside; no line can fail the job.

    A rejected line has its `field_count` and a `reason`: 'short', or the name of its first bad field.
    """
    checked = lines.withColumn("reason", evaluate_once(_rejection_reason()))
    split = checked.withColumn(
        "fields", evaluate_once(F.when(F.isnull("reason"), _fields()))
    )
    typed = (
        f"try_cast(get(fields, {position}) AS {field.data_type}) AS {name}"
        for position, (name, field) in enumerate(FIELDS.items())
    )
    field_count = "nvl2(reason, length(line) - length(replace(line, ',')) + 1, NULL) AS field_count"
    table = split.selectExpr(
        "line_id", *typed, "nvl2(reason, line, NULL) AS line", field_count, "reason"
    )
    return ParsedLines(
        table, ["line_id", *FIELDS], ["line_id", "line", "field_count", "reason"]
    )
