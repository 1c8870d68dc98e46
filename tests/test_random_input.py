"""Fuzz tests comparing parsers and matchers with pure-Python reference implementations on synthetic text."""

import math
import random
from ridgeloom.operators.words import title_words
from ridgeloom.runtime import frame_from_rows
from ridgeloom.sources.flight_files import FIELDS, parse_flights
from tests.odd_tables import VALID_FLIGHT_LINE
from tests.support import rows

NUMBER_FRAGMENTS = [
    *"0019+-.eE ",
    "31",
    "NaN",
    "inf",
    "d",
    "\t",
    "\n",
    "\r",
    "٣",
    "2147483648",
    "0" * 25,
    "9" * 320,
]
TEXT_FRAGMENTS = [*"aAbΣς İ|%.\\\n", "é", "É", "😀"]


def generate_fuzz_string(rng, fragments, max_fragments):
    return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))


def scrambled_lines(fields, separator, count=20_000):
    rng = random.Random(0)
    fragments = [*NUMBER_FRAGMENTS, separator[0]]
    mutation_rate = 1.5 / len(fields)
    return [
        separator.join(
            (
                generate_fuzz_string(rng, fragments, 4)
                if rng.random() < mutation_rate
                else field
            )
            for field in fields
        )
        for _ in range(count)
    ]


def reference_parse_integer(text, min_value=-(2**63), max_value=2**63 - 1):
    digits = text[1:] if text[:1] in ("+", "-") else text
    return (
        int(text)
        if digits.isascii() and digits.isdigit() and min_value <= int(text) <= max_value
        else None
    )


def reference_parse_decimal(text):
    try:
        value = float(text)
    except ValueError:
        return None
    return (
        value
        if set(text.strip(" ")) <= set("0123456789+-.eE") and math.isfinite(value)
        else None
    )


def reference_parse_flight_field(name, text):
    if name in ("dom", "dow"):
        return reference_parse_integer(text, 1, 31 if name == "dom" else 7)
    if name in ("flight_num", "distance"):
        return reference_parse_integer(text, -(2**31), 2**31 - 1)
    if name.startswith(("dep_", "arr_")) and text == "NaN":
        return text
    return (
        reference_parse_decimal(text)
        if name.startswith(("dep_", "arr_", "sched_"))
        else text
    )


def test_flight_parser_matches_reference(spark):
    lines = scrambled_lines(VALID_FLIGHT_LINE.split(","), ",")
    expected_valid = []
    expected_rejected = []
    for line_id, line in enumerate(lines):
        values = {
            name: reference_parse_flight_field(name, text)
            for name, text in zip(FIELDS, line.split(","))
        }
        errors = (
            ["short"]
            if len(values) < 17
            else [name for name, value in values.items() if value is None]
        )
        if errors:
            expected_rejected.append((line_id, line, line.count(",") + 1, errors[0]))
        else:
            expected_valid.append((line_id, *values.values()))
    parsed = parse_flights(
        frame_from_rows(spark, list(enumerate(lines)), "line_id bigint, line string")
    )
    assert rows(parsed.rejected) == expected_rejected
    assert [
        tuple("NaN" if value != value else value for value in row)
        for row in rows(parsed.rows)
    ] == expected_valid
