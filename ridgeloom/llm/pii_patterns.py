"""Rule-based PII detection using regexes and validators: emails, IP addresses, card numbers, international phones."""

import re
from collections.abc import Iterator

Span = tuple[str, int, int]

# To keep matching linear on long runs, a local part is consumed even without a domain, and numbers only match from
# their first digit.
EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def pattern_spans(text: str) -> Iterator[Span]:
    """Yield `(kind, start, end)` for the leftmost non-overlapping matches of each PII kind that pass validation."""
    if "@" in text:
        yield from (
            ("email", *match.span())
            for match in EMAIL_PATTERN.finditer(text)
            if match[1]
        )
    if any(digit in text for digit in "0123456789"):
        yield from (
            ("ip", *match.span())
            for match in IP_PATTERN.finditer(text)
            if _is_ip(match[0])
        )
        yield from (
            ("card", *match.span())
            for match in CARD_PATTERN.finditer(text)
            if _is_card(match[0])
        )
        yield from (
            ("phone", *match.span())
            for match in PHONE_PATTERN.finditer(text)
            if 8 <= len(_digits(match[0])) <= 15
        )
