"""Vectorized tokenization of a batch of texts, with a word shape and a word hash for each token."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ridgeloom.llm.texts import lengths_to_offsets, splitmix64

SPACE, LOWER, UPPER, DIGIT, MARK = range(5)
# The separator is longer than any feature's context window, so features never span two texts.
TEXT_SEPARATOR = "\n" * 4
# A word shape encodes one of these classes, a length or ASCII code, and whether whitespace precedes the token.
(
    ALL_LOWER,
    CAPITALIZED,
    ALL_UPPER,
    MIXED_CASE,
    NUMBER,
    LETTERS_AND_DIGITS,
    PUNCTUATION,
) = range(7)
SHAPE_COUNT = 7 * 128 * 2
NUMBER_LENGTH_CAP = 20
WORD_LENGTH_CAP = 3


class Tokens(NamedTuple):
    """Tokens of texts joined by TEXT_SEPARATOR. Each is an alphanumeric run or a single other non-space character."""

    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    words: np.ndarray
    in_line: np.ndarray


def _character_kinds() -> np.ndarray:
    characters = np.arange(2**16, dtype=np.uint32).view("U1")
    is_space = np.strings.isspace(characters) & (characters != "\n")
    conditions = (
        is_space,
        np.strings.isdigit(characters),
        np.strings.isupper(characters),
        np.strings.isalpha(characters),
    )
    return np.select(conditions, [SPACE, DIGIT, UPPER, LOWER], MARK).astype(np.uint8)


CHARACTER_KINDS = _character_kinds()


def tokenize(texts: Sequence[str]) -> Tokens:
    """Tokenize `texts`. Positions are code point offsets into the joined text; word hashes ignore ASCII case."""
    code_points = np.frombuffer(
        TEXT_SEPARATOR.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    kinds = CHARACTER_KINDS.take(code_points, mode="clip")
    is_alnum = (kinds != SPACE) & (kinds != MARK)
    is_token_start = kinds != SPACE
    is_token_start[1:] &= ~(is_alnum[1:] & is_alnum[:-1])
    starts = np.flatnonzero(is_token_start)
    lengths, upper_counts, digit_counts = (
        np.add.reduceat(mask, starts, dtype=np.int32)
        for mask in (kinds != SPACE, kinds == UPPER, kinds == DIGIT)
    )
    first_kind = kinds[starts]
    class_masks = {
        PUNCTUATION: first_kind == MARK,
        NUMBER: digit_counts == lengths,
        LETTERS_AND_DIGITS: digit_counts > 0,
        ALL_LOWER: upper_counts == 0,
        CAPITALIZED: (upper_counts == 1) & (first_kind == UPPER),
        ALL_UPPER: upper_counts == lengths,
    }
    shape_class = np.select(list(class_masks.values()), list(class_masks), MIXED_CASE)
    capped_lengths = np.minimum(
        lengths, np.where(digit_counts > 0, NUMBER_LENGTH_CAP, WORD_LENGTH_CAP)
    )
    code_or_length = np.where(
        first_kind == MARK, np.minimum(code_points[starts], 127), capped_lengths
    )
    shapes = (shape_class * 128 + code_or_length) * 2 + (
        (kinds[starts - 1] == SPACE) | (code_points[starts - 1] == ord("\n"))
    )

    # Summing character bigram hashes is enough to distinguish the words of a small vocabulary from all others.
    case_folded = np.where(is_alnum, code_points | 0x20, 0).astype(np.uint64)
    hashes = np.add.reduceat(
        splitmix64(case_folded << 32 | np.roll(case_folded, 1)) * is_alnum, starts
    )
    text_starts = lengths_to_offsets(
        [len(text) + len(TEXT_SEPARATOR) for text in texts]
    )[:-1] + len(TEXT_SEPARATOR)
    return Tokens(
        text_starts,
        starts,
        starts + lengths,
        shapes,
        hashes * (digit_counts == 0),
        code_points[starts] != ord("\n"),
    )
