"""Column expressions for titles and genre strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(title: Column | str) -> Column:
    """Trim trailing spaces and split on each space, preserving empty tokens, case and punctuation.

    A blank or null title yields a single empty token.
    """
    return F.split(F.rtrim(F.coalesce(title, F.lit(""))), " ")


def normalize_case(text: Column | str) -> Column:
    """Lowercase text for case-insensitive matching, treating null as the empty string."""
    return F.lower(F.coalesce(text, F.lit("")))


def genre_names(genres: Column) -> Column:
    """Split a '|'-delimited string into distinct genres, dropping trailing empty elements.

    An empty string yields one empty element. Null or a string of only delimiters yields null.
    """
    trimmed = F.rtrim(genres, F.lit("|"))
    return F.when(
        (genres == "") | (trimmed != ""), F.array_distinct(F.split(trimmed, r"\|"))
    )


def short_substrings(text: Column | str, max_length: int) -> Column:
    """Return all distinct substrings of at most `max_length` characters, including the empty string."""
    patterns = (
        F.lit(f"(?s)(?=(.{{{length}}}))") for length in range(1, max_length + 1)
    )
    ngrams = (F.regexp_extract_all(text, pattern, 1) for pattern in patterns)
    return F.array_distinct(F.concat(F.array(F.lit("")), *ngrams))
