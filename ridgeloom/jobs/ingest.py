"""Ingestion of `line_id, line` rows from text files or a table into typed tables, quarantining malformed lines.

Each line is parsed once. Typed rows go to `lines/status=accepted` in the output folder. Malformed lines go to
`lines/status=quarantine` unchanged, with a rejection reason. In `strict` mode, they raise an error instead.
"""

from pyspark.sql import DataFrame

from ridgeloom.operators.catalog import current_catalog
from ridgeloom.operators.ratings import split_ratings
from ridgeloom.sources.flight_files import parse_flights
from ridgeloom.sources.movie_files import parse_movies, parse_ratings
from ridgeloom.sources.tables import write_table
from ridgeloom.sources.text import ParsedLines


def _write_parsed_lines(
    parsed: ParsedLines, folder: str, strict: bool = False
) -> ParsedLines:
    return (parsed.clean() if strict else parsed).written(f"{folder}/lines")


def load_ratings(lines: DataFrame, folder: str, strict: bool = False) -> DataFrame:
    """Ingest rating lines and return the parsed ratings."""
    return _write_parsed_lines(parse_ratings(lines), folder, strict).rows


def load_catalog(lines: DataFrame, folder: str, strict: bool = False) -> DataFrame:
    """Ingest catalog lines, then write and return the `catalog`, keeping the last valid record for each movie."""
    return write_table(
        current_catalog(
            _write_parsed_lines(parse_movies(lines), folder, strict).rows, "line_id"
        ),
        f"{folder}/catalog",
    )


def load_flights(lines: DataFrame, folder: str) -> ParsedLines:
    """Ingest flight lines and return the written records, both accepted and quarantined."""
    return _write_parsed_lines(parse_flights(lines), folder)


def write_splits(ratings: DataFrame, folder: str) -> DataFrame:
    """Write the train, validation and test splits in one pass, partitioned by `split_name`, and return all rows."""
    return write_table(split_ratings(ratings), folder, partition_by="split_name")
