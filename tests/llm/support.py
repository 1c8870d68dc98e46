"""Test data builders and helpers for the corpus tests. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeloom.runtime import frame_from_rows

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row digest claim key salt members id group clique weight position positions words word gram size draw slice "
    "score kept spans ids name label template diagonal bloom_block bloom_cells row_key component n_tokens a.b"
).split()


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        frame_from_rows(spark, rows, schema).repartition(3).select("*", *extra_columns)
    )


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeinorsthl", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def odd_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return rows covering null, empty and blank text, a duplicate row, a null ID and a very long text."""
    duplicate_row = (4, "Twice the same row, naïve 漢字 🙂")
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        duplicate_row,
        duplicate_row,
        (None, "no id at all"),
        (5, generate_text(5, long_text_words)),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in node_ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
