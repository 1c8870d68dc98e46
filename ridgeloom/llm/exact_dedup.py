"""Two-pass exact deduplication using only DataFrame operations.

The first pass hashes the texts and builds a Bloom filter of the hashes seen more than once. The second probes it:
candidate duplicates are grouped by their full SHA-256, and all other rows bypass the aggregation.

Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank texts all match.
Each group keeps the row with the most code points, breaking ties by smallest id with nulls last.
Among fully identical rows, exactly one is kept. Empty input produces empty output.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeloom.llm.bloom import BloomFilter
from ridgeloom.llm.groups import join_groups, materialize
from ridgeloom.llm.texts import text_or_empty

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _digest(text_col: str) -> Column:
    normalized = reduce(
        lambda text, char: F.replace(text, F.lit(char)),
        WHITE_SPACE,
        text_or_empty(text_col),
    )
    return F.unhex(F.sha2(normalized, 256)).alias("digest")


def _dedup_sort_key(id_col: str, text_col: str, tie_breaker: Column) -> Column:
    """Build a sort key whose minimum identifies the row to keep in each duplicate group."""
    doc_id = F.col(id_col).cast("long")
    neg_length = -F.length(text_or_empty(text_col))
    fields = {
        "shortness": neg_length,
        "unnamed": doc_id.isNull(),
        "doc_id": doc_id,
        "tie_break": tie_breaker,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "claim"
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept, text_sha256` for every row of `docs`. Other columns are ignored."""
    numbered = docs.select(
        _digest(text_col),
        _dedup_sort_key(id_col, text_col, F.monotonically_increasing_id()),
    )
    # Materialize so the nondeterministic row ids that distinguish identical rows cannot change on recomputation.
    fingerprints = materialize(numbered, "fingerprints")
    key = F.xxhash64("digest")
    candidates, unique_rows = BloomFilter.of_repeats(fingerprints, key).split(
        fingerprints, key
    )

    groups = candidates.groupBy("digest").agg(
        F.min("claim").alias("winner"), F.count("*").alias("members")
    )
    with_row_no = candidates.withColumn("row_no", F.col("claim.tie_break"))
    joined = join_groups(
        with_row_no, materialize(groups, "copy-groups"), "digest", "row_no"
    ).drop("row_no")
    singletons = unique_rows.withColumns(
        {"winner": F.col("claim"), "members": F.lit(1).cast("long")}
    )
    return joined.unionByName(singletons).select(
        F.col("claim.doc_id").alias("doc_id"),
        F.col("winner.doc_id").alias("keep_id"),
        F.col("members").alias("group_size"),
        (F.col("claim.tie_break") == F.col("winner.tie_break")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate `docs` by text, preserving all columns regardless of their names."""
    key = F.xxhash64("digest")
    hashes = materialize(
        docs.select(_digest(text_col)).select(key.alias("key")), "fingerprints"
    )
    sort_key = _dedup_sort_key(id_col, text_col, F.xxhash64(text_or_empty(text_col)))
    rows = docs.select(F.struct("*").alias("row"), _digest(text_col), sort_key)
    candidates, unique_rows = BloomFilter.of_repeats(hashes, F.col("key")).split(
        rows, key
    )
    deduplicated = candidates.groupBy("digest").agg(
        F.min_by("row", "claim").alias("row")
    )
    return unique_rows.select("row").union(deduplicated.select("row")).select("row.*")
