"""Pipeline from raw documents to the token ids of a training mix: quality filtering, deduplication, mixing, encoding.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents` and `labels` tables. All stages but
the last preserve the input columns, regardless of their names. Null text is treated as empty, text is never
truncated, and every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ridgeloom.llm.curriculum import mix_sources, number_stored_rows
from ridgeloom.llm.exact_dedup import drop_exact_duplicates
from ridgeloom.llm.groups import materialize
from ridgeloom.llm.near_dedup import drop_near_duplicates
from ridgeloom.llm.queries import (
    CURRICULUM,
    read_corpus_table,
    encode_with_digests,
    fit_quality_model,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labels in `sf_dir` and keep rows scoring at least 0.5. Without labels, keep all."""
    return fit_quality_model(spark, sf_dir).keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows with no words or no id are always kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the per-source targets in training order, using each row at most twice. Drop rows with no words."""
    return mix_sources(docs, CURRICULUM)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, into `doc_id, n_tokens, ids_sha256, decoded_sha256` and packed `ids`.

    Also appends `sequence_no`, the row's position in training order, which matches the files written by `mix`.
    """
    return encode_with_digests(
        number_stored_rows(docs, ["doc_id", "text"]), keep=["sequence_no"]
    )


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage reads the previous stage's Parquet output from the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
