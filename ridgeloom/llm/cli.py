"""Commands that apply one corpus operator to a Parquet table and write the result to a new table."""

from pyspark.sql import DataFrame, SparkSession

from ridgeloom.llm import bpe, curriculum, token_counts
from ridgeloom.llm.embedding_dedup import embedding_duplicates
from ridgeloom.llm.exact_dedup import drop_exact_duplicates
from ridgeloom.llm.html_text import ContentScorer, label_by_markup
from ridgeloom.llm.licenses import license_spans
from ridgeloom.llm.near_dedup import drop_near_duplicates
from ridgeloom.llm.pii import PiiTagger, detect_pii
from ridgeloom.llm.pii_examples import starter_examples
from ridgeloom.llm.quality import QualityModel
from ridgeloom.sources.tables import write_table


def extract_text(
    spark: SparkSession, pages: str, output: str, labelled: str = ""
) -> DataFrame:
    """Replace each page's HTML with its main text, training on labelled pages or on labels inferred from markup."""
    pages_df = spark.read.parquet(pages)
    scorer = ContentScorer.fit(
        spark.read.parquet(labelled) if labelled else label_by_markup(pages_df)
    )
    return write_table(
        pages_df.withColumn("text", scorer.main_text()).drop("html"), output
    )


def redact(
    spark: SparkSession, docs: str, output: str, examples: str = ""
) -> DataFrame:
    """Detect and redact PII, training on a table of labelled spans or on the built-in synthetic examples."""
    tagger = PiiTagger.fit(
        spark.read.parquet(examples) if examples else starter_examples(spark)
    )
    return write_table(
        detect_pii(spark.read.parquet(docs), tagger, redact=True), output
    )


def find_licenses(spark: SparkSession, docs: str, output: str) -> DataFrame:
    """List the spans in which documents name or quote a license."""
    return write_table(license_spans(spark.read.parquet(docs)), output)


def filter_quality(
    spark: SparkSession, docs: str, labels: str, output: str, least: float = 0.5
) -> DataFrame:
    """Train a quality model on the labelled documents and keep all documents that meet the minimum score."""
    docs_df = spark.read.parquet(docs)
    return write_table(
        QualityModel.fit(docs_df, spark.read.parquet(labels)).keep_good(docs_df, least),
        output,
    )


def drop_copies(
    spark: SparkSession, docs: str, output: str, near: bool = False
) -> DataFrame:
    """Deduplicate documents, keeping one from each group of exact or near duplicates."""
    return write_table(
        (drop_near_duplicates if near else drop_exact_duplicates)(
            spark.read.parquet(docs)
        ),
        output,
    )


def group_embeddings(
    spark: SparkSession, embeddings: str, output: str, cosine: float = 0.9
) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity at or above the threshold."""
    return write_table(
        embedding_duplicates(spark.read.parquet(embeddings), cosine), output
    )


def mix(
    spark: SparkSession,
    docs: str,
    output: str,
    weights: str,
    volume: float = 1.0,
    epochs: int = 1,
) -> DataFrame:
    """Order documents for training by weight schedules such as 'web=3:1,books=1:2:4'. Unlisted sources have weight 1."""
    entries = (entry.rpartition("=") for entry in weights.split(","))
    schedules = {
        source: list(map(float, schedule.split(":"))) for source, _, schedule in entries
    }
    plan = curriculum.Curriculum(
        lambda index, source: schedules.get(source, [1.0]), volume, epochs
    )
    return write_table(curriculum.mix_sources(spark.read.parquet(docs), plan), output)


def count_tokens(
    spark: SparkSession, docs: str, tokenizer: str, output: str
) -> DataFrame:
    """Count each document's tokens with a .json or .model tokenizer."""
    return write_table(
        token_counts.count_tokens(spark.read.parquet(docs), tokenizer), output
    )


def encode(
    spark: SparkSession, docs: str, ranks: str, output: str, packed: bool = False
) -> DataFrame:
    """Encode documents as token ids using a byte-level BPE ranks file."""
    return write_table(
        bpe.encode_texts(spark.read.parquet(docs), ranks, packed=packed), output
    )


def decode(spark: SparkSession, encoded: str, ranks: str, output: str) -> DataFrame:
    """Decode arrays of token ids back into bytes."""
    return write_table(bpe.decode_ids(spark.read.parquet(encoded), ranks), output)


COMMANDS = (
    extract_text,
    redact,
    find_licenses,
    filter_quality,
    drop_copies,
    group_embeddings,
    mix,
    count_tokens,
    encode,
    decode,
)
