"""Predefined corpus queries. Each takes a SparkSession and a folder of Parquet tables, and processes a full table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeloom.llm import embedding_dedup, exact_dedup, near_dedup
from ridgeloom.llm.bpe import encode_texts
from ridgeloom.llm.curriculum import Curriculum, round_robin, place_documents
from ridgeloom.llm.groups import materialize
from ridgeloom.llm.html_text import ContentScorer, label_by_markup
from ridgeloom.llm.licenses import scan_licenses
from ridgeloom.llm.pii import PATTERN_KINDS, PiiTagger, detect_pii
from ridgeloom.llm.pii_examples import starter_examples
from ridgeloom.llm.quality import QualityModel
from ridgeloom.llm.token_counts import count_tokens, tokenizer_file
from ridgeloom.runtime import repartition_if_needed

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BYTES = 8 * 2**20
# Sources are assigned average weights of 3, 1 and 2 round-robin. During training the first weight decays, the second
# increases and the third stays constant.
CURRICULUM = Curriculum(
    round_robin((4, 3, 2), (0.5, 1, 1.5), (2,)), volume=1.5, max_epochs=2
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` without enforcing a schema.

    Also lowers the session's Arrow batch size limit unless one is already set. Executors hold several off-heap
    copies of each batch, and Spark's default lets a batch of documents grow to tens of megabytes.
    """
    if spark.conf.get(ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BYTES_SETTING, ARROW_BYTES)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from quality model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality model on the documents and labels in `folder`, excluding the holdout set."""
    labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    return QualityModel.fit(
        read_corpus_table(spark, folder, "documents"), labels, metadata=["n_chars"]
    )


def encode_with_digests(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each document's packed token `ids`, token count, and SHA-256 digests of the ids and decoded bytes."""
    encoded = encode_texts(
        repartition_if_needed(docs),
        tokenizer_file(ENCODING_RANKS),
        packed=True,
        round_trip=True,
        keep=keep,
    )
    return encoded.selectExpr(
        "doc_id",
        "octet_length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
        *keep,
    )


def pii_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex-detected ones."""
    tagger = PiiTagger.fit(starter_examples(spark))
    detections = detect_pii(
        repartition_if_needed(read_corpus_table(spark, folder, "documents")), tagger
    )
    regex_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(regex_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(format_spans(regex_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main content, using token weights learned from pages whose markup identifies it."""
    pages = read_corpus_table(spark, folder, "pages")
    scorer = ContentScorer.fit(materialize(label_by_markup(pages), "labelled-pages"))
    texts = repartition_if_needed(pages).select(
        "page_id", "url", scorer.main_text().alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    scanned = scan_licenses(read_corpus_table(spark, folder, "documents"))
    return scanned.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context window."""
    counts = count_tokens(
        repartition_if_needed(read_corpus_table(spark, folder, "documents")),
        tokenizer_file(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of embeddings linked by a cosine similarity of at least 0.9."""
    return embedding_dedup.embedding_duplicates(
        read_corpus_table(spark, folder, "embeddings")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes."""
    return encode_with_digests(read_corpus_table(spark, folder, "documents")).drop(
        "ids"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return near_dedup.near_duplicates(
        repartition_if_needed(read_corpus_table(spark, folder, "documents"))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted class and holdout flag."""
    score = fit_quality_model(spark, folder).score().alias("score")
    scored = repartition_if_needed(
        read_corpus_table(spark, folder, "documents")
    ).select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_dedup.exact_duplicates(read_corpus_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, and its first and last training positions."""
    return place_documents(
        read_corpus_table(spark, folder, "documents"), CURRICULUM
    ).selectExpr(
        *("doc_id", "size", "source_size", "target"),
        "size * cardinality(positions) AS taken",
        "array_min(positions) AS first_position",
        "array_max(positions) AS last_position",
    )
