"""Queries on headlines, word vectors and topic centers."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeloom.functions.text import tokens
from ridgeloom.jobs.resumable import refit_centers
from ridgeloom.jobs.topics import TOPIC_COUNT, discover_topics, label_new_titles
from ridgeloom.operators import topics, words
from ridgeloom.operators.kmeans import Points, fit_kmeans
from ridgeloom.operators.related import related_articles
from ridgeloom.operators.skip_gram import fit_word_vectors
from ridgeloom.plans import inputs
from ridgeloom.runtime import scratch_folder, repartition_if_needed
from ridgeloom.sources.tables import read_table, write_table

TRAINING_CUTOFF = datetime(2022, 12, 1, tzinfo=UTC)
SWEPT_TOPIC_COUNTS = (25, 50, 100, 200)


def _points(spark: SparkSession, folder: str) -> Points:
    return words.cached_title_vectors(
        inputs.titles(spark, folder), read_table(spark, folder, "word_vectors")
    )


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.saved_topics(spark, folder).assign(inputs.titles(spark, folder))


def news_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train word vectors and 100 labeled topics on all headlines, then assign each headline a topic."""
    return discover_topics(
        inputs.titles(spark, folder), scratch_folder(spark, "topics")
    )


def topic_inference_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train a topic model on headlines from before December 2022 and use it to label the remaining headlines."""
    headlines = repartition_if_needed(read_table(spark, folder, "headlines"))
    return label_new_titles(headlines, TRAINING_CUTOFF, scratch_folder(spark, "topics"))


def tokenize_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each headline's tokens and token count."""
    tokenized = read_table(spark, folder, "headlines").select(
        "title_id", tokens("title").alias("tokens")
    )
    return tokenized.withColumn("token_count", F.size("tokens"))


def explode_words(spark: SparkSession, folder: str) -> DataFrame:
    """Explode headlines into one row per token, with its headline ID and position."""
    return words.title_words(read_table(spark, folder, "headlines"))


def title_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words that meet the minimum frequency for a word vector, with their counts."""
    return words.vocabulary(read_table(spark, folder, "headlines"))


def word_vectors_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Train skip-gram word vectors on the headlines and write them to a table."""
    vectors = fit_word_vectors(read_table(spark, folder, "headlines"))
    return write_table(vectors, scratch_folder(spark, "word-vectors"))


def lookup_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the saved vector for each headline word, using a zero vector for out-of-vocabulary words."""
    counts = words.word_counts(read_table(spark, folder, "headlines"))
    return words.look_up_words(counts, read_table(spark, folder, "word_vectors"))


def embed_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each headline as the mean of its words' saved vectors."""
    vectors = words.title_vectors(
        inputs.titles(spark, folder), read_table(spark, folder, "word_vectors")
    )
    return vectors.select("title_id", "token_count", "known_tokens", "vector")


def word_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Find each saved word's five nearest neighbors by cosine similarity, excluding the word itself."""
    return topics.synonyms(read_table(spark, folder, "word_vectors"))


def related_titles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find each article's five approximate nearest neighbors without an all-pairs comparison."""
    return related_articles(
        read_table(spark, folder, "headlines"),
        read_table(spark, folder, "word_vectors"),
    )


def title_kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k-means with 100 clusters to the headline vectors and write the centers to a table."""
    [model] = fit_kmeans(_points(spark, folder), [TOPIC_COUNT])
    centers = model.to_table(spark).withColumnRenamed("member_count", "title_count")
    return write_table(centers, scratch_folder(spark, "centers"))


def title_kmeans_warm_start(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Refit the saved centers to the current headlines, preserving cluster IDs."""
    titles = inputs.titles(spark, folder)
    model = inputs.saved_topics(spark, folder)
    refitted_centers = refit_centers(
        titles, model, inputs.resolve_state_folder(spark, state)
    )
    return refitted_centers.withColumnRenamed("member_count", "title_count")


def cluster_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k-means for several values of k and report within-cluster sums of squares to help choose the topic count."""
    models = fit_kmeans(_points(spark, folder), SWEPT_TOPIC_COUNTS)
    tables = (
        model.to_table(spark).select(
            F.lit(k),
            "cluster_id",
            "center",
            "member_count",
            F.lit(float(model.costs.sum())),
        )
        for k, model in zip(SWEPT_TOPIC_COUNTS, models)
    )
    return reduce(DataFrame.union, tables).toDF(
        "k", "cluster_id", "center", "title_count", "wssse"
    )


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each headline to its nearest saved center and report the squared distance."""
    return _members(spark, folder).select("title_id", "cluster_id", "distance2")


def cluster_wssse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the headlines' within-cluster sum of squares for the saved centers, per cluster and in total."""
    return topics.cluster_costs(
        _members(spark, folder), read_table(spark, folder, "topic_centers")
    )


def label_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Label each saved center with its five nearest words."""
    model = inputs.saved_topics(spark, folder)
    return topics.label_centers(model.centers, model.word_vectors).drop("center")


def cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 25 headlines in each topic."""
    return topics.first_members(_members(spark, folder))


def infer_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each headline's topic with the saved model and report its fraction of in-vocabulary tokens."""
    labeled_titles = inputs.saved_topics(spark, folder).label(
        inputs.titles(spark, folder)
    )
    return labeled_titles.selectExpr(
        "title_id", "topic", "known_tokens / token_count AS known_share"
    )
