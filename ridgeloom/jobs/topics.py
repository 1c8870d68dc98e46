"""Topic modeling of news titles, and topic assignment for new texts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeloom.operators.kmeans import fit_kmeans
from ridgeloom.operators.skip_gram import SkipGramSettings, fit_word_vectors
from ridgeloom.operators.topics import TopicModel, first_members, label_centers
from ridgeloom.operators.words import cached_title_vectors
from ridgeloom.runtime import frame_from_rows
from ridgeloom.sources.folders import require_path_absent
from ridgeloom.sources.tables import write_table, write_tables

# Default number of topics and maximum number of k-means iterations.
TOPIC_COUNT = 100
MAX_ITERATIONS = 25


def train_topic_model(
    titles: DataFrame,
    folder: str,
    k: int = TOPIC_COUNT,
    settings: SkipGramSettings = SkipGramSettings(),
) -> TopicModel:
    """Train word vectors, cluster the titles by their mean word vector, and label the clusters.

    Writes `word_vectors`, `centers` with their topics, and a `report` with the within-cluster
    sum of squares to a new folder.
    """
    spark = titles.sparkSession
    require_path_absent(spark, folder)
    word_vectors = write_table(
        fit_word_vectors(titles, settings), f"{folder}/word_vectors"
    )
    title_vectors = cached_title_vectors(titles, word_vectors, settings.dimensions)
    [fit] = fit_kmeans(title_vectors, [k], MAX_ITERATIONS, seed=settings.seed)
    summary = (int(fit.counts.sum()), len(fit.centers), fit.costs.sum())
    outputs = write_tables(
        folder,
        centers=label_centers(fit.to_table(spark), word_vectors).withColumnRenamed(
            "member_count", "title_count"
        ),
        report=frame_from_rows(
            spark, [summary], "title_count bigint, cluster_count int, wssse double"
        ),
    )
    return TopicModel(word_vectors, outputs["centers"], settings.dimensions)


def discover_topics(
    titles: DataFrame,
    folder: str,
    k: int = TOPIC_COUNT,
    settings: SkipGramSettings = SkipGramSettings(),
) -> DataFrame:
    """Train a topic model, and return each title's `cluster_id, distance2, topic`.

    Also writes `titles` (the labeled rows) and `members` (the first titles of each cluster) to the model folder.
    """
    labeled = train_topic_model(titles, folder, k, settings).label(titles)
    output_df = write_table(
        labeled.select("title_id", "title", "cluster_id", "distance2", "topic"),
        f"{folder}/titles",
    )
    write_table(first_members(output_df), f"{folder}/members")
    return output_df.drop("title")


def label_texts(texts: DataFrame, model_folder: str) -> DataFrame:
    """Apply a saved model to `title_id, title` rows. Return `title_id, token_count, known_tokens, cluster_id, topic`."""
    labeled = TopicModel.load(texts.sparkSession, model_folder).label(texts)
    return labeled.select(
        "title_id", "token_count", "known_tokens", "cluster_id", "topic"
    )


def label_new_titles(headlines: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on headlines published before `cutoff`, and label the rest, including those with a null `published_at`."""
    is_before_cutoff = (F.col("published_at") < cutoff).eqNullSafe(True)
    train_topic_model(headlines.filter(F.col("published_at") < cutoff), folder)
    return label_texts(headlines.filter(~is_before_cutoff), folder)
