"""Topics: clusters of title vectors, each labelled with the words nearest to its center."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeloom.operators.kmeans import make_center_assigner
from ridgeloom.operators.lookup import lookup_join
from ridgeloom.operators.top_matches import (
    SearchSettings,
    top_matches,
    top_matches_for_few_queries,
)
from ridgeloom.operators.words import DIMENSIONS, build_title_embedder
from ridgeloom.runtime import checkpoint_frame, run_in_parallel

# Number of words in a topic label, and maximum number of titles listed per topic.
TOPIC_WORDS = 5
MAX_LISTED_MEMBERS = 25


def synonyms(word_vectors: DataFrame, k: int = TOPIC_WORDS) -> DataFrame:
    """Return `word, place, synonym, cosine` for each word's `k` nearest neighbors, excluding itself."""
    vectors = word_vectors.select("word", "vector")
    search = SearchSettings(k, "cosine", skip_self=True)
    matches = top_matches(
        vectors.toDF("query_id", "vector"), vectors.toDF("match_id", "vector"), search
    )
    return matches.toDF("word", "place", "synonym", "cosine")


def label_centers(
    centers: DataFrame,
    word_vectors: DataFrame,
    k: int = TOPIC_WORDS,
    skip: int = 0,
    best_first: bool = True,
) -> DataFrame:
    """Add the `k` nearest `words`, their `cosines` and a concatenated `topic` label to `cluster_id, center` rows.

    The `skip` nearest words are dropped before taking `k`.
    """
    matches = top_matches_for_few_queries(
        centers.selectExpr("cluster_id AS query_id", "center AS vector"),
        word_vectors.selectExpr("word AS match_id", "vector"),
        SearchSettings(k + skip, "cosine"),
    )
    nearest = F.sort_array(
        F.collect_list(F.struct("place", "match_id", "score")), asc=best_first
    )
    by_cluster = matches.filter(F.col("place") > skip).groupBy(
        F.col("query_id").alias("cluster_id")
    )
    return centers.join(
        by_cluster.agg(nearest.alias("nearest")), "cluster_id", "left"
    ).selectExpr(
        *centers.columns,
        "coalesce(nearest.match_id, array()) AS words",
        "coalesce(nearest.score, array()) AS cosines",
        "concat_ws(' ', nearest.match_id) AS topic",
    )


def cluster_costs(members: DataFrame, centers: DataFrame) -> DataFrame:
    """Return `cluster_id, title_count, cost, wssse` for every center, where `wssse` is the sum of all costs."""
    placeholders = centers.selectExpr("cluster_id", "cast(NULL AS double) AS distance2")
    costs = (
        members.select("cluster_id", "distance2")
        .union(placeholders)
        .groupBy("cluster_id")
        .agg(
            F.count("distance2").alias("title_count"),
            F.expr("coalesce(sum(distance2), 0D) AS cost"),
        )
    )
    costs = checkpoint_frame(costs)
    return costs.withColumn("wssse", costs.select(F.sum("cost")).scalar())


def first_members(members: DataFrame, limit: int = MAX_LISTED_MEMBERS) -> DataFrame:
    """Return `cluster_id, place, title_id, title` for each cluster's first `limit` titles by `title_id`.

    Spark applies the limit in every task before the shuffle, so a large cluster is never shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy("cluster_id").orderBy("title_id"))
    ranked = members.select(
        "cluster_id", rank.alias("place"), "title_id", F.rtrim("title").alias("title")
    )
    return ranked.filter(F.col("place") <= limit)


@dataclass(frozen=True)
class TopicModel:
    """`word, vector` and `cluster_id, center` tables in the same embedding space. Centers may include a `topic`."""

    word_vectors: DataFrame
    centers: DataFrame
    dimensions: int = DIMENSIONS

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TopicModel":
        """Load a model written by a topic job."""
        centers = spark.read.parquet(f"{model_dir}/centers")
        [(dimensions,)] = centers.select(F.max(F.size("center"))).collect()
        return cls(
            spark.read.parquet(f"{model_dir}/word_vectors"),
            centers,
            dimensions or DIMENSIONS,
        )

    def topics(self) -> DataFrame:
        """Return `cluster_id, topic`, checkpointed to avoid recomputation."""
        is_labelled = "topic" in self.centers.columns
        labelled = (
            self.centers
            if is_labelled
            else label_centers(self.centers, self.word_vectors)
        )
        return checkpoint_frame(labelled.select("cluster_id", "topic"))

    def assigner(self) -> Callable[[DataFrame], DataFrame]:
        """Return a reusable `assign` function that broadcasts the model only once."""
        embed = build_title_embedder(self.word_vectors, self.dimensions)
        assign = make_center_assigner(self.centers, "title_id")
        return lambda titles: assign(embed(titles))

    def assign(self, titles: DataFrame) -> DataFrame:
        """Add `token_count, known_tokens, cluster_id, distance2` to `title_id, title` rows."""
        return self.assigner()(titles)

    def label(self, titles: DataFrame) -> DataFrame:
        """Assign titles to clusters and add each cluster's `topic`."""
        members, topics = run_in_parallel(
            titles.sparkSession, [partial(self.assign, titles), self.topics]
        )
        # An inner join would add a null check on `cluster_id`, causing every assignment to be computed twice.
        return lookup_join(members, topics, "cluster_id", "left")
