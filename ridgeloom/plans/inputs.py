"""Loaders for the standard tables, and constants shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeloom.operators.catalog import current_catalog
from ridgeloom.operators.factor_model import FactorModel
from ridgeloom.operators.ratings import split_ratings
from ridgeloom.operators.topics import TopicModel
from ridgeloom.operators.tree import Node, Tree
from ridgeloom.runtime import scratch_folder, repartition_if_needed
from ridgeloom.sources.tables import read_table

# Ranks of the saved factor models, the model used for serving, and the regularization it was trained with.
SAVED_RANKS = {"rank8": 8, "rank12": 12}
SERVED_MODEL = "rank8"
FACTOR_REG = 0.1

# Regularization strength for ridge regressions that do not tune it.
RIDGE_REG = 10.0

# Expected coefficients for `regression_rows` (intercept first), and the widths of both row matrices.
EXPECTED_COEFFICIENTS = (3.0, 25.0, 10.0, -4.0)
REGRESSION_WIDTH = len(EXPECTED_COEFFICIENTS) - 1
MATRIX_WIDTH = 500

# The decision tree used to serve delay predictions.
_BAD_DAYS = ("5", "6", "7", "21")
_LATE_CARRIERS = ("BZ2", "EZ5")
SERVED_TREE = Tree.of(
    [
        Node(1, "sched_dep", threshold=1630),
        Node(2, "dom", left_values=_BAD_DAYS),
        Node(3, "dom", left_values=_BAD_DAYS),
        Node(4, "carrier", left_values=_LATE_CARRIERS),
        Node(5, prediction=0),
        Node(6, prediction=1),
        Node(7, "carrier", left_values=_LATE_CARRIERS),
        Node(8, prediction=1),
        Node(9, prediction=0),
        Node(14, prediction=1),
        Node(15, prediction=0),
    ]
)


def resolve_state_folder(spark: SparkSession, state_folder: str | None) -> str:
    """Return the state folder for a resumable query: `state_folder` if given, otherwise a new scratch path."""
    return state_folder or scratch_folder(spark, "state")


def read_dat_lines(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    """Read the `line_id, line` rows for one file in `dat_lines`."""
    lines_df = read_table(spark, folder, "dat_lines").filter(
        F.col("file_name") == file_name
    )
    return repartition_if_needed(lines_df.select("line_id", "line"))


def rating_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid ratings with their `split_name`."""
    return split_ratings(read_table(spark, folder, "ratings"))


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Load the current record for each movie."""
    return current_catalog(read_table(spark, folder, "movies"))


def saved_factors(
    spark: SparkSession, folder: str, side: str, model_name: str = SERVED_MODEL
) -> DataFrame:
    """Load the 'user' or 'movie' factor vectors of a saved model."""
    factors_df = read_table(spark, folder, f"{side}_factors")
    return factors_df.filter(F.col("model_name") == model_name).select(
        f"{side}_id", "features"
    )


def load_factor_model(
    spark: SparkSession, folder: str, name: str = SERVED_MODEL
) -> FactorModel:
    """Load a saved factor model by name."""
    return FactorModel(
        SAVED_RANKS[name],
        *(saved_factors(spark, folder, side, name) for side in ("user", "movie")),
    )


def saved_topics(spark: SparkSession, folder: str) -> TopicModel:
    """Load the topic model from the saved word vectors and topic centers."""
    return TopicModel(
        read_table(spark, folder, "word_vectors"),
        read_table(spark, folder, "topic_centers"),
    )


def titles(spark: SparkSession, folder: str) -> DataFrame:
    """Load `title_id, title` for all headlines, repartitioning if needed to parallelize embedding."""
    return repartition_if_needed(
        read_table(spark, folder, "headlines").select("title_id", "title")
    )


def flight_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load `line_id, line` for all flight lines, repartitioning if needed to parallelize parsing."""
    return repartition_if_needed(read_table(spark, folder, "flight_lines"))
