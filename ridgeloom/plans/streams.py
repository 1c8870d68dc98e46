"""Queries that run a streaming job over all files of a standard table and return its final output.

Given the `state` folder of a previous run, a query processes only the files added since that run.
"""

from pyspark.sql import DataFrame, SparkSession

from ridgeloom.plans import inputs
from ridgeloom.plans.inputs import resolve_state_folder
from ridgeloom.sources.tables import stream_table
from ridgeloom.streaming.flights import (
    DelayScoring,
    FlightIngest,
    IncrementalCategoryEncoder,
)
from ridgeloom.streaming.matrices import IncrementalGram, IncrementalRidge
from ridgeloom.streaming.ratings import (
    CurrentRatings,
    DailyError,
    RequestAnswers,
    UserVectors,
)
from ridgeloom.streaming.topics import DriftingCenters, TopicCounts


def stream_flight_ingest(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Append valid incoming lines to the flight table and quarantine the rest."""
    job = FlightIngest(spark, resolve_state_folder(spark, state))
    return job.catch_up(stream_table(spark, folder, "flight_lines"))


def stream_delay_scoring(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Track the served decision tree's running error rate by day and carrier."""
    job = DelayScoring(spark, resolve_state_folder(spark, state), inputs.SERVED_TREE)
    return job.catch_up(stream_table(spark, folder, "flight_lines"))


def stream_category_dictionary(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Incrementally encode carriers and airports, keeping existing category codes stable."""
    job = IncrementalCategoryEncoder(spark, resolve_state_folder(spark, state))
    return job.catch_up(stream_table(spark, folder, "flight_lines"))


def stream_ratings_upsert(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Upsert the latest rating for each user-movie pair, handling corrections and late-arriving rows."""
    job = CurrentRatings(spark, resolve_state_folder(spark, state))
    return job.catch_up(stream_table(spark, folder, "ratings"))


def stream_rating_rmse(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Track the served model's running coverage and RMSE by rating date."""
    job = DailyError(
        spark,
        resolve_state_folder(spark, state),
        inputs.load_factor_model(spark, folder),
    )
    return job.catch_up(stream_table(spark, folder, "ratings"))


def stream_recommend_requests(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Return one response per recommendation request, deduplicating retries."""
    model = inputs.load_factor_model(spark, folder)
    catalog = inputs.load_catalog(spark, folder)
    job = RequestAnswers(spark, resolve_state_folder(spark, state), model, catalog)
    return job.catch_up(stream_table(spark, folder, "rec_requests"))


def stream_user_factors(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Update user factors from incoming ratings, holding the served movie factors fixed."""
    movie_factors = inputs.saved_factors(spark, folder, "movie")
    rank = inputs.SAVED_RANKS[inputs.SERVED_MODEL]
    job = UserVectors(
        spark,
        resolve_state_folder(spark, state),
        movie_factors,
        rank,
        inputs.FACTOR_REG,
    )
    return job.catch_up(stream_table(spark, folder, "ratings"))


def stream_topic_counts(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Maintain running headline counts by date and topic."""
    job = TopicCounts(
        spark, resolve_state_folder(spark, state), inputs.saved_topics(spark, folder)
    )
    return job.catch_up(stream_table(spark, folder, "headlines"))


def stream_topic_centers(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Update the topic centers from incoming headlines, decaying headline weights with a 30-day half-life."""
    job = DriftingCenters(
        spark, resolve_state_folder(spark, state), inputs.saved_topics(spark, folder)
    )
    return job.catch_up(stream_table(spark, folder, "headlines"))


def stream_ridge_update(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Incrementally fit a ridge regression to all observations received so far."""
    job = IncrementalRidge(
        spark,
        resolve_state_folder(spark, state),
        inputs.REGRESSION_WIDTH,
        inputs.RIDGE_REG,
    )
    return job.catch_up(stream_table(spark, folder, "regression_rows"))


def stream_gram_update(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Incrementally compute the upper triangle of the Gram matrix over all rows received so far."""
    job = IncrementalGram(
        spark, resolve_state_folder(spark, state), inputs.MATRIX_WIDTH
    )
    return job.catch_up(stream_table(spark, folder, "matrix_rows"))
