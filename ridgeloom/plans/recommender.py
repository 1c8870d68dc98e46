"""Queries on ratings, the catalog and factor models."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeloom.jobs import ingest, recommender, resumable
from ridgeloom.operators import catalog, factor_model, least_squares, ratings, recommend
from ridgeloom.operators.als import AlsStart, fit_als
from ridgeloom.operators.factor_model import FactorModel, Scorecard
from ridgeloom.operators.rating_bias import fit_rating_bias
from ridgeloom.operators.ratings import SPLITS, in_splits
from ridgeloom.plans import inputs
from ridgeloom.plans.inputs import FACTOR_REG, RIDGE_REG, SAVED_RANKS, SERVED_MODEL
from ridgeloom.runtime import (
    checkpoint_frame,
    fixed_partitions,
    frame_from_rows,
    run_in_parallel,
    scratch_folder,
)
from ridgeloom.sources.movie_files import MOVIES_FILE, RATINGS_FILE
from ridgeloom.sources.tables import read_table

SEARCHED_GRID = recommender.Grid(iterations=(10, 20))
REFRESH_GRID = recommender.Grid(regs=(0.03, 0.1, 0.3))


def _split(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return in_splits(inputs.rating_splits(spark, folder), name)


def _evaluate_saved_models(spark: SparkSession, folder: str) -> Scorecard:
    models = [inputs.load_factor_model(spark, folder, name) for name in SAVED_RANKS]
    return Scorecard.measure(models, inputs.rating_splits(spark, folder))


def movie_recommender_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train four factor models on the raw ratings file, evaluate the best against the mean baseline and save it."""
    lines = (
        inputs.read_dat_lines(spark, folder, name)
        for name in (RATINGS_FILE, MOVIES_FILE)
    )
    return recommender.train_recommender(
        *lines, scratch_folder(spark, "recommender")
    ).drop("iterations")


def genre_recommendation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and select a factor model, then recommend five movies in the requested genre for each request."""
    tables = (
        read_table(spark, folder, name)
        for name in ("ratings", "movies", "rec_requests")
    )
    return recommender.serve_requests(*tables, scratch_folder(spark, "serving"))


def saved_model_serving_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved model's top five movies in the requested genre and the user's rating history per request."""
    tables = (
        read_table(spark, folder, name)
        for name in ("ratings", "movies", "rec_requests")
    )
    return recommender.serve_saved_model(
        inputs.load_factor_model(spark, folder),
        *tables,
        scratch_folder(spark, "serving")
    )


def recommender_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train six factor models, evaluate the best against the served model, and publish the better of the two."""
    ratings_df = read_table(spark, folder, "ratings")
    served_model = inputs.load_factor_model(spark, folder)
    return recommender.refresh_model(
        ratings_df, served_model, scratch_folder(spark, "published"), REFRESH_GRID
    )


def ratings_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ratings file into a typed table and quarantine malformed lines."""
    return ingest.load_ratings(
        inputs.read_dat_lines(spark, folder, RATINGS_FILE),
        scratch_folder(spark, "ratings"),
    )


def movies_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the catalog file and deduplicate by movie, keeping the last valid line."""
    return ingest.load_catalog(
        inputs.read_dat_lines(spark, folder, MOVIES_FILE),
        scratch_folder(spark, "catalog"),
    )


def ratings_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid ratings as training, validation and test splits."""
    return ingest.write_splits(
        read_table(spark, folder, "ratings"), scratch_folder(spark, "splits")
    )


def union_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the training and validation splits for the final fit, keeping duplicates."""
    return in_splits(inputs.rating_splits(spark, folder), "train", "validation")


def rating_split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each split's total rows and cold-start rows, whose user or movie is absent from the training split."""
    return ratings.split_coverage(inputs.rating_splits(spark, folder))


def rating_matrix_size_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the rating matrix's user, movie and entry counts to size a model before training."""
    return ratings.estimate_matrix_size(inputs.rating_splits(spark, folder))


def distinct_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Count the catalog movies in each genre."""
    return catalog.genre_sizes(inputs.load_catalog(spark, folder))


def genre_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find the movies for each requested genre using a case-insensitive substring match."""
    return catalog.movies_for_genres(
        inputs.load_catalog(spark, folder), read_table(spark, folder, "rec_requests")
    )


def user_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating history, with movie titles, of each user who requested recommendations."""
    ratings_df, requests = (
        read_table(spark, folder, name) for name in ("ratings", "rec_requests")
    )
    return ratings.rating_history(
        ratings_df, requests, inputs.load_catalog(spark, folder)
    )


def mean_baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test RMSE of a baseline that predicts the mean of the training and validation ratings."""
    baseline = factor_model.mean_baseline(inputs.rating_splits(spark, folder))
    return baseline.selectExpr(
        "train_rows + validation_rows AS fit_rows",
        "mean_rating",
        "test_rows",
        "baseline_rmse",
    )


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a rating for each distinct user-movie pair that the served model has factors for."""
    pairs = (
        read_table(spark, folder, "ratings").select("user_id", "movie_id").distinct()
    )
    return inputs.load_factor_model(spark, folder).predict(pairs, repeats=False)


def join_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Join the test predictions to the actual ratings on user and movie."""
    test_df = _split(spark, folder, "test")
    predictions = inputs.load_factor_model(spark, folder).predict(
        test_df.select("user_id", "movie_id")
    )
    return factor_model.join_actuals(predictions, test_df)


def saved_model_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the coverage and RMSE of each saved model on each split."""
    scorecard = _evaluate_saved_models(spark, folder)
    rows = [
        (
            name,
            split,
            scorecard.rows(split),
            scorecard.scored(model_index, split),
            scorecard.rmse(model_index, split),
        )
        for model_index, name in enumerate(SAVED_RANKS)
        for split in SPLITS
    ]
    schema = "model_name string, split_name string, row_count bigint, scored_rows bigint, rmse double"
    return frame_from_rows(spark, rows, schema)


def select_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Select the saved model with the lowest validation RMSE and report its test improvement over the mean baseline."""
    scorecard = _evaluate_saved_models(spark, folder)
    best_index = scorecard.best()
    columns = {
        "model_name string": list(SAVED_RANKS)[best_index],
        "validation_rmse double": scorecard.rmse(best_index, "validation"),
        "test_scored bigint": scorecard.scored(best_index, "test"),
        "test_rmse double": scorecard.rmse(best_index, "test"),
        "test_rows bigint": scorecard.rows("test"),
        "baseline_rmse double": scorecard.baseline.baseline_rmse,
        "improvement_pct double": scorecard.improvement_pct(best_index),
    }
    return frame_from_rows(spark, [tuple(columns.values())], ", ".join(columns))


def rmse_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the served model's test RMSE for each genre."""
    model = inputs.load_factor_model(spark, folder)
    movies = inputs.load_catalog(spark, folder)
    errors = factor_model.errors_by_genre(model, _split(spark, folder, "test"), movies)
    return errors.withColumnRenamed("rating_count", "test_rows")


def recommend_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the served model's top five movies in the requested genre for each request."""
    requests = read_table(spark, folder, "rec_requests")
    return recommend.recommend_for_requests(
        inputs.load_factor_model(spark, folder),
        inputs.load_catalog(spark, folder),
        requests,
    )


def recommend_all_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write a table of the top five catalog movies for each user in the served model."""
    model = inputs.load_factor_model(spark, folder)
    movies = inputs.load_catalog(spark, folder)
    return recommender.publish_recommendations(
        model, movies, scratch_folder(spark, "recommendations")
    )


def recommend_unseen(spark: SparkSession, folder: str) -> DataFrame:
    """For each user in the served model, recommend the top five catalog movies they have not rated."""
    model = inputs.load_factor_model(spark, folder)
    movies = read_table(spark, folder, "movies")
    seen = ratings.valid_ratings(read_table(spark, folder, "ratings"))
    return recommend.recommend_for_users(model, movies, seen=seen)


def recommend_all_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's approximate top five movies by indexing all movies and scoring a subset per user."""
    model = inputs.load_factor_model(spark, folder)
    movies = read_table(spark, folder, "movies")
    return recommend.recommend_from_index(model, movies)


def top5_ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved model's precision@5 and recall@5 on unseen movies that users liked in the test split."""
    with fixed_partitions(spark):
        seen_and_liked = checkpoint_frame(
            recommend.collect_seen_and_liked_movies(inputs.rating_splits(spark, folder))
        )

    def evaluate_model(name: str) -> DataFrame:
        return recommend.compute_ranking_metrics(
            inputs.load_factor_model(spark, folder, name), seen_and_liked
        ).select(F.lit(name), "*")

    metrics = reduce(
        DataFrame.union,
        run_in_parallel(spark, (partial(evaluate_model, name) for name in SAVED_RANKS)),
    )
    return metrics.toDF(
        "model_name", "user_count", "hit_count", "precision_at_5", "recall_at_5"
    )


def als_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a rank-8 ALS model on the training split and return its user and movie factors."""
    return fit_als(_split(spark, folder, "train")).to_table()


def als_grid_search(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Run a resumable grid search over eight factor models and return their training and validation errors."""
    splits = inputs.rating_splits(spark, folder)
    state_folder = inputs.resolve_state_folder(spark, state)
    return resumable.search_factor_grid(splits, state_folder, *SEARCHED_GRID)


def als_model_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Train an ALS model and score the test pairs before and after a save/load round trip."""
    trained_model = fit_als(_split(spark, folder, "train"))
    model_folder = scratch_folder(spark, "model")
    trained_model.save(model_folder)
    pairs = _split(spark, folder, "test").select("user_id", "movie_id").distinct()
    scores_before = trained_model.predict(pairs, repeats=False).withColumnRenamed(
        "prediction", "score_before"
    )
    loaded_model = FactorModel.load(spark, model_folder)
    return loaded_model.predict(scores_before, repeats=False).withColumnRenamed(
        "prediction", "score_after"
    )


def als_warm_start(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Retrain the served model on the training split, warm-starting from its movie factors."""
    warm_start = AlsStart(
        SAVED_RANKS[SERVED_MODEL],
        FACTOR_REG,
        inputs.saved_factors(spark, folder, "movie"),
    )
    model = resumable.retrain_factors(
        _split(spark, folder, "train"),
        warm_start,
        inputs.resolve_state_folder(spark, state),
    )
    return model.to_table()


def fold_in_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute factors from the ratings of users missing from the served model, without retraining."""
    model = inputs.load_factor_model(spark, folder)
    return least_squares.fold_in_users(
        model, read_table(spark, folder, "ratings"), FACTOR_REG
    )


def user_factor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift between each user's served factors and factors refitted to their current ratings."""
    model = inputs.load_factor_model(spark, folder)
    return least_squares.user_drift(
        model, read_table(spark, folder, "ratings"), FACTOR_REG
    )


def rating_bias_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Fit user and movie bias terms to the training ratings with ridge regression."""
    return fit_rating_bias(_split(spark, folder, "train"), RIDGE_REG)


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Find each movie's five nearest neighbors by cosine similarity of their factor vectors."""
    return recommend.nearest_movies(
        inputs.saved_factors(spark, folder, "movie"), inputs.load_catalog(spark, folder)
    )


def user_taste_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group users into 100 clusters by their factor vectors and list each cluster's top five movies."""
    return recommender.cluster_tastes(
        inputs.load_factor_model(spark, folder), scratch_folder(spark, "tastes")
    )
