"""Trained factor models, their jobs, and the approximate recommender queries."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from ridgeloom.operators.cell_index import TreeIndex
from ridgeloom.operators.factor_model import SIDES, FactorModel, Scorecard
from ridgeloom.operators.rating_bias import fit_rating_bias
from ridgeloom.operators.ratings import in_splits, valid_ratings
from ridgeloom.operators.recommend import recommend_for_users, recommend_from_index
from ridgeloom.operators.top_matches import SearchSettings
from ridgeloom.plans import inputs, recommender
from ridgeloom.plans.recommender_sql import (
    DISTINCT_GENRES,
    RATINGS_FILE_LOAD,
    USER_RATING_HISTORY,
)
from ridgeloom.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_table,
    assert_same_vectors,
    load,
    rows,
    run_sql,
    to_pandas,
)


def training_split(spark, data_dir):
    return in_splits(inputs.rating_splits(spark, data_dir), "train")


def sides(factors_df):
    factors = to_pandas(factors_df)
    assert not factors.duplicated(["side", "id"]).any()
    return brute_force.side_vectors(factors, "user"), brute_force.side_vectors(
        factors, "movie"
    )


def saved_sides(spark, model_dir):
    return sides(FactorModel.load(spark, str(model_dir)).to_table())


def test_als_beats_mean_baseline_on_held_out_ratings(spark, tables):
    users, movies = sides(recommender.als_fit(spark, tables))
    train = brute_force.split_ratings(tables, "train")
    assert (users.keys(), movies.keys()) == (set(train.user_id), set(train.movie_id))
    for split, max_rmse_ratio in (("train", 1.0), ("validation", 0.85)):
        scored = brute_force.score_known_pairs(
            brute_force.split_ratings(tables, split), users, movies
        )
        baseline_rmse = brute_force.rmse(train.rating.mean(), scored.rating)
        assert (
            brute_force.rmse(scored.score, scored.rating)
            < max_rmse_ratio * baseline_rmse
        )


def test_scoring_skips_broadcast_when_combined_factors_exceed_budget(
    spark, budget, monkeypatch
):
    users_df, movies_df = (
        spark.range(100).selectExpr(f"id AS {side}_id", "array(1D, 1D) AS features")
        for side in SIDES
    )
    splits_df = spark.range(100).selectExpr(
        "id AS user_id", "id AS movie_id", "5D AS rating", "'test' AS split_name"
    )
    monkeypatch.setattr(F, "broadcast", None)
    with budget(100 * 40):
        scorecard = Scorecard.measure([FactorModel(2, users_df, movies_df)], splits_df)
    assert (scorecard.scored(0, "test"), scorecard.rmse(0, "test")) == (100, 3)


def test_warm_start_matches_reference_als(spark, any_tables):
    train = brute_force.split_ratings(any_tables, "train")
    initial_factors = brute_force.saved_vectors(any_tables, "movie")
    retrained_df = recommender.als_warm_start(spark, any_tables)
    for actual, expected in zip(
        sides(retrained_df), brute_force.fit_als(train, initial_factors, 10)
    ):
        assert_same_vectors(actual, expected)


def test_grid_search_prefers_low_regularization(spark, tables):
    grid = to_pandas(recommender.als_grid_search(spark, tables)).sort_values("grid_pos")
    expected_params = [
        (rank, reg, iterations)
        for rank in (8, 12)
        for reg in (0.1, 10)
        for iterations in (10, 20)
    ]
    assert list(zip(grid.factor_rank, grid.reg, grid.iterations)) == expected_params
    train, validation = (
        brute_force.split_ratings(tables, name) for name in ("train", "validation")
    )
    scorable = validation[
        validation.user_id.isin(train.user_id)
        & validation.movie_id.isin(train.movie_id)
    ]
    low_reg = grid[grid.reg == 0.1]
    high_reg = grid[grid.reg == 10]
    assert set(grid.validation_scored) == {len(scorable)}
    assert low_reg.train_rmse.max() < high_reg.train_rmse.min()
    assert (low_reg.train_rmse < low_reg.validation_rmse).all()
    assert low_reg.validation_rmse.max() < 0.85 * brute_force.rmse(
        train.rating.mean(), scorable.rating
    )
    assert list(np.flatnonzero(grid.is_best)) == [grid.validation_rmse.argmin()]


def test_model_save_and_load_preserves_scores(spark, any_tables):
    scores = to_pandas(recommender.als_model_save_load(spark, any_tables))
    train, test = (
        brute_force.split_ratings(any_tables, name) for name in ("train", "test")
    )
    scorable = test[
        test.user_id.isin(train.user_id) & test.movie_id.isin(train.movie_id)
    ]
    assert sorted(zip(scores.user_id, scores.movie_id)) == sorted(
        set(zip(scorable.user_id, scorable.movie_id))
    )
    assert np.isfinite(scores.score_before).all()
    np.testing.assert_array_equal(scores.score_before, scores.score_after)


def test_save_does_not_overwrite_existing_directory(spark, odd_tables, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        inputs.load_factor_model(spark, odd_tables).save(str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_serving_job_recommendations_match_saved_model(spark, any_tables, output_of):
    output_dir = output_of(recommender)
    recs = to_pandas(
        recommender.genre_recommendation_job(spark, any_tables)
    ).sort_values("place")
    users, movies = saved_sides(spark, output_dir / "model")
    catalog = (
        load(any_tables, "movies")
        .to_pandas()
        .sort_values("line_no")
        .drop_duplicates("movie_id", keep="last")
    )
    catalog = catalog[catalog.movie_id.isin(movies)].set_index("movie_id")
    vectors = np.array([movies[movie] for movie in catalog.index])
    genres = catalog.genres.fillna("").str.lower()
    for request in load(any_tables, "rec_requests").to_pylist():
        request_recs = recs[recs.request_id == request["request_id"]]
        if request["user_id"] not in users:
            assert request_recs.empty
            continue
        genre_mask = genres.str.contains((request["genre"] or "").lower(), regex=False)
        scores = pd.Series(vectors @ users[request["user_id"]], catalog.index)[
            genre_mask
        ]
        np.testing.assert_allclose(request_recs.score, scores.nlargest(5), atol=1e-9)
        np.testing.assert_allclose(
            request_recs.score, scores[request_recs.movie_id], atol=1e-9
        )
        assert list(request_recs.title) == list(catalog.title[request_recs.movie_id])
    assert_same_table(
        spark.read.parquet(f"{output_dir}/genres"), run_sql(DISTINCT_GENRES, any_tables)
    )
    assert_same_table(
        spark.read.parquet(f"{output_dir}/history"),
        run_sql(USER_RATING_HISTORY, any_tables),
    )


def test_fold_in_and_factor_drift_match_least_squares(spark, any_tables):
    ratings = brute_force.split_ratings(any_tables)
    saved_users, movies = (
        brute_force.saved_vectors(any_tables, side) for side in ("user", "movie")
    )
    refit_users = brute_force.least_squares(ratings, "user_id", movies)
    rating_counts = ratings[ratings.movie_id.isin(movies)].user_id.value_counts()

    folded_in = to_pandas(recommender.fold_in_new_users(spark, any_tables))
    new_users = {user: refit_users[user] for user in refit_users.keys() - saved_users}
    assert_same_vectors(dict(zip(folded_in.user_id, folded_in.features)), new_users)
    drift = to_pandas(recommender.user_factor_drift(spark, any_tables))
    distances = {
        user: np.abs(refit_users[user] - saved_users[user]).sum()
        for user in refit_users.keys() & saved_users
    }
    assert_same_vectors(dict(zip(drift.user_id, drift.l1_distance)), distances)
    for result in (folded_in, drift):
        assert list(result.rating_count) == list(rating_counts[result.user_id])


def assert_near_the_best_biases(weights, train, reg):
    """Assert near-optimal weights. The objective is `reg`-strongly convex, so a small gradient norm is sufficient."""
    by_side = {side: group.set_index("id") for side, group in weights.groupby("side")}
    keys = {
        "intercept": np.zeros(len(train), int),
        "user": train.user_id.values,
        "movie": train.movie_id.values,
    }
    residuals = train.rating - sum(
        by_side[side].weight[ids].to_numpy() for side, ids in keys.items()
    )
    gradient = []
    for side, ids in keys.items():
        assert (
            by_side[side].rating_count.to_dict()
            == residuals.groupby(ids).size().to_dict()
        )
        gradient += list(residuals.groupby(ids).sum() - reg * by_side[side].weight)
    assert np.linalg.norm(gradient) / reg < 0.01


def test_bias_weights_are_near_optimal(spark, any_tables):
    weights = to_pandas(recommender.rating_bias_ridge(spark, any_tables))
    assert_near_the_best_biases(
        weights, brute_force.split_ratings(any_tables, "train"), 10
    )


def test_bias_weights_converge_on_disconnected_components_over_budget(spark, budget):
    rating_rows = [
        (
            100 * group + user,
            100 * group + movie,
            1.0 + 2 * group + (user * movie) % 3 / 2,
        )
        for group in range(3)
        for user in range(40 + 10 * group)
        for movie in range(30)
    ]
    ratings_df = spark.createDataFrame(
        rating_rows, "user_id bigint, movie_id bigint, rating double"
    )
    with budget(100):
        assert_near_the_best_biases(
            to_pandas(fit_rating_bias(ratings_df, 1.0)), to_pandas(ratings_df), 1.0
        )


def test_matrix_size_estimates_are_within_tolerance(spark, any_tables):
    estimates = to_pandas(
        recommender.rating_matrix_size_approx(spark, any_tables)
    ).set_index("split_name")
    ratings = brute_force.split_ratings(any_tables)
    for name, split in [*ratings.groupby("split_name"), ("all", ratings)]:
        exact_counts = [
            len(split.drop_duplicates(key))
            for key in ("user_id", "movie_id", ["user_id", "movie_id"])
        ]
        assert estimates.row_count[name] == len(split)
        assert list(estimates.loc[name])[1:] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_matrix_size_is_zero_for_empty_ratings(spark, empty_tables):
    estimates = to_pandas(
        recommender.rating_matrix_size_approx(spark, empty_tables)
    ).set_index("split_name")
    assert estimates.shape == (4, 4) and (estimates == 0).all(axis=None)


def test_approximate_recommendations_have_high_recall(spark, any_tables):
    recs = to_pandas(
        recommender.recommend_all_users_approx(spark, any_tables)
    ).sort_values("place")
    users, movies = (
        brute_force.saved_vectors(any_tables, side) for side in ("user", "movie")
    )
    candidates = sorted(
        movies.keys() & set(load(any_tables, "movies")["movie_id"].to_pylist())
    )
    vectors = np.array([movies[movie] for movie in candidates])
    hits = 0
    assert set(recs.user_id) == users.keys() and set(recs.movie_id) <= set(candidates)
    for user, user_recs in recs.groupby("user_id"):
        sort_keys = [
            (-(movies[movie] @ users[user]), movie) for movie in user_recs.movie_id
        ]
        assert list(user_recs.place) == [1, 2, 3, 4, 5] and sort_keys == sorted(
            set(sort_keys)
        )
        np.testing.assert_allclose(
            -user_recs.score, [neg_score for neg_score, _ in sort_keys], atol=1e-9
        )
        hits += (user_recs.score >= np.sort(vectors @ users[user])[-5] - 1e-9).sum()
    assert hits >= 0.9 * len(recs)


def test_approximate_search_prunes_most_of_catalog(tables):
    users, movies = (
        brute_force.saved_vectors(tables, side) for side in ("user", "movie")
    )
    index = TreeIndex(
        pa.table({"match_id": list(movies), "vector": list(movies.values())}),
        SearchSettings(5),
    )
    assert index.visits(np.array(list(users.values())))[1].mean() < 1 / 3


def test_outlier_users_have_high_recall_regardless_of_budget(spark, tables, budget):
    model = inputs.load_factor_model(spark, tables)
    catalog_df = inputs.load_catalog(spark, tables)
    outlier_features_expr = (
        "transform(features, value -> if(user_id % 50 = 0, -value, value)) AS features"
    )
    model = FactorModel(
        model.rank,
        model.users.selectExpr("user_id", outlier_features_expr),
        model.movies,
    )
    approx_df = recommend_from_index(model, catalog_df)
    exact_df = recommend_for_users(model, catalog_df)
    actual, expected = (
        set(rows(recs_df.where("user_id % 50 = 0")))
        for recs_df in (approx_df, exact_df)
    )
    assert len(actual & expected) >= 0.97 * len(expected) > 100
    with budget(100_000):
        assert_same_table(recommend_from_index(model, catalog_df), approx_df)
