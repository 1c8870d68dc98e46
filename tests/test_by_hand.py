"""Check queries on small synthetic tables against hand-calculated results instead of a reference implementation."""

import math

import pytest

from ridgeloom.operators.factor_model import FactorModel, side_schema
from ridgeloom.operators.ratings import split_ratings
from ridgeloom.operators.recommend import (
    compute_ranking_metrics,
    collect_seen_and_liked_movies,
)
from ridgeloom.plans import flights, recommender
from ridgeloom.runtime import frame_from_rows
from ridgeloom.sources.tables import SCHEMAS
from tests.odd_tables import make_flight_line
from tests.support import rows

TRAIN, VALIDATION, TEST = 10, 16, 18


def factors(rank8, rank12):
    """Build factors with only the first component set, so each score is the user's value times the movie's."""
    models = {8: rank8, 12: rank12}
    return [
        (key, f"rank{rank}", [value] + [0] * (rank - 1))
        for rank in models
        for key, value in models[rank].items()
    ]


TABLES = {
    "ratings": [
        (1, 6, 2.0, TRAIN),
        (2, 6, 3.0, -18),
        (1, 5, 4.0, VALIDATION),
        (1, 3, 4.0, TEST),
        (1, 3, 5.0, TEST),
        (1, 9, 4.5, TEST),
        (2, 1, 4.0, TEST),
        (3, 2, 1.0, TEST),
        (1, 2, math.nan, TEST),
    ],
    "movies": [
        (1, 3, "Old", "War"),
        (2, 3, "New", "Comedy|Drama|Drama"),
        (3, 1, "A", "Drama"),
        (4, 2, "B", "Noir"),
    ],
    "user_factors": factors({1: 1, 2: 2}, {1: 1}),
    "movie_factors": factors({movie: movie for movie in range(1, 7)}, {3: 4, 5: 4.5}),
    "flight_lines": list(
        enumerate(
            [
                make_flight_line(f0="5", f9="1631", f11="41", f14="40"),
                make_flight_line(f0="5", f9="1631", f11="NaN"),
                make_flight_line(f0="5", f9="1630", f11="40", f14="NaN"),
                make_flight_line(
                    f0="5", f9="1630", f2="BZ2", f6="ZTE", f8="XEB", f11="0", f14="22"
                ),
                make_flight_line(f0="4", f9="1630", f2="BZ2", f11="50", f14="NaN"),
                "not a flight",
            ]
        )
    ),
}


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    for name, table_rows in TABLES.items():
        frame_from_rows(spark, table_rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return lambda query: rows(query(spark, str(data_dir)))


def test_join_predictions_fans_out_on_duplicate_join_keys(result_of):
    assert result_of(recommender.join_predictions) == [(1, 3, 3, 4)] * 2 + [
        (1, 3, 3, 5)
    ] * 2 + [(2, 1, 2, 4)]


def test_best_validation_model_is_evaluated_on_scorable_test_ratings(result_of):
    # The baseline predicts the train and validation mean, 3. Its absolute test errors are 1, 2, 1.5, 1 and 2.
    baseline_rmse = math.sqrt(12.25 / 5)
    test_rmse = math.sqrt(1 / 2)
    expected = (
        "rank12",
        0.5,
        2,
        test_rmse,
        5,
        baseline_rmse,
        100 * (1 - test_rmse / baseline_rmse),
    )
    assert result_of(recommender.select_best_model) == [pytest.approx(expected)]


def test_recall_includes_liked_movies_missing_from_model(result_of):
    # User 1 likes movies 3 and 9, and is recommended 3. User 2 likes movie 1, fifth after excluding seen movie 6.
    assert result_of(recommender.top5_ranking_quality) == [
        ("rank12", 1, 1, 0.2, 0.5),
        ("rank8", 2, 2, 0.2, 0.75),
    ]


@pytest.mark.parametrize("size", [40, 10**6])
def test_ranking_metrics_handle_null_ids_duplicates_and_empty_lists(
    spark, budget, size
):
    # User 1 likes movie 1 and a movie with a null ID, which user 2 has seen. User 3 likes only the null-ID movie,
    # user 4 has seen every movie in the model, and user 5 likes no unseen movies.
    liked = [
        (1, 1),
        (1, 1),
        (1, None),
        (1, None),
        (2, 1),
        (2, None),
        (3, None),
        (4, 9),
        (5, 1),
        (None, 1),
    ]
    seen = [(2, None), (4, 1), (4, 2), (4, 2), (5, 1), (None, 2)]
    ratings = [
        (*pair, 4.0, ts)
        for ts, pairs in ((TEST, liked), (TRAIN, seen))
        for pair in pairs
    ]
    splits = split_ratings(frame_from_rows(spark, ratings, SCHEMAS["ratings"]))
    user_factors = frame_from_rows(
        spark, [(user, [1.0]) for user in (1, 2, 3, 4, 5, None)], side_schema("user")
    )
    movie_factors = frame_from_rows(
        spark, [(1, [1.0]), (2, [2.0])], side_schema("movie")
    )
    with budget(size):
        metrics = compute_ranking_metrics(
            FactorModel(1, user_factors, movie_factors),
            collect_seen_and_liked_movies(splits),
        )
        assert rows(metrics) == [(4, 2, 2 / 20, (1 / 2 + 1) / 4)]


def test_rmse_by_genre_counts_each_rating_once_per_current_genre(result_of):
    assert result_of(recommender.rmse_by_genre) == [
        ("Comedy", 2, 2, math.sqrt((1 + 4) / 2)),
        ("Drama", 3, 3, math.sqrt((1 + 4 + 4) / 3)),
        ("Noir", 1, 0, None),
    ]


def test_forty_minute_and_missing_delays_are_labeled_on_time(result_of):
    assert result_of(flights.delay_error_rate) == [
        ("all", "", 1, 2, 1, 1, 3 / 5),
        ("carrier", "AQ1", 1, 1, 0, 1, 1 / 3),
        ("carrier", "BZ2", 0, 1, 1, 0, 1.0),
    ]


def test_ridge_penalty_shrinks_coefficients_for_single_flight_routes(result_of):
    # For one flight (x, y), the coefficients are (1, x) * y / (1 + x * x + 10).
    assert result_of(flights.route_delay_ridge) == [
        pytest.approx(("XEB", "ZTE", 1, 40 / 1692, 41 * 40 / 1692)),
        pytest.approx(("ZTE", "XEB", 1, 2.0, 0.0)),
    ]
