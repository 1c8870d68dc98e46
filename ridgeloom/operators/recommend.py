"""Top-k recommendations from a factor model, ranked by score with ties broken by the lowest `movie_id`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeloom.functions.text import normalize_case
from ridgeloom.operators.cell_index import TreeIndex
from ridgeloom.operators.factor_model import FactorModel
from ridgeloom.operators.lookup import lookup_join
from ridgeloom.operators.ratings import rating_history
from ridgeloom.operators.running import running_totals
from ridgeloom.operators.top_matches import Matcher, SearchSettings, top_matches
from ridgeloom.runtime import checkpoint_frame, measure_bytes

# Default number of movies per recommendation list.
LIST_LENGTH = 5
# Minimum test rating for a movie to count as liked.
MIN_LIKED_RATING = 4


def _user_queries(users: DataFrame) -> DataFrame:
    return users.withColumnsRenamed({"user_id": "query_id", "features": "vector"})


def _candidates(movies: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    eligible_movies = (
        movies if catalog is None else movies.join(catalog, "movie_id", "left_semi")
    )
    return eligible_movies.selectExpr("movie_id AS match_id", "features AS vector")


def _pairs(ratings: DataFrame) -> DataFrame:
    return ratings.selectExpr("user_id AS query_id", "movie_id AS match_id")


def with_titles(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Insert the catalog's `title` after `movie_id`."""
    columns = list(df.columns)
    columns.insert(columns.index("movie_id") + 1, "title")
    return lookup_join(
        df, catalog.select("movie_id", "title"), "movie_id", "left"
    ).select(*columns)


def recommend_for_users(
    model: FactorModel,
    catalog: DataFrame,
    k: int = LIST_LENGTH,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top `k` catalog movies as `user_id, place, movie_id, score`, excluding pairs in `seen`."""
    excluded = None if seen is None else _pairs(seen)
    matches = top_matches(
        _user_queries(model.users),
        _candidates(model.movies, catalog),
        SearchSettings(k),
        excluded,
    )
    return matches.selectExpr(
        "query_id AS user_id", "place", "match_id AS movie_id", "score"
    )


def recommend_from_index(
    model: FactorModel, catalog: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Approximate `recommend_for_users` on a large catalog by indexing all movies and scoring only likely matches."""
    matches = top_matches(
        _user_queries(model.users),
        _candidates(model.movies, catalog),
        SearchSettings(k, index=TreeIndex),
    )
    return matches.selectExpr(
        "query_id AS user_id", "place", "match_id AS movie_id", "score"
    )


def build_request_recommender(
    model: FactorModel, catalog: DataFrame, k: int = LIST_LENGTH
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable version of `recommend_for_requests` that sends the movies to the executors only once."""
    genres = catalog.select(
        F.col("movie_id").alias("match_id"), normalize_case("genres").alias("text")
    )
    matcher = Matcher(
        _candidates(model.movies).join(genres, "match_id"), SearchSettings(k)
    )

    def recommend(requests: DataFrame) -> DataFrame:
        normalized = requests.select(
            "request_id", "user_id", normalize_case("genre")
        ).toDF("query_id", "user_id", "needle")
        queries = lookup_join(
            normalized.distinct(),
            model.users.selectExpr("user_id", "features AS vector"),
            "user_id",
        )
        matches = matcher(queries).selectExpr(
            "query_id AS request_id",
            "place",
            "user_id",
            "match_id AS movie_id",
            "score",
        )
        return with_titles(matches, catalog)

    return recommend


def recommend_for_requests(
    model: FactorModel, catalog: DataFrame, requests: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return `request_id, place, user_id, movie_id, title, score` for each distinct request from a known user.

    Only movies whose genres string contains the requested text (case-insensitive) are scored. Movies the
    user has already rated are not excluded.
    """
    return build_request_recommender(model, catalog, k)(requests)


def recommend_with_history(
    model: FactorModel, catalog: DataFrame, ratings: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return 'recommended' rows with `score` and user 'history' rows with `rating, ts` for each distinct request.

    The history includes every valid rating, oldest first. Row numbers are computed once per user, regardless of
    history length or the number of requests.
    """
    user_ratings = checkpoint_frame(rating_history(ratings, requests, catalog))
    order_cols = ["ts", "movie_id", "rating"]
    increments = {"place": F.lit(1)}
    numbered = running_totals(
        user_ratings, "user_id", order_cols, increments, measure_bytes(user_ratings)
    )
    history = lookup_join(
        numbered, requests.select("request_id", "user_id").distinct(), "user_id"
    )
    recommended = recommend_for_requests(model, catalog, requests).withColumn(
        "list_name", F.lit("recommended")
    )
    combined = recommended.unionByName(
        history.withColumn("list_name", F.lit("history")), allowMissingColumns=True
    )
    return combined.selectExpr(
        "request_id",
        "list_name",
        "int(place) AS place",
        "user_id",
        "movie_id",
        "title",
        "score",
        "rating",
        "ts",
    )


def nearest_movies(
    movies: DataFrame, catalog: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return `movie_id, place, similar_id, similar_title, cosine` for each movie's `k` most similar other movies."""
    vectors = _candidates(movies)
    matches = top_matches(
        vectors.toDF("query_id", "vector"),
        vectors,
        SearchSettings(k, "cosine", skip_self=True),
    )
    similar_movies = with_titles(
        matches.withColumnRenamed("match_id", "movie_id"), catalog
    )
    return similar_movies.toDF(
        "movie_id", "place", "similar_id", "similar_title", "cosine"
    )


def favourites_of_centers(
    centers: DataFrame, movies: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Add each center's `k` highest-scoring `movie_ids` to its `cluster_id, center` row."""
    queries = centers.selectExpr("cluster_id AS query_id", "center AS vector")
    matches = top_matches(queries, _candidates(movies), SearchSettings(k))
    top_movies = matches.groupBy(F.col("query_id").alias("cluster_id")).agg(
        F.expr(
            "sort_array(collect_list(struct(place, match_id))).match_id AS movie_ids"
        )
    )
    return centers.join(top_movies, "cluster_id", "left").withColumn(
        "movie_ids", F.coalesce("movie_ids", F.array())
    )


def collect_seen_and_liked_movies(splits: DataFrame) -> DataFrame:
    """Return `user_id, seen, liked` for users with at least one liked movie.

    `seen` holds the movies rated outside 'test', and `liked` holds the unseen movies liked in 'test'.
    Both are sets, so each task shuffles at most one id per movie for each, even for the most active user.
    """
    relevant = splits.filter(f"split_name != 'test' OR rating >= {MIN_LIKED_RATING}")
    grouped = relevant.selectExpr(
        "user_id", "movie_id", "split_name = 'test' AS in_test"
    ).groupBy("user_id")
    user_movies = grouped.agg(
        F.expr("collect_set(movie_id) FILTER (WHERE NOT in_test) AS seen"),
        F.expr("collect_set(movie_id) FILTER (WHERE in_test) AS liked"),
        # collect_set drops nulls, but a null id counts as one additional movie.
        F.expr("every(in_test) FILTER (WHERE movie_id IS NULL) AS likes_null"),
    )
    liked_expr = (
        "array_except(if(likes_null, array_append(liked, NULL), liked), seen) AS liked"
    )
    return user_movies.selectExpr("user_id", "seen", liked_expr).filter(
        "size(liked) > 0"
    )


def compute_ranking_metrics(
    model: FactorModel, user_movies: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute precision and recall at `k` as a single `user_count, hit_count, precision, recall` row.

    `user_movies` is the output of `collect_seen_and_liked_movies`. Each known user with a liked movie is
    recommended their top `k` unseen movies; a recommendation they liked counts as a hit.
    """
    queries = _user_queries(
        model.users.join(user_movies.select("user_id", "liked"), "user_id")
    )
    seen = _pairs(user_movies.selectExpr("user_id", "explode(seen) AS movie_id"))
    matches = top_matches(
        queries, _candidates(model.movies), SearchSettings(k), excluded=seen
    )
    hits = matches.filter("array_contains(liked, match_id)").selectExpr(
        "true AS is_hit", "size(liked) AS likes"
    )
    return hits.union(queries.selectExpr("false", "size(liked)")).selectExpr(
        "count_if(NOT is_hit) AS user_count",
        "count_if(is_hit) AS hit_count",
        f"try_divide(count_if(is_hit), {k} * count_if(NOT is_hit)) AS precision",
        "try_divide(sum(if(is_hit, 1 / likes, 0)), count_if(NOT is_hit)) AS recall",
    )
