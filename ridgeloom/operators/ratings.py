"""Operators for rating tables (`user_id, movie_id, rating, ts`) and their train, validation and test splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeloom.functions.vectors import is_finite
from ridgeloom.operators.lookup import hot_rows, lookup_join
from ridgeloom.runtime import checkpoint_frame, task_count

SPLITS = ("train", "validation", "test")

# Bounds on the number of ratings per training task. The minimum amortizes task startup overhead.
MIN_TASK_RATINGS = 100_000
MAX_TASK_RATINGS = 8_000_000

# HyperLogLog precision, giving distinct counts a standard error of about 0.5%.
SKETCH_BITS = 15


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with a finite rating, keeping duplicates."""
    return ratings.filter(is_finite("rating")).select(
        "user_id", "movie_id", "rating", "ts"
    )


def split_ratings(ratings: DataFrame) -> DataFrame:
    """Assign each valid rating a `split_name` based on the last digit of its timestamp: 0-5, 6-7 or 8-9.

    The split is roughly 60/20/20 and keeps identical rows together. Negative timestamps go to 'train'.
    """
    split_expr = "CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'validation' ELSE 'test' END"
    return valid_ratings(ratings).withColumn("split_name", F.expr(split_expr))


def in_splits(splits: DataFrame, *names: str) -> DataFrame:
    """Return the rows in the named splits, keeping duplicates."""
    return splits.filter(F.col("split_name").isin(*names))


def latest_ratings(ratings: DataFrame, by_user: bool = False) -> DataFrame:
    """Return the latest valid rating for each user and movie, breaking timestamp ties by the highest rating.

    `by_user` partitions the result by user, which avoids a shuffle in downstream per-user operations. To limit
    skew, users that are hot keys are then deduplicated first, so each sends a task at most one row per movie.
    """
    valid = valid_ratings(ratings)
    if by_user:
        if (is_hot_key := hot_rows(valid, "user_id")) is not None:
            valid = valid.filter(~is_hot_key).union(
                latest_ratings(ratings.filter(is_hot_key))
            )
        grouped = valid.repartition("user_id").groupBy("user_id", "movie_id")
    else:
        # This is a sort-based aggregation, which is much faster when the first key alone distinguishes the groups.
        grouped = valid.groupBy(F.hash("user_id", "movie_id"), "user_id", "movie_id")
    latest = grouped.agg(F.expr("max(struct(ts, rating)) AS latest"))
    return latest.select("user_id", "movie_id", "latest.rating", "latest.ts")


def cells_by_user(ratings: DataFrame, rating_count: int) -> DataFrame:
    """Aggregate `rating_count` valid ratings to one `user_id, movie_id, n, mean` row per pair, partitioned by user.

    Aggregating before repartitioning limits skew: each user has at most one row per movie.
    """
    cells = ratings.groupBy("user_id", "movie_id").agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean")
    )
    num_partitions = task_count(
        ratings.sparkSession, rating_count, MIN_TASK_RATINGS, MAX_TASK_RATINGS
    )
    return cells.repartition(num_partitions, "user_id")


def split_coverage(splits: DataFrame) -> DataFrame:
    """Count each split's total rows and its cold-start rows, whose user or movie is absent from training.

    Avoids a join on users by counting their rows per split before the only large shuffle.
    """
    train_movies = checkpoint_frame(
        in_splits(splits, "train").selectExpr("movie_id", "true AS trained").distinct()
    )
    user_counts = (
        lookup_join(splits, train_movies, "movie_id", "left")
        .groupBy("user_id")
        .agg(
            *(
                F.expr(f"count_if(split_name = '{name}') AS {name}_rows")
                for name in SPLITS
            ),
            *(
                F.expr(f"count_if(split_name = '{name}' AND trained) AS {name}_known")
                for name in SPLITS
            ),
        )
    )
    report_exprs = (
        f"""named_struct(
            'split_name', '{name}',
            'row_count', coalesce(sum({name}_rows), 0),
            'new_user_rows', coalesce(sum({name}_rows) FILTER (WHERE train_rows = 0), 0),
            'new_movie_rows', coalesce(sum({name}_rows - {name}_known), 0),
            'scorable_rows', coalesce(sum({name}_known) FILTER (WHERE train_rows > 0), 0))"""
        for name in SPLITS
    )
    return user_counts.selectExpr(
        f"array({', '.join(report_exprs)}) AS reports"
    ).select(F.inline("reports"))


def estimate_matrix_size(splits: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct users, movies and pairs for each split and for 'all', in one pass."""
    keys = {
        "user": "user_id",
        "movie": "movie_id",
        "pair": "xxhash64(user_id, movie_id)",
    }
    sketches = splits.groupBy("split_name").agg(
        F.count("*").alias("row_count"),
        *(
            F.expr(f"hll_sketch_agg({key}, {SKETCH_BITS}) AS {name}_sketch")
            for name, key in keys.items()
        ),
    )

    def build_report_expr(label: str, condition: str) -> str:
        filter_clause = f"FILTER (WHERE {condition})"
        counts = (
            f"hll_sketch_estimate(hll_union_agg({name}_sketch) {filter_clause}) AS {name}_count"
            for name in keys
        )
        return f"struct('{label}' AS split_name, coalesce(sum(row_count) {filter_clause}, 0) AS row_count, {', '.join(counts)})"

    report_exprs = [
        build_report_expr(name, f"split_name = '{name}'") for name in SPLITS
    ] + [build_report_expr("all", "true")]
    return sketches.selectExpr(f"array({', '.join(report_exprs)}) AS reports").select(
        F.inline("reports")
    )


def rating_history(
    ratings: DataFrame, users: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the given users' valid ratings with a `title`, which is null for movies missing from the catalog."""
    user_ratings = lookup_join(
        valid_ratings(ratings),
        users.select("user_id").distinct(),
        "user_id",
        "left_semi",
    )
    history = lookup_join(
        user_ratings, catalog.select("movie_id", "title"), "movie_id", "left"
    )
    return history.select("user_id", "movie_id", "title", "rating", "ts")
