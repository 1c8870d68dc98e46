"""Scoring, evaluation and persistence for a matrix factorization model stored as two DataFrames."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ridgeloom.functions.vectors import dot
from ridgeloom.operators.catalog import movie_genres
from ridgeloom.operators.lookup import join_with_duplicates, lookup_join
from ridgeloom.operators.ratings import SPLITS, in_splits
from ridgeloom.runtime import frame_from_rows, run_in_parallel, measure_bytes
from ridgeloom.sources.folders import require_path_absent
from ridgeloom.sources.tables import write_tables

SIDES = ("user", "movie")
FACTORS_SCHEMA = "side string, id bigint, features array<double>"
# To broadcast both factor tables, the driver holds each as rows and as a hash table at the same time.
BROADCAST_OVERHEAD = 4


def side_schema(side: str) -> str:
    """Return the DDL schema of the 'user' or 'movie' factor table."""
    return f"{side}_id bigint, features array<double>"


@dataclass(frozen=True)
class FactorModel:
    """Factor tables `user_id, features` and `movie_id, features`, with vectors of length `rank` and 64-bit ids."""

    rank: int
    users: DataFrame
    movies: DataFrame

    def predict(
        self, pairs: DataFrame, how: str = "inner", repeats: bool = True
    ) -> DataFrame:
        """Add an unclipped `prediction`. Pairs missing either vector are dropped, or get null if `how` is 'left'.

        `repeats=False` assumes that no user has more rows than there are movies, and skips user skew detection.
        """
        users = self.users.select("user_id", F.col("features").alias("user_vector"))
        movies = self.movies.select("movie_id", F.col("features").alias("movie_vector"))
        with_users = (
            lookup_join(pairs, users, "user_id", how)
            if repeats
            else pairs.join(users, "user_id", how)
        )
        joined = lookup_join(with_users, movies, "movie_id", how)
        return joined.select(
            *pairs.columns,
            dot("user_vector", "movie_vector", self.rank).alias("prediction"),
        )

    def to_table(self) -> DataFrame:
        """Union the user and movie factors into `side, id, features` rows."""
        users = self.users.selectExpr("'user' AS side", "user_id AS id", "features")
        return users.union(self.movies.selectExpr("'movie'", "movie_id", "features"))

    @classmethod
    def from_table(cls, table: DataFrame, rank: int) -> "FactorModel":
        """Build a model from the output of `to_table`."""
        factors = (
            table.filter(f"side = '{side}'").selectExpr(f"id AS {side}_id", "features")
            for side in SIDES
        )
        return cls(rank, *factors)

    def save(self, path: str) -> None:
        """Write the model to a directory that must not already exist."""
        require_path_absent(self.users.sparkSession, path)
        self.save_into(path)

    def save_into(self, path: str) -> None:
        """Write the model to a directory that may contain other tables.

        The rank is written last so that a partially written model cannot be loaded.
        """
        spark = self.users.sparkSession
        features_expr = "cast(features AS array<double>) AS features"
        write_tables(
            path,
            users=self.users.selectExpr("bigint(user_id) AS user_id", features_expr),
            movies=self.movies.selectExpr(
                "bigint(movie_id) AS movie_id", features_expr
            ),
        )
        write_tables(path, settings=frame_from_rows(spark, [(self.rank,)], "rank int"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Read a saved model."""
        [(rank,)] = spark.read.schema("rank int").parquet(f"{path}/settings").collect()
        return cls(
            rank,
            *(
                spark.read.schema(side_schema(side)).parquet(f"{path}/{side}s")
                for side in SIDES
            ),
        )


def join_actuals(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Inner join predictions to actual ratings on user and movie, preserving duplicates on both sides."""
    keys = ["user_id", "movie_id"]
    return join_with_duplicates(
        predictions.select(*keys, "prediction"), ratings.select(*keys, "rating"), keys
    )


def error_sums(model: FactorModel, ratings: DataFrame, key: str) -> DataFrame:
    """Aggregate `rating_count, scored_rows, squared_error` by `key`. All are additive across groups and batches."""
    return (
        model.predict(ratings, "left")
        .groupBy(key)
        .agg(
            F.count("*").alias("rating_count"),
            F.count("prediction").alias("scored_rows"),
            F.expr(
                "sum((prediction - rating) * (prediction - rating)) AS squared_error"
            ),
        )
    )


def with_rmse(sums: DataFrame) -> DataFrame:
    """Add `rmse` to the output of `error_sums`. It is null for groups with no scored rows."""
    return sums.withColumn("rmse", F.sqrt(F.try_divide("squared_error", "scored_rows")))


def errors_by_genre(
    model: FactorModel, ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return `genre, rating_count, scored_rows, rmse` for each genre.

    Ratings are pre-aggregated by movie to limit the fan-out of the genre join.
    """
    by_genre = (
        error_sums(model, ratings, "movie_id")
        .join(movie_genres(catalog), "movie_id")
        .groupBy("genre")
    )
    sums = by_genre.agg(
        *(
            F.sum(name).alias(name)
            for name in ("rating_count", "scored_rows", "squared_error")
        )
    )
    return with_rmse(sums).drop("squared_error")


def mean_baseline(splits: DataFrame) -> DataFrame:
    """Return one row with each split's row count, the non-test `mean_rating`, and its `baseline_rmse` on 'test'.

    The RMSE of a constant prediction follows from the test ratings' mean and variance, so one pass is enough.
    """
    non_test = "FILTER (WHERE split_name != 'test')"
    test = "FILTER (WHERE split_name = 'test')"
    return splits.selectExpr(
        *(f"count_if(split_name = '{name}') AS {name}_rows" for name in SPLITS),
        f"avg(rating) {non_test} AS mean_rating",
        f"sqrt(var_pop(rating) {test} + pow(avg(rating) {test} - avg(rating) {non_test}, 2)) AS baseline_rmse",
    )


@dataclass(frozen=True)
class Scorecard:
    """Evaluation metrics keyed by model index and split, with the mean-rating baseline for comparison."""

    baseline: Row
    errors: dict[tuple[int, str], Row]

    @classmethod
    def measure(
        cls,
        models: Sequence[FactorModel],
        splits: DataFrame,
        on: Sequence[str] = SPLITS,
    ) -> "Scorecard":
        """Evaluate all models in a single pass over the splits named in `on`.

        Each rating is counted once, even if its user-movie pair has duplicates.
        """
        max_rank = max(model.rank for model in models)

        def union_factors(side: str) -> DataFrame:
            padded_factors = (
                getattr(model, f"{side}s").selectExpr(
                    f"{model_index} AS position",
                    f"{side}_id",
                    f"concat(features, array_repeat(0F, {max_rank - model.rank})) AS {side}_vector",
                )
                for model_index, model in enumerate(models)
            )
            return reduce(DataFrame.union, padded_factors)

        ratings = in_splits(splits, *on)
        for factors, keys in (
            (union_factors("user"), ["user_id"]),
            (union_factors("movie"), ["position", "movie_id"]),
        ):
            ratings = lookup_join(
                ratings, factors, keys, size=BROADCAST_OVERHEAD * measure_bytes(factors)
            )
        metrics = (
            ratings.withColumn(
                "error", dot("user_vector", "movie_vector", max_rank) - F.col("rating")
            )
            .groupBy("position", "split_name")
            .agg(
                F.count("*").alias("scored"), F.expr("sqrt(avg(error * error)) AS rmse")
            )
        )
        [baseline], rows = run_in_parallel(
            splits.sparkSession, [mean_baseline(splits).collect, metrics.collect]
        )
        return cls(baseline, {(row.position, row.split_name): row for row in rows})

    def rows(self, split: str) -> int:
        """Return the number of rows in a split."""
        return self.baseline[f"{split}_rows"]

    def scored(self, model_index: int, split: str) -> int:
        """Return the number of rows in a split for which the model has both user and movie vectors."""
        return (
            self.errors[model_index, split].scored
            if (model_index, split) in self.errors
            else 0
        )

    def rmse(self, model_index: int, split: str) -> float | None:
        """Return the model's RMSE over the scored rows of a split, or None if no rows were scored."""
        return (
            self.errors[model_index, split].rmse
            if (model_index, split) in self.errors
            else None
        )

    def improvement_pct(self, model_index: int) -> float | None:
        """Return the model's percentage reduction in test RMSE relative to the baseline."""
        baseline = self.baseline.baseline_rmse
        rmse = self.rmse(model_index, "test")
        return (
            100 * (baseline - rmse) / baseline
            if baseline and rmse is not None
            else None
        )

    def best(self) -> int:
        """Return the index of the model with the lowest validation RMSE.

        Ties go to the lowest index. Models without a validation RMSE rank last.
        """
        candidates = [
            (row.rmse, index)
            for (index, split), row in self.errors.items()
            if split == "validation"
        ]
        return min(candidates, default=(math.inf, 0))[1]
