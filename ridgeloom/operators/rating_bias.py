"""Fit the baseline `rating = intercept + user bias + movie bias` with ridge regression.

There is one unknown per user, so the system stays distributed. Define a movie's baseline as the intercept
plus its bias. Given the baselines, each user bias has a closed form, and so does the intercept: at the
optimum it is `sum(baselines) / (movie_count + 1)`. Substituting both leaves a positive definite system
in the baselines alone, which the conjugate gradient method solves in a few passes.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeloom.functions.vectors import is_finite
from ridgeloom.operators.conjugate_gradient import (
    WithDirection,
    solve_positive_definite,
)
from ridgeloom.operators.lookup import lookup_join
from ridgeloom.operators.ratings import cells_by_user
from ridgeloom.runtime import cached, checkpoint_frame, frame_from_rows

SCHEMA = "side string, id bigint, rating_count bigint, weight double"


def _user_weights(cells: DataFrame, target_expr: str, reg: float) -> DataFrame:
    """Fit each user's regularized bias to `target_expr` and return `user_id, user_count, user_weight`."""
    weight = F.expr(f"sum(n * ({target_expr}))") / (F.sum("n") + reg)
    return cells.groupBy("user_id").agg(
        F.sum("n").alias("user_count"), weight.alias("user_weight")
    )


def _aggregate_by_movie(
    cells: DataFrame, target_expr: str, reg: float, *agg_exprs: str
) -> DataFrame:
    """Join the user weights fitted to `target_expr`, then evaluate `agg_exprs` for each movie."""
    joined = cells.join(
        _user_weights(cells, target_expr, reg).hint("shuffle_hash"), "user_id"
    )
    return joined.groupBy("movie_id").agg(*map(F.expr, agg_exprs))


def fit_rating_bias(
    ratings: DataFrame, reg: float, tolerance: float = 0.01
) -> DataFrame:
    """Return `side, id, rating_count, weight` for the intercept and every user and movie with a finite rating.

    Every weight is guaranteed to be within `tolerance` of the exact solution.
    """
    if reg <= 0:
        raise ValueError(f"reg must be positive, got {reg}")
    ratings = ratings.filter(is_finite("rating"))
    reg, rating_count = float(reg), ratings.count()
    with cached(cells_by_user(ratings, rating_count)) as cells:
        scale_expr = f"sum(n - n / (user_count + {reg}D) * n) + {reg}D AS scale"
        system = checkpoint_frame(
            _aggregate_by_movie(
                cells,
                "mean",
                reg,
                "sum(n) AS rating_count",
                "sum(n * (mean - user_weight)) AS rhs",
                scale_expr,
            )
        )
        movie_count = system.count()

        def matvec(with_direction: WithDirection) -> DataFrame:
            product_expr = f"sum(n * (direction - user_weight)) + {reg}D * first(direction) AS product"
            return _aggregate_by_movie(
                with_direction(cells), "direction", reg, product_expr
            )

        # The objective's curvature is at least reg, and its gradient consists of the residual and the residual's sum.
        residual_tol = reg * tolerance / math.sqrt(movie_count + 1)
        baselines = solve_positive_definite(
            system, ["movie_id"], matvec, residual_tol, uniform=-reg / (movie_count + 1)
        )
        [(intercept,)] = baselines.selectExpr(
            f"coalesce(sum(weight), 0D) / {movie_count + 1}"
        ).collect()
        with_baselines = lookup_join(
            cells,
            baselines.select("movie_id", "weight"),
            "movie_id",
            size=16 * movie_count,
        )
        user_weights = checkpoint_frame(
            _user_weights(with_baselines, "mean - weight", reg)
        )

    return (
        frame_from_rows(
            ratings.sparkSession, [("intercept", 0, rating_count, intercept)], SCHEMA
        )
        .union(
            baselines.select(
                F.lit("movie"), "movie_id", "rating_count", F.col("weight") - intercept
            )
        )
        .union(user_weights.select(F.lit("user"), "*"))
    )
