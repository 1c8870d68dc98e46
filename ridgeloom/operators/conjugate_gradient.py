"""Distributed conjugate gradient solver for linear systems too large for memory, with one row per unknown."""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeloom.operators.lookup import lookup_join
from ridgeloom.runtime import checkpoint_frame, row_bytes

# Joins the current search `direction` onto any DataFrame that has the unknowns' key columns.
WithDirection = Callable[[DataFrame], DataFrame]


class NotConvergedError(RuntimeError):
    """Raised when an iterative solver hits its iteration limit before reaching the requested tolerance."""


def _next_squared_residual(inner_products: Sequence[float], alpha: float) -> float:
    """Compute the squared norm of `residual - alpha * product` from the three inner products of those vectors.

    The result is floored relative to the previous squared norm, since floating-point cancellation makes much smaller
    values unreliable.
    """
    return max(
        inner_products[0]
        - 2 * alpha * inner_products[1]
        + alpha * alpha * inner_products[2],
        1e-14 * inner_products[0],
    )


def solve_positive_definite(
    system: DataFrame,
    keys: list[str],
    matvec: Callable[[WithDirection], DataFrame],
    tolerance: float,
    uniform: float = 0.0,
    max_iterations: int = 1000,
) -> DataFrame:
    """Solve `A weight = rhs` by preconditioned conjugate gradient, until the residual norm is within `tolerance`.

    `system` must be checkpointed and have one row per unknown, with its `keys`, `rhs` and `scale`, a positive
    estimate of A's diagonal (the Jacobi preconditioner). A is a sparse matrix with `uniform` added to every entry.
    `matvec` multiplies the sparse part by the search direction and returns `keys, product` rows. In the result,
    `weight` replaces `rhs` and `scale`.

    Each iteration runs one matrix-vector product and one aggregation. The next residual's norms are derived from the
    current inner products, which avoids an extra pass. Only those few scalars are collected to the driver.
    """
    passthrough_cols = [name for name in system.columns if name not in ("rhs", "scale")]
    state = system.selectExpr(
        *passthrough_cols,
        "scale",
        "0D AS weight",
        "rhs AS residual",
        "rhs / scale AS direction",
    )
    [(squared_norm, direction_sum, size_bytes)] = state.select(
        F.expr("coalesce(sum(residual * residual), 0D)"),
        F.sum("direction"),
        F.sum(row_bytes(state)),
    ).collect()

    for _ in range(max_iterations):
        if math.sqrt(squared_norm) <= tolerance:
            return state.select(*passthrough_cols, "weight")
        products = matvec(
            partial(
                lookup_join,
                table=state.select(*keys, "direction"),
                on=keys,
                size=size_bytes,
            )
        )
        joined = lookup_join(products, state, keys, size=size_bytes)
        state = checkpoint_frame(
            joined.withColumn("product", F.col("product") + uniform * direction_sum)
        )
        [sums] = state.selectExpr(
            "sum(direction * product) AS curvature",
            "array(sum(residual * residual), sum(residual * product), sum(product * product)) AS plain",
            "array(sum(residual * residual / scale), sum(residual * product / scale),"
            " sum(product * product / scale)) AS scaled",
            "array(sum(residual / scale), sum(product / scale), sum(direction)) AS linear",
        ).collect()

        alpha = sums.scaled[0] / sums.curvature if sums.curvature else 0.0
        beta = (
            _next_squared_residual(sums.scaled, alpha) / sums.scaled[0]
            if alpha
            else 0.0
        )
        squared_norm = _next_squared_residual(sums.plain, alpha)
        direction_sum = sums.linear[0] - alpha * sums.linear[1] + beta * sums.linear[2]
        state = state.selectExpr(
            *passthrough_cols,
            "scale",
            f"weight + {alpha!r}D * direction AS weight",
            f"residual - {alpha!r}D * product AS residual",
            f"(residual - {alpha!r}D * product) / scale + {beta!r}D * direction AS direction",
        )
    raise NotConvergedError(
        f"The residual is still {math.sqrt(squared_norm)} after {max_iterations} iterations"
    )
