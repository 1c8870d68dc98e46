"""Ridge regression using the normal equations.

The penalty is `reg` times the sum of all squared coefficients, including the intercept, and the data is not
standardized. `pyspark.ml.regression.LinearRegression` cannot express that objective.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeloom.functions.arrays import to_matrix
from ridgeloom.functions.vectors import affine, is_finite, with_bias
from ridgeloom.operators.gram import column_products
from ridgeloom.operators.partials import sum_to_array
from ridgeloom.operators.row_matrix import defect
from ridgeloom.runtime import broadcasted, frame_from_columns, frame_from_rows

# Summing many rows accumulates relative rounding error of about this size, so smaller eigenvalues count as zero.
SINGULARITY_THRESHOLD = 1e-13


class SingularSystemError(ValueError):
    """Raised when the data does not uniquely determine the coefficients."""


def solve_ridge(gram: np.ndarray, moments: np.ndarray, reg: float) -> np.ndarray:
    """Solve `(gram + reg * I) beta = moments`, rescaling to a unit diagonal for robustness to feature scale."""
    if reg < 0:
        raise ValueError(f"reg must not be negative, got {reg}")
    system = gram + reg * np.eye(len(gram))
    if not (np.isfinite(system).all() and np.isfinite(moments).all()):
        raise OverflowError(
            "The column products exceed the range of a double; rescale the data"
        )
    scale = np.sqrt(np.where(system.diagonal() > 0, system.diagonal(), 1.0))
    scaled = system / np.outer(scale, scale)
    is_reg_sufficient = reg > SINGULARITY_THRESHOLD * system.diagonal().max()
    if not is_reg_sufficient and np.linalg.eigvalsh(scaled)[0] < SINGULARITY_THRESHOLD:
        raise SingularSystemError(
            f"The system is singular at reg={reg}: there are too few usable rows or dependent columns"
        )
    return np.linalg.solve(scaled, moments / scale) / scale


@dataclass(frozen=True)
class NormalEquations:
    """The augmented matrix `[Z'Z | Z'y]` for rows `z = (1, x)`. Additive across disjoint sets of rows."""

    products: np.ndarray
    rows_used: int
    rows_rejected: int

    @property
    def gram(self) -> np.ndarray:
        """The Gram matrix `Z'Z`."""
        return self.products[:, :-1]

    @property
    def moments(self) -> np.ndarray:
        """The moment vector `Z'y`."""
        return self.products[:, -1]

    def __add__(self, other: "NormalEquations") -> "NormalEquations":
        return NormalEquations(
            self.products + other.products,
            self.rows_used + other.rows_used,
            self.rows_rejected + other.rows_rejected,
        )

    def solve(self, reg: float) -> np.ndarray:
        """Return the coefficients, intercept first. `reg=0` gives ordinary least squares."""
        return solve_ridge(self.gram, self.moments, reg)


def _augment_rows(df: DataFrame, width: int) -> DataFrame:
    """Replace `x` with `(1, x, y)`, or with null for invalid rows."""
    augmented = F.concat(with_bias("x"), F.array(F.col("y").cast("double")))
    return df.select(F.when(defect(width, True).isNull(), augmented).alias("x"))


def normal_equations(df: DataFrame, width: int) -> NormalEquations:
    """Compute the normal equations of a row matrix with `width` features in one pass."""
    matrix, rows_used, rows_rejected = column_products(
        _augment_rows(df, width), width + 2
    )
    return NormalEquations(matrix[:-1], rows_used, rows_rejected)


def l1_error(coefficients: np.ndarray, expected: Sequence[float]) -> float:
    """Return the sum of absolute differences between fitted and expected coefficients."""
    return float(
        sum(
            abs(beta - expected_beta)
            for beta, expected_beta in zip(coefficients, expected, strict=True)
        )
    )


def ridge_path(
    df: DataFrame, regs: Sequence[float], expected: Sequence[float]
) -> DataFrame:
    """Return the regularization path as `reg, term, beta, l1_error`. All fits share one pass over the data."""
    equations = normal_equations(df, len(expected) - 1)
    path = []
    for reg in regs:
        coefficients = equations.solve(reg)
        path += [
            (reg, term, beta, l1_error(coefficients, expected))
            for term, beta in enumerate(coefficients)
        ]
    return frame_from_rows(
        df.sparkSession, path, "reg double, term int, beta double, l1_error double"
    )


def leave_one_out(df: DataFrame, width: int, regs: Sequence[float]) -> DataFrame:
    """Run leave-one-out cross-validation and return `reg, train_rmse, loo_rmse, is_best` for each positive penalty.

    Takes two passes and no refitting: a row's leave-one-out residual is `residual / (1 - leverage)`. In the
    eigenbasis of `Z'Z`, one matrix product gives a row's leverage under every penalty.
    """
    if min(regs) <= 0:
        raise ValueError("Leave-one-out validation needs positive penalties")
    spark, regs = df.sparkSession, sorted(regs)
    schema = "reg double, train_rmse double, loo_rmse double, is_best boolean"
    equations = normal_equations(df, width)
    if equations.rows_used == 0:
        return frame_from_rows(
            spark, [(reg, None, None, i == 0) for i, reg in enumerate(regs)], schema
        )

    eigenvalues, eigenvectors = np.linalg.eigh(equations.gram)
    inverses = 1 / np.add.outer(eigenvalues.clip(0), regs)
    coefficients = np.column_stack([equations.solve(reg) for reg in regs])
    with broadcasted(spark, (eigenvectors, inverses, coefficients)) as broadcast:

        def sum_squared_errors(batch: pa.RecordBatch) -> np.ndarray:
            basis, inv_eigenvalues, betas = broadcast.value
            z, y = np.hsplit(
                to_matrix(batch["x"].drop_null()).reshape(-1, width + 2), [-1]
            )
            residuals = y - z @ betas
            leverages = np.square(z @ basis) @ inv_eigenvalues
            return np.square([residuals, residuals / (1 - leverages)]).sum(axis=1)

        sse = sum_to_array(_augment_rows(df, width), sum_squared_errors, 2 * len(regs))
    train_rmse, loo_rmse = np.sqrt(sse / equations.rows_used).reshape(2, -1)
    return frame_from_columns(
        spark,
        [regs, train_rmse, loo_rmse, np.arange(len(regs)) == loo_rmse.argmin()],
        schema,
    )


def linear_predict(df: DataFrame, coefficients: Sequence[float]) -> DataFrame:
    """Apply a linear model and return `row_id, prediction, residual`.

    Both values are null if the features are invalid. The residual is also null if the target is invalid.
    """
    prediction = F.when(
        defect(len(coefficients) - 1, False).isNull(), affine("x", coefficients)
    )
    residual = F.when(is_finite("y"), F.col("y") - F.col("prediction"))
    return df.withColumn("prediction", prediction).select(
        "row_id", "prediction", residual.alias("residual")
    )


def ridge_lines(
    df: DataFrame, keys: Sequence[str], feature_col: str, target_col: str, reg: float
) -> DataFrame:
    """Fit a single-feature ridge model to each group's finite rows and return `row_count, intercept, slope`.

    Each group is pre-aggregated to five sums before the shuffle, so large groups do not cause skew.
    """
    points = df.select(
        *keys,
        F.col(feature_col).cast("double").alias("x"),
        F.col(target_col).cast("double").alias("y"),
    )
    sums = (
        points.filter(is_finite("x") & is_finite("y"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            (F.count("*") + float(reg)).alias("ones"),
            (F.expr("sum(x * x)") + float(reg)).alias("xx"),
            F.expr("sum(x * y) AS xy"),
            F.expr("sum(x) AS x"),
            F.expr("sum(y) AS y"),
        )
    )
    return sums.selectExpr(
        *keys,
        "row_count",
        "try_divide(xx * y - x * xy, ones * xx - x * x) AS intercept",
        "try_divide(ones * xy - x * y, ones * xx - x * x) AS slope",
    )
