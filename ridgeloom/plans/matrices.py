"""Queries on row matrices: shape checks, Gram matrices and ridge regressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeloom.jobs.matrices import fit_regression, multiply_columns, reduce_rows
from ridgeloom.operators import ridge
from ridgeloom.operators.gram import matrix_cells
from ridgeloom.operators.ratings import latest_ratings
from ridgeloom.operators.row_matrix import shape_report
from ridgeloom.operators.sparse_gram import sparse_gram
from ridgeloom.plans.inputs import (
    EXPECTED_COEFFICIENTS,
    MATRIX_WIDTH,
    REGRESSION_WIDTH,
    RIDGE_REG,
)
from ridgeloom.runtime import frame_from_rows, scratch_folder
from ridgeloom.sources.tables import read_table

KEPT_DIRECTIONS = 6
PATH_REGS = (0.1, 1.0, 10.0, 100.0, 1000.0)
VALIDATED_REGS = (1.0, 10.0, 100.0, 1000.0, 10000.0)


def _last_column_as_target(spark: SparkSession, folder: str) -> DataFrame:
    matrix_df = read_table(spark, folder, "matrix_rows").filter(
        F.size("x") == MATRIX_WIDTH
    )
    return matrix_df.select(
        F.slice("x", 1, MATRIX_WIDTH - 1).alias("x"),
        F.get("x", MATRIX_WIDTH - 1).alias("y"),
    )


def ridge_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit least squares to the valid observations and compare the coefficients with the expected values."""
    df = read_table(spark, folder, "regression_rows")
    return fit_regression(
        df,
        REGRESSION_WIDTH,
        0.0,
        scratch_folder(spark, "regression"),
        EXPECTED_COEFFICIENTS,
    )


def gram_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Gram matrix (pairwise column dot products) of the wide matrix."""
    return multiply_columns(
        read_table(spark, folder, "matrix_rows"),
        MATRIX_WIDTH,
        scratch_folder(spark, "gram"),
    )


def matrix_reduction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Project each row of the wide matrix onto the top six components and report the reconstruction error."""
    matrix_df = read_table(spark, folder, "matrix_rows")
    return reduce_rows(
        matrix_df, MATRIX_WIDTH, KEPT_DIRECTIONS, scratch_folder(spark, "reduction")
    )


def matrix_shape_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report the shape of both row matrices and their invalid row counts by failure type."""

    def build_report(table_name: str, width: int, has_target: bool) -> DataFrame:
        report_df = shape_report(
            read_table(spark, folder, table_name), width, has_target
        )
        return report_df.select(F.lit(table_name).alias("table_name"), "*")

    return build_report("regression_rows", REGRESSION_WIDTH, True).union(
        build_report("matrix_rows", MATRIX_WIDTH, False)
    )


def normal_equations(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the observations into `[Z'Z | Z'y]`, the sufficient statistics for any ridge fit."""
    equations = ridge.normal_equations(
        read_table(spark, folder, "regression_rows"), REGRESSION_WIDTH
    )
    return matrix_cells(spark, equations.products)


def ridge_path(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the coefficients for each regularization strength and their error against the expected values."""
    return ridge.ridge_path(
        read_table(spark, folder, "regression_rows"), PATH_REGS, EXPECTED_COEFFICIENTS
    )


def ridge_wide_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the 500 ridge coefficients that predict the wide matrix's last column from the other columns."""
    equations = ridge.normal_equations(
        _last_column_as_target(spark, folder), MATRIX_WIDTH - 1
    )
    return frame_from_rows(
        spark, list(enumerate(equations.solve(RIDGE_REG))), "term int, beta double"
    )


def ridge_leave_one_out(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the wide regression's leave-one-out cross-validation error for each regularization strength."""
    return ridge.leave_one_out(
        _last_column_as_target(spark, folder), MATRIX_WIDTH - 1, VALIDATED_REGS
    )


def linear_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each observation's prediction and residual using the expected coefficients."""
    return ridge.linear_predict(
        read_table(spark, folder, "regression_rows"), EXPECTED_COEFFICIENTS
    )


def rating_gram_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of movies, count the users who rated both and sum the products of their ratings."""
    ratings_df = latest_ratings(read_table(spark, folder, "ratings"), by_user=True)
    gram_df = sparse_gram(ratings_df, "user_id", "movie_id", "rating")
    return gram_df.toDF("movie_a", "movie_b", "user_count", "cell")
