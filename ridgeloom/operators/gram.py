"""Compute the Gram matrix (X^T X) of a tall dense matrix in one pass over its rows."""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeloom.functions.arrays import to_lists, to_matrix
from ridgeloom.operators.partials import sum_to_array, sum_to_table
from ridgeloom.operators.row_matrix import defect
from ridgeloom.runtime import frame_from_columns, memory_budget, require_memory_budget

# Up to this width, one SQL aggregate per cell is faster than sending the rows to NumPy.
NARROW_WIDTH = 10


class ColumnProducts(NamedTuple):
    """An in-memory Gram matrix, with counts of the input rows used and rejected."""

    matrix: np.ndarray
    rows_used: int
    rows_rejected: int


class GramTable(NamedTuple):
    """A Gram matrix as `i, j, cell` rows, with counts of the input rows used and rejected."""

    cells: DataFrame
    rows_used: int
    rows_rejected: int


def _narrow_products(rows: DataFrame, width: int) -> ColumnProducts:
    row_indices, col_indices = np.triu_indices(width)
    sum_exprs = (
        f"coalesce(sum(x[{i}] * x[{j}]), 0D)" for i, j in zip(row_indices, col_indices)
    )
    [(rows_used, rows_rejected, *cells)] = rows.selectExpr(
        "count(x)", "count(*) - count(x)", *sum_exprs
    ).collect()
    matrix = np.zeros((width, width))
    matrix[row_indices, col_indices] = matrix[col_indices, row_indices] = cells
    return ColumnProducts(matrix, rows_used, rows_rejected)


def _wide_products(rows: DataFrame, width: int) -> ColumnProducts:
    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        valid_rows = to_matrix(batch["x"].drop_null()).reshape(-1, width)
        return np.append(
            valid_rows.T @ valid_rows, [len(valid_rows), batch["x"].null_count]
        )

    total = sum_to_array(rows, aggregate_batch, width * width + 2)
    return ColumnProducts(
        total[:-2].reshape(width, width), int(total[-2]), int(total[-1])
    )


def column_products(rows: DataFrame, width: int) -> ColumnProducts:
    """Compute the Gram matrix of column `x`, which holds `width` finite doubles or is null for a rejected row."""
    require_memory_budget(
        rows.sparkSession, 8 * width * width, f"A Gram matrix of width {width}"
    )
    compute_products = _narrow_products if width <= NARROW_WIDTH else _wide_products
    return compute_products(rows.select("x"), width)


def matrix_cells(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Convert an in-memory matrix to a DataFrame of `i, j, cell` rows."""
    rows = frame_from_columns(
        spark, [range(len(matrix)), to_lists(matrix)], "i int, cells array<double>"
    )
    return rows.select("i", F.posexplode("cells").alias("j", "cell"))


def _band_products(rows: DataFrame, width: int, band: slice) -> DataFrame:
    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        valid_rows = to_matrix(batch["x"])
        return valid_rows[:, band].T @ valid_rows

    return sum_to_table(rows, aggregate_batch).withColumn(
        "position", F.col("position") + band.start * width
    )


def _banded_gram(rows: DataFrame, width: int) -> GramTable:
    spark = rows.sparkSession
    rows_used, rows_rejected = rows.selectExpr(
        "count(x)", "count(*) - count(x)"
    ).first()
    height = max(1, memory_budget(spark) // (8 * width))
    bands = (
        _band_products(rows.dropna(), width, slice(start, start + height))
        for start in range(0, width, height)
    )
    zeros = spark.range(width * width).selectExpr("id AS position", "0D AS value")
    values = reduce(DataFrame.unionByName, bands) if rows_used else zeros
    cells = values.selectExpr(
        f"int(position DIV {width}) AS i",
        f"int(position % {width}) AS j",
        "value AS cell",
    )
    return GramTable(cells, rows_used, rows_rejected)


def gram_matrix(rows: DataFrame, width: int) -> GramTable:
    """Compute the `width` by `width` Gram matrix over the valid rows of a row matrix.

    A result that exceeds the memory budget is computed in row bands without being collected to the driver.
    """
    spark = rows.sparkSession
    validated = rows.select(
        F.when(defect(width, False).isNull(), F.col("x").cast("array<double>")).alias(
            "x"
        )
    )
    if 8 * width * width > memory_budget(spark):
        return _banded_gram(validated, width)
    matrix, rows_used, rows_rejected = column_products(validated, width)
    return GramTable(matrix_cells(spark, matrix), rows_used, rows_rejected)
