"""Dimensionality reduction: project a tall matrix's rows onto the top eigenvectors of its Gram matrix."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeloom.functions.arrays import row_dots, to_lists, to_matrix
from ridgeloom.operators.gram import column_products
from ridgeloom.runtime import frame_from_columns


class Directions(NamedTuple):
    """Unit eigenvectors of the Gram matrix as rows, largest eigenvalue first. The data is not centred or scaled."""

    eigenvalues: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, width: int, k: int) -> "Directions":
        """Fit `k` directions in one pass over valid `x` rows. Each one's largest-magnitude element is positive."""
        if not 1 <= k <= width:
            raise ValueError(f"k must lie between 1 and the width {width}, got {k}")
        eigenvalues, eigenvectors = np.linalg.eigh(column_products(df, width).matrix)
        vectors = eigenvectors.T[::-1][:k]
        signs = np.sign(vectors[np.arange(k), np.abs(vectors).round(12).argmax(axis=1)])
        return cls(eigenvalues[::-1][:k], vectors * signs[:, None])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of `direction_no` (1-based), `eigenvalue` and `direction`."""
        columns = [
            range(1, len(self.vectors) + 1),
            self.eigenvalues,
            to_lists(self.vectors),
        ]
        return frame_from_columns(
            spark,
            columns,
            "direction_no int, eigenvalue double, direction array<double>",
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Replace each valid `x` with its projected `coordinates` and squared reconstruction error `residual2`."""
        vectors = self.vectors

        @F.arrow_udf("coordinates array<double>, residual2 double")
        def project_batch(x: pa.Array) -> pa.Array:
            points = to_matrix(x)
            coordinates = points @ vectors.T
            residuals = points - coordinates @ vectors
            columns = [to_lists(coordinates), row_dots(residuals, residuals)]
            return pa.StructArray.from_arrays(columns, ["coordinates", "residual2"])

        passthrough_cols = df.drop("x").columns
        return df.select(*passthrough_cols, project_batch("x").alias("reduced")).select(
            *passthrough_cols, "reduced.*"
        )
