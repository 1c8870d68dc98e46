"""Ridge regression and Gram matrix jobs over row matrices, with input validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeloom.operators.gram import gram_matrix
from ridgeloom.operators.reduction import Directions
from ridgeloom.operators.ridge import l1_error, normal_equations
from ridgeloom.operators.row_matrix import defect, unusable_rows
from ridgeloom.runtime import frame_from_rows
from ridgeloom.sources.folders import require_path_absent
from ridgeloom.sources.tables import write_tables
from ridgeloom.sources.text import MalformedInputError

# A fit is accepted if its coefficients are within this L1 distance of the expected ones.
L1_ERROR_THRESHOLD = 0.1

SHAPE_SCHEMA = "rows_used bigint, rows_rejected bigint, column_count int"
FIT_SCHEMA = "term int, beta double, rows_used bigint, rows_rejected bigint, l1_error double, accepted boolean"


def _check_rejected_rows(rows_rejected: int, strict: bool) -> None:
    if strict and rows_rejected:
        raise MalformedInputError(
            f"{rows_rejected} rows are null, ragged, not finite or without a target"
        )


def fit_regression(
    df: DataFrame,
    width: int,
    reg: float,
    folder: str,
    expected: Sequence[float] = (),
    strict: bool = False,
) -> DataFrame:
    """Fit ridge regression on `x, y` rows with `width` features, and check any `expected` coefficients.

    Writes `coefficients`, `shape` and `quarantine` (invalid rows) to a new folder, and returns the coefficients,
    intercept first. Invalid rows raise an error in `strict` mode. A singular system always raises.
    """
    if len(expected) not in (0, width + 1):
        raise ValueError(
            f"{width} features need {width + 1} expected coefficients, got {len(expected)}"
        )
    spark = df.sparkSession
    require_path_absent(spark, folder)
    equations = normal_equations(df, width)
    _check_rejected_rows(equations.rows_rejected, strict)
    coefficients = equations.solve(reg)
    row_counts = (equations.rows_used, equations.rows_rejected)
    error = l1_error(coefficients, expected) if len(expected) else None
    accepted = None if error is None else error < L1_ERROR_THRESHOLD
    terms = [
        (term, beta, *row_counts, error, accepted)
        for term, beta in enumerate(coefficients)
    ]
    return write_tables(
        folder,
        coefficients=frame_from_rows(spark, terms, FIT_SCHEMA),
        shape=frame_from_rows(spark, [(*row_counts, width)], SHAPE_SCHEMA),
        quarantine=unusable_rows(
            df if equations.rows_rejected else df.limit(0), width, True
        ),
    )["coefficients"]


def multiply_columns(
    df: DataFrame, width: int, folder: str, strict: bool = False
) -> DataFrame:
    """Compute the Gram matrix of `x`, write its `cells` and `shape` to a new folder, and return the cells.

    Invalid rows are counted and skipped. In `strict` mode, they raise an error.
    """
    spark = df.sparkSession
    require_path_absent(spark, folder)
    gram = gram_matrix(df, width)
    _check_rejected_rows(gram.rows_rejected, strict)
    shape = frame_from_rows(
        spark, [(gram.rows_used, gram.rows_rejected, width)], SHAPE_SCHEMA
    )
    return write_tables(folder, cells=gram.cells, shape=shape)["cells"]


def reduce_rows(df: DataFrame, width: int, k: int, folder: str) -> DataFrame:
    """Return valid `x` rows projected to `k` dimensions. Writes `directions` and `coordinates` to a new folder."""
    spark = df.sparkSession
    require_path_absent(spark, folder)
    valid_df = df.filter(defect(width, False).isNull()).withColumn(
        "x", F.col("x").cast("array<double>")
    )
    directions = Directions.fit(valid_df, width, k)
    outputs = write_tables(
        folder,
        directions=directions.to_table(spark),
        coordinates=directions.project(valid_df),
    )
    return outputs["coordinates"]
