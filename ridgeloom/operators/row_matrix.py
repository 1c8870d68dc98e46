"""Row matrices: DataFrames with a feature array `x` and, for regression, a target `y`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeloom.functions.vectors import (
    all_columns_finite,
    all_finite,
    is_finite,
    with_bias,
)

DEFECTS = ("null", "ragged", "non_finite", "no_target")


def to_row_matrix(
    df: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    target_col: str,
    bias: bool = True,
) -> DataFrame:
    """Return `row_id, x, y` for rows whose features and target are all finite. `bias` prepends a 1 to `x`."""
    *columns, y = (F.col(name).cast("double") for name in (*feature_cols, target_col))
    x = F.array(*columns)
    valid = df.filter(all_columns_finite([*columns, y]))
    return valid.select(
        F.col(id_col).alias("row_id"),
        (with_bias(x) if bias else x).alias("x"),
        y.alias("y"),
    )


def defect(width: int, has_target: bool) -> Column:
    """Return a column naming each row's first validation failure from `DEFECTS`, or null if the row is valid."""
    reason = (
        F.when(F.isnull("x"), "null")
        .when(F.size("x") != width, "ragged")
        .when(~all_finite("x"), "non_finite")
    )
    return (
        reason.when(~is_finite("y").eqNullSafe(True), "no_target")
        if has_target
        else reason
    )


def unusable_rows(df: DataFrame, width: int, has_target: bool) -> DataFrame:
    """Return the rows that the matrix operators reject, with the reason in `defect`."""
    return df.withColumn("defect", defect(width, has_target)).filter(
        "defect IS NOT NULL"
    )


def shape_report(df: DataFrame, width: int, has_target: bool) -> DataFrame:
    """Return a one-row summary of the row count, min and max width, count per defect and valid row count."""
    validated = df.select(
        F.array_size("x").alias("width"), defect(width, has_target).alias("defect")
    )
    return validated.selectExpr(
        "count(*) AS row_count",
        "min(width) AS min_width",
        "max(width) AS max_width",
        *(f"count_if(defect = '{name}') AS {name}_rows" for name in DEFECTS),
        "count_if(defect IS NULL) AS usable_rows",
    )
