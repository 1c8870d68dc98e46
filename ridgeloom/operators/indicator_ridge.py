"""Ridge regression on numeric and one-hot encoded categorical features.

The one-hot vectors are never materialized. Every cell of the normal equations is a count or sum grouped by
at most two categorical columns, so a single grouping sets aggregation computes them all.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeloom.functions.vectors import all_columns_finite
from ridgeloom.operators.conjugate_gradient import (
    WithDirection,
    solve_positive_definite,
)
from ridgeloom.operators.ridge import solve_ridge
from ridgeloom.runtime import (
    checkpoint_frame,
    frame_from_columns,
    memory_budget,
    row_bytes,
)

TERM_COLUMNS = ["feature", "category"]
OTHER_TERM_COLUMNS = ["other_feature", "other_category"]
SCHEMA = "feature string, category string, beta double"


def _upper_cells(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], target: str
) -> DataFrame:
    """Compute the non-empty upper triangle cells of the Gram matrix, with the target as its last column."""
    numeric_sql = {"intercept": "1D"} | {
        name: f"`{name}`" for name in (*numeric, target)
    }
    numeric_pairs = [
        pair
        for pair in combinations_with_replacement(numeric_sql, 2)
        if pair != (target, target)
    ]
    sum_aliases = {pair: f"sum_{index}" for index, pair in enumerate(numeric_pairs)}

    def format_term(name: str) -> str:
        return f"'{name}', string(`{name}`)" if name in categorical else f"'{name}', ''"

    def format_cell(*pair: str) -> str:
        # Within its own group an indicator is 1, just like the intercept.
        factors = tuple("intercept" if name in categorical else name for name in pair)
        return f"struct({', '.join(map(format_term, pair))}, double({sum_aliases[factors]}))"

    def get_grouping_id(group: Sequence[str]) -> int:
        return sum(
            2**bit
            for bit, name in enumerate(reversed(categorical))
            if name not in group
        )

    # Cell expressions per grouping set: the grand total, each categorical column, and each pair of them.
    cell_exprs = {(): [format_cell(*pair) for pair in numeric_pairs]}
    cell_exprs |= {
        (name,): [format_cell(name, other) for other in (name, *numeric_sql)]
        for name in categorical
    }
    cell_exprs |= {pair: [format_cell(*pair)] for pair in combinations(categorical, 2)}

    rows = df.select(
        *categorical, *(F.col(name).cast("double") for name in (*numeric, target))
    )
    valid_rows = rows.dropna(subset=list(categorical)).where(
        all_columns_finite([*numeric, target])
    )
    sums = valid_rows.groupingSets(
        [list(group) for group in cell_exprs], *categorical
    ).agg(
        F.grouping_id().alias("grouping"),
        *(
            F.expr(f"sum({numeric_sql[a]} * {numeric_sql[b]}) AS {name}")
            for (a, b), name in sum_aliases.items()
        ),
    )
    cases = (
        f"WHEN {get_grouping_id(group)} THEN array({', '.join(exprs)})"
        for group, exprs in cell_exprs.items()
    )
    return sums.selectExpr(f"inline(CASE grouping {' '.join(cases)} END)").toDF(
        *TERM_COLUMNS, *OTHER_TERM_COLUMNS, "cell"
    )


def _solve_in_memory(cells: DataFrame, target: str, reg: float) -> DataFrame:
    pdf = cells.toArrow().to_pandas()
    row_keys = pd.MultiIndex.from_frame(pdf[TERM_COLUMNS])
    col_keys = pd.MultiIndex.from_frame(pdf[OTHER_TERM_COLUMNS])
    terms = row_keys.unique().sort_values()
    columns = terms.append(pd.MultiIndex.from_tuples([(target, "")]))
    i = columns.get_indexer(row_keys)
    j = columns.get_indexer(col_keys)
    matrix = np.zeros((len(columns), len(columns)))
    matrix[i, j] = matrix[j, i] = pdf["cell"]
    beta = solve_ridge(matrix[:-1, :-1], matrix[:-1, -1], reg)
    result = [terms.get_level_values(0), terms.get_level_values(1), beta]
    return frame_from_columns(cells.sparkSession, result, SCHEMA)


def _solve_on_executors(
    cells: DataFrame, target: str, reg: float, tolerance: float
) -> DataFrame:
    is_rhs = F.col("other_feature") == target
    is_diagonal = F.col("other_feature") == F.col("feature")
    system = cells.groupBy(*TERM_COLUMNS).agg(
        F.sum(F.when(is_rhs, F.col("cell"))).alias("rhs"),
        (F.sum(F.when(is_diagonal, F.col("cell"))) + reg).alias("scale"),
    )
    upper = cells.where(~is_rhs).withColumn(
        "cell", F.col("cell") + F.when(is_diagonal, reg).otherwise(0.0)
    )
    matrix = upper.union(
        upper.where(~is_diagonal).select(*OTHER_TERM_COLUMNS, *TERM_COLUMNS, "cell")
    )

    def matvec(with_direction: WithDirection) -> DataFrame:
        return (
            with_direction(matrix)
            .groupBy(*OTHER_TERM_COLUMNS)
            .agg(F.expr("sum(cell * direction)"))
            .toDF(*TERM_COLUMNS, "product")
        )

    # Every eigenvalue is at least reg, so a residual of reg * tolerance bounds each coefficient's error by tolerance.
    weights = solve_positive_definite(
        checkpoint_frame(system), TERM_COLUMNS, matvec, reg * tolerance
    )
    return weights.withColumnRenamed("weight", "beta")


def fit_indicator_ridge(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    target: str,
    reg: float,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Fit a ridge regression and return `feature, category, beta`, ignoring rows with null or non-finite values.

    `category` is empty for the intercept and numeric features. The system is solved directly if it fits the
    memory budget, otherwise by the conjugate gradient method to within `tolerance`.
    """
    if reg <= 0 or not categorical:
        raise ValueError(
            "Indicators need a positive reg and at least one categorical column"
        )
    spark = df.sparkSession
    cells = checkpoint_frame(_upper_cells(df, numeric, categorical, target))
    [(num_terms, size)] = cells.select(
        F.count_if(F.col("other_feature") == target), F.sum(row_bytes(cells))
    ).collect()
    if num_terms == 0:
        names = ["intercept", *numeric]
        columns = [names, [""] * len(names), [0.0] * len(names)]
        return frame_from_columns(spark, columns, SCHEMA)
    if max(size, 8 * num_terms * num_terms) <= memory_budget(spark):
        return _solve_in_memory(cells, target, reg)
    return _solve_on_executors(cells, target, reg, tolerance)
