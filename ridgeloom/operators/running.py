"""Running totals over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeloom.runtime import checkpoint_frame, memory_budget


def running_totals(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    exprs: Mapping[str, Column],
    size: int,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each of `exprs`. Tie order is undefined.

    A window sorts an entire group in one task, so a single window is used only if `size`, the measured size
    of `df` in bytes, fits the memory budget. Larger inputs are range-partitioned, and each partition's sums
    are offset by the totals of the preceding partitions.
    """

    def add_cumulative_sums(input_df: DataFrame, *keys: str) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumns(
            {name: F.sum(expr).over(window) for name, expr in exprs.items()}
        )

    if size <= memory_budget(df.sparkSession):
        return add_cumulative_sums(df, group_col)

    # Range boundaries are sampled, so checkpoint to ensure both uses below see the same partitions.
    partitioned = checkpoint_frame(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    totals = partitioned.groupBy(group_col, "range_no").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    offset_window = Window.partitionBy(group_col).orderBy("range_no")
    preceding_totals = F.struct(
        *((F.sum(name).over(offset_window) - F.col(name)).alias(name) for name in exprs)
    )
    offsets = totals.select(group_col, "range_no", preceding_totals.alias("before"))
    joined = add_cumulative_sums(partitioned, group_col, "range_no").join(
        offsets, [group_col, "range_no"]
    )
    return joined.select(
        *df.columns,
        *((F.col(name) + F.col("before")[name]).alias(name) for name in exprs)
    )
