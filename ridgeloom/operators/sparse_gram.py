"""Compute the Gram matrix of a sparse matrix without a self-join, which would shuffle every pair of entries.

If the result fits the memory budget, each task accumulates its rows' products in a dense triangular matrix and
shuffles only the counts and the sums of non-empty cells. For a wider matrix, the JVM explodes each row into pairs
and partially aggregates them. Long rows are first split into slices, and the slice pairs are spread across tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeloom.functions.arrays import pack, unpack, whole_groups
from ridgeloom.runtime import checkpoint_frame, memory_budget, task_count

# Each cell is a complex number (real: row count, imaginary: sum), so adding a product takes one memory access.
CELL_BYTES = 16
CHUNK_CELLS = 2**17
PAIRS_PER_STEP = 2**16
BLOCK_ENTRIES = 500_000
MIN_TASK_ENTRIES = 50_000
MAX_TASK_ENTRIES = 16_000_000
PIECE_ENTRIES = 512
RESULT_SCHEMA = "i bigint, j bigint, rows bigint, cell double"


def _line_starts(width: int) -> np.ndarray:
    """Return the start offset of each row in a flattened lower triangular matrix."""
    return np.arange(width + 1).cumsum()


def _add_products(
    triangle: np.ndarray,
    offsets: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
):
    """Add each entry's products with itself and the earlier entries of its row to `triangle`, in bounded batches.

    Entries must be sorted by row and column.
    """
    row_starts = rows.searchsorted(rows)
    # Process entries in column order so that each batch touches only a few rows of the triangle.
    order = columns.argsort(kind="stable")
    ends = (order - row_starts[order] + 1).cumsum()
    for entries in np.split(
        order, ends.searchsorted(np.arange(PAIRS_PER_STEP, ends[-1], PAIRS_PER_STEP))
    ):
        counts = entries - row_starts[entries] + 1
        paired_entries = (entries + 1 - counts.cumsum()).repeat(counts) + np.arange(
            counts.sum()
        )
        increments = np.ones(len(paired_entries), np.complex128)
        increments.imag = values[entries].repeat(counts) * values[paired_entries]
        np.add.at(
            triangle,
            offsets[columns[entries]].repeat(counts) + columns[paired_entries],
            increments,
        )


def _number_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace row ids with sequential indices so that coalesced sorted partitions stay sorted."""
    last_index, last_id = 0, None
    for batch in filter(len, batches):
        ids = batch["row"]
        indices = (
            ids.dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
        )
        indices += last_index + (ids[0].as_py() != last_id)
        last_index, last_id = indices[-1], ids[-1].as_py()
        yield batch.set_column(0, "row", pa.array(indices))


def _by_triangles(
    entries: DataFrame, column_ids: np.ndarray, entry_count: int
) -> DataFrame:
    spark = entries.sparkSession
    offsets = _line_starts(len(column_ids))

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros(offsets[-1], np.complex128)
        for block in whole_groups(_number_rows(batches), "row", BLOCK_ENTRIES):
            rows, columns, values = (column.to_numpy() for column in block.columns)
            _add_products(
                triangle, offsets, rows, column_ids.searchsorted(columns), values
            )
        for chunk, cells in enumerate(
            np.split(triangle, range(CHUNK_CELLS, len(triangle), CHUNK_CELLS))
        ):
            if max_count := int(cells.real.max()):
                # The counts double as a mask of non-empty cells; a list of indices would compress poorly.
                counts = cells.real.astype(np.min_scalar_type(max_count))
                sums = cells.imag[cells.real > 0]
                yield pa.record_batch(
                    {
                        "chunk": pa.array([chunk], pa.int32()),
                        "cells": [pack(counts, sums)],
                    }
                )

    def merge_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CHUNK_CELLS, np.complex128)
        for counts, sums in (
            unpack(packed) for batch in batches for packed in batch["cells"]
        ):
            indices = np.flatnonzero(counts)
            total.real[indices] += counts[indices]
            total.imag[indices] += sums
        nonempty = np.flatnonzero(total.real)
        positions = key[0].as_py() * CHUNK_CELLS + nonempty
        triangle_rows = offsets.searchsorted(positions, "right") - 1
        pairs = {
            "i": column_ids[positions - offsets[triangle_rows]],
            "j": column_ids[triangle_rows],
        }
        yield pa.record_batch(
            pairs
            | {
                "rows": total.real[nonempty].astype(np.int64),
                "cell": total.imag[nonempty],
            }
        )

    num_tasks = task_count(spark, entry_count, MIN_TASK_ENTRIES, MAX_TASK_ENTRIES)
    if entry_count > entries.rdd.getNumPartitions() * MAX_TASK_ENTRIES:
        entries = entries.repartition(num_tasks, "row").sortWithinPartitions(
            "row", "column"
        )
    partials = entries.coalesce(num_tasks).mapInArrow(
        compute_partials, "chunk int, cells binary"
    )
    num_reducers = min(num_tasks, math.ceil(offsets[-1] / CHUNK_CELLS))
    return (
        partials.repartitionById(num_reducers, "chunk")
        .groupBy("chunk")
        .applyInArrow(merge_partials, RESULT_SCHEMA)
    )


def _by_pairs(entries: DataFrame) -> DataFrame:
    sparse_rows = entries.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("column", "value"))).alias("entries")
    )
    is_long = F.size("entries") > PIECE_ENTRIES
    short_rows = sparse_rows.filter(~is_long).selectExpr(
        "entries AS earlier", "entries AS later"
    )
    tiles = (
        sparse_rows.filter(is_long)
        .selectExpr(
            "*", f"explode(sequence(1, size(entries), {PIECE_ENTRIES})) AS second"
        )
        .selectExpr("*", f"explode(sequence(1, second, {PIECE_ENTRIES})) AS first")
        .selectExpr(
            "row",
            "first",
            "second",
            *(
                f"slice(entries, {start_col}, {PIECE_ENTRIES})"
                for start_col in ("first", "second")
            ),
        )
        .repartition(
            int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "row",
            "first",
            "second",
        )
        .drop("row", "first", "second")
    )
    pairs = (
        short_rows.union(tiles)
        .selectExpr("explode(earlier) AS a", "later")
        .selectExpr("a", "explode(later) AS b")
    )
    products = pairs.selectExpr(
        "a.column AS i", "b.column AS j", "a.value * b.value AS product"
    ).filter("i <= j")
    return products.groupBy("i", "j").agg(
        F.count("*").alias("rows"), F.sum("product").alias("cell")
    )


def sparse_gram(entries: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """Return `i, j, rows, cell`: the shared row count and dot product of each co-occurring column pair `i <= j`.

    `entries` must have integer ids and at most one value per row and column, so no row is longer than the
    diagonal of the result. Input that is already partitioned by row is not reshuffled.
    """
    typed_cols = (
        F.col(row).cast("bigint"),
        F.col(column).cast("bigint"),
        F.col(value).cast("double"),
    )
    by_row = (
        entries.select(*typed_cols).toDF("row", "column", "value").repartition("row")
    )
    entries = checkpoint_frame(by_row.sortWithinPartitions("row", "column"))
    width_limit = math.isqrt(2 * memory_budget(entries.sparkSession) // CELL_BYTES)
    columns = (
        entries.groupBy("column").count().orderBy("column").limit(width_limit).toArrow()
    )
    if not 0 < len(columns) < width_limit:
        return _by_pairs(entries)
    return _by_triangles(
        entries, columns["column"].to_numpy(), int(columns["count"].to_numpy().sum())
    )
