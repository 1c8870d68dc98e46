"""Distributed summation of model-sized arrays, shared by Gram matrices, k-means and decision trees.

Each task reduces its rows to one partial sum, so there is no key skew and the input is never shuffled.
The partial sums are split into chunks and combined by tree aggregation.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeloom.functions.arrays import pack, to_matrix, unpack
from ridgeloom.runtime import MAX_PARALLEL_ACTIONS, cached, memory_budget, small_batches

CHUNK_SIZE = 2**15
FAN_IN = 128

BatchTerm = Callable[[pa.RecordBatch], np.ndarray]


def _task_sums(frame: DataFrame, batch_fn: BatchTerm) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_fn(batch).ravel() for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            chunks = [
                total[start : start + CHUNK_SIZE].tobytes()
                for start in range(0, len(total), CHUNK_SIZE)
            ]
            partition_ids = [TaskContext.get().partitionId()] * len(chunks)
            yield pa.record_batch(
                {"lane": partition_ids, "chunk": range(len(chunks)), "values": chunks}
            )

    return frame.mapInArrow(sum_partition, "lane bigint, chunk bigint, values binary")


def _merge_lanes(partials: DataFrame, num_groups: int) -> DataFrame:
    def sum_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(to_matrix(batch["values"]).sum(axis=0) for batch in batches)
        yield pa.record_batch(
            {"lane": [key[0]], "chunk": [key[1]], "values": [total.tobytes()]}
        )

    groups = partials.withColumn("lane", F.col("lane") % num_groups).groupBy(
        "lane", "chunk"
    )
    return groups.applyInArrow(sum_group, partials.schema)


def _collect_sum(partials: DataFrame, size: int, num_groups: int) -> np.ndarray:
    # Several sums may be collected concurrently, so each gets only a fraction of the memory budget.
    while num_groups > max(
        1,
        min(
            FAN_IN,
            memory_budget(partials.sparkSession) // MAX_PARALLEL_ACTIONS // (8 * size),
        ),
    ):
        num_groups = math.ceil(num_groups / FAN_IN)
        partials = _merge_lanes(partials, num_groups)
    table, total = partials.toArrow(), np.zeros(size)
    for chunk, values in zip(table["chunk"].to_pylist(), table["values"]):
        total[chunk * CHUNK_SIZE : (chunk + 1) * CHUNK_SIZE] += np.frombuffer(
            values.as_buffer()
        )
    return total


def sum_to_array(
    frame: DataFrame, batch_fn: BatchTerm, size: int, num_partitions: int | None = None
) -> np.ndarray:
    """Sum `batch_fn(batch)` over all batches into a driver-side array of length `size`.

    The caller must check that `size` fits the memory budget.
    """
    if num_partitions is not None:
        return _collect_sum(_task_sums(frame, batch_fn), size, num_partitions)
    # Getting the partition count triggers any shuffle in `frame`, so cache to avoid recomputing it.
    with cached(_task_sums(frame, batch_fn)) as partials:
        return _collect_sum(partials, size, partials.rdd.getNumPartitions())


def sum_to_table(frame: DataFrame, batch_fn: BatchTerm) -> DataFrame:
    """Sum `batch_fn(batch)` over all batches into `position, value` rows without collecting to the driver.

    The result is empty if `frame` is empty.
    """

    def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, packed in zip(batch["chunk"].to_pylist(), batch["values"]):
                values = np.frombuffer(packed.as_buffer())
                yield pa.record_batch(
                    {
                        "position": chunk * CHUNK_SIZE + np.arange(len(values)),
                        "value": values,
                    }
                )

    totals = _merge_lanes(_merge_lanes(_task_sums(frame, batch_fn), FAN_IN), 1)
    return totals.mapInArrow(to_rows, "position bigint, value double")


@dataclass(frozen=True)
class Blocks:
    """A DataFrame in which each row is a serialized block of NumPy arrays, deserialized by `decode`.

    This lets iterative training algorithms convert Spark rows to NumPy only once.
    """

    frame: DataFrame
    tasks: int
    decode: Callable[[pa.BinaryScalar], tuple] = unpack

    def sum(self, block_fn: Callable[..., np.ndarray], size: int) -> np.ndarray:
        """Sum `block_fn(*arrays)` over all blocks into an array of length `size`."""
        decode = self.decode

        def sum_blocks(batch: pa.RecordBatch) -> np.ndarray:
            return sum(block_fn(*decode(block)) for block in batch["block"])

        return sum_to_array(self.frame, sum_blocks, size, self.tasks)

    def map(
        self,
        to_rows: Callable,
        schema: str,
        merge: Callable[[Iterator], Iterator] = iter,
    ) -> DataFrame:
        """Apply `to_rows(*arrays)` to every block, optionally combining each partition's results with `merge`."""
        decode = self.decode

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return merge(
                to_rows(*decode(block)) for batch in batches for block in batch["block"]
            )

        return self.frame.mapInArrow(map_blocks, schema)


@contextmanager
def cached_blocks(
    frame: DataFrame,
    to_blocks: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[np.ndarray, ...]]],
) -> Iterator[Blocks]:
    """Convert each partition with `to_blocks` and cache the result. Lost blocks are recomputed from `frame`."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty_batches = (batch for batch in batches if batch.num_rows)
        return (
            pa.record_batch({"block": [pack(*arrays)]})
            for arrays in to_blocks(non_empty_batches)
        )

    with small_batches(frame.sparkSession), cached(
        frame.mapInArrow(pack_blocks, "block binary")
    ) as packed:
        yield Blocks(packed, packed.rdd.getNumPartitions())
