"""Spark runtime utilities: shared scratch space, checkpoints, caching and size-checked broadcasts."""

import math
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SCRATCH_VARIABLE = "RIDGELOOM_SCRATCH_DIR"
MEMORY_BUDGET_SETTING = "spark.ridgeloom.memoryBudgetBytes"
DEFAULT_MEMORY_BUDGET = 128 * 2**20
# Target partition size for DataFrames built in memory. Each partition is one task and, when written, one file.
LOCAL_PARTITION_BYTES = 2**19
MAX_PARALLEL_ACTIONS = 6
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 4 * 2**20
ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if none is set.

    The folder must be configured except in local mode, which falls back to `RIDGELOOM_SCRATCH_DIR`, then the warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = (
            os.environ.get(SCRATCH_VARIABLE)
            or spark.conf.get("spark.sql.warehouse.dir") + "/_scratch"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def fixed_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable adaptive query execution, which makes checkpoints lose their output partitioning."""
    previous_setting = spark.conf.get(ADAPTIVE_SETTING)
    spark.conf.set(ADAPTIVE_SETTING, False)
    try:
        yield
    finally:
        spark.conf.set(ADAPTIVE_SETTING, previous_setting)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for the duration of the block and unpersist it on exit, unless it was already cached."""
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def broadcasted(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast `value` for actions run inside the block. The caller must check its size first."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size for sending large rows to Python, unless the session already has a limit."""
    if spark.conf.get(ARROW_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BYTES_SETTING, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BYTES_SETTING)


def repartition_if_needed(frame: DataFrame) -> DataFrame:
    """Repartition `frame` only if it has so few partitions that at least half the cores would be idle."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if 2 * frame.rdd.getNumPartitions() > cores:
        return frame
    # This always-true filter blocks predicate pushdown, keeping expensive downstream filters out of the few scan tasks.
    return frame.repartition(cores).where(F.spark_partition_id() >= 0)


def task_count(
    spark: SparkSession, total_size: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the number of tasks to split `total_size` across.

    Use the smallest multiple of the core count that keeps each task within `max_per_task`,
    or fewer tasks if needed to give each about `min_per_task`.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            math.ceil(total_size / min_per_task),
            cores * math.ceil(total_size / max_per_task / cores),
        ),
    )


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def memory_budget(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a single collected table, broadcast or group within a task."""
    return int(spark.conf.get(MEMORY_BUDGET_SETTING, str(DEFAULT_MEMORY_BUDGET)))


def _value_bytes(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({value}), 0)"
    if not isinstance(data_type, ArrayType):
        return "8L"
    base_size_expr = f"8L * (1 + coalesce(array_size({value}), 0))"
    if isinstance(data_type.elementType, StringType):
        return f"{base_size_expr} + octet_length(concat_ws('', {value}))"
    return base_size_expr


def row_bytes(frame: DataFrame) -> Column:
    """Build an expression for the uncompressed size in bytes of a row of scalars, strings and flat arrays."""
    return F.expr(
        " + ".join(
            _value_bytes(f"`{field.name}`", field.dataType) for field in frame.schema
        )
    )


def measure_bytes(frame: DataFrame) -> int:
    """Return the uncompressed size of `frame` in bytes, computed on the executors."""
    return frame.select(F.sum(row_bytes(frame))).collect()[0][0] or 0


def collect_if_small(frame: DataFrame) -> pa.Table | None:
    """Collect `frame` as an Arrow table, or return None if it exceeds the memory budget."""
    return (
        frame.toArrow()
        if measure_bytes(frame) <= memory_budget(frame.sparkSession)
        else None
    )


def is_auto_broadcast(frame: DataFrame) -> bool:
    """Return whether `frame` is file-backed and estimated to fit the auto-broadcast threshold and memory budget."""
    if len(frame._jdf.inputFiles()) == 0:
        return False
    estimated_bytes = frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes <= min(threshold, memory_budget(frame.sparkSession))


def collect_model(frame: DataFrame, description: str) -> pa.Table:
    """Collect a model as an Arrow table, raising ValueError if it exceeds the memory budget."""
    require_memory_budget(frame.sparkSession, measure_bytes(frame), description)
    return frame.toArrow()


def require_memory_budget(spark: SparkSession, size: int, description: str) -> None:
    """Raise ValueError if `size` bytes exceeds the memory budget. Call this before allocating a model."""
    if size > memory_budget(spark):
        raise ValueError(
            f"{description} needs {size} bytes, more than {MEMORY_BUDGET_SETTING} allows"
        )


def frame_from_columns(
    spark: SparkSession, columns: Sequence, schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory columns, using Arrow so that its plan needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    table = pa.table(arrays, schema=arrow_schema)
    return spark.createDataFrame(table, spark_schema).coalesce(
        1 + table.nbytes // LOCAL_PARTITION_BYTES
    )


def frame_from_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small, possibly empty, sequence of rows."""
    columns = list(zip(*rows)) if rows else [[] for _ in StructType.fromDDL(schema)]
    return frame_from_columns(spark, columns, schema)
