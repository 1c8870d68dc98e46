"""Base class for restartable streaming jobs, and sink tables with exactly-once batch writes.

After a restart, Spark replays the last micro-batch with the same batch id. Each table here uses the
batch id as a write-once version number, so replays are idempotent.
"""

import uuid
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridgeloom.functions.sampling import bucket
from ridgeloom.runtime import frame_from_rows
from ridgeloom.sources.folders import VersionedFolder, read_folders
from ridgeloom.sources.tables import write_table


class StreamJob(ABC):
    """A streaming job that stores its offsets, state and tables in `folder`. Reuse the folder to resume it."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `process`, with any state managed by Spark."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '1 minute'; if unset, process available data and stop."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        triggered_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class TotalsTable:
    """Running totals by key across batches. Each version is a full snapshot, so key cardinality should be low."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.versions = VersionedFolder(spark, path, schema)
        self.keys = keys

    def add(
        self,
        batch_id: int,
        deltas: DataFrame,
        derive: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Add one batch's deltas, which must have unique keys. `derive` adds columns computed from the totals."""
        totals = deltas
        if self.versions.latest_version() is not None:
            sum_exprs = (
                F.sum(name).alias(name)
                for name in deltas.columns
                if name not in self.keys
            )
            totals = (
                self.read()
                .select(deltas.columns)
                .union(deltas)
                .groupBy(*self.keys)
                .agg(*sum_exprs)
            )
        self.versions.write(batch_id, derive(totals) if derive else totals)

    def read(self) -> DataFrame:
        """Read the current totals."""
        return self.versions.read_latest()


class Segment(NamedTuple):
    """A set of `size` rows with unique keys from one bucket, stored in `folder` relative to the table path."""

    bucket: int
    size: int
    folder: str


class UpsertTable:
    """A table that keeps the latest row per key according to the `order_by` columns (batch id by default).

    Keys are hash-partitioned into `buckets` buckets, a count that is fixed for the life of the table. Each batch adds
    a segment to every affected bucket and compacts it with that bucket's segments of similar or smaller size. Other
    buckets are untouched, and write amplification is logarithmic. A manifest lists the current segments.
    """

    # Size-tiered compaction ratio: segments in a bucket differ in size by more than this factor.
    GROWTH = 2

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order_by: Sequence[str] = ("batch_id",),
        buckets: int = 16,
    ):
        self.manifests = VersionedFolder(
            spark, f"{path}/manifests", "bucket int, size bigint, folder string"
        )
        self.spark = spark
        self.path = path
        self.schema = f"{schema}, batch_id bigint"
        self.keys = keys
        self.newest = order_by
        self.buckets = buckets

    def upsert(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert one batch of rows, which must have unique keys."""
        if self.manifests.has(batch_id):
            # A replayed batch must still be evaluated, because Spark updates its state store only as rows are consumed.
            updates.write.format("noop").mode("append").save()
            return
        current_segments, to_compact = self.segments(), []
        new_segments = self._write(
            updates.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        for segment in new_segments:
            merge_group = [segment]
            for existing in current_segments:
                if (
                    existing.bucket == segment.bucket
                    and existing.size
                    <= self.GROWTH * sum(seg.size for seg in merge_group)
                ):
                    merge_group.append(existing)
            to_compact += merge_group if len(merge_group) > 1 else []
        manifest = sorted({*current_segments, *new_segments} - set(to_compact)) + (
            self._write(self._merged(to_compact)) if to_compact else []
        )
        self.manifests.write(
            batch_id, frame_from_rows(self.spark, manifest, self.manifests.schema)
        )

    def segments(self) -> list[Segment]:
        """Return the current segments, sorted by bucket and ascending size."""
        return sorted(Segment(*row) for row in self.manifests.read_latest().collect())

    def read(self) -> DataFrame:
        """Read the latest row per key. Only buckets with multiple segments are merged on read."""
        segments = self.segments()
        segment_counts = Counter(segment.bucket for segment in segments)
        single_segment_df = self._read(
            [segment for segment in segments if segment_counts[segment.bucket] == 1]
        )
        merged_df = self._merged(
            [segment for segment in segments if segment_counts[segment.bucket] > 1]
        )
        return single_segment_df.unionByName(merged_df).drop("batch_id")

    def expired(self, keep_batches: int = 10) -> list[str]:
        """Return the segment paths not referenced by the last `keep_batches` manifests. They are safe to delete."""
        versions = list(self.manifests.versions())
        retained = self.manifests.read_all(min(versions[-keep_batches:], default=0))
        return sorted(
            f"{self.path}/{row.folder}"
            for row in self.manifests.read_all().subtract(retained).collect()
        )

    def _write(self, df: DataFrame) -> list[Segment]:
        folder = f"segments/{uuid.uuid4().hex}"
        bucketed_df = df.withColumn("bucket", bucket(self.buckets, *self.keys)).hint(
            "rebalance", "bucket"
        )
        sizes = (
            write_table(bucketed_df, f"{self.path}/{folder}", partition_by="bucket")
            .groupBy("bucket")
            .count()
            .collect()
        )
        return [
            Segment(bucket_id, size, f"{folder}/bucket={bucket_id}")
            for bucket_id, size in sizes
        ]

    def _read(self, segments: Sequence[Segment]) -> DataFrame:
        return read_folders(
            self.spark,
            [f"{self.path}/{segment.folder}" for segment in segments],
            self.schema,
        )

    def _merged(self, segments: Sequence[Segment]) -> DataFrame:
        df = self._read(segments)
        value_columns = [
            name for name in df.columns if name not in (*self.keys, *self.newest)
        ]
        latest_df = df.groupBy(*self.keys).agg(
            F.max(F.struct(*self.newest, *value_columns)).alias("latest")
        )
        return latest_df.select(*self.keys, "latest.*").select(*df.columns)
