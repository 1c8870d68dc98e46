"""Text file readers that assign line numbers, and a container for parse results."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeloom.operators.lookup import lookup_join
from ridgeloom.runtime import checkpoint_frame
from ridgeloom.session import MIN_PARTITIONS_SETTING
from ridgeloom.sources.tables import write_table


class MalformedInputError(ValueError):
    """Raised in strict mode for input that tolerant mode would quarantine."""


class ParsedLines(NamedTuple):
    """Parse results in a single `table`: typed fields for valid lines, raw text and a `reason` for rejected ones."""

    table: DataFrame
    typed_columns: Sequence[str]
    rejected_columns: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        """The valid lines as typed rows."""
        return self.table.filter("reason IS NULL").select(*self.typed_columns)

    @property
    def rejected(self) -> DataFrame:
        """The rejected lines with their original text."""
        return self.table.filter("reason IS NOT NULL").select(*self.rejected_columns)

    def by_status(self) -> DataFrame:
        """Return the table with a `status` partition column: 'accepted' or 'quarantine'."""
        return self.table.withColumn(
            "status", F.expr("if(reason IS NULL, 'accepted', 'quarantine')")
        )

    def written(self, path: str) -> "ParsedLines":
        """Parse each line once, into the new folders `status=accepted` and `status=quarantine`, and read those."""
        return self._replace(
            table=write_table(self.by_status(), path, partition_by="status")
        )

    def clean(self) -> "ParsedLines":
        """Checkpoint the results to avoid reparsing. Raise `MalformedInputError` if any line was rejected."""
        parsed = self._replace(table=checkpoint_frame(self.table))
        rejected_row = parsed.rejected.first()
        if rejected_row is not None:
            raise MalformedInputError(
                f"Line {rejected_row.line_id} is malformed: {rejected_row.line!r}"
            )
        return parsed

    def report(self) -> DataFrame:
        """Return a single summary row of `total_lines, valid_lines, bad_lines, bad_pct`."""
        return self.table.selectExpr(
            "count(*) AS total_lines",
            "count(*) - count(reason) AS valid_lines",
            "count(reason) AS bad_lines",
            "try_divide(100D * count(reason), count(*)) AS bad_pct",
        )


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as `line_id, line`, numbered from 1 in order of file path and position.

    Line ids are independent of how Spark splits the files. A first pass counts the lines in each split,
    and only those counts move to a single partition; the lines are never shuffled. Later scans must produce
    the same splits, and fail if they do not.
    """
    split_keys = ["file", "start", "length", "task"]
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_length AS length",
        "spark_partition_id() AS task",
        "monotonically_increasing_id() AS position",
        "value AS line",
    )
    split_stats = lines.groupBy(split_keys).agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("file", "start")) - F.col("last")
    with_offsets = lookup_join(
        lines,
        checkpoint_frame(split_stats.select(*split_keys, offset.alias("shift"))),
        split_keys,
        "left",
    )
    mismatch_error = F.raise_error(
        "The files or their splits changed; if executors come and go, set "
        + MIN_PARTITIONS_SETTING
    )
    return with_offsets.select(
        (F.col("position") + F.coalesce("shift", mismatch_error)).alias("line_id"),
        "line",
    )


def stream_file_paths(
    spark: SparkSession, folder: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream the `path` of each file that arrives in a folder, with glob characters escaped for `read_lines`."""
    reader = spark.readStream.format("binaryFile").option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    files = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    ).load(folder)
    return files.select(
        F.regexp_replace("path", r"([*?\[\]{}\\])", r"\\$1").alias("path")
    )


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with one title per line as `title_id, title`."""
    return read_lines(spark, path).toDF("title_id", "title")
