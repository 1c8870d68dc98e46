"""Folder utilities for any Hadoop-compatible file system. Nothing here deletes, renames or overwrites data."""

import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridgeloom.runtime import frame_from_rows

COMMIT_MARKER_SUFFIX = "-complete"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_matching_names(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the sorted entry names in a folder that match a regex, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the listing as one '{a,b}' string to avoid a Py4J call per entry; streaming folders grow with every batch.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    return sorted(
        re.findall(
            f"/({pattern})[,}}]",
            spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths),
        )
    )


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with `FileExistsError` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def read_folders(spark: SparkSession, paths: Collection[str], schema: str) -> DataFrame:
    """Recursively read all Parquet files under `paths`. Return an empty DataFrame if there are no paths."""
    if not paths:
        return frame_from_rows(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


@dataclass(frozen=True)
class VersionedFolder:
    """Numbered, write-once versions of a Parquet table. Supports only one writer at a time.

    Each write attempt uses its own subfolder and is committed by creating a marker file next to it. Readers and
    retries therefore ignore partial writes, and a single listing finds all versions.
    Versions are optionally partitioned by the `partition_by` column, which is not read back.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    def versions(self, min_version: int = 0) -> dict[int, str]:
        """Map each committed version from `min_version` onward to its path, in ascending order."""
        names = (
            name.removesuffix(COMMIT_MARKER_SUFFIX)
            for name in list_matching_names(
                self.spark, self.path, rf"v\d+-[0-9a-f]+{COMMIT_MARKER_SUFFIX}"
            )
        )
        return {
            version: f"{self.path}/{name}"
            for name in names
            if (version := int(name[1 : name.index("-")])) >= min_version
        }

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.versions(), default=None)

    def has(self, version: int) -> bool:
        """Return whether `version` is committed."""
        return version in self.versions(version)

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Write `df` as `version` unless it is already committed, and return the stored rows."""
        if not self.has(version):
            attempt_path = f"{self.path}/v{version:010d}-{uuid.uuid4().hex}"
            df.write.parquet(attempt_path, partitionBy=self.partition_by)
            file_system, marker_path = _resolve(
                self.spark, attempt_path + COMMIT_MARKER_SUFFIX
            )
            file_system.createNewFile(marker_path)
        return self.read(version)

    def _read(self, paths: Collection[str]) -> DataFrame:
        return read_folders(self.spark, paths, self.schema)

    def read(self, version: int) -> DataFrame:
        """Read a single committed version."""
        return self._read([self.versions(version)[version]])

    def read_latest(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        version = self.latest_version()
        return self._read([]) if version is None else self.read(version)

    def read_all(self, min_version: int = 0) -> DataFrame:
        """Read all committed versions from `min_version` onward."""
        return self._read(self.versions(min_version).values())
