"""Schemas and readers for the standard Parquet tables, and generic table writers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridgeloom.runtime import run_in_parallel

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "line_no bigint, movie_id bigint, title string, genres string",
    "rec_requests": "request_id bigint, user_id bigint, genre string, requested_at timestamp",
    "dat_lines": "line_id bigint, file_name string, line string",
    "headlines": "title_id bigint, title string, published_at timestamp",
    "flight_lines": "line_id bigint, line string",
    "regression_rows": "row_id bigint, x array<double>, y double",
    "matrix_rows": "row_id bigint, x array<double>",
    "user_factors": "user_id bigint, model_name string, features array<float>",
    "movie_factors": "movie_id bigint, model_name string, features array<float>",
    "word_vectors": "word string, vector array<float>",
    "topic_centers": "cluster_id bigint, center array<double>",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` (a file or a folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a standard table as a stream, picking up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table, failing if `path` exists, and return the written rows."""
    frame.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table to a new `<folder>/<name>` in parallel, and return the written tables by name."""
    spark = next(iter(tables.values())).sparkSession
    written = run_in_parallel(
        spark,
        (
            partial(write_table, table, f"{folder}/{name}")
            for name, table in tables.items()
        ),
    )
    return dict(zip(tables, written))
