"""Utilities for large or skewed groups: materialization, salted joins and blocked pairwise comparison."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeloom.functions.arrays import merged_batches
from ridgeloom.functions.sampling import bucket, explode_buckets, uniform
from ridgeloom.runtime import frame_from_rows, scratch_folder
from ridgeloom.sources.tables import write_table

# Any group outside the top MAX_SALTED_GROUPS holds less than 0.1% of the rows.
MAX_SALTED_GROUPS = 1000
MIN_ROWS_PER_SALT = 128
SALTS_PER_TASK = 4
TILE_KEY = ("group", "low_block", "high_block")
OUTPUT_ROWS = 4096

# Called with two blocks from the same group, or with one block and None for a self-comparison.
BlockComparison = Callable[
    [pa.RecordBatch, pa.RecordBatch | None], pa.RecordBatch | None
]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a Parquet table in shared scratch storage, so it survives executor loss."""
    return write_table(df, scratch_folder(df.sparkSession, label))


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Sample up to `max_rows` rows, ordered by a hash of `key`. A prefilter limits how many rows tasks send."""
    sample_key = uniform("sample", key)
    fraction = (2 * max_rows + 64) / max(
        1, df.count() if row_count is None else row_count
    )
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def most_salts(spark: SparkSession) -> int:
    """Return the number of salts needed to spread one group evenly across all shuffle partitions."""
    return SALTS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_groups(
    df: DataFrame, groups: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `groups`, a materialized table with one row per `key` and that key's row count in `members`.

    Hot keys are salted by `salt_by` to spread their rows across tasks, and their group row is replicated per salt.
    """
    spark = df.sparkSession
    large_groups = groups.filter(F.col("members") > MIN_ROWS_PER_SALT).select(
        F.xxhash64(key), "members"
    )
    top_groups = (
        large_groups.orderBy(F.desc("members")).limit(MAX_SALTED_GROUPS).collect()
    )
    if not top_groups:
        return df.join(groups, key, how)
    max_salts = most_salts(spark)
    salt_counts = [
        (key_hash, min(max_salts, math.ceil(size / MIN_ROWS_PER_SALT)))
        for key_hash, size in dict(top_groups).items()
    ]
    hot_keys = F.broadcast(
        frame_from_rows(spark, salt_counts, "hot_key bigint, salts int")
    )
    n_salts = F.coalesce("salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            hot_keys, F.xxhash64(key) == F.col("hot_key"), "left"
        )
        return with_salt_counts.select(*side.columns, salt.alias("salt"))

    joined = add_salt(df, bucket(n_salts, salt_by)).join(
        add_salt(groups, explode_buckets(n_salts)), [key, "salt"], how
    )
    return joined.drop("salt")


def _block_plan(members: DataFrame, block_weight: int) -> DataFrame:
    """For each group over `block_weight`, return its heaviest clique (`core`) and the core and non-core block counts."""
    cliques = members.groupBy("group", "clique").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("members")
    )
    groups = cliques.groupBy("group").agg(
        F.sum("weight").alias("weight"),
        F.sum("members").alias("members"),
        F.max("weight").alias("core_weight"),
        F.max_by("clique", "weight").alias("core"),
    )
    return groups.filter(F.col("weight") > block_weight).select(
        "group",
        "members",
        "core",
        F.ceil(F.col("core_weight") / block_weight).cast("int").alias("core_blocks"),
        F.ceil((F.col("weight") - F.col("core_weight")) / block_weight)
        .cast("int")
        .alias("rest_blocks"),
    )


def _tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tile. The input must be sorted by `TILE_KEY`."""
    pending, current_key = [], None
    for batch in (batch for batch in batches if batch.num_rows):
        keys = np.column_stack([batch[name].to_numpy() for name in TILE_KEY])
        bounds = [
            0,
            *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(),
            len(keys),
        ]
        for start, stop in zip(bounds, bounds[1:]):
            key = keys[start].tolist()
            if pending and key != current_key:
                yield pending[0] if len(pending) == 1 else pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, stop - start))
            current_key = key
    if pending:
        yield pa.concat_batches(pending)


def meet_in_blocks(
    members: DataFrame, block_weight: int, compare: BlockComparison, schema: str
) -> DataFrame:
    """Compare group members in blocks, covering each cross-clique pair in exactly one call to `compare`.

    `members` must have non-null integer columns `group, id, clique, weight`, plus any columns `compare` needs. A
    clique is a set of members already known to be linked. Large groups are split into blocks of about `block_weight`,
    and no task holds more than two blocks at once. Blocks of a group's heaviest clique are never compared with each
    other, so a group consisting mostly of duplicates of one item takes linear time.
    """
    with_plan = join_groups(
        members,
        materialize(_block_plan(members, block_weight), "blocks"),
        "group",
        "id",
        "left",
    )
    rest_blocks = F.coalesce("rest_blocks", F.lit(1))
    core_blocks = F.coalesce("core_blocks", F.lit(0))
    in_core = F.col("clique").eqNullSafe(F.col("core"))
    block = F.when(in_core, rest_blocks + bucket(core_blocks, "id")).otherwise(
        bucket(rest_blocks, "id")
    )
    other_block = explode_buckets(
        F.when(in_core, rest_blocks).otherwise(rest_blocks + core_blocks)
    )
    replicated = with_plan.filter(rest_blocks > 0).select(
        *members.columns, block.alias("block"), other_block.alias("partner")
    )
    tiles = replicated.withColumns(
        {
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )

    def compare_tile(tile: pa.RecordBatch) -> pa.RecordBatch | None:
        low_block = tile["low_block"][0].as_py()
        if low_block == tile["high_block"][0].as_py():
            return compare(tile, None) if tile.num_rows > 1 else None
        split_index = int(tile["block"].to_numpy().searchsorted(low_block, "right"))
        return (
            compare(tile[:split_index], tile[split_index:])
            if 0 < split_index < tile.num_rows
            else None
        )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            batch
            for batch in map(compare_tile, _tiles(batches))
            if batch is not None and batch.num_rows
        )
        for table in merged_batches(results, OUTPUT_ROWS):
            yield from table.combine_chunks().to_batches()

    return (
        tiles.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "block")
        .mapInArrow(compare_tiles, schema)
    )
