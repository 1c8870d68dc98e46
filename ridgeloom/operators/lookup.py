"""Skew-resistant joins between a large fact table and a lookup table with few rows per key."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeloom.functions.sampling import bucket, explode_buckets
from ridgeloom.runtime import is_auto_broadcast, measure_bytes, memory_budget

# Sample fraction for hot key detection. Any key outside the top MAX_HOT_KEYS has under 1/1000 of the rows.
SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 1000
# Salt buckets are this many times smaller than an average partition, because several can hash to the same one.
SALTS_PER_TASK = 32
# A stream cannot be sampled, so every key gets this many salt buckets.
STREAM_SALTS = 16
# Duplicate rows are generated in chunks of this size, and larger counts are spread across tasks.
COPIES_PER_STEP = 4096


def _salt_counts_by_key(facts: DataFrame, key_expr: str) -> dict[int, int]:
    """Estimate the number of salt buckets for each hot value of the non-null SQL expression `key_expr`."""
    counts = (
        facts.sample(SAMPLE_FRACTION, seed=0)
        .selectExpr(f"{key_expr} AS key")
        .rollup("key")
        .count()
    )
    top_counts = dict(
        counts.orderBy(F.desc("count"), "key").limit(MAX_HOT_KEYS + 1).collect()
    )
    num_buckets = SALTS_PER_TASK * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_size = max(1.0, top_counts.pop(None, 0) / num_buckets)
    return {
        key: math.ceil(count / bucket_size)
        for key, count in top_counts.items()
        if count > bucket_size
    }


def hot_rows(facts: DataFrame, column: str) -> Column | None:
    """Return a non-null predicate matching the hot keys in `column`, or None if there are none.

    A key is hot if its rows exceed a quarter of an average shuffle partition. Detection is based on a sample,
    so use the predicate only for partitioning decisions that do not affect the result.
    """
    key_expr = f"xxhash64(`{column}`)"
    hot_keys = [
        key
        for key, count in _salt_counts_by_key(facts, key_expr).items()
        if count > SALTS_PER_TASK / 4
    ]
    return F.expr(key_expr).isin(hot_keys) if hot_keys else None


def _salted_join(
    facts: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted by source partition id to spread their rows across tasks.

    Sampling affects only the partitioning, never the join result. A retried task has the same partition id,
    so it produces the same salts.
    """
    key_expr = f"xxhash64({', '.join(f'string(`{name}`)' for name in keys)})"
    salt_counts = _salt_counts_by_key(facts, key_expr)
    if not salt_counts:
        return facts.join(table, keys, how)
    entries = ", ".join(f"{key}L, {count}" for key, count in salt_counts.items())
    num_salts = F.expr(
        f"if({key_expr} IN ({', '.join(map(str, salt_counts))}), map({entries})[{key_expr}], 1)"
    )
    salted = facts.withColumn("salt", F.spark_partition_id() % num_salts)
    return salted.join(
        table.withColumn("salt", explode_buckets(num_salts)), [*keys, "salt"], how
    ).drop("salt")


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Perform an 'inner', 'left', 'left_semi' or 'left_anti' join that handles key skew in `facts`.

    `table` is broadcast if its `size` in bytes (measured if not given) fits the memory budget. Otherwise a salted
    shuffle join replicates its rows for hot keys. If `facts` is streaming, every key is salted.
    """
    keys = [on] if isinstance(on, str) else on
    if size is None and is_auto_broadcast(table):
        return facts.join(table, keys, how)
    if (measure_bytes(table) if size is None else size) <= memory_budget(
        table.sparkSession
    ):
        return facts.join(F.broadcast(table), keys, how)
    if not facts.isStreaming:
        return _salted_join(facts, table, keys, how)
    salted = facts.withColumn("salt", bucket(STREAM_SALTS, *facts.columns))
    return salted.join(
        table.withColumn("salt", explode_buckets(STREAM_SALTS)), [*keys, "salt"], how
    ).drop("salt")


def join_with_duplicates(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Inner join two DataFrames that may both contain heavily duplicated rows.

    Each side is aggregated to distinct rows with counts before the join. Each joined row is then replicated by
    the product of its counts, with large products spread across tasks.
    """
    left, right = (
        side.groupBy(*side.columns).agg(F.count("*").alias(name))
        for side, name in zip((left, right), "mn")
    )
    joined = left.join(right, keys)
    columns = joined.drop("m", "n").columns
    num_tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = joined.selectExpr(
        "*",
        f"least({SALTS_PER_TASK * num_tasks}, ceil(m * n / {COPIES_PER_STEP})) AS pieces",
    )
    salted = salt_counts.withColumn("piece", explode_buckets(F.col("pieces")))
    # An explicit partition count stops AQE from coalescing these few but expensive rows into one partition.
    copy_counts = salted.repartition(num_tasks, *keys, "piece").selectExpr(
        "*", "(m * n + piece) DIV pieces AS share"
    )
    chunks = copy_counts.selectExpr(
        "*", f"explode(sequence(1, share, {COPIES_PER_STEP})) AS first"
    )
    exploded = chunks.selectExpr(
        *columns,
        f"explode(sequence(first, least(share, first + {COPIES_PER_STEP - 1})))",
    )
    return exploded.select(*columns)
