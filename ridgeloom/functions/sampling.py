"""Hash-based sampling that depends only on a row's key, so it is deterministic across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(salt: str, *keys: Column | str) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts give independent values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *keys), 11) / float(2**53)


def bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash each key to a bucket id in [0, num_buckets)."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


def explode_buckets(num_buckets: Column | int) -> Column:
    """Return a generator expression that replicates a row for each bucket id in [0, num_buckets)."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets).cast("int") - 1))
