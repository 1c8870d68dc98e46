"""SparkSession factory with the default configuration for ridgeloom jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds one row per user or request, which would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("ridgeloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Pin this setting: its default depends on the number of live executors, so file splits could vary between scans.
    if spark.conf.get(MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark
