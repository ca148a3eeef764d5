"""SparkSession factory with defaults tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results; the jobs work with any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE use a shuffled hash join instead of a sort-merge join for partitions up to this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming services rerun the same plans every micro-batch and exceed the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Deduplication state keeps processed result IDs indefinitely, so it must stay off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Listing directories and opening files is much cheaper locally than on distributed storage.
LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset to take it from ``spark-submit``."""
    builder = SparkSession.builder.appName("textlens").config(map=SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
