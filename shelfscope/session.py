"""SparkSession setup for the CLI. Library callers supply their own session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Keep streaming state on disk instead of on the executor heap.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# By default Spark runs one listing task per file in a micro-batch, which takes far longer
# than reading the file.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.log.level": "ERROR",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Formatting each AQE plan update and capturing each expression's call site slows down loops.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One iteration of an iterative job overflows the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each hash table and sorter in a task first zeroes a memory page, up to 64 MB by default.
    # A task is limited to 8,192 pages, so raise this if one task can get more than 64 GB of memory.
    "spark.buffer.pageSize": "8m",
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "shelfscope", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession with the library's defaults, overridden by ``settings``.

    The master, memory and ``spark.checkpoint.dir`` are configured by the cluster or the caller.
    """
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(name).config(map=conf).getOrCreate()
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark
