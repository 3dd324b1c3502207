"""SparkSession configuration for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streaming queries keep state for every order seen, so store it on disk in RocksDB instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_SETTINGS = {
    "spark.app.name": "orderloom",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most orders are unique, so the two-level aggregate hash map only makes deduplication hash them twice.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    **STATE_STORE_SETTINGS,
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; ``settings`` are Spark properties that extend or override the defaults."""
    return SparkSession.builder.config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    ).getOrCreate()


def local_settings(cores: int, memory_gb: int = 8) -> dict[str, str]:
    """Return local-mode settings: one shuffle partition per core, small file splits and a throughput-tuned JVM."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.buffer.pageSize": "4m",
        "spark.driver.memory": f"{memory_gb}g",
        "spark.driver.extraJavaOptions": (
            f"-Xms{memory_gb * 512}m -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.shuffle.partitions": str(cores),
    }
