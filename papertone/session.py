"""SparkSession utilities: recommended settings, scoped config overrides and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These take effect only when a session is created.
RECOMMENDED_STARTUP_SETTINGS = {
    # Recording the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across iterations and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row can hold a whole page or file, so the default of 4,096 rows per batch uses too much memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Streaming state (the vocabulary and seen response IDs) grows too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "papertone") -> SparkSession:
    """Get or create a session with the recommended settings, preserving runtime settings set by the deployment."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_STARTUP_SETTINGS)
        .getOrCreate()
    )
    deployment_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not deployment_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, Any]) -> Iterator[None]:
    """Override SQL settings inside a `with` block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently after a shuffle."""
    return min(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit partition discovery to one task per core, avoiding a task for every small directory."""
    num_cores = spark.sparkContext.defaultParallelism
    return settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores}
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns the results in argument order. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
