"""Spark session setup for the CLI, and helpers for config overrides and concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A small update may touch hundreds of date partitions. At the 1 MB default, one task would write them all sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Keep streaming state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A refresh generates more classes than the default 100-entry cache holds, and streaming queries reuse them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MAX_CONCURRENT_ACTIONS = 5
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
OPEN_COST_BYTES_KEY = "spark.sql.files.openCostInBytes"
# A split of compressed events this size expands to roughly 200 MB in memory.
SORTABLE_SPLIT_BYTES = 8 << 20
_split_size_lock = RLock()


def build_session(
    app_name: str = "tillhouse", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session from ``DEFAULT_SPARK_CONF`` and any overrides. The cluster sets master, memory and shuffle partitions."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )
    # Reading a table lists its date partitions, which by default launches one task per directory.
    spark.conf.set(
        LISTING_PARALLELISM_KEY,
        spark.conf.get(
            LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
        ),
    )
    return spark


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: str | int
) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit input splits to a size a task can sort in memory. Only one thread can enter at a time."""
    with (
        _split_size_lock,
        temporary_setting(spark, MAX_PARTITION_BYTES_KEY, SORTABLE_SPLIT_BYTES),
        temporary_setting(spark, OPEN_COST_BYTES_KEY, SORTABLE_SPLIT_BYTES // 32),
    ):
        yield


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then returns their results in input order or raises the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
