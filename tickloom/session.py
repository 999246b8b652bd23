"""Spark session setup and helpers for config overrides, caching and concurrent jobs."""

import sys
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Performance tuning only; these settings do not affect results.
DEFAULT_SPARK_CONF = {
    # A daily run reuses a few hundred generated classes, but the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column makes building a plan four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Caches last for a single job step, which is too short to justify the cost of compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # By default, top-N limits above 1,000 rows per key are not applied before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    # Keep streaming state off-heap and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_ADAPT_CACHED_PARTITIONS_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_CACHE_COMPRESSION_KEY = "spark.sql.inMemoryColumnarStorage.compressed"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Spark sizes partitions by compressed bytes, but similar rows are several times larger once cached.
_CACHE_BLOCK_SIZE = "8m"
_CONF_LOCK = threading.Lock()
# Maps (session ID, config key) to (reference count, original value).
_ACTIVE_CONF_OVERRIDES: dict[tuple[int, str], tuple[int, str]] = {}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a tuned session. Master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map=DEFAULT_SPARK_CONF | dict(settings or {})).getOrCreate()


def temporarily_enable_conf(
    spark: SparkSession, setting: str
) -> AbstractContextManager[None]:
    """Enable a setting within a context. If contexts overlap, the last to exit restores it."""
    return _override_conf(spark, setting, "true")


@contextmanager
def _override_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    key = id(spark), setting
    with _CONF_LOCK:
        ref_count, original_value = _ACTIVE_CONF_OVERRIDES.get(key) or (
            0,
            spark.conf.get(setting),
        )
        _ACTIVE_CONF_OVERRIDES[key] = ref_count + 1, original_value
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            ref_count, original_value = _ACTIVE_CONF_OVERRIDES.pop(key)
            if ref_count > 1:
                _ACTIVE_CONF_OVERRIDES[key] = ref_count - 1, original_value
            else:
                spark.conf.set(setting, original_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a context. Lineage is preserved, so lost blocks are recomputed.

    The partition count adapts to the data size. By default the cache would keep every shuffle
    partition, and a small batch would be written as that many files. Compression is disabled
    regardless of the session setting. A DataFrame that is already cached stays cached on exit.
    """
    if rows.storageLevel.useMemory:
        yield rows
        return
    spark = rows.sparkSession
    with temporarily_enable_conf(spark, _ADAPT_CACHED_PARTITIONS_KEY), _override_conf(
        spark, _CACHE_COMPRESSION_KEY, "false"
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_in_blocks(rows: DataFrame, *near: Column | str) -> Iterator[DataFrame]:
    """Rebalance a DataFrame into partitions of a fixed target size, then cache it with ``cached``.

    Rows with the same ``near`` values are co-located unless they exceed a single partition.
    """
    rebalanced_df = (
        rows.withColumn("block", F.hash(*near)).hint("rebalance", "block").drop("block")
    )
    with ExitStack() as stack:
        # A cached plan retains the settings that were active when it was planned.
        with _override_conf(
            rows.sparkSession, _ADVISORY_PARTITION_SIZE_KEY, _CACHE_BLOCK_SIZE
        ):
            stack.enter_context(cached(rebalanced_df))
        yield rebalanced_df


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs, raising any failure after all finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
