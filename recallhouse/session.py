"""Spark session setup and helpers for running independent jobs concurrently."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings reduce runtime and memory usage. They do not affect results.
TUNING = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text and file rows are wide, and both the JVM and Python hold a full Arrow batch in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # A stored review takes about ten bytes, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state retains every key seen, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Loading, model fitting and streaming build many small, often identical plans. These settings
# reduce that overhead and can only be set before the session starts.
_STATIC_TUNING = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with ``TUNING`` defaults; ``spark-submit`` and ``settings`` override them."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STATIC_TUNING, **(settings or {})}
    )
    spark = builder.getOrCreate()
    for key, value in TUNING.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` in one thread per item so that small jobs use capacity large ones leave idle.

    Intended for a small number of items. Waits for all jobs to finish before returning or raising.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def at_once(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run a few independent jobs with ``run_concurrently`` and return their results."""
    return run_concurrently(spark, lambda job: job(), jobs)


def ship_modules_with_tasks(*module_names: str) -> None:
    """Register modules to be pickled by value so that executors do not need them installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
