"""Helpers for configuring a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
# Idle timeout after which a Python worker counts as stalled. Assumes that batches are fast.
STALL_SECONDS = 45

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs generate more classes than the default codegen cache holds, which causes recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("matchframe")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(_PARTITIONS_SETTING))


@contextmanager
def configured(
    spark: SparkSession, name: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily override a session config value."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def limit_shuffle_partitions(
    spark: SparkSession, limit: int
) -> AbstractContextManager[None]:
    """Temporarily cap the number of shuffle partitions, e.g. while starting a stream."""
    return configured(spark, _PARTITIONS_SETTING, min(shuffle_partitions(spark), limit))


@contextmanager
def ending_stalled_workers(spark: SparkSession) -> Iterator[None]:
    """Fail tasks whose Python worker has stalled so that Spark can retry them.

    The TCP connection to a worker can hang permanently after a buffer overflow, and by default
    Spark waits indefinitely. Applies to actions and streams started by this thread in the block.
    """
    sc = spark.sparkContext
    prefix = "spark.sql.execution.pyspark.udf."
    settings = {"idleTimeoutSeconds": str(STALL_SECONDS), "killOnIdleTimeout": "true"}
    previous_settings = {name: sc.getLocalProperty(prefix + name) for name in settings}
    for name, value in settings.items():
        sc.setLocalProperty(prefix + name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            sc.setLocalProperty(prefix + name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
