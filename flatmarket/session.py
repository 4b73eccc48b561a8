"""Spark session configuration and helpers for running jobs concurrently."""

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates a few hundred classes, so the default cache size of 100 causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` come from the cluster."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("flatmarket").config(map=settings).getOrCreate()


def local_settings(cores: int | str = "*", memory: str = "8g") -> dict[str, str]:
    """Return config overrides for local mode, where runtime is dominated by the overhead of many short stages."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": (
            "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
        # TCP adds about 40 ms of latency to every job with Python tasks, and boosting runs one job per round.
        "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8" if cores == "*" else str(cores),
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used to set the parallelism of compute-bound steps."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item concurrently, so short, independent Spark jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        # Each call inherits its own copy of the caller's job group, scheduler pool and scratch scope.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda step: step(), steps, len(steps))
