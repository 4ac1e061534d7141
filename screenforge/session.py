"""Spark session setup and configuration helpers."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# None of these settings affect results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
TUNING_SETTINGS = {
    # Screening tables compress to about three bytes per row, so with Spark's default sizes one task
    # would get a million rows before a second task gets any.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which stages such as line parsing would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partitions come from ``spark-submit``."""
    builder = SparkSession.builder.appName("screenforge")
    return tune_session(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply ``TUNING_SETTINGS`` and a core-based shuffle partition count, keeping any values already set."""
    for key, value in (
        TUNING_SETTINGS | {SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark))}
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or a default based on the number of cores.

    Passing it to ``repartition`` prevents Spark from coalescing partitions that are small in bytes but
    expensive to process.
    """
    if configured := spark.conf.get(SHUFFLE_PARTITIONS_KEY, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), 3 * cores)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if it is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    size, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(size) * 1024 ** ["", *"kmgtp"].index(unit)


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], Any]]) -> list:
    """Run independent steps concurrently, so that one step's stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
