"""Spark session setup and tuning for the pipeline jobs."""

import contextvars
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from txnsieve.sources import files

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A run generates more classes than the default codegen cache holds, and evicted classes must be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
STORED_BYTES_PER_PARTITION = 256 * 1024 * 1024
CONCURRENT_JOBS = 8

_AUTO_PARTITIONS_SETTING = "spark.txnsieve.sizedPartitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("txnsieve").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_paths: Sequence[str]) -> None:
    """Increase the initial shuffle partition count to fit the input size, unless the user has set it.

    Adaptive query execution coalesces small partitions but never splits those of a window operation,
    so Spark's default of 200 is too low to deduplicate a large source.
    """
    num_partitions = (
        sum(files.total_size(spark, path) for path in set(input_paths))
        // STORED_BYTES_PER_PARTITION
    )
    current_setting = spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
    can_auto_tune = current_setting in (
        None,
        spark.conf.get(_AUTO_PARTITIONS_SETTING, None),
    )
    if can_auto_tune and num_partitions > int(
        current_setting or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(INITIAL_PARTITIONS_SETTING, num_partitions)
        spark.conf.set(_AUTO_PARTITIONS_SETTING, num_partitions)


def run_concurrently[In, Out](
    spark: SparkSession, job: Callable[[In], Out], items: Sequence[In]
) -> list[Out]:
    """Run independent jobs concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job), x
            )
            for x in items
        ]
        return [future.result() for future in futures]
