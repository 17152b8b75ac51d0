"""SparkSession builders tuned for this library's jobs. The jobs also run in any other session."""

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join over a sort-merge join when the build-side partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Observed write metrics arrive as listener events, which must not be dropped during a burst of task events.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The iterative jobs cycle through more generated classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Allow small partitions so that even a few megabytes of input use all cores.
    "spark.sql.files.openCostInBytes": "262144",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "262144",
}


def get_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master configured by ``spark-submit``."""
    return (
        SparkSession.builder.appName("routeloom")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, using all cores by default."""
    cores = cores or os.cpu_count()
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return get_cluster_session({**_LOCAL_SETTINGS, **local_conf, **(settings or {})})


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark action per item concurrently to improve cluster utilization.

    Waits for all actions to finish, then raises the first failure in item order, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
