"""Size-based join and partitioning heuristics. They use planner statistics, so they never trigger a Spark job."""

import math

from pyspark.sql import DataFrame, SparkSession

_TINY_BYTES = 2**18
_ROW_OVERHEAD_BYTES = 32
# Approximate ratio of a row's size in a hash table to its compressed size on disk.
_DECOMPRESSION_FACTOR = 32
_HASH_JOIN_BYTES_PER_PARTITION = 2**24


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which is based on file sizes and overestimates after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``df``."""
    return _get_sql_conf(df).numShufflePartitions()


def estimate_task_count(df: DataFrame, growth: int = 1) -> int:
    """Estimate the task count at which each partition fits in memory, assuming ``growth`` rows per scanned row."""
    conf = _get_sql_conf(df)
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = [
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    ]
    if max(leaf_sizes) >= conf.defaultSizeInBytes():
        return get_shuffle_partitions(df)
    num_tasks = math.ceil(
        sum(leaf_sizes) * growth * _DECOMPRESSION_FACTOR / conf.filesMaxPartitionBytes()
    )
    return max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)


def get_scan_bytes_per_wave(spark: SparkSession) -> int:
    """Return the number of bytes scanned by one wave of tasks (one task per core)."""
    return (
        spark.sparkContext.defaultParallelism
        * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )


def fits_broadcast(df: DataFrame, rows: int | None = None) -> bool:
    """Whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``, by its known ``rows`` or else by estimate."""
    size = (
        estimate_size_bytes(df)
        if rows is None
        else rows * (df._jdf.schema().defaultSize() + _ROW_OVERHEAD_BYTES)
    )
    return size <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def with_join_hint(df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast join if the maximum row count ``rows`` fits the threshold, otherwise a sort-merge join.

    The planner relies on file size, and millions of small numbers can compress to below the broadcast threshold.
    """
    return df.hint("broadcast" if fits_broadcast(df, rows) else "merge")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with very few file splits to parallelize expensive per-row work.

    A table that already has enough splits is returned unchanged.
    """
    size = estimate_size_bytes(df)
    num_splits = math.ceil(size / max(_get_sql_conf(df).filesOpenCostInBytes(), 1))
    target_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size // _TINY_BYTES
    )
    return (
        df.repartition(target_partitions) if target_partitions > 2 * num_splits else df
    )


def with_shuffle_hash_hint(dimension: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting, if the table is too large to broadcast but has small partitions."""
    is_small = estimate_size_bytes(
        dimension
    ) <= _HASH_JOIN_BYTES_PER_PARTITION * get_shuffle_partitions(dimension)
    return (
        dimension.hint("shuffle_hash")
        if is_small and not fits_broadcast(dimension)
        else dimension
    )
