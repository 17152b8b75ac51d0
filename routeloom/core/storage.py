"""I/O helpers for Hadoop-compatible file systems, and per-job workspaces in the cluster's shared directory."""

import tempfile
import uuid
from collections.abc import Callable
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from routeloom.session import is_single_process

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
# Parquet codec for large tables with highly repetitive text.
HIGH_COMPRESSION_CODEC = "zstd"


def _open(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _open(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    return sorted(path.getName() for path in paths)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _open(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    file_system, target_path = _open(spark, path)
    parent_dir = target_path.getParent().toString()
    _, temp_path = _open(spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"Could not create {path}")


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is unused or looks like Spark output, since overwriting would delete unrelated files."""
    if exists(spark, f"{path}/_SUCCESS"):
        return
    unrelated = [
        name
        for name in list_dir(spark, path)
        if not name.startswith(("part-", "_", ".")) and "=" not in name
    ]
    if unrelated:
        raise FileExistsError(
            f"{path} is not a table and will not be replaced: it holds {unrelated[0]}"
        )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it.

    For partitioned tables, rebalancing avoids small files while still splitting large partitions across tasks.
    """
    require_safe_to_overwrite(df.sparkSession, path)
    output_df = df.hint("rebalance", partition_by) if partition_by else df
    output_df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by, compression
    )
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved_df.select(*df.columns) if partition_by else saved_df


def _read_parquet_or_empty(df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` with the schema of ``df``, or return an empty DataFrame if it is missing."""
    spark = df.sparkSession
    return (
        spark.read.schema(df.schema).parquet(path).select(*df.columns)
        if exists(spark, path)
        else df.limit(0)
    )


def merge_partitions(
    df: DataFrame,
    path: str,
    partition_by: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``df`` into a partitioned Parquet table and return the full table.

    Only partitions present in ``df`` are overwritten, with ``merge_fn`` applied to their existing and new rows.
    """
    with Workspace(df.sparkSession, "merge") as workspace:
        staged = workspace.save(df)
        if exists(df.sparkSession, path):
            partitions = [
                value for (value,) in staged.select(partition_by).distinct().collect()
            ]
            staged = workspace.save(
                merge_fn(
                    staged.union(
                        _read_parquet_or_empty(df, path).filter(
                            col(partition_by).isin(partitions)
                        )
                    )
                )
            )
        writer = staged.hint("rebalance", partition_by).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(path, "overwrite", partition_by)
    return _read_parquet_or_empty(df, path)


def append_new_rows(df: DataFrame, path: str, key: str, partition_by: str) -> None:
    """Idempotently append one row for each ``key`` that is not already in the partitioned Parquet table."""
    new_rows = (
        df.dropDuplicates([key])
        .join(_read_parquet_or_empty(df, path), key, "left_anti")
        .select(*df.columns)
    )
    new_rows.hint("rebalance", partition_by).write.parquet(path, "append", partition_by)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is single-process."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_single_process(spark):
        raise ValueError(
            f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="routeloom-"))
    return sc.getCheckpointDir()


class Workspace:
    """A scratch directory for one job's intermediate tables, located under the shared directory.

    Saving a table truncates its lineage, protects it from executor loss and gives the planner accurate size statistics.
    A workspace only deletes its own files. A resumed run reopens its workspace by passing the same ``run_id``.
    When used as a context manager, the workspace is cleared on exit.
    """

    def __init__(
        self, spark: SparkSession, job_name: str, run_id: uuid.UUID | None = None
    ):
        self._spark = spark
        self._root = f"{get_shared_dir(spark)}/routeloom-{job_name}-{(run_id or uuid.uuid4()).hex}"
        self._saved: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.clear()

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self._root}/{name}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads from it."""
        path = self.path(uuid.uuid4().hex)
        saved_df = write_table(df, path)
        self._saved[saved_df] = path
        return saved_df

    def save_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Save ``df`` and compute an aggregate metric over its rows in the same pass."""
        observation = Observation()
        saved_df = self.save(df.observe(observation, metric.alias("metric")))
        return saved_df, observation.get["metric"]

    def save_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Save ``df`` and count its rows in the same pass."""
        return self.save_measured(df, count("*"))

    def together(self, *tables: DataFrame) -> DataFrame:
        """Read saved tables with the same schema in one scan, which is far cheaper to plan and run than a union."""
        return self._spark.read.schema(tables[0].schema).parquet(
            *(self._saved[table] for table in tables)
        )

    def discard(self, *tables: DataFrame) -> None:
        """Delete the files of saved tables that are no longer needed. Other DataFrames are ignored."""
        for table in tables:
            if table in self._saved:
                self._remove(self._saved.pop(table))

    def keep_only(self, *tables: DataFrame) -> None:
        """Delete all saved tables except the given ones."""
        self.discard(*(self._saved.keys() - set(tables)))

    def clear(self) -> None:
        """Delete the workspace directory and its contents."""
        self._saved.clear()
        self._remove(self._root)

    def _remove(self, workspace_path: str) -> None:
        file_system, hadoop_path = _open(self._spark, workspace_path)
        file_system.delete(hadoop_path, True)
