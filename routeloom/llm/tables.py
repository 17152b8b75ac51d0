"""Load inputs for the predefined queries: the tables in a data directory and the tokenizer vocabulary."""

import os

from pyspark.sql import DataFrame, SparkSession

from routeloom.core.sizing import estimate_size_bytes
from routeloom.llm.bpe import ByteBpe

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_MIN_BYTES_PER_TASK = 2**20
_ROW_GROUP_BYTES = 2**27


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning a single small file so it does not run as one task."""
    df = read_table(spark, data_dir, name)
    size = estimate_size_bytes(df)
    num_tasks = min(spark.sparkContext.defaultParallelism, size // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size < _ROW_GROUP_BYTES and len(df.inputFiles()) == 1
        else df
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return ByteBpe.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
