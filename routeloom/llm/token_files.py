"""Read and write flat binary token files: concatenated token ids, a separator after each document, no header or index.

Spark cannot split or write this format natively, so tasks access the files through Arrow file systems. The files
must be reachable from every executor under the same URI.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
)

from routeloom.core.storage import Workspace
from routeloom.llm.arrays import flatten_lists, to_list_array, batch_slices

_BLOCKS_PER_STRETCH = 1024
_TOKENS_PER_BATCH = 2**20


@dataclass(frozen=True)
class TokenFormat:
    """Token file encoding: the end-of-document token id and the NumPy dtype of the ids."""

    separator: int = 50256
    dtype: str = "<u2"

    def packed(self, token_ids: pa.Array) -> np.ndarray:
        """Flatten lists of token ids, appending a separator to each. A null list is treated as an empty document."""
        ids, offsets = flatten_lists(token_ids)
        if not (
            (ids >= 0) & (ids <= np.iinfo(self.dtype).max) & (ids != self.separator)
        ).all():
            raise ValueError(
                f"A token id is null, is the separator or does not fit {self.dtype}"
            )
        return np.insert(ids.astype(self.dtype), offsets[1:], self.separator)


def write_token_files(
    tokenized_docs: DataFrame,
    output_dir: str,
    token_format: TokenFormat = TokenFormat(),
    id_col: str = "doc_id",
) -> DataFrame:
    """Write each partition's ``token_ids`` to a new file under the ``output_dir`` URI and return a persisted manifest.

    The manifest contains each row's id, file ``path``, ``doc_index`` within the file and ``end`` byte offset.
    A retried task writes a new file, so only files listed in the manifest are part of the dataset.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = f"{output_dir}/tokens-{uuid.uuid4().hex}.bin"
        file_system, path = FileSystem.from_uri(uri)
        file_system.create_dir(path.rpartition("/")[0])
        with file_system.open_output_stream(path) as file:
            docs_written = 0
            for batch in batches:
                sizes = (
                    batch["token_ids"]
                    .value_lengths()
                    .fill_null(0)
                    .to_numpy()
                    .astype(np.int64)
                    + 1
                )
                end_offsets = (
                    file.tell() + sizes.cumsum() * np.dtype(token_format.dtype).itemsize
                )
                for chunk in batch_slices(sizes, _TOKENS_PER_BATCH):
                    file.write(token_format.packed(batch["token_ids"][chunk]).tobytes())
                columns = (
                    batch[0],
                    pa.repeat(uri, len(batch)),
                    docs_written + np.arange(len(batch)),
                    end_offsets,
                )
                yield pa.record_batch(list(columns), ["id", "path", "doc_index", "end"])
                docs_written += len(batch)

    tokens_df = tokenized_docs.select(col(id_col).cast("long"), "token_ids")
    manifest = tokens_df.mapInArrow(
        write_partition, "id long, path string, doc_index long, end long"
    )
    return Workspace(tokenized_docs.sparkSession, "token-manifest").save(
        manifest.withColumnRenamed("id", id_col)
    )


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of each file in a directory or glob, without reading its contents."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(col("_metadata.file_path").alias("path"), "length")
    )


def _split_into_blocks(
    files: DataFrame, token_format: TokenFormat, block_tokens: int, workspace: Workspace
) -> DataFrame:
    """Split files into ``start``/``stop`` token ranges, balanced across partitions regardless of file size."""
    size = expr(f"max(length) div {np.dtype(token_format.dtype).itemsize}").alias(
        "size"
    )
    file_sizes = (
        files.filter(col("path").isNotNull())
        .groupBy("path")
        .agg(size)
        .filter(col("size") > 0)
    )
    stretch_tokens = block_tokens * _BLOCKS_PER_STRETCH
    stretches = file_sizes.withColumn(
        "stretch", explode(sequence(lit(0), col("size") - 1, lit(stretch_tokens)))
    )
    block_starts = sequence(
        "stretch", least(col("stretch") + stretch_tokens, "size") - 1, lit(block_tokens)
    )
    blocks, num_blocks = workspace.save_counted(
        stretches.withColumn("start", explode(block_starts))
    )
    num_partitions = max(
        num_blocks // 8, files.sparkSession.sparkContext.defaultParallelism
    )
    return blocks.repartition(num_partitions, "path", "start").withColumn(
        "stop", least(col("start") + block_tokens, "size")
    )


def _with_document_ends(blocks: DataFrame, token_format: TokenFormat) -> DataFrame:
    """Add ``ends``: the token offsets of each block's separators, plus end of file if it has no trailing separator."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                file_system, path = FileSystem.from_uri(block["path"])
                itemsize = np.dtype(token_format.dtype).itemsize
                count = block["stop"] - block["start"]
                with file_system.open_input_file(path) as file:
                    tokens = np.frombuffer(
                        file.read_at(count * itemsize, block["start"] * itemsize),
                        token_format.dtype,
                        count,
                    )
                ends = block["start"] + np.flatnonzero(tokens == token_format.separator)
                if (
                    block["stop"] == block["size"]
                    and tokens[-1] != token_format.separator
                ):
                    ends = np.append(ends, block["size"])
                yield batch[i : i + 1].append_column(
                    "ends", to_list_array(ends, np.array([0, len(ends)]))
                )

    return blocks.mapInArrow(scan_blocks, f"{blocks.schema.toDDL()}, ends array<long>")


def _with_document_offsets(blocks: DataFrame) -> DataFrame:
    """Compute, for each block, the number of documents that end before it and the end offset of the last one.

    Uses a two-level prefix scan, within and across groups of consecutive blocks (``stretch``), so that no window
    partition holds all the blocks of a large file.
    """

    def preceding_window(*partition_cols: str, order_col: str) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    file_window = preceding_window("path", order_col="stretch")
    stretch_window = preceding_window("path", "stretch", order_col="start")
    totals = blocks.groupBy("path", "stretch").agg(
        F.sum("docs").alias("docs"), F.max("last_end").alias("last_end")
    )
    carries = totals.select(
        "path",
        "stretch",
        F.sum("docs").over(file_window),
        F.max("last_end").over(file_window),
    )
    carries = carries.toDF("path", "stretch", "docs_carry", "end_carry").fillna(
        {"docs_carry": 0, "end_carry": -1}
    )
    return blocks.join(carries, ["path", "stretch"]).select(
        "path",
        "start",
        (
            col("docs_carry") + coalesce(F.sum("docs").over(stretch_window), lit(0))
        ).alias("docs_before"),
        greatest("end_carry", F.max("last_end").over(stretch_window)).alias(
            "end_before"
        ),
    )


def count_tokens(
    files: DataFrame,
    token_format: TokenFormat = TokenFormat(),
    block_tokens: int = 2**22,
) -> DataFrame:
    """Count the tokens of each document in ``files`` (``path``, ``length`` in bytes), scanning blocks in parallel.

    Returns one row per document with its ``path``, ``doc_index`` within the file, ``first_token`` offset,
    ``n_tokens`` (excluding the separator) and ``is_terminated``, which is false for tokens after a file's last
    separator. A document may span any number of blocks, and consecutive separators delimit an empty document.
    Trailing bytes that do not form a complete token id are ignored.

    Empty files and rows with a null path or length yield no documents. Files are deduplicated by path. Extra
    columns are ignored, and empty input produces an empty result.
    """
    workspace = Workspace(files.sparkSession, "token-counts")
    scanned_blocks = _with_document_ends(
        _split_into_blocks(files, token_format, block_tokens, workspace), token_format
    )
    blocks = workspace.save(
        scanned_blocks.withColumns(
            {"docs": F.size("ends"), "last_end": array_max("ends")}
        )
    )
    workspace.keep_only(blocks)
    docs = blocks.join(_with_document_offsets(blocks), ["path", "start"]).select(
        "*", posexplode("ends").alias("number", "end")
    )
    first_token = coalesce(get("ends", col("number") - 1), "end_before") + 1
    return docs.select(
        "path",
        (col("docs_before") + col("number")).alias("doc_index"),
        first_token.alias("first_token"),
        (col("end") - first_token).alias("n_tokens"),
        (col("end") < col("size")).alias("is_terminated"),
    )
