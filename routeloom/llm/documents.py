"""Shared helpers for document operators: row keys and batched Arrow UDFs over text columns."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    nullif,
    struct,
    xxhash64,
)

from routeloom.llm.arrays import batch_slices

KEY_COLUMNS = ["id", "digest"]
_MAX_ID = 2**63 - 1
_CHUNK_BYTES = 2**20


def to_keyed_docs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Project documents to ``id``, ``digest``, ``text`` and ``row``, a struct of all input columns.

    Operators use only these columns, which avoids name collisions with the input. Null text becomes an empty
    string, and null ids sort last. The digest is a hash of the text that distinguishes rows sharing an id.
    """
    text = coalesce(col(text_col), lit(""))
    doc_id = coalesce(col(id_col).cast("long"), lit(_MAX_ID))
    return docs.select(doc_id, xxhash64(text), text, struct("*")).toDF(
        *KEY_COLUMNS, "text", "row"
    )


def original_id() -> Column:
    """Return a keyed document's original id, mapping the sentinel back to null."""
    return nullif(col("id"), lit(_MAX_ID))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, sized for array operations that use many bytes of memory per character."""
    return batch_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)


def decoded(texts: pa.Array) -> list[str]:
    """Decode UTF-8 bytes to strings, replacing invalid sequences with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives whole texts as UTF-8 bytes and must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_text_chunks(texts, chunk_bytes):
                yield func(texts[chunk])

    return arrow_udf(process_batches, result_type)(to_utf8_bytes(text))
