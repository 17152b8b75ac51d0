"""Group near-duplicate documents by SimHash (Charikar, 2002), which gives similar texts similar fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lower, lpad, struct

from routeloom.core.joins import lookup_join
from routeloom.core.storage import Workspace
from routeloom.graph.components import connected_components
from routeloom.llm.documents import (
    KEY_COLUMNS,
    to_keyed_docs,
    original_id,
    apply_text_udf,
)
from routeloom.llm.hamming import find_spanning_edges

_SEED = 42
_HASHES_PER_BATCH = 2**16


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0]


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [_fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash fingerprint as a signed 64-bit integer.

    The text is lowercased (A to Z only) and split on ASCII whitespace. Each shingle of ``shingle_words`` words, or
    of all words if there are fewer, is joined with spaces and hashed with XXH64. A bit is set if it is set in more
    than half of the hashes, so ties give 0. A null text or one without words has fingerprint 0.
    """
    return apply_text_udf(
        partial(_fingerprints, shingle_words=shingle_words), text, "long"
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each keyed document's ``code``, and each distinct code with its ``first`` document and group ``label``.

    Only distinct codes are linked, so exact duplicates add no clustering cost.
    """
    workspace = Workspace(docs.sparkSession, "simhash")
    doc_codes = workspace.save(
        docs.select(*KEY_COLUMNS, simhash("text", shingle_words).alias("code"))
    )
    codes = workspace.save(
        doc_codes.groupBy("code").agg(F.min(struct(*KEY_COLUMNS)).alias("first"))
    )
    labels = connected_components(
        find_spanning_edges(codes.select("code"), max_distance, workspace), workspace
    )
    labelled = codes.join(labels.toDF("code", "label"), "code", "left").withColumn(
        "label", coalesce("label", "code")
    )
    labelled = workspace.save(labelled)
    workspace.keep_only(doc_codes, labelled)
    return doc_codes, labelled


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (16 hex digits) and ``component_id`` (the smallest id in its group).

    Documents whose :func:`simhash` differs in at most ``max_distance`` bits are linked, and each connected component
    is a group. Null and empty texts have fingerprint zero and are linked like any other. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null. Rows that share an id are grouped independently
    by their own text. Other columns are ignored, and empty input gives empty output.
    """
    doc_codes, codes = _cluster_fingerprints(
        to_keyed_docs(docs, id_col, text_col), shingle_words, max_distance
    )
    groups = codes.groupBy("label").agg(F.min("first.id").alias("id"))
    groups = groups.select("label", original_id().alias("component_id"))
    code_components = lookup_join(
        codes.select("code", "label"), groups, "label", spread_by=["code"]
    ).drop("label")
    fingerprint = lpad(lower(F.hex("code")), 16, "0").alias("fingerprint")
    doc_components = lookup_join(doc_codes, code_components, "code", spread_by=["id"])
    return doc_components.select(
        original_id().alias(id_col), fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`near_duplicate_groups`, with all its columns.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    docs = to_keyed_docs(docs, id_col, text_col)
    _, codes = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = (
        codes.groupBy("label").agg(F.min("first").alias("first")).select("first.*")
    )
    return (
        docs.drop("text")
        .dropDuplicates(KEY_COLUMNS)
        .join(canonical_keys, KEY_COLUMNS, "left_semi")
        .select("row.*")
    )
