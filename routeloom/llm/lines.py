"""Deduplicate sequences of lines across a corpus using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from routeloom.core.frames import with_columns_evaluated_once, build_struct
from routeloom.llm.documents import KEY_COLUMNS, to_keyed_docs

_WHITESPACE = " \t\r\f\v"


def _index_range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def _trimmed_line(idx: Column) -> Column:
    return btrim(col("lines")[idx], lit(_WHITESPACE))


def _with_lines(docs: DataFrame) -> DataFrame:
    """Split ``text`` into ``lines`` and add ``filled``, the indices of the non-blank lines."""
    non_blank = F.filter(
        _index_range(size("lines")), lambda idx: _trimmed_line(idx) != ""
    )
    return with_columns_evaluated_once(
        docs, lines=split(coalesce("text", lit("")), "\n")
    ).withColumn("filled", non_blank)


def _find_first_occurrences(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return ``firsts`` per document: the indices of its windows that are first occurrences in the corpus.

    Finding first occurrences instead of duplicates requires only aggregations. Even a window shared by a third of
    all documents is partially aggregated to one row per task, and is never used as a join key.
    """
    window_indices = _index_range(size("filled") - window_lines + 1)
    windows = _with_lines(docs).withColumn("window", explode(window_indices))
    lines = [
        _trimmed_line(col("filled")[col("window") + offset])
        for offset in range(window_lines)
    ]
    # Two differently salted hashes give 128 bits, making collisions negligible for any corpus.
    by_content = windows.groupBy(*(xxhash64(lit(salt), *lines) for salt in (0, 1)))
    first_occurrences = by_content.agg(
        F.min(struct(*KEY_COLUMNS, "window")).alias("first")
    ).select("first.*")
    return first_occurrences.groupBy(*KEY_COLUMNS).agg(
        collect_list("window").alias("firsts")
    )


def _mark_duplicate_lines(
    docs: DataFrame, window_lines: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each document's ``text``, lines, other columns (``row``) and sorted duplicate line indices (``covered``)."""
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    docs = to_keyed_docs(docs, id_col, text_col)
    row = col("row")
    non_blank = col("filled")
    projected = docs.select(
        *KEY_COLUMNS,
        row[text_col].alias("text"),
        row.withField(f"`{text_col}`", lit("")).alias("row"),
    )
    joined = _with_lines(
        projected.join(_find_first_occurrences(docs, window_lines), KEY_COLUMNS, "left")
    )
    duplicate_windows = array_except(
        _index_range(size(non_blank) - window_lines + 1), coalesce("firsts", array())
    )
    spans = transform(
        duplicate_windows,
        lambda window: sequence(
            non_blank[window], non_blank[window + window_lines - 1]
        ),
    )
    return with_columns_evaluated_once(joined, covered=array_distinct(flatten(spans)))


def _remaining_text() -> Column:
    retained_indices = array_except(_index_range(size("lines")), "covered")
    deduped_text = array_join(
        transform(retained_indices, lambda idx: col("lines")[idx]), "\n"
    )
    return when(size("covered") > 0, deduped_text).otherwise(col("text"))


def dedup_lines(
    docs: DataFrame,
    window_lines: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed_spans``.

    Compares sliding windows of ``window_lines`` non-blank lines, ignoring each line's surrounding whitespace. The
    first occurrence of a window is kept, ordered by document id and then position. All lines in later occurrences
    are removed, including blank lines within them. Duplicates are identified on the original input, not after
    removal. Adjacent spans are merged, and each gives its zero-based ``first`` and ``last`` line.

    Null or empty text has no lines and is returned unchanged, as is text shorter than a window. Null ids sort
    last. Rows with the same id and text count as one document and get the same result; different texts with the
    same id are ordered by hash. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    duplicate_lines = col("covered")
    span_starts = array_except(
        duplicate_lines, transform(duplicate_lines, lambda idx: idx + 1)
    )
    span_ends = array_except(
        duplicate_lines, transform(duplicate_lines, lambda idx: idx - 1)
    )
    return _mark_duplicate_lines(docs, window_lines, id_col, text_col).select(
        col("row")[id_col].alias(id_col),
        _remaining_text().alias("text"),
        when(col("text") != "", size("lines"))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        size(duplicate_lines).cast("long").alias("n_removed"),
        zip_with(
            span_starts,
            span_ends,
            lambda first, last: build_struct(first=first, last=last),
        ).alias("removed_spans"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    window_lines: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str = "n_chars",
) -> DataFrame:
    """Deduplicate as in :func:`dedup_lines`, preserving all columns and dropping documents that become blank.

    If ``length_col`` is present, it is recomputed for modified texts.
    """
    has_duplicates = size("covered") > 0
    row = col("row")
    is_fully_duplicated = has_duplicates & (
        size(array_except("filled", "covered")) == 0
    )
    deduped = (
        _mark_duplicate_lines(docs, window_lines, id_col, text_col)
        .filter(~is_fully_duplicated)
        .withColumn("text", _remaining_text())
    )
    updated_row = row.withField(f"`{text_col}`", col("text"))
    if length_col in docs.columns:
        length = F.length("text").cast(docs.schema[length_col].dataType)
        updated_row = updated_row.withField(
            f"`{length_col}`", when(has_duplicates, length).otherwise(row[length_col])
        )
    return deduped.select(updated_row.alias("row")).select("row.*")
