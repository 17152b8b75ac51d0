"""Data quality checks on the raw feeds: size audits, line format validation and column profiling."""

from collections.abc import Iterable, Mapping
from itertools import chain, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    length,
    lit,
    octet_length,
    posexplode,
    size,
    when,
)

from routeloom.core.frames import create_literal_df, union_all
from routeloom.core.storage import exists
from routeloom.functions.aggregates import total
from routeloom.functions.parsing import null_if_missing
from routeloom.schemas import FEED_SCHEMAS
from routeloom.sources.feeds import LandingZone, refuses_file, split_lines

# A download below either threshold is an error page or was truncated.
MIN_CHARS = 1000
MIN_LINES = 100

_SIZE_COLUMNS = ("line_count", "char_count", "byte_count")


def _line_size_exprs() -> list[Column]:
    size_exprs = (
        count("line"),
        total(length("line") + 1),
        total(octet_length("line") + 1),
    )
    return [expr.alias(name) for expr, name in zip(size_exprs, _SIZE_COLUMNS)]


def _verdict_expr(
    line_count: Column, char_count: Column, min_chars: int, min_lines: int
) -> Column:
    return (
        when(line_count == 0, "missing")
        .when(char_count < min_chars, "too_small")
        .when(line_count < min_lines, "too_few_lines")
        .otherwise("ok")
        .alias("verdict")
    )


def size_metric_exprs(
    min_chars: int = MIN_CHARS, min_lines: int = MIN_LINES
) -> list[Column]:
    """Return aggregates over ``line`` for a feed's size and verdict. A line ending counts as one character and byte."""
    line_count, char_count, byte_count = _line_size_exprs()
    return [
        line_count,
        char_count,
        byte_count,
        _verdict_expr(line_count, char_count, min_chars, min_lines),
    ]


def _compute_file_sizes(lines_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute size metrics per file from a text scan that splits on line feeds only.

    The reader strips a leading byte-order mark (U+FEFF), so it is added back to the counts. It is detected as a
    file size three bytes larger than the lines account for, or two if the file has no trailing newline.
    """
    file_sizes = lines_df.groupBy(
        *group_cols, "_metadata.file_path", "_metadata.file_size"
    ).agg(*_line_size_exprs())
    bom_count = (col("file_size") - col("byte_count")).between(2, 3).cast("long")
    adjusted = {
        "char_count": col("char_count") + bom_count,
        "byte_count": col("byte_count") + 3 * bom_count,
    }
    return file_sizes.withColumns(adjusted)


def _audit_file_sizes(
    size_dfs: Iterable[DataFrame], expected: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    """Sum file sizes per feed and add a verdict. A zero-size row per expected feed ensures missing ones are listed."""
    grouped = union_all(
        [expected.withColumns(dict.fromkeys(_SIZE_COLUMNS, lit(0))), *size_dfs]
    ).groupBy(*expected.columns)
    feed_sizes = grouped.agg(*(total(name).alias(name) for name in _SIZE_COLUMNS))
    return feed_sizes.select(
        "*", _verdict_expr(col("line_count"), col("char_count"), min_chars, min_lines)
    )


def audit_feeds(
    spark: SparkSession,
    paths: Mapping[str, str],
    min_chars: int = MIN_CHARS,
    min_lines: int = MIN_LINES,
) -> DataFrame:
    """Return line, character and byte counts and a verdict per feed. ``paths`` maps feed names to paths."""
    size_dfs = (
        _compute_file_sizes(
            spark.read.schema("line string").text(path, lineSep="\n")
        ).withColumn("feed", lit(feed))
        for feed, path in paths.items()
        if exists(spark, path)
    )
    return _audit_file_sizes(
        size_dfs,
        create_literal_df(spark, [(feed,) for feed in paths], "feed string"),
        min_chars,
        min_lines,
    )


def audit_landed_feeds(
    zone: LandingZone, min_chars: int = MIN_CHARS, min_lines: int = MIN_LINES
) -> DataFrame:
    """Audit the size of both feeds for every run date in a landing zone, in a single pass over its files."""
    feeds = list(product(zone.run_dates(), FEED_SCHEMAS))
    size_dfs = (
        [_compute_file_sizes(zone.lines(line_end="\n"), "run_date", "feed")]
        if feeds
        else []
    )
    return _audit_file_sizes(
        size_dfs,
        create_literal_df(zone.spark, feeds, "run_date date, feed string"),
        min_chars,
        min_lines,
    )


def find_malformed_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """Return lines that are blank or have malformed quoting or the wrong field count, to help debug a failed run."""
    expected_counts = create_map(
        *chain(
            *((lit(feed), lit(len(schema))) for feed, schema in FEED_SCHEMAS.items())
        )
    )
    malformed = split_lines(feed_lines, expected_counts[col("feed")]).filter(
        col("fault").isNotNull()
    )
    has_field_count = ~col("fault").isin("blank", "bad_quote")
    field_count = (
        when(has_field_count, size("fields")).cast("long").alias("field_count")
    )
    return malformed.select(
        "line_id",
        "run_date",
        "feed",
        "fault",
        field_count,
        refuses_file().alias("refuses_file"),
    )


def profile_raw_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, missing-value and exact distinct counts for each string column of the raw feeds."""
    spark = next(iter(feeds.values())).sparkSession
    columns = [
        (feed, name, ordinal)
        for feed, df in feeds.items()
        for ordinal, name in enumerate(df.columns, 1)
    ]
    columns_df = create_literal_df(
        spark, columns, "feed string, column_name string, ordinal long"
    )
    profiles = union_all(
        _profile_columns(df).withColumn("feed", lit(feed)) for feed, df in feeds.items()
    )
    joined_df = columns_df.join(profiles, ["feed", "ordinal"], "left").fillna(0)
    return joined_df.select(
        *columns_df.columns, "row_count", "missing_count", "distinct_count"
    )


def _profile_columns(raw_df: DataFrame) -> DataFrame:
    exploded_df = raw_df.select(
        posexplode(array(*raw_df.columns)).alias("place", "text")
    )
    value_counts = (
        exploded_df.groupBy("place", "text")
        .count()
        .withColumn("text", null_if_missing(col("text")))
    )
    return value_counts.groupBy((col("place") + 1).cast("long").alias("ordinal")).agg(
        F.sum("count").alias("row_count"),
        total(when(col("text").isNull(), col("count"))).alias("missing_count"),
        count("text").alias("distinct_count"),
    )
