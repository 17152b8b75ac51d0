"""Land, validate and read the headerless CSV feeds of airports and routes."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, size, when

from routeloom.core import storage
from routeloom.core.frames import with_columns_evaluated_once, create_literal_df
from routeloom.errors import MalformedFeedError, UnusableFeedError
from routeloom.functions.csv_lines import has_bad_quote, is_blank, split_fields
from routeloom.operators.cleaning import normalize_nulls
from routeloom.schemas import FEED_SCHEMAS
from routeloom.sources.staging import CSV_DIALECT

log = logging.getLogger(__name__)

# Parse errors after which values can no longer be mapped to fields by position.
FATAL_PARSE_ERRORS = ("bad_quote", "too_many_fields")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or directory into a ``line`` column. The result is empty if the path does not exist."""
    if not storage.exists(spark, path):
        return create_literal_df(spark, [], "line string")
    return spark.read.text(path).toDF("line")


def split_lines(lines_df: DataFrame, num_fields: int | Column) -> DataFrame:
    """Parse each line into ``fields`` and add ``fault``, which is null for a valid line of ``num_fields`` fields."""
    fields = col("fields")
    parse_error = (
        when(is_blank(col("line")), "blank")
        .when(has_bad_quote(fields), "bad_quote")
        .when(size(fields) > num_fields, "too_many_fields")
        .when(size(fields) < num_fields, "too_few_fields")
    )
    return with_columns_evaluated_once(
        lines_df, fields=split_fields(col("line"))
    ).withColumn("fault", parse_error)


def refuses_file() -> Column:
    """Return whether a parsed line has a fatal error that invalidates its whole file."""
    return coalesce(col("fault").isin(*FATAL_PARSE_ERRORS), lit(False))


def is_record() -> Column:
    """Return whether a parsed line is a usable record. Missing trailing fields are allowed."""
    return col("fault").isNull() | (col("fault") == "too_few_fields")


def extract_feed_columns(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Expand ``fields`` into one string column per feed field, with null for missing trailing fields."""
    names = FEED_SCHEMAS[feed].names
    return parsed_df.withColumns(
        {name: get("fields", index) for index, name in enumerate(names)}
    ).drop("fields")


def records(parsed_df: DataFrame, feed: str, *passthrough_cols: str) -> DataFrame:
    """Filter to usable records and select ``passthrough_cols`` followed by the feed's raw columns."""
    return extract_feed_columns(parsed_df.filter(is_record()), feed).select(
        *passthrough_cols, *FEED_SCHEMAS[feed].names
    )


def scan_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read one feed into named string columns, with null for missing values.

    Blank lines are skipped and short lines are padded with nulls. Malformed quoting or an extra field fails the read.
    """
    if not storage.exists(spark, path):
        raise UnusableFeedError(f"The {feed} feed is missing: {path}")
    parsed_df = split_lines(read_lines(spark, path), len(FEED_SCHEMAS[feed]))
    bad_row = parsed_df.filter(refuses_file()).select("fault", "line").first()
    if bad_row:
        raise MalformedFeedError(
            f"The {feed} feed at {path} has a line with {bad_row.fault}: {bad_row.line}"
        )
    return normalize_nulls(records(parsed_df, feed))


def scan_raw_airports(spark: SparkSession, path: str) -> DataFrame:
    """Read an airport feed into its 14 string columns."""
    return scan_feed(spark, path, "airports")


def scan_raw_routes(spark: SparkSession, path: str) -> DataFrame:
    """Read a route feed into its nine string columns."""
    return scan_feed(spark, path, "routes")


def write_feed(raw_df: DataFrame, path: str) -> None:
    """Overwrite a headerless feed with raw string columns. Empty strings and nulls are written identically."""
    storage.require_safe_to_overwrite(raw_df.sparkSession, path)
    raw_df.write.options(**CSV_DIALECT).csv(path, mode="overwrite", emptyValue="")


class LandingZone:
    """A directory of downloaded feed text, partitioned by run date and feed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def land(self, lines_df: DataFrame) -> None:
        """Write rows of ``run_date``, ``feed`` and ``line``, overwriting only the affected partitions."""
        # Sort lines starting with U+FEFF last: at the start of a file, a reader would treat it as a byte-order mark.
        sorted_df = lines_df.sortWithinPartitions(
            "run_date", "feed", col("line").startswith("\ufeff")
        )
        writer = sorted_df.select("run_date", "feed", "line").write.partitionBy(
            "run_date", "feed"
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").text(
            self.root
        )

    def run_dates(self) -> list[date]:
        """Return the run dates that have landed data, in order."""
        name_parts = (
            name.partition("=") for name in storage.list_dir(self.spark, self.root)
        )
        return [
            date.fromisoformat(value)
            for key, _, value in name_parts
            if key == "run_date"
        ]

    def path(self, run_date: date, feed: str) -> str:
        """Return the partition path for a run date and feed. The path may not exist."""
        return f"{self.root}/run_date={run_date.isoformat()}/feed={feed}"

    def lines(self, line_end: str | None = None) -> DataFrame:
        """Read all lines with their ``run_date`` and ``feed``, splitting on any standard line ending by default."""
        schema = "line string, run_date date, feed string"
        if not self.run_dates():
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).text(self.root, lineSep=line_end)

    def read(self, feed: str) -> DataFrame:
        """Read one feed's records for all dates, parsed as in :func:`scan_feed`, with their ``run_date``.

        Dates with a malformed file are logged and skipped so that the remaining dates can still be read.
        """
        lines_df = self.lines().filter(col("feed") == feed)
        parsed_df = split_lines(lines_df, len(FEED_SCHEMAS[feed]))
        errors_by_date = dict(
            parsed_df.filter(refuses_file()).groupBy("run_date").count().collect()
        )
        for run_date, error_count in sorted(errors_by_date.items()):
            log.warning(
                "Refused the %s feed of %s: %d malformed lines",
                feed,
                run_date,
                error_count,
            )
        valid_df = parsed_df.filter(~col("run_date").isin(list(errors_by_date)))
        return normalize_nulls(records(valid_df, feed, "run_date"))
