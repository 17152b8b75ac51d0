"""Clean a feed and stage it for the route-airport join."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from routeloom import schemas
from routeloom.core import storage
from routeloom.errors import (
    CleaningError,
    MalformedFeedError,
    UnusableFeedError,
    VerificationError,
)
from routeloom.operators import cleaning, quality
from routeloom.operators.summary import is_direct
from routeloom.sources import feeds
from routeloom.sources.feed_audit import MIN_CHARS, MIN_LINES, size_metric_exprs
from routeloom.sources.staging import scan_staged_csv, write_staged_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedSpec:
    """The output schema and cleaning rules for a feed."""

    name: str
    schema: StructType
    clean: Callable[[DataFrame], DataFrame]
    rejection: Callable[[], Column]
    rules: Mapping[str, Sequence[str]]


AIRPORTS = FeedSpec(
    "airports",
    schemas.AIRPORTS,
    cleaning.clean_airports,
    cleaning.airport_rejection,
    quality.AIRPORT_RULES,
)
ROUTES = FeedSpec(
    "routes",
    schemas.ROUTES,
    cleaning.clean_routes,
    cleaning.route_rejection,
    quality.ROUTE_RULES,
)


@dataclass(frozen=True)
class Staged:
    """A DataFrame read back from staging, with its row counts: input, rejected per rule, and retained."""

    rows: DataFrame
    counts: dict[str, int]


def transform_airports(
    spark: SparkSession, source: str | DataFrame, staged_path: str
) -> Staged:
    """Clean airports from a feed path or raw DataFrame and overwrite the staged airports CSV."""
    return _transform(spark, AIRPORTS, source, staged_path)


def transform_routes(
    spark: SparkSession, source: str | DataFrame, staged_path: str
) -> Staged:
    """Clean routes from a feed path or raw DataFrame and overwrite the staged routes CSV."""
    return _transform(
        spark, ROUTES, source, staged_path, count_if(is_direct()).alias("direct_routes")
    )


def _transform(
    spark: SparkSession,
    feed: FeedSpec,
    source: str | DataFrame,
    path: str,
    *metrics: Column,
) -> Staged:
    """Clean a feed and stage it as CSV.

    The single parsing and validation pass writes to a temporary path, so a failure leaves the staged table unchanged.
    """
    write_obs = Observation()
    with storage.Workspace(spark, "transform") as workspace:
        if isinstance(source, str):
            validated = check_and_stage(
                spark, feed, source, workspace.path(feed.name), min_chars=0, min_lines=0
            )
        else:
            clean_df, rule_counts = _clean_and_write(
                feed, source, workspace.path(feed.name)
            )
            validated = Staged(clean_df, _check_rules(feed, rule_counts))
        write_staged_csv(
            validated.rows.observe(write_obs, count("*").alias("rows_kept"), *metrics),
            path,
        )
    staged_df = (
        scan_staged_csv(spark, path, feed.schema)
        if storage.exists(spark, path)
        else None
    )
    if staged_df is None or staged_df.isEmpty():
        raise VerificationError(f"No {feed.name} were staged at {path}")
    counts = validated.counts | write_obs.get
    log.info("Staged %s: %s", feed.name, counts)
    return Staged(staged_df, counts)


def check_and_stage(
    spark: SparkSession,
    feed: FeedSpec,
    feed_path: str,
    staging_path: str,
    min_chars: int = MIN_CHARS,
    min_lines: int = MIN_LINES,
) -> Staged:
    """Validate a feed's size and format, clean it and stage it as Parquet in a single pass.

    Validation happens after the write, so nothing else may read ``staging_path`` until this returns.
    """
    if not storage.exists(spark, feed_path):
        raise UnusableFeedError(f"The {feed.name} feed is missing: {feed_path}")
    line_obs = Observation()
    lines_df = feeds.split_lines(
        feeds.read_lines(spark, feed_path), len(schemas.FEED_SCHEMAS[feed.name])
    )
    malformed = count_if(feeds.refuses_file()).alias("malformed")
    raw_df = feeds.records(
        lines_df.observe(line_obs, malformed, *size_metric_exprs(min_chars, min_lines)),
        feed.name,
    )
    staged_df, rule_counts = _clean_and_write(feed, raw_df, staging_path)

    metrics = line_obs.get
    if metrics["verdict"] != "ok":
        raise UnusableFeedError(
            f"The {feed.name} feed at {feed_path} is not a complete download: {metrics}"
        )
    if metrics["malformed"]:
        raise MalformedFeedError(
            f"The {feed.name} feed at {feed_path} has {metrics['malformed']} malformed lines"
        )
    counts = _check_rules(feed, rule_counts)
    log.info("Staged %s: %s", feed.name, counts)
    return Staged(staged_df, counts)


def _clean_and_write(
    feed: FeedSpec, raw_df: DataFrame, path: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write the cleaned rows as Parquet and collect per-rule rejection counts in the same pass."""
    observation = Observation()
    flagged_df = raw_df.withColumn("reason", feed.rejection()).observe(
        observation, *_rule_count_aggs(feed)
    )
    return (
        storage.write_table(
            feed.clean(flagged_df.filter(col("reason").isNull())), path
        ),
        observation.get,
    )


def _rule_count_aggs(feed: FeedSpec) -> list[Column]:
    return [
        *quality.rejection_count_aggs(feed.rules),
        count_if(col("reason") == "bad_id").alias("bad_ids"),
    ]


def _check_rules(feed: FeedSpec, rule_counts: Mapping[str, int]) -> dict[str, int]:
    """Return the row counts to report. Raise ``CleaningError`` if any row is flagged ``bad_id`` or no rows remain."""
    if rule_counts["bad_ids"]:
        raise CleaningError(
            f"{rule_counts['bad_ids']} named {feed.name} have an id that is no integer"
        )
    remaining_rows = rule_counts["rows_in"]
    if not remaining_rows:
        raise CleaningError(f"The {feed.name} feed has no rows")
    for rule in feed.rules:
        remaining_rows -= rule_counts[rule]
        if not remaining_rows:
            raise CleaningError(f"No {feed.name} are left after the rule {rule}")
    return {name: rule_counts[name] for name in ("rows_in", *feed.rules)} | {
        "rows_kept": remaining_rows
    }
