"""Streaming ingestion jobs that append valid rows to an output table and quarantine the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from routeloom.operators.cleaning import clean_routes, route_rejection
from routeloom.operators.distances import with_distance
from routeloom.operators.merging import merge_routes
from routeloom.operators.quality import find_unmatched_routes
from routeloom.schemas import FEED_LINES, RAW_ROUTES, ROUTE_SNAPSHOTS, ROUTES
from routeloom.sources import feeds
from routeloom.sources.batches import BatchTable
from routeloom.streaming.runner import StreamJob, cached, deduplicate_records

_CLEAN_LINES_SCHEMA = StructType(
    [FEED_LINES["line_id"], FEED_LINES["run_date"], *ROUTES]
)
_REJECTED_LINES_SCHEMA = "line_id long, run_date date, line string, reason string"
_ENRICHED_RECORDS_SCHEMA = (
    "record_id long, fetched_at timestamp_ltz, airline string, source_airport_id long, dest_airport_id long, "
    "source_airport_name string, source_country string, dest_airport_name string, dest_country string, "
    "distance_km double"
)
_UNMATCHED_RECORDS_SCHEMA = StructType([*ROUTE_SNAPSHOTS]).add("reason", "string")


class RouteFeedStream(StreamJob):
    """Parses and cleans incoming route feed lines. Invalid lines are quarantined without rejecting their file."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(
            spark, f"{folder}/routes", _CLEAN_LINES_SCHEMA, partition_by="run_date"
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", _REJECTED_LINES_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed_df = feeds.split_lines(
            stream.filter(col("feed") == "routes"), len(RAW_ROUTES)
        )
        routes = feeds.extract_feed_columns(
            parsed_df.filter(feeds.is_record() | feeds.refuses_file()), "routes"
        )
        return routes.withColumn(
            "reason",
            when(feeds.refuses_file(), col("fault")).otherwise(route_rejection()),
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        is_valid = col("reason").isNull()
        with cached(rows):
            self.quarantine.append(batch_id, rows.filter(~is_valid))
            self.table.append(
                batch_id,
                clean_routes(rows.filter(is_valid), keep=["line_id", "run_date"]),
            )


class MergeRoutesStream(StreamJob):
    """Enriches each incoming route record with its source and destination airports and the distance."""

    def __init__(self, airports: DataFrame, folder: str):
        super().__init__(airports.sparkSession, folder)
        self._airports = airports.select(
            "airport_id", "name", "country", "latitude", "longitude"
        )
        self.table = BatchTable(
            self.spark, f"{folder}/routes", _ENRICHED_RECORDS_SCHEMA
        )
        self.quarantine = BatchTable(
            self.spark, f"{folder}/quarantine", _UNMATCHED_RECORDS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_records(stream)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        # Join per micro-batch, not in the streaming plan, so that skewed hub airport keys can be split across tasks.
        with cached(rows):
            self.quarantine.append(
                batch_id, find_unmatched_routes(rows, self._airports)
            )
            self.table.append(
                batch_id, with_distance(merge_routes(rows, self._airports))
            )
