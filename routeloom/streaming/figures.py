"""Streaming aggregations over route records. Late-arriving records update the affected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, unix_micros

from routeloom.core.frames import union_all
from routeloom.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
    utc_hour,
)
from routeloom.operators.merging import merge_routes
from routeloom.operators.rankings import CHART_ROWS, count_routes, top_k_per_group
from routeloom.operators.snapshots import with_snapshot_date
from routeloom.operators.summary import is_direct
from routeloom.schemas import ROUTE_ATTRIBUTES, ROUTE_ENDPOINT_COLUMNS, ROUTE_KEY
from routeloom.sources.batches import KeyedTable
from routeloom.streaming.runner import StreamJob, cached, deduplicate_records


class DailyAirlineCounts(StreamJob):
    """Counts total and direct routes per airline and snapshot date."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "snapshot_date date, airline string, route_count long, direct_routes long"
        )
        self.table = KeyedTable(
            spark, f"{folder}/counts", schema, ["snapshot_date", "airline"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        grouped = with_snapshot_date(deduplicate_records(stream)).groupBy(
            "snapshot_date", "airline"
        )
        return grouped.agg(
            count("*").alias("route_count"),
            count_if(is_direct()).alias("direct_routes"),
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, rows)


class BusiestAirports(StreamJob):
    """Ranks the top ``k`` airport names by outgoing routes per snapshot date, publishing after each batch."""

    def __init__(self, airports: DataFrame, folder: str, k: int = CHART_ROWS):
        super().__init__(airports.sparkSession, folder)
        self._airports = airports.select("airport_id", "name")
        self._k = k
        self._key = ["snapshot_date", "source_airport_name"]
        counts_schema = (
            "snapshot_date date, source_airport_name string, route_count long"
        )
        self._counts = KeyedTable(
            self.spark, f"{folder}/counts", counts_schema, self._key
        )
        ranking_schema = "snapshot_date date, rank long, source_airport_name string, route_count long"
        self.table = KeyedTable(
            self.spark, f"{folder}/ranking", ranking_schema, ["snapshot_date", "rank"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_snapshot_date(deduplicate_records(stream)).select(
            "snapshot_date", *ROUTE_ENDPOINT_COLUMNS
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            deltas = count_routes(merge_routes(rows, self._airports), *self._key)
            existing = self._counts.read().join(deltas, self._key, "left_semi")
            totals = (
                deltas.unionByName(existing)
                .groupBy(*self._key)
                .agg(F.sum("route_count").alias("route_count"))
            )
            self._counts.upsert(batch_id, totals)

        # Counts only increase, so a date's new top k must come from its previous top k or the names just updated.
        updated_counts = self._counts.layers(self._counts.commits()[-1:])
        candidates = union_all([updated_counts, self.table.read()]).groupBy(*self._key)
        candidates = candidates.agg(F.max("route_count").alias("route_count"))
        self.table.upsert(batch_id, top_k_per_group(candidates, *self._key, self._k))


class RouteRegistry(StreamJob):
    """Tracks every route's latest attributes and its first-seen and last-seen timestamps.

    Min and max aggregates are unaffected by duplicates and arrival order, so no deduplication state is needed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "airline string, source_airport_id long, dest_airport_id long, airline_id long, stops long, "
            "equipment string, first_seen timestamp_ltz, last_seen timestamp_ltz"
        )
        self.table = KeyedTable(spark, f"{folder}/registry", schema, list(ROUTE_KEY))

    def prepare(self, stream: DataFrame) -> DataFrame:
        routes = stream.groupBy(*ROUTE_KEY).agg(
            max_by(struct(*ROUTE_ATTRIBUTES), struct("fetched_at", "record_id")).alias(
                "latest"
            ),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        return routes.select(*ROUTE_KEY, "latest.*", "first_seen", "last_seen")

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, rows)


class LateArrivals(StreamJob):
    """Tracks stream health per UTC arrival hour: deliveries, distinct records, and records over an hour late."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "hour_start timestamp_ltz, deliveries long, records long, late_records long, max_delay_seconds long"
        self.table = KeyedTable(spark, f"{folder}/hours", schema, ["hour_start"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        def compute_delays(records: DataFrame, is_first: bool) -> DataFrame:
            delay = unix_micros("received_at") - unix_micros("fetched_at")
            hour = utc_hour("received_at").alias("hour_start")
            return records.select(
                hour, delay.alias("delay"), lit(is_first).alias("is_first")
            )

        is_first_delivery = col("is_first")
        delays_df = compute_delays(stream, False).unionByName(
            compute_delays(deduplicate_records(stream), True)
        )
        return delays_df.groupBy("hour_start").agg(
            count_if(~is_first_delivery).alias("deliveries"),
            count_if(is_first_delivery).alias("records"),
            count_if(is_first_delivery & (col("delay") > MICROS_PER_HOUR)).alias(
                "late_records"
            ),
            floor_div(F.max("delay"), MICROS_PER_SECOND).alias("max_delay_seconds"),
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, rows)
