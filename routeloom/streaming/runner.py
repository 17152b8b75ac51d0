"""Base class and shared helpers for streaming jobs: query startup and record deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from routeloom.session import is_single_process
from routeloom.sources.batches import BatchTable

# Keep state in RocksDB on executor disks instead of on the heap, and checkpoint only the changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that maintains ``table``, with its tables and checkpoint under ``folder`` on shared storage.

    On restart, Spark replays the unfinished batch with the same batch id. Table writes are idempotent per
    batch id, so rows are neither lost nor duplicated.
    """

    output_mode = "append"
    table: BatchTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. The output is passed to :meth:`store`."""

    @abstractmethod
    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables. ``table`` must be written last."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``; without one, stop once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
        )
        with _use_state_store_defaults(self.spark):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the job's table."""
        self.start(stream).awaitTermination()
        return self.table.read()

    def _process(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.last_batch():
            # A replayed batch must still be fully consumed, or the stream's state is not committed.
            rows.count()
        else:
            self.store(rows, batch_id)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate a stream of route records by ``record_id`` and ``fetched_at``.

    There is no watermark, since records and duplicates can arrive arbitrarily late, so state is never evicted.
    """
    return records.dropDuplicates(["record_id", "fetched_at"])


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Eagerly cache a micro-batch that is read several times, and unpersist it on exit."""
    rows.persist().count()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them when it starts."""
    defaults = dict(_STATE_STORE_SETTINGS)
    if is_single_process(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
