"""Batch and streaming readers for the Parquet tables stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from routeloom import schemas
from routeloom.core.sizing import get_scan_bytes_per_wave

TABLE_SCHEMAS = {
    "feed_lines": schemas.FEED_LINES,
    "raw_airports": schemas.RAW_AIRPORTS,
    "raw_routes": schemas.RAW_ROUTES,
    "staged_airports": schemas.AIRPORTS,
    "staged_routes": schemas.ROUTES,
    "route_snapshots": schemas.ROUTE_SNAPSHOTS,
    "airport_updates": schemas.AIRPORT_UPDATES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a table as a file stream, passing ``options`` to the reader.

    Unless the options set another limit, a micro-batch is capped at roughly the bytes one wave of tasks reads, so a
    backlog is committed incrementally and every batch fits in the cluster's cache.
    """
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(get_scan_bytes_per_wave(spark)))
    # A file stream requires a directory unless the path is a glob; the braces allow a single file too.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name]).options(**options).parquet(pattern)
    )
