"""Helpers shared by the tests."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from routeloom.sources.tables import TABLE_SCHEMAS

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_data_folder(scale_factor: str) -> str:
    """Return the data folder for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def great_circle_km(start: tuple[float, float], end: tuple[float, float]) -> float:
    """Return the great-circle distance in km, using the angle between unit vectors rather than haversine."""
    a, b = vector(*start), vector(*end)
    return 6371 * math.atan2(np.linalg.norm(np.cross(a, b)), a @ b)


def vector(latitude: float, longitude: float) -> np.ndarray:
    lat_rad = math.radians(latitude)
    lon_rad = math.radians(longitude)
    return np.array(
        [
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        ]
    )


def make_airport(
    airport_id: int, latitude=1.0, longitude=1.0, name=None, country="Xland"
) -> tuple:
    """Build a staged airport row."""
    return (
        airport_id,
        name or f"Field {airport_id}",
        None,
        country,
        None,
        None,
        float(latitude),
        float(longitude),
        None,
    )


def make_route(source: int, dest: int, airline="ZA", stops=0, equipment=None) -> tuple:
    """Build a staged route row."""
    return airline, None, source, dest, stops, equipment


def write_lines(path: Path, lines: list[str]) -> str:
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_by_key(df: DataFrame) -> dict:
    """Collect a dict mapping the first column, which must be unique, to each row's remaining values."""
    rows = df.collect()
    values_by_key = {
        key: values[0] if len(values) == 1 else tuple(values) for key, *values in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(
    spark: SparkSession,
    metrics: tuple[str, ...] = ("inputRecords", "shuffleWriteRecords"),
) -> Iterator[list[tuple[int, ...]]]:
    """Yield a list populated on exit with the block's per-stage metrics (default: input and shuffle write records)."""
    sc, stage_metrics = spark.sparkContext, []
    sc.setJobGroup(job_group := uuid.uuid4().hex, "measured")
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = map(
        scala_sc.statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, sorted(stage_ids)),
    )
    stage_metrics += [
        tuple(getattr(attempt, metric)() for metric in metrics) for attempt in attempts
    ]


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data folder."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _to_python_rows(table: pa.Table) -> list[tuple]:
    def normalize_timestamp(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    # Sort by floating-point columns last so that rounding errors do not misalign the compared rows.
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(
            *(
                [normalize_timestamp(value) for value in column.to_pylist()]
                for column in sorted_table.columns
            )
        )
    )


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return type(actual) is type(expected) and actual == expected


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame matches the SQL result's columns, value types and rows, ignoring row order."""
    expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    actual_rows = _to_python_rows(df.toArrow())
    expected_rows = _to_python_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
