"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

Where the queries can be expressed in SQL, ``<topic>.py`` has a matching ``<topic>_sql.py`` with the equivalent
DuckDB SQL. The tests compare their results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "refreshes",
    "feeds",
    "cleaning",
    "quality",
    "serving",
    "reports",
    "markets",
    "places",
    "streams",
    "estimates",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return all queries (the public functions of the topic modules), keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
