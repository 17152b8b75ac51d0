"""Read and write serving tables in a relational database over JDBC."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from routeloom.core.storage import Workspace
from routeloom.errors import VerificationError
from routeloom.session import is_single_process

log = logging.getLogger(__name__)

BATCH_SIZE = 1000
_MAX_LOAD_ATTEMPTS = 3
_CONFIG_PREFIX = "spark.routeloom.jdbc."
_DEFAULT_CONNECTIONS = 8
# SQLSTATE codes for an unknown table or schema in Derby (two), PostgreSQL, MySQL and H2, SQL Server, and Db2.
_TABLE_NOT_FOUND_SQL_STATES = {"42X05", "42Y07", "42P01", "42S02", "S0002", "42704"}


@dataclass(frozen=True)
class DatabaseConfig:
    """Database connection settings. ``options``, such as ``user`` and ``password``, go to Spark's JDBC source."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = _DEFAULT_CONNECTIONS
    identifier_quote: str = '"'

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self | None:
        """The database named by ``spark.routeloom.jdbc.url``, if set.

        Of the other settings with that prefix, ``maxConnections`` limits the connections and the rest are options.
        """
        keys = (key for key in spark.conf.getAll if key.startswith(_CONFIG_PREFIX))
        options = {
            key.removeprefix(_CONFIG_PREFIX): spark.conf.get(key) for key in keys
        }
        connections = int(options.pop("maxConnections", _DEFAULT_CONNECTIONS))
        return (
            cls(options.pop("url"), options, connections) if "url" in options else None
        )

    def replace(
        self,
        df: DataFrame,
        table: str,
        rows: int | None = None,
        batch_size: int = BATCH_SIZE,
    ) -> None:
        """Replace a table with ``df``. If the row count ``rows`` is omitted, ``df`` is materialized and counted first.

        Parallel connections load a staging table with batched inserts. Each commits independently, so a task
        retried after its commit inserts duplicates, in which case the whole load is retried. The staging table
        is swapped in, in a single transaction, only if it has the expected row count.
        """
        spark = df.sparkSession
        staging_table = f"{table}_incoming"
        if rows is None:
            with Workspace(spark, "database-load") as workspace:
                materialized_df, rows = workspace.save_counted(df)
                return self.replace(materialized_df, table, rows, batch_size)
        writer = df.write.options(
            batchsize=batch_size, numPartitions=self.max_connections
        )
        for _ in range(_MAX_LOAD_ATTEMPTS):
            writer.jdbc(self.url, staging_table, "overwrite", dict(self.options))
            loaded_count = self.count(spark, staging_table)
            if loaded_count == rows:
                drop_statements = (
                    [f"DROP TABLE {table}"] if self.has_table(spark, table) else []
                )
                self._transact(
                    spark, [*drop_statements, self._rename(staging_table, table)]
                )
                return
            log.warning(
                "Loaded %d rows into %s instead of %d",
                loaded_count,
                staging_table,
                rows,
            )
        raise VerificationError(f"Could not load exactly {rows} rows for {table}")

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_cols: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a table in parallel, partitioned by ``partition_cols`` (integer columns; all of them by default)."""
        if partition_cols is None:
            partition_cols = [
                name
                for name, dtype in self._select(spark, table).dtypes
                if dtype in ("int", "bigint")
            ]
        return self._select(
            spark, table, self._shares(partition_cols) if partition_cols else None
        )

    def columns(self, spark: SparkSession, table: str) -> list[str]:
        """Return the table's column names in order."""
        return self._select(spark, table).columns

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return self._select(
            spark, f"(SELECT COUNT(*) AS row_total FROM {table}) counted"
        ).first()[0]

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists. Unrelated errors, such as a refused connection, are raised."""
        try:
            self._select(spark, table)
        except Py4JJavaError as error:
            if _get_sql_state(error) in _TABLE_NOT_FOUND_SQL_STATES:
                return False
            raise
        return True

    def _select(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        return spark.read.jdbc(
            self.url,
            table,
            predicates=predicates,
            properties={"fetchsize": "1000", **self.options},
        )

    def _shares(self, columns: Sequence[str]) -> list[str]:
        """Build one partition predicate per connection, such that each row matches exactly one.

        Range partitioning on a single id would be skewed: one connection would get a hub's rows and all the small ids.
        """
        num_partitions = self.max_connections
        quote = self.identifier_quote
        hash_expr = " + ".join(
            f"ABS(MOD(COALESCE({quote}{name}{quote}, 0), {num_partitions}))"
            for name in columns
        )
        return [
            f"MOD({hash_expr}, {num_partitions}) = {partition_id}"
            for partition_id in range(num_partitions)
        ]

    def _rename(self, table: str, new_name: str) -> str:
        statement = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        return statement.format(table, new_name.rpartition(".")[2])

    def _transact(self, spark: SparkSession, statements: Sequence[str]) -> None:
        with closing(_connect(spark, self.url, self.options)) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
            except Py4JJavaError:
                connection.rollback()
                raise
            connection.commit()


def _connect(spark: SparkSession, url: str, options: Mapping[str, str]):
    properties = spark._jvm.java.util.Properties()
    for name, value in options.items():
        properties.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, properties)


def _get_sql_state(error: Py4JJavaError) -> str:
    """Return the SQLSTATE code from the error's cause chain, or an empty string if there is none."""
    cause = error.java_exception
    while cause is not None and "getSQLState" not in dir(cause):
        cause = cause.getCause()
    return (cause and cause.getSQLState()) or ""


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = BATCH_SIZE,
    connections: int = _DEFAULT_CONNECTIONS,
    **options: str,
) -> None:
    """Replace a database table with ``df``, materializing it at full parallelism before the JDBC write."""
    DatabaseConfig(url, options, connections).replace(df, table, batch_size=batch_size)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[DatabaseConfig]:
    """Yield an embedded in-memory Derby database for trial runs. It opens no port and is dropped on exit.

    Executors in other processes cannot access it, so a cluster needs an external database.
    """
    if not is_single_process(spark):
        raise ValueError(
            f"Executors cannot see an embedded database; name a real one in {_CONFIG_PREFIX}url"
        )
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:routeloom{uuid.uuid4().hex}"
    _connect(spark, url, {"create": "true"}).close()
    try:
        # Disable predicate pushdown: Derby stores text as CLOB, which it cannot compare.
        yield DatabaseConfig(url, {"pushDownPredicate": "false"})
    finally:
        try:
            _connect(spark, url, {"drop": "true"})
        except Py4JJavaError as error:
            # Derby reports a successful drop as a closed connection.
            if _get_sql_state(error) != "08006":
                raise
