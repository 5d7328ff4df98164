"""Publish tables atomically to a relational database over JDBC.

Spark's JDBC writer commits per task, so readers could see a partially loaded table and a retried task would
duplicate its rows. Each table is therefore written in partitions to its own staging table, with every row tagged
with its task attempt ID. A single transaction then replaces the contents of all target tables,
taking each partition from exactly one complete attempt.
"""

import os
import secrets
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge.settings import is_local

SETTINGS_PREFIX = "spark.coursegauge.jdbc."

_PART, _ATTEMPT = "load_part", "load_attempt"


class IncompleteLoadError(RuntimeError):
    """Raised when some rows of a table did not reach the database, so nothing was published."""


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties, such as ``user`` and ``password``."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.coursegauge.jdbc.url``.

        Every other setting under that prefix becomes a connection property. A local session
        without a URL falls back to an in-memory database, visible only to its own process.
        """
        jdbc_conf = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" in jdbc_conf:
            return cls(jdbc_conf.pop("url"), jdbc_conf)
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        return cls.in_memory(spark)

    @classmethod
    def in_memory(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database in a local session's JVM. No port is opened."""
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", os.devnull
        )
        return cls(
            f"jdbc:derby:memory:coursegauge{uuid.uuid4().hex};create=true",
            connections=4,
        )

    def options(self, table: str) -> dict[str, str]:
        """Return the Spark JDBC data source options for a table."""
        return {
            **self.properties,
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(self.connections),
        }

    def read(self, spark: SparkSession, table: str, partition_column: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on an integer column."""
        with closing(Connection(spark, self)) as connection:
            quoted_column = connection.quote(partition_column)
            ((lower_bound, upper_bound),) = connection.numbers(
                f"SELECT MIN({quoted_column}), MAX({quoted_column}) FROM {table}"
            )
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        return spark.read.load(
            format="jdbc", **self.options(table), **partition_options
        )

    @contextmanager
    def release(self, spark: SparkSession) -> Iterator["Release"]:
        """Atomically publish the tables staged in the block if it exits without an error.

        Staging tables are dropped on success or failure. Only a killed run leaves ``*_load_*`` tables behind.
        """
        release = Release(self)
        try:
            yield release
            with closing(Connection(spark, self)) as connection:
                release.commit(connection)
        finally:
            with closing(Connection(spark, self)) as connection:
                release.drop_loads(connection)

    def overwrite(
        self,
        rows: DataFrame,
        table: str,
        partition_column: str,
        column_types: str | None = None,
    ) -> DataFrame:
        """Overwrite one table in a :meth:`release` and read it back with :meth:`read`."""
        with self.release(rows.sparkSession) as release:
            release.add(table, rows, column_types).send()
        return self.read(rows.sparkSession, table, partition_column)


class Connection:
    """A driver-side JDBC connection, opened the same way as Spark's task connections. It transfers no table data."""

    def __init__(self, spark: SparkSession, database: Database):
        jvm_sql = spark._jvm.org.apache.spark.sql
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            spark._jvm.PythonUtils.toScalaMap(database.options("any"))
        )
        self._dialect = jvm_sql.jdbc.JdbcDialects.get(database.url)
        self._connection = self._dialect.createConnectionFactory(options).apply(-1)
        self._serializable = spark._jvm.java.sql.Connection.TRANSACTION_SERIALIZABLE

    def close(self) -> None:
        """Close the connection."""
        self._connection.close()

    def quote(self, *columns: str) -> str:
        """Return a comma-separated list of column names, quoted for the database's SQL dialect."""
        return ", ".join(map(self._dialect.quoteIdentifier, columns))

    def execute(self, statement: str) -> int:
        """Execute a statement and return the number of affected rows."""
        with closing(self._connection.createStatement()) as cursor:
            return cursor.executeUpdate(statement)

    def numbers(self, query: str) -> list[tuple[int, ...]]:
        """Fetch a small result set of integer columns. Nulls are returned as 0."""
        with closing(self._connection.createStatement()) as cursor:
            result_set, rows = cursor.executeQuery(query), []
            column_count = result_set.getMetaData().getColumnCount()
            while result_set.next():
                rows.append(
                    tuple(
                        result_set.getLong(index + 1) for index in range(column_count)
                    )
                )
            return rows

    def columns(self, table: str) -> set[str]:
        """Return a table's column names, or an empty set if it does not exist. Do not call within a transaction."""
        with closing(self._connection.createStatement()) as cursor:
            try:
                metadata = cursor.executeQuery(
                    self._dialect.getSchemaQuery(table)
                ).getMetaData()
            except Py4JJavaError:
                return set()
            return {
                metadata.getColumnLabel(index + 1)
                for index in range(metadata.getColumnCount())
            }

    def undoes_definitions(self) -> bool:
        """Return whether the database supports transactional DDL."""
        return (
            self._connection.getMetaData().supportsDataDefinitionAndDataManipulationTransactions()
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Run the block in a serializable transaction, isolated from other publishers, and roll back on error."""
        self._connection.setTransactionIsolation(self._serializable)
        self._connection.setAutoCommit(False)
        try:
            yield
            self._connection.commit()
        finally:
            self._connection.rollback()
            self._connection.setAutoCommit(True)


class TableLoad:
    """Loads a table's new rows into the staging table ``name``. ``sizes`` holds the row count per partition."""

    def __init__(
        self, database: Database, table: str, rows: DataFrame, column_types: str | None
    ):
        self.table, self.columns = table, rows.columns
        self.name = f"{table}_load_{secrets.token_hex(6)}"
        self._database = database
        self._types = {"createTableColumnTypes": column_types} if column_types else {}
        self._rows = rows.withColumn(
            _PART, F.pmod(F.xxhash64("*"), F.lit(database.connections)).cast("int")
        )
        self.sizes = dict(self._rows.groupBy(_PART).count().collect())

    def send(self, partition_ids: Sequence[int] | None = None) -> None:
        """Stage the given partitions (default: all). Resending one, as in a task retry, does not affect the result."""

        @F.arrow_udf("bigint")
        def get_attempt_id(batch: pa.Array) -> pa.Array:
            return pa.repeat(TaskContext.get().taskAttemptId(), len(batch))

        df = (
            self._rows
            if partition_ids is None
            else self._rows.filter(F.col(_PART).isin(list(partition_ids)))
        )
        partitioned_df = df.repartitionById(self._database.connections, _PART)
        self._append(
            partitioned_df.withColumn(
                _ATTEMPT, get_attempt_id.asNondeterministic()(_PART)
            ),
            self.name,
        )

    def create_table(self) -> None:
        """Create the empty target table."""
        self._append(self._rows.drop(_PART).limit(0), self.table)

    def whole_deliveries(self, connection: Connection) -> str:
        """Return a SQL predicate that selects the rows of one complete task attempt per partition."""
        part_col = connection.quote(_PART)
        attempt_col = connection.quote(_ATTEMPT)
        group_cols = f"{part_col}, {attempt_col}"
        staged_counts = connection.numbers(
            f"SELECT {group_cols}, COUNT(*) FROM {self.name} GROUP BY {group_cols}"
        )
        complete_attempts = {
            part: attempt
            for part, attempt, count in staged_counts
            if count == self.sizes.get(part)
        }
        if missing := sorted(self.sizes.keys() - complete_attempts.keys()):
            raise IncompleteLoadError(
                f"The parts {missing} of {self.table} did not arrive whole"
            )
        predicates = [
            f"({part_col} = {part} AND {attempt_col} = {attempt})"
            for part, attempt in complete_attempts.items()
        ]
        return " OR ".join(predicates) or "1 = 0"

    def _append(self, rows: DataFrame, table: str) -> None:
        rows.write.save(
            format="jdbc", mode="append", **self._database.options(table), **self._types
        )


class Release:
    """A set of tables to publish atomically; see :meth:`Database.release`."""

    def __init__(self, database: Database):
        self._database, self._loads = database, []

    def add(
        self, table: str, rows: DataFrame, column_types: str | None = None
    ) -> TableLoad:
        """Add a table to the release. ``rows`` is evaluated more than once, so it should be materialised."""
        self._loads.append(TableLoad(self._database, table, rows, column_types))
        return self._loads[-1]

    def commit(self, connection: Connection) -> None:
        """Replace the contents of all tables in one transaction, validating row counts before committing.

        A table keeps its indexes and grants unless its columns change. On databases without transactional DDL,
        column changes raise an error and new tables are created empty just before the transaction.
        """
        predicates = {load: load.whole_deliveries(connection) for load in self._loads}
        ddl_statements = [
            statement
            for load in self._loads
            for statement in self._definitions(load, connection)
        ]
        with connection.transaction():
            for statement in ddl_statements:
                connection.execute(statement)
            for load, predicate in predicates.items():
                table, columns = load.table, connection.quote(*load.columns)
                connection.execute(f"DELETE FROM {table}")
                connection.execute(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {load.name} WHERE {predicate}"
                )
                if connection.numbers(f"SELECT COUNT(*) FROM {table}") != [
                    (sum(load.sizes.values()),)
                ]:
                    raise IncompleteLoadError(
                        f"{table} would not hold exactly the rows that were sent"
                    )

    def drop_loads(self, connection: Connection) -> None:
        """Drop the staging tables created by this release."""
        for load in self._loads:
            if connection.columns(load.name):
                connection.execute(f"DROP TABLE {load.name}")

    @staticmethod
    def _definitions(load: TableLoad, connection: Connection) -> Iterator[str]:
        """Yield the DDL statements that make the target table's columns match the new rows."""
        existing_columns = connection.columns(load.table)
        if existing_columns == set(load.columns):
            return
        if connection.undoes_definitions():
            if existing_columns:
                yield f"DROP TABLE {load.table}"
            yield f"CREATE TABLE {load.table} AS SELECT {connection.quote(*load.columns)} FROM {load.name} WITH NO DATA"
        elif existing_columns:
            raise ValueError(
                f"{load.table} has the columns {sorted(existing_columns)}; change them to {load.columns} first"
            )
        else:
            load.create_table()
