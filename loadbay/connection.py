"""JDBC connection settings and short transactions for statements Spark cannot execute."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from loadbay.errors import SetupError

URL_SETTING = "spark.loadbay.jdbc.url"
USER_SETTING = "spark.loadbay.jdbc.user"
CONNECTIONS_SETTING = "spark.loadbay.jdbc.maxConnections"
PASSWORD_ENV_VAR = "LOADBAY_JDBC_PASSWORD"

# JDBC driver class for each URL subprotocol.
_JDBC_DRIVERS = {
    "postgresql": "org.postgresql.Driver",
    "derby": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
}

# Connection options that have the same name in JDBC and psycopg.
_TLS_OPTIONS = ("sslmode", "sslcert", "sslkey", "sslrootcert", "sslpassword")

# Serializes all operations across threads except row writes, because concurrent changes to the
# database catalog can deadlock.
CONTROL_LOCK = threading.RLock()


@dataclass(frozen=True)
class Database:
    """Connection settings for a database with transactional DDL, such as PostgreSQL or Derby.

    Each read or write uses at most ``max_connections`` concurrent connections, regardless of
    cluster size. ``batch_size`` is the number of rows per network round trip. ``use_copy``
    writes to PostgreSQL with ``COPY``, which requires the psycopg package on every node.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    max_connections: int = 8
    batch_size: int = 10_000
    jdbc_class: str | None = None
    use_copy: bool = False

    def __post_init__(self) -> None:
        if not self.url.startswith("jdbc:") or not (
            self.jdbc_class or self.kind in _JDBC_DRIVERS
        ):
            raise SetupError(
                "give a PostgreSQL or Derby JDBC URL, or name the jdbc_class"
            )
        if self.max_connections < 1 or self.batch_size < 1:
            raise SetupError("max_connections and batch_size must be positive")
        if self.use_copy and self.kind != "postgresql":
            raise SetupError("only PostgreSQL takes rows by COPY")

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database | None:
        """Return the session's configured database, reading the password from the environment."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            return None
        user = spark.conf.get(USER_SETTING, None)
        password = os.environ.get(PASSWORD_ENV_VAR)
        max_connections = (
            spark.conf.get(CONNECTIONS_SETTING, None) or cls.max_connections
        )
        return cls(url, user, password, int(max_connections))

    @classmethod
    def postgres(cls, host: str, port: int, database: str, **options: Any) -> Database:
        """Configure a PostgreSQL connection that rewrites batches as multi-row inserts."""
        url = f"jdbc:postgresql://{host}:{port}/{database}?reWriteBatchedInserts=true"
        return cls(url, **options)

    @classmethod
    def embedded(cls, folder: str, **options: Any) -> Database:
        """Configure Spark's bundled Derby database. Requires a single-process session.

        Derby serializes writes to a table, so more than a few writers only add lock contention.
        """
        defaults = {"max_connections": 4, "batch_size": 1000}
        return cls(f"jdbc:derby:{folder};create=true", **(defaults | options))

    @property
    def kind(self) -> str:
        return self.url.split(":")[1]

    def credentials(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {key: value for key, value in credentials.items() if value is not None}

    def spark_options(self) -> dict[str, str]:
        return {
            "url": self.url,
            "driver": self.jdbc_class or _JDBC_DRIVERS[self.kind],
            "batchsize": str(self.batch_size),
            "fetchsize": str(self.batch_size),
            "preferTimestampNTZ": "true",
            # Spark stores strings in Derby as CLOB columns, which Derby cannot compare.
            "pushDownPredicate": "false" if self.kind == "derby" else "true",
            **self.credentials(),
        }

    def copy_connector(self) -> Callable[[], Any]:
        """Return a psycopg connection factory that uses the JDBC URL's TLS options."""
        try:
            import psycopg
        except ImportError:
            raise SetupError("use_copy needs the psycopg package") from None
        url = urlsplit(self.url.removeprefix("jdbc:"))
        tls_options = {
            key: value for key, value in parse_qsl(url.query) if key in _TLS_OPTIONS
        }
        if ("ssl", "true") in parse_qsl(url.query):
            tls_options.setdefault("sslmode", "verify-full")
        dsn = url._replace(query="").geturl()
        return partial(psycopg.connect, dsn, **tls_options, **self.credentials())

    def rename_statement(self, table: str, new_name: str) -> str:
        if self.kind == "derby":
            return f"RENAME TABLE {table} TO {new_name}"
        return f"ALTER TABLE {table} RENAME TO {new_name}"

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a single-connection transaction that commits on success and rolls back on error."""
        java = spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.credentials().items():
            properties.setProperty(key, value)
        # JARs passed to spark-submit are only visible to the context class loader.
        class_loader = java.lang.Thread.currentThread().getContextClassLoader()
        driver = class_loader.loadClass(
            self.jdbc_class or _JDBC_DRIVERS[self.kind]
        ).newInstance()
        connection = driver.connect(self.url, properties)
        try:
            with CONTROL_LOCK:
                connection.setAutoCommit(False)
                yield Transaction(connection)
                connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class Transaction:
    """A JDBC transaction for control statements and scalar queries, never bulk data transfer."""

    def __init__(self, connection: Any):
        self._connection = connection

    def execute(self, sql: str, *parameters: object) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._prepare(sql, parameters).executeLargeUpdate()

    def number(self, sql: str, *parameters: object) -> int | None:
        """Return the integer in a query's first row and column, or None if there are no rows."""
        result_set = self._prepare(sql, parameters).executeQuery()
        try:
            return result_set.getLong(1) if result_set.next() else None
        finally:
            result_set.close()

    def column_names(self, table: str) -> list[str]:
        metadata = self._prepare(f"SELECT * FROM {table}", ()).getMetaData()
        return [metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())]

    def has_namespace(self, namespace: str) -> bool:
        result_set = self._connection.getMetaData().getSchemas(None, namespace)
        return self._lists(result_set, TABLE_SCHEM=namespace)

    def has_table(self, namespace: str, table: str) -> bool:
        result_set = self._connection.getMetaData().getTables(
            None, namespace, table, None
        )
        return self._lists(result_set, TABLE_SCHEM=namespace, TABLE_NAME=table)

    def _prepare(self, sql: str, parameters: tuple) -> Any:
        statement = self._connection.prepareStatement(sql)
        for position, value in enumerate(parameters, start=1):
            statement.setObject(position, value)
        return statement

    @staticmethod
    def _lists(result_set: Any, **expected: str) -> bool:
        """Check for an exact match, since JDBC metadata lookups treat ``_`` as a wildcard."""
        try:
            while result_set.next():
                if all(
                    result_set.getString(label) == value
                    for label, value in expected.items()
                ):
                    return True
            return False
        finally:
            result_set.close()
