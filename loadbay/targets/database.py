"""A relational database table with atomic loads over parallel connections."""

from __future__ import annotations

import hashlib
import logging
from copy import copy
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from loadbay.connection import CONTROL_LOCK, Database, Transaction
from loadbay.errors import CheckFailedError
from loadbay.frames import column, create_local_df
from loadbay.operators.distribute import repartition_for_write
from loadbay.operators.layouts import widen_to_schema
from loadbay.sizing import is_plain_scan
from loadbay.sources.database import read_range_partitioned, read_query, sql_name
from loadbay.storage import ScratchSpace, new_id
from loadbay.targets.base import (
    JOURNAL_DDL,
    Entry,
    Staged,
    TableName,
    Target,
    validate_load_id,
)
from loadbay.targets.bulk_copy import copy_rows
from loadbay.targets.csv_files import find_csv_unsupported_columns
from loadbay.targets.leases import LEASES_DDL, DatabaseLeaseStore

log = logging.getLogger(__name__)

DEFAULT_NAMESPACE = "public"

# The upper bits of a staged row's ID identify its partition, which one task writes atomically.
_ROW_NO_COLUMN = "lb_row_no"
_PARTITION_ID_SHIFT = 33
_MAX_REPAIR_ATTEMPTS = 5

# Metadata tables shared by all targets in a namespace.
_LOADS_TABLE = "loadbay_loads"
_JOURNAL_TABLE = "loadbay_journal"
_LEASES_TABLE = "loadbay_leases"
_METADATA_TABLE_DDLS = {
    _LEASES_TABLE: LEASES_DDL,
    _LOADS_TABLE: (
        '"table_name" VARCHAR(63) NOT NULL, "load_id" VARCHAR(200) NOT NULL, '
        '"n_rows" BIGINT NOT NULL, PRIMARY KEY ("table_name", "load_id")'
    ),
    _JOURNAL_TABLE: (
        '"table_name" VARCHAR(63), "load_id" VARCHAR(200), "action" VARCHAR(200), "n_rows" BIGINT, '
        '"seconds" DOUBLE PRECISION, "detail" VARCHAR(32000), "recorded_at" TIMESTAMP'
    ),
}


class DatabaseTable(Target):
    """A ``schema.table`` in a database accessed over JDBC.

    Spark commits each partition independently, so a failed job leaves partial data and a retried
    task may insert duplicates. Rows are therefore written to a staging table and counted first,
    and only duplicated partitions are rewritten. A single transaction then moves the rows into
    the target and registers the load. An append uses one ``INSERT ... SELECT``, so very large
    appends are best loaded in chunks.

    An overwrite replaces the target with the staging table. With ``keep_definition``, it truncates
    and reloads the existing table instead, preserving indexes, grants and dependent views.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        *,
        keep_definition: bool = False,
    ):
        self.spark = spark
        self.database = database
        self.name = TableName.parse(name, DEFAULT_NAMESPACE)
        self.keep_definition = keep_definition

    def exists(self) -> bool:
        with self.database.transaction(self.spark) as txn:
            return self._has(txn, self.name.table)

    def layout(self) -> StructType:
        return read_query(
            self.spark, self.database, f"SELECT * FROM {self._sql_table}"
        ).schema

    def read(
        self, partition_col: str | None = None, n_partitions: int | None = None
    ) -> DataFrame:
        """Read the table in parallel. See ``read_range_partitioned`` for partitioning details."""
        return read_range_partitioned(
            self.spark, self.database, self._sql_table, partition_col, n_partitions
        )

    def count(self) -> int:
        return self._count(self.name.table)

    def create_index(self, name: str) -> None:
        """Index a column so range-partitioned reads avoid a full table scan per partition."""
        index = sql_name(f"loadbay_index_{new_id()}")
        with self.database.transaction(self.spark) as txn:
            txn.execute(f"CREATE INDEX {index} ON {self._sql_table} ({sql_name(name)})")

    def stage(self, df: DataFrame, load_id: str) -> Staged:
        # Derive the name from the load ID so a retry drops the failed attempt's staging table.
        digest = hashlib.sha256(
            f"{self.name.table}/{validate_load_id(load_id)}".encode()
        )
        staging_table = f"loadbay_stage_{digest.hexdigest()[:24]}"
        df = self._storable(df)
        schema = df.schema.toNullable()
        with ScratchSpace(self.spark) as scratch:
            # Materialize first so expensive plans use all cores rather than one per connection,
            # and each partition has the same contents if it needs to be rewritten.
            source_df = df if is_plain_scan(df) else scratch.keep(df)
            numbered_df = repartition_for_write(
                source_df, self.database.max_connections
            ).withColumn(_ROW_NO_COLUMN, F.monotonically_increasing_id())
            self._create(staging_table, numbered_df.schema)
            staged = Staged(
                load_id, staging_table, schema, self._send(numbered_df, staging_table)
            )
            for _ in range(_MAX_REPAIR_ATTEMPTS):
                if (actual_count := self._count(staging_table)) == staged.n_rows:
                    return staged
                message = f"{staged.n_rows} rows were sent to {self.name} but {actual_count} arrived"
                log.warning(message)
                if not self._redo_repeated_shares(numbered_df, staging_table):
                    break
        self.discard(staged)
        raise CheckFailedError(message)

    def parallel_writers(self) -> list[Target]:
        writer = copy(self)
        writer.database = replace(self.database, max_connections=1)
        return [writer] * self.database.max_connections

    def read_staged(self, staged: Staged) -> DataFrame:
        df = read_range_partitioned(
            self.spark, self.database, self._qualified(staged.place), _ROW_NO_COLUMN
        )
        return df.select(*map(column, staged.layout.names))

    def count_staged(self, staged: Staged, group_col: str) -> DataFrame:
        key = sql_name(group_col)
        staging_table = self._qualified(staged.place)
        query = f'SELECT {key}, CAST(COUNT(*) AS BIGINT) AS "n_rows" FROM {staging_table} GROUP BY {key}'
        return read_query(self.spark, self.database, query)

    def append(self, staged: Staged) -> None:
        with self.database.transaction(self.spark) as txn:
            self._confirm(txn, staged)
            self._move_rows(txn, staged)
            self._register(txn, staged)

    def replace(self, staged: Staged) -> None:
        with self.database.transaction(self.spark) as txn:
            self._confirm(txn, staged)
            if self.keep_definition and self._has(txn, self.name.table):
                txn.execute(f"TRUNCATE TABLE {self._sql_table}")
                self._move_rows(txn, staged)
            else:
                self._swap_in(txn, staged)
            self._register(txn, staged)

    def discard(self, staged: Staged) -> None:
        with self.database.transaction(self.spark) as txn:
            txn.execute(f"DROP TABLE {self._qualified(staged.place)}")

    def has_load(self, load_id: str) -> bool:
        return self._registered_rows(load_id) is not None

    def count_load(self, load_id: str) -> int:
        return self._registered_rows(load_id) or 0

    def record(self, entry: Entry) -> None:
        self._prepare_namespace()
        values = {**vars(entry), "recorded_at": str(entry.recorded_at)}
        with self.database.transaction(self.spark) as txn:
            txn.execute(
                f"INSERT INTO {self._qualified(_JOURNAL_TABLE)} "
                "VALUES (?, ?, ?, ?, ?, ?, CAST(? AS TIMESTAMP))",
                self.name.table,
                *values.values(),
            )

    def journal(self) -> DataFrame:
        return self._entries()

    def latest_entry(self, action: str) -> Entry | None:
        escaped_action = action.replace("'", "''")
        query_suffix = f"""AND "action" = '{escaped_action}' ORDER BY "recorded_at" DESC FETCH FIRST ROW ONLY"""
        latest_row = self._entries(query_suffix).first()
        return latest_row and Entry(**latest_row.asDict())

    def leases(self) -> DatabaseLeaseStore:
        self._prepare_namespace()
        return self._leases

    def _entries(self, query_suffix: str = "") -> DataFrame:
        with self.database.transaction(self.spark) as txn:
            if not self._has(txn, _JOURNAL_TABLE):
                return create_local_df(self.spark, [], JOURNAL_DDL)
        where_clause = f""" WHERE "table_name" = '{self.name.table}' """
        query = f"SELECT * FROM {self._qualified(_JOURNAL_TABLE)}{where_clause}{query_suffix}"
        return read_query(self.spark, self.database, query).drop("table_name")

    @property
    def _leases(self) -> DatabaseLeaseStore:
        return DatabaseLeaseStore(
            self.spark, self.database, self._qualified(_LEASES_TABLE), self.name.table
        )

    @property
    def _sql_table(self) -> str:
        return self._qualified(self.name.table)

    def _qualified(self, table: str) -> str:
        return f"{sql_name(self.name.namespace)}.{sql_name(table)}"

    def _has(self, txn: Transaction, table: str) -> bool:
        return txn.has_table(self.name.namespace, table)

    def _count(self, table: str) -> int:
        with self.database.transaction(self.spark) as txn:
            return txn.number(f"SELECT COUNT(*) FROM {self._qualified(table)}")

    def _prepare_namespace(self) -> None:
        with self.database.transaction(self.spark) as txn:
            if not txn.has_namespace(self.name.namespace):
                txn.execute(f"CREATE SCHEMA {sql_name(self.name.namespace)}")
            for table, columns in _METADATA_TABLE_DDLS.items():
                if not self._has(txn, table):
                    txn.execute(f"CREATE TABLE {self._qualified(table)} ({columns})")

    def _storable(self, df: DataFrame) -> DataFrame:
        """Cast timestamps to NTZ for Derby, which lacks time zones and would store local time."""
        if self.database.kind != "derby":
            return df
        ntz_fields = [
            (
                StructField(f.name, TimestampNTZType())
                if f.dataType == TimestampType()
                else f
            )
            for f in df.schema
        ]
        return df.select(*widen_to_schema(StructType(ntz_fields), df.schema))

    def _create(self, table: str, schema: StructType) -> None:
        self._prepare_namespace()
        empty_df = create_local_df(self.spark, [], schema.toNullable().toDDL())
        with CONTROL_LOCK:
            empty_df.write.save(format="jdbc", mode="overwrite", **self._options(table))

    def _send(self, df: DataFrame, table: str) -> int:
        """Insert the rows and return the row count reported by Spark."""
        coalesced_df = df.coalesce(self.database.max_connections)
        observation = Observation()
        if self.database.use_copy and not find_csv_unsupported_columns(df.schema):
            return copy_rows(
                coalesced_df, self._qualified(table), self.database.copy_connector()
            )
        observed_df = coalesced_df.observe(observation, F.count("*").alias("n_rows"))
        observed_df.write.save(format="jdbc", mode="append", **self._options(table))
        return observation.get["n_rows"]

    def _redo_repeated_shares(self, numbered_df: DataFrame, table: str) -> bool:
        """Rewrite partitions duplicated by tasks that failed after committing and were retried."""
        staging_table = self._qualified(table)
        row_id = sql_name(_ROW_NO_COLUMN)
        stride = 2**_PARTITION_ID_SHIFT
        duplicates_query = (
            f'SELECT "share" FROM (SELECT {row_id} / {stride} AS "share", {row_id} FROM {staging_table}) t '
            f'GROUP BY "share" HAVING COUNT(*) > MAX({row_id}) - MIN({row_id}) + 1'
        )
        partition_ids = [
            partition_id
            for (partition_id,) in read_query(
                self.spark, self.database, duplicates_query
            ).collect()
        ]
        if partition_ids:
            id_list = ", ".join(map(str, partition_ids))
            with self.database.transaction(self.spark) as txn:
                txn.execute(
                    f"DELETE FROM {staging_table} WHERE {row_id} / {stride} IN ({id_list})"
                )
            self._send(
                numbered_df.filter(
                    F.shiftright(_ROW_NO_COLUMN, _PARTITION_ID_SHIFT).isin(
                        partition_ids
                    )
                ),
                table,
            )
        return bool(partition_ids)

    def _options(self, table: str) -> dict[str, str]:
        return {**self.database.spark_options(), "dbtable": self._qualified(table)}

    def _confirm(self, txn: Transaction, staged: Staged) -> None:
        """Renew the lease, locking its row until commit so no other writer can acquire it."""
        if staged.lease is not None and not self._leases.renew_within(
            txn, staged.lease
        ):
            raise self._stale()

    def _move_rows(self, txn: Transaction, staged: Staged) -> None:
        columns = ", ".join(map(sql_name, staged.layout.names))
        staging_table = self._qualified(staged.place)
        insert_sql = f"INSERT INTO {self._sql_table} ({columns}) SELECT {columns} FROM {staging_table}"
        self._require_unchanged(staged, txn.execute(insert_sql))
        txn.execute(f"DROP TABLE {staging_table}")

    def _swap_in(self, txn: Transaction, staged: Staged) -> None:
        if self._has(txn, self.name.table):
            txn.execute(f"DROP TABLE {self._sql_table}")
        else:
            delete_sql = (
                f'DELETE FROM {self._qualified(_LOADS_TABLE)} WHERE "table_name" = ?'
            )
            txn.execute(delete_sql, self.name.table)
        staging_table = self._qualified(staged.place)
        for name in set(txn.column_names(staging_table)) - set(staged.layout.names):
            txn.execute(f"ALTER TABLE {staging_table} DROP COLUMN {sql_name(name)}")
        txn.execute(
            self.database.rename_statement(staging_table, sql_name(self.name.table))
        )
        self._require_unchanged(
            staged, txn.number(f"SELECT COUNT(*) FROM {self._sql_table}")
        )

    def _require_unchanged(self, staged: Staged, n_rows: int) -> None:
        """Recheck the row count, as a zombie task may have committed since the last count."""
        if n_rows != staged.n_rows:
            raise CheckFailedError(
                f"{self.name} would get {n_rows} rows, not {staged.n_rows}"
            )

    def _register(self, txn: Transaction, staged: Staged) -> None:
        """Register the load. Publishing it twice violates the primary key and rolls back."""
        insert_sql = f"INSERT INTO {self._qualified(_LOADS_TABLE)} VALUES (?, ?, ?)"
        txn.execute(insert_sql, self.name.table, staged.load_id, staged.n_rows)

    def _registered_rows(self, load_id: str) -> int | None:
        with self.database.transaction(self.spark) as txn:
            if not (self._has(txn, self.name.table) and self._has(txn, _LOADS_TABLE)):
                return None
            return txn.number(
                f'SELECT "n_rows" FROM {self._qualified(_LOADS_TABLE)} '
                'WHERE "table_name" = ? AND "load_id" = ?',
                self.name.table,
                load_id,
            )
