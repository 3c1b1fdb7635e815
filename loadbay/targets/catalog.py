"""A Parquet table in the Spark catalog with atomic loads."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import cached_property
from itertools import batched
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay import storage
from loadbay.errors import SetupError
from loadbay.frames import (
    column,
    sql_string_literal,
    max_concurrent_jobs,
    quoted,
    create_local_df,
)
from loadbay.functions.times import is_in_days
from loadbay.operators.distribute import rebalance_for_write
from loadbay.targets.base import (
    JOURNAL_DDL,
    Entry,
    Staged,
    TableName,
    Target,
    validate_load_id,
)
from loadbay.targets.leases import FileLeaseStore, LeaseStore

# Internal partition columns that identify the commit, write and load. Hidden from readers.
_COMMIT_COLUMN = "lb_commit"
_WRITE_COLUMN = "lb_write"
_LOAD_COLUMN = "lb_load"

# Match partition folders and markers of previously published writes, relative to the table root.
DATA_FOLDER_PATTERN = (
    rf"\A{_WRITE_COLUMN}=([^/]+)/{_LOAD_COLUMN}=([^/]+)(?:/[^/=]+=[^/]+(?=/))?"
)
RETIRED_MARKER_PATTERN = r"\Aretired/[^/]+/([^/]+)\z"

# Spark's placeholder for a null value in partition paths.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark adds partitions to the catalog in batches of this size. Only a single batch is atomic.
_PARTITIONS_PER_BATCH = 100

# Exceeding either limit starts a new generation, bounding the view size and hidden partition count.
_MAX_REPLACED_DAYS = 150
_MAX_COMMITS = 500


@dataclass(frozen=True)
class _Snapshot:
    """The visible table state: one generation's partitions up to and including ``commit``.

    ``replaced_at`` maps each overwritten day to the earliest commit still visible for that day.
    """

    generation: int = 0
    commit: int = 0
    replaced_at: dict[str, int] = field(default_factory=dict)


def _parse_partition_path(partition: str) -> dict[str, str]:
    """Parse a relative partition path into a mapping of column names to values."""
    return dict(segment.split("=", 1) for segment in partition.split("/"))


def _partition_clause(partition: str) -> str:
    values = (
        f"{quoted(name)} = {'null' if value == _NULL_PARTITION else sql_string_literal(value)}"
        for name, value in _parse_partition_path(partition).items()
    )
    return f"PARTITION ({', '.join(values)})"


class CatalogTable(Target):
    """A Snappy-compressed Parquet table exposed as ``schema.table`` in the Spark catalog.

    The name refers to a view over an external table partitioned by load and, optionally, by
    ``day_column``. Rows are staged in a new folder that is not registered in the catalog. An append
    is a single ``ADD PARTITION``. Overwriting days adds their partitions and filters the older ones
    out of the view, so the cost depends only on those days. Any other change registers the retained
    partitions in the next generation of the external table and repoints the view. Loads never move,
    modify or delete data files, so they are as safe on an object store as on HDFS.

    A missing namespace is created in ``warehouse``, which defaults to Spark's warehouse directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        *,
        warehouse: str | None = None,
        day_column: str | None = None,
    ):
        self.spark = spark
        self.name = TableName.parse(name, spark.catalog.currentDatabase())
        self._view = f"{quoted(self.name.namespace)}.{quoted(self.name.table)}"
        self._warehouse = warehouse
        self.day_column = (
            day_column or self._properties().get("loadbay.day_column") or None
        )

    @cached_property
    def folder(self) -> str:
        """The table's root folder. Accessing it creates the namespace if it does not exist."""
        namespace = self.name.namespace
        if not self.spark.catalog.databaseExists(namespace):
            namespace_path = f"{self._warehouse}/{namespace}.db"
            location = (
                f"LOCATION {sql_string_literal(namespace_path)}"
                if self._warehouse
                else ""
            )
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quoted(namespace)} {location}"
            )
        return (
            f"{self.spark.catalog.getDatabase(namespace).locationUri}/{self.name.table}"
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._view)

    def layout(self) -> StructType:
        return self.read().schema

    def read(self) -> DataFrame:
        return self.spark.table(self._view)

    def read_with_load_id(self) -> DataFrame:
        """Read the table with a ``load_id`` column identifying the load that wrote each row."""
        df = self._visible_rows()
        return df.select(
            *map(column, self.layout().names), F.col(_LOAD_COLUMN).alias("load_id")
        )

    def read_days(self, days: Collection[date | None]) -> DataFrame:
        """Read the given days, pruning all other partitions. None selects the null partition."""
        return self.read().filter(is_in_days(column(self.day_column), days))

    def count(self) -> int:
        return self.read().count()

    def stage(self, df: DataFrame, load_id: str) -> Staged:
        staging_dir = f"{_WRITE_COLUMN}={storage.new_id()}/{_LOAD_COLUMN}={validate_load_id(load_id)}"
        path = storage.register_owned_path(f"{self.folder}/{staging_dir}")
        partition_cols = [self.day_column] if self.day_column else []
        if partition_cols:
            df = rebalance_for_write(df, self.day_column)
        observation = Observation()
        df.observe(observation, F.count("*").alias("n_rows")).write.parquet(
            path, partitionBy=partition_cols, compression="snappy"
        )
        return Staged(
            load_id, staging_dir, df.schema.toNullable(), observation.get["n_rows"]
        )

    def parallel_writers(self) -> list[Target]:
        return [self] * max_concurrent_jobs(self.spark)

    def read_staged(self, staged: Staged) -> DataFrame:
        df = self.spark.read.schema(staged.layout).parquet(
            f"{self.folder}/{staged.place}"
        )
        return df.select(*map(column, staged.layout.names))

    def count_staged(self, staged: Staged, group_col: str) -> DataFrame:
        df = self.read_staged(
            replace(staged, layout=StructType().add(group_col, "long"))
        )
        return df.groupBy(group_col).agg(F.count("*").alias("n_rows"))

    def append(self, staged: Staged) -> None:
        snapshot = self._version()
        new_partitions = self._staged_partitions(staged)
        if len(new_partitions) <= _PARTITIONS_PER_BATCH:
            self._confirm(staged.lease)
            self._add_partitions(snapshot, new_partitions)
        else:
            self._commit(snapshot, staged, new_partitions, set())

    def replace(self, staged: Staged) -> None:
        self._switch(
            self._version(),
            staged.layout,
            self._staged_partitions(staged),
            staged.lease,
        )

    def replace_days(
        self, staged: Staged, days_to_clear: Collection[date | None] = ()
    ) -> None:
        """Atomically overwrite the days that have staged rows and clear ``days_to_clear``."""
        new_partitions = self._staged_partitions(staged)
        days = {day.isoformat() if day else _NULL_PARTITION for day in days_to_clear}
        if staged.n_rows:
            days.update(
                _parse_partition_path(p)[self.day_column] for p in new_partitions
            )
        self._commit(self._version(), staged, new_partitions, days)

    def remove_load(self, load_id: str) -> bool:
        """Remove a load's rows and unregister its ID. Return False if the load is not visible."""
        with self.writing(load_id) as writer:
            snapshot = self._version()
            partitions = self._visible_partitions(snapshot)
            write_ids = {
                _parse_partition_path(p)[_WRITE_COLUMN]
                for p in partitions
                if _parse_partition_path(p)[_LOAD_COLUMN] == load_id
            }
            if write_ids:
                retained_partitions = [
                    p
                    for p in partitions
                    if _parse_partition_path(p)[_LOAD_COLUMN] != load_id
                ]
                self._switch(
                    snapshot,
                    self.layout(),
                    retained_partitions,
                    writer.lease,
                    forgotten=load_id,
                )
        return bool(write_ids)

    def add_columns(self, columns: StructType) -> None:
        """Add columns without rewriting data files. Existing rows are null in the new columns."""
        with self.writing() as writer:
            snapshot = self._version()
            schema = StructType([*self.layout(), *columns.toNullable()])
            self._switch(
                snapshot, schema, self._visible_partitions(snapshot), writer.lease
            )

    def discard(self, staged: Staged) -> None:
        self.record(
            Entry(staged.load_id, "discarded", staged.n_rows, detail=staged.place)
        )

    def has_load(self, load_id: str) -> bool:
        snapshot = self._version()
        if not snapshot.generation:
            return False
        partitions = self._partitions(
            snapshot, f"{_LOAD_COLUMN}={validate_load_id(load_id)}"
        ).collect()
        is_committed = any(
            int(_parse_partition_path(p)[_COMMIT_COLUMN]) <= snapshot.commit
            for (p,) in partitions
        )
        return is_committed or storage.exists(
            self.spark, f"{self.folder}/retired/{load_id}"
        )

    def count_load(self, load_id: str) -> int:
        return self._visible_rows().filter(F.col(_LOAD_COLUMN) == load_id).count()

    def live_folders(self) -> DataFrame:
        """Return the ``folder`` of each visible partition, relative to the table root."""
        return self._visible_folders(self._version())

    def registered_writes(self) -> DataFrame:
        """Return the ``write_id`` of each visible or hidden partition in the current generation."""
        write_id = F.regexp_extract("partition", f"/{_WRITE_COLUMN}=([^/]+)", 1)
        return self._partitions(self._version()).select(write_id.alias("write_id"))

    def leases(self) -> LeaseStore:
        return FileLeaseStore(self.spark, f"{self.folder}/writers")

    def record(self, entry: Entry) -> None:
        path = f"{self.folder}/journal/{storage.new_id()}.json"
        storage.write_text(self.spark, path, json.dumps(vars(entry), default=str))

    def journal(self) -> DataFrame:
        path = f"{self.folder}/journal"
        if not storage.exists(self.spark, path):
            return create_local_df(self.spark, [], JOURNAL_DDL)
        # Ignore entries truncated by an interrupted write.
        return self.spark.read.schema(JOURNAL_DDL).json(path, mode="DROPMALFORMED")

    def pin(self, entry: Entry) -> None:
        self.record(entry)
        text = json.dumps(vars(entry), default=str)
        storage.write_text(self.spark, self._pinned(entry.action), text)

    def latest_entry(self, action: str) -> Entry | None:
        if not storage.exists(self.spark, self._pinned(action)):
            return None
        try:
            values = json.loads(storage.read_text(self.spark, self._pinned(action)))
        except json.JSONDecodeError:
            return None
        return Entry(
            **values | {"recorded_at": datetime.fromisoformat(values["recorded_at"])}
        )

    def _pinned(self, action: str) -> str:
        return f"{self.folder}/pinned/{quote(action, safe='')}.json"

    def _store(self, generation: int) -> str:
        return f"{quoted(self.name.namespace)}.{quoted(f'{self.name.table}__g{generation}')}"

    def _properties(self) -> dict[str, str]:
        if not self.exists():
            return {}
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._view}").collect())
        if "loadbay.version" not in properties:
            raise SetupError(
                f"{self.name} exists but was not created as a CatalogTable"
            )
        return properties

    def _version(self) -> _Snapshot:
        """Return the current snapshot. Generation 0 means the table does not exist."""
        return _Snapshot(**json.loads(self._properties().get("loadbay.version", "{}")))

    def _is_visible(self, snapshot: _Snapshot) -> str:
        """Build the SQL predicate that selects the snapshot's visible partitions."""
        when_clauses = (
            f"WHEN {sql_string_literal(day)} THEN {commit}"
            for day, commit in snapshot.replaced_at.items()
        )
        day_expr = (
            f"coalesce(string({quoted(self.day_column or '')}), '{_NULL_PARTITION}')"
        )
        min_commit = (
            f"CASE {day_expr} {' '.join(when_clauses)} ELSE 0 END"
            if snapshot.replaced_at
            else "0"
        )
        return f"{_COMMIT_COLUMN} >= {min_commit} AND {_COMMIT_COLUMN} <= {snapshot.commit}"

    def _visible_rows(self) -> DataFrame:
        snapshot = self._version()
        return self.spark.table(self._store(snapshot.generation)).filter(
            self._is_visible(snapshot)
        )

    def _partitions(self, snapshot: _Snapshot, partition_spec: str = "") -> DataFrame:
        if not snapshot.generation:
            return create_local_df(self.spark, [], "partition string")
        clause = _partition_clause(partition_spec) if partition_spec else ""
        return self.spark.sql(
            f"SHOW PARTITIONS {self._store(snapshot.generation)} {clause}"
        )

    def _visible_folders(self, snapshot: _Snapshot) -> DataFrame:
        values = F.str_to_map("partition", F.lit("/"), F.lit("="))
        day_cols = (
            [values[self.day_column].alias(self.day_column)] if self.day_column else []
        )
        folder = F.regexp_replace("partition", r"\A[^/]*/", "").alias("_folder")
        commit = values[_COMMIT_COLUMN].cast("int").alias(_COMMIT_COLUMN)
        partitions_df = self._partitions(snapshot).select(commit, *day_cols, folder)
        return (
            partitions_df.filter(self._is_visible(snapshot))
            .select("_folder")
            .toDF("folder")
        )

    def _visible_partitions(self, snapshot: _Snapshot) -> list[str]:
        return [folder for (folder,) in self._visible_folders(snapshot).collect()]

    def _staged_partitions(self, staged: Staged) -> list[str]:
        """List the staged partitions. An empty load gets one empty partition to register its ID."""
        if not self.day_column:
            return [staged.place]
        folders = storage.glob(
            self.spark, f"{self.folder}/{staged.place}/{self.day_column}=*"
        )
        days = [folder.rsplit("=", 1)[1] for folder in folders] or [_NULL_PARTITION]
        return [f"{staged.place}/{self.day_column}={day}" for day in days]

    def _add_partitions(self, snapshot: _Snapshot, partitions: list[str]) -> None:
        for batch in batched(partitions, _PARTITIONS_PER_BATCH):
            clauses = " ".join(
                f"{_partition_clause(f'{_COMMIT_COLUMN}={snapshot.commit}/{folder}')} "
                f"LOCATION {sql_string_literal(f'{self.folder}/{folder}')}"
                for folder in batch
            )
            external_table = self._store(snapshot.generation)
            self.spark.sql(f"ALTER TABLE {external_table} ADD IF NOT EXISTS {clauses}")

    def _confirm(self, lease: int | None) -> None:
        """Renew the lease so it does not expire during the next operation."""
        if lease is not None and not self.leases().renew(lease):
            raise self._stale()

    def _commit(
        self,
        snapshot: _Snapshot,
        staged: Staged,
        new_partitions: list[str],
        days: set[str],
    ) -> None:
        """Publish new partitions and hide the older ones for ``days``, leaving others unchanged."""
        commit = snapshot.commit + 1
        replaced_at = snapshot.replaced_at | dict.fromkeys(sorted(days), commit)
        # An interrupted writer may have left orphaned partitions under this commit number.
        has_orphans = bool(
            self._partitions(snapshot, f"{_COMMIT_COLUMN}={commit}").collect()
        )
        if (
            has_orphans
            or commit > _MAX_COMMITS
            or len(replaced_at) > _MAX_REPLACED_DAYS
        ):
            next_snapshot = replace(snapshot, replaced_at=replaced_at)
            retained_partitions = self._visible_partitions(next_snapshot)
            self._switch(
                snapshot,
                staged.layout,
                retained_partitions + new_partitions,
                staged.lease,
            )
        else:
            next_snapshot = _Snapshot(snapshot.generation, commit, replaced_at)
            self._confirm(staged.lease)
            self._add_partitions(next_snapshot, new_partitions)
            self._show(next_snapshot, staged.layout, staged.lease)

    def _switch(
        self,
        snapshot: _Snapshot,
        schema: StructType,
        partitions: list[str],
        lease: int | None,
        forgotten: str | None = None,
    ) -> None:
        """Publish a new generation with exactly these partitions. Readers see an atomic swap."""
        self._confirm(lease)
        retained_write_ids = {
            _parse_partition_path(partition)[_WRITE_COLUMN] for partition in partitions
        }
        current_specs = (
            _parse_partition_path(partition)
            for (partition,) in self._partitions(snapshot).collect()
        )
        load_id_by_write = {
            p[_WRITE_COLUMN]: p[_LOAD_COLUMN]
            for p in current_specs
            if int(p[_COMMIT_COLUMN]) <= snapshot.commit
        }
        for write_id in load_id_by_write.keys() - retained_write_ids:
            load_id = (
                "_taken_back"
                if load_id_by_write[write_id] == forgotten
                else load_id_by_write[write_id]
            )
            storage.create_if_absent(
                self.spark, f"{self.folder}/retired/{load_id}/{write_id}"
            )

        next_snapshot = _Snapshot(snapshot.generation + 1)
        partition_cols = [
            _COMMIT_COLUMN,
            _WRITE_COLUMN,
            _LOAD_COLUMN,
            *([quoted(self.day_column)] if self.day_column else []),
        ]
        self._drop_store(next_snapshot.generation)
        self.spark.sql(
            f"CREATE TABLE {self._store(next_snapshot.generation)} "
            f"({schema.toDDL()}, {_COMMIT_COLUMN} int, {_WRITE_COLUMN} string, {_LOAD_COLUMN} string) "
            f"USING parquet PARTITIONED BY ({', '.join(partition_cols)}) LOCATION {sql_string_literal(self.folder)}"
        )
        self._add_partitions(next_snapshot, partitions)
        self._show(next_snapshot, schema, lease)
        # Keep the generation that was just replaced registered for in-flight queries.
        self._drop_store(snapshot.generation - 1)

    def _show(self, snapshot: _Snapshot, schema: StructType, lease: int | None) -> None:
        self._confirm(lease)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._view} TBLPROPERTIES ("
            f"'loadbay.version' = {sql_string_literal(json.dumps(vars(snapshot)))}, "
            f"'loadbay.day_column' = {sql_string_literal(self.day_column or '')}) "
            f"AS SELECT {', '.join(map(quoted, schema.names))} "
            f"FROM {self._store(snapshot.generation)} WHERE {self._is_visible(snapshot)}"
        )

    def _drop_store(self, generation: int) -> None:
        """Drop a generation's external table without deleting its data files."""
        if generation > 0 and self.spark.catalog.tableExists(self._store(generation)):
            self.spark.sql(f"DROP TABLE {self._store(generation)}")
