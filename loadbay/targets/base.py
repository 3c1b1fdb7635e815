"""The storage-independent table interface used by load jobs."""

from __future__ import annotations

import json
import logging
import re
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay.errors import SetupError, StaleWriterError, TargetBusyError
from loadbay.storage import new_id
from loadbay.targets.leases import LeaseStore

log = logging.getLogger(__name__)

JOURNAL_DDL = (
    "load_id string, action string, n_rows bigint, seconds double, detail string, "
    "recorded_at timestamp_ntz"
)

_IDENTIFIER_PATTERN = re.compile(r"[a-z_][a-z0-9_]{0,62}")
_LOAD_ID_PATTERN = re.compile(r"[a-z0-9][a-z0-9_.-]{0,199}")


@dataclass(frozen=True)
class TableName:
    """A validated ``schema.table`` name, case-folded like an unquoted SQL identifier."""

    namespace: str
    table: str

    @classmethod
    def parse(cls, name: str, default_namespace: str) -> TableName:
        parts = name.lower().split(".")
        if len(parts) == 1:
            parts.insert(0, default_namespace)
        if len(parts) != 2 or not all(
            _IDENTIFIER_PATTERN.fullmatch(part) for part in parts
        ):
            raise SetupError(
                f"{name!r} is not a schema.table name of letters, digits and _"
            )
        return cls(*parts)

    def __str__(self) -> str:
        return f"{self.namespace}.{self.table}"


def validate_load_id(load_id: str) -> str:
    """Check that a load id is safe to use in directory names and SQL, and return it."""
    if not _LOAD_ID_PATTERN.fullmatch(load_id):
        raise SetupError(
            f"load id {load_id!r} may only have a-z, digits, '_', '.' and '-'"
        )
    return load_id


@dataclass(frozen=True)
class Staged:
    """Rows written durably to a target's staging location but not yet visible to readers.

    They can be published only while ``lease`` is still valid. Stored columns that are not in the
    ``layout`` schema never become part of the table.
    """

    load_id: str
    place: str
    layout: StructType
    n_rows: int
    lease: int | None = None

    def to_json(self) -> str:
        return json.dumps({**vars(self), "layout": self.layout.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> Staged:
        values = json.loads(text)
        return cls(**{**values, "layout": StructType.fromJson(values["layout"])})


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Entry:
    """A record in a target's journal."""

    load_id: str
    action: str
    n_rows: int | None = None
    seconds: float | None = None
    detail: str | None = None
    recorded_at: datetime = field(default_factory=_utc_now)


class Target(ABC):
    """A table that is written in two phases: stage the rows, then publish them.

    Publishing is atomic and also registers the load id. An interrupted load is therefore either
    fully committed or not at all, and ``has_load`` reports which. A target allows one writer at
    a time; see ``writing``. Readers are never blocked.
    """

    spark: SparkSession
    name: TableName

    # The date partition column, if any.
    day_column: str | None = None

    # The lease held by this handle, and how long a lease lasts without a heartbeat.
    lease: int | None = None
    lease_seconds: float = 240.0

    @contextmanager
    def writing(self, load_id: str | None = None) -> Iterator[Self]:
        """Acquire the lease and yield a handle with exclusive write access to the table.

        Raises ``TargetBusyError`` while another writer is active, and takes over from one with no
        heartbeat for ``lease_seconds``. A job that rewrites rows must enter this context before
        reading them. Rejected writes are recorded in the journal.
        """
        if self.lease is not None:
            yield self
            return
        try:
            writer, leases = copy(self), self.leases()
            writer.lease = self._take_lease(leases)
            with _lease_heartbeat(leases, writer.lease, self.lease_seconds / 8):
                yield writer
        except (TargetBusyError, StaleWriterError) as error:
            self.record(Entry(load_id or new_id(), "refused", detail=str(error)))
            raise

    def has_writer(self) -> bool:
        """Return whether a writer holds the lease and could still publish."""
        return self.leases().current()[1] is not None

    def dismiss_writer(self) -> None:
        """Revoke the current writer's lease immediately so it can no longer publish."""
        self._dismiss(self.leases(), 0.0)

    def _dismiss(self, leases: LeaseStore, timeout_seconds: float) -> None:
        lease, heartbeat_age = leases.current()
        if heartbeat_age is not None and max(heartbeat_age, 0.0) >= timeout_seconds:
            leases.revoke(lease)
            self.record(Entry(new_id(), "writer_dismissed", seconds=heartbeat_age))

    def _take_lease(self, leases: LeaseStore) -> int:
        for _ in range(2):
            lease, heartbeat_age = leases.current()
            if heartbeat_age is None and leases.take(lease):
                return lease
            self._dismiss(leases, self.lease_seconds)
        raise TargetBusyError(f"another writer is at work on {self.name}")

    def _stale(self) -> StaleWriterError:
        return StaleWriterError(f"another writer has taken over {self.name}")

    @abstractmethod
    def leases(self) -> LeaseStore: ...

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def layout(self) -> StructType: ...

    @abstractmethod
    def read(self) -> DataFrame: ...

    @abstractmethod
    def count(self) -> int: ...

    @abstractmethod
    def stage(self, df: DataFrame, load_id: str) -> Staged:
        """Write ``df`` to staging, hidden from readers, creating the namespace if needed."""

    @abstractmethod
    def parallel_writers(self) -> list[Target]:
        """Return handles on this table for staging small loads concurrently, one per handle."""

    @abstractmethod
    def read_staged(self, staged: Staged) -> DataFrame: ...

    @abstractmethod
    def count_staged(self, staged: Staged, by: str) -> DataFrame:
        """Return the staged row count, ``n_rows``, grouped by the bigint column ``by``."""

    @abstractmethod
    def append(self, staged: Staged) -> None:
        """Append staged rows to the existing table without changing its definition."""

    @abstractmethod
    def replace(self, staged: Staged) -> None:
        """Overwrite the table with the staged rows and schema, creating it if needed."""

    @abstractmethod
    def discard(self, staged: Staged) -> None:
        """Discard staged rows that will never be published."""

    @abstractmethod
    def has_load(self, load_id: str) -> bool:
        """Return whether the load was published and not rolled back, even if since rewritten."""

    @abstractmethod
    def count_load(self, load_id: str) -> int:
        """Return the number of rows added to the table by a load that was just published."""

    @abstractmethod
    def record(self, entry: Entry) -> None:
        """Append an entry to the table's durable journal."""

    @abstractmethod
    def journal(self) -> DataFrame:
        """Return every recorded ``Entry``, in no particular order."""

    def pin(self, entry: Entry) -> None:
        """Record an entry so that ``latest_entry`` finds it without scanning the whole journal."""
        self.record(entry)

    @abstractmethod
    def latest_entry(self, action: str) -> Entry | None:
        """Return the most recently pinned entry for this action."""


@contextmanager
def _lease_heartbeat(
    leases: LeaseStore, lease: int, every_seconds: float
) -> Iterator[None]:
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(every_seconds):
            try:
                leases.renew(lease)
            except Exception:
                log.exception("a lease could not be renewed")

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        leases.release(lease)
