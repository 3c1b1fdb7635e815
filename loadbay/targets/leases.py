"""Leases that enforce a single writer per table, including across processes.

A writer holds a numbered lease and renews it while running. The next writer permanently revokes
an expired lease, and the previous holder detects this when it tries to publish.
"""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from loadbay import storage
from loadbay.connection import Database, Transaction

LEASES_DDL = (
    '"table_name" VARCHAR(63) PRIMARY KEY, "lease" BIGINT NOT NULL, "renewed_ms" BIGINT'
)


class LeaseStore(ABC):
    """Storage backend for a table's leases."""

    @abstractmethod
    def current(self) -> tuple[int, float | None]:
        """Return the current lease number and the seconds since renewal (None if not held)."""

    @abstractmethod
    def take(self, lease: int) -> bool:
        """Try to acquire the lease. Return False if another writer acquired it first."""

    @abstractmethod
    def renew(self, lease: int) -> bool:
        """Renew the lease. Return False if it has been revoked."""

    @abstractmethod
    def revoke(self, lease: int) -> None: ...

    @abstractmethod
    def release(self, lease: int) -> None: ...


@dataclass(frozen=True)
class FileLeaseStore(LeaseStore):
    """Stores each held lease as an empty numbered file, with a separate marker for revocation."""

    spark: SparkSession
    folder: str

    def current(self) -> tuple[int, float | None]:
        lease = next(number for number in count(1) if not self._is_revoked(number))
        return lease, storage.seconds_since_modified(self.spark, self._path(lease))

    def take(self, lease: int) -> bool:
        if acquired := storage.create_if_absent(self.spark, self._path(lease)):
            storage.register_owned_path(self._path(lease))
        return acquired

    def renew(self, lease: int) -> bool:
        storage.touch(self.spark, self._path(lease))
        return not self._is_revoked(lease)

    def revoke(self, lease: int) -> None:
        storage.create_if_absent(self.spark, f"{self._path(lease)}.revoked")

    def release(self, lease: int) -> None:
        storage.remove_owned_path(self.spark, self._path(lease))

    def _is_revoked(self, lease: int) -> bool:
        return storage.exists(self.spark, f"{self._path(lease)}.revoked")

    def _path(self, lease: int) -> str:
        return f"{self.folder}/{lease}"


@dataclass(frozen=True)
class DatabaseLeaseStore(LeaseStore):
    """Stores one row per table, which a publish transaction can check and lock in one statement."""

    spark: SparkSession
    database: Database
    registry: str
    table: str

    def current(self) -> tuple[int, float | None]:
        query = f'SELECT {{}} FROM {self.registry} WHERE "table_name" = ?'
        with self.database.transaction(self.spark) as txn:
            lease = txn.number(query.format('"lease"'), self.table)
            renewed_ms = txn.number(query.format('"renewed_ms"'), self.table)
        return lease or 1, time.time() - renewed_ms / 1000 if renewed_ms else None

    def take(self, lease: int) -> bool:
        try:
            with self.database.transaction(self.spark) as txn:
                if lease > 1:
                    return self._update(
                        txn, lease, f'"renewed_ms" = {_now_ms()}', "IS NULL"
                    )
                txn.execute(
                    f"INSERT INTO {self.registry} VALUES (?, 1, {_now_ms()})",
                    self.table,
                )
                return True
        except Py4JJavaError:
            if self.current() == (lease, None):
                raise
            return False

    def renew(self, lease: int) -> bool:
        with self.database.transaction(self.spark) as txn:
            return self.renew_within(txn, lease)

    def renew_within(self, txn: Transaction, lease: int) -> bool:
        return self._update(txn, lease, f'"renewed_ms" = {_now_ms()}')

    def revoke(self, lease: int) -> None:
        with self.database.transaction(self.spark) as txn:
            self._update(txn, lease, '"lease" = "lease" + 1, "renewed_ms" = NULL')

    release = revoke

    def _update(
        self,
        txn: Transaction,
        lease: int,
        set_clause: str,
        null_check: str = "IS NOT NULL",
    ) -> bool:
        condition = (
            f'"table_name" = ? AND "lease" = {lease} AND "renewed_ms" {null_check}'
        )
        return (
            txn.execute(
                f"UPDATE {self.registry} SET {set_clause} WHERE {condition}", self.table
            )
            > 0
        )


def _now_ms() -> int:
    return time.time_ns() // 10**6
