"""Overwrite selected partitions of a day-partitioned table without reading or writing the rest."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import SetupError
from loadbay.frames import column, union_all
from loadbay.functions.times import is_in_days
from loadbay.jobs.load import (
    LoadResult,
    StagedLoad,
    discarded_on_error,
    with_writer_lock,
    load,
    check_row_count,
)
from loadbay.operators.layouts import select_schema_columns
from loadbay.operators.reconcile import compare_fingerprints, compute_fingerprints
from loadbay.storage import ScratchSpace, new_id
from loadbay.targets import CatalogTable, Entry, Target


def collect_distinct_days(rows: DataFrame, day_column: str) -> list[date | None]:
    """Collect the distinct days to the driver. The date range bounds the size of the result."""
    return [day for (day,) in rows.select(column(day_column)).distinct().collect()]


@with_writer_lock("table")
def overwrite_days(
    rows: DataFrame,
    table: CatalogTable,
    *,
    also: Sequence[date | None] = (),
    load_id: str | None = None,
    expected_rows: int | None = None,
) -> LoadResult:
    """Overwrite the day partitions present in ``rows`` and clear those in ``also``, in one step."""
    _require_day_partitioning(table)
    if not table.exists():
        return load(rows, table, load_id=load_id, expected_rows=expected_rows)
    if load_id and table.has_load(load_id):
        return LoadResult(load_id, "already_loaded")
    load_id = load_id or new_id()
    pending = StagedLoad.stage(rows, table, "append", load_id)
    with discarded_on_error(pending):
        check_row_count(pending.staged.n_rows, expected_rows)
    table.replace_days(pending.staged, also)
    result = LoadResult(
        load_id, "written", pending.staged.n_rows, time.monotonic() - pending.began
    )
    table.record(Entry(load_id, "replace_days", result.rows_written, result.seconds))
    return result


@with_writer_lock("table")
def repair_days(source: DataFrame, table: CatalogTable) -> DataFrame:
    """Reload only the source days whose rows differ from those in the table.

    Days are compared by fingerprint, so matching days are scanned but not shuffled or written.
    Returns ``source_rows``, ``rows_before`` and ``outcome`` for each day. The outcome is intact,
    reloaded, added, or kept (the day is not in the source).
    """
    _require_day_partitioning(table)
    source, day_column = select_schema_columns(source, table.layout()), table.day_column
    fingerprints = (
        compute_fingerprints(df, [day_column]) for df in (source, table.read())
    )
    outcome = (
        F.when(F.col("is_same"), "intact")
        .when(F.col("source_rows") == 0, "kept")
        .when(F.col("target_rows") == 0, "added")
        .otherwise("reloaded")
    )
    report = ScratchSpace(table.spark).keep(
        compare_fingerprints(*fingerprints).select(
            day_column,
            "source_rows",
            F.col("target_rows").alias("rows_before"),
            outcome.alias("outcome"),
        )
    )
    mismatched_days = report.filter(F.col("outcome").isin("added", "reloaded"))
    if rows_per_day := dict(
        mismatched_days.select(day_column, "source_rows").collect()
    ):
        rows = source.filter(is_in_days(column(day_column), rows_per_day))
        overwrite_days(rows, table, expected_rows=sum(rows_per_day.values()))
    return report


@dataclass(frozen=True)
class RewriteScope:
    """The day partitions that a change must rewrite. ``days=None`` means the whole table."""

    table: Target
    days: Sequence[date | None] | None

    @classmethod
    def around(cls, table: Target, *affected_dfs: DataFrame) -> RewriteScope:
        """Scope to the days in ``affected_dfs``, or the whole table if not partitioned by day."""
        if not table.day_column:
            return cls(table, None)
        days = union_all(df.select(column(table.day_column)) for df in affected_dfs)
        return cls(table, collect_distinct_days(days, table.day_column))

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to this scope."""
        if self.days is None:
            return rows
        return rows.filter(is_in_days(column(self.table.day_column), self.days))

    def rows(self) -> DataFrame:
        return self.select(self.table.read())

    def replace(
        self,
        rows: DataFrame,
        *,
        load_id: str | None = None,
        expected_rows: int | None = None,
    ) -> LoadResult:
        load_options = {"load_id": load_id, "expected_rows": expected_rows}
        if self.days is None:
            return load(rows, self.table, "overwrite", **load_options)
        return overwrite_days(rows, self.table, also=self.days, **load_options)


def _require_day_partitioning(table: Target) -> None:
    if not table.day_column:
        raise SetupError(f"{table.name} is not stored by day")
