"""Loads that merge incoming rows with the target's existing rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.frames import column, create_local_df
from loadbay.jobs.days import RewriteScope
from loadbay.jobs.load import LoadResult, with_writer_lock, load
from loadbay.operators.distribute import repeat_rows
from loadbay.operators.joins import join_lookup
from loadbay.operators.layouts import select_schema_columns
from loadbay.operators.reconcile import count_row_occurrences
from loadbay.products import PRODUCT_COLUMNS, with_create_date
from loadbay.reports.deliveries import get_latest_per_path
from loadbay.storage import ScratchSpace
from loadbay.targets import Target

PRODUCT_KEY = ["create_at", "sensor_serial"]


@with_writer_lock("target")
def append_missing_rows(source: DataFrame, target: Target) -> LoadResult:
    """Append the source rows missing from a target that has no key, preserving duplicate counts."""
    if not target.exists():
        return load(source, target, "append")
    existing = target.read()
    counts = count_row_occurrences(
        {"_wanted": select_schema_columns(source, existing.schema), "_held": existing}
    )
    missing = counts.withColumn("_wanted", F.col("_wanted") - F.col("_held")).drop(
        "_held"
    )
    return load(repeat_rows(missing, "_wanted"), target, "append")


@with_writer_lock("table")
def replace_by_key(
    table: Target,
    outdated: DataFrame,
    added: DataFrame,
    keys: Sequence[str],
    *,
    days_from: DataFrame | None = None,
    load_id: str | None = None,
) -> LoadResult:
    """Delete the rows whose keys are in ``outdated`` and insert ``added``, in one step.

    For a day-partitioned table, only the days in these two DataFrames are rewritten, so both must
    include the partition column. They are evaluated more than once and should be materialized or
    cheap. Pass a smaller DataFrame covering the same days as ``days_from`` to save a scan of each.
    """
    if not table.exists():
        return load(added, table, load_id=load_id)
    affected_dfs = [outdated, added] if days_from is None else [days_from]
    scope = RewriteScope.around(table, *affected_dfs)
    unchanged_rows = join_lookup(
        scope.rows(), outdated.select(*keys), keys, "left_anti"
    )
    return scope.replace(unchanged_rows.unionByName(added), load_id=load_id)


@with_writer_lock("target")
def upsert_products(
    rows: DataFrame,
    deliveries: DataFrame,
    target: Target,
    quarantine: Target,
    *,
    load_id: str | None = None,
) -> LoadResult:
    """Upsert delivered rows by sensor and creation time, so corrections replace existing rows.

    Input is deduplicated per key by latest file landing time, then highest ``file_id`` and
    ``row_no``; unlisted files rank oldest. Rows with incomplete keys are quarantined only once.
    """
    has_key = F.col("sensor_serial").isNotNull() & F.col("create_at").isNotNull()
    invalid_rows = rows.filter(~has_key)
    if quarantine.exists():
        invalid_rows = invalid_rows.join(
            quarantine.read(), ["file_id", "row_no"], "left_anti"
        )
    load(
        invalid_rows.withColumn("reason", F.lit("incomplete_key")), quarantine, "append"
    )

    value_columns = [name for name in PRODUCT_COLUMNS if name not in PRODUCT_KEY]
    latest_rows = (
        join_lookup(
            rows.filter(has_key),
            deliveries.select("file_id", "modified_at"),
            ["file_id"],
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.max(F.struct("modified_at", "file_id", "row_no", *value_columns)).alias(
                "latest"
            )
        )
        .select(*PRODUCT_KEY, "latest.*")
        .select(*PRODUCT_COLUMNS)
    )
    with ScratchSpace(target.spark) as scratch:
        if target.day_column:
            latest_rows, days = _materialize_with_days(
                with_create_date(latest_rows), target.day_column, scratch
            )
        else:
            latest_rows, days = scratch.keep(latest_rows), None
        return replace_by_key(
            target,
            latest_rows,
            latest_rows,
            PRODUCT_KEY,
            days_from=days,
            load_id=load_id,
        )


def _materialize_with_days(
    rows: DataFrame, day_column: str, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Materialize rows and collect their distinct days in one pass. Days must be non-null."""
    # Collect epoch days, as Java's calendar would shift very early dates on conversion to Python.
    materialized, epoch_days = scratch.keep_measured(
        rows, F.collect_set(F.unix_date(column(day_column)))
    )
    days = create_local_df(
        scratch.spark, [(epoch_day,) for epoch_day in epoch_days], "number int"
    )
    return materialized, days.select(
        F.date_from_unix_date("number").alias(day_column)
    ).coalesce(1)


@with_writer_lock("target")
def replace_redelivered_files(
    rows: DataFrame, deliveries: DataFrame, target: Target, versions: Target
) -> LoadResult | None:
    """Keep only the rows from each path's latest delivery. Return None if no delivery is newer.

    Rows are written with additional ``file_path`` and ``landing_date`` columns. If the target is
    partitioned by ``landing_date``, only the affected days are rewritten. ``versions`` tracks the
    latest delivery per path, including empty redeliveries that leave no rows in the target.
    """
    landing_date = F.col("modified_at").cast("date").alias("landing_date")
    incoming = deliveries.select("file_path", "modified_at", "file_id")
    existing = versions.read() if versions.exists() else incoming.limit(0)
    with ScratchSpace(target.spark) as scratch:
        latest_versions = scratch.keep(
            get_latest_per_path(existing.unionByName(incoming))
        )
        new_versions, n_new_versions = scratch.keep_measured(
            latest_versions.join(existing, "file_id", "left_anti"), F.count("*")
        )
        if not n_new_versions and target.exists():
            return None
        # Also delete the new versions' own rows, so retrying an interrupted run is idempotent.
        outdated = existing.join(new_versions, "file_path", "left_semi").unionByName(
            new_versions
        )
        files = new_versions.select("file_id", "file_path", landing_date)
        added = join_lookup(rows, files, ["file_id"], "inner")
        result = replace_by_key(
            target, outdated.select("file_path", landing_date), added, ["file_path"]
        )
        load(latest_versions, versions, "overwrite")
    return result
