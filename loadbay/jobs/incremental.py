"""Incremental loads that process only new deliveries.

``deliveries`` lists the landed files by ``file_path``, ``size_bytes`` and ``modified_at``.
``rows`` holds their contents and joins to them on ``file_id``, or is None if ``deliveries`` is a
landing folder listing. Rows from unlisted files are not loaded.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions.times import at_hour, next_run_day, utc_now
from loadbay.jobs.load import LoadResult, with_writer_lock, load
from loadbay.jobs.receipts import load_with_receipts, settle
from loadbay.operators.joins import join_lookup
from loadbay.operators.layouts import select_schema_columns
from loadbay.products import RUN_HOUR
from loadbay.reports.deliveries import DELIVERY_KEY, with_manifest_flag
from loadbay.sources.landing import LandedFiles
from loadbay.storage import ScratchSpace, new_id
from loadbay.targets import CatalogTable, Target


@with_writer_lock("target")
def load_unrecorded_deliveries(
    rows: DataFrame | None,
    deliveries: DataFrame,
    target: Target,
    manifest: Target,
    layout: StructType,
    *,
    target_name: str | None = None,
) -> LoadResult | None:
    """Append and record deliveries missing from the manifest. Return None if there are none.

    A delivery is identified by path, size and modification time, never by content.
    ``target_name`` overrides the name used for the target in the manifest.
    """
    target_name = target_name or str(target.name)
    settle(target, manifest)
    if manifest.exists():
        flagged = with_manifest_flag(deliveries, manifest.read(), target_name)
        deliveries = flagged.filter(~F.col("in_manifest"))
    with ScratchSpace(target.spark) as scratch:
        pending, n_pending = scratch.keep_measured(deliveries, F.count("*"))
        if not n_pending:
            return None
        new_rows, _ = fetch_deliveries(rows, pending, layout, scratch)
        manifest_entries = pending.select(
            F.lit(target_name).alias("target_name"),
            *DELIVERY_KEY,
            utc_now().alias("loaded_at"),
        )
        return load_with_receipts(new_rows, target, manifest_entries, manifest)


@with_writer_lock("target")
def run_daily_loads(
    rows: DataFrame | None,
    deliveries: DataFrame,
    target: Target,
    run_log: Target,
    layout: StructType,
    *,
    first_run: date | None = None,
    last_run: date | None = None,
) -> LoadResult | None:
    """Execute the daily runs from ``first_run`` to ``last_run`` that are not in the run log.

    A delivery belongs to the first 01:00 run strictly after it landed. The range defaults to the
    first and last runs that have a delivery; pass the same date twice for a single run. All
    pending runs are written in one pass. Returns None if no run is pending.
    """
    settle(target, run_log)
    run_day = next_run_day(F.col("modified_at"), RUN_HOUR)
    scheduled_files = deliveries.withColumn("run_at", at_hour(run_day, F.lit(RUN_HOUR)))
    start = F.coalesce(F.lit(first_run).cast("date"), F.min(run_day))
    end = F.coalesce(F.lit(last_run).cast("date"), F.max(run_day))
    days = deliveries.select(
        F.explode(F.when(start <= end, F.sequence(start, end))).alias("day")
    )
    pending_runs = days.select(at_hour(F.col("day"), F.lit(RUN_HOUR)).alias("run_at"))
    if run_log.exists():
        completed_runs = run_log.read().filter(F.col("target_name") == str(target.name))
        pending_runs = pending_runs.join(completed_runs, "run_at", "left_anti")

    with ScratchSpace(target.spark) as scratch:
        pending_runs, n_pending = scratch.keep_measured(pending_runs, F.count("*"))
        if not n_pending and run_log.exists():
            return None
        pending_files = scratch.keep(
            join_lookup(scheduled_files, pending_runs, ["run_at"], "left_semi")
        )
        new_rows, files = fetch_deliveries(rows, pending_files, layout, scratch)
        n_rows = F.zeroifnull(F.sum("n_rows")).alias("n_rows")
        run_stats = (
            pending_runs.unionByName(files, allowMissingColumns=True)
            .groupBy(F.lit(str(target.name)).alias("target_name"), "run_at")
            .agg(F.count("file_path").alias("n_files"), n_rows)
        )
        return load_with_receipts(new_rows, target, run_stats, run_log)


def fetch_deliveries(
    rows: DataFrame | None,
    deliveries: DataFrame,
    layout: StructType,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of the materialized ``deliveries``, and the deliveries with ``n_rows``.

    For a folder source, only the selected files are opened, regardless of their number, and each
    is validated against the schema. For a table source, only their ``file_id`` range is scanned.
    """
    if rows is None:
        files = LandedFiles.open(deliveries, scratch)
        counts = files.footers.select("file_path", "n_rows")
        return files.checked_rows(layout).drop("file_path"), deliveries.join(
            counts, "file_path"
        )
    min_id, max_id = deliveries.select(F.min("file_id"), F.max("file_id")).first()
    rows_in_range = rows.filter(F.col("file_id").between(min_id, max_id))
    matched = join_lookup(
        rows_in_range, deliveries.select("file_id"), ["file_id"], "left_semi"
    )
    counts = rows_in_range.groupBy("file_id").agg(F.count("*").alias("n_rows"))
    return select_schema_columns(matched, layout), deliveries.join(
        counts, "file_id", "left"
    )


def daily_run_report(run_log: DataFrame) -> DataFrame:
    """Return the run log with ``target_rows``, the cumulative row count per target."""
    cumulative_window = Window.partitionBy("target_name").orderBy("run_at")
    return run_log.withColumn("target_rows", F.sum("n_rows").over(cumulative_window))


def load_with_file_audit(
    rows: DataFrame,
    deliveries: DataFrame,
    target: CatalogTable,
    audit: Target,
    *,
    load_id: str | None = None,
) -> LoadResult:
    """Append product rows with their ``file_id``, then read the target back to audit each file.

    The ``outcome`` is loaded, empty, or unlisted (the file is not in ``deliveries``).
    """
    load_id = load_id or new_id()
    result = load(rows, target, "append", load_id=load_id)
    file_stats = (
        target.read_with_load_id()
        .filter(F.col("load_id") == load_id)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("create_at").alias("first_created"),
            F.max("create_at").alias("last_created"),
        )
    )
    outcome = (
        F.when(F.col("file_path").isNull(), "unlisted")
        .when(F.col("n_rows") == 0, "empty")
        .otherwise("loaded")
    )
    audit_entries = (
        deliveries.select("file_id", "file_path")
        .join(file_stats, "file_id", "full")
        .fillna({"n_rows": 0})
        .withColumns(
            {"outcome": outcome, "load_id": F.lit(load_id), "audited_at": utc_now()}
        )
    )
    load(audit_entries, audit, "append", load_id=load_id)
    return result
