"""Maintenance jobs for loaded tables and landed files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import CheckFailedError
from loadbay.frames import column, run_concurrently
from loadbay.jobs.days import RewriteScope, collect_distinct_days, overwrite_days
from loadbay.jobs.load import with_writer_lock, load
from loadbay.jobs.receipts import RECEIPTS_IN
from loadbay.operators.joins import join_lookup
from loadbay.products import create_date
from loadbay.storage import ScratchSpace, new_id
from loadbay.targets import CatalogTable, Entry, Target
from loadbay.targets.parquet_files import write_compacted_files

COMPACTED_ROWS_PER_FILE = 100_000


@with_writer_lock("target")
def remove_repeats(target: Target, removal_log: Target) -> int:
    """Deduplicate the target on all columns and return the number of rows removed.

    Each duplicated row is appended to ``removal_log`` with ``copies_removed`` and the ``load_id``.
    The log is written first, so an interrupted run loses neither rows nor duplicate counts.
    For a table partitioned by day, only the partitions with duplicates are rewritten.
    """
    target_df = target.read()
    load_id = new_id()
    copies_removed = F.col("copies_removed")
    duplicate_count = (F.count("*") - 1).alias("copies_removed")
    counts_df = target_df.groupBy(*map(column, target_df.columns)).agg(duplicate_count)
    with ScratchSpace(target.spark) as scratch:
        counts_df, n_removed = scratch.keep_measured(
            counts_df, F.coalesce(F.sum(copies_removed), F.lit(0))
        )
        duplicates_df = counts_df.filter(copies_removed > 0).withColumn(
            "load_id", F.lit(load_id)
        )
        load(duplicates_df, removal_log, "append", load_id=load_id)
        if n_removed:
            scope = RewriteScope.around(target, duplicates_df)
            scope.replace(
                scope.select(counts_df).drop("copies_removed"), load_id=load_id
            )
    target.record(Entry(load_id, "repeats_removed", n_removed))
    return n_removed


@with_writer_lock("table")
def take_back_load(table: CatalogTable, load_id: str) -> int:
    """Roll back a load without reading its source or rewriting files, and return its row count.

    The load ID and its receipts are also removed, so the load can be rerun. A load cannot be
    rolled back once a later overwrite or merge has rewritten its rows.
    """
    n_rows = table.count_load(load_id)
    if table.remove_load(load_id):
        table.record(Entry(load_id, "taken_back", n_rows))
    if not table.has_load(load_id):
        is_receipts_entry = (F.col("load_id") == load_id) & F.col("detail").startswith(
            RECEIPTS_IN
        )
        for (detail,) in (
            table.journal()
            .filter(is_receipts_entry)
            .select("detail")
            .distinct()
            .collect()
        ):
            CatalogTable(table.spark, detail.removeprefix(RECEIPTS_IN)).remove_load(
                load_id
            )
    return n_rows


@with_writer_lock("target")
def archive_expired(target: Target, archive: CatalogTable, cutoff: datetime) -> int:
    """Move products that expire before ``cutoff`` to the archive and return the number moved.

    The archive is committed first, so an interrupted run loses no data. If the target commit did
    not follow, the next run first rolls back that archive load to avoid duplicates. For a target
    partitioned by day, only the partitions with expired products are rewritten.
    """
    last_move = archive.latest_entry(f"moving from {target.name}")
    if (
        last_move
        and archive.has_load(last_move.load_id)
        and not target.has_load(last_move.load_id)
    ):
        take_back_load(archive, last_move.load_id)

    target_df, load_id = target.read(), new_id()
    is_expired = F.col("product_expire") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    archive.pin(Entry(load_id, f"moving from {target.name}", detail=cutoff.isoformat()))
    n_moved = load(
        target_df.filter(is_expired), archive, "append", load_id=load_id
    ).rows_written
    if n_moved:
        scope = RewriteScope.around(target, target_df.filter(is_expired))
        retained_df = scope.rows().filter(
            ~is_expired | F.col("product_expire").isNull()
        )
        scope.replace(
            retained_df, load_id=load_id, expected_rows=scope.rows().count() - n_moved
        )
    return n_moved


@with_writer_lock("summary")
def refresh_daily_summary(
    appended: DataFrame,
    load_id: str,
    sensor_totals: CatalogTable,
    summary: CatalogTable,
) -> None:
    """Incrementally refresh the totals per day and department for one appended load.

    Distinct sensor counts are not additive, so ``sensor_totals`` stores per-sensor totals for
    each load. The affected days are recomputed from that table without reading the target.
    Both tables are partitioned by ``create_date``. The refresh is idempotent per load.
    """
    totals_df = appended.groupBy(create_date(), "department_name", "sensor_serial").agg(
        F.count("*").alias("n_rows"), F.max("create_at").alias("last_created")
    )
    load(totals_df, sensor_totals, "append", load_id=load_id)
    stored_totals_df = sensor_totals.read_with_load_id().filter(
        F.col("load_id") == load_id
    )
    summary_df = (
        sensor_totals.read_days(collect_distinct_days(stored_totals_df, "create_date"))
        .groupBy("create_date", "department_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("sensor_serial").alias("n_sensors"),
            F.max("last_created").alias("last_created"),
        )
    )
    overwrite_days(summary_df, summary)


def compact_by_landing_day(
    df: DataFrame,
    deliveries_df: DataFrame,
    output_dir: str,
    rows_per_file: int = COMPACTED_ROWS_PER_FILE,
) -> DataFrame:
    """Compact small delivery files into a new directory, using the fewest files per landing day.

    Rows from unlisted files go to the null partition. Returns write stats per ``landing_date``.
    """
    spark = df.sparkSession
    file_dates_df = deliveries_df.select(
        "file_id", F.col("modified_at").cast("date").alias("landing_date")
    )
    dated_df = join_lookup(df, file_dates_df, ["file_id"])
    write_compacted_files(dated_df, output_dir, "landing_date", rows_per_file)

    compacted_df = spark.read.schema(dated_df.schema).parquet(output_dir)
    n_input_rows, n_output_rows = run_concurrently(spark, df.count, compacted_df.count)
    if n_input_rows != n_output_rows:
        raise CheckFailedError(
            f"{n_input_rows} rows were compacted into {n_output_rows}"
        )
    output_file = F.col("_metadata.file_name").alias("output_file")
    output_stats_df = (
        compacted_df.groupBy("landing_date", output_file)
        .count()
        .groupBy("landing_date")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_output_files"),
            F.max("count").alias("largest_file_rows"),
        )
    )
    n_source_files = F.count_distinct("file_id").alias("n_source_files")
    input_stats_df = compacted_df.groupBy(F.col("landing_date").alias("day")).agg(
        n_source_files
    )
    stats_df = input_stats_df.join(
        output_stats_df, F.col("day").eqNullSafe(F.col("landing_date"))
    )
    return stats_df.drop("landing_date").withColumnRenamed("day", "landing_date")
