"""Plans for incremental loads and table maintenance on an existing target."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.frames import union_all
from loadbay.jobs import days, incremental, merges, upkeep
from loadbay.jobs.load import load
from loadbay.operators.joins import join_lookup
from loadbay.plans.checking import ROW_OCCURRENCES_SQL
from loadbay.plans.sandbox import Sandbox
from loadbay.plans.tables import (
    FEED_POSITION_COLUMNS,
    PRODUCT_COLUMNS_SQL,
    read_products,
    read_table,
    read_tables,
)
from loadbay.products import (
    PRODUCT_COLUMNS,
    PRODUCT_LAYOUT,
    PRODUCT_TABLE,
    with_create_date,
)

# Time of the last daily run already reflected in ``product_master``.
LAST_RUN = datetime(2025, 3, 14, 1)

IN_MANIFEST_SQL = f"""
EXISTS (SELECT 1 FROM load_manifest m
        WHERE m.target_name = '{PRODUCT_TABLE}' AND m.file_path = source_files.file_path
          AND m.size_bytes = source_files.size_bytes AND m.modified_at = source_files.modified_at)
"""

DAILY_RUNS_SQL = """
WITH landed AS (
    SELECT file_id, (modified_at - INTERVAL 1 HOUR)::DATE + INTERVAL 25 HOUR AS run_at
    FROM source_files
), due AS (
    SELECT unnest(generate_series(min(run_at), max(run_at), INTERVAL 1 DAY)) AS run_at FROM landed
)
SELECT run_at, count(DISTINCT file_id) AS n_files, count(row_no) AS n_rows,
       (sum(count(row_no)) OVER (ORDER BY run_at))::BIGINT AS target_rows
FROM due LEFT JOIN landed USING (run_at) LEFT JOIN product_feed USING (file_id) GROUP BY run_at
"""


def daily_catch_up_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all pending daily runs and return a per-run report from the run log."""
    feed_df, deliveries_df = read_tables(
        spark, data_dir, "product_feed", "source_files"
    )
    sandbox = Sandbox(spark)
    target = sandbox.table("product_master")
    run_log = sandbox.table("daily_runs")
    incremental.run_daily_loads(feed_df, deliveries_df, target, run_log, PRODUCT_LAYOUT)
    return incremental.daily_run_report(run_log.read()).drop("target_name")


MASTER_PLUS_PENDING_SQL = f"""
SELECT {PRODUCT_COLUMNS_SQL} FROM product_master UNION ALL
SELECT {PRODUCT_COLUMNS_SQL} FROM product_feed JOIN source_files USING (file_id) WHERE NOT {IN_MANIFEST_SQL}
"""


def manifest_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deliveries that are not yet in the manifest. The second run is a no-op."""
    feed_df, deliveries_df, manifest_df, master_df = read_tables(
        spark,
        data_dir,
        "product_feed",
        "source_files",
        "load_manifest",
        "product_master",
    )
    sandbox = Sandbox(spark)
    target = sandbox.table("product_master", holding=master_df)
    manifest_table = sandbox.table("load_manifest", holding=manifest_df)
    for _ in range(2):
        incremental.load_unrecorded_deliveries(
            feed_df,
            deliveries_df,
            target,
            manifest_table,
            PRODUCT_LAYOUT,
            target_name=PRODUCT_TABLE,
        )
    return target.read()


FILE_AUDIT_SQL = """
SELECT file_id, file_path, count(row_no) AS n_rows, min(create_at) AS first_created,
       max(create_at) AS last_created,
       CASE WHEN file_path IS NULL THEN 'unlisted' WHEN n_rows = 0 THEN 'empty'
            ELSE 'loaded' END AS outcome
FROM source_files FULL JOIN product_feed USING (file_id) GROUP BY file_id, file_path
"""


def load_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and return the audit record for each."""
    feed_df, deliveries_df = read_tables(
        spark, data_dir, "product_feed", "source_files"
    )
    sandbox = Sandbox(spark)
    audit_table = sandbox.table("file_audit")
    incremental.load_with_file_audit(
        feed_df, deliveries_df, sandbox.table("product_rows"), audit_table
    )
    return audit_table.read().drop("load_id", "audited_at")


MASTER_PLUS_MISSING_SQL = f"""
SELECT {PRODUCT_COLUMNS_SQL} FROM product_master UNION ALL
(SELECT {PRODUCT_COLUMNS_SQL} FROM product_feed EXCEPT ALL SELECT {PRODUCT_COLUMNS_SQL} FROM product_master)
"""


def append_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the feed rows that are missing from the partially loaded target."""
    master_df = read_table(spark, data_dir, "product_master")
    target = Sandbox(spark).table("product_master", holding=master_df)
    merges.append_missing_rows(read_products(spark, data_dir), target)
    return target.read()


UPSERTED_SQL = f"""
WITH winners AS (
    SELECT {PRODUCT_COLUMNS_SQL} FROM product_feed LEFT JOIN source_files USING (file_id)
    WHERE sensor_serial IS NOT NULL AND create_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_serial, create_at
                               ORDER BY modified_at DESC NULLS LAST, file_id DESC, row_no DESC) = 1
)
SELECT {PRODUCT_COLUMNS_SQL} FROM product_master ANTI JOIN winners USING (sensor_serial, create_at)
UNION ALL SELECT * FROM winners
"""


def upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed by sensor and creation time, rewriting only affected date partitions."""
    feed_df, deliveries_df, master_df = read_tables(
        spark, data_dir, "product_feed", "source_files", "product_master"
    )
    sandbox = Sandbox(spark)
    dated_master_df = with_create_date(master_df)
    target = sandbox.table(
        "product_master", holding=dated_master_df, day_column="create_date"
    )
    merges.upsert_products(
        feed_df, deliveries_df, target, sandbox.table("keyless_rows")
    )
    return target.read().select(*PRODUCT_COLUMNS)


LATEST_DELIVERY_ROWS_SQL = f"""
WITH newest AS (
    SELECT * FROM source_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, file_id DESC) = 1
)
SELECT file_id, row_no, file_path, {PRODUCT_COLUMNS_SQL} FROM product_feed JOIN newest USING (file_id)
"""


def replace_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries in two runs; a redelivered file replaces all its previously loaded rows."""
    feed_df, deliveries_df = read_tables(
        spark, data_dir, "product_feed", "source_files"
    )
    sandbox = Sandbox(spark)
    target = sandbox.table("product_rows", day_column="landing_date")
    versions_table = sandbox.table("file_versions")
    is_before_last_run = F.col("modified_at") < F.lit(LAST_RUN.isoformat()).cast(
        "timestamp_ntz"
    )
    for batch_df in (
        deliveries_df.filter(is_before_last_run),
        deliveries_df.filter(~is_before_last_run),
    ):
        merges.replace_redelivered_files(feed_df, batch_df, target, versions_table)
    return target.read().select(*FEED_POSITION_COLUMNS, "file_path", *PRODUCT_COLUMNS)


RELOADED_DAYS_SQL = f"""
SELECT {PRODUCT_COLUMNS_SQL}, create_at::DATE AS create_date FROM product_feed UNION ALL
SELECT {PRODUCT_COLUMNS_SQL}, create_at::DATE FROM product_master held
WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT create_at::DATE AS covered FROM product_feed)
                  WHERE covered IS NOT DISTINCT FROM held.create_at::DATE)
"""


def overwrite_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the date partitions present in the feed, leaving all others unchanged."""
    master_df = with_create_date(read_table(spark, data_dir, "product_master"))
    target = Sandbox(spark).table(
        "product_master", holding=master_df, day_column="create_date"
    )
    days.overwrite_days(with_create_date(read_products(spark, data_dir)), target)
    return target.read()


REPAIRED_DAYS_SQL = f"""
SELECT create_at::DATE AS create_date, sum(source_copies)::BIGINT AS source_rows,
       sum(target_copies)::BIGINT AS rows_before,
       CASE WHEN bool_and(source_copies = target_copies) THEN 'intact'
            WHEN source_rows = 0 THEN 'kept' WHEN rows_before = 0 THEN 'added'
            ELSE 'reloaded' END AS outcome,
       if(source_rows = 0, rows_before, source_rows) AS rows_after
FROM ({ROW_OCCURRENCES_SQL}) GROUP BY create_date
"""


def repair_damaged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the date partitions that differ from the feed, then recount rows per date."""
    master_df = with_create_date(read_table(spark, data_dir, "product_master"))
    target = Sandbox(spark).table(
        "product_master", holding=master_df, day_column="create_date"
    )
    report_df = days.repair_days(
        with_create_date(read_products(spark, data_dir)), target
    )
    counts_after_df = (
        target.read().groupBy("create_date").agg(F.count("*").alias("rows_after"))
    )
    return join_lookup(report_df, counts_after_df, ["create_date"])


DAILY_SUMMARY_SQL = f"""
SELECT create_at::DATE AS create_date, department_name, count(*) AS n_rows,
       count(DISTINCT sensor_serial) AS n_sensors, max(create_at) AS last_created
FROM (SELECT {PRODUCT_COLUMNS_SQL} FROM product_master UNION ALL SELECT {PRODUCT_COLUMNS_SQL} FROM product_feed)
GROUP BY ALL
"""


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build control totals for the target, then refresh the dates affected by the feed load."""
    sandbox = Sandbox(spark)
    sensor_totals = sandbox.table("sensor_totals", day_column="create_date")
    summary = sandbox.table("daily_summary", day_column="create_date")
    for name in ("product_master", "product_feed"):
        appended_df = read_table(spark, data_dir, name)
        upkeep.refresh_daily_summary(appended_df, name, sensor_totals, summary)
    return summary.read()


DISTINCT_MASTER_SQL = f"""
SELECT {PRODUCT_COLUMNS_SQL}, count(*) - 1 AS copies_removed FROM product_master GROUP BY ALL
"""


def dedupe_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the target and return each row with the number of duplicates removed."""
    sandbox = Sandbox(spark)
    target = sandbox.table(
        "product_master", holding=read_table(spark, data_dir, "product_master")
    )
    removal_log = sandbox.table("removed_repeats")
    upkeep.remove_repeats(target, removal_log)
    removed_df = removal_log.read().drop("load_id")
    return join_lookup(target.read(), removed_df, PRODUCT_COLUMNS).fillna(
        {"copies_removed": 0}
    )


FIRST_AND_THIRD_LOAD_SQL = f"""
SELECT 0 AS load_no, {PRODUCT_COLUMNS_SQL} FROM product_master UNION ALL
SELECT 2, NULL, sensor_serial, create_at, product_name, product_expire FROM product_feed_wide
"""


def rollback_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three loads and roll back the second."""
    master_df, feed_df, wide_df = read_tables(
        spark, data_dir, "product_master", "product_feed", "product_feed_wide"
    )
    wide_df = wide_df.withColumn("department_name", F.lit(None).cast("string"))
    target = Sandbox(spark).table("product_master")
    for load_no, source_df in enumerate([master_df, feed_df, wide_df]):
        load(source_df.select(*PRODUCT_COLUMNS), target, "append", load_id=str(load_no))
    upkeep.take_back_load(target, "1")
    load_no = F.col("load_id").cast("int").alias("load_no")
    return target.read_with_load_id().select(load_no, *PRODUCT_COLUMNS)


TARGET_AND_ARCHIVE_SQL = f"""
SELECT if(product_expire < TIMESTAMP '{LAST_RUN}', 'archive', 'target') AS held_in, {PRODUCT_COLUMNS_SQL}
FROM product_master
"""


def archive_expired_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive products that expired before the last run and return target and archive rows."""
    sandbox = Sandbox(spark)
    target = sandbox.table(
        "product_master", holding=read_table(spark, data_dir, "product_master")
    )
    archive = sandbox.table("product_archive")
    upkeep.archive_expired(target, archive, LAST_RUN)
    return union_all(
        table.read().select(F.lit(table_label).alias("held_in"), "*")
        for table_label, table in (("target", target), ("archive", archive))
    )


def compact_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each landing date's small files into the fewest files of at most 100,000 rows."""
    feed_df, deliveries_df = read_tables(
        spark, data_dir, "product_feed", "source_files"
    )
    return upkeep.compact_by_landing_day(
        feed_df, deliveries_df, Sandbox(spark).path("compacted")
    )
