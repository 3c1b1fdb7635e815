"""Plans that report on file deliveries and load a landing folder shared by many producers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import batch_time
from loadbay.jobs.landing_loads import load_landing_folder
from loadbay.operators.joins import join_lookup
from loadbay.operators.time_ranges import find_gaps
from loadbay.plans.sandbox import Sandbox
from loadbay.plans.scanning import BATCH_TIME_SQL
from loadbay.plans.tables import (
    PRODUCT_COLUMNS_SQL,
    read_table,
    read_tables,
    products_equal_sql,
)
from loadbay.plans.updating import IN_MANIFEST_SQL
from loadbay.products import PRODUCT_LAYOUT, PRODUCT_TABLE
from loadbay.reports import deliveries as reports
from loadbay.sources.landing import audit_landing_folder
from loadbay.sources.replay import restore_files

DELIVERY_VERDICTS_SQL = f"""
WITH last_loads AS (
    SELECT file_path, max(loaded_at) AS last_loaded_at FROM load_manifest
    WHERE target_name = '{PRODUCT_TABLE}' GROUP BY file_path
)
SELECT file_id, file_path,
       CASE WHEN file_path LIKE '%/%' OR file_path NOT LIKE '%.parquet' THEN 'ignored'
            WHEN {IN_MANIFEST_SQL} THEN 'loaded'
            WHEN lead(file_id) OVER (PARTITION BY file_path ORDER BY modified_at, file_id)
                 IS NOT NULL THEN 'superseded'
            WHEN last_loaded_at IS NOT NULL THEN 'changed' ELSE 'new' END AS verdict,
       last_loaded_at
FROM source_files LEFT JOIN last_loads USING (file_path)
"""


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery as loaded, new, changed, superseded or ignored (not a batch file)."""
    deliveries, manifest = read_tables(spark, data_dir, "source_files", "load_manifest")
    return reports.classify_deliveries(deliveries, manifest, PRODUCT_TABLE)


BATCH_GAPS_SQL = f"""
WITH times AS (SELECT DISTINCT {BATCH_TIME_SQL} AS gap_end FROM source_files),
     pairs AS (SELECT lag(gap_end) OVER (ORDER BY gap_end) AS gap_start, gap_end FROM times)
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds FROM pairs WHERE gap_seconds > 3600
"""


def batch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between consecutive batch timestamps."""
    deliveries = read_table(spark, data_dir, "source_files")
    return find_gaps(
        deliveries, batch_time(F.col("file_path")), longer_than_seconds=3600
    )


COMPLETENESS_SQL = f"""
WITH found AS (
    SELECT file_id, count(*) AS n, count(is_held) AS n_held FROM product_feed fed
    LEFT JOIN (SELECT DISTINCT *, true AS is_held FROM product_master) held
           ON {products_equal_sql("fed", "held")}
    GROUP BY file_id
)
SELECT file_id, coalesce(n, 0) AS n_rows, coalesce(n_held, 0) AS n_found,
       CASE WHEN n_rows = 0 THEN 'empty' WHEN n_found = 0 THEN 'absent'
            WHEN n_found = n_rows THEN 'complete' ELSE 'partial' END AS verdict,
       {IN_MANIFEST_SQL} AS in_manifest
FROM source_files LEFT JOIN found USING (file_id)
"""


def file_load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each delivery is in the target and whether the manifest lists it."""
    feed, deliveries, master, manifest = read_tables(
        spark,
        data_dir,
        "product_feed",
        "source_files",
        "product_master",
        "load_manifest",
    )
    flagged_deliveries = reports.with_manifest_flag(deliveries, manifest, PRODUCT_TABLE)
    completeness = reports.measure_completeness(feed, flagged_deliveries, master)
    return completeness.select("file_id", "n_rows", "n_found", "verdict", "in_manifest")


ARRIVAL_LAGS_SQL = f"""
WITH arrivals AS (
    SELECT create_at::DATE AS create_date,
           ((min(modified_at) - INTERVAL 1 HOUR)::DATE + 1 - create_date)::INTEGER AS lag_days
    FROM product_feed JOIN source_files USING (file_id) WHERE create_at IS NOT NULL
    GROUP BY {PRODUCT_COLUMNS_SQL}
)
SELECT create_date, lag_days, count(*) AS n_rows,
       sum(count(*)) OVER (PARTITION BY create_date ORDER BY lag_days)
           / sum(count(*)) OVER (PARTITION BY create_date) AS share_arrived
FROM arrivals GROUP BY create_date, lag_days
"""


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of each creation date's rows, measured in daily runs."""
    return reports.compute_arrival_lags(
        *read_tables(spark, data_dir, "product_feed", "source_files")
    )


DUPLICATE_DELIVERIES_SQL = f"""
WITH contents AS (
    SELECT file_id, count(*) AS n_rows, list_sort(list(row_id)) AS content
    FROM (SELECT file_id, dense_rank() OVER (ORDER BY {PRODUCT_COLUMNS_SQL}) AS row_id FROM product_feed)
    GROUP BY file_id
)
SELECT file_id, first(file_id) OVER same AS original_file_id, n_rows,
       file_path = first(file_path) OVER same AS same_path
FROM source_files JOIN contents USING (file_id)
WINDOW same AS (PARTITION BY content ORDER BY modified_at, file_id)
QUALIFY file_id <> original_file_id
"""


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that duplicate the content of an earlier one, regardless of file name."""
    feed, deliveries = read_tables(spark, data_dir, "product_feed", "source_files")
    return reports.find_duplicate_deliveries(feed, deliveries)


REDELIVERY_CHANGES_SQL = f"""
WITH pairs AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY file_path ORDER BY modified_at, file_id)
               AS previous_file_id
    FROM source_files QUALIFY previous_file_id IS NOT NULL
), copies AS (
    SELECT file_id, {PRODUCT_COLUMNS_SQL}, count(*) AS n FROM product_feed GROUP BY ALL
), kept AS (
    SELECT pairs.file_id, sum(least(newer.n, older.n))::BIGINT AS n FROM pairs
    JOIN copies newer ON newer.file_id = pairs.file_id
    JOIN copies older ON older.file_id = previous_file_id AND {products_equal_sql("newer", "older")}
    GROUP BY pairs.file_id
)
SELECT file_id, previous_file_id, coalesce(n, 0) AS n_kept,
       (SELECT count(*) FROM product_feed f WHERE f.file_id = pairs.file_id) - n_kept AS n_added,
       (SELECT count(*) FROM product_feed f WHERE f.file_id = previous_file_id) - n_kept
           AS n_removed
FROM pairs LEFT JOIN kept USING (file_id)
"""


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed rows for each redelivered file."""
    feed, deliveries = read_tables(spark, data_dir, "product_feed", "source_files")
    return reports.compare_redeliveries(feed, deliveries)


FILE_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT a.file_id, b.file_id AS other FROM product_feed a
    JOIN product_feed b ON {products_equal_sql("a", "b")}
    WHERE a.sensor_serial IS NOT NULL AND a.create_at IS NOT NULL
), reached(file_id, origin) AS (
    SELECT DISTINCT file_id, file_id FROM product_feed
    UNION SELECT other, origin FROM reached JOIN links USING (file_id)
), grouped AS (SELECT file_id, min(origin) AS group_id FROM reached GROUP BY file_id)
SELECT file_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_files,
       (sum(count(*)) OVER (PARTITION BY group_id))::BIGINT AS group_rows
FROM product_feed JOIN grouped USING (file_id) GROUP BY file_id, group_id
"""


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group deliveries that share rows so that each group can be cleaned up independently."""
    return reports.group_overlapping_files(read_table(spark, data_dir, "product_feed"))


def landing_footer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file's footer against the target schema."""
    return audit_landing_folder(
        spark, _restore_landing_folder(Sandbox(spark), data_dir), PRODUCT_LAYOUT
    )


def landing_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each valid landed file in full, skipping invalid ones. Run twice to show idempotency."""
    sandbox = Sandbox(spark)
    folder = _restore_landing_folder(sandbox, data_dir)
    target = sandbox.table("product_rows")
    file_log = sandbox.table("landed_file_log")
    for _ in range(2):
        load_landing_folder(folder, target, file_log, PRODUCT_LAYOUT)
    return target.read()


def _restore_landing_folder(sandbox: Sandbox, data_dir: str) -> str:
    """Restore the landing folder using the latest version of each file."""
    files = read_table(sandbox.spark, data_dir, "landing_files")
    folder = sandbox.path("landing")
    latest_ids = files.groupBy("file_path").agg(F.max("landed_id").alias("landed_id"))
    restore_files(
        join_lookup(files, latest_ids.select("landed_id"), ["landed_id"], "left_semi"),
        folder,
    )
    return folder
