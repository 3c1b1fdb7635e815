"""Reports on delivered files, their contents and their load completeness.

``deliveries_df`` has one row per delivered file: ``file_id``, ``file_path``, ``size_bytes`` and
``modified_at``. ``feed_df`` has each delivered product row with its ``file_id``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.times import next_run_day
from loadbay.operators.graphs import connected_components
from loadbay.operators.joins import join_lookup
from loadbay.operators.ordering import with_previous_row
from loadbay.operators.reconcile import compute_fingerprints
from loadbay.products import PRODUCT_COLUMNS, RUN_HOUR, create_date
from loadbay.sources.files import is_top_level
from loadbay.storage import ScratchSpace

# Columns that identify a delivery in the manifest.
DELIVERY_KEY = ["file_path", "size_bytes", "modified_at"]


def get_latest_per_path(deliveries_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``modified_at`` and ``file_id`` of the latest delivery per path."""
    latest = F.max(F.struct("modified_at", "file_id")).alias("newest")
    return (
        deliveries_df.groupBy("file_path").agg(latest).select("file_path", "newest.*")
    )


def with_manifest_flag(
    deliveries_df: DataFrame, manifest_df: DataFrame, target_name: str
) -> DataFrame:
    """Add ``in_manifest``: whether a manifest entry for the target matches the delivery key."""
    entries_df = manifest_df.filter(F.col("target_name") == target_name).select(
        *DELIVERY_KEY
    )
    loaded_keys_df = (
        entries_df.dropna().distinct().withColumn("in_manifest", F.lit(True))
    )
    return join_lookup(deliveries_df, loaded_keys_df, DELIVERY_KEY).fillna(
        {"in_manifest": False}
    )


def classify_deliveries(
    deliveries_df: DataFrame, manifest_df: DataFrame, target_name: str
) -> DataFrame:
    """Classify deliveries as ignored, loaded, superseded, changed or new, using only metadata."""
    entries_df = manifest_df.filter(F.col("target_name") == target_name).select(
        "file_path", "loaded_at"
    )
    version = F.struct("modified_at", "file_id")
    latest_per_path_df = (
        deliveries_df.select("file_path", version.alias("version"))
        .unionByName(entries_df, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.max("version").alias("newest"), F.max("loaded_at").alias("last_loaded_at")
        )
    )
    status = (
        F.when(~is_top_level(F.col("file_path"), ".parquet"), "ignored")
        .when(F.col("in_manifest"), "loaded")
        .when(F.col("file_id") != F.col("newest.file_id"), "superseded")
        .when(F.col("last_loaded_at").isNotNull(), "changed")
        .otherwise("new")
    )
    flagged_df = with_manifest_flag(deliveries_df, manifest_df, target_name)
    joined_df = join_lookup(
        flagged_df, latest_per_path_df, ["file_path"], keys_from=deliveries_df
    )
    return joined_df.select(
        "file_id", "file_path", status.alias("verdict"), "last_loaded_at"
    )


def measure_completeness(
    feed_df: DataFrame, deliveries_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Add each delivery's row count, count of rows matched in the target, and load status."""
    distinct_target_df = (
        target_df.select(*PRODUCT_COLUMNS).distinct().withColumn("is_held", F.lit(True))
    )
    match_counts_df = (
        join_lookup(
            feed_df.select("file_id", *PRODUCT_COLUMNS),
            distinct_target_df,
            PRODUCT_COLUMNS,
        )
        .groupBy("file_id")
        .agg(F.count("*").alias("n_rows"), F.count("is_held").alias("n_found"))
    )
    status = (
        F.when(F.col("n_rows") == 0, "empty")
        .when(F.col("n_found") == 0, "absent")
        .when(F.col("n_found") == F.col("n_rows"), "complete")
        .otherwise("partial")
    )
    metrics_df = deliveries_df.join(match_counts_df, "file_id", "left").fillna(
        0, ["n_rows", "n_found"]
    )
    return metrics_df.withColumn("verdict", status)


def compute_arrival_lags(feed_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Count distinct rows by creation date and lag in days to the first run after their arrival.

    ``share_arrived`` is the cumulative fraction of the date's rows with this ``lag_days`` or less.
    """
    timestamped_df = feed_df.filter(F.col("create_at").isNotNull())
    first_run_date = next_run_day(F.col("arrived_at"), RUN_HOUR)
    lags_df = (
        join_lookup(
            timestamped_df,
            deliveries_df.select("file_id", "modified_at"),
            ["file_id"],
            "inner",
        )
        .groupBy(*PRODUCT_COLUMNS)
        .agg(F.min("modified_at").alias("arrived_at"))
        .groupBy(
            create_date(), F.datediff(first_run_date, create_date()).alias("lag_days")
        )
        .agg(F.count("*").alias("n_rows"))
    )
    date_window = Window.partitionBy("create_date")
    cumulative_share = F.sum("n_rows").over(date_window.orderBy("lag_days")) / F.sum(
        "n_rows"
    ).over(date_window)
    return lags_df.withColumn("share_arrived", cumulative_share)


def find_duplicate_deliveries(
    feed_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Find deliveries that duplicate an earlier one, regardless of file name or row order.

    Files are compared by fingerprint, so only one row per file is shuffled.
    """
    fingerprints_df = compute_fingerprints(feed_df, ["file_id"], of=PRODUCT_COLUMNS)
    files_df = ScratchSpace(feed_df.sparkSession).keep(
        deliveries_df.join(fingerprints_df, "file_id")
    )
    earliest = F.min(F.struct("modified_at", "file_id", "file_path")).alias("original")
    originals_df = files_df.groupBy("fingerprint").agg(
        earliest, F.count("*").alias("n_files")
    )
    return (
        join_lookup(
            files_df,
            originals_df.filter(F.col("n_files") > 1),
            ["fingerprint"],
            "inner",
        )
        .filter(F.col("file_id") != F.col("original.file_id"))
        .select(
            "file_id",
            F.col("original.file_id").alias("original_file_id"),
            "n_rows",
            (F.col("file_path") == F.col("original.file_path")).alias("same_path"),
        )
    )


def compare_redeliveries(feed_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Count unchanged, added and removed rows between consecutive deliveries of each path."""
    sort_columns = ["file_path", "modified_at", "file_id"]
    version_pairs_df = ScratchSpace(feed_df.sparkSession).keep(
        with_previous_row(deliveries_df.select(*sort_columns), sort_columns)
        .filter(F.col("file_path") == F.col("previous.file_path"))
        .select("file_id", F.col("previous.file_id").alias("previous_file_id"))
    )
    # A file appears in at most two comparisons, each keyed by the newer file's ID.
    exploded_file_id = F.explode(F.array("file_id", "previous_file_id")).alias(
        "file_id"
    )
    comparisons_df = (
        version_pairs_df.select(F.col("file_id").alias("newer_id"), exploded_file_id)
        .groupBy("file_id")
        .agg(F.collect_list("newer_id").alias("newer_ids"))
    )
    is_newer = F.col("file_id") == F.col("newer_id")
    n_unchanged = F.least("in_newer", "in_older")
    changes_df = (
        join_lookup(feed_df, comparisons_df, ["file_id"], "inner")
        .withColumn("newer_id", F.explode("newer_ids"))
        .groupBy("newer_id", *PRODUCT_COLUMNS)
        .agg(
            F.count_if(is_newer).alias("in_newer"),
            F.count_if(~is_newer).alias("in_older"),
        )
        .groupBy(F.col("newer_id").alias("file_id"))
        .agg(
            F.sum(n_unchanged).alias("n_kept"),
            F.sum(F.col("in_newer") - n_unchanged).alias("n_added"),
            F.sum(F.col("in_older") - n_unchanged).alias("n_removed"),
        )
    )
    return version_pairs_df.join(changes_df, "file_id", "left").fillna(0)


def group_overlapping_files(feed_df: DataFrame) -> DataFrame:
    """Group files that share rows, directly or transitively, into connected components.

    Only rows with a non-null sensor and creation time produce edges. Each file containing such a
    row is linked to the row's minimum ``file_id``, which avoids generating all pairs of files.
    """
    keyed_rows_df = feed_df.dropna(subset=["sensor_serial", "create_at"]).select(
        "file_id", *PRODUCT_COLUMNS
    )
    scratch = ScratchSpace(feed_df.sparkSession)
    shared_rows_df = scratch.sized(
        keyed_rows_df.groupBy(*PRODUCT_COLUMNS)
        .agg(F.min("file_id").alias("least"), F.max("file_id").alias("greatest"))
        .filter(F.col("least") != F.col("greatest"))
    )
    edges_df = join_lookup(
        keyed_rows_df, shared_rows_df, PRODUCT_COLUMNS, "inner"
    ).select("file_id", "least")
    files_df = (
        feed_df.groupBy("file_id")
        .count()
        .join(
            connected_components(edges_df).withColumnRenamed("node", "file_id"),
            "file_id",
            "left",
        )
        .withColumn("group_id", F.coalesce("group_id", "file_id"))
    )
    files_df = scratch.keep(files_df)
    group_totals_df = files_df.groupBy("group_id").agg(
        F.count("*").alias("group_files"), F.sum("count").alias("group_rows")
    )
    return join_lookup(files_df.drop("count"), group_totals_df, ["group_id"])
