"""Find data that a catalog table no longer references and reclaim its storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay import storage
from loadbay.frames import create_local_df
from loadbay.sources.files import distribute_files, list_folder
from loadbay.sources.footers import with_footers
from loadbay.targets import CatalogTable, Entry
from loadbay.targets.catalog import DATA_FOLDER_PATTERN, RETIRED_MARKER_PATTERN


def reclaim_space(table: CatalogTable, *, remove: bool = False) -> DataFrame:
    """Return one row per data ``folder`` under the table, with ``load_id``, ``state``, ``n_rows``,
    ``size_bytes`` and ``bytes_freed``. The state is derived only from the table and its storage:

    - ``live``: visible to readers.
    - ``replaced``: previously published, then overwritten, rewritten or rolled back.
    - ``running``: unpublished, but an active writer may still publish it.
    - ``abandoned``: will never be published.

    With ``remove``, replaced and abandoned folders written by this process are deleted; queries
    that started before they were replaced may then fail. Folders from earlier runs are only
    reported and must be deleted with the storage system's own tools.
    """
    spark = table.spark
    scratch = storage.ScratchSpace(spark)
    report = scratch.keep(_collect_folder_stats(table, scratch))
    deleted = []
    if remove:
        unused = report.filter(F.col("state").isin("replaced", "abandoned"))
        for folder, size in unused.select("folder", "size_bytes").toLocalIterator():
            if storage.remove_owned_path(spark, f"{table.folder}/{folder}"):
                deleted.append((folder, size))
        detail = f"{sum(size for _, size in deleted)} bytes in {len(deleted)} folders"
        table.record(Entry(storage.new_id(), "reclaimed", detail=detail))
    deleted_df = create_local_df(spark, deleted, "folder string, bytes_freed bigint")
    return report.join(deleted_df, "folder", "left").fillna({"bytes_freed": 0})


def _collect_folder_stats(
    table: CatalogTable, scratch: storage.ScratchSpace
) -> DataFrame:
    # Order matters: it ensures a load that finishes concurrently is reported as running or live.
    files = scratch.keep(list_folder(table.spark, table.folder, recursive=True))
    has_writer = table.has_writer()
    live_folders = table.live_folders().withColumn("is_live", F.lit(True))

    path = F.col("file_path")
    regex_groups = enumerate(["folder", "write_id", "load_id"])
    group_keys = [
        F.regexp_extract(path, DATA_FOLDER_PATTERN, group).alias(name)
        for group, name in regex_groups
    ]
    retired = files.select(
        F.regexp_extract(path, RETIRED_MARKER_PATTERN, 1).alias("write_id")
    ).distinct()
    state = (
        F.when(F.col("is_live"), "live")
        .when(F.col("was_live"), "replaced")
        .otherwise("running" if has_writer else "abandoned")
    )
    is_data_file = path.rlike(DATA_FOLDER_PATTERN) & ~path.rlike(r"/\.?_SUCCESS[^/]*\z")
    published = retired.union(table.registered_writes()).distinct()
    return (
        with_footers(distribute_files(files.filter(is_data_file), F.lit(0), scratch))
        .groupBy(*group_keys)
        .agg(
            F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
            F.sum("size_bytes").alias("size_bytes"),
        )
        .join(live_folders, "folder", "left")
        .join(published.withColumn("was_live", F.lit(True)), "write_id", "left")
        .select("folder", "load_id", state.alias("state"), "n_rows", "size_bytes")
    )
