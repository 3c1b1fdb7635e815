"""List a folder as a DataFrame so that every file is accounted for.

Spark's built-in file sources skip empty files and names that start with ``.`` or ``_``, and cannot
open names that contain a colon. Jobs that must account for every file use this listing instead,
select files with ordinary filters and joins, and open only those files in tasks.
"""

from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import storage
from loadbay.frames import arrow_schema, create_local_df
from loadbay.sizing import max_partition_bytes, estimate_tasks_for_bytes
from loadbay.tasks import Batches, resolve_uri, map_batches

LISTING_DDL = (
    "file_path string, size_bytes bigint, modified_at timestamp_ntz, uri string"
)

# Opening a file takes about as long as processing this many bytes.
FILE_OPEN_COST_BYTES = 16 * 1024


def list_folder(
    spark: SparkSession, folder: str, *, recursive: bool = False
) -> DataFrame:
    """List each file's relative ``file_path``, ``size_bytes``, ``modified_at`` (UTC) and ``uri``.

    ``folder`` may be a glob pattern, and a missing folder yields no rows. Tasks list the matching
    folders again on every action, so materialize the result if you need a stable snapshot.
    """
    folders = [folder] if storage.exists(spark, folder) else storage.glob(spark, folder)
    schema = arrow_schema(LISTING_DDL)

    def list_files(batches: Batches) -> Batches:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            filesystem, root = resolve_uri(uri)
            entries = filesystem.get_file_info(FileSelector(root, recursive=recursive))
            for chunk in batched((entry for entry in entries if entry.is_file), 10_000):
                paths = [entry.path[len(root) + 1 :] for entry in chunk]
                sizes = [entry.size for entry in chunk]
                mtimes = [entry.mtime_ns // 10**6 * 1000 for entry in chunk]
                uris = [f"{uri}/{quote(path)}" for path in paths]
                yield pa.record_batch([paths, sizes, mtimes, uris], schema=schema)

    roots = [(storage.uri(spark, folder_path).rstrip("/"),) for folder_path in folders]
    return map_batches(
        create_local_df(spark, roots, "uri string"), list_files, LISTING_DDL
    )


def estimate_read_cost(spark: SparkSession, n_bytes: Column) -> Column:
    """Return the size of a file or split plus the file open cost, in bytes, for sizing tasks."""
    return n_bytes + min(FILE_OPEN_COST_BYTES, max_partition_bytes(spark) // 32)


def distribute_files(
    splits: DataFrame, n_bytes: Column, scratch: storage.ScratchSpace
) -> DataFrame:
    """Materialize a listing of files or splits and repartition it based on total read cost."""
    materialized, total_cost = scratch.keep_measured(
        splits, F.sum(estimate_read_cost(scratch.spark, n_bytes))
    )
    return materialized.repartition(
        estimate_tasks_for_bytes(scratch.spark, total_cost or 0)
    )


def is_top_level(file_path: Column, suffix: str) -> Column:
    """Return whether a relative path has no subfolder and ends with exactly this suffix."""
    return ~file_path.contains("/") & file_path.endswith(suffix)


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, with a fast path for when only spaces are encoded."""
    with_spaces = F.replace(text, F.lit("%20"), F.lit(" "))
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(with_spaces.contains("%"), decoded).otherwise(with_spaces)


def file_name() -> Column:
    """Return the percent-decoded name of each row's source file."""
    return percent_decode(F.col("_metadata.file_name"))
