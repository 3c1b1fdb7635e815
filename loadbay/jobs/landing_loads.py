"""Load Parquet files from multiple producers, handling schema mismatches and corrupt files."""

from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.jobs.load import LoadResult, with_writer_lock
from loadbay.jobs.receipts import load_with_receipts, settle
from loadbay.operators.joins import join_lookup
from loadbay.reports.deliveries import DELIVERY_KEY
from loadbay.sources.files import list_folder
from loadbay.sources.landing import LandedFiles, is_batch_file
from loadbay.storage import ScratchSpace
from loadbay.targets import Target


@with_writer_lock("target")
def load_landing_folder(
    folder: str, target: Target, file_log: Target, layout: StructType
) -> LoadResult | None:
    """Append each valid batch file in full, with its ``file_path``. Return None if no file is new.

    A file is valid if it has the schema's columns and all its rows are readable. ``file_log``
    records each file's ``outcome``: loaded (with ``n_rows``), rejected (with a ``reason``), or
    ignored. A logged file is not reopened unless its size or modification time changes.
    """
    settle(target, file_log)
    pending = list_folder(target.spark, folder, recursive=True)
    if file_log.exists():
        pending = pending.join(file_log.read(), DELIVERY_KEY, "left_anti")
    with ScratchSpace(target.spark) as scratch:
        pending, n_pending = scratch.keep_measured(pending, F.count("*"))
        if not n_pending and target.exists():
            return None
        files = LandedFiles.open(pending.filter(is_batch_file()), scratch)
        validated = files.with_reasons(layout)
        compatible_files = replace(
            files, footers=validated.filter(F.col("reason").isNull())
        )

        # Corruption only surfaces during decoding, so decode every row before loading any.
        corrupt_rows = compatible_files.rows(layout, mark_damage=True).filter(
            "is_damaged"
        )
        corrupt_files = scratch.keep(
            corrupt_rows.select("file_path", "is_damaged").distinct()
        )
        reason = F.coalesce("reason", F.when(F.col("is_damaged"), "damaged_rows"))
        validated = join_lookup(validated, corrupt_files, ["file_path"]).withColumn(
            "reason", reason
        )
        valid_files = replace(files, footers=validated.filter(F.col("reason").isNull()))

        outcome = (
            F.when(~is_batch_file(), "ignored")
            .when(F.col("reason").isNull(), "loaded")
            .otherwise("rejected")
        )
        outcomes = pending.join(validated.drop("uri"), "file_path", "left").select(
            *DELIVERY_KEY,
            outcome.alias("outcome"),
            F.when(outcome == "loaded", F.col("n_rows")).alias("n_rows"),
            "reason",
        )
        outcomes, n_rows = scratch.keep_measured(
            outcomes, F.zeroifnull(F.sum("n_rows"))
        )
        return load_with_receipts(
            valid_files.rows(layout), target, outcomes, file_log, expected_rows=n_rows
        )
