"""Jobs for loading externally produced CSV files that may be malformed."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay import storage
from loadbay.errors import BadFilesError
from loadbay.functions.csv_text import DOUBLED_QUOTES, Quoting
from loadbay.jobs.load import ensure_target, with_writer_lock, load, load_targets
from loadbay.jobs.receipts import load_with_receipts, settle
from loadbay.operators.csv_checks import Header, validate_csv
from loadbay.operators.ordering import NumberedCopy
from loadbay.sources.csv_records import CsvRecords, list_csv_folder
from loadbay.targets import Entry, Target

log = logging.getLogger(__name__)

FILES_PER_COMMIT = 20_000


@dataclass(frozen=True)
class CsvLoadResult:
    load_id: str
    outcome: str
    n_files: int = 0
    n_bad_files: int = 0
    rows_written: int = 0


def _with_load_id(df: DataFrame, load_id: str) -> DataFrame:
    return df.withColumn("load_id", F.lit(load_id))


def _with_outcome(files_df: DataFrame) -> DataFrame:
    outcome = F.when(F.col("reason").isNull(), "loaded").otherwise("rejected")
    return files_df.withColumn("outcome", outcome)


def load_csv_files(
    source: CsvRecords,
    target: Target,
    rejects: Target,
    layout: StructType,
    *,
    header: Header = Header.SKIP,
    strict: bool = False,
    keep_file_path: bool = False,
    file_log: Target | None = None,
    load_id: str | None = None,
) -> CsvLoadResult:
    """Append each valid file in full and log invalid files in ``rejects`` with the reason.

    All files are validated before any row becomes visible. With ``strict``, any invalid file
    aborts the entire load with ``BadFilesError``. ``file_log`` records each file's ``outcome``
    and counts. Source files are never modified.
    """
    load_id = load_id or storage.new_id()
    with storage.ScratchSpace(target.spark) as scratch:
        validation = validate_csv(source, layout, scratch, header)
        n_files = validation.n_files
        n_bad = validation.n_bad_files
        rejects_df = _with_load_id(validation.rejects, load_id)
        if n_bad:
            log.warning(
                "%d of %d files are bad; %s lists them", n_bad, n_files, rejects.name
            )
        if n_bad and strict:
            load(rejects_df, rejects, "append", load_id=load_id)
            error = BadFilesError(n_files, n_bad)
            target.record(Entry(load_id, "failed", 0, detail=str(error)))
            raise error
        loads = {
            rejects: rejects_df,
            target: validation.rows_of_sound_files(keep_file_path),
        }
        if file_log is not None:
            loads[file_log] = _with_load_id(_with_outcome(validation.files), load_id)
        result = load_targets(loads, "append", load_id=load_id)[target]
    return CsvLoadResult(load_id, result.outcome, n_files, n_bad, result.rows_written)


def load_csv_folder(
    folder: str,
    target: Target,
    rejects: Target,
    layout: StructType,
    *,
    quoting: Quoting = DOUBLED_QUOTES,
    header: Header = Header.SKIP,
    strict: bool = False,
    file_log: Target | None = None,
    load_id: str | None = None,
) -> CsvLoadResult:
    """Run ``load_csv_files`` on a staging folder. Warn and load nothing if it is missing."""
    load_id = load_id or storage.new_id()
    if not storage.exists(target.spark, folder):
        log.warning("the staging folder %s does not exist", folder)
        ensure_target(target, layout)
        target.record(Entry(load_id, "missing_folder", 0, detail=folder))
        return CsvLoadResult(load_id, "missing_folder")
    with storage.ScratchSpace(target.spark) as scratch:
        source = CsvRecords.from_folder(target.spark, folder, quoting, scratch=scratch)
        options = {
            "header": header,
            "strict": strict,
            "file_log": file_log,
            "load_id": load_id,
        }
        return load_csv_files(source, target, rejects, layout, **options)


def salvage_csv_records(
    source: CsvRecords,
    target: Target,
    quarantine: Target,
    rejects: Target,
    layout: StructType,
    *,
    load_id: str | None = None,
) -> None:
    """Append valid records from every readable file, with ``file_path`` and ``record_no``.

    Invalid records are written to ``quarantine`` with their error and raw text. Files that cannot
    be split into records are logged in ``rejects``.
    """
    load_id = load_id or storage.new_id()
    with storage.ScratchSpace(target.spark) as scratch:
        validation = validate_csv(source, layout, scratch)
        records_df = validation.records_of_readable_files()
        is_valid = F.col("fault").isNull()
        loads = {
            rejects: _with_load_id(validation.unreadable_files(), load_id),
            quarantine: _with_load_id(
                records_df.filter(~is_valid).drop("row"), load_id
            ),
            target: records_df.filter(is_valid).select(
                "file_path", "record_no", "row.*"
            ),
        }
        load_targets(loads, "append", load_id=load_id)


@with_writer_lock("target")
def load_unlogged_csv_files(
    source: CsvRecords,
    target: Target,
    file_log: Target,
    layout: StructType,
    *,
    n_commits: int = 8,
    keep_file_path: bool = False,
) -> None:
    """Load files not yet listed in ``file_log``, allowing an interrupted load to resume.

    Files are committed in up to ``n_commits`` batches, so an interruption loses at most one batch
    of writes. The log records each file's ``outcome`` (loaded or rejected) and rejection reason.
    """
    settle(target, file_log)
    if file_log.exists():
        source = source.without(file_log.read())
    with storage.ScratchSpace(target.spark) as scratch:
        validation = validate_csv(source, layout, scratch)
        batch_col = F.pmod(F.xxhash64("file_path"), F.lit(n_commits))
        batch_ids = validation.files.select(F.collect_set(batch_col)).first()[0]
        if not batch_ids and not file_log.exists():
            batch_ids = [0]
        outcomes_df = _with_outcome(validation.files)
        valid_df = validation.rows_of_sound_files(keep_file_path=True)
        for batch_id in sorted(batch_ids):
            batch_df = valid_df.filter(batch_col == batch_id)
            batch_df = batch_df if keep_file_path else batch_df.drop("file_path")
            load_with_receipts(
                batch_df, target, outcomes_df.filter(batch_col == batch_id), file_log
            )


@with_writer_lock("target")
def load_new_csv_files(
    folder: str,
    target: Target,
    file_log: Target,
    layout: StructType,
    *,
    files_per_commit: int = FILES_PER_COMMIT,
) -> int:
    """Incrementally load a folder with ``load_unlogged_csv_files`` and return the new file count.

    Logged files are not reread, so the cost of a run depends only on its new files.
    """
    spark = target.spark
    settle(target, file_log)
    pending_files_df = list_csv_folder(spark, folder)
    if file_log.exists():
        pending_files_df = pending_files_df.join(
            file_log.read(), "file_path", "left_anti"
        )
    with storage.ScratchSpace(spark) as listing_scratch:
        listing = NumberedCopy.write(pending_files_df, (), listing_scratch.path())
        for offset in range(0, listing.n_rows, files_per_commit):
            with storage.ScratchSpace(spark) as scratch:
                source = CsvRecords.from_listing(
                    listing.slice(offset, files_per_commit), scratch
                )
                load_unlogged_csv_files(source, target, file_log, layout, n_commits=1)
    return listing.n_rows
