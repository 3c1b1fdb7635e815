"""Split arbitrary CSV files into numbered records without dropping or repairing data."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.csv_text import DOUBLED_QUOTES, Quoting, strip_byte_order_mark
from loadbay.operators.distribute import repartition_for_write
from loadbay.operators.joins import join_lookup
from loadbay.sizing import estimate_tasks_for_bytes
from loadbay.sources.csv_splits import parse_records_from_splits
from loadbay.sources.files import (
    FILE_OPEN_COST_BYTES,
    is_top_level,
    list_folder,
    estimate_read_cost,
)
from loadbay.storage import ScratchSpace
from loadbay.tasks import Batches, map_batches, open_file

CSV_SUFFIX = ".csv"

# Files up to this size are parsed entirely in memory. Larger files are read in splits.
WHOLE_FILE_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class CsvRecords:
    """Raw records from the top-level ``*.csv`` files of a staging folder.

    ``records`` has ``file_path``, a zero-based ``record_no``, ``raw_text`` without its line
    terminator, and a ``fault`` if the file is unreadable at that record. A file without records
    has one row in which every column except the path is null.
    """

    records: DataFrame
    quoting: Quoting

    @classmethod
    def from_contents(
        cls, contents: DataFrame, quoting: Quoting = DOUBLED_QUOTES
    ) -> CsvRecords:
        """Parse a DataFrame with one row per file: its ``file_path`` and binary ``content``."""
        files = contents.filter(is_top_level(F.col("file_path"), CSV_SUFFIX))
        return cls(repartition_for_write(_parse_whole_files(files, quoting)), quoting)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        quoting: Quoting = DOUBLED_QUOTES,
        *,
        scratch: ScratchSpace | None = None,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ) -> CsvRecords:
        """Read all top-level ``*.csv`` files in a folder, regardless of name or size."""
        listing = list_csv_folder(spark, folder)
        scratch = scratch or ScratchSpace(spark)
        return cls.from_listing(
            listing, scratch, quoting, whole_file_bytes=whole_file_bytes
        )

    @classmethod
    def from_listing(
        cls,
        listing: DataFrame,
        scratch: ScratchSpace,
        quoting: Quoting = DOUBLED_QUOTES,
        *,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ) -> CsvRecords:
        """Read a subset of the files from ``list_csv_folder``. No other files are opened."""
        size = F.col("size_bytes")
        is_large = size > whole_file_bytes
        read_cost = estimate_read_cost(scratch.spark, size)
        listing, n_large, small_bytes = scratch.keep_measured(
            listing, F.count_if(is_large), F.sum(F.when(~is_large, read_cost))
        )
        small_files = listing.filter(~is_large).repartition(
            estimate_tasks_for_bytes(scratch.spark, small_bytes or 0)
        )
        contents = map_batches(
            small_files, _read_whole_files, "file_path string, content binary"
        )
        records = _parse_whole_files(contents, quoting)
        if n_large:
            records = records.unionByName(
                parse_records_from_splits(listing.filter(is_large), quoting, scratch)
            )
        return cls(records, quoting)

    def without(self, paths: DataFrame) -> CsvRecords:
        """Exclude the files whose ``file_path`` is in ``paths``."""
        remaining = join_lookup(
            self.records, paths.select("file_path"), ["file_path"], "left_anti"
        )
        return CsvRecords(remaining, self.quoting)


def list_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's top-level ``*.csv`` files, with the same columns as ``list_folder``."""
    return list_folder(spark, folder).filter(
        is_top_level(F.col("file_path"), CSV_SUFFIX)
    )


def _read_whole_files(batches: Batches) -> Batches:
    buffer, n_bytes = [], 0
    for file in (row for batch in batches for row in batch.to_pylist()):
        with open_file(file["uri"]) as stream:
            buffer.append({"file_path": file["file_path"], "content": stream.read()})
        n_bytes += file["size_bytes"] + FILE_OPEN_COST_BYTES
        if n_bytes >= WHOLE_FILE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _parse_whole_files(files: DataFrame, quoting: Quoting) -> DataFrame:
    text = F.col("content").cast("string")
    records = F.when(
        F.is_valid_utf8(text), quoting.split_records(strip_byte_order_mark(text))
    )
    # A file that is not valid UTF-8 is represented by one record with null text.
    numbered_records = F.posexplode_outer(records.otherwise(F.array(F.lit(None))))
    fault = F.when(
        F.col("record_no").isNotNull() & F.col("raw_text").isNull(), "encoding"
    )
    parsed_records = files.select(
        "file_path", numbered_records.alias("record_no", "raw_text")
    )
    return parsed_records.withColumn("fault", fault)
