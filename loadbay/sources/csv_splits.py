"""Read large CSV files in parallel splits, with support for multiline quoted fields."""

import codecs
import io
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.csv_text import Quoting
from loadbay.operators.joins import join_lookup
from loadbay.sizing import max_partition_bytes
from loadbay.sources.files import distribute_files
from loadbay.storage import ScratchSpace
from loadbay.tasks import Batches, map_batches, open_file

_SPLIT_BYTES = 8 * 2**20

# Running count of records started in a split. A record starts where preceding quotes are balanced.
_RECORDS_STARTED_SQL = "if(entered = 0, n_even, line_no - n_even)"


def parse_records_from_splits(
    files: DataFrame, quoting: Quoting, scratch: ScratchSpace
) -> DataFrame:
    """Read the lines of the listed files in parallel and reassemble them into records.

    Most lines are complete records. The rest are grouped by record, unless their file's quoting is
    malformed: an unmatched quote would merge everything after it into one record.
    """
    lines = _assign_lines_to_records(files, quoting, scratch)
    line = F.col("line")
    starts_in_quotes = F.col("starts_inside")
    ends_in_quotes = F.col("ends_inside")
    encoding_fault = F.when(~F.is_valid_utf8(line), "encoding")

    fragments = lines.filter(starts_in_quotes | ends_in_quotes)
    balanced_line = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), line, F.when(ends_in_quotes, '\n"')
    )
    is_malformed = (
        F.col("left_open")
        | encoding_fault.isNotNull()
        | ~quoting.is_well_formed(balanced_line)
    )
    fault = F.coalesce(F.max(encoding_fault), F.lit("quoting")).alias("fault")
    faults_by_file = fragments.filter(is_malformed).groupBy("file_path")
    malformed_files = scratch.keep(
        faults_by_file.agg(F.min("record_no").alias("record_no"), fault)
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line_no", "line")))[
        "line"
    ]
    multiline_records = (
        join_lookup(
            fragments, malformed_files.select("file_path"), ["file_path"], "left_anti"
        )
        .groupBy("file_path", "record_no")
        .agg(F.array_join(sorted_lines, "\n").alias("raw_text"))
    )
    return (
        lines.filter(~starts_in_quotes & ~ends_in_quotes)
        .select(
            "file_path",
            "record_no",
            line.alias("raw_text"),
            encoding_fault.alias("fault"),
        )
        .unionByName(multiline_records, allowMissingColumns=True)
        .unionByName(malformed_files, allowMissingColumns=True)
    )


def _assign_lines_to_records(
    files: DataFrame, quoting: Quoting, scratch: ScratchSpace
) -> DataFrame:
    """Tag each line with its ``record_no`` and whether it starts or ends inside quotes.

    A split's initial quote state is unknown, so the first pass assumes it starts outside quotes.
    A running sum over each file's splits then determines which need their parity inverted.
    """
    quote_flips = quoting.flips_state(F.col("line").cast("string"))
    raw_lines = _read_lines(files, scratch).withColumn("flips", quote_flips)
    numbered_lines = _count_within_splits(raw_lines)
    lines = scratch.keep(
        numbered_lines.withColumn("line", F.col("line").cast("string"))
    )
    split_offsets = scratch.keep(_compute_split_offsets(lines))

    line = F.col("line")
    quote_state = F.col("entered") + F.col("parity")
    ends_in_quotes = (quote_state + F.col("flips")) % 2 == 1
    ends_in_crlf = line.endswith("\r") & ~F.col("line_no").eqNullSafe(
        F.col("unended_line")
    )
    without_cr = F.when(
        ~ends_in_quotes & ends_in_crlf, F.left(line, F.length(line) - 1)
    )
    return join_lookup(lines, split_offsets, ["file_path", "split"]).withColumns(
        {
            "record_no": F.col("records_before") + F.expr(_RECORDS_STARTED_SQL) - 1,
            "starts_inside": quote_state % 2 == 1,
            "ends_inside": ends_in_quotes,
            "line": F.when(F.is_valid_utf8(line), without_cr.otherwise(line)).otherwise(
                line
            ),
        }
    )


def _read_lines(files: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Read each ``line`` without its LF and assign it to the ``split`` in which it starts."""
    split_bytes = min(max_partition_bytes(scratch.spark), _SPLIT_BYTES)

    def read_splits(batches: Batches) -> Batches:
        for split in (row for batch in batches for row in batch.to_pylist()):
            start = split["split"]
            with io.BufferedReader(open_file(split["uri"])) as stream:
                stream.seek(max(0, start - 1))
                if start:
                    stream.readline(split_bytes + 1)
                block = stream.read(start + split_bytes - stream.tell())
                if block and not block.endswith(b"\n"):
                    block += stream.readline()
            if block := block.removeprefix(b"" if start else codecs.BOM_UTF8):
                lines = pc.split_pattern(
                    pa.array([block.removesuffix(b"\n")]), "\n"
                ).values
                metadata = {
                    name: pa.repeat(split[name], len(lines)) for name in metadata_cols
                }
                yield pa.record_batch({**metadata, "line": lines})

    metadata_cols = ["file_path", "file_size", "split"]
    offsets = F.explode(
        F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_bytes).cast("bigint"))
    )
    splits = files.select("file_path", "size_bytes", offsets, "uri").toDF(
        *metadata_cols, "uri"
    )
    schema = "file_path string, file_size bigint, split bigint, line binary"
    return map_batches(
        distribute_files(splits, F.lit(split_bytes), scratch), read_splits, schema
    )


def _count_within_splits(lines: DataFrame) -> DataFrame:
    """Add the per-split running counts ``line_no``, ``parity`` and ``n_even``.

    ``parity`` is the parity of earlier quote flips, and ``n_even`` counts lines with parity 0.
    A split's lines reach their task contiguously and in order, so this avoids the shuffle that a
    window function would need.
    """

    def add_running_counts(batches: Batches) -> Batches:
        totals = {}
        for batch in batches:
            keys = batch["file_path"], batch["split"]
            is_split_start = pc.or_(*(pc.not_equal(key[1:], key[:-1]) for key in keys))
            for start, end in pairwise(
                [0, *(np.flatnonzero(is_split_start) + 1), len(batch)]
            ):
                split_key = tuple(key[start].as_py() for key in keys)
                segment = batch[start:end]
                lines_before, flips_before, even_before = totals.get(
                    split_key, (0, 0, 0)
                )
                quote_flips = segment["flips"].to_numpy()
                line_no = lines_before + np.arange(1, len(segment) + 1)
                n_flips = flips_before + np.cumsum(quote_flips, dtype=np.int64)
                parity = (n_flips - quote_flips) % 2
                n_even = even_before + np.cumsum(1 - parity)
                totals[split_key] = line_no[-1], n_flips[-1], n_even[-1]
                names = [*segment.schema.names, "line_no", "parity", "n_even"]
                yield pa.record_batch(
                    [*segment.columns, line_no, parity, n_even], names
                )

    counts_ddl = "line_no bigint, parity bigint, n_even bigint"
    return lines.mapInArrow(
        add_running_counts, f"{lines.schema.toNullable().toDDL()}, {counts_ddl}"
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``entered``) and offset (``records_before``).

    ``left_open`` flags a file that ends inside quotes. ``unended_line`` is the number of the file's
    last line if it has no line terminator, in which case a trailing CR is data.
    """
    file_window = Window.partitionBy("file_path")
    preceding_splits = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Lines and their terminators account for the entire file, except for a 3-byte BOM.
    is_unterminated = (F.col("file_size") - F.sum("n_bytes").over(file_window)) % 3 != 0
    is_last_split = F.col("split") == F.max("split").over(file_window)
    return (
        lines.groupBy("file_path", "file_size", "split")
        .agg(
            F.sum("flips").alias("flips"),
            F.sum(F.octet_length("line") + 1).alias("n_bytes"),
            *(F.max(name).alias(name) for name in ("line_no", "n_even")),
        )
        .withColumn(
            "entered", F.coalesce(F.sum("flips").over(preceding_splits), F.lit(0)) % 2
        )
        .withColumn("n_records", F.expr(_RECORDS_STARTED_SQL))
        .select(
            "file_path",
            "split",
            "entered",
            F.coalesce(F.sum("n_records").over(preceding_splits), F.lit(0)).alias(
                "records_before"
            ),
            (F.sum("flips").over(file_window) % 2 == 1).alias("left_open"),
            F.when(is_last_split & is_unterminated, F.col("line_no")).alias(
                "unended_line"
            ),
        )
    )
