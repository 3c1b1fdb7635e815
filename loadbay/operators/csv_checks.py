"""Validate CSV records and files against a target schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from loadbay.functions.csv_text import (
    Quoting,
    ascii_lower,
    first_line,
    strip_byte_order_mark,
)
from loadbay.functions.times import parse_exact_time
from loadbay.operators.joins import join_lookup
from loadbay.operators.layouts import try_parse_text
from loadbay.sources.csv_records import CsvRecords
from loadbay.storage import ScratchSpace

# In priority order: a file's rejection reason is the first of these that occurs anywhere in it.
ERROR_TYPES = ("encoding", "quoting", "header", "field_count", "bad_time", "bad_value")

# These errors make it impossible to validate a file's individual records.
UNREADABLE_ERROR_TYPES = ERROR_TYPES[:3]


class Header(Enum):
    """How to interpret the first record of a file."""

    SKIP = "skip"
    NAMES = "names"
    NONE = "none"


@dataclass(frozen=True)
class CsvValidationResult:
    """Record-level and file-level results from parsing a set of CSV files once.

    ``records`` has ``file_path``, ``record_no`` (1-based for data), ``fault``, and either the
    typed ``row`` or, if invalid, the ``raw_text``. ``files`` has ``file_path``, the rejection
    ``reason`` (null if valid), ``n_records``, ``n_bad`` and ``first_bad_record``. ``rejects``
    holds the files with a rejection reason.
    """

    records: DataFrame
    files: DataFrame
    rejects: DataFrame
    n_files: int
    n_bad_files: int

    def rows_of_sound_files(self, keep_file_path: bool = False) -> DataFrame:
        """Return the typed rows of files with no validation errors."""
        valid = self._data_but_of(self.rejects)
        return (
            valid.select("file_path", "row.*")
            if keep_file_path
            else valid.select("row.*")
        )

    def unreadable_files(self) -> DataFrame:
        return self.rejects.filter(F.col("reason").isin(*UNREADABLE_ERROR_TYPES))

    def records_of_readable_files(self) -> DataFrame:
        return self._data_but_of(self.unreadable_files())

    def _data_but_of(self, excluded_files: DataFrame) -> DataFrame:
        data = self.records.filter(F.col("record_no") > 0)
        if not self.n_bad_files:
            return data
        return join_lookup(
            data, excluded_files.select("file_path"), ["file_path"], "left_anti"
        )


def validate_csv(
    source: CsvRecords,
    schema: StructType,
    scratch: ScratchSpace,
    header: Header = Header.SKIP,
) -> CsvValidationResult:
    """Parse and validate every record, then summarize the results per file.

    Fields map to the schema by position or, with ``Header.NAMES``, by header name, ignoring
    order and ASCII case. Fields are not trimmed. A blank line is an invalid record.
    """
    fields = source.quoting.split_fields(F.col("raw_text"))
    records = source.records.withColumn("fields", fields)
    positions = [F.lit(index) for index in range(len(schema))]
    if header is Header.NONE:
        records = records.withColumn("record_no", F.col("record_no") + 1)
    elif header is Header.NAMES:
        # The lookup table only holds files whose header differs from the expected one.
        mismatched = scratch.keep(
            _find_mismatched_headers(records, schema.names, source.quoting)
        )
        resolved = F.coalesce(
            "positions", F.when(F.col("record_no").isNotNull(), F.array(*positions))
        )
        records = join_lookup(records, mismatched, ["file_path"]).withColumn(
            "positions", resolved
        )
        positions = [F.get("positions", index) for index in range(len(schema))]
    validated = scratch.keep(
        _validate_records(records, schema, positions, source.quoting)
    )
    files, *counts = scratch.keep_measured(
        _summarize_files(validated), F.count("*"), F.count("reason")
    )
    rejects = scratch.sized(files.filter(F.col("reason").isNotNull()))
    return CsvValidationResult(validated, files, rejects, *counts)


def _find_mismatched_headers(
    records: DataFrame, names: Sequence[str], quoting: Quoting
) -> DataFrame:
    """Return the column ``positions`` for each file whose header differs from ``names``.

    The array is empty if the header is not a permutation of ``names``.
    """
    header_names = F.transform(
        "fields", lambda field: ascii_lower(quoting.value(field))
    )
    is_expected = F.col("found").eqNullSafe(F.lit([name.lower() for name in names]))
    positions = F.array(
        *(F.array_position("found", name.lower()) - 1 for name in names)
    )
    is_permutation = (F.size("found") == len(names)) & (F.array_min(positions) >= 0)
    positions_or_empty = (
        F.when(is_permutation, positions).otherwise(F.array()).cast("array<int>")
    )
    return (
        records.filter(F.col("record_no") == 0)
        .withColumn("found", header_names)
        .filter(~is_expected)
        .select("file_path", positions_or_empty.alias("positions"))
    )


def _validate_records(
    records: DataFrame,
    schema: StructType,
    positions: Sequence[Column],
    quoting: Quoting,
) -> DataFrame:
    text_cols = {
        f"text_{i}": quoting.value(F.get("fields", pos))
        for i, pos in enumerate(positions)
    }
    row = F.struct(
        *(
            try_parse_text(F.col(name), field.dataType, parse_exact_time).alias(
                field.name
            )
            for name, field in zip(text_cols, schema)
        )
    )
    error = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("fields").isNull() & F.col("record_no").isNotNull(), "quoting")
        .when(positions[0].isNull(), "header")
        .when(F.col("record_no").isNull() | (F.col("record_no") == 0), None)
        .when(F.size("fields") != len(schema), "field_count")
    )
    for name, field in zip(text_cols, schema):
        if not isinstance(field.dataType, StringType):
            reason = (
                "bad_time"
                if isinstance(field.dataType, TimestampNTZType)
                else "bad_value"
            )
            error = error.when(
                F.col(name).isNotNull() & F.col("row")[field.name].isNull(), reason
            )
    is_valid = F.col("fault").isNull()
    return (
        records.withColumns(text_cols)
        .withColumn("row", row)
        .withColumn("fault", error)
        .select(
            "file_path",
            F.col("record_no").cast("bigint"),
            "fault",
            F.when(is_valid, F.col("row")).alias("row"),
            F.when(~is_valid, F.make_valid_utf8("raw_text")).alias("raw_text"),
        )
    )


def _summarize_files(validated: DataFrame) -> DataFrame:
    error_types = F.array(*map(F.lit, ERROR_TYPES))
    reason = F.get(
        error_types,
        F.min(F.array_position(error_types, F.col("fault"))).cast("int") - 1,
    )
    is_data = F.col("record_no") > 0
    is_invalid = is_data & F.col("fault").isNotNull()
    counts = {
        "n_records": F.count_if(is_data),
        "n_bad": F.count_if(is_invalid),
        "first_bad_record": F.min(F.when(is_invalid, F.col("record_no"))),
    }
    is_readable = reason.isNull() | ~reason.isin(*UNREADABLE_ERROR_TYPES)
    return validated.groupBy("file_path").agg(
        reason.alias("reason"),
        *(F.when(is_readable, count).alias(name) for name, count in counts.items()),
    )


def audit_headers(contents: DataFrame, names: Sequence[str]) -> DataFrame:
    """Classify each file's first line to catch header problems that a positional load would miss.

    The ``verdict`` is empty, expected, reordered, other_header (contains a column name) or
    no_header. ``contents`` must have ``file_path`` and ``content`` columns.
    """
    line = strip_byte_order_mark(first_line(F.col("content")))
    normalized = ascii_lower(F.regexp_replace(line, r'\r\z|"', ""))
    fields = F.split("line", ",")
    expected = F.array(*(F.lit(name.lower()) for name in names))
    verdict = (
        F.when(F.col("is_empty"), "empty")
        .when(fields == expected, "expected")
        .when(F.sort_array(fields) == F.sort_array(expected), "reordered")
        .when(
            F.exists(expected, lambda name: F.col("line").contains(name)),
            "other_header",
        )
        .otherwise("no_header")
    )
    return contents.withColumns(
        {"line": normalized, "is_empty": F.length("content") == 0}
    ).select(
        "file_path",
        F.when(F.col("is_empty"), 0).otherwise(F.size(fields)).alias("n_fields"),
        verdict.alias("verdict"),
    )


def lacks_header(content: Column, column_name: str) -> Column:
    """Return whether a file is valid UTF-8 and its first line does not contain ``column_name``."""
    has_column_name = ascii_lower(first_line(content)).contains(column_name.lower())
    return F.is_valid_utf8(content.cast("string")) & ~has_column_name
