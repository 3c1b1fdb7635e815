"""Read a landing folder whose files come from many producers, each with its own schema."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.errors import CheckFailedError, SchemaMismatchError, SetupError
from loadbay.frames import arrow_schema, quoted
from loadbay.sources.files import distribute_files, is_top_level, list_folder
from loadbay.sources.footers import (
    get_common_columns,
    is_corruption_error,
    validate_footers,
    open_parquet,
    with_footers,
)
from loadbay.sources.parquet import with_batch_time
from loadbay.storage import ScratchSpace
from loadbay.tasks import Batches, map_batches, open_file

BATCH_SUFFIX = ".parquet"

_ROWS_PER_BATCH = 10_000


def is_batch_file() -> Column:
    """Return whether ``file_path`` is a top-level, non-hidden ``*.parquet`` file."""
    path = F.col("file_path")
    return (
        is_top_level(path, BATCH_SUFFIX) & ~path.startswith(".") & ~path.startswith("_")
    )


def list_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot listing of the batch files, with the same columns as ``list_folder``."""
    return ScratchSpace(spark).keep(list_folder(spark, folder).filter(is_batch_file()))


def scan_landing_folder(
    spark: SparkSession, folder: str, *, layout_if_empty: StructType | None = None
) -> DataFrame:
    """Read a folder's batch files, adding ``file_path`` and the ``batch_time`` parsed from it.

    The schema is inferred from the batch files only and must match across them. A folder without
    batch files is an error, unless ``layout_if_empty`` provides a schema for the empty result.
    """
    files = LandedFiles.open(
        list_folder(spark, folder).filter(is_batch_file()), ScratchSpace(spark)
    )
    columns = get_common_columns(files.footers)
    ddl = ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())
    if not ddl and layout_if_empty is None:
        raise SetupError(
            f"{folder} has no *{BATCH_SUFFIX} files to take the columns from"
        )
    return with_batch_time(
        files.rows(StructType.fromDDL(ddl) if ddl else layout_if_empty)
    )


def audit_landing_folder(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Validate each batch file's footer against ``schema`` using ``validate_footers``.

    Other files are not opened and get the verdict ``ignored``.
    """
    scratch = ScratchSpace(spark)
    listing = scratch.keep(list_folder(spark, folder, recursive=True))
    footers = LandedFiles.open(listing.filter(is_batch_file()), scratch).footers
    validated = validate_footers(footers, schema).select(
        "file_path",
        "verdict",
        "n_rows",
        "missing_columns",
        "wrong_type_columns",
        "extra_columns",
    )
    ignored = listing.filter(~is_batch_file()).select(
        "file_path", F.lit("ignored").alias("verdict")
    )
    return validated.unionByName(ignored, allowMissingColumns=True)


@dataclass(frozen=True)
class LandedFiles:
    """A set of listed files and their footers. Other files in the folder are never opened."""

    footers: DataFrame
    scratch: ScratchSpace

    @classmethod
    def open(cls, listing: DataFrame, scratch: ScratchSpace) -> LandedFiles:
        files = distribute_files(listing.select("file_path", "uri"), F.lit(0), scratch)
        return cls(scratch.keep(with_footers(files)), scratch)

    def with_reasons(self, schema: StructType) -> DataFrame:
        """Return the footers with the ``reason`` each file failed validation, or null if valid."""
        verdict = F.col("verdict")
        reason = (
            F.when(verdict == "unreadable", verdict)
            .when(verdict == "missing", F.concat_ws(": ", verdict, "missing_columns"))
            .when(
                verdict == "wrong_type",
                F.concat_ws(": ", verdict, "wrong_type_columns"),
            )
        )
        return validate_footers(self.footers, schema, any_time=True).withColumn(
            "reason", reason
        )

    def checked_rows(self, schema: StructType) -> DataFrame:
        """Like ``rows``, but first validate the files and raise an error naming an invalid one."""
        invalid_files = self.with_reasons(schema).select("file_path", "reason").dropna()
        if failure := invalid_files.orderBy("file_path").first():
            raise SchemaMismatchError(
                f"{failure.file_path} does not fit the layout ({failure.reason})"
            )
        return self.rows(schema)

    def rows(self, schema: StructType, *, mark_damage: bool = False) -> DataFrame:
        """Read only the columns in ``schema``, which every file must have, and add ``file_path``.

        Reads are split by row group, so a large file is spread across tasks. Timezone-aware
        timestamps become naive UTC, dates become midnight, and precision is truncated to
        microseconds.

        Corrupt data fails the job. With ``mark_damage``, it instead yields one row with
        ``is_damaged`` set to true, possibly after some rows that were still readable.
        """
        row_groups = self.footers.select(
            "file_path",
            "uri",
            F.posexplode("row_group_bytes").alias("row_group", "n_bytes"),
        )
        read_schema = arrow_schema(schema.toNullable().toDDL())

        def build_batch(
            columns: list[pa.Array], path: str, is_corrupt: bool
        ) -> pa.RecordBatch:
            paths, flags = (
                pa.repeat(value, len(columns[0])) for value in (path, is_corrupt)
            )
            names = ["file_path", *read_schema.names, "is_damaged"]
            return pa.record_batch([paths, *columns, flags], names)

        def read_row_groups(batches: Batches) -> Batches:
            for group in (row for batch in batches for row in batch.to_pylist()):
                path = group["file_path"]
                with open_file(group["uri"]) as stream:
                    try:
                        for columns in _read_row_group(
                            stream, group["row_group"], read_schema
                        ):
                            yield build_batch(columns, path, False)
                    except Exception as error:
                        if not (mark_damage and is_corruption_error(error)):
                            raise CheckFailedError(
                                f"{path} cannot be read: {error}"
                            ) from error
                        yield build_batch(
                            [pa.nulls(1, dtype) for dtype in read_schema.types],
                            path,
                            True,
                        )

        output_ddl = (
            f"file_path string, {schema.toNullable().toDDL()}, is_damaged boolean"
        )
        df = map_batches(
            distribute_files(row_groups, F.col("n_bytes"), self.scratch),
            read_row_groups,
            output_ddl,
        )
        return df if mark_damage else df.drop("is_damaged")


def _read_row_group(
    stream: pa.NativeFile, index: int, read_schema: pa.Schema
) -> Iterator[list[pa.Array]]:
    parquet = open_parquet(stream)
    remaining_rows = parquet.metadata.row_group(index).num_rows
    for batch in parquet.iter_batches(
        _ROWS_PER_BATCH, [index], read_schema.names, use_threads=False
    ):
        batch.validate(full=True)
        remaining_rows -= len(batch)
        yield [_cast_array(batch[field.name], field.type) for field in read_schema]
    if remaining_rows:
        raise ValueError(f"row group {index} lacks {remaining_rows} of its rows")


def _cast_array(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    if pa.types.is_timestamp(values.type):
        values = values.view(pa.timestamp(values.type.unit))
        if values.type.unit == "ns":
            values = pc.floor_temporal(values, unit="microsecond")
    return values.cast(target_type)
