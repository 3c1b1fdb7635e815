"""Write and read lossless CSV exports."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loadbay.errors import SchemaMismatchError, SetupError
from loadbay.frames import column
from loadbay.operators.distribute import repartition_for_write
from loadbay.storage import exists, new_id

DEFAULT_RECORDS_PER_FILE = 100_000

# RFC 4180, as expected by database bulk loaders. Nulls are unquoted empty fields and empty strings
# are quoted. Spark's defaults would escape quotes with a backslash and trim whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default formats would truncate timestamps to milliseconds.
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
}

_CSV_SUPPORTED_TYPES = (
    StringType,
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def find_csv_unsupported_columns(schema: StructType) -> list[str]:
    """Return the columns that cannot round-trip through CSV (array, map, struct, binary, etc.)."""
    return [
        field.name
        for field in schema
        if not isinstance(field.dataType, _CSV_SUPPORTED_TYPES)
    ]


def require_csv_compatible(rows: DataFrame) -> None:
    if unsupported_cols := find_csv_unsupported_columns(rows.schema):
        raise SchemaMismatchError(
            f"CSV cannot hold the columns {', '.join(unsupported_cols)}"
        )
    if (
        len(rows.columns) == 1
        and not rows.filter(column(rows.columns[0]).isNull()).isEmpty()
    ):
        raise SchemaMismatchError(
            f"nulls in the only column, {rows.columns[0]}, would be blank lines"
        )


def _require_only_export_files(spark: SparkSession, folder: str) -> None:
    if exists(spark, folder):
        files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        non_csv_file = (
            files_df.filter(~F.col("_metadata.file_name").endswith(".csv"))
            .select("path")
            .first()
        )
        if non_csv_file:
            raise SetupError(
                f"{folder} is not an earlier export, since it holds {non_csv_file.path}"
            )


def export_csv(
    rows: DataFrame,
    folder: str,
    *,
    mode: str = "overwrite",
    max_records_per_file: int = DEFAULT_RECORDS_PER_FILE,
    n_writers: int | None = None,
) -> int:
    """Write the rows in parallel as ``*.csv`` files of bounded size, each with a header.

    ``mode`` is the Spark save mode, so ``overwrite`` deletes any previous export. To prevent data
    loss, it is rejected if the folder contains non-CSV files. Returns the row count observed
    during the write.
    """
    if max_records_per_file < 1:
        raise SetupError("max_records_per_file must be positive")
    require_csv_compatible(rows)
    if mode.lower() == "overwrite":
        _require_only_export_files(rows.sparkSession, folder)
    observation = Observation()
    observed_df = repartition_for_write(rows, n_writers).observe(
        observation, F.count("*").alias("n_rows")
    )
    writer = observed_df.write.mode(mode)
    writer.options(
        **_CSV_OPTIONS, **_TIME_FORMATS, maxRecordsPerFile=max_records_per_file
    ).csv(folder)
    return observation.get["n_rows"]


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``export_csv``, streaming each file. Fails on any malformed record.

    Use ``CsvRecords`` for CSV files from other sources.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
        pathGlobFilter="*.csv",
        # Defaults to the NUL character, which would be dropped from fields containing a quote.
        charToEscapeQuoteEscaping='"',
        # Spark maps unquoted empty fields to this sentinel, and the sentinel to null. With the
        # default sentinel (an empty string), quoted empty fields would also become null.
        nullValue=new_id() + new_id(),
    )
    return reader.csv(folder)


def exported_file_no() -> Column:
    """Return a numeric ID for each record's source file, unique within one export.

    Spark file names contain the writing task's partition ID and a per-task file counter, which
    Spark keeps below one million.
    """
    file_name = F.col("_metadata.file_name")
    pattern = r"part-(\d+)-.*[-.]c(\d+)\.csv"
    partition_id, counter = (
        F.regexp_extract(file_name, pattern, group).cast("bigint") for group in (1, 2)
    )
    return partition_id * 1_000_000 + counter
