"""Read and validate Parquet footer metadata.

Spark infers a source's schema from one file, and reads columns missing from other files as nulls.
This module reads every footer in tasks, without decoding any rows.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from loadbay.errors import SchemaMismatchError
from loadbay.frames import arrow_schema
from loadbay.tasks import Batches, map_batches, open_file

_FOOTER_DDL = "n_rows bigint, columns array<struct<name:string,type:string>>, row_group_bytes array<bigint>"


def open_parquet(stream: pa.NativeFile) -> pq.ParquetFile:
    return pq.ParquetFile(
        stream, coerce_int96_timestamp_unit="us", page_checksum_verification=True
    )


def is_corruption_error(error: Exception) -> bool:
    """Return whether an error is caused by a file's contents rather than a failure to access it."""
    if isinstance(error, OSError):
        return error.errno is None
    return isinstance(error, (ValueError, NotImplementedError))


def with_footers(files: DataFrame) -> DataFrame:
    """Add ``n_rows``, ``columns`` and ``row_group_bytes`` to a file listing with a ``uri`` column.

    ``columns`` holds the name and Spark type of each top-level column. All three are null for a
    file without a valid footer.
    """
    footer_schema = arrow_schema(_FOOTER_DDL)

    def read_footers(batches: Batches) -> Batches:
        for batch in batches:
            footer_rows = [_read_footer(uri) for uri in batch["uri"].to_pylist()]
            footers = pa.RecordBatch.from_pylist(footer_rows, footer_schema)
            yield pa.record_batch(
                batch.columns + footers.columns,
                batch.schema.names + footer_schema.names,
            )

    return map_batches(
        files, read_footers, f"{files.schema.toNullable().toDDL()}, {_FOOTER_DDL}"
    )


def _read_footer(uri: str) -> dict:
    with open_file(uri) as stream:
        try:
            parquet = open_parquet(stream)
            fields = parquet.schema_arrow
            metadata = parquet.metadata
        except Exception as error:
            if is_corruption_error(error):
                return {}
            raise
    int96_cols = {leaf.path for leaf in parquet.schema if leaf.physical_type == "INT96"}
    types = (
        "timestamp" if field.name in int96_cols else _spark_type_name(field.type)
        for field in fields
    )
    row_groups = map(metadata.row_group, range(metadata.num_row_groups))
    return {
        "n_rows": metadata.num_rows,
        "columns": list(zip(fields.names, types)),
        "row_group_bytes": [group.total_byte_size for group in row_groups],
    }


def _spark_type_name(arrow_type: pa.DataType) -> str:
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except PySparkException:
        return str(arrow_type)


def validate_footers(
    footers: DataFrame, schema: StructType, *, any_time: bool = False
) -> DataFrame:
    """Validate each file's footer against the expected schema.

    Adds ``missing_columns``, ``wrong_type_columns`` and ``extra_columns`` as sorted,
    comma-separated lists, and a ``verdict``: the first that applies of unreadable, missing,
    wrong_type, extra and ok. With ``any_time``, ``date`` and ``timestamp`` columns are also
    accepted where ``timestamp_ntz`` is expected.
    """

    def has_wrong_type(column: Column) -> Column:
        is_mismatch = F.lit(False)
        for field in schema:
            allowed_types = [field.dataType.simpleString()]
            if any_time and allowed_types == ["timestamp_ntz"]:
                allowed_types += ["timestamp", "date"]
            is_mismatch |= (column["name"] == field.name) & ~column["type"].isin(
                allowed_types
            )
        return is_mismatch

    actual_names = F.col("columns.name")
    expected_names = F.lit(schema.names)
    mismatches = {
        "missing": F.array_except(expected_names, actual_names),
        "wrong_type": F.array_distinct(F.filter("columns", has_wrong_type)["name"]),
        "extra": F.array_except(actual_names, expected_names),
    }
    verdict = F.when(actual_names.isNull(), "unreadable")
    for kind, names in mismatches.items():
        verdict = verdict.when(F.size(names) > 0, kind)
    mismatch_cols = {
        f"{kind}_columns": F.array_join(F.sort_array(names), ",")
        for kind, names in mismatches.items()
    }
    return footers.withColumns({**mismatch_cols, "verdict": verdict.otherwise("ok")})


def get_common_columns(
    footers: DataFrame, names: Sequence[str] | None = None
) -> dict[str, str]:
    """Return the column names and types shared by all files, optionally limited to ``names``.

    The result is empty if there are no files. Raises ``SchemaMismatchError``, naming the files, if
    one is unreadable or two schemas differ in anything but column order.
    """
    columns = F.col("columns")
    if names is not None:
        columns = F.filter(columns, lambda column: column["name"].isin(list(names)))
    example = F.min(F.struct("file_path", columns)).alias("example")
    distinct_schemas = footers.groupBy(F.sort_array(columns).alias("kind")).agg(example)
    examples = [row.example for row in distinct_schemas.orderBy("kind").take(2)]
    if not examples:
        return {}
    (path, schema), (other_path, other_schema) = examples[0], examples[-1]
    if schema is None:
        raise SchemaMismatchError(f"{path} is not a readable Parquet file")
    schema, other_schema = dict(schema), dict(other_schema)
    if differences := [
        f"{name} is {schema.get(name, 'missing')} in {path} "
        f"but {other_schema.get(name, 'missing')} in {other_path}"
        for name in schema | other_schema
        if schema.get(name) != other_schema.get(name)
    ]:
        raise SchemaMismatchError(
            "the source's files differ: " + "; ".join(differences)
        )
    return schema
