"""Compare source and target schemas, and conform source columns to the target schema."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    StringType,
    StructType,
    TimestampNTZType,
)

from loadbay.errors import SchemaMismatchError
from loadbay.frames import column
from loadbay.functions.times import epoch_micros, from_epoch_micros, parse_sender_time

COLUMN_DIFF_DDL = (
    "column_name string, expected_type string, actual_type string, expected_pos int, "
    "actual_pos int, verdict string"
)

# Lossless widening targets for each type. Decimals are checked by precision and scale instead.
_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
    "date": ("timestamp_ntz", "timestamp"),
    "timestamp": ("timestamp_ntz",),
    "timestamp_ntz": ("timestamp",),
}

# Number of decimal digits in each integer type's maximum value.
_INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


class ColumnDiff(NamedTuple):
    """Positions are 1-based. ``verdict`` is missing, extra, wrong_type, moved or ok."""

    column_name: str
    expected_type: str | None
    actual_type: str | None
    expected_pos: int | None
    actual_pos: int | None
    verdict: str


def diff_schemas(expected: StructType, actual: StructType) -> list[ColumnDiff]:
    """Return one diff per top-level column in either schema, ignoring nullability."""
    expected_cols = _types_and_positions(expected)
    actual_cols = _types_and_positions(actual)
    diffs = []
    for name in expected_cols | actual_cols:
        expected_type, expected_pos = expected_cols.get(name, (None, None))
        actual_type, actual_pos = actual_cols.get(name, (None, None))
        if name not in actual_cols:
            verdict = "missing"
        elif name not in expected_cols:
            verdict = "extra"
        elif actual_type != expected_type:
            verdict = "wrong_type"
        else:
            verdict = "ok" if actual_pos == expected_pos else "moved"
        diffs.append(
            ColumnDiff(
                name, expected_type, actual_type, expected_pos, actual_pos, verdict
            )
        )
    return diffs


def _types_and_positions(schema: StructType) -> dict[str, tuple[str, int]]:
    return {
        f.name: (f.dataType.simpleString(), pos)
        for pos, f in enumerate(schema, start=1)
    }


def require_matching_schema(
    expected: StructType, actual: StructType, *fail_on: str
) -> None:
    mismatches = [
        f"{diff.column_name} ({diff.verdict}: expected {diff.expected_type or 'nothing'}, "
        f"found {diff.actual_type or 'nothing'})"
        for diff in diff_schemas(expected, actual)
        if diff.verdict in fail_on
    ]
    if mismatches:
        raise SchemaMismatchError(
            "the source does not fit the layout: " + ", ".join(mismatches)
        )


def select_schema_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order. Raise if any is missing or has the wrong type."""
    require_matching_schema(schema, df.schema, "missing", "wrong_type")
    return df if df.columns == schema.names else df.select(*map(column, schema.names))


def is_lossless_cast(source: DataType, target: DataType) -> bool:
    """Return whether ``target`` can represent every value of ``source``."""
    from_type = source.simpleString()
    to_type = target.simpleString()
    if isinstance(source, DecimalType) and to_type in _INTEGER_DIGITS:
        return source.scale == 0 and source.precision < _INTEGER_DIGITS[to_type]
    if from_type in _INTEGER_DIGITS:
        source = DecimalType(_INTEGER_DIGITS[from_type], 0)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return 0 <= target.scale - source.scale <= target.precision - source.precision
    return from_type in (to_type, "void") or to_type in _WIDER_TYPES.get(from_type, ())


def cast_as_utc(value: Column, source: DataType, target: DataType) -> Column:
    """Cast ``value``, converting timestamps in UTC regardless of the session time zone."""
    from_type = source.simpleString()
    to_type = target.simpleString()
    if from_type == "timestamp" and to_type in ("timestamp_ntz", "date"):
        value = from_epoch_micros(F.unix_micros(value))
    elif to_type == "timestamp" and from_type in ("timestamp_ntz", "date"):
        value = F.timestamp_micros(epoch_micros(value.cast("timestamp_ntz")))
    return value if from_type == to_type else value.cast(target)


def widen_to_schema(expected: StructType, actual: StructType) -> list[Column]:
    """Return the columns of ``actual``, reordered and cast to match ``expected``.

    Raises on a missing or extra column, or on a potentially lossy cast, regardless of the data.
    """
    target_types = {field.name: field.dataType for field in expected}
    widened_schema = StructType()
    for field in actual:
        target_type = target_types.get(field.name, field.dataType)
        is_lossless = is_lossless_cast(field.dataType, target_type)
        widened_schema.add(field.name, target_type if is_lossless else field.dataType)
    require_matching_schema(expected, widened_schema, "missing", "extra", "wrong_type")
    return [
        cast_as_utc(column(name), actual[name].dataType, target_type).alias(name)
        for name, target_type in target_types.items()
    ]


def try_parse_text(
    text: Column, data_type: DataType, parse_time: Callable[[Column], Column]
) -> Column:
    """Parse a string column as ``data_type``, returning null for unparseable values."""
    if isinstance(data_type, StringType):
        return text
    return (
        parse_time(text)
        if isinstance(data_type, TimestampNTZType)
        else text.try_cast(data_type)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse string columns into the types in ``schema``, matching columns by name.

    Adds ``typed``, a struct with that schema, and ``bad_column``, the first column that failed to
    parse and became null. Null inputs are not errors. The original columns are unchanged.
    """
    require_matching_schema(schema, df.schema, "missing")
    typed_cols = []
    for field in schema:
        value = column(field.name)
        if df.schema[field.name].dataType != field.dataType:
            value = try_parse_text(
                value.cast("string"), field.dataType, parse_sender_time
            )
        typed_cols.append(value.alias(field.name))
    parse_failures = (
        F.when(column(name).isNotNull() & F.col("typed")[name].isNull(), name)
        for name in schema.names
    )
    return df.withColumn("typed", F.struct(*typed_cols)).withColumn(
        "bad_column", F.coalesce(*parse_failures)
    )
