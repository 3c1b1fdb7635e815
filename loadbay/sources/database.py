"""Read a database table over parallel JDBC connections."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from loadbay.connection import Database
from loadbay.errors import SetupError

# Supported partition column types and their SQL names.
_SPLITTABLE_TYPES = {
    TimestampNTZType: "TIMESTAMP",
    DateType: "DATE",
    IntegralType: "BIGINT",
}

_SAMPLED_ROWS_PER_RANGE = 400


def sql_name(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def read_query(spark: SparkSession, database: Database, query: str) -> DataFrame:
    """Read the result of a small query over a single connection."""
    return (
        spark.read.format("jdbc")
        .options(**database.spark_options(), query=query)
        .load()
    )


def read_range_partitioned(
    spark: SparkSession,
    database: Database,
    table: str,
    partition_col: str | None = None,
    n_ranges: int | None = None,
) -> DataFrame:
    """Read every row of ``table`` exactly once, in up to ``n_ranges`` balanced range partitions.

    ``partition_col`` defaults to the first timestamp, date or integer column, falling back to the
    length of the first string column. The outer ranges are unbounded, and nulls get their own
    partition if they would fill at least half of one, so the boundaries affect only skew, never
    the result. Rows with equal keys stay in the same partition.
    """
    unpartitioned_df = read_query(spark, database, f"SELECT * FROM {table}")
    key, sql_type = _resolve_split_key(unpartitioned_df.schema, partition_col)
    n_ranges = n_ranges or database.max_connections
    if key is None or n_ranges == 1:
        return unpartitioned_df
    sample = _sample_sorted_keys(
        spark, database, table, key, n_ranges * _SAMPLED_ROWS_PER_RANGE
    )
    values = [value for value in sample if value is not None]
    if not values:
        return unpartitioned_df

    needs_null_partition = 2 * (len(sample) - len(values)) * n_ranges >= len(sample)
    n_value_ranges = n_ranges - needs_null_partition
    quantiles = dict.fromkeys(
        values[len(values) * i // n_value_ranges] for i in range(1, n_value_ranges)
    )
    bounds = [
        None,
        *(f"CAST('{value.strip()}' AS {sql_type})" for value in quantiles),
        None,
    ]
    predicates = [
        (f"{key} >= {low}" if low else f"{key} IS NOT NULL")
        + (f" AND {key} < {high}" if high else "")
        for low, high in pairwise(bounds)
    ]
    if needs_null_partition:
        predicates.append(f"{key} IS NULL")
    else:
        predicates[0] += f" OR {key} IS NULL"
    options = database.spark_options()
    partitioned_df = spark.read.jdbc(
        database.url, table, predicates=predicates, properties=options
    )
    return partitioned_df.coalesce(database.max_connections)


def _resolve_split_key(
    schema: StructType, partition_col: str | None
) -> tuple[str | None, str]:
    """Return the SQL expression to partition by, if any, and its SQL type."""
    for field in schema:
        for spark_type, sql_type in _SPLITTABLE_TYPES.items():
            if isinstance(field.dataType, spark_type) and partition_col in (
                None,
                field.name,
            ):
                return sql_name(field.name), sql_type
    if partition_col is not None:
        raise SetupError(
            f"{partition_col} is not a time, date or integer column of the table"
        )
    string_cols = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    return f"LENGTH({sql_name(string_cols[0])})" if string_cols else None, "BIGINT"


def _sample_sorted_keys(
    spark: SparkSession, database: Database, table: str, key: str, sample_size: int
) -> list[str | None]:
    """Sample about ``sample_size`` keys, sorted by value and formatted as text by the database.

    Equal-width ranges are prone to skew: one timestamp reset to 1970 would put all other rows in
    a single partition.
    """
    with database.transaction(spark) as txn:
        fraction = sample_size / max(1, txn.number(f"SELECT COUNT(*) FROM {table}"))
    # Unless the expression references a column, Derby evaluates it once for the entire table.
    random_expr = f"RANDOM() + CASE WHEN {key} IS NULL THEN 0 ELSE 0 END"
    query = (
        f'SELECT {key} AS "value", CAST({key} AS CHAR(30)) AS "text" FROM {table} '
        f"WHERE {random_expr} < {fraction:e}"
    )
    return [
        row.text
        for row in read_query(spark, database, query)
        .orderBy("value")
        .take(2 * sample_size)
    ]
