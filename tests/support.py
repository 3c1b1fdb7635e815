"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay.frames import create_local_df
from loadbay.plans.tables import TABLE_SCHEMAS
from loadbay.storage import new_id
from loadbay.targets import Target


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def to_multiset(rows: DataFrame | pa.Table | list) -> Counter:
    """Convert rows to a multiset of tuples, treating NaN values as equal."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(values.to_pylist() for values in rows.columns))
    return Counter(map(_normalize_value, rows))


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    missing = list(expected - actual)
    unexpected = list(actual - expected)
    assert (
        not missing and not unexpected
    ), f"missing {missing[:5]}, surplus {unexpected[:5]}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(result_df, expected)


def numbers(spark: SparkSession, *bounds: int) -> DataFrame:
    """Return a DataFrame with ``id`` and ``label`` columns for a range of IDs."""
    return spark.range(*bounds, numPartitions=2).selectExpr(
        "id", "concat('row ', id) AS label"
    )


def ids(df: DataFrame) -> list[int]:
    return sorted(row.id for row in df.collect())


def products(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_table_df(spark, "product_master", rows)


def make_table_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return create_local_df(spark, rows, TABLE_SCHEMAS[table_name])


def get_journal_actions(target: Target) -> list[str]:
    return [entry.action for entry in target.journal().orderBy("recorded_at").collect()]


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and count the rows its jobs read from file and range sources."""
    context, tag = spark.sparkContext, new_id()
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_sc = context._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def read_rows(data_dir: str, table: str, columns: str = "*") -> list[tuple]:
    """Read a table's rows as plain tuples without using Spark."""
    return list(
        to_multiset(run_sql(data_dir, f"SELECT {columns} FROM {table}")).elements()
    )


def product(
    sensor: str | None, created_at: datetime | None, name: str = "jam", expires_at=None
) -> tuple:
    return "Packing", sensor, created_at, name, expires_at


def make_feed_df(spark: SparkSession, files: dict[int, list[tuple]]) -> DataFrame:
    rows = [
        (file_id, i, *row)
        for file_id, records in files.items()
        for i, row in enumerate(records)
    ]
    return make_table_df(spark, "product_feed", rows)
