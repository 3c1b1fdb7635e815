"""Utilities for building DataFrames and running Spark actions."""

import json
import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from loadbay.sizing import n_cores

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 64


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Build a Spark SQL string literal, also escaping ``{`` to prevent ``${name}`` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def column(name: str) -> Column:
    """Return a top-level column by its exact name, even if it contains dots or spaces."""
    return F.col(quoted(name))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid a job on Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def struct_array_literal(rows: Iterable[Sequence], ddl: str) -> Column:
    """Build a constant array of structs from a small number of local rows."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return F.from_json(F.lit(json.dumps(records)), ArrayType(schema))


def force_evaluation(df: DataFrame) -> None:
    """Fully evaluate a DataFrame for its side effects and discard the output."""
    df.write.format("noop").mode("append").save()


def max_concurrent_jobs(spark: SparkSession) -> int:
    return min(n_cores(spark), _MAX_CONCURRENT_JOBS)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(max_concurrent_jobs(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
