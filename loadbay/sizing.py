"""Estimate DataFrame sizes and task counts without triggering a Spark job."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

# The size Spark reports for a source without statistics, such as a database table.
_UNKNOWN_BYTES = 2**63 - 1

MAX_SHUFFLE_TASKS = 200_000


def ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def n_cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size shown by ``explain("cost")`` is within the broadcast threshold."""
    threshold = _get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return _estimated_bytes(_optimized_plan(df)) <= threshold


def input_bytes(df: DataFrame) -> int:
    """Estimate the input size in bytes; if unknown, assume one full split per shuffle partition."""
    spark = df.sparkSession
    sources = _optimized_plan(df).collectLeaves()
    size_bytes = sum(
        _estimated_bytes(sources.apply(index)) for index in range(sources.size())
    )
    if size_bytes < _UNKNOWN_BYTES:
        return size_bytes
    return shuffle_partitions(spark) * max_partition_bytes(spark)


def count_input_files(df: DataFrame) -> int:
    return len(df._jdf.inputFiles())


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan is a cheap, deterministic scan of Parquet or in-memory data."""
    plan = _optimized_plan(df)
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    if plan.nodeName() == "LogicalRelation":
        return plan.relation().toString() == "parquet"
    return plan.nodeName() in ("LocalRelation", "Range")


def estimate_scan_tasks(df: DataFrame) -> int:
    return estimate_tasks_for_bytes(df.sparkSession, input_bytes(df))


def estimate_tasks_for_bytes(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the number of input splits: one per core, subject to the split size limits."""
    min_split_bytes = _get_conf_bytes(spark, "spark.sql.files.openCostInBytes")
    split_bytes = min(
        max_partition_bytes(spark),
        max(min_split_bytes, size_bytes // n_cores(spark) + 1),
    )
    return max(1, ceil_div(size_bytes, split_bytes))


def shuffle_tasks(df: DataFrame) -> int:
    """Return a task count that uses every core and limits each task to about one split."""
    return min(
        max(estimate_scan_tasks(df), n_cores(df.sparkSession)), MAX_SHUFFLE_TASKS
    )


def _optimized_plan(df: DataFrame) -> Any:
    return df._jdf.queryExecution().optimizedPlan()


def _estimated_bytes(plan: Any) -> int:
    return int(str(plan.stats().sizeInBytes()))


def max_partition_bytes(spark: SparkSession) -> int:
    return _get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size setting such as ``10m`` or ``134217728b`` into bytes."""
    value = spark.conf.get(key).strip().lower().removesuffix("b")
    if value[-1].isdigit():
        return int(value)
    return int(value[:-1]) * 1024 ** ("kmgtp".index(value[-1]) + 1)
