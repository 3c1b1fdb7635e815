"""Exact data profiling: column statistics, CSV hazards and candidate keys."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from loadbay.frames import column, create_local_df, union_all
from loadbay.functions.times import sub_millisecond_micros
from loadbay.operators.distribute import (
    ROWS_PER_SALT_BUCKET,
    HotKeys,
    fits_one_task,
    preaggregate_hot_duplicates,
    repartition_for_grouping,
)
from loadbay.storage import ScratchSpace, materialize_if_needed

# Strings that common CSV dialects use as null markers.
NULL_LIKE_TEXTS = ["\\N", "NULL"]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, plus string lengths or timestamp range.

    Each column gets its own branch of a single plan, which scans and shuffles only that column.
    """
    return union_all(_profile_column(df, field) for field in df.schema)


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value_counts_df = df.groupBy(column(field.name).alias("value")).count()
    is_string = isinstance(field.dataType, StringType)
    is_timestamp = isinstance(field.dataType, TimestampNTZType)
    string_expr = "value" if is_string else "CAST(NULL AS string)"
    timestamp_expr = "value" if is_timestamp else "CAST(NULL AS timestamp_ntz)"
    stats_df = value_counts_df.selectExpr(
        "coalesce(sum(count), 0) AS n_rows",
        "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS n_null",
        "count(value) AS n_distinct",
        f"CAST(max(length({string_expr})) AS bigint) AS max_chars",
        f"sum(octet_length({string_expr}) * count) AS total_bytes",
        f"min({timestamp_expr}) AS min_time",
        f"max({timestamp_expr}) AS max_time",
    )
    return stats_df.select(F.lit(field.name).alias("column_name"), "*")


def _csv_hazard_conditions(field: StructField) -> dict[str, Column]:
    value = column(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        return {"sub_millisecond": sub_millisecond_micros(value) != 0}
    if not isinstance(field.dataType, StringType):
        return {}
    return {
        "empty": value == "",
        "padded": (
            value.startswith(" ")
            | value.startswith("\t")
            | value.endswith(" ")
            | value.endswith("\t")
        ),
        "comma": value.contains(","),
        "quote": value.contains('"'),
        "backslash": value.contains("\\"),
        "line_break": value.contains("\n") | value.contains("\r"),
        "null_like": value.isin(NULL_LIKE_TEXTS),
        "non_ascii": F.octet_length(value) != F.length(value),
    }


def profile_csv_hazards(df: DataFrame) -> DataFrame:
    """Count, in one scan, the values that a naive CSV dialect would alter or split."""
    counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(hazard).alias("hazard"),
            F.count_if(condition).alias("n_rows"),
        )
        for field in df.schema
        for hazard, condition in _csv_hazard_conditions(field).items()
    ]
    counts_array = F.array(*counts).cast(
        "array<struct<column_name:string,hazard:string,n_rows:bigint>>"
    )
    return df.select(counts_array.alias("counts")).select(F.inline("counts"))


def profile_keys(df: DataFrame, max_columns: int = 3) -> DataFrame:
    """Profile the uniqueness of each candidate key of up to ``max_columns`` columns.

    Rows are deduplicated first. Those with a null in the key count as ``n_incomplete``. Among the
    rest, ``n_keys`` counts distinct key values, ``n_clashing_keys`` counts duplicated key values,
    and ``largest_group`` is the maximum number of rows sharing one.

    Only duplicates are searched for, and the distinct count is derived from them. Each candidate's
    leading column is the one with the highest cardinality, and candidates with the same leading
    column share one shuffle on it. More rows increase the number of tasks, not their size.
    """
    col_names = df.columns
    scratch = ScratchSpace(df.sparkSession)
    candidates = [
        candidate
        for size in range(1, max_columns + 1)
        for candidate in combinations(col_names, size)
    ]
    distinct_df, n_rows, n_complete, *distinct_counts = scratch.keep_measured(
        _deduplicate(df),
        F.count("*"),
        _count_non_null_keys(col_names, candidates),
        *(F.approx_count_distinct(column(name), 0.1) for name in col_names),
    )
    cardinality = dict(zip(col_names, distinct_counts))
    candidates_by_leading_col = defaultdict(list)
    for candidate in candidates:
        candidates_by_leading_col[max(candidate, key=cardinality.get)].append(candidate)
    hot_keys = HotKeys.find_each(distinct_df, col_names)
    # Each leading column gets its own column-pruned scan. With a shared scan, a task would buffer
    # one row per leading column.
    key_counts_df = union_all(
        _count_rows_per_key(
            distinct_df,
            leading_col,
            candidate_group,
            n_rows,
            cardinality,
            hot_keys[leading_col],
        )
        for leading_col, candidate_group in candidates_by_leading_col.items()
    )

    candidate_rows = [
        (_left_out(col_names, c), ",".join(c), n)
        for c, n in zip(candidates, n_complete)
    ]
    ddl = "_left_out bigint, key_columns string, n_complete bigint"
    n_keys = F.col("n_complete") - F.col("n_surplus")
    return (
        create_local_df(df.sparkSession, candidate_rows, ddl)
        .join(_count_duplicate_keys(key_counts_df), "_left_out", "left")
        .fillna(0)
        .select(
            "key_columns",
            (n_rows - F.col("n_complete")).alias("n_incomplete"),
            n_keys.alias("n_keys"),
            "n_clashing_keys",
            F.greatest("largest_clash", F.least(n_keys, F.lit(1))).alias(
                "largest_group"
            ),
        )
    )


def _deduplicate(df: DataFrame) -> DataFrame:
    df = materialize_if_needed(df)
    preaggregated_df = preaggregate_hot_duplicates(df, "_copies").drop("_copies")
    return repartition_for_grouping(preaggregated_df, df.columns, df.count()).distinct()


def _left_out(col_names: Sequence[str], candidate: Sequence[str]) -> int:
    """Return a candidate key's ``grouping_id``: one bit per column, set if it is excluded."""
    return int("".join("0" if name in candidate else "1" for name in col_names), 2)


def _null_bitmask(col_names: Sequence[str]) -> Column:
    """Return a bitmask of each row's null columns, in the same bit order as ``_left_out``."""
    return sum(
        column(name).isNull().cast("bigint") * 2**bit
        for bit, name in enumerate(col_names[::-1])
    )


def _count_non_null_keys(
    col_names: Sequence[str], candidates: Sequence[Sequence[str]]
) -> Column:
    """Build an aggregate that counts, per candidate key, the rows with no null key column."""
    null_mask = _null_bitmask(col_names)
    is_complete = (
        null_mask.bitwiseAND(~_left_out(col_names, candidate)) == 0
        for candidate in candidates
    )
    return F.array(*(F.count(F.when(condition, True)) for condition in is_complete))


def _count_rows_per_key(
    df: DataFrame,
    leading_col: str,
    candidates: Sequence[Sequence[str]],
    n_rows: int,
    cardinality: Mapping[str, int],
    hot_keys: HotKeys,
) -> DataFrame:
    """Return the row count (``_size``) of every non-null key value that may be duplicated.

    All ``candidates`` include ``leading_col``. ``cardinality`` holds each column's approximate
    distinct count. Low-cardinality keys are aggregated map-side. Otherwise each value of
    ``leading_col`` is fully aggregated by one task, except for ``hot_keys``, which are counted per
    salt bucket and summed in a second shuffle.
    """
    col_names = df.columns
    other_cols = [
        name
        for name in col_names
        if name != leading_col and any(name in c for c in candidates)
    ]
    group_cols = ["_left_out", leading_col, *other_cols]

    def count_values(input_df: DataFrame, *extra_cols: str) -> DataFrame:
        grouping_id = F.explode(
            F.lit([_left_out(col_names, candidate) for candidate in candidates])
        )
        exploded_df = input_df.withColumn("_left_out", grouping_id)
        for name in other_cols:
            is_key_col = (
                F.col("_left_out").bitwiseAND(2 ** col_names[::-1].index(name)) == 0
            )
            exploded_df = exploded_df.filter(~is_key_col | column(name).isNotNull())
            exploded_df = exploded_df.withColumn(name, F.when(is_key_col, column(name)))
        return exploded_df.groupBy(*map(column, group_cols), *extra_cols).agg(
            F.count("*").alias("_size")
        )

    non_null_df = df.select(*map(column, [leading_col, *other_cols])).filter(
        column(leading_col).isNotNull()
    )
    if fits_one_task(
        sum(prod(cardinality[name] for name in candidate) for candidate in candidates)
    ):
        return count_values(non_null_df).select("_left_out", "_size")

    n_non_unique = min(n_rows, 2 * (n_rows - cardinality[leading_col]))
    n_groups = max(n_rows, n_non_unique * len(candidates))
    non_hot_df = repartition_for_grouping(
        non_null_df.filter(~hot_keys.is_hot()), [leading_col], n_groups
    )
    if cardinality[leading_col] > n_rows / 2:
        # A value that is unique in its column cannot be part of a duplicate key.
        value_count = F.count("*").over(Window.partitionBy(column(leading_col)))
        non_hot_df = non_hot_df.withColumn("_alike", value_count).filter(
            F.col("_alike") > 1
        )
    counts_df = count_values(non_hot_df).select("_left_out", "_size")
    if not hot_keys.lanes:
        return counts_df

    n_hot_groups = sum(hot_keys.lanes.values()) * ROWS_PER_SALT_BUCKET * len(candidates)
    salted_df = non_null_df.filter(hot_keys.is_hot()).withColumn(
        "_lane", hot_keys.lane(non_null_df)
    )
    partial_df = count_values(
        repartition_for_grouping(salted_df, [leading_col, "_lane"], n_hot_groups),
        "_lane",
    )
    grouped = repartition_for_grouping(partial_df, group_cols, n_hot_groups).groupBy(
        *map(column, group_cols)
    )
    return counts_df.unionByName(
        grouped.agg(F.sum("_size").alias("_size")).select(*counts_df.columns)
    )


def _count_duplicate_keys(key_counts_df: DataFrame) -> DataFrame:
    """Summarize the duplicated values of each candidate key."""
    size = F.col("_size")
    return (
        key_counts_df.filter(size > 1)
        .groupBy("_left_out")
        .agg(
            F.count("*").alias("n_clashing_keys"),
            F.sum(size - 1).alias("n_surplus"),
            F.max(size).alias("largest_clash"),
        )
    )
