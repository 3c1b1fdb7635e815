"""Global row numbers, slices and running totals without a single-partition window."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType, TimestampNTZType

from loadbay.errors import SetupError
from loadbay.frames import column
from loadbay.functions.hashing import flat_value
from loadbay.sizing import MAX_SHUFFLE_TASKS, estimate_scan_tasks, shuffle_tasks
from loadbay.storage import ScratchSpace

_PARTITION_COLUMN = "_sort_part"
_ORDINAL_COLUMN = "_sort_ordinal"

# The rank error of an approximate quantile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class NumberedCopy:
    """A sorted copy of a table, with one file per range partition and each file's row count.

    Materializing the sort fixes the range boundaries, which Spark would otherwise resample on
    every pass, so row positions are stable after executor loss or a restart. ``files`` has one
    entry per task, capped at 200,000 regardless of the row count.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    files: Sequence[Row]

    @classmethod
    def write(cls, df: DataFrame, order_by: Sequence[str], folder: str) -> NumberedCopy:
        """Write ``df`` sorted ascending with nulls first; the remaining columns break ties.

        If ``order_by`` is empty, rows keep their read order and no shuffle is needed.
        """
        ordered_df = (
            _sort_with_tiebreakers(df, order_by)
            if order_by
            else df.coalesce(MAX_SHUFFLE_TASKS)
        )
        ordered_df = ordered_df.withColumns(
            {
                _PARTITION_COLUMN: F.spark_partition_id(),
                _ORDINAL_COLUMN: F.monotonically_increasing_id(),
            }
        )
        ordered_df.write.option("maxRecordsPerFile", 0).parquet(folder)
        return cls.open(df.sparkSession, folder, ordered_df.schema)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, schema: StructType | None = None
    ) -> NumberedCopy:
        stored_df = (spark.read.schema(schema) if schema else spark.read).parquet(
            folder
        )
        files_df = stored_df.groupBy(F.col("_metadata.file_name").alias("name")).agg(
            F.min(_PARTITION_COLUMN).alias("part"),
            F.min(_ORDINAL_COLUMN).alias("first_ordinal"),
            F.count("*").alias("n_rows"),
        )
        return cls(
            spark,
            folder,
            stored_df.schema,
            sorted(files_df.collect(), key=lambda f: f.part),
        )

    @property
    def n_rows(self) -> int:
        return self._starts[-1]

    def rows(self) -> DataFrame:
        """Return all rows, with a 0-based ``row_pos`` as the first column."""
        return self._numbered(self._read(self.folder), range(len(self.files)))

    def slice(self, offset: int, limit: int) -> DataFrame:
        """Return ``limit`` rows starting at ``offset``, reading only the Parquet pages needed."""
        end = min(offset + limit, self.n_rows)
        if offset >= end:
            return self.rows().limit(0)
        file_indexes = range(
            bisect_right(self._starts, offset) - 1, bisect_left(self._starts, end)
        )
        stored_df = self._read(
            *(f"{self.folder}/{self.files[index].name}" for index in file_indexes)
        )
        first = offset - self._shift(file_indexes[0])
        last = end - 1 - self._shift(file_indexes[-1])
        return self._numbered(
            stored_df.filter(F.col(_ORDINAL_COLUMN).between(first, last)), file_indexes
        )

    def running_totals(self, amount_cols: Sequence[str]) -> DataFrame:
        """Return all rows with ``<amount>_so_far``, the cumulative sum including the current row.

        The amount columns must hold non-null integers.
        """
        stored_df = self._read(self.folder)
        sums_df = stored_df.groupBy(_PARTITION_COLUMN).agg(
            *(F.sum(name).alias(name) for name in amount_cols)
        )
        partition_sums = sorted(sums_df.collect())
        partition_window = Window.partitionBy(_PARTITION_COLUMN).orderBy(
            _ORDINAL_COLUMN
        )
        running_window = partition_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {}
        for name in amount_cols:
            prefix_sums = accumulate((row[name] for row in partition_sums), initial=0)
            offset = _lookup_by_partition(
                {
                    row[_PARTITION_COLUMN]: total
                    for row, total in zip(partition_sums, prefix_sums)
                }
            )
            totals[f"{name}_so_far"] = F.sum(name).over(running_window) + offset
        partitioned_df = stored_df.repartitionById(
            max(1, len(self.files)), _PARTITION_COLUMN
        )
        return partitioned_df.withColumns(totals).drop(
            _PARTITION_COLUMN, _ORDINAL_COLUMN
        )

    @cached_property
    def _starts(self) -> list[int]:
        """The global position of each file's first row, followed by the total row count."""
        return list(accumulate((file.n_rows for file in self.files), initial=0))

    def _shift(self, index: int) -> int:
        """Return the offset that converts a file's stored ordinals to global row positions."""
        return self._starts[index] - self.files[index].first_ordinal

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _numbered(self, stored_df: DataFrame, file_indexes: range) -> DataFrame:
        offset = _lookup_by_partition(
            {self.files[index].part: self._shift(index) for index in file_indexes}
        )
        return stored_df.select(
            (F.col(_ORDINAL_COLUMN) + offset).alias("row_pos"), "*"
        ).drop(_PARTITION_COLUMN, _ORDINAL_COLUMN)


def _sort_with_tiebreakers(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    tiebreakers = [field for field in df.schema if field.name not in order_by]
    return sort_balanced(df, [*map(column, order_by), *map(flat_value, tiebreakers)])


def sort_balanced(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort into range partitions of similar size, even if most rows share the same sort key."""
    # Tied rows are interchangeable, so a large group may span many partitions. They compress so
    # well that AQE would coalesce those partitions again without an explicit partition count.
    n_partitions = [shuffle_tasks(df)] if estimate_scan_tasks(df) > 1 else []
    return (
        df.withColumn(_PARTITION_COLUMN, F.spark_partition_id())
        .repartitionByRange(*n_partitions, *order_by, _PARTITION_COLUMN)
        .sortWithinPartitions(*order_by)
        .drop(_PARTITION_COLUMN)
    )


def _lookup_by_partition(values: dict[int, int]) -> Column:
    """Look up the value for each row's sort partition in a literal array."""
    min_id = min(values, default=0)
    max_id = max(values, default=0)
    literals = ", ".join(
        f"{values.get(partition_id, 0)}L" for partition_id in range(min_id, max_id + 1)
    )
    return F.expr(f"array({literals})[{_PARTITION_COLUMN} - {min_id}]")


def write_sorted_copy(df: DataFrame, order_by: Sequence[str]) -> NumberedCopy:
    return NumberedCopy.write(df, order_by, ScratchSpace(df.sparkSession).path())


def number_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prepend ``row_pos``, a consecutive 0-based row number."""
    return write_sorted_copy(df, order_by).rows()


def with_previous_row(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in global order (null for the first row)."""
    numbered_df = number_rows(df, order_by)
    previous = F.struct(*map(column, df.columns)).alias("previous")
    lagged_df = numbered_df.select((F.col("row_pos") + 1).alias("row_pos"), previous)
    return numbered_df.join(lagged_df, "row_pos", "left").drop("row_pos")


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` per group, averaging the two middle values for an even count.

    Spark's ``median`` collects all values of a group in one task. This looks up the middle values
    by row position instead.
    """
    numbered_df = number_rows(
        df.select(*keys, value_col).dropna(subset=[value_col]), [*keys, value_col]
    )
    endpoint_sum = F.min("row_pos") + F.max("row_pos")
    midpoints_df = numbered_df.groupBy(*keys).agg(
        F.array(F.shiftright(endpoint_sum, 1), F.shiftright(endpoint_sum + 1, 1)).alias(
            "positions"
        )
    )
    positions_df = midpoints_df.select(F.explode("positions").alias("row_pos"))
    middle_rows_df = numbered_df.join(positions_df, "row_pos", "left_semi")
    return middle_rows_df.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def slice_rows(
    df: DataFrame, order_by: Sequence[str], offset: int, limit: int
) -> DataFrame:
    """Return the rows at positions ``offset`` to ``offset + limit - 1``, with their ``row_pos``.

    ``DataFrame.offset`` sends every skipped row through one task. This sorts only a key range
    covering the slice and just counts the rows before it.
    """
    if offset < 0 or limit < 0:
        raise SetupError("offset and limit must not be negative")
    range_df, n_before = _find_covering_range(df, order_by[0], offset, offset + limit)
    slice_df = write_sorted_copy(range_df, order_by).slice(offset - n_before, limit)
    return slice_df.withColumn("row_pos", F.col("row_pos") + n_before)


def _find_covering_range(
    df: DataFrame, leading_col: str, start: int, end: int
) -> tuple[DataFrame, int]:
    """Return a row range guaranteed to cover positions ``start`` to ``end``, and its offset.

    The bounds are estimated from quantiles of the leading sort column and verified by exact counts.
    """
    data_type = df.schema[leading_col].dataType
    key = column(leading_col)
    if not isinstance(data_type, (IntegralType, DateType, TimestampNTZType)):
        return df, 0
    n_steps = _QUANTILE_ACCURACY // 10
    probabilities = F.expr(
        f"array({', '.join(f'{step / n_steps}D' for step in range(n_steps + 1))})"
    )
    quantiles = F.percentile_approx(key, probabilities, _QUANTILE_ACCURACY).cast(
        "array<string>"
    )
    n_rows, n_non_null, bounds = df.select(
        F.count("*"), F.count(key), quantiles
    ).first()
    if not n_non_null:
        return df, 0

    n_nulls = n_rows - n_non_null
    low = min(n_steps, (start - n_nulls) * n_steps // n_non_null - 1)
    high = max(0, (end - n_nulls) * n_steps // n_non_null + 2)
    is_before, is_after = F.lit(False), F.lit(False)
    if low > 0:
        is_before = key.isNull() | (key < F.lit(bounds[low]).cast(data_type))
    if high < n_steps:
        is_after = key.isNotNull() & (key > F.lit(bounds[high]).cast(data_type))
    n_before, n_after = df.select(F.count_if(is_before), F.count_if(is_after)).first()
    if n_before > start or (n_after and n_rows - n_after < end):
        return df, 0
    return df.filter(~is_before & ~is_after), n_before
