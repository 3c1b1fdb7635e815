"""Sketches, samples and Bloom filters for approximate queries over large tables."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from loadbay.frames import column, quoted
from loadbay.functions.hashing import row_hash
from loadbay.functions.times import epoch_micros
from loadbay.operators.joins import join_lookup
from loadbay.storage import ScratchSpace

# 2**14 registers give a standard error under 1% in at most 16 KB.
_HLL_PRECISION = 14

# Per-partition sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 256

_QUANTILE_ACCURACY = 10_000


def build_hll_sketches(
    df: DataFrame,
    by: Sequence[Column | str],
    cols_by_sketch: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Compute ``n_rows`` and a HyperLogLog sketch of each named column list, per group.

    Single-column sketches ignore nulls; multi-column sketches treat null as a regular value.
    """
    sketches = []
    for sketch_name, col_names in cols_by_sketch.items():
        # Sketching the hash also counts empty strings, which the sketch would otherwise skip.
        value = row_hash(df.schema[name] for name in col_names)
        if len(col_names) == 1:
            value = F.when(column(col_names[0]).isNotNull(), value)
        sketches.append(F.hll_sketch_agg(value, _HLL_PRECISION).alias(sketch_name))
    return df.groupBy(*by).agg(F.count("*").alias("n_rows"), *sketches)


def estimate_distinct(
    sketches_df: DataFrame, sketch_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Merge stored sketches per group into ``n_rows`` and one ``est_<name>`` per sketch."""
    estimates = (
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).alias(
            f"est_{name}"
        )
        for name in sketch_names
    )
    n_rows = F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows")
    return sketches_df.groupBy(*by).agg(n_rows, *estimates)


def find_frequent_values(
    df: DataFrame, col_names: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find the values whose relative frequency is at least ``support``.

    Returns ``column_name``, ``hot_value`` and ``est_rows``. One scan builds frequent-items
    sketches with a frequency error below ``support / 4``. A threshold of ``0.75 * support``
    therefore keeps every value that reaches ``support`` and none below ``support / 2``.
    """
    max_tracked = math.ceil(16 / support)
    top_k = math.ceil(2 / support) + 1
    partial_df = df.groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))).agg(
        F.count("*").alias("_n_rows"),
        *(
            F.expr(
                f"approx_top_k_accumulate(string({quoted(name)}), {max_tracked})"
            ).alias(name)
            for name in col_names
        ),
    )
    merged_sketches = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"approx_top_k_combine({quoted(name)}, {max_tracked})").alias(
                "sketch"
            ),
        )
        for name in col_names
    )
    # Combining zero sketches is an error. Grouping by a constant avoids that on empty input.
    return (
        partial_df.groupBy(F.lit(True))
        .agg(
            F.sum("_n_rows").alias("n_rows"),
            F.array(*merged_sketches).alias("sketches"),
        )
        .select("n_rows", F.inline("sketches"))
        .select("*", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= F.col("n_rows") * support * 0.75)
        )
        .select(
            "column_name",
            F.col("item").alias("hot_value"),
            F.col("count").alias("est_rows"),
        )
    )


def estimate_time_bounds(df: DataFrame, time_col: str, n_ranges: int) -> DataFrame:
    """Estimate the boundaries that split a column's non-null timestamps into equal-count ranges.

    Returns a 1-based ``bound_no`` and ``bound_at``, whose rank error is at most 0.01% of the rows.
    """
    # Spark's quantile sketch stores doubles, which lose microsecond precision after the year
    # 2255. Each quantile is therefore joined back to a timestamp that exists in the table.
    times_df = df.select(column(time_col).alias("time")).dropna()
    times_df = times_df.withColumn(
        "position", epoch_micros(F.col("time")).cast("double")
    )
    probabilities = [step / n_ranges for step in range(1, n_ranges)]
    quantiles = F.percentile_approx(
        "position", probabilities, _QUANTILE_ACCURACY
    ).alias("quantiles")
    bounds_df = times_df.select(quantiles).select(
        F.posexplode("quantiles").alias("step", "position")
    )
    # Safe to broadcast: there are fewer than ``n_ranges`` bounds regardless of table size.
    return (
        times_df.join(F.broadcast(bounds_df), "position")
        .groupBy((F.col("step") + 1).alias("bound_no"))
        .agg(F.mode("time").alias("bound_at"))
    )


def sample_per_group(
    df: DataFrame, group_col: str, id_cols: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample of ``size`` rows per group, with its ``group_rows``.

    Selects the rows with the smallest hashes of ``id_cols``. To avoid sorting every row, a hash
    threshold first filters each group to ``4 * size + 100`` candidates on average. The
    probability that fewer than ``size`` pass is below 1e-40.
    """
    group_sizes_df = df.groupBy(group_col).agg(F.count("*").alias("group_rows"))
    group_sizes_df = ScratchSpace(df.sparkSession).sized(group_sizes_df)
    sample_hash = F.xxhash64(F.lit(seed), *id_cols)
    is_candidate = sample_hash / 2.0**64 + 0.5 <= (4 * size + 100) / F.col("group_rows")
    row_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy(sample_hash, *id_cols)
    )
    candidates_df = join_lookup(df, group_sizes_df, [group_col]).filter(is_candidate)
    return (
        candidates_df.withColumn("_place", row_number)
        .filter(F.col("_place") <= size)
        .drop("_place")
    )


@dataclass(frozen=True)
class RowBloomFilter:
    """A blocked Bloom filter of a table's rows, stored as a Parquet table of 256-bit blocks.

    A row sets two bits in each of its block's four words. At 12 bits per row the false positive
    rate is about 0.6%. The filter is built with an aggregation and probed with a join, so it
    never has to fit in one machine's memory.
    """

    blocks: DataFrame
    n_blocks: int

    WORDS = ("word_0", "word_1", "word_2", "word_3")
    BITS_PER_ROW = 12

    @classmethod
    def write(cls, df: DataFrame, folder: str) -> RowBloomFilter:
        n_blocks = df.count() * cls.BITS_PER_ROW // (64 * len(cls.WORDS)) + 1
        blocks_df = (
            df.withColumns(cls._address(df.schema.fields, n_blocks))
            .groupBy("_block")
            .agg(*(F.bit_or(mask).alias(word) for word, mask in cls._bits().items()))
            .withColumn("n_blocks", F.lit(n_blocks).cast("bigint"))
        )
        blocks_df.write.parquet(folder)
        return cls(
            df.sparkSession.read.schema(blocks_df.schema).parquet(folder), n_blocks
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> RowBloomFilter:
        blocks_df = spark.read.parquet(folder)
        first_block = blocks_df.first()
        return cls(blocks_df, first_block.n_blocks if first_block else 1)

    def mark(self, df: DataFrame, col_names: Sequence[str], flag_col: str) -> DataFrame:
        """Probe the filter on ``col_names`` and add ``flag_col``, false only if definitely absent."""
        address = self._address([df.schema[name] for name in col_names], self.n_blocks)
        probed_df = join_lookup(
            df.withColumns(address), self.blocks.drop("n_blocks"), ["_block"]
        )
        is_set = (
            F.col(w).bitwiseAND(mask).eqNullSafe(mask)
            for w, mask in self._bits().items()
        )
        return probed_df.withColumn(flag_col, reduce(Column.__and__, is_set)).drop(
            *address, *self.WORDS
        )

    @staticmethod
    def _address(fields: Sequence[StructField], n_blocks: int) -> dict[str, Column]:
        block_index = F.pmod(row_hash(fields, seed=1), F.lit(n_blocks))
        return {"_block": block_index, "_bit_choice": row_hash(fields, seed=2)}

    @classmethod
    def _bits(cls) -> dict[str, Column]:
        def build_mask(index: int) -> str:
            return f"shiftleft(1L, int(shiftright(_bit_choice, {6 * index}) & 63))"

        return {
            w: F.expr(f"{build_mask(2 * i)} | {build_mask(2 * i + 1)}")
            for i, w in enumerate(cls.WORDS)
        }
