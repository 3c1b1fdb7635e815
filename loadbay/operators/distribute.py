"""Partition rows across tasks, handling data skew caused by hot keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.frames import column
from loadbay.functions.hashing import flat_value
from loadbay.sizing import (
    MAX_SHUFFLE_TASKS,
    ceil_div,
    input_bytes,
    n_cores,
    estimate_scan_tasks,
    shuffle_tasks,
)

COPIES_PER_TASK = 100_000
GROUPS_PER_TASK = 250_000
ROWS_PER_SALT_BUCKET = 25_000

# Each key outside the top 128 has under 1% of the rows; adaptive query execution handles those.
_MAX_HOT_KEYS = 128
_MAX_SALT_BUCKETS = 8192
_SAMPLED_ROWS_PER_SALT_BUCKET = 25

_WRITERS_PER_VALUE = 4
_ROWS_PER_WRITER = 1_000_000
_MIN_BYTES_PER_WRITER = 256 * 1024


def _salt(rows: DataFrame) -> Column:
    """Return a deterministic salt, so a retried task sends each row to the same partition.

    The hash includes the input partition ID so that even identical rows are distributed.
    """
    return F.xxhash64(*map(flat_value, rows.schema), F.spark_partition_id())


@dataclass(frozen=True)
class HotKeys:
    """Keys that are too frequent for one task, with the number of salt buckets (lanes) for each.

    Hot keys are detected from a sample, which affects only partitioning and never the results.
    """

    key_hash: Column
    lanes: dict[int, int]

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    ) -> HotKeys:
        # Cast the keys so that another DataFrame with wider key types produces the same hashes.
        key_hash = F.xxhash64(
            *(column(key).try_cast(rows.schema[key].dataType) for key in keys)
        )
        fraction = min(1.0, _SAMPLED_ROWS_PER_SALT_BUCKET / rows_per_lane)
        top_keys = (
            rows.select(*map(column, keys))
            .sample(fraction=fraction, seed=0)
            .groupBy(key_hash)
            .agg(F.ceil(F.count("*") / (fraction * rows_per_lane)).alias("lanes"))
            .filter(F.col("lanes") > 1)
            .orderBy(F.desc("lanes"))
            .take(_MAX_HOT_KEYS)
        )
        return cls(
            key_hash,
            {key: min(n_buckets, _MAX_SALT_BUCKETS) for key, n_buckets in top_keys},
        )

    @classmethod
    def find_each(cls, rows: DataFrame, names: Sequence[str]) -> dict[str, HotKeys]:
        """Detect the hot keys of each named column in a single scan, ignoring nulls."""
        hashes = {name: F.xxhash64(column(name)) for name in names}
        hash_array = F.array(
            *(F.when(column(name).isNotNull(), hashes[name]) for name in names)
        )
        top_keys = (
            rows.sample(
                fraction=_SAMPLED_ROWS_PER_SALT_BUCKET / ROWS_PER_SALT_BUCKET, seed=0
            )
            .select(F.posexplode(hash_array).alias("at", "key"))
            .dropna()
            .groupBy("at", "key")
            .agg(F.ceil(F.count("*") / _SAMPLED_ROWS_PER_SALT_BUCKET).alias("lanes"))
            .filter(F.col("lanes") > 1)
            .orderBy(F.desc("lanes"))
            .take(_MAX_HOT_KEYS * len(names))
        )
        bucket_counts = {name: {} for name in names}
        for col_idx, key, n_buckets in top_keys:
            if len(bucket_counts[names[col_idx]]) < _MAX_HOT_KEYS:
                bucket_counts[names[col_idx]][key] = min(n_buckets, _MAX_SALT_BUCKETS)
        return {name: cls(hashes[name], bucket_counts[name]) for name in names}

    def is_hot(self) -> Column:
        return self.key_hash.isin(list(self.lanes))

    def n_lanes(self) -> Column:
        """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
        if not self.lanes:
            return F.lit(1)
        pairs = (
            (F.lit(key).cast("bigint"), F.lit(count))
            for key, count in self.lanes.items()
        )
        n_buckets = F.try_element_at(
            F.create_map(*chain.from_iterable(pairs)), self.key_hash
        )
        return F.coalesce(n_buckets, F.lit(1))

    def lane(self, rows: DataFrame) -> Column:
        return F.pmod(_salt(rows), self.n_lanes()).cast("int")

    def every_lane(self) -> Column:
        """Replicate a row once for each salt bucket of its key."""
        return F.explode(F.sequence(F.lit(0), self.n_lanes() - 1))


def fits_one_task(n_groups: int) -> bool:
    """Return whether a single task can hold all groups, making repartitioning unnecessary."""
    return n_groups <= GROUPS_PER_TASK


def repartition_for_grouping(
    rows: DataFrame, by: Sequence[str], n_groups: int
) -> DataFrame:
    """Repartition on the ``by`` columns into enough partitions for about ``n_groups`` groups.

    An aggregation whose keys include ``by`` then runs within these partitions. Otherwise a task
    would hold all groups of its split before the shuffle and a fixed share of all groups after it,
    so memory use would keep growing when most keys are unique.
    """
    n_tasks = max(ceil_div(n_groups, GROUPS_PER_TASK), n_cores(rows.sparkSession))
    return rows.repartition(min(n_tasks, MAX_SHUFFLE_TASKS), *map(column, by))


def preaggregate_hot_duplicates(rows: DataFrame, count_col: str) -> DataFrame:
    """Collapse heavily duplicated rows, storing their count in ``count_col``. Other rows get 1.

    ``repartition_for_grouping`` does no map-side aggregation, so on its own it would send every
    duplicate of a row to one task. The input is scanned more than once.
    """
    hot = HotKeys.find(rows, rows.columns)
    unit_counts = rows.withColumn(count_col, F.lit(1).cast("bigint"))
    if not hot.lanes:
        return unit_counts
    hot_groups = rows.filter(hot.is_hot()).groupBy(*map(column, rows.columns))
    return unit_counts.filter(~hot.is_hot()).unionByName(
        hot_groups.agg(F.count("*").alias(count_col))
    )


def repartition_for_write(rows: DataFrame, n_writers: int | None = None) -> DataFrame:
    """Repartition evenly if the input is too small for the scan to produce a task per writer.

    A large scan already has many similarly sized splits, regardless of file sizes, and is
    returned unchanged because the shuffle would cost more than the write. ``n_writers`` defaults
    to the number of cores, reduced for small inputs.
    """
    max_writers = ceil_div(input_bytes(rows), _MIN_BYTES_PER_WRITER)
    n_writers = n_writers or min(n_cores(rows.sparkSession), max_writers)
    return (
        rows.repartition(n_writers, _salt(rows))
        if estimate_scan_tasks(rows) < n_writers
        else rows
    )


def coalesce_by_size(rows: DataFrame) -> DataFrame:
    """Coalesce shuffle output to a partition count based on the input size.

    Intended for results no larger than their input. A session tuned for its largest tables would
    otherwise produce many tiny tasks and small files.
    """
    return rows.coalesce(shuffle_tasks(rows))


def rebalance_for_write(rows: DataFrame, by: str) -> DataFrame:
    """Cluster rows on the ``by`` column so that each partition directory gets a few large files.

    Rebalancing splits a skewed value across tasks according to its size. A small input would end
    up in one task that writes every file sequentially, so it is repartitioned across all cores
    instead. Rebalancing requires adaptive query execution; without it, skewed values are salted.
    """
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "false":
        salt_bucket = HotKeys.find(rows, [by], _ROWS_PER_WRITER).lane(rows)
        return rows.repartition(shuffle_tasks(rows), column(by), salt_bucket)
    n_tasks = estimate_scan_tasks(rows)
    cores = n_cores(rows.sparkSession)
    n_writers = min(ceil_div(n_tasks, 2), _WRITERS_PER_VALUE)
    salted = rows.withColumn("_writer", F.spark_partition_id() % n_writers)
    if n_tasks < cores:
        return salted.repartition(cores, by, "_writer").drop("_writer")
    return salted.hint("rebalance", by, "_writer").drop("_writer")


def deduplicate_within_batches(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch on ``key``, which must be a non-null integer column.

    Streaming ``dropDuplicates`` does no map-side deduplication, so on its own it would send every
    copy of a heavily duplicated row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return rows.mapInArrow(deduplicate, rows.schema)


def repeat_rows(
    rows: DataFrame, count_col: str, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Counts above ``copies_per_task`` are first split into chunks and distributed across tasks.
    """
    n_copies = F.col(count_col)
    low_count_rows = rows.filter(n_copies.between(1, copies_per_task))
    offset = F.explode(
        F.sequence(F.lit(0), n_copies - 1, F.lit(copies_per_task).cast("bigint"))
    )
    chunks = (
        rows.filter(n_copies > copies_per_task)
        .withColumn("_done", offset)
        .withColumn(
            count_col, F.least(n_copies - F.col("_done"), F.lit(copies_per_task))
        )
        .repartition(n_cores(rows.sparkSession), "_done")
        .drop("_done")
    )
    repeat_expr = F.explode(F.array_repeat(F.lit(True), n_copies.cast("int")))
    return (
        low_count_rows.unionByName(chunks)
        .withColumn(count_col, repeat_expr)
        .drop(count_col)
    )
