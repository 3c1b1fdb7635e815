"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, with no hash ring or lookup table.
Growing from n to m shards moves a fraction 1 - n/m of the rows, all of them to new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import SetupError
from loadbay.frames import column
from loadbay.functions.hashing import row_hash
from loadbay.operators.joins import join_lookup
from loadbay.operators.ordering import number_rows, sort_balanced
from loadbay.storage import ScratchSpace
from loadbay.tasks import distribute_package

# Multiplier of the linear congruential generator used in the paper.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each unsigned 64-bit key to a shard, in about ``ln(n_shards)`` iterations per key."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _MULTIPLIER + 1
        next_shards = (shards[active_indices] + 1) * (2.0**31 / ((keys >> 33) + 1))
        in_range = next_shards < n_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def compute_shard(df: DataFrame, key_col: str, n_shards: int) -> Column:
    """Return each row's zero-based shard id. Only the key hash leaves the JVM.

    Keys are hashed as strings, so widening an integer column does not change shard assignments.
    All null keys map to the same shard.
    """
    if n_shards < 1:
        raise SetupError("there must be at least one shard")
    distribute_package(df.sparkSession)

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return jump_hash_udf(_key_hash(key_col))


def assign_shards(df: DataFrame, key_col: str, n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by key hash, so row order is pseudorandom and unmoved rows keep their relative
    order when shards are added. Rows with the same key get adjacent slots, ordered by content hash.
    Row numbering is distributed across tasks even when there are few shards. Existing ``shard``
    and ``slot`` columns are replaced. Empty input produces empty output.
    """
    numbered_df = number_rows(
        _sort_by_slot(df, key_col, n_shards).select("shard", "row"), []
    )
    offsets_df = numbered_df.groupBy("shard").agg(F.min("row_pos").alias("first_pos"))
    joined_df = join_lookup(
        numbered_df, ScratchSpace(df.sparkSession).sized(offsets_df), ["shard"]
    )
    return joined_df.select(
        "row.*", "shard", (F.col("row_pos") - F.col("first_pos")).alias("slot")
    )


def write_shards(df: DataFrame, key_col: str, n_shards: int, output_dir: str) -> None:
    """Write Parquet files partitioned by shard, with rows in slot order."""
    sorted_df = _sort_by_slot(df, key_col, n_shards).select("row.*", "shard")
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def find_rows_to_move(
    df: DataFrame, key_col: str, n_shards: int, n_target_shards: int
) -> DataFrame:
    """Return the rows that move when resharding to ``n_target_shards``, with their new ``shard``."""
    if n_target_shards < n_shards:
        raise SetupError("shards can only be appended")
    return df.withColumn("shard", compute_shard(df, key_col, n_target_shards)).filter(
        F.col("shard") >= n_shards
    )


def _sort_by_slot(df: DataFrame, key_col: str, n_shards: int) -> DataFrame:
    data_schema = df.drop("shard", "slot").schema
    keyed_df = df.select(
        compute_shard(df, key_col, n_shards).alias("shard"),
        _key_hash(key_col).alias("key_hash"),
        row_hash(data_schema).alias("content_hash"),
        F.struct(*map(column, data_schema.names)).alias("row"),
    )
    return sort_balanced(keyed_df, ["shard", "key_hash", "content_hash"])


def _key_hash(key_col: str) -> Column:
    return F.xxhash64(column(key_col).cast("string"))
