"""Split, filter and sample documents by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.distribute import coalesce_by_size
from loadbay.operators.joins import join_lookup
from loadbay.storage import ScratchSpace


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``n_folds`` is ``fold``; false for nulls."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def exclude_ids(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``rejected_df``, preserving all columns.

    The ids are materialized first. If they are small enough to broadcast, no text is shuffled.
    """
    distinct_ids_df = rejected_df.select("doc_id").dropna().distinct()
    ids_df = ScratchSpace(docs_df.sparkSession).keep(coalesce_by_size(distinct_ids_df))
    wrapped_df = docs_df.select("doc_id", F.struct("*").alias("row"))
    return join_lookup(wrapped_df, ids_df, ["doc_id"], "left_anti").select("row.*")


def sample_ids(docs_df: DataFrame, n_ids: int, seed: int) -> DataFrame:
    """Sample up to ``n_ids`` distinct ids by lowest seeded hash, so that samples are nested."""
    ids_df = coalesce_by_size(
        docs_df.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    )
    id_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    # Pre-filter by hash, or every task would send its local top N to the final limit task.
    fraction = (2 * n_ids + 100) / max(1, ids_df.count())
    return (
        ids_df.filter(id_hash <= fraction * 2.0**63)
        .orderBy(id_hash, "doc_id")
        .limit(n_ids)
    )
