"""A lookup join that handles key skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.frames import column
from loadbay.operators.distribute import ROWS_PER_SALT_BUCKET, HotKeys
from loadbay.sizing import fits_broadcast


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key, using null-safe equality.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. A lookup under Spark's
    broadcast threshold is left for Spark to broadcast. Otherwise this is a shuffle join in which
    each hot key is salted across several buckets and its lookup row is replicated to all of them.
    If ``df`` is expensive to compute, pass a cheaper DataFrame as ``keys_from`` to detect hot keys.
    """
    if not fits_broadcast(lookup_df):
        hot_keys = HotKeys.find(
            df if keys_from is None else keys_from, keys, rows_per_lane
        )
        if len(keys) > 1:
            # Sorting by a hash first avoids nearly all comparisons of the wide composite key.
            df, lookup_df = (
                side.withColumn("_key_hash", hot_keys.key_hash)
                for side in (df, lookup_df)
            )
            keys = ["_key_hash", *keys]
        if hot_keys.lanes:
            df = df.withColumn("_lane", hot_keys.lane(df))
            lookup_df = lookup_df.withColumn("_lane", hot_keys.every_lane())
            keys = [*keys, "_lane"]
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    join_conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    joined_df = df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how)
    return joined_df.drop("_key_hash", "_lane", *aliases.values())
