"""Row hashes and order-independent fingerprints for groups of rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from loadbay.frames import column

NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def flat_value(field: StructField) -> Column:
    """Return the column, casting nested types to string so they can be hashed and sorted."""
    value = column(field.name)
    return value.cast("string") if isinstance(field.dataType, NESTED_TYPES) else value


def row_hash(fields: Iterable[StructField], seed: int = 0) -> Column:
    """Return a 64-bit hash of a row.

    ``xxhash64`` skips nulls, so it cannot distinguish ``(x, null)`` from ``(null, x)``.
    Each value is therefore prefixed with its null flag.
    """
    values = [flat_value(field) for field in fields]
    return F.xxhash64(
        F.lit(seed), *(part for value in values for part in (value.isNull(), value))
    )


def fingerprint(fields: Iterable[StructField]) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent checksum.

    Combines the row count with two independent sums of row hashes. Map-side partial aggregation
    avoids shuffling the input rows, and unlike XOR, sums do not cancel out duplicate rows.
    """
    fields = list(fields)
    hash_sums = [F.sum(row_hash(fields, seed).cast("decimal(28,0)")) for seed in (1, 2)]
    return F.sha2(F.concat_ws(":", F.count("*"), *hash_sums), 256)
