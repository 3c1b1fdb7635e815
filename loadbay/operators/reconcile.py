"""Reconcile tables without a primary key by row counts, by fingerprints or row by row.

Rows are compared on all columns with null-safe equality. The two sides are unioned and grouped
rather than joined, so heavily duplicated rows are aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from loadbay.errors import CheckFailedError
from loadbay.frames import column, union_all
from loadbay.functions.hashing import fingerprint
from loadbay.functions.times import truncate_to_milliseconds
from loadbay.operators.distribute import (
    preaggregate_hot_duplicates,
    repartition_for_grouping,
)
from loadbay.operators.layouts import cast_as_utc
from loadbay.storage import materialize_if_needed


def count_row_occurrences(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Return every distinct row across all sides, with a count column named after each side."""
    col_names = next(iter(sides.values())).columns
    unioned_df = union_all(
        df.withColumn("_side", F.lit(index)) for index, df in enumerate(sides.values())
    )
    counts = (
        F.count_if(F.col("_side") == index).alias(side)
        for index, side in enumerate(sides)
    )
    return unioned_df.groupBy(*map(column, col_names)).agg(*counts)


def reconcile_counts(
    source_df: DataFrame, target_df: DataFrame, by: Sequence[Column | str]
) -> DataFrame:
    """Return source and target row counts per group, their ``difference`` and a ``verdict``."""
    counts_df = count_row_occurrences(
        {"source_rows": source_df.select(*by), "target_rows": target_df.select(*by)}
    )
    difference = F.col("target_rows") - F.col("source_rows")
    verdict = (
        F.when(difference < 0, "short")
        .when(difference > 0, "surplus")
        .otherwise("equal")
    )
    return counts_df.withColumns({"difference": difference, "verdict": verdict})


def reconcile_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose ``source_copies`` and ``target_copies`` differ."""
    counts_df = count_row_occurrences(
        {"source_copies": source_df, "target_copies": target_df}
    )
    return counts_df.filter(F.col("source_copies") != F.col("target_copies"))


def compute_fingerprints(
    df: DataFrame, by: Sequence[Column | str] = (), of: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``n_rows`` and a ``fingerprint`` of the ``of`` columns (default: all) per group."""
    fields = [df.schema[name] for name in of or df.columns]
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"), fingerprint(fields).alias("fingerprint")
    )


def compare_fingerprints(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Compare two ``compute_fingerprints`` results side by side and flag the matching groups."""
    keys = source_df.drop("n_rows", "fingerprint").columns
    sides = {"source": source_df, "target": target_df}
    unioned_df = union_all(
        df.withColumn("_side", F.lit(side)) for side, df in sides.items()
    )

    def get_side_value(side: str, name: str) -> Column:
        return F.max(F.when(F.col("_side") == side, F.col(name)))

    comparison_df = unioned_df.groupBy(*map(column, keys)).agg(
        *(
            F.coalesce(get_side_value(side, "n_rows"), F.lit(0)).alias(f"{side}_rows")
            for side in sides
        ),
        *(
            get_side_value(side, "fingerprint").alias(f"{side}_fingerprint")
            for side in sides
        ),
    )
    is_same = F.col("source_fingerprint").eqNullSafe(F.col("target_fingerprint"))
    return comparison_df.withColumn("is_same", is_same)


def has_same_rows(
    source_df: DataFrame, target_df: DataFrame, source_fingerprint: str | None = None
) -> bool:
    """Return whether both sides contain the same rows, including duplicate counts.

    Scans each side once and shuffles no rows. The source is not read if ``source_fingerprint``,
    which must cover all of its rows and columns, is given.
    """
    aligned_cols = (
        cast_as_utc(
            column(f.name), target_df.schema[f.name].dataType, f.dataType
        ).alias(f.name)
        for f in source_df.schema
    )
    target_df = target_df.select(*aligned_cols)
    if source_fingerprint is not None:
        return compute_fingerprints(target_df).first().fingerprint == source_fingerprint
    first, second = (
        compute_fingerprints(source_df).union(compute_fingerprints(target_df)).collect()
    )
    return first == second


def require_same_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    target_name: str,
    source_fingerprint: str | None = None,
) -> None:
    if not has_same_rows(source_df, target_df, source_fingerprint):
        raise CheckFailedError(f"the rows of {target_name} differ from the source's")


def count_differences(source_df: DataFrame, target_df: DataFrame) -> int:
    """Count unmatched rows on either side, including duplicates. Shuffles only if there are any."""
    if has_same_rows(source_df, target_df):
        return 0
    count_diff = F.abs(F.col("source_copies") - F.col("target_copies"))
    return (
        reconcile_rows(source_df, target_df).select(F.sum(count_diff)).first()[0] or 0
    )


def diagnose_corruption(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Classify each distinct target row by how a faulty load may have corrupted a source row.

    The ``verdict`` is the first match among intact, duplicated, times_cut (truncated to
    milliseconds), trimmed (of spaces), cut_and_trimmed and not_in_source. A row and its corrupted
    variants are equal once truncated and trimmed, so both sides are partitioned by a hash of that
    normalized form, with the partition count scaled to the row count. Each source row is then
    expanded into its distinct variants, each flagged with the corruption types that produce it.
    """
    fields = list(source_df.schema)
    columns = [column(name) for name in source_df.columns]
    is_truncated = F.col("_is_cut")
    is_trimmed = F.col("_is_trimmed")

    def apply_corruption(field: StructField, truncate: Column, trim: Column) -> Column:
        value = column(field.name)
        if isinstance(field.dataType, TimestampNTZType):
            value = F.when(truncate, truncate_to_milliseconds(value)).otherwise(value)
        elif isinstance(field.dataType, StringType):
            value = F.when(trim, F.trim(value)).otherwise(value)
        return value.alias(field.name)

    def is_changed_by(truncate: bool, trim: bool) -> Column:
        corrupted_row = F.struct(
            *(apply_corruption(field, F.lit(truncate), F.lit(trim)) for field in fields)
        )
        return corrupted_row != F.struct(*columns)

    def explode_variant_flags(affected_flag: str) -> Column:
        return F.explode(
            F.expr(
                f"IF({affected_flag} AND NOT _held, array(false, true), array(false))"
            )
        )

    tagged_source_df = materialize_if_needed(source_df).withColumn(
        "_held", F.lit(False)
    )
    tagged_target_df = materialize_if_needed(target_df).withColumn("_held", F.lit(True))
    unioned_df = tagged_source_df.unionByName(
        tagged_target_df, allowMissingColumns=True
    ).select(*columns, "_held")
    normalized_hash = F.xxhash64(
        *(apply_corruption(field, F.lit(True), F.lit(True)) for field in fields)
    )
    keyed_df = preaggregate_hot_duplicates(unioned_df, "_copies").withColumn(
        "_likeness", normalized_hash
    )
    partitioned_df = repartition_for_grouping(
        keyed_df, ["_likeness"], unioned_df.count()
    )

    matches_truncated = is_truncated | ~F.col("_cuts")
    matches_trimmed = is_trimmed | ~F.col("_trims")
    variants_df = (
        partitioned_df.withColumns(
            {"_cuts": is_changed_by(True, False), "_trims": is_changed_by(False, True)}
        )
        .withColumn("_is_cut", explode_variant_flags("_cuts"))
        .withColumn("_is_trimmed", explode_variant_flags("_trims"))
        .select(
            *(apply_corruption(field, is_truncated, is_trimmed) for field in fields),
            "_likeness",
            "_held",
            "_copies",
            (~is_truncated & ~is_trimmed).alias("_unaltered"),
            (matches_truncated & ~is_trimmed).alias("_by_cutting"),
            (matches_trimmed & ~is_truncated).alias("_by_trimming"),
            (matches_truncated & matches_trimmed).alias("_by_both"),
        )
    )
    is_source = ~F.col("_held")
    target_copies, source_copies = (
        F.coalesce(F.sum(F.when(condition, F.col("_copies"))), F.lit(0))
        for condition in (F.col("_held"), is_source & F.col("_unaltered"))
    )
    verdict = (
        F.when(source_copies >= target_copies, "intact")
        .when(source_copies > 0, "duplicated")
        .when(F.bool_or(is_source & F.col("_by_cutting")), "times_cut")
        .when(F.bool_or(is_source & F.col("_by_trimming")), "trimmed")
        .when(F.bool_or(is_source & F.col("_by_both")), "cut_and_trimmed")
        .otherwise("not_in_source")
    )
    return (
        variants_df.groupBy("_likeness", *columns)
        .agg(
            target_copies.alias("target_copies"),
            source_copies.alias("source_copies"),
            verdict.alias("verdict"),
        )
        .filter(F.col("target_copies") > 0)
        .drop("_likeness")
    )
