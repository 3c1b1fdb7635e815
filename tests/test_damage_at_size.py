"""Tests that corruption diagnosis scales with row count, regardless of shuffle partition config."""

import pytest
from pyspark.sql import functions as F

from loadbay.operators.distribute import preaggregate_hot_duplicates
from loadbay.operators.reconcile import diagnose_corruption
from tests.support import assert_same_rows, numbers, count_rows_per_partition

pytestmark = pytest.mark.usefixtures("like_a_cluster", "one_shuffle_partition")


def labels(spark, label_counts: dict):
    """Return a DataFrame with each label repeated the given number of times."""
    counts_df = spark.createDataFrame(list(label_counts.items()), "label string, n int")
    return counts_df.select(F.explode(F.array_repeat("label", "n")).alias("label"))


def test_large_table_diagnosis_is_distributed_across_tasks(spark):
    df = numbers(spark, 600_000)
    sizes = count_rows_per_partition(
        diagnose_corruption(df, df).filter("verdict = 'intact'")
    )
    assert sum(sizes) == 600_000
    assert max(sizes) < 150_000


def test_hot_duplicates_keep_their_counts_and_verdicts(spark):
    source_df = labels(spark, {None: 60_000, " a ": 60_000, "b": 1, "c": 60_000})
    target_df = labels(
        spark, {None: 60_001, "a": 60_000, "b": 60_000, "c": 2, " d": 1, "d": 1}
    )
    assert_same_rows(
        diagnose_corruption(source_df, target_df),
        [
            (None, 60_001, 60_000, "duplicated"),
            ("a", 60_000, 0, "trimmed"),
            ("b", 60_000, 1, "duplicated"),
            ("c", 2, 60_000, "intact"),
            (" d", 1, 0, "not_in_source"),
            ("d", 1, 0, "not_in_source"),
        ],
    )


def test_hot_duplicates_are_preaggregated_before_shuffle(spark):
    result_df = preaggregate_hot_duplicates(
        labels(spark, {None: 60_000, "hot": 70_000, "rare": 2}), "copies"
    )
    assert_same_rows(
        result_df, [(None, 60_000), ("hot", 70_000), ("rare", 1), ("rare", 1)]
    )
