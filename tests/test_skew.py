"""Skew handling spreads hot keys and large repeat counts across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from loadbay.frames import create_local_df
from loadbay.operators import distribute
from loadbay.operators.distribute import rebalance_for_write, repeat_rows
from loadbay.operators.joins import join_lookup
from loadbay.plans import scanning
from loadbay.targets.parquet_files import write_compacted_files, write_balanced_shards
from tests.support import assert_same_rows, read_rows, count_rows_per_partition

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a single-column DataFrame where a third of the keys are 7 and a third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN null ELSE int(id) END AS key"
    return spark.range(0, 30_000, 1, 64).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    labels = [(None, "none"), (7, "hot"), (5, "cold")]
    lookup_df = create_local_df(spark, labels, "key bigint, label string")
    expected_df = skewed.join(
        lookup_df.toDF("other", "label"), F.expr("key <=> other"), how
    ).drop("other")
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], how, rows_per_lane=200), expected_df
    )


def test_salted_join_balances_partitions(spark, skewed):
    lookup_df = spark.range(100).selectExpr("int(id) AS key", "id AS value")
    assert (
        max(
            count_rows_per_partition(
                join_lookup(skewed, lookup_df, ["key"], rows_per_lane=10**6)
            )
        )
        > 10_000
    )
    assert (
        max(
            count_rows_per_partition(
                join_lookup(skewed, lookup_df, ["key"], rows_per_lane=200)
            )
        )
        < 6_000
    )


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    counts = [("none", 0), ("surplus", -2), ("one", 1), ("limit", 100), (None, 10_001)]
    repeated_df = repeat_rows(
        create_local_df(spark, counts, "label string, n bigint"), "n", 100
    )
    assert_same_rows(repeated_df.groupBy("label").count(), counts[2:])
    assert max(count_rows_per_partition(repeated_df)) < 10_001 / 2


def test_shards_are_evenly_sized(skewed, sandbox):
    sharded_df = write_balanced_shards(skewed, sandbox.path("shares"), 32)
    shard_sizes = dict(sharded_df.groupBy("share_no").count().collect())
    assert sorted(shard_sizes) == list(range(32))
    assert all(
        abs(size - 30_000 / 32) <= 0.05 * 30_000 / 32 for size in shard_sizes.values()
    )
    assert_same_rows(sharded_df.drop("share_no"), skewed)


def test_compaction_minimizes_file_count_for_skewed_partitions(spark, sandbox):
    day_expr = "CASE WHEN id % 10 < 7 THEN 1 WHEN id % 10 < 9 THEN 2 END AS day"
    df = spark.range(0, 1500, 1, 7).selectExpr("id", day_expr)
    write_compacted_files(df, sandbox.path("out"), "day", rows_per_file=100)
    written_df = spark.read.parquet(sandbox.path("out"))
    file_sizes_df = (
        written_df.groupBy("day", "_metadata.file_name").count().select("day", "count")
    )
    full_files = [(1, 100)] * 10 + [(2, 100)] * 3 + [(None, 100)]
    assert_same_rows(file_sizes_df, [*full_files, (1, 50), (None, 50)])
    assert_same_rows(written_df, df)


def test_feed_is_sharded_evenly_without_losing_rows(spark, odd_tables):
    sharded_df = scanning.rebalance_for_write(spark, odd_tables)
    feed_rows = read_rows(odd_tables, "product_feed")
    shard_sizes = dict(sharded_df.groupBy("share_no").count().collect())
    assert all(
        abs(shard_sizes.get(shard_no, 0) - len(feed_rows) / 32) <= 32
        for shard_no in range(32)
    )
    assert_same_rows(sharded_df.drop("share_no"), feed_rows)


def test_salted_join_supports_composite_keys(spark, skewed):
    df = skewed.selectExpr("key", "string(key % 2) AS parity")
    lookup_df = create_local_df(
        spark, [(None, None), (7, "1"), (5, "0")], "key bigint, parity string"
    )
    joined_df = join_lookup(
        df, lookup_df, ["key", "parity"], "inner", rows_per_lane=200
    )
    assert_same_rows(joined_df, [(None, None), (7, "1")] * 10_000)


@pytest.mark.usefixtures("tiny_splits")
def test_rebalance_splits_skewed_day_across_partitions(spark):
    single_day_df = spark.range(0, 8000, 1, 16).selectExpr("DATE '2025-03-03' AS day")
    assert (
        max(count_rows_per_partition(rebalance_for_write(single_day_df, "day"))) <= 4000
    )


def test_rebalance_splits_hot_key_without_adaptive_execution(spark, monkeypatch):
    monkeypatch.setattr(distribute, "_ROWS_PER_WRITER", 100)
    monkeypatch.setattr(distribute, "shuffle_tasks", lambda df: 16)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(5000).withColumn("key", F.col("id") > 10)
    assert len(count_rows_per_partition(rebalance_for_write(df, "key"))) > 8
