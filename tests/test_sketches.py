"""Tests that approximate plans match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from loadbay.frames import create_local_df
from loadbay.operators.sketches import (
    RowBloomFilter,
    find_frequent_values,
    sample_per_group,
    estimate_time_bounds,
)
from loadbay.plans import checking
from loadbay.plans.tables import PRODUCT_COLUMNS_SQL
from loadbay.products import PRODUCT_COLUMNS, TEXT_COLUMNS
from tests.support import assert_same_rows, ids, numbers, read_rows


@pytest.fixture(scope="module")
def feed(odd_tables):
    """Return the product feed rows keyed by (file_id, row_no)."""
    return {row[:2]: row[2:] for row in read_rows(odd_tables, "product_feed")}


@pytest.fixture(scope="module")
def master(odd_tables):
    return read_rows(odd_tables, "product_master", PRODUCT_COLUMNS_SQL)


def test_distinct_counts_per_day_and_overall(spark, odd_tables, feed):
    groups = defaultdict(list, {("all", None): list(feed.values())})
    for row in feed.values():
        groups["day", row[2] and row[2].date()].append(row)
    results = checking.approx_distinct_by_day(spark, odd_tables).collect()
    assert Counter((row.scope, row.create_date) for row in results) == Counter(
        list(groups)
    )
    for scope, day, n_rows, *estimates in results:
        rows = groups[scope, day]
        sensors, names = ({row[i] for row in rows} - {None} for i in (1, 3))
        assert n_rows == len(rows)
        assert estimates == pytest.approx(
            [len(sensors), len(names), len(set(rows))], rel=0.05
        )


def test_hot_key_estimates_are_within_tolerance(spark, odd_tables, feed):
    counts = Counter(
        (name, value)
        for row in feed.values()
        for name, value in zip(PRODUCT_COLUMNS, row)
        if name in TEXT_COLUMNS and value is not None
    )
    estimates = {
        row[:2]: row.est_rows
        for row in checking.approx_hot_keys(spark, odd_tables).collect()
    }
    assert {key for key, n in counts.items() if n >= 0.01 * len(feed)} <= set(estimates)
    assert all(counts[key] >= 0.005 * len(feed) for key in estimates)
    assert all(
        abs(n - counts[key]) <= 0.005 * len(feed) for key, n in estimates.items()
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'too rare'
                    WHEN id % 3 = 0 THEN null ELSE string(id) END AS name"""
    df = spark.range(0, 200_000, 1, 5).selectExpr(name_expr)
    [(_, hot_value, est_rows)] = find_frequent_values(df, ["name"]).collect()
    assert hot_value == "" and abs(est_rows - 2000) <= 1000
    assert find_frequent_values(df.filter("name = 'absent'"), ["name"]).isEmpty()


def assert_even_bounds(bounds_df, times, n_ranges):
    times, tolerance = sorted(times), len(times) / 1000 + 1
    bounds = sorted(zip(*bounds_df.toArrow().to_pydict().values()))
    assert [bound_no for bound_no, _ in bounds] == list(range(1, n_ranges))
    for bound_no, bound in bounds:
        rank = bound_no * len(times) / n_ranges
        assert bound in times
        assert (
            bisect_left(times, bound) - tolerance
            <= rank
            <= bisect_right(times, bound) + tolerance
        )


def test_read_bounds_split_rows_evenly(spark, odd_tables, master):
    times = [row[2] for row in master if row[2]]
    assert_even_bounds(checking.approx_read_bounds(spark, odd_tables), times, 32)


def test_bounds_preserve_precision_of_far_future_timestamps(spark):
    times = [
        datetime(9000, 1, 1) + timedelta(microseconds=1001 * n + 1) for n in range(200)
    ]
    df = create_local_df(spark, [(time,) for time in times], "at timestamp_ntz")
    assert_even_bounds(estimate_time_bounds(df, "at", 4), times, 4)
    assert estimate_time_bounds(df.limit(0), "at", 4).count() == 0


def test_bloom_filter_has_no_false_negatives(spark, odd_tables, feed, master):
    flagged_df = checking.approx_new_row_filter(spark, odd_tables)
    flags = {row[:2]: row.maybe_loaded for row in flagged_df.collect()}
    assert flags.keys() == feed.keys()
    maybe_loaded, new_rows = (
        {feed[key] for key in feed if flags[key] is flag} for flag in (True, False)
    )
    assert not new_rows & (maybe_loaded | set(master))
    assert len(maybe_loaded - set(master)) <= 0.02 * len(new_rows) + 10


@pytest.mark.usefixtures("like_a_cluster")
def test_saved_bloom_filter_is_compact_and_can_be_reopened(spark, tmp_path):
    filter_dir = tmp_path / "filter"
    RowBloomFilter.write(numbers(spark, 50_000), str(filter_dir))
    bloom_filter = RowBloomFilter.open(spark, str(filter_dir))
    hits = ids(
        bloom_filter.mark(numbers(spark, 100_000), ["id", "label"], "hit").filter("hit")
    )
    assert hits[:50_000] == list(range(50_000)) and len(hits) < 50_500
    assert (
        sum(path.stat().st_size for path in filter_dir.glob("*.parquet")) < 3 * 50_000
    )


def test_audit_sample_is_stratified_and_flags_loaded_rows(
    spark, odd_tables, feed, master
):
    sample = checking.audit_sample(spark, odd_tables).collect()
    sizes = Counter(row[0] for row in feed.values())
    assert len({row[:2] for row in sample}) == len(sample)
    assert Counter(row[2] for row in sample) == {
        name: min(n, 100) for name, n in sizes.items()
    }
    for file_id, row_no, *actual in sample:
        row = feed[file_id, row_no]
        assert actual == [row[0], sizes[row[0]], row in master]


@pytest.mark.usefixtures("like_a_cluster")
def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("id", "nullif(id % 2, 0) AS kind")
    sample_df = sample_per_group(df, "kind", ["id"], 400)
    assert_same_rows(
        sample_per_group(df.repartition(3), "kind", ["id"], 400), sample_df
    )
    quartile_counts = Counter(row_id // 5000 for row_id in ids(sample_df))
    assert quartile_counts.total() == 800 and all(
        150 < n < 250 for n in quartile_counts.values()
    )
