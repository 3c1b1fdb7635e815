"""Tests that key profiling scales its task count with input size and stays exact under skew."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loadbay.frames import create_local_df
from loadbay.operators import distribute
from loadbay.operators.distribute import HotKeys
from loadbay.operators.profiles import profile_keys
from loadbay.sizing import n_cores
from tests.support import assert_same_rows, to_multiset, numbers, count_scanned_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster", "one_shuffle_partition")


def test_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(distribute, "GROUPS_PER_TASK", 100)
    sc = spark.sparkContext
    n_tasks = 5 * n_cores(spark)
    sc.addJobTag("profile")
    try:
        profile_rows = profile_keys(
            numbers(spark, 100 * n_tasks).select("id")
        ).collect()
    finally:
        sc.removeJobTag("profile")
    assert_same_rows(profile_rows, [("id", 0, 100 * n_tasks, 0, 1)])
    tracker = sc.statusTracker()
    jobs = map(
        tracker.getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag("profile")
    )
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    task_counts = [
        stage.numTasks for stage in stages if stage and stage.numCompletedTasks
    ]
    # Two stages scale out: one deduplicates the rows and the other counts their values.
    assert sum(task_count >= n_tasks for task_count in task_counts) == 2


def test_hot_duplicate_and_unique_values_are_counted_exactly(spark):
    """Two IDs are hot keys. All other rows have a unique or null ID."""
    hot_df = spark.range(90_000).selectExpr(
        "id % 2", "id % 40000", "nullif(id div 40000, 0)"
    )
    unique_df = spark.range(2, 140_000).selectExpr(
        "IF(id % 50 = 0, null, id)", "id % 11", "id % 3"
    )
    null_df = spark.range(50_000).selectExpr("null", "null", "null")
    columns = ["id", "lot no.", "line"]
    df = hot_df.union(unique_df).union(null_df).toDF(*columns)
    distinct_rows, expected = set(to_multiset(df)), []
    for key_indices in (c for size in (1, 2, 3) for c in combinations(range(3), size)):
        keys = (tuple(row[i] for i in key_indices) for row in distinct_rows)
        counts = Counter(key for key in keys if None not in key).values()
        stats = (
            len(distinct_rows) - sum(counts),
            len(counts),
            sum(n > 1 for n in counts),
            max(counts),
        )
        expected.append((",".join(columns[i] for i in key_indices), *stats))
    assert_same_rows(profile_keys(df), expected)


@pytest.mark.parametrize("n_rows", [0, 1])
def test_empty_or_all_null_input_has_no_keys(spark, n_rows):
    profile_df = profile_keys(
        create_local_df(spark, [(None, None)] * n_rows, "a int, b string")
    )
    assert_same_rows(
        profile_df, [(name, n_rows, 0, 0, 0) for name in ("a", "b", "a,b")]
    )


def test_scans_once_per_column_even_with_low_cardinality_hot_keys(spark):
    n_rows = 150_000
    df = spark.range(n_rows).selectExpr("id", "id % 1000 AS lot", "id % 2 AS line")
    # The source is sampled, counted and deduplicated (3 scans). The deduplicated copy is then
    # sampled (1) and scanned once per column (3).
    assert (
        count_scanned_rows(spark, lambda: profile_keys(df).collect())
        == (3 + 1 + 3) * n_rows
    )


def test_hot_keys_are_detected_per_column_and_exclude_nulls(spark):
    df = spark.range(200_000).selectExpr(
        "IF(id % 2 = 0, -1, id) AS a",
        "IF(id % 2 = 0, null, -id) AS b",
        "id % 2 AS `line no.`",
    )
    hot_keys = HotKeys.find_each(df, df.columns)
    hot_counts_df = df.select(
        *(F.count_if(hot_keys[name].is_hot()) for name in df.columns)
    )
    assert_same_rows(hot_counts_df, [(100_000, 0, 200_000)])


@pytest.mark.parametrize("groups_per_task", [1, distribute.GROUPS_PER_TASK])
def test_null_blank_and_duplicate_counts_do_not_depend_on_groups_per_task(
    spark, monkeypatch, groups_per_task
):
    monkeypatch.setattr(distribute, "GROUPS_PER_TASK", groups_per_task)
    rows = [("", 1), ("", 1), ("", 2), (" ", 1), ("", None), (None, 1), (None, None)]
    profile_df = profile_keys(create_local_df(spark, rows, "a string, b int"))
    assert_same_rows(
        profile_df, [("a", 2, 2, 1, 3), ("b", 2, 2, 1, 3), ("a,b", 3, 3, 0, 1)]
    )
