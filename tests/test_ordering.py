"""Tests for row numbers, slices, running totals and medians against plain Python results."""

import random
from itertools import accumulate
from statistics import median

import pytest

from loadbay.frames import create_local_df
from loadbay.operators.ordering import (
    compute_exact_medians,
    number_rows,
    slice_rows,
    write_sorted_copy,
    with_previous_row,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

DDL = "n int, label string"


def sort_nulls_first(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    labels = [None, "", "B", "a", "\uff5e", "\U0001f4e6"]
    records = [
        (rng.choice([None, *range(-9, 9)]), rng.choice(labels)) for _ in range(500)
    ]
    records += [(n, "x") for n in range(100, 1600)] + [(3, "crowded")] * 1000
    rng.shuffle(records)
    return records


def test_sort_distributes_identical_rows_across_tasks(spark):
    duplicates_df = spark.range(0, 8000, 1, 16).selectExpr("'same' AS label")
    assert (
        max(file.n_rows for file in write_sorted_copy(duplicates_df, ["label"]).files)
        <= 2000
    )


@pytest.mark.parametrize(
    ("offset", "limit"),
    [(0, 5), (10, 40), (900, 700), (2000, 1), (2990, 50), (5000, 5), (7, 0)],
)
def test_slice_rows_applies_offset_and_limit(spark, rows, offset, limit):
    expected = [(i, *row) for i, row in enumerate(sort_nulls_first(rows))][
        offset : offset + limit
    ]
    assert_same_rows(
        slice_rows(create_local_df(spark, rows, DDL), ["n"], offset, limit), expected
    )


def test_slice_rows_orders_by_string_column(spark, rows):
    swapped = [(label, n) for n, label in rows]
    slice_df = slice_rows(
        create_local_df(spark, swapped, "label string, n int"), ["label"], 300, 9
    )
    assert_same_rows(slice_df.drop("row_pos"), sort_nulls_first(swapped)[300:309])


def test_non_orderable_columns_still_break_ties(spark):
    maps_df = spark.range(3).selectExpr("0 AS n", "map('k', 2 - id) AS pairs")
    numbered_df = number_rows(maps_df, ["n"]).selectExpr("row_pos", "pairs['k']")
    assert_same_rows(numbered_df, [(0, 0), (1, 1), (2, 2)])


def test_running_totals_and_lag(spark):
    amounts = [n * n % 11 - 5 for n in range(300)]
    df = create_local_df(spark, list(enumerate(amounts))[::-1], "n int, amount int")
    totals_df = write_sorted_copy(df, ["n"]).running_totals(["amount"])
    assert_same_rows(totals_df, list(zip(range(300), amounts, accumulate(amounts))))
    lagged_df = with_previous_row(df, ["n"]).select("n", "previous.amount")
    assert_same_rows(lagged_df, list(zip(range(300), [None, *amounts])))


def test_exact_medians(spark, rows):
    groups = {
        label: [n for n, row_label in rows if row_label == label and n is not None]
        for label in {label for _, label in rows}
    }
    medians_df = compute_exact_medians(
        create_local_df(spark, rows, DDL), ["label"], "n"
    )
    assert_same_rows(
        medians_df, [(label, median(values)) for label, values in groups.items()]
    )


def test_empty_input(spark):
    empty_df = create_local_df(spark, [], DDL)
    assert (
        number_rows(empty_df, ["n"]).count()
        == slice_rows(empty_df, ["n"], 0, 5).count()
        == 0
    )
    assert write_sorted_copy(empty_df, ["n"]).running_totals(["n"]).count() == 0
