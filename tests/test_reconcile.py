"""Tests for fingerprints and schema diffs against plain Python results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.types import StructType

from loadbay.frames import create_local_df
from loadbay.operators.layouts import diff_schemas
from loadbay.operators.reconcile import count_differences, has_same_rows
from loadbay.plans import checking, scanning
from loadbay.plans.tables import PRODUCT_COLUMNS_SQL
from tests.support import read_rows

DDL = "a string, b string"
ROWS = [("x", None), ("ab", "c"), (None, None)]

CHANGES = {
    "a row added twice": ([*ROWS, ("y", "y"), ("y", "y")], 2),
    "a value in the other column": ([(None, "x"), *ROWS[1:]], 2),
    "null turned into empty text": ([("x", ""), *ROWS[1:]], 2),
    "a letter moved across columns": ([ROWS[0], ("a", "bc"), ROWS[2]], 2),
    "the all-null row lost": (ROWS[:2], 1),
    "nothing left": ([], 3),
}


@pytest.mark.parametrize(("changed", "n_different"), CHANGES.values(), ids=CHANGES)
def test_fingerprint_detects_changes(spark, changed, n_different):
    source_df = create_local_df(spark, ROWS, DDL)
    target_df = create_local_df(spark, changed, DDL)
    assert count_differences(source_df, target_df) == n_different


def test_fingerprint_ignores_row_and_column_order(spark):
    reordered_df = (
        create_local_df(spark, ROWS[::-1], DDL).repartition(3).select("b", "a")
    )
    assert has_same_rows(create_local_df(spark, ROWS, DDL), reordered_df)


def test_fingerprints_match_if_and_only_if_rows_match(spark, odd_tables):
    groups = defaultdict(lambda: (Counter(), Counter()))
    for side, table in enumerate(["product_feed", "product_master"]):
        for row in read_rows(odd_tables, table, PRODUCT_COLUMNS_SQL):
            groups[row[2] and row[2].date(), row[0]][side][row] += 1
    results = checking.reconcile_fingerprints(spark, odd_tables).collect()
    assert len(results) == len(groups) and {row.is_same for row in results} == {
        True,
        False,
    }
    for row in results:
        source_counts, target_counts = groups[row.create_date, row.department_name]
        assert (row.source_rows, row.target_rows) == (
            source_counts.total(),
            target_counts.total(),
        )
        assert row.is_same == (source_counts == target_counts)
        assert row.is_same == (row.source_fingerprint == row.target_fingerprint)
        assert (row.source_fingerprint is None) == (not source_counts)


def test_diff_schemas_reports_each_mismatch_type():
    expected = (
        StructType()
        .add("a", "integer")
        .add("b", "string")
        .add("c", "date")
        .add("d", "long")
    )
    actual = StructType().add("a", "integer", False).add("c", "date").add("b", "long")
    assert diff_schemas(expected, actual.add("D", "long")) == [
        ("a", "int", "int", 1, 1, "ok"),
        ("b", "string", "bigint", 2, 3, "wrong_type"),
        ("c", "date", "date", 3, 2, "moved"),
        ("d", "bigint", None, 4, None, "missing"),
        ("D", None, "bigint", None, 4, "extra"),
    ]


def test_contract_diff_compares_stored_schemas_to_product_schema(spark, odd_tables):
    diffs = {
        row[:2]: row[2:]
        for row in scanning.schema_contract_diff(spark, odd_tables).collect()
    }
    assert [diff[-1] for key, diff in diffs.items() if key[0] == "product_master"] == [
        "ok"
    ] * 5
    assert diffs["product_feed", "sensor_serial"] == ("string", "string", 2, 4, "moved")
    assert diffs["product_feed_text", "create_at"][1:] == ("string", 3, 5, "wrong_type")
    assert diffs["product_feed_wide", "department_name"] == (
        "string",
        None,
        1,
        None,
        "missing",
    )
    assert (
        diffs["product_feed_wide", "device"][1]
        == "struct<firmware:string,battery_pct:int>"
    )
