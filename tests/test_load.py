"""Tests for save modes, validation checks and retries against both target types."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay import PRODUCT_LAYOUT, ensure_target, load
from loadbay.errors import (
    CheckFailedError,
    SchemaMismatchError,
    SetupError,
    TargetExistsError,
)
from loadbay.jobs.load import SAVE_MODES, with_retries
from loadbay.operators.layouts import is_lossless_cast
from loadbay.targets import TableName
from tests.support import get_journal_actions, assert_same_rows, ids, numbers


@pytest.mark.parametrize("mode", SAVE_MODES)
def test_every_save_mode_creates_missing_target(spark, new_target, mode):
    target = new_target("t")
    assert not target.exists()
    assert load(numbers(spark, 3), target, mode).rows_written == 3
    assert ids(target.read()) == [0, 1, 2]


def test_save_modes_on_populated_target(spark, new_target):
    target = new_target("t", holding=numbers(spark, 2))
    assert load(numbers(spark, 5, 7), target, "ignore").outcome == "skipped"
    with pytest.raises(TargetExistsError):
        load(numbers(spark, 5, 7), target, "error")
    with pytest.raises(SetupError, match="merge"):
        load(numbers(spark, 5, 7), target, "merge")
    load(numbers(spark, 1, 3), target, "append")
    assert ids(target.read()) == [0, 1, 1, 2]
    load(numbers(spark, 5, 7), target)
    assert ids(target.read()) == [5, 6]
    assert get_journal_actions(target) == ["replace", "append", "replace"]


def test_overwrite_uses_source_schema(spark, new_target):
    target = new_target("t", holding=numbers(spark, 2))
    load(spark.range(1).selectExpr("1.5D AS `unit price`"), target)
    assert target.read().dtypes == [("unit price", "double")]


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, new_target):
    df = numbers(spark, 2)
    target = new_target("t", holding=df)
    mismatched_dfs = {
        "missing": df.drop("label"),
        "extra": df.withColumn("more", F.lit(1)),
        "wrong_type": df.withColumn("id", F.col("id").cast("string")),
    }
    for mismatch_type, mismatched_df in mismatched_dfs.items():
        with pytest.raises(SchemaMismatchError, match=mismatch_type):
            load(mismatched_df, target, "append")
    load(df.select("label", "id"), target, "append")
    assert ids(target.read()) == [0, 0, 1, 1]


def test_load_is_idempotent_by_load_id_even_after_overwrite(spark, new_target):
    target = new_target("t")
    load(numbers(spark, 2), target, "append", load_id="monday")
    assert (
        load(numbers(spark, 2), target, "append", load_id="monday").outcome
        == "already_loaded"
    )
    load(target.read(), target, "overwrite")
    assert (
        load(numbers(spark, 2), target, "append", load_id="monday").outcome
        == "already_loaded"
    )
    assert ids(target.read()) == [0, 1]


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_task_failure_leaves_target_unchanged(spark, new_target, mode):
    target = new_target("t", holding=numbers(spark, 2))
    df = numbers(spark, 2, 3000)
    failing_df = df.filter(F.assert_true(F.col("id") < 2999, "disk on fire").isNull())
    with pytest.raises(Exception, match="disk on fire"):
        load(failing_df, target, mode, load_id="monday")
    assert ids(target.read()) == [0, 1]
    load(df, target, mode, load_id="monday")
    assert ids(target.read()) == list(range(0 if mode == "append" else 2, 3000))


def test_nothing_is_published_if_a_check_fails(spark, new_target):
    def failing_check(staged_df):
        raise CheckFailedError(f"saw {ids(staged_df)}")

    target = new_target("t", holding=numbers(spark, 2))
    with pytest.raises(CheckFailedError, match="4 were expected"):
        load(numbers(spark, 5, 8), target, expected_rows=4)
    with pytest.raises(CheckFailedError, match=r"saw \[5, 6, 7\]"):
        load(numbers(spark, 5, 8), target, check=failing_check)
    assert ids(target.read()) == [0, 1]


def test_ensure_target_is_idempotent(spark, new_target):
    target = new_target("t")
    schema = StructType.fromDDL("id bigint, label string")
    assert ensure_target(target, schema)
    load(numbers(spark, 2), target, "append")
    assert not ensure_target(target, schema)
    with pytest.raises(SchemaMismatchError):
        ensure_target(target, PRODUCT_LAYOUT)
    assert target.count() == 2


@pytest.mark.parametrize(
    ("error", "n_calls"),
    [(OSError, 4), (CheckFailedError, 4), (SchemaMismatchError, 1)],
)
def test_only_transient_errors_are_retried(error, n_calls):
    calls = []

    def fail():
        calls.append(1)
        raise error

    with pytest.raises(error):
        with_retries(fail, delay_seconds=0)
    assert len(calls) == n_calls


@pytest.mark.parametrize(
    "name", ["", "a.", "a.b.c", "a.b; DROP TABLE c", 'a."b"', "1a.b", "a.b\n"]
)
def test_unsafe_table_names_are_rejected(name):
    with pytest.raises(SetupError):
        TableName.parse(name, "public")


def test_table_names_are_lowercased_and_use_default_namespace():
    assert (
        str(TableName.parse("Product.Product_Master", "public"))
        == "product.product_master"
    )
    assert str(TableName.parse("items", "public")) == "public.items"


def test_unsafe_load_ids_are_rejected(spark, new_target):
    with pytest.raises(SetupError):
        load(numbers(spark, 1), new_target("t"), load_id="../x'")


def test_append_upcasts_compatible_types(spark, new_target):
    target = new_target("t")
    ensure_target(
        target, StructType.fromDDL("n bigint, price decimal(9,3), at timestamp_ntz")
    )
    load(
        spark.sql("SELECT DATE '2025-03-30' AS at, 1.25 AS price, 7 AS n"),
        target,
        "append",
    )
    assert_same_rows(target.read(), [(7, Decimal("1.250"), datetime(2025, 3, 30))])


@pytest.mark.parametrize(
    ("source", "target", "fits"),
    [
        ("smallint", "float", True),
        ("int", "decimal(12,2)", True),
        ("decimal(9,0)", "int", True),
        ("int", "float", False),
        ("bigint", "double", False),
        ("bigint", "int", False),
        ("double", "bigint", False),
        ("int", "decimal(11,2)", False),
        ("decimal(10,0)", "int", False),
        ("decimal(12,4)", "decimal(18,3)", False),
        ("decimal(12,4)", "decimal(12,5)", False),
        ("timestamp_ntz", "date", False),
    ],
)
def test_is_lossless_cast(spark, source, target, fits):
    assert (
        is_lossless_cast(StructType.fromDDL(source), StructType.fromDDL(target)) == fits
    )
