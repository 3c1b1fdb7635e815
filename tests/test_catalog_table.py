"""Tests for features specific to catalog tables: day partitions, rollbacks and schema evolution."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from loadbay import CatalogTable, load
from loadbay.errors import SetupError
from loadbay.frames import create_local_df
from loadbay.jobs.days import overwrite_days
from loadbay.jobs.upkeep import take_back_load
from loadbay.targets import catalog
from tests.support import get_journal_actions, assert_same_rows, ids, numbers

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
FAR_OFF = date(1, 1, 1)


def dated(spark, *rows):
    return create_local_df(spark, rows, "day date, id bigint")


def test_overwrite_days_preserves_other_partitions(spark, sandbox):
    initial_df = dated(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3))
    table = sandbox.table("t", holding=initial_df, day_column="day")
    monday_files = {path for path in table.read().inputFiles() if "2025-03-03" in path}
    overwrite_days(dated(spark, (TUESDAY, 4), (None, 5), (FAR_OFF, 6)), table)
    assert_same_rows(table.read(), [(MONDAY, 1), (TUESDAY, 4), (None, 5), (FAR_OFF, 6)])
    assert monday_files and monday_files < set(table.read().inputFiles())
    assert all(path.endswith(".snappy.parquet") for path in table.read().inputFiles())
    assert ids(table.read_days([None, MONDAY])) == [1, 5]


def test_empty_source_overwrites_only_specified_partitions(spark, sandbox):
    table = sandbox.table(
        "t", holding=dated(spark, (MONDAY, 1), (None, 2)), day_column="day"
    )
    overwrite_days(dated(spark), table)
    assert ids(table.read()) == [1, 2]
    overwrite_days(dated(spark), table, also=[None])
    assert ids(table.read()) == [1]


def test_new_instance_detects_existing_partitioning(spark, sandbox):
    name = str(
        sandbox.table("t", holding=dated(spark, (MONDAY, 1)), day_column="day").name
    )
    overwrite_days(dated(spark, (TUESDAY, 2)), CatalogTable(spark, name))
    assert ids(spark.table(name)) == [1, 2]


def test_append_handles_many_day_partitions(spark, sandbox):
    table = sandbox.table("t", holding=dated(spark, (MONDAY, -1)), day_column="day")
    day = F.date_add(F.lit(MONDAY), F.col("id").cast("int")).alias("day")
    load(spark.range(120).select(day, "id"), table, "append")
    assert ids(table.read()) == list(range(-1, 120))


def test_existing_reader_keeps_snapshot_after_overwrite(spark, sandbox):
    table = sandbox.table("t", holding=numbers(spark, 2))
    snapshot_df = table.read()
    load(numbers(spark, 5, 7), table)
    assert ids(snapshot_df) == [0, 1]
    assert ids(table.read()) == [5, 6]


def test_rollback_preserves_identical_rows_from_other_loads(spark, sandbox):
    table = sandbox.table("t")
    for load_id in "abc":
        load(numbers(spark, 2), table, "append", load_id=load_id)
    assert [take_back_load(table, "b") for _ in range(2)] == [2, 0]
    assert sorted(row.load_id for row in table.read_with_load_id().collect()) == list(
        "aacc"
    )
    assert get_journal_actions(table).count("taken_back") == 1


def test_refuses_to_overwrite_table_not_created_as_catalog_table(spark, sandbox):
    namespace = sandbox.table("t", holding=numbers(spark, 1)).name.namespace
    numbers(spark, 2).write.saveAsTable(f"{namespace}.other")
    with pytest.raises(SetupError, match="not created as a CatalogTable"):
        load(numbers(spark, 5), sandbox.table("other"))
    assert ids(spark.table(f"{namespace}.other")) == [0, 1]


def test_load_id_can_be_reused_after_rollback(spark, sandbox):
    table = sandbox.table("t")
    load(numbers(spark, 2), table, "append", load_id="monday")
    take_back_load(table, "monday")
    assert load(numbers(spark, 3), table, "append", load_id="monday").rows_written == 3
    assert ids(table.read()) == [0, 1, 2]


def test_overwrite_days_does_not_register_or_list_other_partitions(
    spark, sandbox, monkeypatch
):
    def spy_sql(statement):
        statements.append(statement)
        return original_sql(statement)

    table = sandbox.table(
        "t", holding=dated(spark, (MONDAY, 1), (TUESDAY, 2)), day_column="day"
    )
    snapshot_df = table.read()
    original_sql = spark.sql
    statements = []
    monkeypatch.setattr(spark, "sql", spy_sql)
    for row_id in (3, 4, 5):
        overwrite_days(dated(spark, (TUESDAY, row_id)), table)
    assert not any(str(MONDAY) in statement for statement in statements)
    assert all(
        "PARTITION (" in sql for sql in statements if sql.startswith("SHOW PARTITIONS")
    )
    assert (ids(snapshot_df), ids(table.read())) == ([1, 2], [1, 5])
    assert ids(table.read_with_load_id()) == [1, 5]
