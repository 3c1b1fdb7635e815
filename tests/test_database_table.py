"""Tests for database tables, using the Derby engine embedded in the Spark process."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import functions as F

from loadbay import Database, DatabaseTable, load
from loadbay.connection import PASSWORD_ENV_VAR, URL_SETTING
from loadbay.errors import CheckFailedError, SetupError
from loadbay.frames import create_local_df
from tests.support import assert_same_rows, ids, numbers, count_rows_per_partition


def execute(table, statement):
    with table.database.transaction(table.spark) as transaction:
        transaction.execute(statement.format(f'"{table.name.namespace}"'))


@pytest.fixture
def readings():
    timestamps = [datetime(2025, 3, 29) + timedelta(minutes=6 * n) for n in range(800)]
    timestamps += [
        None,
        None,
        datetime(1970, 1, 1),
        datetime(2036, 2, 7),
        timestamps[400],
    ]
    return [
        (ts, ts and ts.date(), n if n % 9 else None, "x")
        for n, ts in enumerate(timestamps)
    ]


@pytest.fixture
def readings_table(spark, sandbox, readings):
    df = create_local_df(
        spark, readings, "at timestamp_ntz, day date, id int, label string"
    )
    return sandbox.database_table("readings", holding=df)


def test_read_returns_same_rows_regardless_of_partitioning(readings_table, readings):
    for partition_column, n_ranges in [
        ("at", 1),
        ("at", 2),
        ("at", 32),
        ("day", 5),
        ("id", 7),
    ]:
        assert_same_rows(readings_table.read(partition_column, n_ranges), readings)
    with pytest.raises(SetupError):
        readings_table.read("label")


def test_outlier_timestamps_do_not_skew_partitions(spark, readings_table):
    database = replace(readings_table.database, max_connections=8)
    sizes = count_rows_per_partition(
        DatabaseTable(spark, database, str(readings_table.name)).read("at", 8)
    )
    assert len(sizes) == 8 and max(sizes) < 1.5 * min(sizes)


def test_read_partitions_are_capped_at_max_connections(spark, readings_table):
    database = replace(readings_table.database, max_connections=3)
    table = DatabaseTable(spark, database, str(readings_table.name))
    assert table.read("at", 32).rdd.getNumPartitions() == 3


def test_reads_all_rows_from_string_only_table(spark, sandbox):
    table = sandbox.database_table("t", holding=numbers(spark, 2).select("label"))
    assert_same_rows(table.read(), [("row 0",), ("row 1",)])


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_load_preserves_constraints_and_rolls_back_on_violation(spark, sandbox, mode):
    table = sandbox.database_table("t", holding=numbers(spark, 2))
    table.keep_definition = True
    execute(table, 'ALTER TABLE {}."t" ADD CHECK ("id" < 10)')
    load(numbers(spark, 2, 4), table, mode)
    ids_before = ids(table.read())
    with pytest.raises(Py4JJavaError, match="check constraint"):
        load(numbers(spark, 5, 11), table, mode, load_id="breach")
    assert (
        ids(table.read())
        == ids_before
        == ([0, 1, 2, 3] if mode == "append" else [2, 3])
    )
    assert not table.has_load("breach")


@pytest.mark.parametrize("publish", [DatabaseTable.append, DatabaseTable.replace])
def test_publish_fails_on_unexpected_rows_in_staging_table(spark, sandbox, publish):
    table = sandbox.database_table("t", holding=numbers(spark, 2))
    staged = table.stage(numbers(spark, 2, 4), "monday")
    execute(table, f"""INSERT INTO {{}}."{staged.place}" VALUES (3, 'row 3', 0)""")
    with pytest.raises(CheckFailedError):
        publish(table, staged)
    assert ids(table.read()) == [0, 1]


def test_duplicate_task_commit_rewrites_only_affected_partition(
    spark, sandbox, monkeypatch
):
    table = sandbox.database_table("t")
    original_send = DatabaseTable._send
    sent_counts = []

    def send_with_duplicate_commit(self, df, staging):
        sent_counts.append(original_send(self, df, staging))
        if len(sent_counts) == 1:
            sent_counts.append(
                original_send(self, df.filter("spark_partition_id() = 1"), staging)
            )
        return sent_counts[0]

    monkeypatch.setattr(DatabaseTable, "_send", send_with_duplicate_commit)
    load(numbers(spark, 100), table)
    assert ids(table.read()) == list(range(100))
    assert sent_counts[0] == 100 and 0 < sent_counts[1] == sent_counts[2] < 50


def test_upstream_parallelism_is_not_capped_at_max_connections(spark, sandbox):
    table = sandbox.database_table("t")
    partition_udf = F.udf(lambda: TaskContext.get().partitionId())
    shuffled_df = spark.range(64).repartition(16, "id")
    load(shuffled_df.select(partition_udf.asNondeterministic()().alias("task")), table)
    assert table.read().distinct().count() > table.database.max_connections


def test_clustered_timestamps_and_nulls_do_not_skew_partitions(spark, sandbox):
    seconds_expr = "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN id * 1000 ELSE id / 4 END"
    timestamp_expr = (
        f"TIMESTAMP_NTZ '2025-03-01' + make_dt_interval(0, 0, 0, {seconds_expr}) AS at"
    )
    table = sandbox.database_table(
        "t", holding=spark.range(10_000).selectExpr(timestamp_expr)
    )
    table.database = replace(table.database, max_connections=8)
    sizes = count_rows_per_partition(table.read("at", 8))
    assert sum(sizes) == 10_000 and max(sizes) < 1.5 * 10_000 / 8


def test_table_created_from_non_nullable_columns_accepts_nulls(spark, sandbox):
    table = sandbox.database_table("t", holding=numbers(spark, 1))
    load(
        create_local_df(spark, [(None, None)], "id bigint, label string"),
        table,
        "append",
    )
    assert_same_rows(table.read(), [(0, "row 0"), (None, None)])


def test_underscore_in_table_name_is_not_a_wildcard(spark, sandbox):
    sandbox.database_table("axb", holding=numbers(spark, 1))
    assert not sandbox.database_table("a_b").exists()


def test_postgres_settings():
    # Dummy credentials for testing only.
    database = Database.postgres(
        "db.example", 5432, "plant", user="loader", password="made-up"
    )
    options = database.spark_options()
    assert (
        options["url"]
        == "jdbc:postgresql://db.example:5432/plant?reWriteBatchedInserts=true"
    )
    assert (options["user"], options["password"]) == ("loader", "made-up")
    assert "made-up" not in repr(database)
    assert (
        database.rename_statement('"a"."b"', '"c"')
        == 'ALTER TABLE "a"."b" RENAME TO "c"'
    )


def test_database_can_be_configured_from_session(spark, monkeypatch):
    # Dummy password for testing only.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up")
    session = spark.newSession()
    assert Database.from_session(session) is None
    session.conf.set(URL_SETTING, "jdbc:postgresql://db.example/plant")
    assert Database.from_session(session).password == "made-up"


@pytest.mark.parametrize(
    "url", ["postgresql://db.example/plant", "jdbc:unheard-of:plant"]
)
def test_rejects_unsupported_urls(url):
    with pytest.raises(SetupError):
        Database(url)
