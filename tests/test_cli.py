"""Tests for the CLI commands, run in the shared test Spark session."""

import json
import os
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from loadbay import cli
from tests.support import assert_same_rows, product, products

ROWS = [
    product("S-1", datetime(2025, 3, 1, 9), 'a "b", c'),
    (None,) * 5,
    product("", None, "\\N"),
]


@pytest.fixture
def command(spark, capsys):
    """Provide a CLI runner that returns the parsed JSON output, or the exit code on failure."""

    def run(*argv):
        args = cli.build_parser().parse_args(list(map(str, argv)))
        args.retries = 0
        return cli.run(spark, args) or json.loads(capsys.readouterr().out)

    return run


@pytest.fixture
def landing(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for day, row in enumerate(ROWS, start=1):
        path = landing_dir / f"2025-03-0{day} 00-00-00.parquet"
        pq.write_table(products(spark, [row]).toArrow(), path)
        os.utime(path, (0, datetime(2025, 3, day, 12, tzinfo=timezone.utc).timestamp()))
    return landing_dir


@pytest.fixture
def table(sandbox):
    return f"{sandbox.namespace}.products"


def test_direct_loads_into_database(command, sandbox, landing):
    target = sandbox.database_table("products")
    db_args = [
        "--table",
        target.name,
        "--jdbc-url",
        target.database.url,
        "--max-connections",
        2,
    ]
    pattern = landing / "*.parquet"
    assert (
        command("direct", pattern, *db_args, "--layout", "products")["rows_written"]
        == 3
    )
    assert command("reconcile", pattern, *db_args) == {"n_different": 0}
    command("direct", pattern, *db_args, "--mode", "append", "--chunk-size", 2)
    assert command("count", *db_args) == {"n_rows": 6}
    assert command("reconcile", pattern, *db_args) == 1
    assert command("direct", pattern, *db_args, "--mode", "error") == 1
    assert command("direct", landing / "absent.parquet", *db_args) == 1


def test_staged_load_is_journaled_and_can_be_rolled_back(
    spark, command, landing, table, tmp_path
):
    command(
        "staged",
        landing,
        "--staging",
        tmp_path,
        "--table",
        table,
        "--load-id",
        "monday",
    )
    assert_same_rows(spark.table(table), ROWS)
    assert command("journal", "--table", table)[0]["action"] == "finished"
    assert command("take-back", "monday", "--table", table) == {"rows_removed": 3}


def test_csv_export_round_trips(spark, command, landing, table, tmp_path):
    command(
        "export", landing, "--output", tmp_path / "csv", "--max-records-per-file", 1
    )
    assert (
        command("load-csv", tmp_path / "csv", "--table", table, "--strict")[
            "rows_written"
        ]
        == 3
    )
    assert_same_rows(spark.table(table), ROWS)


def test_new_csv_files_are_ingested_once(command, landing, table, tmp_path):
    command(
        "export", landing, "--output", tmp_path / "csv", "--max-records-per-file", 1
    )
    results = [command("new-csv", tmp_path / "csv", "--table", table) for _ in range(2)]
    assert results == [{"n_files": 3}, {"n_files": 0}]


def test_daily_loads_incrementally(spark, command, landing, table):
    assert (
        command("daily", landing, "--table", table, "--last", "2025-03-03")[
            "rows_written"
        ]
        == 2
    )
    assert (
        command("daily", landing, "--table", table, "--last", "2025-03-09")[
            "rows_written"
        ]
        == 1
    )
    assert command("daily", landing, "--table", table, "--last", "9000-01-01") == 1
    assert_same_rows(spark.table(table), ROWS)


@pytest.mark.parametrize("name", ["new-files", "stream"])
def test_landed_files_are_ingested_once(spark, command, landing, table, tmp_path, name):
    checkpoint_args = (
        ["--checkpoint", tmp_path / "checkpoint"] if name == "stream" else []
    )
    for _ in range(2):
        command(name, landing, "--table", table, *checkpoint_args)
    assert_same_rows(spark.table(table), ROWS)


def test_plan_is_resolved_by_name(spark, command, odd_tables, tmp_path):
    command("plan", "table_row_counts", odd_tables, "--output", tmp_path / "counts")
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 9
