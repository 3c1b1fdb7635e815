"""Tests for PostgreSQL COPY loads, using a fake connection to capture the data sent."""

import sys
from contextlib import nullcontext
from io import BytesIO
from types import SimpleNamespace
from uuid import uuid4

import pytest

from loadbay import Database, load
from loadbay.errors import CheckFailedError, SetupError
from loadbay.frames import create_local_df
from loadbay.targets.bulk_copy import copy_rows
from tests.odd_tables import EDGE_CASE_STRINGS, EDGE_CASE_TIMESTAMPS
from tests.plain_csv import read_records, parse_timestamp
from tests.support import assert_same_rows, ids, numbers


def test_copy_writes_one_lossless_stream_per_partition(spark, tmp_path):
    def open_stream(statement):
        stream = (tmp_path / uuid4().hex).open("wb")
        stream.write(f"{statement}\n".encode())
        return stream

    def connect():
        return nullcontext(
            SimpleNamespace(cursor=lambda: SimpleNamespace(copy=open_stream))
        )

    rows = [(ts, text) for text in EDGE_CASE_STRINGS for ts in EDGE_CASE_TIMESTAMPS]
    df = create_local_df(
        spark, rows, "at timestamp_ntz, `the name` string"
    ).repartition(3)
    assert copy_rows(df, '"a"."b"', connect) == len(rows)

    streams = [path.read_bytes().split(b"\n", 1) for path in tmp_path.iterdir()]
    statement = (
        b"""COPY "a"."b" ("at", "the name") FROM STDIN (FORMAT csv, ENCODING 'UTF8')"""
    )
    assert [first_line for first_line, _ in streams] == [statement] * 3
    sent_rows = [
        (parse_timestamp(ts), text)
        for _, body in streams
        for ts, text in read_records(body)
    ]
    assert_same_rows(sent_rows, rows)


def test_copy_load_is_not_published_on_row_count_mismatch(spark, sandbox, monkeypatch):
    def connect():
        cursor = SimpleNamespace(copy=lambda statement: BytesIO())
        return nullcontext(SimpleNamespace(cursor=lambda: cursor))

    table = sandbox.database_table("t", holding=numbers(spark, 1))
    monkeypatch.setitem(vars(table.database), "use_copy", True)
    monkeypatch.setattr(Database, "copy_connector", lambda database: connect)
    with pytest.raises(CheckFailedError, match="5 rows were sent .* but 0 arrived"):
        load(numbers(spark, 5), table)
    assert ids(table.read()) == [0]

    # The load falls back to inserts when a column cannot be serialized as text.
    load(spark.range(2).selectExpr("id", "x'00ff' AS tag"), table)
    assert ids(table.read()) == [0, 1]


def test_copy_connector_preserves_address_credentials_and_tls(monkeypatch):
    # Dummy credentials for testing only.
    url = "jdbc:postgresql://db.example:5432/plant?reWriteBatchedInserts=true&ssl=true"
    database = Database(url, "loader", "made-up", use_copy=True)
    fake_psycopg = SimpleNamespace(
        connect=lambda address, **options: (address, options)
    )
    monkeypatch.setitem(sys.modules, "psycopg", fake_psycopg)
    assert database.copy_connector()() == (
        "postgresql://db.example:5432/plant",
        {"sslmode": "verify-full", "user": "loader", "password": "made-up"},
    )


def test_copy_requires_postgres_and_psycopg(monkeypatch):
    monkeypatch.setitem(sys.modules, "psycopg", None)
    with pytest.raises(SetupError, match="psycopg"):
        Database.postgres("db.example", 5432, "plant", use_copy=True).copy_connector()
    with pytest.raises(SetupError, match="only PostgreSQL"):
        Database.embedded("anywhere", use_copy=True)
