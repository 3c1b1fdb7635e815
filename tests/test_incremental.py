"""Tests for landing folder scans and idempotent incremental loads."""

import os
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from loadbay import PRODUCT_LAYOUT
from loadbay.errors import SchemaMismatchError
from loadbay.jobs.incremental import (
    daily_run_report,
    fetch_deliveries,
    load_unrecorded_deliveries,
    load_with_file_audit,
    run_daily_loads,
)
from loadbay.jobs.upkeep import take_back_load
from loadbay.sources.landing import list_landing_folder, scan_landing_folder
from loadbay.storage import ScratchSpace
from tests.support import assert_same_rows, make_feed_df, ids, product, make_table_df

ID_SCHEMA = StructType().add("id", "long")
ROW = product("S-1", None)
TIMESTAMPED_FILE_NAME = "2025-03-30 02-30-00.parquet"


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing 100%"
    file_names = [
        TIMESTAMPED_FILE_NAME,
        "a+b \u00e9.parquet",
        "parts.parquet/part-0.parquet",
        "parts.parquet/part-1.parquet",
        "parts.parquet/deeper/part-2.parquet",
        "day=1/part-0.parquet",
        "capitals.PARQUET",
        "_hidden.parquet",
    ]
    for index, name in enumerate(file_names):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({"id": [index]}), folder / name)
        os.utime(folder / name, (0, 3600 * index))
    return folder


def test_subfolders_do_not_affect_schema_or_rows(spark, landing):
    (landing / "2024").mkdir()
    pq.write_table(pa.table({"x": ["old"]}), landing / "2024" / "old.parquet")
    assert_same_rows(
        scan_landing_folder(spark, str(landing)),
        [
            (TIMESTAMPED_FILE_NAME, datetime(2025, 3, 30, 2, 30), 0),
            ("a+b \u00e9.parquet", None, 1),
        ],
    )
    file_size = (landing / TIMESTAMPED_FILE_NAME).stat().st_size
    assert_same_rows(
        list_landing_folder(spark, f"{landing}/").drop("uri"),
        [
            (TIMESTAMPED_FILE_NAME, file_size, datetime(1970, 1, 1)),
            ("a+b \u00e9.parquet", file_size, datetime(1970, 1, 1, 1)),
        ],
    )


def test_scan_landing_folder_accepts_glob_pattern(spark, landing):
    assert ids(scan_landing_folder(spark, f"{landing.parent}/land*")) == [0, 1]


@pytest.fixture
def landed(spark):
    """Return feed rows and their delivery metadata.

    The same row appears in two listed files and one unlisted file. One delivery is empty.
    """
    deliveries = [
        (1, "a.parquet", 10, datetime(2025, 3, 1, 0, 59, 59, 999999)),
        (2, "a.parquet", 10, datetime(2025, 3, 2, 1)),
        (3, "empty.parquet", 0, datetime(2025, 3, 2, 9)),
    ]
    feed_df = make_feed_df(spark, {1: [ROW], 2: [ROW, ROW], 99: [ROW]})
    return feed_df, make_table_df(spark, "source_files", deliveries)


def test_loaded_file_is_not_reread(spark, sandbox, landing):
    def run_load():
        deliveries_df = list_landing_folder(spark, str(landing))
        load_unrecorded_deliveries(None, deliveries_df, target, manifest, ID_SCHEMA)

    target = sandbox.table("t")
    manifest = sandbox.table("manifest")
    run_load()
    # Simulate corruption while preserving the file's size and modification time.
    loaded_path = landing / "a+b \u00e9.parquet"
    loaded_path.write_bytes(bytes(loaded_path.stat().st_size))
    os.utime(loaded_path, (0, 3600))
    pq.write_table(pa.table({"id": [9]}), landing / "it's ${spark.master}.parquet")
    run_load()
    assert ids(target.read()) == [0, 1, 9]
    pq.write_table(pa.table({"other": [10]}), landing / "10:00.parquet")
    with pytest.raises(SchemaMismatchError, match="10:00.parquet .*missing: id"):
        run_load()
    assert (target.count(), manifest.count()) == (3, 3)


def test_pending_file_id_range_is_pushed_down(spark, landed, capsys):
    scratch = ScratchSpace(spark)
    feed_df, files_df = map(scratch.keep, landed)
    result_df, _ = fetch_deliveries(
        feed_df, files_df.filter("file_id > 1"), PRODUCT_LAYOUT, scratch
    )
    result_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(file_id,2), LessThanOrEqual(file_id,3)"
        in capsys.readouterr().out
    )


def test_deliveries_are_reloaded_after_rollback(sandbox, landed):
    target = sandbox.table("t")
    manifest = sandbox.table("manifest")
    first_load = load_unrecorded_deliveries(*landed, target, manifest, PRODUCT_LAYOUT)
    assert take_back_load(target, first_load.load_id) == 3
    assert (
        load_unrecorded_deliveries(
            *landed, target, manifest, PRODUCT_LAYOUT
        ).rows_written
        == 3
    )
    assert (target.count(), manifest.count()) == (3, 3)
