"""Tests for micro-batch replay after a stream restart and for late-arriving data."""

import os
from datetime import datetime
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType
from loadbay.streaming import monitors
from loadbay.streaming.runner import Runner, read_parquet_stream
from tests.support import assert_same_rows, product, make_table_df

EARLY = datetime(2025, 3, 1, 9)
LATE = datetime(2025, 3, 30, 2, 30)
FAR_OFF = datetime(2036, 1, 1)


class LandingDirectory:
    """A streaming source directory for Parquet files with the schema of a given plant table."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder / table
        self.table = table
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.folder), make_table_df(spark, table, []).schema
        )

    def land(self, *rows):
        path = self.folder / f"{next(self.numbers)}.parquet"
        pq.write_table(make_table_df(self.spark, self.table, rows).toArrow(), path)
        return path


@pytest.fixture
def runner(tmp_path):
    return Runner(str(tmp_path / "checkpoint"))


def expect_planned_stop():
    return pytest.raises(StreamingQueryException, match="PlannedStop")


def test_late_start_event_does_not_reopen_committed_unit(
    spark, sandbox, tmp_path, runner
):
    landing = LandingDirectory(spark, tmp_path, "load_events")
    table = sandbox.table("t")

    def make_event(event_id, unit_no, event_time, state):
        return event_id, 7, event_time, unit_no, state, None, None

    duplicate_event = make_event(1, 1, EARLY, "started")
    landing.land(duplicate_event, duplicate_event, make_event(2, 0, LATE, "committed"))
    monitors.track_open_units(landing.stream, table, runner)
    landing.land(
        duplicate_event,
        make_event(3, 0, EARLY, "started"),
        make_event(4, 1, LATE, "started"),
    )
    monitors.track_open_units(landing.stream, table, runner)
    assert_same_rows(monitors.open_units(table), [(7, 1, LATE, 2)])


def test_hourly_counts_are_idempotent_after_lost_checkpoint_commit(
    spark, sandbox, tmp_path, runner
):
    landing = LandingDirectory(spark, tmp_path, "product_feed")
    source_files_df = make_table_df(
        spark, "source_files", [(2, "late.parquet", 1, LATE)]
    )
    table = sandbox.table("t", day_column="create_date")
    landing.land((1, 0, *product("S-1", EARLY)), (1, 1, *product("S-1", FAR_OFF)))
    monitors.track_hourly_volume(landing.stream, source_files_df, table, runner)
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    landing.land((2, 0, *product("S-1", EARLY)))
    monitors.track_hourly_volume(landing.stream, source_files_df, table, runner)
    actual_df = table.read().select("hour_start", "n_rows", "n_late")
    assert_same_rows(actual_df, [(EARLY, 2, 1), (FAR_OFF, 1, 0)])


def test_manifest_entry_can_arrive_before_source_file_record(
    spark, sandbox, tmp_path, runner
):
    source_files, manifest = (
        LandingDirectory(spark, tmp_path, name)
        for name in ("source_files", "load_manifest")
    )
    table = sandbox.table("t", day_column="landing_date")
    source_files.land((1, "waits", 5, EARLY))
    manifest.land(("a.b", "ahead", 5, LATE, LATE.replace(hour=3)))
    monitors.track_load_latency(
        source_files.stream, manifest.stream, "a.b", table, runner
    )
    assert_same_rows(monitors.load_latency_report(table), [(1, None, None, True)])
    source_files.land((2, "ahead", 5, LATE))
    manifest.land(("a.b", "waits", 5, EARLY, EARLY))
    monitors.track_load_latency(
        source_files.stream, manifest.stream, "a.b", table, runner
    )
    actual_df = monitors.load_latency_report(table).drop("first_loaded_at")
    assert_same_rows(actual_df, [(1, 0, False), (2, 3600, False)])


def test_micro_batch_writes_only_changed_sensors(
    spark, sandbox, tmp_path, runner, monkeypatch
):
    monkeypatch.setattr(monitors, "BATCHES_PER_COMPACTION", 2)
    landing = LandingDirectory(spark, tmp_path, "product_feed")
    table = sandbox.table("t")
    for file_id, sensors in enumerate(["abcde", "a", "b"]):
        landing.land(*((file_id, 0, *product(sensor, EARLY)) for sensor in sensors))
        monitors.track_latest_per_sensor(landing.stream, table, runner)
    writes_df = (
        table.journal()
        .filter("n_rows > 0")
        .orderBy("recorded_at")
        .select("action", "n_rows")
    )
    assert writes_df.collect() == [
        ("append", 5),
        ("append", 1),
        ("replace", 5),
        ("append", 1),
    ]
    counts_df = monitors.read_latest_per_sensor(table).select("sensor_serial", "n_rows")
    assert dict(counts_df.collect()) == {"a": 2, "b": 2, "c": 1, "d": 1, "e": 1}
