"""Streaming plans over replayed tables. Each query is restarted between replay batches (waves)."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadbay.plans.sandbox import Sandbox
from loadbay.plans.tables import PRODUCT_COLUMNS_SQL, read_table, read_tables
from loadbay.products import PRODUCT_LAYOUT, PRODUCT_TABLE
from loadbay.sources.replay import N_WAVES, Replay, restore_files, wave_of
from loadbay.streaming import ingest, monitors
from loadbay.streaming.runner import Runner, read_parquet_stream


def _run_replays(
    sandbox: Sandbox, run_query: Callable[[Runner], None], *replays: Replay
) -> Runner:
    """Write each replay batch in turn, running the query from its checkpoint after each one."""
    runner = Runner(sandbox.path("checkpoint"))
    for _ in range(replays[0].n_waves):
        for replay in replays:
            replay.land_next_wave()
        run_query(runner)
    return runner


def _read_replay_stream(replay: Replay) -> DataFrame:
    return read_parquet_stream(replay.spark, replay.folder, replay.schema)


FEED_SQL = "SELECT * FROM product_feed"


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed files in two replay batches. A third run is a no-op."""
    sandbox = Sandbox(spark)
    target = sandbox.table("product_rows")
    replay = Replay(read_table(spark, data_dir, "product_feed"), "file_id", n_waves=2)
    stream_df = _read_replay_stream(replay)
    runner = _run_replays(
        sandbox, lambda runner: ingest.ingest_rows(stream_df, target, runner), replay
    )
    ingest.ingest_rows(stream_df, target, runner)
    return target.read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged CSV file atomically as it arrives, and log rejected files."""
    staged_df = read_table(spark, data_dir, "staged_files")
    sandbox = Sandbox(spark)
    target, rejects, file_log = map(
        sandbox.table, ["product_rows", "rejected_files", "csv_file_log"]
    )
    staging_dir = sandbox.path("staging")
    runner = Runner(sandbox.path("checkpoint"))
    for batch_no in range(N_WAVES):
        restore_files(staged_df.filter(wave_of("staged_id") == batch_no), staging_dir)
        ingest.ingest_csv_files(
            staging_dir, target, rejects, PRODUCT_LAYOUT, runner, file_log=file_log
        )
    return target.read()


DISTINCT_FEED_SQL = f"SELECT DISTINCT {PRODUCT_COLUMNS_SQL} FROM product_feed"


def stream_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate the feed, regardless of how late a duplicate arrives."""
    sandbox = Sandbox(spark)
    target = sandbox.table("product_master")
    replay = Replay(read_table(spark, data_dir, "product_feed"), "file_id")
    stream_df = read_parquet_stream(spark, replay.folder, PRODUCT_LAYOUT)
    _run_replays(
        sandbox,
        lambda runner: ingest.ingest_unseen_rows(stream_df, target, runner),
        replay,
    )
    return target.read()


LATEST_PER_SENSOR_SQL = """
SELECT sensor_serial, count(*) OVER (PARTITION BY sensor_serial) AS n_rows, create_at,
       department_name, product_name, product_expire
FROM product_feed WHERE sensor_serial IS NOT NULL AND create_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_serial
                           ORDER BY create_at DESC, file_id DESC, row_no DESC) = 1
"""


def stream_latest_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest registration and row count per sensor as deliveries arrive."""
    sandbox = Sandbox(spark)
    target = sandbox.table("sensor_freshness")
    replay = Replay(read_table(spark, data_dir, "product_feed"), "file_id")
    stream_df = _read_replay_stream(replay)
    _run_replays(
        sandbox,
        lambda runner: monitors.track_latest_per_sensor(stream_df, target, runner),
        replay,
    )
    return monitors.read_latest_per_sensor(target)


HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', create_at) AS hour_start, department_name, count(*) AS n_rows,
       count(*) FILTER (modified_at > create_at + INTERVAL 24 HOUR) AS n_late
FROM product_feed LEFT JOIN source_files USING (file_id) WHERE create_at IS NOT NULL GROUP BY ALL
"""


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track row counts per hour and department, updating them for late-arriving data."""
    feed_df, deliveries_df = read_tables(
        spark, data_dir, "product_feed", "source_files"
    )
    sandbox = Sandbox(spark)
    replay = Replay(feed_df, "file_id")
    target = sandbox.table("hourly_volume", day_column="create_date")

    def run_query(runner: Runner) -> None:
        monitors.track_hourly_volume(
            _read_replay_stream(replay), deliveries_df, target, runner
        )

    _run_replays(sandbox, run_query, replay)
    return target.read().drop("create_date")


OPEN_UNITS_SQL = """
SELECT run_id, unit_no, max(logged_at) AS open_since,
       count(DISTINCT event_id) FILTER (unit_state = 'started') AS n_starts
FROM load_events GROUP BY run_id, unit_no
HAVING last(unit_state ORDER BY logged_at, event_id) = 'started'
"""


def stream_open_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume load events to track the chunks and files that are still in progress."""
    sandbox = Sandbox(spark)
    target = sandbox.table("open_units")
    replay = Replay(read_table(spark, data_dir, "load_events"), "event_id")
    events_df = _read_replay_stream(replay)
    _run_replays(
        sandbox,
        lambda runner: monitors.track_open_units(events_df, target, runner),
        replay,
    )
    return monitors.open_units(target)


LOAD_LATENCY_SQL = f"""
SELECT file_id, min(loaded_at) AS first_loaded_at,
       (epoch_us(min(loaded_at)) - epoch_us(f.modified_at)) // 1000000 AS wait_seconds,
       min(loaded_at) IS NULL AS overdue
FROM source_files f
LEFT JOIN load_manifest m
       ON target_name = '{PRODUCT_TABLE}' AND m.file_path = f.file_path
      AND m.size_bytes = f.size_bytes AND m.modified_at = f.modified_at
      AND loaded_at BETWEEN f.modified_at AND f.modified_at + INTERVAL 48 HOUR
GROUP BY file_id, f.modified_at
"""


def stream_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the delivery and manifest streams to measure load latency and flag overdue files."""
    deliveries_df, manifest_df = read_tables(
        spark, data_dir, "source_files", "load_manifest"
    )
    sandbox = Sandbox(spark)
    target = sandbox.table("load_latency", day_column="landing_date")
    replays = Replay(deliveries_df, "file_id"), Replay(manifest_df, "loaded_at")

    def run_query(runner: Runner) -> None:
        monitors.track_load_latency(
            *map(_read_replay_stream, replays), PRODUCT_TABLE, target, runner
        )

    _run_replays(sandbox, run_query, *replays)
    return monitors.load_latency_report(target)
