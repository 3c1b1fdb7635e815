"""Streams that maintain small monitoring tables, independent of arrival order and batching."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.frames import force_evaluation, create_local_df
from loadbay.functions.times import hour_start, hours_interval, seconds_between
from loadbay.jobs.days import collect_distinct_days, overwrite_days
from loadbay.jobs.load import ensure_target, load
from loadbay.operators.distribute import deduplicate_within_batches
from loadbay.operators.joins import join_lookup
from loadbay.reports.deliveries import DELIVERY_KEY
from loadbay.storage import ScratchSpace
from loadbay.streaming.runner import Runner
from loadbay.targets import CatalogTable, Target

LATE_AFTER_HOURS = 24
OVERDUE_AFTER_HOURS = 48

# A changelog is compacted once it has this many batches and more change rows than snapshot rows.
BATCHES_PER_COMPACTION = 16

_SENSOR_KEY = ["sensor_serial"]
_UNIT_KEY = ["run_id", "unit_no"]


def track_latest_per_sensor(rows: DataFrame, table: Target, runner: Runner) -> None:
    """Track each sensor's row count and latest row, ordered by timestamp, file and row number.

    The table is a changelog; read it with ``read_latest_per_sensor``.
    """
    detail_columns = ["department_name", "product_name", "product_expire"]
    latest = F.max(F.struct("create_at", "file_id", "row_no", *detail_columns)).alias(
        "latest"
    )
    sensors_df = (
        rows.dropna(subset=["sensor_serial", "create_at"])
        .groupBy("sensor_serial")
        .agg(F.count("*").alias("n_rows"), latest)
        .select("sensor_serial", "n_rows", "latest.*")
        .drop("file_id", "row_no")
    )
    _write_changelog(sensors_df, _SENSOR_KEY, F.lit(True), table, runner)


def read_latest_per_sensor(table: Target) -> DataFrame:
    return _get_current_state(table.read(), _SENSOR_KEY)


def track_open_units(events_df: DataFrame, table: Target, runner: Runner) -> None:
    """Track the units (chunks and files) whose latest event has the state ``started``.

    Closed units stay in the streaming state, so a late-arriving older start cannot reopen them.
    The table is a changelog; read it with ``open_units``.
    """
    latest = F.max(F.struct("logged_at", "event_id", "unit_state"))
    open_since = F.when(latest["unit_state"] == "started", latest["logged_at"])
    states_df = events_df.select(
        "event_id", "run_id", "unit_no", "logged_at", "unit_state"
    )
    is_start = F.col("unit_state") == "started"
    # Only start events are counted, so only their ids need deduplication state.
    starts_df = deduplicate_within_batches(
        states_df.filter(is_start), "event_id"
    ).dropDuplicates(["event_id"])
    units_df = (
        starts_df.unionByName(states_df.filter(~is_start))
        .groupBy("run_id", "unit_no")
        .agg(open_since.alias("open_since"), F.count_if(is_start).alias("n_starts"))
    )
    _write_changelog(
        units_df, _UNIT_KEY, F.col("open_since").isNotNull(), table, runner
    )


def open_units(table: Target) -> DataFrame:
    return _get_current_state(table.read(), _UNIT_KEY)


def track_hourly_volume(
    rows: DataFrame, deliveries_df: DataFrame, table: CatalogTable, runner: Runner
) -> None:
    """Track ``n_rows`` and ``n_late`` per hour and department, partitioned by ``create_date``.

    A row is late if its file landed more than a day after the row was created. Late rows are
    still included in ``n_rows``.
    """
    keys = ["create_date", "hour_start", "department_name"]
    is_late = F.col("modified_at") > F.col("create_at") + hours_interval(
        LATE_AFTER_HOURS
    )

    def count_by_hour(batch_df: DataFrame) -> DataFrame:
        return (
            join_lookup(
                batch_df, deliveries_df.select("file_id", "modified_at"), ["file_id"]
            )
            .withColumn("hour_start", hour_start(F.col("create_at")))
            .withColumn("create_date", F.col("create_at").cast("date"))
            .groupBy(*keys)
            .agg(F.count("*").alias("n_rows"), F.count_if(is_late).alias("n_late"))
        )

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in ("n_rows", "n_late"))
        )

    valid_df = rows.select("file_id", "create_at", "department_name").dropna(
        subset=["create_at"]
    )
    _merge_into_daily_partitions(valid_df, count_by_hour, sum_counts, table, runner)


def track_load_latency(
    deliveries_df: DataFrame,
    manifest_df: DataFrame,
    target_name: str,
    table: CatalogTable,
    runner: Runner,
) -> None:
    """Match delivered files to manifest entries, in a table partitioned by ``landing_date``.

    The table holds every delivery with its ``first_loaded_at``, plus any entries not yet matched;
    read it with ``load_latency_report``. Entries are deduplicated to the earliest per key before
    the join, whereas a stream-stream join would emit every pair of duplicates from the two sides.
    """
    landed_at = F.col("modified_at")
    loaded_at = F.col("loaded_at")
    entries_df = manifest_df.filter(
        (F.col("target_name") == target_name)
        & F.col("size_bytes").isNotNull()
        & loaded_at.between(landed_at, landed_at + hours_interval(OVERDUE_AFTER_HOURS))
    )
    events_df = (
        deliveries_df.select(*DELIVERY_KEY, "file_id")
        .unionByName(
            entries_df.select(*DELIVERY_KEY, loaded_at.alias("first_loaded_at")), True
        )
        .withColumn("landing_date", landed_at.cast("date"))
    )

    def match_first_loads(df: DataFrame) -> DataFrame:
        keys = [*DELIVERY_KEY, "landing_date"]
        earliest_df = df.groupBy(*keys).agg(
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("file_id").alias("file_id"),
        )
        files_df = df.dropna(subset=["file_id"]).drop("first_loaded_at")
        unmatched_df = earliest_df.filter(F.col("file_id").isNull())
        return join_lookup(files_df, earliest_df.drop("file_id"), keys).unionByName(
            unmatched_df
        )

    _merge_into_daily_partitions(
        events_df, lambda df: df, match_first_loads, table, runner
    )


def load_latency_report(table: CatalogTable) -> DataFrame:
    """Return each delivery's latency to its first load, flagging it ``overdue`` if it has none."""
    first_loaded_at = F.col("first_loaded_at")
    latency = F.floor(seconds_between(F.col("modified_at"), first_loaded_at)).alias(
        "wait_seconds"
    )
    files_df = table.read().dropna(subset=["file_id"])
    return files_df.select(
        "file_id", first_loaded_at, latency, first_loaded_at.isNull().alias("overdue")
    )


def _write_changelog(
    agg_df: DataFrame,
    keys: Sequence[str],
    is_listed: Column,
    table: Target,
    runner: Runner,
) -> None:
    """Append only the changed rows of a streaming aggregation, tagged with a batch number.

    Compaction rewrites the current state as a snapshot in batch 0. It is deferred until change
    rows outnumber snapshot rows, so total write volume stays proportional to the changes.
    """

    def add_metadata(rows: DataFrame, batch_no: int) -> DataFrame:
        return rows.withColumns({"is_listed": is_listed, "batch_no": F.lit(batch_no)})

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        with table.writing(load_id) as writer:
            last_batch_no, n_changes, n_snapshot = (
                writer.read().selectExpr(*stats_exprs).first()
            )
            result = load(
                add_metadata(batch_df, last_batch_no + 1),
                writer,
                "append",
                load_id=load_id,
            )
            if result.outcome == "already_loaded":
                # The state store only advances if the batch is evaluated.
                force_evaluation(batch_df)
            elif (
                last_batch_no + 1 >= BATCHES_PER_COMPACTION
                and n_changes + result.rows_written > n_snapshot
            ):
                load(
                    add_metadata(_get_current_state(writer.read(), keys), 0),
                    writer,
                    "overwrite",
                )

    stats_exprs = (
        "zeroifnull(max(batch_no))",
        "count_if(batch_no > 0)",
        "count_if(batch_no = 0)",
    )
    ensure_target(table, add_metadata(agg_df, 0).schema)
    runner.run(agg_df, append_batch, "update")


def _get_current_state(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_df = changes_df.groupBy(*keys).agg(
        F.max_by(F.struct("*"), "batch_no").alias("latest")
    )
    return (
        latest_df.select("latest.*").filter("is_listed").drop("is_listed", "batch_no")
    )


def _merge_into_daily_partitions(
    rows: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    table: CatalogTable,
    runner: Runner,
) -> None:
    """Merge each prepared batch into the affected date partitions using ``combine``.

    The table itself serves as the stream's state.
    """
    if not table.exists():
        ensure_target(
            table, prepare(create_local_df(table.spark, [], rows.schema.toDDL())).schema
        )

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        if table.has_load(load_id):
            return
        with table.writing(load_id) as writer, ScratchSpace(table.spark) as scratch:
            new_df = scratch.keep(prepare(batch_df))
            existing_df = writer.read_days(
                collect_distinct_days(new_df, table.day_column)
            )
            overwrite_days(
                combine(existing_df.unionByName(new_df)), writer, load_id=load_id
            )

    runner.run(rows, merge_batch)
