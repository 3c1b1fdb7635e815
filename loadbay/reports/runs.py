"""Reports on load run history and progress events.

``runs`` has one row per attempt. ``events`` has the progress events for its units (a chunk, a
staged file or an entire direct load), which may be duplicated, late or missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.times import MICROS_PER_SECOND, micros_between
from loadbay.operators.graphs import trace_to_roots
from loadbay.operators.ordering import compute_exact_medians, write_sorted_copy
from loadbay.products import LOAD_SLA_SECONDS


def has_duration() -> Column:
    return F.col("ended_at") > F.col("started_at")


def total_cores() -> Column:
    return F.col("executor_cores").cast("bigint") * F.col("executor_instances")


def summarize_units(events: DataFrame) -> DataFrame:
    """Count the committed, rolled-back and open units and the committed rows for each run.

    A commit takes precedence over a rollback of the same unit, so out-of-order and duplicate
    events do not affect the result.
    """
    is_commit = F.col("unit_state") == "committed"
    units = events.groupBy("run_id", "unit_no").agg(
        F.bool_or(is_commit).alias("committed"),
        F.bool_or(F.col("unit_state") == "rolled_back").alias("rolled_back"),
        F.coalesce(F.max(F.when(is_commit, F.col("n_rows"))), F.lit(0)).alias("n_rows"),
    )
    committed = F.col("committed")
    rolled_back = F.col("rolled_back")
    return units.groupBy("run_id").agg(
        F.count_if(committed).alias("n_committed"),
        F.count_if(~committed & rolled_back).alias("n_rolled_back"),
        F.count_if(~committed & ~rolled_back).alias("n_open"),
        F.sum("n_rows").alias("rows_committed"),
    )


def audit_runs(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return one audit row per run; ``silent_loss`` flags a success that lost rows or files."""
    totals = summarize_units(events)
    missing_rows = F.col("source_rows") - F.col("rows_committed")
    has_loss = (F.col("n_rolled_back") > 0) | (F.coalesce(missing_rows, F.lit(0)) > 0)
    return (
        runs.join(totals, "run_id", "left")
        .fillna(0, totals.columns)
        .select(
            *totals.columns,
            missing_rows.alias("rows_short"),
            ((F.col("run_state") == "success") & has_loss).alias("silent_loss"),
        )
    )


def compare_routes(runs: DataFrame, sla_seconds: int = LOAD_SLA_SECONDS) -> DataFrame:
    """Summarize the throughput and duration of successful loads by route and core count."""
    is_measurable = (
        (F.col("run_state") == "success") & (F.col("source_rows") > 0) & has_duration()
    )
    durations = runs.filter(is_measurable).select(
        "route",
        total_cores().alias("total_cores"),
        "source_rows",
        micros_between(F.col("started_at"), F.col("ended_at")).alias("micros"),
    )
    group_keys = ["route", "total_cores"]
    total_rows, total_micros = (
        F.sum(F.col(name).cast("decimal(28,0)")).cast("double")
        for name in ("source_rows", "micros")
    )
    totals = durations.groupBy(*group_keys).agg(
        F.count("*").alias("n_runs"),
        (total_rows / (total_micros / MICROS_PER_SECOND)).alias("rows_per_second"),
        F.count_if(F.col("micros") > sla_seconds * MICROS_PER_SECOND).alias(
            "n_over_goal"
        ),
    )
    return totals.join(
        compute_exact_medians(durations, group_keys, "micros"), group_keys
    ).select(
        *group_keys,
        "n_runs",
        "rows_per_second",
        (F.col("median") / MICROS_PER_SECOND).alias("median_seconds"),
        "n_over_goal",
    )


def find_resume_points(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Find each unfinished chunked load's resume point and count the committed chunks beyond it.

    The first uncommitted chunk is either chunk 0 or follows a committed one. Enumerating those
    candidates reduces the search to two aggregations and avoids sorting each run's chunks.
    """
    unfinished = runs.filter(
        "route = 'chunked' AND run_state <> 'success' AND chunk_size > 0"
    )
    commits = events.filter(
        (F.col("unit_state") == "committed") & (F.col("unit_no") >= 0)
    )
    unit_no = F.col("unit_no").cast("bigint")
    progress = (
        commits.select(
            "run_id", F.posexplode(F.array(unit_no + 1, unit_no)).alias("done", "chunk")
        )
        .union(unfinished.select("run_id", F.lit(0), F.lit(0)))
        .groupBy("run_id", "chunk")
        .agg(F.max("done").alias("done"))
        .groupBy("run_id")
        .agg(
            F.min(F.when(F.col("done") == 0, F.col("chunk"))).alias("next_chunk"),
            F.sum("done").alias("n_done"),
        )
    )
    offset = F.col("next_chunk") * F.col("chunk_size")
    remaining_rows = F.col("source_rows") - offset
    return unfinished.join(progress, "run_id").select(
        "run_id",
        "next_chunk",
        offset.alias("resume_offset"),
        F.when(remaining_rows < 0, 0).otherwise(remaining_rows).alias("rows_left"),
        (F.col("n_done") - F.col("next_chunk")).alias("n_done_beyond"),
    )


def count_overlaps(runs: DataFrame) -> DataFrame:
    """Count each run's concurrent runs on the same target, in total and in overwrite mode.

    Runs without overlaps are omitted. To avoid a self-join, the count is the runs that start before
    this one ends, minus those that end by the time it starts, minus itself; both are running counts
    over the sorted start and end times. Earlier targets contribute as many starts as ends, so one
    global sort is enough, and a skewed target is spread across many tasks.
    """
    endpoints = F.posexplode(F.array("ended_at", "started_at")).alias("starts", "at")
    is_start = F.col("starts")
    is_overwrite = (F.col("save_mode") == "overwrite").cast("int")
    timeline = runs.filter(has_duration()).select(
        "run_id", "target_name", is_overwrite.alias("overwrites"), endpoints
    )
    counters = {
        "ends": 1 - is_start,
        "overwrite_starts": F.col("overwrites") * is_start,
        "overwrite_ends": F.col("overwrites") * (1 - is_start),
    }
    sorted_timeline = write_sorted_copy(
        timeline.withColumns(counters), ["target_name", "at", "starts", "run_id"]
    )

    def count_concurrent(start_col: str, end_col: str) -> Column:
        starts_before_end = F.when(is_start == 0, F.col(f"{start_col}_so_far"))
        return F.sum(
            starts_before_end.otherwise(-F.col(f"{end_col}_so_far") - F.col(start_col))
        )

    return (
        sorted_timeline.running_totals(["starts", *counters])
        .groupBy("run_id", "target_name")
        .agg(
            count_concurrent("starts", "ends").alias("n_overlaps"),
            count_concurrent("overwrite_starts", "overwrite_ends").alias(
                "n_overwriting"
            ),
        )
        .filter(F.col("n_overlaps") > 0)
    )


def trace_retries(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each run's root run, attempt number and the row count appended by earlier attempts."""
    appended_rows = F.when(F.col("save_mode") == "append", F.col("rows_committed"))
    nodes = runs.join(summarize_units(events), "run_id", "left").select(
        F.col("run_id").alias("node"),
        F.col("retry_of").alias("parent"),
        F.coalesce(appended_rows, F.lit(0)).alias("weight"),
    )
    return trace_to_roots(nodes).select(
        F.col("node").alias("run_id"),
        F.col("root").alias("root_run_id"),
        (F.col("n_ancestors") + 1).alias("attempt_no"),
        F.col("weight_above").alias("rows_appended_before"),
    )
