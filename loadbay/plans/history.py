"""Reports and predictions based on load history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.models import run_outlook, volume
from loadbay.plans.tables import read_table, read_tables
from loadbay.reports import runs as reports

# Models are trained on the first 23 days of the month and evaluated on the following week.
FIRST_DAY = date(2025, 3, 1)
FIRST_HOLDOUT_DAY = date(2025, 3, 24)
LAST_DAY = date(2025, 3, 30)

_UNITS_SQL = """
SELECT run_id, unit_no,
       CASE WHEN bool_or(unit_state = 'committed') THEN 'committed'
            WHEN bool_or(unit_state = 'rolled_back') THEN 'rolled_back' ELSE 'open' END AS state,
       coalesce(max(n_rows) FILTER (unit_state = 'committed'), 0) AS n_rows
FROM load_events GROUP BY run_id, unit_no
"""

RUN_AUDIT_SQL = f"""
SELECT run_id, count(*) FILTER (state = 'committed') AS n_committed,
       count(*) FILTER (state = 'rolled_back') AS n_rolled_back,
       count(*) FILTER (state = 'open') AS n_open,
       coalesce(sum(n_rows), 0)::BIGINT AS rows_committed,
       source_rows - rows_committed AS rows_short,
       run_state = 'success' AND (n_rolled_back > 0 OR coalesce(rows_short, 0) > 0) AS silent_loss
FROM load_runs LEFT JOIN ({_UNITS_SQL}) USING (run_id) GROUP BY run_id, source_rows, run_state
"""


def run_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate load events per run and flag runs that reported success but lost rows."""
    return reports.audit_runs(*read_tables(spark, data_dir, "load_runs", "load_events"))


ROUTE_THROUGHPUT_SQL = """
SELECT route, executor_cores::BIGINT * executor_instances AS total_cores, count(*) AS n_runs,
       sum(source_rows)::DOUBLE / (sum(micros)::DOUBLE / 1e6) AS rows_per_second,
       median(micros) / 1e6 AS median_seconds, count(*) FILTER (micros > 1800e6) AS n_over_goal
FROM (SELECT *, epoch_us(ended_at) - epoch_us(started_at) AS micros FROM load_runs)
WHERE run_state = 'success' AND source_rows > 0 AND micros > 0 GROUP BY ALL
"""


def route_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the throughput of the three load routes at each level of parallelism."""
    return reports.compare_routes(read_table(spark, data_dir, "load_runs"))


RESUME_POINTS_SQL = """
WITH done AS (
    SELECT run_id, unit_no, row_number() OVER (PARTITION BY run_id ORDER BY unit_no) - 1 AS place
    FROM load_events WHERE unit_state = 'committed' AND unit_no >= 0 GROUP BY run_id, unit_no
)
SELECT run_id, count(*) FILTER (unit_no = place) AS next_chunk,
       next_chunk * chunk_size AS resume_offset,
       if(source_rows < resume_offset, 0, source_rows - resume_offset) AS rows_left,
       count(*) FILTER (unit_no > place) AS n_done_beyond
FROM load_runs LEFT JOIN done USING (run_id)
WHERE route = 'chunked' AND run_state <> 'success' AND chunk_size > 0
GROUP BY run_id, chunk_size, source_rows
"""


def chunk_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resume offset of each incomplete chunked load from its load events."""
    return reports.find_resume_points(
        *read_tables(spark, data_dir, "load_runs", "load_events")
    )


RUN_OVERLAPS_SQL = """
WITH timed AS (SELECT * FROM load_runs WHERE ended_at > started_at)
SELECT a.run_id, a.target_name, count(*) AS n_overlaps,
       count(*) FILTER (b.save_mode = 'overwrite') AS n_overwriting
FROM timed a JOIN timed b ON a.target_name = b.target_name AND a.run_id <> b.run_id
                         AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY ALL
"""


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs against the same target."""
    return reports.count_overlaps(read_table(spark, data_dir, "load_runs"))


RETRY_CHAINS_SQL = f"""
WITH RECURSIVE runs AS (
    SELECT run_id, retry_of, coalesce(sum(n_rows) FILTER (save_mode = 'append'), 0) AS appended
    FROM load_runs LEFT JOIN ({_UNITS_SQL}) USING (run_id) GROUP BY run_id, retry_of
), walks(run_id, parent, path, total) AS (
    SELECT run_id, retry_of, [run_id], 0::HUGEINT FROM runs
    UNION ALL
    SELECT walks.run_id, retry_of, list_append(path, parent), total + appended
    FROM walks JOIN runs ON runs.run_id = parent WHERE NOT list_contains(path, parent)
), ended AS (SELECT walks.* FROM walks ANTI JOIN runs ON runs.run_id = parent)
SELECT run_id, path[-1] AS root_run_id, len(path) AS attempt_no,
       total::BIGINT AS rows_appended_before
FROM runs LEFT JOIN ended USING (run_id)
"""


def retry_chain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run to the root of its retry chain and sum the rows earlier attempts appended."""
    return reports.trace_retries(
        *read_tables(spark, data_dir, "load_runs", "load_events")
    )


def _split_train_holdout(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_holdout = F.col("scheduled_at").cast("date") >= F.lit(FIRST_HOLDOUT_DAY)
    return runs.filter(~is_holdout), runs.filter(is_holdout)


def predict_load_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout-week load durations from their settings, training on earlier runs."""
    timed_runs = run_outlook.timed_runs(read_table(spark, data_dir, "load_runs"))
    train_df, holdout_df = _split_train_holdout(timed_runs)
    prediction = run_outlook.DurationModel.fit(train_df).seconds()
    return holdout_df.select(
        "run_id", "actual_seconds", prediction.alias("predicted_seconds")
    )


def predict_load_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the failure risk of first attempts in the holdout week, training on earlier ones."""
    attempts = run_outlook.finished_first_attempts(
        read_table(spark, data_dir, "load_runs")
    )
    train_df, holdout_df = _split_train_holdout(attempts)
    risk = run_outlook.FailureModel.fit(train_df).risk()
    return holdout_df.select("run_id", "did_fail", risk.alias("risk"))


def forecast_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout week's hourly volume from earlier days and return it with actuals."""
    feed = read_table(spark, data_dir, "product_feed")
    return volume.forecast_volume(feed, FIRST_DAY, FIRST_HOLDOUT_DAY, LAST_DAY)


def recommend_load_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend per-target settings that finish within 30 minutes using the fewest cores."""
    return run_outlook.recommend_settings(read_table(spark, data_dir, "load_runs"))
