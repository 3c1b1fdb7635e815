"""Tests for profiles and reports on small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.frames import create_local_df
from loadbay.functions.csv_text import BACKSLASH_QUOTES
from loadbay.jobs.csv_loads import load_csv_files
from loadbay.operators import profiles
from loadbay.operators.csv_checks import Header, audit_headers, lacks_header
from loadbay.operators.reconcile import diagnose_corruption, reconcile_counts
from loadbay.reports import deliveries, runs
from loadbay.sources.csv_records import CsvRecords
from tests.support import (
    assert_same_rows,
    make_feed_df,
    product,
    products,
    make_table_df,
)

NOON = datetime(2025, 3, 1, 12)
MICROSECOND_TIME = NOON + timedelta(microseconds=1500)
TRUNCATED_TIME = NOON + timedelta(milliseconds=1)
A, B, C = (product(sensor, NOON) for sensor in "abc")


def readings(spark, *rows):
    return create_local_df(spark, rows, "name string, at timestamp_ntz")


def test_column_profiles(spark):
    df = readings(
        spark, ("é", NOON), ("é", None), ("abc", MICROSECOND_TIME), (None, None)
    )
    assert_same_rows(
        profiles.profile_columns(df),
        [
            ("name", 4, 1, 2, 3, 7, None, None),
            ("at", 4, 2, 2, None, None, NOON, MICROSECOND_TIME),
        ],
    )


def test_csv_hazards(spark):
    values = ["", " a", "b\t", 'c,"', "\\N", "NULL", "d\r", "é", None]
    hazards_df = profiles.profile_csv_hazards(
        readings(spark, ("", MICROSECOND_TIME), *((v, TRUNCATED_TIME) for v in values))
    )
    expected_twice = ["empty", "padded", "null_like"]
    expected_once = [
        "comma",
        "quote",
        "backslash",
        "line_break",
        "non_ascii",
        "sub_millisecond",
    ]
    counts = dict(hazards_df.select("hazard", "n_rows").collect())
    assert counts == dict.fromkeys(expected_twice, 2) | dict.fromkeys(expected_once, 1)


def test_candidate_key_profiles(spark):
    rows = [(1, 1), (1, 1), (1, 2), (1, 3), (2, 1), (None, 4)]
    assert_same_rows(
        profiles.profile_keys(create_local_df(spark, rows, "a int, b int")),
        [("a", 1, 2, 1, 3), ("b", 0, 4, 1, 2), ("a,b", 1, 4, 0, 1)],
    )


def test_reconcile_counts_per_group(spark):
    source_df = readings(spark, ("a", NOON), ("a", NOON), ("b", NOON), (None, NOON))
    target_df = readings(spark, ("a", NOON), ("c", NOON), (None, None))
    assert_same_rows(
        reconcile_counts(source_df, target_df, ["name"]),
        [
            ("a", 2, 1, -1, "short"),
            ("b", 1, 0, -1, "short"),
            ("c", 0, 1, 1, "surplus"),
            (None, 1, 1, 0, "equal"),
        ],
    )


def test_diagnoses_each_corruption_type(spark):
    source = [
        ("a", None),
        ("b", NOON),
        ("c", MICROSECOND_TIME),
        (" d ", MICROSECOND_TIME),
        ("e ", MICROSECOND_TIME),
    ]
    expected = [
        ("a", None, 1, 1, "intact"),
        ("b", NOON, 2, 1, "duplicated"),
        ("c", TRUNCATED_TIME, 1, 0, "times_cut"),
        ("d", MICROSECOND_TIME, 1, 0, "trimmed"),
        ("e", TRUNCATED_TIME, 1, 0, "cut_and_trimmed"),
        ("f", NOON, 1, 0, "not_in_source"),
    ]
    target = [
        (name, ts) for name, ts, n_copies, *_ in expected for _ in range(n_copies)
    ]
    assert_same_rows(
        diagnose_corruption(readings(spark, *source), readings(spark, *target)),
        expected,
    )


def make_files_df(spark, files):
    return create_local_df(spark, files.items(), "file_path string, content binary")


def test_audit_headers_classifies_first_lines(spark):
    files = {
        "empty": b"",
        "expected": b'\xef\xbb\xbf"NAME",at\r\nx,\n',
        "reordered": b"at,name",
        "other_header": b"name;at\n",
        "no_header": b"x,,y\nname,at\n",
    }
    audit_df = audit_headers(make_files_df(spark, files), ["name", "at"])
    assert_same_rows(audit_df, list(zip(files, [0, 2, 2, 1, 3], files)))


def test_headerless_file_keeps_first_record(spark, sandbox):
    files = {
        "old.csv": b'"a \\"b\\" \\\\",2025-03-01 12:00:00\nc,\n',
        "new.csv": b"name,at\nd,\n",
    }
    headerless_df = make_files_df(spark, files).filter(
        lacks_header(F.col("content"), "name")
    )
    source = CsvRecords.from_contents(headerless_df, BACKSLASH_QUOTES)
    target = sandbox.table("t")
    schema = StructType.fromDDL("name string, at timestamp_ntz")
    load_csv_files(source, target, sandbox.table("rejects"), schema, header=Header.NONE)
    assert_same_rows(target.read(), [('a "b" \\', NOON), ("c", None)])


def make_load_attempts_df(spark, *rows):
    """Build a load_runs DataFrame.

    Each row is (run ID, retried run ID, save mode, row count, start minute, end minute, state).
    """

    def build_row(run_id, retry_of, mode, n_rows, start_minute, end_minute, state):
        times = (
            NOON + timedelta(minutes=minute) for minute in (0, start_minute, end_minute)
        )
        return (
            run_id,
            retry_of,
            "a.b",
            "chunked",
            mode,
            10,
            None,
            2,
            2,
            4,
            n_rows,
            *times,
            state,
        )

    return make_table_df(spark, "load_runs", [build_row(*row) for row in rows])


def make_load_events_df(spark, *rows):
    events = [(i, run_id, NOON, *rest, None) for i, (run_id, *rest) in enumerate(rows)]
    return make_table_df(spark, "load_events", events)


def test_run_reports_from_attempts_and_events(spark):
    runs_df = make_load_attempts_df(
        spark,
        (1, None, "append", 45, 0, 10, "failed"),
        (2, 1, "overwrite", 60, 5, 15, "success"),
        (3, 2, "append", 240, 10, 50, "success"),
    )
    commits = [(1, unit, "committed", 10) for unit in (0, 0, 1, 3)]
    other_events = [
        (1, 1, "rolled_back", None),
        (1, 2, "rolled_back", None),
        (1, 4, "started", None),
    ]
    events_df = make_load_events_df(
        spark,
        *commits,
        *other_events,
        (2, 0, "committed", 60),
        (3, 0, "committed", 200),
    )
    assert_same_rows(
        runs.audit_runs(runs_df, events_df),
        [
            (1, 3, 1, 1, 30, 15, False),
            (2, 1, 0, 0, 60, 0, False),
            (3, 1, 0, 0, 200, 40, True),
        ],
    )
    assert_same_rows(runs.find_resume_points(runs_df, events_df), [(1, 2, 20, 25, 1)])
    assert_same_rows(
        runs.trace_retries(runs_df, events_df),
        [(1, 1, 1, 0), (2, 1, 2, 30), (3, 1, 3, 30)],
    )
    assert_same_rows(runs.compare_routes(runs_df), [("chunked", 4, 2, 0.1, 1500.0, 1)])
    overlaps_df = runs.count_overlaps(runs_df).drop("target_name")
    assert_same_rows(overlaps_df, [(1, 1, 1), (2, 2, 0), (3, 1, 1)])


def make_deliveries_df(spark, *paths):
    """Build a source_files DataFrame where delivery n arrives n days after row creation."""
    rows = [
        (day, path, 9, NOON + timedelta(days=day)) for day, path in enumerate(paths)
    ]
    return make_table_df(spark, "source_files", rows)


def test_classifies_deliveries_against_manifest(spark):
    files_df = make_deliveries_df(
        spark, "a.parquet", "a.parquet", "a.parquet", "b.parquet", "old/c.parquet"
    )
    entries = [
        ("a.b", "a.parquet", 9, NOON, TRUNCATED_TIME),
        ("other.table", "b.parquet", 9, NOON, TRUNCATED_TIME),
    ]
    result_df = deliveries.classify_deliveries(
        files_df, make_table_df(spark, "load_manifest", entries), "a.b"
    )
    statuses = ["loaded", "superseded", "changed", "new", "ignored"]
    expected = zip(
        range(5), statuses, [TRUNCATED_TIME, TRUNCATED_TIME, TRUNCATED_TIME, None, None]
    )
    assert_same_rows(result_df.drop("file_path"), list(expected))


def test_delivery_completeness_lag_and_duplicate_reports(spark):
    files_df = make_deliveries_df(spark, "a", "a", "b", "c", "d")
    feed_df = make_feed_df(
        spark, {0: [A, A, B], 1: [A, C], 2: [B, A, A], 3: [product("z", NOON)]}
    )
    completeness_df = deliveries.measure_completeness(
        feed_df, files_df, products(spark, [A, B])
    )
    assert_same_rows(
        completeness_df.select("n_rows", "n_found", "verdict"),
        [
            *[(3, 3, "complete")] * 2,
            (2, 1, "partial"),
            (1, 0, "absent"),
            (0, 0, "empty"),
        ],
    )
    expected_lags = [
        (date(2025, 3, 1), *lag) for lag in [(1, 2, 0.5), (2, 1, 0.75), (4, 1, 1.0)]
    ]
    assert_same_rows(deliveries.compute_arrival_lags(feed_df, files_df), expected_lags)
    assert_same_rows(
        deliveries.find_duplicate_deliveries(feed_df, files_df), [(2, 0, 3, False)]
    )
    assert_same_rows(
        deliveries.compare_redeliveries(feed_df, files_df), [(1, 0, 1, 1, 2)]
    )
    expected_groups = [(0, 0, 3, 8), (1, 0, 3, 8), (2, 0, 3, 8), (3, 3, 1, 1)]
    assert_same_rows(deliveries.group_overlapping_files(feed_df), expected_groups)
