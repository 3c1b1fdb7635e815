"""Tests for Parquet files with schema drift. The corrupt files are synthetic."""

from contextlib import suppress
from datetime import UTC, date, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from loadbay.errors import SchemaMismatchError
from loadbay.jobs.landing_loads import load_landing_folder
from loadbay.plans import landing, shaping
from loadbay.plans.tables import PRODUCT_COLUMNS_SQL
from loadbay.products import PRODUCT_COLUMNS, TEXT_COLUMNS
from loadbay.sources.landing import audit_landing_folder
from tests.support import assert_same_rows, to_multiset, ids, numbers, read_rows

SCHEMA = StructType().add("name", "string").add("at", "timestamp_ntz")
TIME = datetime(2025, 3, 30, 2, 30, 0, 123000)


@pytest.fixture
def folder(tmp_path):
    def write_file(path, overrides, **options):
        columns = {"name": ["x"], "at": [TIME]} | overrides
        table = pa.table(
            {name: values for name, values in columns.items() if values is not None}
        )
        (tmp_path / path).parent.mkdir(exist_ok=True)
        pq.write_table(table, tmp_path / path, **options)
        return tmp_path / path

    write_file("10:00 [b] 5%.parquet", {"at": pa.array([TIME], pa.timestamp("ms"))})
    write_file("nanos.parquet", {"at": pa.array([-1], pa.timestamp("ns"))})
    write_file("wider.parquet", {"b": [[1]], "Z": [{"name": 1}]})
    tz_aware_times = pa.array([TIME.replace(tzinfo=UTC)], pa.timestamp("us", "+09:00"))
    write_file("zoned.parquet", {"at": tz_aware_times})
    write_file("int96.parquet", {}, use_deprecated_int96_timestamps=True)
    write_file("dated.parquet", {"at": [date(2025, 3, 30)]})
    write_file("bytes.parquet", {"name": [b"x"]})
    write_file("upper.parquet", {"name": None, "NAME": ["x"], "at": ["noon"]})
    for ignored_path in (
        "_a.parquet",
        ".b.parquet",
        "c.PARQUET",
        "backup.parquet/d.parquet",
    ):
        write_file(ignored_path, {})
    (tmp_path / "empty.parquet").touch()
    corrupt_path = write_file(
        "blanked.parquet", {"name": ["x", "y"], "at": [TIME] * 2}, row_group_size=1
    )
    with corrupt_path.open("r+b") as file:
        file.seek(
            pq.read_metadata(corrupt_path).row_group(1).column(0).dictionary_page_offset
        )
        file.write(bytes(30))
    return tmp_path


def test_audit_validates_each_footer_independently(spark, folder):
    ignored_paths = [
        "_a.parquet",
        ".b.parquet",
        "c.PARQUET",
        "backup.parquet/d.parquet",
    ]
    timestamp_mismatch_paths = ["zoned.parquet", "int96.parquet", "dated.parquet"]
    assert_same_rows(
        audit_landing_folder(spark, str(folder), SCHEMA),
        [
            ("10:00 [b] 5%.parquet", "ok", 1, "", "", ""),
            ("nanos.parquet", "ok", 1, "", "", ""),
            ("blanked.parquet", "ok", 2, "", "", ""),
            ("wider.parquet", "extra", 1, "", "", "Z,b"),
            ("bytes.parquet", "wrong_type", 1, "", "name", ""),
            ("upper.parquet", "missing", 1, "name", "at", "NAME"),
            ("empty.parquet", "unreadable", None, None, None, None),
            *(
                (path, "wrong_type", 1, "", "at", "")
                for path in timestamp_mismatch_paths
            ),
            *((path, "ignored", None, None, None, None) for path in ignored_paths),
        ],
    )


def test_valid_files_are_loaded_once_and_all_files_are_logged(new_target, folder):
    target = new_target("t")
    file_log = new_target("file_log")
    assert load_landing_folder(str(folder), target, file_log, SCHEMA).rows_written == 6
    assert load_landing_folder(str(folder), target, file_log, SCHEMA) is None
    same_time_paths = [
        "10:00 [b] 5%.parquet",
        "wider.parquet",
        "zoned.parquet",
        "int96.parquet",
    ]
    expected_times = dict.fromkeys(same_time_paths, TIME) | {
        "nanos.parquet": datetime(1969, 12, 31, 23, 59, 59, 999999),
        "dated.parquet": datetime(2025, 3, 30),
    }
    assert_same_rows(
        target.read(), [(path, "x", time) for path, time in expected_times.items()]
    )
    reasons = ["wrong_type: name", "missing: name", "unreadable", "damaged_rows"]
    assert_same_rows(
        file_log.read().select("outcome", "n_rows", "reason"),
        [("loaded", 1, None)] * 6
        + [("ignored", None, None)] * 4
        + [("rejected", None, reason) for reason in reasons],
    )


def utc_time_sql(column, stored_type):
    """Return SQL that converts a column to a microsecond UTC timestamp.

    Nanoseconds are truncated explicitly because DuckDB would otherwise round them.
    """
    micros = (
        f"epoch_ns({column}) // 1000"
        if stored_type == "TIMESTAMP_NS"
        else f"epoch_us({column})"
    )
    return f"make_timestamp({micros}) AS {column}"


def test_landing_file_audit_and_load_match_duckdb(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    expected_audit = []
    expected_rows = []
    connection = duckdb.connect()
    temp_file = tmp_path / "one.parquet"
    for path, content in read_rows(data_dir, "landing_files", "file_path, content"):
        if "/" in path or path[0] in "._" or not path.endswith(".parquet"):
            expected_audit.append((path, True, None))
            continue
        temp_file.write_bytes(content)
        try:
            relation = connection.read_parquet(str(temp_file))
        except duckdb.Error:
            expected_audit.append((path, False, None))
            continue
        types = dict(zip(relation.columns, map(str, relation.types)))
        expected_audit.append(
            (path, False, ",".join(sorted(set(PRODUCT_COLUMNS) - set(types))))
        )
        allowed = {
            n: "VARCHAR" if n in TEXT_COLUMNS else ("TIME", "DATE")
            for n in PRODUCT_COLUMNS
        }
        if all(
            types.get(name, "").startswith(prefixes)
            for name, prefixes in allowed.items()
        ):
            casts = (
                utc_time_sql(name, types[name])
                for name in allowed.keys() - TEXT_COLUMNS
            )
            converted = relation.select(PRODUCT_COLUMNS_SQL).select(
                f"* REPLACE ({', '.join(casts)})"
            )
            with suppress(duckdb.Error, OSError):
                expected_rows += [
                    (path, *row)
                    for row in to_multiset(converted.to_arrow_table()).elements()
                ]
    audit_df = landing.landing_footer_audit(spark, data_dir)
    result_df = audit_df.selectExpr(
        "file_path", "verdict = 'ignored'", "missing_columns"
    )
    assert_same_rows(result_df, expected_audit)
    assert_same_rows(landing.landing_folder_load(spark, data_dir), expected_rows)


@pytest.mark.parametrize(
    ("plan", "table"),
    [
        (shaping.conform_to_contract, "product_feed_text"),
    ],
)
def test_load_plans_reject_file_with_missing_column(
    spark, data_root, tmp_path, plan, table
):
    def read_first_row(name):
        return pq.read_table(f"{data_root}/sf0.001/{name}.parquet")[:1]

    pq.write_table(
        read_first_row("product_master"), tmp_path / "product_master.parquet"
    )
    (source_dir := tmp_path / f"{table}.parquet").mkdir()
    for name, rows in [
        ("b", read_first_row(table).drop("create_at")),
        ("a", read_first_row(table)),
    ]:
        pq.write_table(rows, source_dir / f"{name}.parquet")
        with pytest.raises(SchemaMismatchError, match="create_at"):
            plan(spark, str(tmp_path))
