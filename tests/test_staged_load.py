"""Tests for CSV exports and staged loads."""

from itertools import product

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from loadbay import PRODUCT_LAYOUT, export_csv
from loadbay.errors import SchemaMismatchError, SetupError
from loadbay.frames import create_local_df
from loadbay.plans import csv_staging
from loadbay.plans.tables import PRODUCT_COLUMNS_SQL
from loadbay.storage import new_folder_path
from loadbay.targets.csv_files import exported_file_no, read_export
from tests.odd_tables import EDGE_CASE_STRINGS, EDGE_CASE_TIMESTAMPS
from tests.plain_csv import read_records, parse_timestamp
from tests.support import assert_same_rows, ids, numbers, products, read_rows

EDGE_CASE_PRODUCTS = [
    (text, None, time, text, time)
    for text in EDGE_CASE_STRINGS
    for time in EDGE_CASE_TIMESTAMPS[:3]
]

characters = st.sampled_from('a ,"\\#\r\n\t\0N\ufeff') | st.characters(codec="utf-8")
texts = st.none() | st.text(characters)
typed_rows = st.tuples(
    texts,
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.floats(),
    st.none() | st.floats(width=32),
    st.none() | st.decimals(-(10**8) + 1, 10**8 - 1, places=4),
    st.none() | st.booleans(),
    st.none() | st.dates(),
    st.none() | st.datetimes(),
    texts,
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    # Shrinking a failure would take hundreds of Spark jobs.
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(rows=st.lists(typed_rows, min_size=40))
def test_arbitrary_values_round_trip(spark, rows):
    df = create_local_df(
        spark,
        rows,
        "a string, b bigint, c double, d float, e decimal(12,4), f boolean, g date, "
        "h timestamp_ntz, i string",
    )
    export_dir = new_folder_path(spark, "export")
    export_csv(df, export_dir, n_writers=1)
    assert_same_rows(read_export(spark, export_dir, df.schema), rows)


def test_special_character_combinations_round_trip(spark, sandbox):
    strings = [
        "".join(chars) for n in range(6) for chars in product('a ,"\\\r\n\0', repeat=n)
    ]
    df = create_local_df(spark, zip(strings, strings), "first string, last string")
    export_csv(df, sandbox.path("out"))
    assert_same_rows(read_export(spark, sandbox.path("out"), df.schema), df)


def test_timestamps_round_trip_across_dst_overlap(spark, sandbox):
    half_hourly_expr = "timestamp_micros(1761436800000001 + id * 1800000000) AS at"
    timestamps_df = spark.range(4).selectExpr("id", half_hourly_expr)
    export_csv(timestamps_df, sandbox.path("out"))
    assert_same_rows(
        read_export(spark, sandbox.path("out"), timestamps_df.schema), timestamps_df
    )


def test_independent_parser_reads_same_rows_from_row_limited_files(spark, tmp_path):
    (tmp_path / "earlier.csv").write_text("left from an earlier export")
    export_csv(
        products(spark, EDGE_CASE_PRODUCTS),
        str(tmp_path),
        max_records_per_file=10,
        n_writers=3,
    )
    files = [read_records(path.read_bytes()) for path in tmp_path.glob("*.csv")]
    assert all(
        header == PRODUCT_LAYOUT.names and len(records) <= 10
        for header, *records in files
    )
    parsed_rows = [
        (a, b, parse_timestamp(c), d, parse_timestamp(e))
        for file in files
        for a, b, c, d, e in file[1:]
    ]
    assert_same_rows(parsed_rows, EDGE_CASE_PRODUCTS)

    rows_per_file_df = (
        read_export(spark, str(tmp_path), PRODUCT_LAYOUT)
        .groupBy(exported_file_no())
        .count()
    )
    assert sorted(n for _, n in rows_per_file_df.collect()) == sorted(
        len(file) - 1 for file in files
    )


def test_export_does_not_overwrite_unrelated_files(spark, sandbox):
    numbers(spark, 2).write.parquet(sandbox.path("data/source"))
    source_df = spark.read.parquet(sandbox.path("data/source"))
    with pytest.raises(SetupError, match="not an earlier export"):
        export_csv(source_df, sandbox.path("data"))
    assert ids(source_df) == [0, 1]


def test_export_rejects_unsupported_schemas_with_descriptive_errors(spark, tmp_path):
    nested_df = spark.range(1).selectExpr(
        "id", "array(1) AS readings", "struct(1) AS device"
    )
    with pytest.raises(SchemaMismatchError, match="readings, device"):
        export_csv(nested_df, str(tmp_path / "out"))
    with pytest.raises(SchemaMismatchError, match="blank lines"):
        export_csv(
            create_local_df(spark, [(None,)], "only string"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_csv_staging_preserves_all_feed_rows(spark, odd_tables):
    staged_df = csv_staging.export_csv_staging(spark, odd_tables)
    assert staged_df.filter("file_no IS NULL").isEmpty()
    assert_same_rows(
        staged_df.drop("file_no"),
        read_rows(odd_tables, "product_feed", PRODUCT_COLUMNS_SQL),
    )
