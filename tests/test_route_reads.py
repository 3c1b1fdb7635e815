"""Tests that load routes collect source metrics during the copy and still detect data loss."""

import pytest

from loadbay import export_csv
from loadbay.targets.csv_files import read_export
from tests.support import ids, numbers

N_ROWS = 1000


def test_empty_or_skipped_export_reports_zero_rows(spark, sandbox):
    df = numbers(spark, 2)
    export_dir = sandbox.path("csv")
    assert export_csv(df.filter("id < 0"), export_dir, n_writers=3) == 0
    assert export_csv(df, export_dir) == 2
    for n_writers in (None, 3):
        assert (
            export_csv(
                numbers(spark, 9), export_dir, mode="ignore", n_writers=n_writers
            )
            == 0
        )
    assert ids(read_export(spark, export_dir, df.schema)) == [0, 1]
