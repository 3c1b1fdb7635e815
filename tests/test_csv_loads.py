"""Tests for loading folders of CSV files. The malformed files are synthetic."""

import pytest
from pyspark.sql.types import StructType

from loadbay import load_csv_folder
from loadbay.errors import BadFilesError
from loadbay.jobs.csv_loads import (
    load_csv_files,
    salvage_csv_records,
)
from loadbay.sources.csv_records import CsvRecords
from tests.support import get_journal_actions, assert_same_rows, ids, numbers

SCHEMA = StructType().add("id", "long").add("label", "string")


@pytest.fixture
def folder(tmp_path):
    staging_dir = tmp_path / "staging area"
    (staging_dir / "day=1").mkdir(parents=True)
    files = {
        "a+b 100%.csv": "id,label\n1,x\n2,y\n",
        "b.csv": "id,label\n3,z",
        "short.csv": "id,label\n4,x\n5\n",
        "cut.csv": 'id,label\n6,x\n7,"y',
        "header only.csv": "id,label\n",
        "other.txt": "id,label\n8,x\n",
        "other.CSV": "id,label\n8,x\n",
        "day=1/inside.csv": "id,label\n9,x\n",
    }
    for name, text in files.items():
        (staging_dir / name).write_text(text)
    return staging_dir


def test_malformed_files_are_rejected_and_reported(new_target, folder):
    target = new_target("t")
    rejects = new_target("rejects")
    for _ in range(2):
        result = load_csv_folder(str(folder), target, rejects, SCHEMA, load_id="monday")
    assert (result.n_files, result.n_bad_files, result.outcome) == (
        5,
        2,
        "already_loaded",
    )
    assert ids(target.read()) == [1, 2, 3]
    assert_same_rows(
        rejects.read().drop("load_id"),
        [
            ("short.csv", "field_count", 2, 1, 2),
            ("cut.csv", "quoting", None, None, None),
        ],
    )


def test_strict_load_is_atomic(spark, sandbox, folder):
    target = sandbox.table("t", holding=numbers(spark, 1))
    with pytest.raises(BadFilesError, match="2 of 5"):
        load_csv_folder(
            str(folder), target, sandbox.table("rejects"), SCHEMA, strict=True
        )
    assert ids(target.read()) == [0]
    assert get_journal_actions(target)[-1] == "failed"
    assert (folder / "cut.csv").exists()


def test_missing_or_empty_folder_loads_no_rows(sandbox, tmp_path):
    target = sandbox.table("t")
    rejects = sandbox.table("rejects")
    result = load_csv_folder(str(tmp_path / "absent"), target, rejects, SCHEMA)
    assert result.outcome == get_journal_actions(target)[-1] == "missing_folder"
    assert load_csv_folder(str(tmp_path), target, rejects, SCHEMA).n_files == 0
    assert target.count() == 0


def test_salvage_loads_valid_records_and_quarantines_invalid_ones(
    spark, sandbox, folder
):
    target, quarantine, rejects = map(sandbox.table, ["t", "quarantine", "rejects"])
    source = CsvRecords.from_folder(spark, str(folder))
    salvage_csv_records(source, target, quarantine, rejects, SCHEMA)
    assert ids(target.read()) == [1, 2, 3, 4]
    assert_same_rows(
        quarantine.read().drop("load_id"), [("short.csv", 2, "field_count", "5")]
    )
    assert_same_rows(rejects.read().select("file_path"), [("cut.csv",)])


@pytest.mark.parametrize("whole_file_bytes", [100, 0], ids=["whole", "in splits"])
def test_logs_one_outcome_per_file_regardless_of_name(
    spark, sandbox, tmp_path, whole_file_bytes
):
    files = {
        "_a.csv": "h\n1,x",
        ".b.csv": "h\n2,x",
        "2025-03-01 10:00.csv": "h\n3,x",
        "0.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    target, rejects, file_log = map(sandbox.table, ["t", "rejects", "file_log"])
    source = CsvRecords.from_folder(
        spark, str(tmp_path), whole_file_bytes=whole_file_bytes
    )
    load_csv_files(source, target, rejects, SCHEMA, file_log=file_log)
    assert ids(target.read()) == [1, 2, 3]
    assert_same_rows(
        file_log.read().select("file_path", "outcome", "n_records"),
        [(name, "loaded", text.count("\n")) for name, text in files.items()],
    )
