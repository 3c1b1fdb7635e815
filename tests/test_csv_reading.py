"""Fuzz tests comparing the strict CSV reader with a reference parser on randomly corrupted files."""

import random

import pytest
from pyspark.sql.types import StructType

from loadbay.frames import create_local_df
from loadbay.functions.csv_text import BACKSLASH_QUOTES, DOUBLED_QUOTES
from loadbay.operators.csv_checks import Header, validate_csv
from loadbay.sources.csv_records import CsvRecords
from loadbay.storage import ScratchSpace
from tests.plain_csv import CsvParseError, read_records, parse_timestamp
from tests.support import assert_same_rows

SCHEMA = (
    StructType().add("name", "string").add("at", "timestamp_ntz").add("note", "string")
)
TEXT_FRAGMENTS = [
    "a",
    "\u00e9",
    " ",
    ",",
    '"',
    '"',
    "\\",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "\u2028",
    "text " * 9,
]
TIMESTAMP_FIELDS = ["", "2025-03-30 02:30:00", '"2025-03-01T10:00:00.000001"']
CORRUPTION_BYTES = [b'"', b",", b"\n", b"\r", b"\\", b"\xe9", b"x"]


def generate_random_csv(
    rng: random.Random, n_records: int, backslash: bool, n_corruptions: int
) -> bytes:
    def generate_field() -> str:
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))
        if not set(text) & set('",\r\n') and rng.random() < 0.7:
            return text
        if backslash:
            return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return '"' + text.replace('"', '""') + '"'

    records = [
        f"{generate_field()},{rng.choice(TIMESTAMP_FIELDS)},{generate_field()}"
        for _ in range(n_records)
    ]
    line_end = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice(["", "\ufeff"]) + line_end.join(records) + rng.choice(["", line_end])
    )
    content = text.encode()
    for _ in range(n_corruptions):
        pos = rng.randrange(len(content) + 1)
        content = (
            content[:pos]
            + rng.choice(CORRUPTION_BYTES)
            + content[pos + rng.randrange(2) :]
        )
    return content


def parse_with_reference_reader(
    files: dict[str, bytes], backslash: bool
) -> tuple[list, list]:
    """Return validation results for each file and for each data record in the readable files."""
    file_results, record_results = [], []
    for path, content in files.items():
        try:
            records = read_records(content, backslash)[1:]
        except CsvParseError as reason:
            file_results.append((path, str(reason), None, None, None))
            continue
        errors = {}
        for record_number, fields in enumerate(records, start=1):
            row = None
            try:
                name, ts, note = fields
                row = (name, parse_timestamp(ts), note)
            except ValueError:
                errors[record_number] = (
                    "bad_time" if len(fields) == 3 else "field_count"
                )
            record_results.append((path, record_number, errors.get(record_number), row))
        reason = max(errors.values(), default=None)
        file_results.append(
            (path, reason, len(records), len(errors), min(errors, default=None))
        )
    return file_results, record_results


@pytest.mark.parametrize("backslash", [False, True], ids=["doubled", "backslash"])
@pytest.mark.parametrize("whole_file_bytes", [10**9, 0], ids=["whole", "in splits"])
def test_random_files_match_reference(
    spark, tmp_path, tiny_splits, backslash, whole_file_bytes
):
    rng = random.Random(7)
    sizes = [1 + n % 4 for n in range(150)] + [600] * 9
    files = {
        f"{n}.csv": generate_random_csv(rng, size, backslash, n % 3)
        for n, size in enumerate(sizes)
    }
    files["one long field.csv"] = b'a,b,c\n"' + b"line\r\n" * 4000 + b'",,\n'
    files["ends in a return.csv"] = b"a,b,c\nx,,y\r"
    files["ends in a quote and a return.csv"] = b'a,b,c\nx,,"y"\r'
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    quoting = BACKSLASH_QUOTES if backslash else DOUBLED_QUOTES
    source = CsvRecords.from_folder(
        spark, str(tmp_path), quoting, whole_file_bytes=whole_file_bytes
    )
    result = validate_csv(source, SCHEMA, ScratchSpace(spark))
    expected_files, expected_records = parse_with_reference_reader(files, backslash)
    reasons = {reason for _, reason, *_ in expected_files}
    assert reasons == {None, "encoding", "quoting", "field_count", "bad_time"}
    assert_same_rows(result.files, expected_files)
    assert_same_rows(
        result.records_of_readable_files().drop("raw_text"), expected_records
    )


def check(spark, files, schema=SCHEMA, header=Header.SKIP):
    contents_df = create_local_df(
        spark, files.items(), "file_path string, content binary"
    )
    return validate_csv(
        CsvRecords.from_contents(contents_df), schema, ScratchSpace(spark), header
    )


def test_parses_field_with_one_million_escaped_quotes(spark):
    result = check(spark, {"a.csv": b'h\n"' + b'""x' * 10**6 + b'",,\n'})
    assert result.rows_of_sound_files().first().name == '"x' * 10**6


def test_validates_non_timestamp_types(spark):
    files = {"good.csv": b"h\n1,true\n,\n", "bad.csv": b"h\n1,true\n1.5x,true\n"}
    result = check(spark, files, StructType.fromDDL("n int, ok boolean"))
    assert_same_rows(result.rows_of_sound_files(), [(1, True), (None, None)])
    assert_same_rows(result.rejects, [("bad.csv", "bad_value", 2, 1, 2)])


def test_maps_columns_by_header_name(spark):
    files = {
        "plain.csv": b"name,at,note\na,,b\n",
        "reordered.csv": b'"NOTE",Name,at\nb,a,\n',
        "padded.csv": b"name, at,note\na,,b\n",
        "longer.csv": b"name,at,note,more\na,,b,c\n",
        "none.csv": b"a,,b\n",
        "empty.csv": b"",
    }
    result = check(spark, files, header=Header.NAMES)
    assert_same_rows(result.rows_of_sound_files(), [("a", None, "b")] * 2)
    assert_same_rows(result.rejects.select("reason"), [("header",)] * 4)
