"""Plans for lossless CSV staging exports and for loading staged files that may be malformed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import BadFilesError
from loadbay.frames import run_concurrently, create_local_df
from loadbay.functions.csv_text import BACKSLASH_QUOTES
from loadbay.jobs import csv_loads
from loadbay.jobs.load import load
from loadbay.operators.csv_checks import (
    Header,
    audit_headers,
    validate_csv,
    lacks_header,
)
from loadbay.plans.sandbox import Sandbox
from loadbay.plans.tables import (
    PRODUCT_COLUMNS_SQL,
    read_products,
    read_table,
    read_tables,
)
from loadbay.products import PRODUCT_COLUMNS, PRODUCT_LAYOUT
from loadbay.sources.csv_records import CSV_SUFFIX, CsvRecords
from loadbay.sources.files import is_top_level
from loadbay.sources.replay import restore_files
from loadbay.storage import ScratchSpace
from loadbay.targets import Target
from loadbay.targets.csv_files import export_csv, exported_file_no, read_export

_CSV_FILES_SQL = """
SELECT file_path, content, regexp_replace(try(decode(content)), '^\ufeff', '') AS body
FROM staged_files WHERE file_path NOT LIKE '%/%' AND file_path LIKE '%.csv'
"""

_FIRST_LINE_HEX_SQL = "regexp_extract(hex(content) || '0A', '^((?:..)*?)0A', 1)"


def _parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?"
    is_timestamp = f"regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_timestamp} THEN try_cast({expr} AS TIMESTAMP) END"


def _validation_ctes_sql(
    header: Header = Header.SKIP, escaped: str = '"(")', plain: str = '[^"]'
) -> str:
    """Build the CSV validation CTEs: ``judged`` has one row per record, ``verdicts`` one per file."""
    field_pattern = rf'(?:"(?:{plain}|{escaped})*"|[^",\n]*?)'
    record_pattern = rf"{field_pattern}(?:,{field_pattern})*"
    first_record_no = 1 if header is Header.NONE else 0
    positions = [
        f"list_position(names, '{name}')" if header is Header.NAMES else str(position)
        for position, name in enumerate(PRODUCT_COLUMNS, start=1)
    ]
    has_valid_header = (
        f"coalesce(list_sort(any_value(names)) = {sorted(PRODUCT_COLUMNS)}, false)"
    )
    return rf"""
    WITH files AS (
        SELECT file_path, if(body = '' OR body LIKE '%' || chr(10), body, body || chr(10)) AS ended,
               CASE WHEN body IS NULL THEN 'encoding'
                    WHEN NOT regexp_full_match(ended, '(?s)(?:{record_pattern}\r?\n)*') THEN 'quoting'
               END AS unreadable
        FROM ({_CSV_FILES_SQL})
    ), listed AS (
        SELECT file_path, regexp_extract_all(ended, '(?s)({record_pattern})\r?\n', 1) AS records
        FROM files WHERE unreadable IS NULL
    ), numbered AS (
        SELECT file_path, unnest(records) AS raw,
               generate_subscripts(records, 1) - 1 + {first_record_no} AS record_no
        FROM listed
    ), split AS (
        SELECT file_path, record_no,
               [CASE WHEN f LIKE '"%' THEN regexp_replace(f[2:-2], '(?s){escaped}', '\1', 'g')
                     ELSE nullif(f, '') END
                FOR f IN regexp_extract_all(raw || ',', '(?s)({field_pattern}),', 1)] AS v
        FROM numbered
    ), named AS (
        SELECT *, first([lower(x) FOR x IN v])
                  OVER (PARTITION BY file_path ORDER BY record_no) AS names
        FROM split
    ), judged AS (
        SELECT file_path, record_no, names, v[{positions[0]}] AS department_name,
               v[{positions[1]}] AS sensor_serial, {_parse_timestamp_sql(f"v[{positions[2]}]")} AS create_at,
               v[{positions[3]}] AS product_name, {_parse_timestamp_sql(f"v[{positions[4]}]")} AS product_expire,
               CASE WHEN record_no = 0 THEN NULL
                    WHEN len(v) <> 5 THEN 'field_count'
                    WHEN v[{positions[2]}] IS NOT NULL AND create_at IS NULL THEN 'bad_time'
                    WHEN v[{positions[4]}] IS NOT NULL AND product_expire IS NULL THEN 'bad_time'
               END AS fault
        FROM named
    ), verdicts AS (
        SELECT file_path,
               coalesce(unreadable,
                        if({header is Header.NAMES} AND NOT {has_valid_header}, 'header', NULL),
                        max(fault)) AS reason,
               if(unreadable IS NULL, count(*) FILTER (record_no > 0), NULL) AS n_records,
               if(unreadable IS NULL, count(fault), NULL) AS n_bad,
               min(record_no) FILTER (fault IS NOT NULL) AS first_bad_record
        FROM files LEFT JOIN judged USING (file_path) GROUP BY file_path, unreadable
    )
    """


_VALID_ROWS_SQL = f"""
SELECT file_path, {PRODUCT_COLUMNS_SQL} FROM judged JOIN verdicts USING (file_path)
WHERE reason IS NULL AND record_no > 0
"""

FILE_VERDICTS_SQL = f"{_validation_ctes_sql()} SELECT * FROM verdicts"
VALID_FILE_ROWS_SQL = _validation_ctes_sql() + _VALID_ROWS_SQL


def _read_staged_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    staged_files = read_table(spark, data_dir, "staged_files")
    return staged_files.filter(is_top_level(F.col("file_path"), CSV_SUFFIX))


def _round_trip_csv(df: DataFrame) -> DataFrame:
    folder = Sandbox(df.sparkSession).path("staging")
    export_csv(df, folder)
    return read_export(df.sparkSession, folder, df.schema)


def export_csv_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed as files of at most 100,000 records and read it back with file numbers."""
    records = _round_trip_csv(read_products(spark, data_dir))
    return records.select(exported_file_no().alias("file_no"), *PRODUCT_COLUMNS)


SCALAR_WIDE_COLUMNS_SQL = (
    "SELECT * EXCLUDE (tag_bytes, temperatures, device) FROM product_feed_wide"
)


def csv_round_trip_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip numbers, decimals, booleans, dates and timestamps through CSV."""
    wide_feed = read_table(spark, data_dir, "product_feed_wide")
    return _round_trip_csv(wide_feed.drop("tag_bytes", "temperatures", "device"))


DOCUMENTS_SQL = "SELECT * FROM documents"


def csv_round_trip_long_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip long strings containing line breaks and quotes through CSV."""
    return _round_trip_csv(read_table(spark, data_dir, "documents"))


VALID_FILE_PRODUCTS_SQL = f"SELECT {PRODUCT_COLUMNS_SQL} FROM ({VALID_FILE_ROWS_SQL})"


def load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a staging folder into a new table, accepting or rejecting each file as a whole."""
    sandbox = Sandbox(spark)
    folder = sandbox.path("staging")
    target = sandbox.table("product_master")
    restore_files(read_table(spark, data_dir, "staged_files"), folder)
    rejects = sandbox.table("rejected_files")
    file_log = sandbox.table("csv_file_log")
    csv_loads.load_csv_folder(
        folder, target, rejects, PRODUCT_LAYOUT, file_log=file_log
    )
    return target.read()


REJECTED_FILES_SQL = f"{FILE_VERDICTS_SQL} WHERE reason IS NOT NULL"


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the rejection reason and error location for each invalid staged file."""
    source = CsvRecords.from_contents(read_table(spark, data_dir, "staged_files"))
    rejects = Sandbox(spark).table("rejected_files")
    with ScratchSpace(spark) as scratch:
        load(validate_csv(source, PRODUCT_LAYOUT, scratch).rejects, rejects)
    return rejects.read()


STRICT_ATTEMPTS_SQL = f"""
{_validation_ctes_sql()}
SELECT attempt_no, count(file_path) AS n_files, count(reason) AS n_bad_files,
       count(reason) = 0 AS published,
       (SELECT count(*) FROM product_master)
           + if(count(reason) = 0, coalesce(sum(n_records), 0), 0)::BIGINT AS target_rows
FROM (VALUES (1), (2)) attempts(attempt_no) LEFT JOIN verdicts ON attempt_no = 1 OR reason IS NULL
GROUP BY attempt_no
"""


def csv_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all staged files or none, then retry without the rejected files."""
    staged_files, master = read_tables(
        spark, data_dir, "staged_files", "product_master"
    )
    sandbox = Sandbox(spark)
    rejects = sandbox.table("rejected_files")
    copy_tasks = (
        partial(sandbox.table, f"product_master_{i}", holding=master) for i in (1, 2)
    )
    first_target, retry_target = run_concurrently(spark, *copy_tasks)

    def try_load(source: CsvRecords, target: Target) -> tuple:
        try:
            result = csv_loads.load_csv_files(
                source, target, rejects, PRODUCT_LAYOUT, strict=True
            )
            return result.n_files, 0, True, target.count()
        except BadFilesError as error:
            return error.n_files, error.n_bad_files, False, target.count()

    all_records = CsvRecords.from_contents(staged_files)
    attempts = [(1, *try_load(all_records, first_target))]
    attempts.append((2, *try_load(all_records.without(rejects.read()), retry_target)))
    return create_local_df(
        spark,
        attempts,
        "attempt_no int, n_files bigint, n_bad_files bigint, published boolean, target_rows bigint",
    )


HEADER_MAPPED_ROWS_SQL = _validation_ctes_sql(Header.NAMES) + _VALID_ROWS_SQL


def csv_load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged files by column name, rejecting those without a valid header."""
    source = CsvRecords.from_contents(read_table(spark, data_dir, "staged_files"))
    return _load_with_paths(spark, source, Header.NAMES)


HEADERLESS_ROWS_SQL = rf"""
{_validation_ctes_sql(Header.NONE, escaped=r"\\(.)", plain=r'[^"\\]')} {_VALID_ROWS_SQL}
AND file_path IN (SELECT file_path FROM ({_CSV_FILES_SQL})
                  WHERE NOT contains(lower(split_part(body, chr(10), 1)), 'sensor_serial'))
"""


def headerless_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the headerless, backslash-escaped files written by a legacy exporter."""
    staged_files = read_table(spark, data_dir, "staged_files")
    legacy_files = staged_files.filter(lacks_header(F.col("content"), "sensor_serial"))
    return _load_with_paths(
        spark, CsvRecords.from_contents(legacy_files, BACKSLASH_QUOTES), Header.NONE
    )


def _load_with_paths(
    spark: SparkSession, source: CsvRecords, header: Header
) -> DataFrame:
    sandbox = Sandbox(spark)
    target = sandbox.table("product_master")
    rejects = sandbox.table("rejected_files")
    csv_loads.load_csv_files(
        source, target, rejects, PRODUCT_LAYOUT, header=header, keep_file_path=True
    )
    return target.read()


RECORD_VERDICTS_SQL = f"""
{_validation_ctes_sql()}
SELECT file_path, record_no, coalesce(fault, 'loaded') AS verdict,
       {", ".join(f"if(fault IS NULL, {name}, NULL) AS {name}" for name in PRODUCT_COLUMNS)}
FROM judged WHERE record_no > 0
"""


def csv_salvage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid records from the readable files and quarantine only the invalid records."""
    sandbox = Sandbox(spark)
    target = sandbox.table("product_master")
    quarantine = sandbox.table("faulty_records")
    source = CsvRecords.from_contents(read_table(spark, data_dir, "staged_files"))
    rejects = sandbox.table("unreadable_files")
    csv_loads.salvage_csv_records(source, target, quarantine, rejects, PRODUCT_LAYOUT)
    loaded_records = target.read().withColumn("verdict", F.lit("loaded"))
    invalid_records = quarantine.read().select(
        "file_path", "record_no", F.col("fault").alias("verdict")
    )
    return invalid_records.unionByName(loaded_records, allowMissingColumns=True)


HEADER_VERDICTS_SQL = rf"""
WITH first_lines AS (
    SELECT file_path, octet_length(content) = 0 AS is_empty,
           regexp_extract_all(regexp_replace({_FIRST_LINE_HEX_SQL}, '^EFBBBF|0D$', '', 'g'),
                              '..') AS b,
           lower(array_to_string([if(x < '80', decode(unhex(if(x < '80', x, ''))), '?')
                                  FOR x IN b IF x <> '22'], '')) AS line,
           string_split(coalesce(line, ''), ',') AS pieces
    FROM ({_CSV_FILES_SQL})
)
SELECT file_path, if(is_empty, 0, len(pieces))::INTEGER AS n_fields,
       CASE WHEN is_empty THEN 'empty'
            WHEN pieces = {PRODUCT_COLUMNS} THEN 'expected'
            WHEN list_sort(pieces) = {sorted(PRODUCT_COLUMNS)} THEN 'reordered'
            WHEN regexp_matches(line, '{"|".join(PRODUCT_COLUMNS)}') THEN 'other_header'
            ELSE 'no_header' END AS verdict
FROM first_lines
"""


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged files whose first line would cause a positional load to drop or swap data."""
    return audit_headers(_read_staged_csv_files(spark, data_dir), PRODUCT_COLUMNS)
