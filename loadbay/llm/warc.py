"""Read, write and deduplicate WARC archives, storing duplicate payloads as revisit records.

Record DataFrames follow ``RECORD_SCHEMA``. Deduplication groups only the headers by payload
digest, so payloads are excluded from that shuffle.
"""

import gzip
import io
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay import storage
from loadbay.llm.tasks import create_output_folder
from loadbay.llm.warc_records import format_record, parse_records
from loadbay.operators.distribute import repartition_for_write
from loadbay.operators.joins import join_lookup
from loadbay.sizing import MAX_SHUFFLE_TASKS
from loadbay.tasks import Batches, create_file, map_batches, open_file

RECORD_SCHEMA = (
    "page_id bigint, record_id string, record_type string, url string, date string, "
    "payload_digest string, refers_to_record string, refers_to_url string, refers_to_date string, "
    "http_head binary, payload binary"
)

ARCHIVE_BYTES = 10**9

_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BYTES_PER_BATCH = 8 * 2**20
_REFERENCES = {
    "refers_to_record": "record_id",
    "refers_to_url": "url",
    "refers_to_date": "date",
}


def build_page_records(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    """Build a response record from each row's ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. A null URL becomes
    ``about:blank``. Record ids are deterministic, so task retries and duplicate rows produce the
    same id. Other columns are not read.
    """
    date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    responses = repartition_for_write(pages.select("page_id", "url", "html")).select(
        F.col("page_id").cast("bigint"),
        F.lit("response").alias("record_type"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.lit(date).alias("date"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "date", "sha1")))
    uuid_substitution = (
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )
    with_headers = responses.withColumn("sha1", F.sha1("payload")).withColumns(
        {
            "record_id": F.regexp_replace(record_hash, *uuid_substitution),
            "payload_digest": _base32(F.col("sha1")),
            "http_head": F.format_string(
                _HTTP_HEADER_TEMPLATE, F.length("payload")
            ).cast("binary"),
            **{name: F.lit(None).cast("string") for name in _REFERENCES},
        }
    )
    return with_headers.select(*StructType.fromDDL(RECORD_SCHEMA).names)


def deduplicate(records: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Deduplicate payloads of at least ``min_payload_bytes`` by converting duplicates to revisits.

    The response with the lowest ``page_id`` keeps the payload; null ids sort last, and date and
    record id break ties. The others become revisits of that response, and existing revisits are
    updated to refer to it. Revisits with no matching response are unchanged. Records with the same
    record id are treated identically, and no records are dropped.
    """
    scratch = storage.ScratchSpace(records.sparkSession)
    headers = _with_originals(records)
    is_revisit = F.col("record_type") == "revisit"
    revisits = headers.where(
        (F.col("record_id") != F.col("original.record_id"))
        & (is_revisit | (F.col("original.payload_bytes") >= min_payload_bytes))
    )
    join_keys = ["record_id", "payload_digest"]
    revisit_lookup, n_revisits = scratch.keep_measured(
        revisits.select(*join_keys, "original").distinct(), F.count("*")
    )
    if not n_revisits:
        return records
    is_unchanged = F.col("original").isNull()
    updates = {
        "record_type": F.lit("revisit"),
        "payload": F.lit(None),
        **{name: F.col("original")[source] for name, source in _REFERENCES.items()},
    }
    return (
        join_lookup(records, revisit_lookup, join_keys, keys_from=headers)
        .withColumns(
            {
                name: F.when(is_unchanged, F.col(name)).otherwise(value)
                for name, value in updates.items()
            }
        )
        .drop("original")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's header, resolving revisits to their original response by digest.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (for a revisit, the ``page_id`` of that response), ``record_id`` and ``url``.
    Revisits with no matching response have null ``payload_bytes`` and ``refers_to``.
    """
    return _with_originals(records).select(
        "page_id",
        "original.payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
        "record_id",
        "url",
    )


def write_archives(
    records: DataFrame,
    folder: str,
    *,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 3,
) -> None:
    """Write ``*.warc.gz`` files to a new folder, rolling over once one reaches ``archive_bytes``.

    ``manifest/`` is written last and lists only archives from committed task attempts.
    Empty input produces an empty manifest.
    """
    location = create_output_folder(records.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        chunks = (
            batch.slice(i, 256) for batch in batches for i in range(0, len(batch), 256)
        )
        record_iter = (record for chunk in chunks for record in chunk.to_pylist())
        for first_record in record_iter:
            name = f"part-{storage.new_id()}.warc.gz"
            n_records = 0
            n_bytes = 0
            with create_file(f"{location}/{name}") as archive:
                for record in chain([first_record], record_iter):
                    n_records += 1
                    n_bytes += archive.write(format_record(record, compression_level))
                    if n_bytes >= archive_bytes:
                        break
            yield pa.record_batch(
                {"name": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    projected = records.select(*StructType.fromDDL(RECORD_SCHEMA).names)
    manifest = map_batches(
        projected, write_partition, "name string, n_records bigint, n_bytes bigint"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records from a folder written by ``write_archives``."""
    path = F.concat(F.lit(storage.uri(spark, folder) + "/"), "name")
    return read_archive_files(
        spark.read.parquet(f"{folder}/manifest").select(path.alias("path"))
    )


def read_archive_files(files: DataFrame) -> DataFrame:
    """Read responses and revisits from the plain or gzipped WARC files at the URIs in ``path``.

    Files are streamed, so they can be any size. A corrupt file fails the job with an error that
    names the file.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with io.BufferedReader(open_file(path), 2**20) as archive:
                stream = (
                    gzip.GzipFile(fileobj=archive) if path.endswith(".gz") else archive
                )
                buffer, n_bytes = [], 0
                for record in parse_records(stream, path):
                    buffer.append(record)
                    n_bytes += len(record["payload"] or b"") + 1024
                    if n_bytes >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, n_bytes = [], 0
                yield pa.RecordBatch.from_pylist(buffer, schema)

    paths = files.select("path").dropna()
    n_tasks = min(max(1, paths.count()), MAX_SHUFFLE_TASKS)
    return map_batches(paths.repartition(n_tasks), read_partition, RECORD_SCHEMA)


def _with_originals(records: DataFrame) -> DataFrame:
    """Join each record's header to ``original``, the first response header with the same digest."""
    payload_bytes = F.length("payload").cast("bigint").alias("payload_bytes")
    sort_cols = ["page_id", "date", "record_id", "url"]
    headers = storage.ScratchSpace(records.sparkSession).keep(
        records.select(*sort_cols, "record_type", "payload_digest", payload_bytes)
    )
    original = F.min(
        F.struct(F.isnull("page_id").alias("lacks_id"), *sort_cols, "payload_bytes")
    )
    responses = headers.where(F.col("record_type") == "response")
    originals = responses.groupBy("payload_digest").agg(original.alias("original"))
    return join_lookup(headers, originals, ["payload_digest"])


def _base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to Base32, mapping every 10 hex digits to 8 characters."""
    groups = (
        F.conv(F.substring(sha1, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    padded = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(padded, _CONV_DIGITS, _BASE32_DIGITS)
