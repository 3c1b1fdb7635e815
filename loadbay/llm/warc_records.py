"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from loadbay.errors import CheckFailedError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps each column to its WARC header field. The last one is a Loadbay extension.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "page_id": "Loadbay-Page-ID",
}

_UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7F]")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(record: dict, compression_level: int) -> bytes:
    """Serialize a response or revisit as one gzip member, recomputing its length and block digest.

    Spaces and control characters in field values are percent-encoded to prevent header injection.
    """
    block = record["http_head"] + (record["payload"] or b"")
    values = record | {"payload_digest": f"sha1:{record['payload_digest']}"}
    fields = {
        field: _UNSAFE_FIELD_CHARS.sub(
            lambda match: quote(match[0]), str(values[column])
        )
        for column, field in FIELDS.items()
        if values[column] is not None
    }
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
    fields["WARC-Block-Digest"] = f"sha1:{digest(block)}"
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    header = "".join(f"{field}: {value}\r\n" for field, value in fields.items())
    record_bytes = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)
    return gzip.compress(record_bytes, compression_level, mtime=0)


def parse_records(stream: BinaryIO, archive_name: str) -> Iterator[dict]:
    """Yield the response and revisit records of an archive, skipping other record types.

    A response's digest is computed from its payload; a revisit uses its declared digest.
    """
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/1."):
            raise CheckFailedError(
                f"{archive_name} has no WARC record where one should begin"
            )
        fields = _read_fields(stream)
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise CheckFailedError(f"{archive_name} has a record that is cut off")
        record = {column: fields.get(field.lower()) for column, field in FIELDS.items()}
        if record["record_type"] not in ("response", "revisit"):
            continue

        header_length = 0
        if fields.get("content-type", "").startswith("application/http"):
            header_length = (
                match.end() if (match := _HTTP_HEADER_END.search(block)) else len(block)
            )
        payload = block[header_length:] if record["record_type"] == "response" else None
        declared_digest = (record["payload_digest"] or "").rpartition(":")[2].upper()
        yield record | {
            "page_id": record["page_id"] and int(record["page_id"]),
            "payload_digest": declared_digest if payload is None else digest(payload),
            "http_head": block[:header_length],
            "payload": payload,
        }


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, field = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and field:
            fields[field] += " " + line.strip(" \t")
        else:
            field, _, value = line.partition(":")
            fields[field := field.lower()] = value.strip(" \t")
    return fields
