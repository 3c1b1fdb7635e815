"""A character-by-character reference CSV parser used to verify the Spark reader."""

import re
from datetime import datetime


class CsvParseError(Exception):
    pass


def read_records(content: bytes, backslash: bool = False) -> list[list[str | None]]:
    try:
        text = content.decode().removeprefix("\ufeff")
    except UnicodeDecodeError:
        raise CsvParseError("encoding") from None
    records, fields, pos = [], [], 0
    while pos < len(text) or fields:
        read_field = (
            _read_quoted_field if text.startswith('"', pos) else _read_unquoted_field
        )
        value, pos = read_field(text, pos, backslash)
        fields.append(value)
        separator = next(
            (sep for sep in (",", "\n", "\r\n") if text.startswith(sep, pos)), ""
        )
        if not separator and pos < len(text):
            raise CsvParseError("quoting")
        pos += len(separator)
        if separator != ",":
            records.append(fields)
            fields = []
    return records


def _read_unquoted_field(
    text: str, start: int, backslash: bool
) -> tuple[str | None, int]:
    pos = start
    while pos < len(text) and not text.startswith((",", '"', "\n", "\r\n"), pos):
        pos += 1
    return text[start:pos] or None, pos


def _read_quoted_field(text: str, start: int, backslash: bool) -> tuple[str, int]:
    characters, pos = [], start + 1
    while pos < len(text):
        if text.startswith("\\" if backslash else '""', pos):
            pos += 1
        elif text[pos] == '"':
            return "".join(characters), pos + 1
        characters.append(text[pos : pos + 1])
        pos += 1
    raise CsvParseError("quoting")


def parse_timestamp(text: str | None) -> datetime | None:
    """Parse a timestamp, passing None through and raising ValueError for invalid input."""
    if text is not None and not re.fullmatch(r".{10}[ T]..:..:..(\.\d{1,6})?", text):
        raise ValueError(text)
    return text and datetime.fromisoformat(text)
