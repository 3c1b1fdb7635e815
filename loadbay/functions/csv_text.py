"""Column expressions for strict CSV parsing and validation.

Spark's CSV reader is permissive: it skips blank lines, repairs stray quotes and replaces invalid
UTF-8 bytes. Untrusted files must be validated rather than repaired, so this module parses them
with regular expressions. All quantifiers that repeat are possessive, so matching takes linear
time and constant stack space regardless of field length.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Quoting:
    """Rules for escaping double quotes inside a quoted field.

    ``inside`` matches the text between a field's quotes; ``escape`` matches one escape sequence
    and captures the escaped character.
    """

    inside: str
    escape: str

    @property
    def _field(self) -> str:
        return f'(?:"{self.inside}"|[^",]*+)'

    def split_records(self, text: Column) -> Column:
        """Split text into records at each LF or CRLF outside quotes."""
        pattern = rf'(?s)(?!\z)((?:[^"\r\n]++|\r(?!\n)|"{self.inside}"?)*+)(?:\r?\n)?'
        return F.regexp_extract_all(text, F.lit(pattern), 1)

    def is_well_formed(self, record: Column) -> Column:
        return ~record.contains('"') | record.rlike(
            rf"(?s)\A{self._field}(?:,{self._field})*+\z"
        )

    def split_fields(self, record: Column) -> Column:
        """Split a record into fields, preserving quotes. Return null if quoting is malformed."""
        pattern = rf"(?s)\G({self._field}),"
        quoted_fields = F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(pattern), 1
        )
        unquoted_fields = F.when(~record.contains('"'), F.split(record, ","))
        return unquoted_fields.when(self.is_well_formed(record), quoted_fields)

    def value(self, field: Column) -> Column:
        """Unquote and unescape a field. Only an unquoted empty field becomes null."""
        content = field.substr(F.lit(2), F.length(field) - 2)
        unescaped = F.regexp_replace(content, f"(?s){self.escape}", "$1")
        return F.when(field.startswith('"'), unescaped).when(field != "", field)

    def flips_state(self, line: Column) -> Column:
        """Return 1 if the line toggles whether the parser is inside a quoted field, else 0."""
        unescaped = F.regexp_replace(line, f"(?s){self.escape}", "")
        return F.when(
            line.contains('"'), F.regexp_count(unescaped, F.lit('"')) % 2
        ).otherwise(0)


# RFC 4180 escapes a quote by doubling it; Spark's writer uses a backslash by default.
DOUBLED_QUOTES = Quoting(inside=r'(?:[^"]++|"")*+', escape=r'"(")')
BACKSLASH_QUOTES = Quoting(inside=r'(?:[^"\\]++|\\.)*+', escape=r"\\(.)")


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def first_line(content: Column) -> Column:
    """Return the text before the first LF in a file's bytes, replacing invalid UTF-8."""
    return F.make_valid_utf8(F.substring_index(content.cast("string"), "\n", 1))
