"""Arithmetic and parsing for timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone and
shift timestamps at daylight saving time (DST) transitions. These helpers avoid that conversion.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"Z|[+-]\d\d:\d\d"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def micros_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(_epoch(), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def utc_now() -> Column:
    return from_epoch_micros(F.unix_micros(F.current_timestamp()))


def sub_millisecond_micros(timestamp: Column) -> Column:
    return F.pmod(epoch_micros(timestamp), F.lit(1000))


def truncate_to_milliseconds(timestamp: Column) -> Column:
    return F.timestamp_add("MICROSECOND", -sub_millisecond_micros(timestamp), timestamp)


def hours_interval(hours: int) -> Column:
    return F.make_dt_interval(hours=F.lit(hours))


def at_hour(day: Column, hour: Column) -> Column:
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def hour_start(timestamp: Column) -> Column:
    return at_hour(timestamp.cast("date"), F.hour(timestamp))


def is_in_days(day: Column, days: Collection[date | None]) -> Column:
    """Build a date filter that supports partition pruning. None in ``days`` matches nulls."""
    predicate = day.isin(
        [F.expr(f"DATE '{value}'") for value in days if value is not None]
    )
    return predicate | day.isNull() if None in days else predicate


def next_run_day(timestamp: Column, run_hour: int) -> Column:
    """Return the date of the first daily run strictly after ``timestamp``."""
    return F.date_add((timestamp - hours_interval(run_hour)).cast("date"), 1)


def parse_exact_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` (space or ``T`` separator); return null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE}{_CLOCK}\z"), text.try_cast("timestamp_ntz"))


def parse_sender_time(text: Column) -> Column:
    """Parse like ``parse_exact_time``, allowing padding, date-only values and an ignored offset."""
    pattern = rf"\A *({_DATE}(?= *\z)|{_DATE}{_CLOCK})(?:{_ZONE})? *\z"
    return F.regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")


def batch_time(file_path: Column) -> Column:
    """Parse the timestamp in a ``YYYY-MM-DD HH-MM-SS.parquet`` filename; return null if invalid."""
    time_str = F.replace(F.substring(file_path, 12, 8), F.lit("-"), F.lit(":"))
    timestamp_str = F.concat(F.substring(file_path, 1, 11), time_str)
    is_batch_name = file_path.rlike(rf"\A{_DATE} \d\d-\d\d-\d\d\.parquet\z")
    return F.when(is_batch_name, timestamp_str.try_cast("timestamp_ntz"))
