"""Date and time helpers. All results are independent of the session time zone.

Hours are represented as *epoch hours* (whole hours since the Unix epoch): they are cheap to group by, and
consecutive hours differ by one. They are formatted as strings only after aggregation.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
MICROS_PER_SECOND = 1_000_000

_DATETIME_MINUTE_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_RUN_ID_PATTERN = r"^(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"


def parse_iso_time(text: Column | str) -> Column:
    """Parse an ISO 8601 datetime, assuming UTC if it has no offset. Return null for invalid input.

    The format is validated first because a plain cast would also accept values such as ``2026`` and ``12:30``.
    """
    text = F.trim(text)
    minute_offset_pattern = rf"^({_DATETIME_MINUTE_PATTERN})({_UTC_OFFSET_PATTERN})\z"
    normalized = (
        F.when(
            text.rlike(rf"^{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            text.rlike(
                rf"^{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"^{_DATETIME_MINUTE_PATTERN}\z"), F.concat(text, F.lit(":00Z"))
        )
        .when(
            text.rlike(minute_offset_pattern),
            F.regexp_replace(text, minute_offset_pattern, "$1:00$2"),
        )
    )
    return normalized.try_cast("timestamp")


def parse_run_id(run_id: Column) -> Column:
    """Parse a ``yyyyMMdd_HHmmss`` run id as a UTC timestamp. Return null for invalid input."""
    iso = F.regexp_replace(run_id, _RUN_ID_PATTERN, "$1-$2-$3T$4:$5:$6Z")
    return F.when(run_id.rlike(_RUN_ID_PATTERN), iso).try_cast("timestamp")


def iso_text(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss`` in UTC, appending six-digit microseconds if nonzero."""
    seconds = F.unix_seconds(time)
    micros = F.pmod(F.unix_micros(time), MICROS_PER_SECOND)
    time_parts = (
        hour_of_day(epoch_hour(time)),
        F.floor(F.pmod(seconds, 3600) / 60),
        F.pmod(seconds, 60),
    )
    time_str = F.concat_ws(":", *(zero_pad(part, 2) for part in time_parts))
    datetime_str = F.concat_ws("T", utc_date(time).cast("string"), time_str)
    return F.when(
        F.isnotnull(time),
        F.concat_ws(".", datetime_str, F.when(micros != 0, zero_pad(micros, 6))),
    )


def epoch_hour(time: Column | str) -> Column:
    return F.floor(F.unix_seconds(time) / SECONDS_PER_HOUR)


def hour_of_day(hour: Column | str) -> Column:
    """Return the hour of day (0-23) for an epoch hour."""
    return F.pmod(hour, HOURS_PER_DAY).cast("int")


def epoch_hour_to_date(hour: Column | str) -> Column:
    """Convert an epoch hour to a date."""
    return F.date_from_unix_date(
        F.floor(F.try_divide(hour, F.lit(HOURS_PER_DAY))).cast("int")
    )


def hour_bucket(hour: Column | str) -> Column:
    """Format an epoch hour as ``yyyy-MM-dd HH:00``."""
    date_str = epoch_hour_to_date(hour).cast("string")
    return F.concat(date_str, F.lit(" "), zero_pad(hour_of_day(hour), 2), F.lit(":00"))


def utc_date(time: Column | str) -> Column:
    return epoch_hour_to_date(epoch_hour(time))


def local_date(time: Column | str, time_zone: str) -> Column:
    return utc_date(F.from_utc_timestamp(time, time_zone))


def local_hour_of_day(time: Column | str, time_zone: str) -> Column:
    return hour_of_day(epoch_hour(F.from_utc_timestamp(time, time_zone)))


def local_hour_bucket(utc_bucket: Column | str, time_zone: str) -> Column:
    """Convert a UTC hour bucket string to the local hour bucket containing its start time."""
    return hour_bucket(
        epoch_hour(F.from_utc_timestamp(parse_iso_time(utc_bucket), time_zone))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def as_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal, interpreting a naive datetime as UTC rather than system local time."""
    return F.lit(f"{as_naive_utc(dt).isoformat()}Z").cast("timestamp")
