"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400

_ISO_TIMESTAMP = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[-+]\d\d(?::?\d\d)?)\z"
_MISSING_SECONDS = r"(?<=T\d\d:\d\d)(?=[-+Z])"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or a UTC offset. Return null for any other input."""
    normalized = F.regexp_replace(F.translate(text, ",", "."), _MISSING_SECONDS, ":00")
    return F.coalesce(
        *(
            F.regexp_extract(col, _ISO_TIMESTAMP, 0).try_cast("timestamp")
            for col in (text, normalized)
        )
    )


def time_bucket(ts: Column, seconds: int) -> Column:
    """Return the index of the ``seconds``-wide bucket containing ``ts``, counted from the Unix epoch."""
    micros = F.unix_micros(ts)
    width = F.lit(seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, width), width)


def time_bucket_start(bucket: Column, seconds: int) -> Column:
    return F.timestamp_seconds(bucket * seconds)


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def end_of_day(day: date) -> Column:
    """Return the exclusive end of ``day``: midnight UTC on the following day."""
    return F.lit(datetime.combine(day + timedelta(days=1), time.min, UTC))


def in_trailing_days(ts: Column, day: date, days: int) -> Column:
    """Check whether ``ts`` falls on ``day`` or the preceding ``days - 1`` days. Supports Parquet predicate pushdown."""
    return (ts >= end_of_day(day - timedelta(days=days))) & (ts < end_of_day(day))
