"""UTC time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_to_ts(seconds: Column) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(seconds)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    day = F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(day)


def utc_hour(ts: Column) -> Column:
    """UTC hour 0-23 of a timestamp, as bigint."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from start to end, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function("div", micros, F.lit(60_000_000)).cast("bigint")


def iso_utc_micros(ts: Column) -> Column:
    """ISO 8601 text with six fraction digits and a '+00:00' offset.

    Formats in the session time zone, which jobs pin to UTC.
    """
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
