"""Event times from text or numbers, and UTC days and hours, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(ts: str) -> Column:
    """Start of the UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * 3600)


def utc_day(ts: str) -> Column:
    """The UTC date."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def event_time(value: str) -> Column:
    """A timestamp from text such as ``2025-03-03 10:00:00`` (UTC unless it names a zone) or an epoch number.

    Epoch numbers are whole seconds, milliseconds or microseconds, told apart by
    their size: up to 11 digits, 14 digits, or more.  Anything else gives null.
    """
    text = F.trim(F.col(value).cast("string"))
    number = F.when(text.rlike(r"^-?[0-9]{1,17}$"), text.cast("long"))
    digits = F.length(F.abs(number).cast("string"))
    micros = F.when(digits <= 11, number * 1_000_000).when(digits <= 14, number * 1000).otherwise(number)
    zoned = F.when(text.rlike(r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"), text).otherwise(F.concat(text, F.lit("Z")))
    dated = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:"), zoned)
    return F.when(number.isNotNull(), F.timestamp_micros(micros)).otherwise(dated.try_cast("timestamp"))
