"""Time helpers for naive UTC timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def ntz(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session and Python time zones."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a naive timestamp."""
    return F.timestamp_diff("SECOND", ntz(EPOCH), ts)


def from_epoch_seconds(secs: Column) -> Column:
    """Naive timestamp of whole epoch seconds."""
    return F.timestamp_add("SECOND", secs, ntz(EPOCH))


def iso8601(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS', with '.ffffff' only when microseconds are non-zero."""
    frac = F.date_format(ts, "SSSSSS")
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
                    F.when(frac != F.lit("000000"), F.concat(F.lit("."), frac)).otherwise(F.lit("")))


def minutes_between(start: Column, end: Column) -> Column:
    """(end - start) in fractional minutes, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)
