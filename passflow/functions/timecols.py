"""Time expressions computed on epoch seconds, so results never depend on the
session time zone: dates and windows are always those of UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / DAY_SECONDS).cast("int"))


def window_start(ts, minutes: int) -> Column:
    """Start of the tumbling window of ``minutes`` that holds ``ts``.

    Windows are aligned to midnight UTC and half-open: [start, start + g).
    """
    size = minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / size) * size)


def add_seconds(ts, seconds) -> Column:
    """Timestamp plus a whole number of seconds (negative subtracts)."""
    sec = _col(seconds) if not isinstance(seconds, int) else F.lit(seconds)
    return F.timestamp_seconds(F.unix_seconds(_col(ts)) + sec)


def minute_of_day(ts) -> Column:
    """Minutes since midnight UTC."""
    return F.floor(F.pmod(F.unix_seconds(_col(ts)), F.lit(DAY_SECONDS)) / 60).cast("int")


def dotted_seconds(text) -> Column:
    """Seconds of the day of a timetable time 'H.MM.SS' (hour of one or two
    digits); null for '-' or anything else that does not parse."""
    parts = F.split(_col(text), r"\.")
    h = F.get(parts, 0).try_cast("int")
    m = F.get(parts, 1).try_cast("int")
    s = F.get(parts, 2).try_cast("int")
    return (h * 3600 + m * 60 + s).cast("int")


def dotted_to_colon(text) -> Column:
    """'6.05.30' becomes '06:05:30': dots to colons, hour padded to two digits."""
    parts = F.split(_col(text), r"\.")
    return F.concat_ws(":", F.lpad(F.get(parts, 0), 2, "0"), F.get(parts, 1), F.get(parts, 2))


def colon_seconds(text) -> Column:
    """Seconds of the day of 'HH:MM:SS'."""
    parts = F.split(_col(text), ":")
    return (F.get(parts, 0).try_cast("int") * 3600 + F.get(parts, 1).try_cast("int") * 60
            + F.get(parts, 2).try_cast("int")).cast("int")


def text_or_millis_to_timestamp(value) -> Column:
    """A JSON time field: epoch milliseconds as digits, or 'yyyy-MM-dd HH:mm:ss'
    text read as UTC."""
    v = _col(value)
    millis = F.when(v.rlike(r"^-?[0-9]+$"), F.timestamp_millis(v.try_cast("long")))
    text = F.try_to_timestamp(F.concat(v, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.coalesce(millis, text)
