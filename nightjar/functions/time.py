"""Wall-clock arithmetic on TIMESTAMP_NTZ columns.

Stored times are UTC wall clock without a zone.  Every expression here works on the field
values of TIMESTAMP_NTZ, so no result depends on the session time zone or daylight saving.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal with exactly these wall-clock fields.

    ``F.lit`` of a Python datetime goes through the Spark driver's local zone and the session zone;
    text cast to TIMESTAMP_NTZ goes through neither.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_minute(ts: Column) -> Column:
    """Set seconds and fractions to zero (``date_trunc`` would go through the session zone)."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0)
    )


def local_time(ts: Column, offset_hours: int = 0, keep_seconds: bool = False) -> Column:
    """Move a stored UTC time by a fixed whole-hour offset; drop seconds unless asked not to."""
    moved = ts if not offset_hours else ts + F.make_dt_interval(F.lit(0), F.lit(int(offset_hours)))
    return moved if keep_seconds else truncate_to_minute(moved)


def in_zone(ts: Column, zone: str) -> Column:
    """The wall clock of ``zone`` at a stored UTC time, with the offset in force at that moment."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)


def local_time_text(ts: Column, offset_hours: int = 0, keep_seconds: bool = False) -> Column:
    """:func:`local_time` as 'yyyy-MM-dd HH:mm:ss' text, the form the staging rows hold."""
    return F.date_format(local_time(ts, offset_hours, keep_seconds), TEXT_FORMAT)


def hour_boundary_diff(start: Column, end: Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``: both floored to the hour, then subtracted.

    00:59 to 13:00 is 13; 00:00 to 12:59 is 12; an end before the start gives a negative number.
    """
    return (F.datediff(F.to_date(end), F.to_date(start)) * F.lit(24) + F.hour(end) - F.hour(start)).cast(
        "bigint"
    )


def reporting_date(as_of: dt.date, days_back: int = 1) -> dt.date:
    """The reporting day: ``as_of`` minus ``days_back`` days."""
    return as_of - dt.timedelta(days=days_back)


def day_range(ts: Column, day: dt.date) -> Column:
    """``day 00:00 <= ts < next day 00:00`` as literal bounds, so the filter reaches the Parquet scan."""
    start = dt.datetime.combine(day, dt.time())
    return (ts >= ntz_literal(start)) & (ts < ntz_literal(start + dt.timedelta(days=1)))


_EPOCH = dt.datetime(1970, 1, 1)


def ntz_to_instant(ts: Column) -> Column:
    """A UTC wall-clock TIMESTAMP_NTZ as the TIMESTAMP of the same instant.

    Streaming watermarks and windows need TIMESTAMP; going through epoch microseconds keeps the
    conversion independent of the session time zone.
    """
    return F.timestamp_micros(ntz_micros(ts))


def instant_to_ntz(ts: Column) -> Column:
    """The inverse of :func:`ntz_to_instant`: a TIMESTAMP as UTC wall clock without a zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), ntz_literal(_EPOCH))


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 wall clock to ``ts``, whatever the session zone."""
    return F.timestamp_diff("MICROSECOND", ntz_literal(_EPOCH), ts)
