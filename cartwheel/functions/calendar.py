"""Calendar buckets and boundary-counting differences of zoneless timestamps.

Differences count calendar boundaries crossed, not elapsed time: 23:59 to 00:01
is one day, 10:59 to 11:01 one hour, Jan 31 to Feb 1 one month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def month_start(ts: str | Column) -> Column:
    """Midnight of the first day of the month, as timestamp_ntz."""
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")


def week_start(ts: str | Column) -> Column:
    """Monday 00:00:00 of the week, as timestamp_ntz."""
    return F.trunc(F.to_date(_col(ts)), "week").cast("timestamp_ntz")


def hour_of(ts: str | Column) -> Column:
    """Hour of day, 0-23, as bigint."""
    return F.hour(_col(ts)).cast("bigint")


def hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to its clock hour, as timestamp_ntz."""
    c = _col(ts)
    return F.to_date(c).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(c))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from ``start``'s date to ``end``'s date, as bigint."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("bigint")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Clock-hour boundaries crossed from ``start`` to ``end``, as bigint."""
    s, e = _col(start), _col(end)
    return (days_between(s, e) * 24 + F.hour(e) - F.hour(s)).cast("bigint")


def months_between(start: str | Column, end: str | Column) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``, as bigint."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("bigint")


def ntz_literal(value: dt.datetime) -> Column:
    """A zoneless timestamp literal, independent of the session and process
    time zones (built from its text, not from an epoch instant)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
