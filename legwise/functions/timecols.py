"""Wall-clock timestamps and minute arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WALL_CLOCK = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def parse_wall_clock(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional fraction, as timestamp_ntz.

    Anything else (empty text, the word null, impossible dates such as month
    13) gives NULL instead of failing the job.
    """
    return F.when(text.rlike(_WALL_CLOCK), text.try_cast("timestamp_ntz"))


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", start, end).cast("int")


def to_second(text: str) -> Column:
    """A wall-clock text that :func:`parse_wall_clock` can read, without its fraction."""
    return F.substring(text, 1, len("yyyy-MM-dd HH:mm:ss"))


def shift_hours(ts: Column, hours: Column) -> Column:
    """Timestamp moved by an integer number of hours; NULL if either is NULL."""
    return F.timestamp_add("HOUR", hours, ts)
