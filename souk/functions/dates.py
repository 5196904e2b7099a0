"""Time literals and wall-clock timestamp parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted for a wall-clock timestamp: 'YYYY-MM-DD HH:MM:SS', with an optional
# 'T' in place of the space and an optional trailing 'Z'; on request also with '.ffffff'.
WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}%sZ?\z"
FRACTION = r"(\.\d{6})?"


def as_datetime(value: str | dt.datetime | dt.date | None) -> dt.datetime:
    """Normalise a timestamp argument given as text, datetime or date; None is now."""
    if value is None:
        return dt.datetime.now()
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).replace("Z", ""))


def as_date(value: str | dt.datetime | dt.date | None) -> dt.date:
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def ts_literal(value: str | dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal, folded at planning time so scans can push it down."""
    text = as_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def epoch_millis(value: str | dt.datetime | dt.date) -> int:
    """Milliseconds since 1970-01-01 00:00:00 of a wall-clock time."""
    delta = as_datetime(value) - dt.datetime(1970, 1, 1)
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def parse_wallclock(text: Column, fractions: bool = False) -> Column:
    """Text in one of the accepted forms as TIMESTAMP_NTZ, else null (never fails)."""
    normal = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    return F.when(text.rlike(WALLCLOCK_PATTERN % (FRACTION if fractions else "")), normal.try_cast("timestamp_ntz"))


def wallclock_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', with '.ffffff' appended only when the time has a fraction."""
    text = ts.cast("string")
    return F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(text)
