"""Timestamp parsing and calendar columns.

Raw feeds carry times as text in several shapes. Parsing is strict: a value
that does not have exactly the expected shape becomes NULL instead of being
guessed at, and the ``try_`` functions keep ANSI mode from failing a job on
one bad row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss and nothing else.
SECONDS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# yyyy-MM-dd HH:mm:ss with an optional fraction of one to six digits.
FRACTION_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
CLOCK_PATTERN = r"^\d{2}:\d{2}:\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_seconds(c) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` (read as UTC) to a timestamp, else NULL."""
    c = _col(c)
    return F.when(c.rlike(SECONDS_PATTERN),
                  F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def strip_utc_suffix(c) -> Column:
    """Remove one trailing `` UTC`` marker."""
    return F.regexp_replace(_col(c), r" UTC$", "")


def parse_utc_text(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f{1,6}] UTC`` text to a timestamp, else NULL."""
    s = strip_utc_suffix(c)
    return F.when(s.rlike(FRACTION_PATTERN),
                  F.try_to_timestamp(F.concat(s, F.lit("Z")),
                                     F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]X")))


def is_accepted_timestamp_text(c) -> Column:
    """Whether text (after removing `` UTC``) is a date or a timestamp with 0-6 fraction digits."""
    s = strip_utc_suffix(c)
    as_date = F.when(s.rlike(DATE_PATTERN), F.try_to_timestamp(s, F.lit("yyyy-MM-dd")))
    return F.coalesce(parse_utc_text(c), as_date).isNotNull()


def clock_on_day(day: str, clock) -> Column:
    """A fixed ``day`` plus an ``HH:mm:ss`` time of day, as a UTC timestamp; NULL if invalid."""
    clock = _col(clock)
    return F.when(clock.rlike(CLOCK_PATTERN), parse_seconds(F.concat(F.lit(day + " "), clock)))


def duration_hours(start, end) -> Column:
    """Whole-second difference between two timestamps, in hours."""
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(3600.0)


def utc_date_text(ts) -> Column:
    """UTC calendar date of a timestamp as ``yyyy-MM-dd``."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def calendar_columns(df, ts: str, prefix: str = ""):
    """Add date, year, month, hour, English weekday, weekend flag and formatted dates of ``ts`` (UTC)."""
    c = _col(ts)
    return df.withColumns({
        prefix + "date": F.to_date(c),
        prefix + "year": F.year(c),
        prefix + "month": F.month(c),
        prefix + "hour": F.hour(c),
        prefix + "weekday": F.date_format(c, "EEEE"),
        prefix + "is_weekend": F.dayofweek(c).isin(1, 7),
        prefix + "month_text": F.date_format(c, "yyyy-MM"),
        prefix + "date_text": F.date_format(c, "dd/MM/yyyy"),
    })
