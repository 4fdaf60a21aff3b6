"""Date parsing, durations and calendar columns.

Timestamps carry no time zone (local wall-clock time), so parsing goes through
``timestamp_ntz`` and never through the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text form of a date in the extracts: 'yyyy-MM-dd HH:mm:ss' with an optional fraction.
EXTRACT_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Text to timestamp_ntz; anything not of the accepted form, or not a real time, is null."""
    x = _col(c)
    return F.when(x.rlike(EXTRACT_TIMESTAMP_PATTERN), x.try_cast("timestamp_ntz"))


def _micros_of_day(name: str) -> Column:
    c = F.col(name)
    whole = (F.hour(c) * 3600 + F.minute(c) * 60).cast("bigint") * 1_000_000
    return whole + (F.expr(f"extract(SECOND FROM `{name}`)") * 1_000_000).cast("bigint")


def micros_since_epoch(name: str) -> Column:
    """Wall-clock microseconds since 1970 began, whatever the session time zone."""
    days = F.datediff(F.to_date(name), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * MICROS_PER_DAY + _micros_of_day(name)


def elapsed_micros(created: str = "created_date", closed: str = "closed_date") -> Column:
    """Exact wall-clock microseconds from `created` to `closed`.

    Built from the calendar-day difference and the time of day, so no time zone (and no
    daylight-saving shift of the session zone) enters the result.
    """
    days = F.datediff(F.to_date(closed), F.to_date(created)).cast("bigint")
    return days * MICROS_PER_DAY + _micros_of_day(closed) - _micros_of_day(created)


def resolution_days(created: str = "created_date", closed: str = "closed_date") -> Column:
    """Elapsed days rounded half to even (2.5 -> 2); null if a date is null; negatives kept.

    Spans stay far below 2**53 microseconds, so the division is exact for half days."""
    return F.bround(elapsed_micros(created, closed) / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def add_days(timestamp: str, days: str) -> Column:
    """The time `days` (parts of a day allowed, to the whole second) after `timestamp`."""
    return F.expr(f"{timestamp} + make_dt_interval(0, 0, 0, cast(round({days} * 86400) as decimal(18, 6)))")


def month_end(c: str | Column) -> Column:
    """Last day of the timestamp's month, as a date."""
    return F.last_day(F.to_date(_col(c)))


def month_start(c: str | Column) -> Column:
    return F.trunc(F.to_date(_col(c)), "month")


def month_name(c: str | Column) -> Column:
    """English full month name ('January')."""
    return F.date_format(_col(c), "MMMM")


def year_month(c: str | Column) -> Column:
    return F.date_format(_col(c), "yyyy-MM")


def month_ends_between(first: str | Column, last: str | Column) -> Column:
    """Array of every month end from `first` to `last` (both month ends), stepping by month
    starts so February does not pull the following ends back to the 28th."""
    starts = F.sequence(F.trunc(_col(first), "month"), F.trunc(_col(last), "month"),
                        F.expr("INTERVAL 1 MONTH"))
    return F.transform(starts, lambda d: F.last_day(d))


def add_month_ends(c: str | Column, months: int | Column) -> Column:
    """Month end `months` after the month of `c`."""
    m = F.lit(months) if isinstance(months, int) else months
    return F.last_day(F.add_months(F.trunc(_col(c), "month"), m))


def retention_cutoff(as_of: dt.date, years: int) -> dt.datetime:
    """00:00 on the first day of the month `years * 12` months before as_of's month."""
    total = as_of.year * 12 + (as_of.month - 1) - years * 12
    return dt.datetime(total // 12, total % 12 + 1, 1)


def to_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December")
