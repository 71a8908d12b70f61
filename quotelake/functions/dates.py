"""Date and time column functions.

All of them use day arithmetic or wall-clock text, never the session time
zone, so a job gives the same days in UTC and in any other session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# YYYY-MM-DD with a one- or two-digit month and day and nothing else around it.
LOOSE_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Provider date text: a date, optionally a space or 'T' and a time of day
# (fractional seconds allowed), optionally a UTC offset or 'Z'.
PROVIDER_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?([+-][0-9]{2}:?[0-9]{2}|Z)?)?\z"
)


# A trading day as providers write it: a date, a real time of day if any, an offset such as -03:00 if any.
TRADING_DAY = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?([+-][0-9]{2}:[0-9]{2})?\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_day(c) -> Column:
    """Epoch seconds to the calendar date, flooring toward the past.

    Integer arithmetic: -1 gives 1969-12-31 and the encoded missing date
    -9223372037 gives a day in 1677, the same under every session time zone.
    """
    seconds = _col(c)
    days = (seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.try_cast("int"))


def day_to_epoch(c) -> Column:
    """Calendar date to epoch seconds of its UTC midnight, as a 64-bit integer.

    The cast happens before the multiplication so dates after January 2038
    do not overflow.
    """
    return F.unix_date(_col(c)).cast("long") * F.lit(SECONDS_PER_DAY)


def parse_ingest_date(c) -> Column:
    """Stored ingest-date text (``2025-03-07`` or ``2025-3-7``) to a date.

    Text that is not a real year-month-day gives null.
    """
    text = _col(c)
    return F.when(text.rlike(LOOSE_YMD), F.try_to_date(text, "yyyy-M-d"))


def truncate_to_day(c) -> Column:
    """Provider date or date-time text to its written calendar date.

    The date written at the start is the answer; a UTC offset never moves it
    to another day. Non-null text that is not a date fails the job.
    """
    text = _col(c)
    return F.when(text.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(
            F.when(
                text.rlike(TRADING_DAY),
                F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
            ),
            F.raise_error(F.concat(F.lit("not a provider date: "), text)).cast("date"),
        )
    )


def wall_clock_timestamp(c) -> Column:
    """Provider date-time text to its written wall-clock time, offset ignored."""
    text = _col(c)
    local = F.regexp_replace(
        F.regexp_replace(text, r"([+-][0-9]{2}:?[0-9]{2}|Z)\z", ""), "T", " "
    )
    return F.when(text.rlike(PROVIDER_DATETIME), local.try_cast("timestamp_ntz"))


def lenient_day(c) -> Column:
    """Like :func:`truncate_to_day` but unreadable text gives null."""
    text = _col(c)
    return F.when(
        text.rlike(PROVIDER_DATETIME),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def weekdays_between(start, end) -> Column:
    """Number of Monday-to-Friday dates d with start < d <= end (0 if end <= start).

    Closed form on day numbers, so no calendar table is needed.
    """
    s = F.unix_date(_col(start)).cast("long")
    e = F.unix_date(_col(end)).cast("long")

    # Weekdays in [1970-01-05 (a Monday) + 0, day) counted from a fixed Monday.
    def before(day):
        rel = day - F.lit(4)  # day number 4 is Monday 1970-01-05
        weeks = F.floor(rel / F.lit(7))
        rem = rel - weeks * F.lit(7)
        return weeks * F.lit(5) + F.least(rem, F.lit(5))

    return F.greatest(before(e + F.lit(1)) - before(s + F.lit(1)), F.lit(0)).cast("int")


def wall_clock_seconds(c) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock (zone-less) timestamp,
    read as written: no session time zone shifts it."""
    t = _col(c)
    return (
        F.unix_date(F.to_date(t)).cast("long") * F.lit(SECONDS_PER_DAY)
        + F.hour(t) * 3600
        + F.minute(t) * 60
        + F.second(t)
    )
