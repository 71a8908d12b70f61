"""Lookback periods and bar intervals.

A period is ``<n>d``, ``<n>mo``, ``<n>y``, ``ytd`` or ``max`` and means the
calendar range ``(as_of - period, as_of]``. An interval is ``<n>m``, ``<n>h``,
``1d``, ``1wk``, ``1mo`` or ``3mo``; bars are labelled by their start.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_PATTERN = r"^([1-9][0-9]*(d|mo|y)|ytd|max)\z"
INTERVAL_PATTERN = r"^([1-9][0-9]*[mh]|1d|1wk|1mo|3mo)\z"
DEFAULT_PERIOD = "1mo"
DEFAULT_INTERVAL = "1d"

_PERIOD_RE = re.compile(r"([1-9][0-9]*)(d|mo|y)")


def valid_period(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).rlike(PERIOD_PATTERN)


def valid_interval(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).rlike(INTERVAL_PATTERN)


def period_start(as_of: dt.date, period: str) -> dt.date | None:
    """Exclusive lower bound of a period ending at ``as_of``; None for ``max``.

    Months are calendar months with the day clamped to the month's end, so
    2025-03-31 minus 1mo is 2025-02-28; ``ytd`` keeps 1 January.
    """
    if period == "max":
        return None
    if period == "ytd":
        return dt.date(as_of.year - 1, 12, 31)
    m = _PERIOD_RE.fullmatch(period or "")
    if not m:
        raise ValueError(f"unknown period {period!r}")
    n, unit = int(m.group(1)), m.group(2)
    if unit == "d":
        return as_of - dt.timedelta(days=n)
    months = n if unit == "mo" else 12 * n
    total = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(as_of.day, last_day))


def period_start_col(as_of, period) -> Column:
    """Column form of :func:`period_start` for per-row periods and dates.

    Null for ``max``; null for an unknown period as well, so callers validate
    with :func:`valid_period` first.
    """
    a = F.col(as_of) if isinstance(as_of, str) else as_of
    p = F.col(period) if isinstance(period, str) else period
    n = F.regexp_extract(p, r"^([0-9]+)", 1).try_cast("int")
    return (
        F.when(p == "ytd", F.make_date(F.year(a) - 1, F.lit(12), F.lit(31)))
        .when(p.rlike(r"^[1-9][0-9]*d\z"), F.date_sub(a, n))
        .when(p.rlike(r"^[1-9][0-9]*mo\z"), F.add_months(a, -n))
        .when(p.rlike(r"^[1-9][0-9]*y\z"), F.add_months(a, -12 * n))
    )


def interval_bucket(ts, interval: str) -> Column:
    """Start of the bar holding wall-clock timestamp ``ts`` for an intraday
    interval (``<n>m``, ``<n>h``) or ``1d``; buckets are aligned to midnight
    and no time zone shifts them.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    if interval == "1d":
        return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.lit(0), F.lit(0), F.lit(0))
    m = re.fullmatch(r"([1-9][0-9]*)([mh])", interval or "")
    if not m:
        raise ValueError(f"unknown interval {interval!r}")
    width = int(m.group(1)) * (1 if m.group(2) == "m" else 60)
    minutes = F.hour(t) * F.lit(60) + F.minute(t)
    start = minutes - F.pmod(minutes, F.lit(width))
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.floor(start / 60).cast("int"), F.pmod(start, F.lit(60)), F.lit(0)
    )
