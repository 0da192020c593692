"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(d: Column | str) -> Column:
    """Integer ``yyyymmdd`` key of a date (NULL stays NULL)."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_end(d: Column | str) -> Column:
    """Last day of the month of ``d``."""
    return F.last_day(_c(d))


def month_key(d: Column | str) -> Column:
    """``yyyymmdd`` key of the month end of ``d``: the monthly grain's key."""
    return date_key(month_end(d))


def month_index(d: Column | str) -> Column:
    """Months since year 0 (``year * 12 + month``), for range frames over months."""
    d = _c(d)
    return F.year(d) * 12 + F.month(d)


def key_to_date(key: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = _c(key)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def month_name(d: Column | str) -> Column:
    """English full month name with a capital initial, e.g. ``April``."""
    return F.date_format(_c(d), "MMMM")


def week_start_sunday(d: Column | str) -> Column:
    """The Sunday on or before ``d`` (a Sunday maps to itself).

    ``date_trunc('week')`` starts weeks on Monday, so the offset is derived
    from ``dayofweek`` (Sunday = 1) instead.
    """
    d = _c(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def strict_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text strictly: impossible dates such as
    ``2026-02-30``, other layouts and padded text give NULL."""
    t = _c(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
